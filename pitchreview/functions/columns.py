"""Column expressions shared by the operators. All are built-in Spark functions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import schemas as S


def challenger_role(challenger: str = "challenger_id", batter: str = "batter_id",
                    pitcher: str = "pitcher_id") -> Column:
    """Role of the challenger: batter first, then pitcher, else catcher.

    Plain equality is used on purpose: a NULL challenger (or NULL batter and
    pitcher ids) compares as not equal and so falls through to catcher.
    """
    c = F.col(challenger)
    return (
        F.when(c == F.col(batter), F.lit("batter"))
        .when(c == F.col(pitcher), F.lit("pitcher"))
        .otherwise(F.lit("catcher"))
    )


def moment(at: dt.datetime) -> Column:
    """A time without a zone, the same in every session time zone."""
    return F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz")


def count_true(col: str | Column) -> Column:
    """Number of rows where a boolean column is true (NULL and false excluded)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.count(F.when(c, F.lit(1)))


def count_null(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.count(F.when(c.isNull(), F.lit(1)))


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, NULL when den is 0 or NULL."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.when(d != 0, n.cast("double") / d.cast("double"))


def outcome_stats(outcome: str = "is_overturned") -> list[Column]:
    """n, n_overturned, n_unresolved for a group; NULL outcomes stay in n."""
    return [
        F.count(F.lit(1)).alias("n"),
        count_true(outcome).alias("n_overturned"),
        count_null(outcome).alias("n_unresolved"),
    ]


def signed_edge_distance(px: str, pz: str, top: str, bot: str, half_width: float) -> Column:
    """Signed distance in feet from (px, pz) to the rectangle of the zone.

    Outside: Euclidean distance to the rectangle. Inside: minus the distance
    to the nearest side. On the edge: 0. NULL when any input is missing
    (greatest() skips NULLs, so this is checked explicitly).
    """
    located = F.col(px).isNotNull() & F.col(pz).isNotNull() & F.col(top).isNotNull() & F.col(bot).isNotNull()
    x = F.abs(F.col(px))
    z = F.col(pz)
    dx = x - F.lit(half_width)
    dz = F.greatest(F.col(bot) - z, z - F.col(top))
    outside = F.sqrt(F.pow(F.greatest(dx, F.lit(0.0)), 2) + F.pow(F.greatest(dz, F.lit(0.0)), 2))
    inside = F.greatest(dx, dz)
    return F.when(located, F.when((dx > 0) | (dz > 0), outside).otherwise(inside))


def surname_first(name: str | Column) -> Column:
    """'First Last' as 'Last, First': text after the first space, ', ', text before it.

    A name with no space is returned as it is.
    """
    n = F.col(name) if isinstance(name, str) else name
    pos = F.instr(n, " ")
    return F.when(
        pos > 0,
        F.concat(F.substring(n, pos + 1, 1 << 30), F.lit(", "), F.substring(n, 1, pos - 1)),
    ).otherwise(n)


def missing_to_null(value: Column) -> Column:
    """NULL for empty or placeholder cell texts, compared after trimming."""
    return F.when(~F.trim(value).isin(*S.MISSING_TOKENS), value)


# A decimal number with optional sign, fraction and exponent, spaces around.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def parse_decimal(value: Column) -> Column:
    """Double value of decimal text; NULL for anything that is not a number."""
    return F.when(value.rlike(DECIMAL_TEXT), F.trim(value).try_cast("double"))


def round_count(value: Column) -> Column:
    """A count written as decimal text, rounded half to even to an int."""
    return F.bround(parse_decimal(value), 0).try_cast("int")
