"""Handling of input rows that the text operators share.

An operator takes any DataFrame that holds its id and text columns. Other
columns pass through. A result column that shares a name with an input column
takes that column's place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchreview.session import ensure_checkpoint_dir

#: Stands for a missing id, so that joins on ids keep such rows; it sorts first.
NO_ID = -(2**63)

#: The ASCII white space that separates words, as a Java and Python pattern.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def packed(docs: DataFrame, id_col: str | None, text_col: str) -> DataFrame:
    """``row`` (the input's columns but the text), ``id`` (never null; left out if unnamed) and ``text``."""
    return docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col]).alias("row"),
        *([filled_id(id_col).alias("id")] if id_col else []),
        F.col(f"`{text_col}`").alias("text"),
    )


def filled_id(id_col: str) -> Column:
    return F.coalesce(F.col(f"`{id_col}`").cast("long"), F.lit(NO_ID))


def unpacked(df: DataFrame, columns: list[str], results: dict[str, Column]) -> DataFrame:
    """The input's ``columns`` out of ``row``, with ``results`` (the text among them) set or added."""
    left = {name.lower(): (name, value) for name, value in results.items()}
    out = []
    for name in columns:
        own = left.pop(name.lower(), None)
        out.append(own[1].alias(name) if own else F.col("row").getField(name).alias(name))
    return df.select(*out, *[value.alias(name) for name, value in left.values()])


def durable(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's shared checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def sent_if_small(df: DataFrame, rows: int = 100_000) -> DataFrame:
    """``df``, a stored table, marked to be sent to all tasks if it has at most ``rows`` rows."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
