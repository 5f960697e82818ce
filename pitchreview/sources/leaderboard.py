"""Leaderboard CSV files landed as text, one file per pull and challenge type.

Each file is one row ``(file_id, ..., csv_text)``. The text is split into
RFC 4180 records and fields with JVM regular expressions inside the row, so
the header travels with its data records without a join: a file is never
reassembled on one task and its rows never cross the network to meet their
header.

Records: maximal runs of quoted sections (which may hold commas, doubled
quotes and line breaks) and characters other than quotes and line breaks.
Empty lines match nothing and so are skipped. Fields: each record is given a
trailing comma, and every field is then a quoted section or a run of plain
characters followed by a comma. A text with an odd number of quote marks has
an unterminated quoted field and is unreadable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schemas as S
from ..functions.columns import missing_to_null, parse_decimal, round_count

RECORD = r'(?:"(?:[^"]++|"")*+"|[^"\r\n]++)++'
FIELD = r'("(?:[^"]++|"")*+"|[^,"]*+),'
SURROUNDING_SPACE = r"^\s+|\s+$"


def in_scope(files: DataFrame, year: int = S.LEADERBOARD_YEAR) -> DataFrame:
    """Files of one season at the major-league level, regular season."""
    return files.where(
        (F.col("year") == F.lit(year))
        & (F.col("level") == F.lit(S.LEADERBOARD_LEVEL))
        & (F.col("game_type") == F.lit(S.LEADERBOARD_GAME_TYPE))
    )


def split_fields(record: Column) -> Column:
    """Field texts of one record, unquoted, doubled quotes made single."""
    raw = F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(FIELD), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
            F.replace(f.substr(F.lit(2), F.length(f) - F.lit(2)), F.lit('""'), F.lit('"')),
        ).otherwise(f),
    )


def tokenised(files: DataFrame) -> DataFrame:
    """Adds ``header`` (raw names), ``names`` (normalised), ``records`` and ``readable``."""
    text = F.col("csv_text")
    quotes = F.length(text) - F.length(F.replace(text, F.lit('"'), F.lit("")))
    records = F.regexp_extract_all(text, F.lit(RECORD), 0)
    with_records = files.withColumn(
        "records", F.when(text.isNotNull() & (quotes % 2 == 0), records)
    )
    header = F.when(F.array_size(F.col("records")) > 0, split_fields(F.get(F.col("records"), 0)))
    return (
        with_records.withColumn("header", header)
        .withColumn("names", F.transform(
            F.col("header"), lambda h: F.lower(F.regexp_replace(h, SURROUNDING_SPACE, ""))))
        .withColumn("readable", F.col("header").isNotNull())
        .withColumn("data", F.when(
            F.col("readable"), F.slice(F.col("records"), 2, F.greatest(F.array_size("records") - 1, F.lit(0)))))
        .drop("records")
    )


def header_cells(files: DataFrame) -> DataFrame:
    """One row per (file, header position)."""
    tok = tokenised(files)
    return tok.select(
        "file_id", F.posexplode_outer(F.arrays_zip(F.col("header").alias("raw_name"),
                                                    F.col("names").alias("name"))).alias("p", "h"),
    ).where(F.col("p").isNotNull()).select(
        "file_id",
        (F.col("p") + 1).cast("int").alias("position"),
        F.col("h.raw_name").alias("raw_name"),
        F.col("h.name").alias("name"),
        F.col("h.name").isin(*S.LEADERBOARD_COLUMNS).alias("is_wanted"),
    )


def data_records(tok: DataFrame, *keep: str, every_file: bool = False) -> DataFrame:
    """One row per data record: row_no from 1 and the record's field texts.

    With ``every_file``, a file without records has one row, whose row_no is NULL.
    """
    # Outer explode filtered on its output keeps the tokenising regex from
    # being pushed (and run again) below the explode.
    rows = tok.select(*keep, F.posexplode_outer(F.col("data")).alias("p", "record"))
    if not every_file:
        rows = rows.where(F.col("p").isNotNull())
    return rows.select(*keep, (F.col("p") + 1).cast("int").alias("row_no"), split_fields(F.col("record")).alias("fields"))


def cells(files: DataFrame) -> DataFrame:
    """One row per (file, data record, header column), header names as written."""
    rows = data_records(tokenised(files), "file_id", "header")
    return rows.select(
        "file_id", "row_no", F.posexplode_outer(F.col("header")).alias("p", "column_name"), "fields",
    ).where(F.col("p").isNotNull()).select(
        "file_id", "row_no", "column_name",
        F.try_element_at(F.col("fields"), (F.col("p") + 1).cast("int")).alias("value"),
    )


def first_missing_column(names: Column) -> Column:
    """The first wanted column absent from a file's normalised names, or NULL."""
    checks = [F.when(~F.array_contains(names, F.lit(c)), F.lit(c)) for c in S.LEADERBOARD_COLUMNS]
    return F.coalesce(*checks)


def _cell(column: str) -> Column:
    # Value of a wanted column in this record: the first header position of that name.
    pos = F.array_position(F.col("names"), F.lit(column)).cast("int")
    return missing_to_null(F.try_element_at(F.col("fields"), pos))


def typed_rows(tok: DataFrame, *keep: str, every_file: bool = False) -> DataFrame:
    """Data records of files that have every wanted column, typed.

    Adds ``bad_number`` (a present value that is not a number) and
    ``null_name`` per record, and ``is_clean`` when neither holds. With
    ``every_file``, a file without such records has one row, whose row_no is NULL.
    """
    # Files lacking a wanted column give no records: their data array is emptied
    # in place rather than filtered, for the same reason as above.
    complete = tok.withColumn("data", F.when(
        F.col("readable") & first_missing_column(F.col("names")).isNull(), F.col("data")))
    rows = data_records(complete, *keep, "names", every_file=every_file)
    texts = {c: _cell(c) for c in S.LEADERBOARD_COLUMNS}
    typed = [texts[c].alias(c) for c in S.LEADERBOARD_TEXT]
    typed += [round_count(texts[c]).alias(c) for c in S.LEADERBOARD_COUNTS]
    typed += [parse_decimal(texts[c]).alias(c) for c in S.LEADERBOARD_FIGURES]
    numeric = S.LEADERBOARD_COUNTS + S.LEADERBOARD_FIGURES
    bad = F.lit(False)
    for c in numeric:
        bad = bad | (texts[c].isNotNull() & parse_decimal(texts[c]).isNull())
    out = rows.select(*keep, "row_no", *typed, bad.alias("bad_number"),
                      (texts["entity_name"].isNull() & F.col("row_no").isNotNull()).alias("null_name"))
    ordered = [c for c in S.LEADERBOARD_COLUMNS]
    return out.select(*keep, "row_no", *ordered, "bad_number", "null_name",
                      (~F.col("bad_number") & ~F.col("null_name")).alias("is_clean"))
