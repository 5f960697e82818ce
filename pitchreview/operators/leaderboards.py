"""Leaderboard snapshots: conform, vet, stamp and de-duplicate landed files.

A pull day's snapshot takes the accepted files of that day in landing order
(ties: file_id) and keeps the first row per (challenge_type, entity_name);
namesakes collapse, as the table's key has no player id. A file is rejected
whole when it is unreadable, lacks a wanted column, has a record without a
name, or holds a value that is not a number where one is expected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas as S
from ..functions.columns import surname_first
from ..sources.leaderboard import (
    cells,
    first_missing_column,
    header_cells,
    in_scope,
    tokenised,
    typed_rows,
)

FILE_COLUMNS = ("file_id", "pulled_date", "challenge_type", "landed_at")


def _on_day(files: DataFrame, as_of) -> DataFrame:
    if as_of is None:
        return files
    return files.where(F.col("pulled_date") == F.lit(as_of).cast("date"))


def leaderboard_scan(files: DataFrame, year: int = S.LEADERBOARD_YEAR) -> DataFrame:
    return cells(in_scope(files, year).select("file_id", "csv_text"))


def leaderboard_headers(files: DataFrame, year: int = S.LEADERBOARD_YEAR) -> DataFrame:
    return header_cells(in_scope(files, year).select("file_id", "csv_text"))


def conformed_rows(files: DataFrame, year: int = S.LEADERBOARD_YEAR, as_of=None) -> DataFrame:
    """Typed records of in-scope files (optionally of one pull day), with flags."""
    scoped = _on_day(in_scope(files, year), as_of).select(*FILE_COLUMNS, "csv_text")
    return typed_rows(tokenised(scoped), *FILE_COLUMNS)


def leaderboard_conform(files: DataFrame, year: int = S.LEADERBOARD_YEAR) -> DataFrame:
    rows = conformed_rows(files, year)
    return rows.select("file_id", "row_no", *S.LEADERBOARD_COLUMNS, "is_clean")


def leaderboard_stamp(files: DataFrame, as_of, year: int = S.LEADERBOARD_YEAR) -> DataFrame:
    """Conformed rows of one pull day, stamped with the run's date and the file's type."""
    rows = conformed_rows(files, year, as_of)
    return rows.select(
        "file_id", "row_no", F.lit(as_of).cast("date").alias("pulled_date"), "challenge_type",
        *S.LEADERBOARD_COLUMNS, "is_clean",
    )


def file_records(files: DataFrame, year: int = S.LEADERBOARD_YEAR, as_of=None) -> DataFrame:
    """The typed records of in-scope files, with all that decides on a file.

    A file whose records can't be used has one row without a row_no. Rows and
    verdicts of a snapshot both follow from these, so that jobs which need both
    store them and read each file's text once.
    """
    scoped = _on_day(in_scope(files, year), as_of).select(*FILE_COLUMNS, "csv_text")
    tok = tokenised(scoped).withColumn("missing", F.when(F.col("readable"), first_missing_column(F.col("names"))))
    return typed_rows(tok, *FILE_COLUMNS, "readable", "missing", every_file=True)


def verdicts_of(records: DataFrame) -> DataFrame:
    """One row per file: its reason for rejection (NULL when accepted) and number of records.

    The per-record flags are reduced per file with a partial aggregation.
    """
    flags = records.groupBy(*FILE_COLUMNS).agg(
        F.max("readable").alias("readable"),
        F.max("missing").alias("missing"),
        F.max("null_name").alias("any_null_name"),
        F.max("bad_number").alias("any_bad_number"),
        F.count("row_no").alias("n_rows"),
    )
    reason = (
        F.when(~F.col("readable"), F.lit("unreadable"))
        .when(F.col("missing").isNotNull(), F.lit("missing_column"))
        .when(F.col("any_null_name"), F.lit("null_name"))
        .when(F.col("any_bad_number"), F.lit("bad_number"))
    )
    return flags.select(
        *FILE_COLUMNS, reason.alias("reason"),
        F.when(reason == "missing_column", F.col("missing")).alias("detail"), "n_rows")


def file_verdicts(files: DataFrame, year: int = S.LEADERBOARD_YEAR, as_of=None) -> DataFrame:
    return verdicts_of(file_records(files, year, as_of))


def leaderboard_rejects(files: DataFrame, as_of, year: int = S.LEADERBOARD_YEAR) -> DataFrame:
    verdicts = file_verdicts(files, year, as_of)
    return verdicts.where(F.col("reason").isNotNull()).select(
        "file_id", "challenge_type", "reason", "detail"
    )


def accepted_of(records: DataFrame) -> DataFrame:
    """Rows of accepted files, stamped with each file's pull date.

    Rejection is decided from flags in the same rows, with a window over one
    file's records: no second parse of the text and no join back to it.
    """
    per_file = Window.partitionBy("file_id")
    return (
        records.where(F.col("row_no").isNotNull())
        .withColumn("file_clean", F.min(F.col("is_clean").cast("int")).over(per_file))
        .where(F.col("file_clean") == 1)
        .select("file_id", "row_no", "pulled_date", "challenge_type", "landed_at",
                *S.LEADERBOARD_COLUMNS)
    )


def accepted_rows(files: DataFrame, year: int = S.LEADERBOARD_YEAR, as_of=None) -> DataFrame:
    return accepted_of(conformed_rows(files, year, as_of))


def leaderboard_union(files: DataFrame, as_of, year: int = S.LEADERBOARD_YEAR) -> DataFrame:
    rows = accepted_rows(files, year, as_of)
    return rows.select("file_id", "row_no", F.lit(as_of).cast("date").alias("pulled_date"),
                       "challenge_type", *S.LEADERBOARD_COLUMNS)


def leaderboard_counts(files: DataFrame, as_of, year: int = S.LEADERBOARD_YEAR) -> DataFrame:
    """Rows offered per accepted type on one pull day, before de-duplication."""
    accepted = file_verdicts(files, year, as_of).where(F.col("reason").isNull())
    return accepted.groupBy("challenge_type").agg(F.sum("n_rows").alias("n_offered"))


def first_per_entity(rows: DataFrame) -> DataFrame:
    """One row per (pulled_date, challenge_type, entity_name): the earliest candidate.

    Candidates are ordered by file landing time, file_id and row number; a
    min over that struct reduces map-side.
    """
    order = F.struct("landed_at", "file_id", "row_no")
    payload = [c for c in S.LEADERBOARD_COLUMNS if c != "entity_name"]
    best = rows.groupBy(*S.LEADERBOARD_KEY).agg(
        F.min(F.struct(order.alias("o"), F.struct(*payload).alias("v"))).alias("w")
    )
    return best.select(
        *S.LEADERBOARD_KEY, *[F.col(f"w.v.{c}").alias(c) for c in payload]
    ).select(*[f.name for f in S.LEADERBOARD.fields])


def snapshot_rows(files: DataFrame, as_of=None, year: int = S.LEADERBOARD_YEAR) -> DataFrame:
    """The rows the snapshot of one pull day holds (every day when as_of is None)."""
    rows = accepted_rows(files, year, as_of)
    if as_of is not None:
        rows = rows.withColumn("pulled_date", F.lit(as_of).cast("date"))
    return first_per_entity(rows)


def leaderboard_changes(backfill: DataFrame) -> DataFrame:
    """Day-over-day change of each entity's counts between its snapshots."""
    prev = Window.partitionBy("challenge_type", "entity_name").orderBy("pulled_date")
    with_prev = backfill.select(
        "challenge_type", "entity_name", "pulled_date", "n_challenges", "n_overturns",
        F.lag("pulled_date").over(prev).alias("prev_date"),
        F.lag("n_challenges").over(prev).alias("prev_challenges"),
        F.lag("n_overturns").over(prev).alias("prev_overturns"),
    )
    d_ch = F.when(F.col("prev_date").isNotNull(), F.col("n_challenges") - F.col("prev_challenges"))
    d_ov = F.when(F.col("prev_date").isNotNull(), F.col("n_overturns") - F.col("prev_overturns"))
    out = with_prev.select(
        "challenge_type", "entity_name", "pulled_date", "prev_date",
        d_ch.cast("int").alias("d_challenges"), d_ov.cast("int").alias("d_overturns"),
    )
    is_decrease = (
        F.when((F.col("d_challenges") < 0) | (F.col("d_overturns") < 0), F.lit(True))
        .when((F.col("d_challenges") >= 0) & (F.col("d_overturns") >= 0), F.lit(False))
    )
    return out.withColumn("is_decrease", is_decrease)


LATEST_COLUMNS = ("team_abbr", "n_challenges", "n_overturns", "n_confirms", "rate_overturns")


def leaderboard_latest(backfill: DataFrame, carried=LATEST_COLUMNS) -> DataFrame:
    """Each entity's row from its latest pull day."""
    carried = list(carried)
    best = backfill.groupBy("challenge_type", "entity_name").agg(
        F.max(F.struct(F.col("pulled_date").alias("d"), F.struct(*carried).alias("v"))).alias("w")
    )
    return best.select("challenge_type", "entity_name", F.col("w.d").alias("pulled_date"),
                       *[F.col(f"w.v.{c}").alias(c) for c in carried])


def leaderboard_reconcile(challenges: DataFrame, backfill: DataFrame, as_of) -> DataFrame:
    """Stored counts per role and name against the latest leaderboard figures.

    Names are matched as 'Last, First' text; the stored side is keyed by
    rewriting 'First Last' at its first space.
    """
    from .reports import with_role

    day = F.lit(as_of).cast("date")
    stored = (
        with_role(challenges.where((F.col("game_date") <= day) & F.col("challenger_name").isNotNull()))
        .withColumn("name_key", surname_first("challenger_name"))
        .groupBy("challenger_position", "name_key")
        .agg(F.count(F.lit(1)).alias("n_stored"),
             F.count(F.when(F.col("is_overturned"), F.lit(1))).alias("n_overturned_stored"))
    )
    board = leaderboard_latest(
        backfill.where((F.col("pulled_date") <= day)
                       & F.col("challenge_type").isin("batter", "pitcher", "catcher"))
    ).select(
        F.col("challenge_type").alias("challenger_position"),
        F.col("entity_name").alias("name_key"),
        "n_challenges", "n_overturns",
    )
    joined = stored.join(board, ["challenger_position", "name_key"], "full")
    return joined.select(
        "challenger_position", "name_key", "n_stored", "n_overturned_stored",
        "n_challenges", "n_overturns",
        (F.col("n_challenges").cast("bigint") - F.col("n_stored")).alias("diff"),
    )
