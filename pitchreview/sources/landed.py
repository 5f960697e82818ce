"""Reads the landed tables: raw responses and the warehouse they feed.

Each table is one Parquet dataset named ``<name>.parquet`` under a folder.
Callers select columns right after reading so that the scan only decodes
what a job needs (the body columns are by far the widest).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import schemas as S

LANDED_TABLES = (
    "teams",
    "schedule_pages",
    "game_feeds",
    "leaderboard_files",
    "game_ledger",
    "challenge_log",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def challenge_log(spark: SparkSession, folder: str) -> DataFrame:
    """Stored challenges, all 21 columns in declared order."""
    return read_table(spark, folder, "challenge_log", *S.CHALLENGE_COLUMNS)


def game_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "game_ledger", *(f.name for f in S.GAMES.fields))


def game_feeds(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "game_feeds", "feed_id", "game_pk", "landed_at", "body")


def schedule_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "schedule_pages",
                      "page_id", "sport_id", "game_type", "landed_at", "body")


def leaderboard_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "leaderboard_files", "file_id", "pulled_date", "year",
                      "challenge_type", "level", "game_type", "landed_at", "csv_text")


def teams(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "teams", "team_id", "team_name", "abbreviation",
                      "league", "division")
