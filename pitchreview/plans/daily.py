"""The daily job: create tables, ingest yesterday's games, snapshot leaderboards."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from .. import schemas as S
from .ingest import Landed, ingest_previous_day
from .leaderboard_jobs import leaderboard_snapshot
from .warehouse import Warehouse


def daily_refresh(spark: SparkSession, landed: Landed, leaderboard_files: DataFrame,
                  warehouse: Warehouse, as_of: dt.date | None = None,
                  collected_at: dt.datetime | None = None,
                  year: int = S.LEADERBOARD_YEAR) -> DataFrame:
    """Bring all three tables up to date with one as_of (default today).

    Tables are created first if absent. Games come before leaderboards, and
    a schedule failure raises before the leaderboard step runs. Returns each
    table's row count after the run.
    """
    as_of = as_of or dt.date.today()
    warehouse.create_tables()
    ingest_previous_day(spark, landed, warehouse, as_of, collected_at)
    leaderboard_snapshot(spark, leaderboard_files, warehouse, as_of, year)
    return warehouse.row_counts()
