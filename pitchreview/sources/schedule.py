"""Schedule pages: one JSON response per landing, listing games by day.

Only the major-league regular-season partition (``sport_id`` 1, ``game_type``
R) is read; other partitions are pruned at the scan and never parsed. An
unreadable page in that partition fails the job, because a range ingest
that cannot see its schedule must not mark anything collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schemas as S
from .bodies import document_of, is_whole, parse_body


def _in_partition(sport_id: int, game_type: str) -> Column:
    return (F.col("sport_id") == F.lit(sport_id)) & (F.col("game_type") == F.lit(game_type))


def regular_pages(pages: DataFrame, sport_id: int = S.SPORT_ID,
                  game_type: str = S.GAME_TYPE) -> DataFrame:
    """Pages of one schedule partition; the filter reaches the Parquet scan."""
    return pages.where(_in_partition(sport_id, game_type))


# Every error raised while reading the schedule starts with this text.
SCHEDULE_FAILURE = "unusable schedule"


def _fail(message: str) -> Column:
    return F.raise_error(F.lit(f"{SCHEDULE_FAILURE}: {message}"))


def is_schedule_failure(err: BaseException) -> bool:
    """Whether a job failed because the schedule pages could not be read."""
    return SCHEDULE_FAILURE in str(err)


def parse_pages(pages: DataFrame, sport_id: int = S.SPORT_ID,
                game_type: str = S.GAME_TYPE) -> DataFrame:
    """page_id, landed_at and the parsed document; raises on an unreadable page.

    The failure condition names the partition itself, so it holds wherever
    the optimizer places the expression relative to the partition filter.
    """
    parsed = regular_pages(pages, sport_id, game_type).select(
        "page_id", "sport_id", "game_type", "landed_at", parse_body(F.col("body"), S.SCHEDULE).alias("parsed")
    )
    doc = document_of(F.col("parsed"))
    readable = is_whole(F.col("parsed")) & doc.isNotNull()
    checked = F.when(_in_partition(sport_id, game_type) & ~readable, _fail(
        "unreadable schedule page in the regular-season partition"
    )).otherwise(doc)
    return parsed.select("page_id", "landed_at", checked.alias("doc"))


def page_counts(parsed: DataFrame) -> DataFrame:
    """Per page: number of listed dates and of listed games."""
    dates = F.col("doc.dates")
    n_games = F.aggregate(
        F.coalesce(dates, F.array()), F.lit(0),
        lambda acc, d: acc + F.coalesce(F.array_size(d["games"]), F.lit(0)),
    )
    return parsed.select(
        "page_id",
        "landed_at",
        F.coalesce(F.array_size(dates), F.lit(0)).alias("n_dates"),
        n_games.cast("int").alias("n_games"),
    )


def _required(value: Column, what: str) -> Column:
    # Only a listed game (a present element) must carry the field.
    return F.when(value.isNotNull() | F.col("g").isNull(), value).otherwise(
        _fail(f"schedule listing without {what}")
    )


def listings(parsed: DataFrame) -> DataFrame:
    """One row per element of ``dates[].games[]``, dated by its enclosing day.

    Positions are 0-based. A listed game missing its id, its day's date or a
    team id or name fails the job.
    """
    # Outer explodes filtered on their output: a plain explode lets the
    # optimizer push an inferred filter below the parse and run it twice.
    days = parsed.select(
        "page_id", "landed_at", F.posexplode_outer(F.col("doc.dates")).alias("date_pos", "day")
    ).where(F.col("date_pos").isNotNull())
    games = days.select(
        "page_id", "landed_at", "date_pos",
        F.col("day.date").alias("day_text"),
        F.posexplode_outer(F.col("day.games")).alias("game_pos", "g"),
    ).where(F.col("game_pos").isNotNull())
    teams = F.col("g.teams")
    return games.select(
        "page_id",
        "landed_at",
        F.col("date_pos").cast("int").alias("date_pos"),
        F.col("game_pos").cast("int").alias("game_pos"),
        _required(F.col("g.gamePk"), "gamePk").alias("game_pk"),
        _required(F.to_date(F.col("day_text")), "date").alias("game_date"),
        _required(teams["home"]["team"]["id"], "home team id").alias("home_team_id"),
        _required(teams["away"]["team"]["id"], "away team id").alias("away_team_id"),
        _required(teams["home"]["team"]["name"], "home team name").alias("home_team"),
        _required(teams["away"]["team"]["name"], "away team name").alias("away_team"),
        F.col("g.status.detailedState").alias("status"),
    )


def schedule_listings(pages: DataFrame) -> DataFrame:
    """All regular-season listings of the landed pages."""
    return listings(parse_pages(pages))


def in_range(listed: DataFrame, start: dt.date | str | None, end: dt.date | str | None) -> DataFrame:
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("game_date") >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col("game_date") <= F.lit(end).cast("date"))
    return listed.where(cond)


LISTING_ORDER = ("game_date", "landed_at", "page_id", "date_pos", "game_pos")
GAME_COLUMNS = ("game_pk", "game_date", "home_team_id", "away_team_id", "home_team", "away_team")


def earliest_listing(listed: DataFrame) -> DataFrame:
    """One row per game: its earliest listing.

    Earliest by date, then page landing time, page id and positions. A
    min over a struct whose leading fields are the order keeps this a
    partial aggregation, so a game listed many times costs one row per task.
    """
    order = F.struct(*[F.col(c) for c in LISTING_ORDER])
    carried = F.struct(*[F.col(c) for c in GAME_COLUMNS if c not in ("game_pk",)])
    best = listed.groupBy("game_pk").agg(F.min(F.struct(order.alias("o"), carried.alias("v"))).alias("w"))
    return best.select("game_pk", *[F.col(f"w.v.{c}").alias(c) for c in GAME_COLUMNS if c != "game_pk"])
