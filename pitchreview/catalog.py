"""Named jobs over a folder of landed tables.

Each function takes a session and the folder holding the Parquet tables
(``schedule_pages``, ``game_feeds``, ``leaderboard_files``, ``game_ledger``,
``challenge_log``, ``teams``) and returns a DataFrame. Parameters that a
job takes (date ranges, as-of dates, thresholds) have defaults that cover
the whole season, so that every job reads its tables in full.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import schemas as S
from .operators import field_profile as FP
from .operators import games as G
from .operators import landings as L
from .operators import leaderboards as LB
from .operators import linking as LK
from .operators import models as M
from .operators import reports as R
from .operators import strategy as ST
from .operators.challenges import explode_reviews
from .plans import daily as PD
from .plans import ingest as P
from .plans import leaderboard_jobs as PL
from .plans import recollect as PR
from .plans.ingest import Landed
from .plans.warehouse import Warehouse
from .session import fresh_folder
from .sources import landed as T

SEASON = (S.OPENING_DAY, S.SEASON_END)
log = logging.getLogger(__name__)


# Stored challenges -------------------------------------------------------

def challenges_scan(spark: SparkSession, folder: str) -> DataFrame:
    return T.challenge_log(spark, folder)


def challenger_role(spark: SparkSession, folder: str) -> DataFrame:
    return R.challenger_roles(T.challenge_log(spark, folder))


def outcome_counts(spark: SparkSession, folder: str) -> DataFrame:
    return R.outcome_counts(T.challenge_log(spark, folder))


def outcome_share(spark: SparkSession, folder: str) -> DataFrame:
    return R.outcome_share(T.challenge_log(spark, folder))


def success_rate(spark: SparkSession, folder: str) -> DataFrame:
    return R.success_rate(T.challenge_log(spark, folder))


def role_outcome_counts(spark: SparkSession, folder: str) -> DataFrame:
    return R.role_outcome_counts(T.challenge_log(spark, folder))


def role_outcome_share(spark: SparkSession, folder: str) -> DataFrame:
    return R.role_outcome_share(T.challenge_log(spark, folder))


def role_outcomes_sorted(spark: SparkSession, folder: str) -> DataFrame:
    return R.role_outcomes_sorted(T.challenge_log(spark, folder))


def role_success_table(spark: SparkSession, folder: str) -> DataFrame:
    return R.role_success_table(T.challenge_log(spark, folder))


def pitch_index_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return R.role_histogram(T.challenge_log(spark, folder), "pitch_index")


def inning_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return R.role_histogram(T.challenge_log(spark, folder), "inning")


def at_bat_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return R.role_histogram(T.challenge_log(spark, folder), "at_bat_index")


def challenge_report(spark: SparkSession, folder: str) -> DataFrame:
    return R.challenge_report(T.challenge_log(spark, folder))


def challenger_summary(spark: SparkSession, folder: str) -> DataFrame:
    return R.challenger_summary(T.challenge_log(spark, folder))


def team_challenge_summary(spark: SparkSession, folder: str) -> DataFrame:
    return R.team_challenge_summary(T.challenge_log(spark, folder), T.teams(spark, folder))


def team_usage_by_inning(spark: SparkSession, folder: str) -> DataFrame:
    return R.team_usage_by_inning(T.challenge_log(spark, folder), T.teams(spark, folder))


def zone_overturn_rates(spark: SparkSession, folder: str) -> DataFrame:
    return R.zone_overturn_rates(T.challenge_log(spark, folder))


def pitch_type_overturns(spark: SparkSession, folder: str) -> DataFrame:
    return R.pitch_type_overturns(T.challenge_log(spark, folder))


def daily_challenge_trend(spark: SparkSession, folder: str) -> DataFrame:
    return R.daily_challenge_trend(T.challenge_log(spark, folder))


def top_challengers(spark: SparkSession, folder: str, k: int = 10, min_n: int = 20) -> DataFrame:
    return R.top_challengers(T.challenge_log(spark, folder), k, min_n)


def role_rate_differences(spark: SparkSession, folder: str) -> DataFrame:
    return R.role_rate_differences(T.challenge_log(spark, folder))


def game_challenge_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return R.game_challenge_timeline(T.challenge_log(spark, folder))


def edge_distance_profile(spark: SparkSession, folder: str, half_width: float = 0.83) -> DataFrame:
    return R.edge_distance_profile(T.challenge_log(spark, folder), half_width)


def challenger_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return R.challenger_name_variants(T.challenge_log(spark, folder))


def unresolved_challenges(spark: SparkSession, folder: str) -> DataFrame:
    return R.unresolved_challenges(T.challenge_log(spark, folder))


def distinct_challengers_approx(spark: SparkSession, folder: str) -> DataFrame:
    return R.distinct_challengers_approx(T.challenge_log(spark, folder))


def location_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return R.location_quantiles_approx(T.challenge_log(spark, folder))


def challenges_per_game(spark: SparkSession, folder: str) -> DataFrame:
    return R.challenges_per_game(T.game_ledger(spark, folder), T.challenge_log(spark, folder))


def home_away_overturns(spark: SparkSession, folder: str) -> DataFrame:
    return R.home_away_overturns(T.game_ledger(spark, folder), T.challenge_log(spark, folder))


def team_challenges_per_game(spark: SparkSession, folder: str) -> DataFrame:
    return R.team_challenges_per_game(
        T.teams(spark, folder), T.game_ledger(spark, folder), T.challenge_log(spark, folder)
    )


def store_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    return R.store_integrity_check(T.game_ledger(spark, folder), T.challenge_log(spark, folder))


# Landed play-by-play -----------------------------------------------------

def play_by_play_scan(spark: SparkSession, folder: str) -> DataFrame:
    return L.landing_status(T.game_feeds(spark, folder))


def first_valid_feed_per_game(spark: SparkSession, folder: str) -> DataFrame:
    return L.first_valid_feed_per_game(T.game_feeds(spark, folder))


def play_events_flatten(spark: SparkSession, folder: str) -> DataFrame:
    return L.play_events_flatten(T.game_feeds(spark, folder))


def pitch_filter(spark: SparkSession, folder: str) -> DataFrame:
    return L.pitch_filter(T.game_feeds(spark, folder))


def review_filter(spark: SparkSession, folder: str) -> DataFrame:
    return L.review_filter(T.game_feeds(spark, folder))


def challenge_extract(spark: SparkSession, folder: str) -> DataFrame:
    return L.challenge_extract(T.game_feeds(spark, folder))


def first_row_per_key(spark: SparkSession, folder: str) -> DataFrame:
    return L.first_row_per_key(T.game_feeds(spark, folder))


def duplicate_feed_report(spark: SparkSession, folder: str) -> DataFrame:
    return L.duplicate_feed_report(T.game_feeds(spark, folder))


def live_game_state(spark: SparkSession, folder: str) -> DataFrame:
    return L.live_game_state(T.game_feeds(spark, folder))


def challenge_count_context(spark: SparkSession, folder: str) -> DataFrame:
    return L.challenge_count_context(T.game_feeds(spark, folder))


def role_success_by_count(spark: SparkSession, folder: str) -> DataFrame:
    return L.role_success_by_count(T.game_feeds(spark, folder))


def feed_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    return FP.feed_field_profile(T.game_feeds(spark, folder))


def challenge_stakes(spark: SparkSession, folder: str) -> DataFrame:
    return ST.challenge_stakes(T.game_feeds(spark, folder))


def challenges_run_out(spark: SparkSession, folder: str, half_width: float = 0.83, allowed: int = 2) -> DataFrame:
    return ST.challenges_run_out(T.game_feeds(spark, folder), G.schedule_filter(T.schedule_pages(spark, folder)),
                                 T.teams(spark, folder), half_width, allowed)


def called_zone_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return ST.called_zone_by_month(T.game_feeds(spark, folder), G.schedule_filter(T.schedule_pages(spark, folder)))


def leaderboard_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    return L.leaderboard_rebuild(T.game_feeds(spark, folder), T.teams(spark, folder))


def called_pitch_usage(spark: SparkSession, folder: str, half_width: float = 0.83) -> DataFrame:
    return L.called_pitch_usage(T.game_feeds(spark, folder), G.schedule_filter(T.schedule_pages(spark, folder)),
                                T.teams(spark, folder), half_width)


def challenge_revisions(spark: SparkSession, folder: str) -> DataFrame:
    return L.challenge_revisions(T.game_feeds(spark, folder), T.challenge_log(spark, folder))


# Schedule and the ingest batch -------------------------------------------

def schedule_scan(spark: SparkSession, folder: str) -> DataFrame:
    return G.schedule_scan(T.schedule_pages(spark, folder))


def schedule_flatten(spark: SparkSession, folder: str) -> DataFrame:
    return G.schedule_flatten(T.schedule_pages(spark, folder))


def schedule_filter(spark: SparkSession, folder: str, start=SEASON[0], end=SEASON[1]) -> DataFrame:
    return G.schedule_filter(T.schedule_pages(spark, folder), start, end)


def schedule_relisted_games(spark: SparkSession, folder: str) -> DataFrame:
    return G.schedule_relisted_games(T.schedule_pages(spark, folder))


def new_games(spark: SparkSession, folder: str, start=SEASON[0], end=SEASON[1]) -> DataFrame:
    return G.new_games(T.schedule_pages(spark, folder), T.game_ledger(spark, folder), start, end)


def game_rejects(spark: SparkSession, folder: str, start=SEASON[0], end=SEASON[1]) -> DataFrame:
    """The table of rejected games after a range ingest has recorded its own."""
    wh = existing_warehouse(spark, folder, "game-rejects", with_challenges=False)
    P.RangeIngest(spark, _landed(spark, folder), wh, start, end, _run_time(end)).prepare().write_rejects()
    return wh.table("game_rejects").drop("rejected_at")


def ledger_gaps(spark: SparkSession, folder: str, as_of=SEASON[1]) -> DataFrame:
    return G.ledger_gaps(T.schedule_pages(spark, folder), T.game_ledger(spark, folder),
                         T.game_feeds(spark, folder), as_of)


def late_feed_arrivals(spark: SparkSession, folder: str, min_lag: int = 2) -> DataFrame:
    return G.late_feed_arrivals(T.schedule_pages(spark, folder), T.game_feeds(spark, folder), min_lag)


def challenge_conform(spark: SparkSession, folder: str, start=SEASON[0], end=SEASON[1]) -> DataFrame:
    return G.challenge_conform(T.schedule_pages(spark, folder), T.game_feeds(spark, folder), start, end)


def challenges_union(spark: SparkSession, folder: str, start=SEASON[0], end=SEASON[1]) -> DataFrame:
    return G.challenges_union(T.schedule_pages(spark, folder), T.game_feeds(spark, folder), start, end)


def challenges_with_game_date(spark: SparkSession, folder: str, start=SEASON[0],
                              end=SEASON[1]) -> DataFrame:
    return G.ingest_batch(T.schedule_pages(spark, folder), T.game_ledger(spark, folder),
                          T.game_feeds(spark, folder), start, end)


def ingest_summary(spark: SparkSession, folder: str, start=SEASON[0], end=SEASON[1]) -> DataFrame:
    return G.ingest_summary(T.schedule_pages(spark, folder), T.game_ledger(spark, folder),
                            T.game_feeds(spark, folder), start, end)


# Leaderboards ------------------------------------------------------------

def latest_pull_day(spark: SparkSession, folder: str, year: int = S.LEADERBOARD_YEAR):
    """The most recent pull day among in-scope files (a one-row aggregate)."""
    from .sources.leaderboard import in_scope

    row = in_scope(T.leaderboard_files(spark, folder), year).agg(F.max("pulled_date")).first()
    return row[0] if row and row[0] is not None else S.SEASON_END


def leaderboard_scan(spark: SparkSession, folder: str, year: int = S.LEADERBOARD_YEAR) -> DataFrame:
    return LB.leaderboard_scan(T.leaderboard_files(spark, folder), year)


def leaderboard_headers(spark: SparkSession, folder: str, year: int = S.LEADERBOARD_YEAR) -> DataFrame:
    return LB.leaderboard_headers(T.leaderboard_files(spark, folder), year)


def leaderboard_conform(spark: SparkSession, folder: str, year: int = S.LEADERBOARD_YEAR) -> DataFrame:
    return LB.leaderboard_conform(T.leaderboard_files(spark, folder), year)


def leaderboard_stamp(spark: SparkSession, folder: str, as_of=None,
                      year: int = S.LEADERBOARD_YEAR) -> DataFrame:
    as_of = as_of or latest_pull_day(spark, folder, year)
    return LB.leaderboard_stamp(T.leaderboard_files(spark, folder), as_of, year)


def leaderboard_rejects(spark: SparkSession, folder: str, as_of=None,
                        year: int = S.LEADERBOARD_YEAR) -> DataFrame:
    as_of = as_of or latest_pull_day(spark, folder, year)
    return LB.leaderboard_rejects(T.leaderboard_files(spark, folder), as_of, year)


def leaderboard_union(spark: SparkSession, folder: str, as_of=None,
                      year: int = S.LEADERBOARD_YEAR) -> DataFrame:
    as_of = as_of or latest_pull_day(spark, folder, year)
    return LB.leaderboard_union(T.leaderboard_files(spark, folder), as_of, year)


def leaderboard_counts(spark: SparkSession, folder: str, as_of=None,
                       year: int = S.LEADERBOARD_YEAR) -> DataFrame:
    as_of = as_of or latest_pull_day(spark, folder, year)
    return LB.leaderboard_counts(T.leaderboard_files(spark, folder), as_of, year)


def leaderboard_append(spark: SparkSession, folder: str, as_of=None,
                       year: int = S.LEADERBOARD_YEAR, stored: DataFrame | None = None) -> DataFrame:
    """Appends the as_of snapshot to a table holding ``stored`` and returns the rows that this added.

    The day is part of the key, so that earlier days' rows make no difference.
    """
    as_of = as_of or latest_pull_day(spark, folder, year)
    wh = Warehouse(spark, fresh_folder(spark, "leaderboard-append")).load_existing(leaderboard=stored)
    wh.insert_new("savant_leaderboard", LB.snapshot_rows(T.leaderboard_files(spark, folder), as_of, year).checkpoint())
    return wh.written("savant_leaderboard")


def leaderboard_backfill_rows(spark: SparkSession, folder: str,
                              year: int = S.LEADERBOARD_YEAR) -> DataFrame:
    """Every pull day's snapshot, computed in one pass (the day is part of the key)."""
    return LB.snapshot_rows(T.leaderboard_files(spark, folder), None, year)


def leaderboard_changes(spark: SparkSession, folder: str, year: int = S.LEADERBOARD_YEAR) -> DataFrame:
    return LB.leaderboard_changes(leaderboard_backfill_rows(spark, folder, year))


def leaderboard_latest(spark: SparkSession, folder: str, year: int = S.LEADERBOARD_YEAR) -> DataFrame:
    return LB.leaderboard_latest(leaderboard_backfill_rows(spark, folder, year))


def leaderboard_reconcile(spark: SparkSession, folder: str, year: int = S.LEADERBOARD_YEAR,
                          as_of=S.SEASON_END) -> DataFrame:
    return LB.leaderboard_reconcile(T.challenge_log(spark, folder),
                                    leaderboard_backfill_rows(spark, folder, year), as_of)


# Jobs that write: each runs against a fresh warehouse in the shared folder that
# adopts the ledger and challenge table that earlier runs left behind, and returns the table it is about as read back after the run.

def _run_time(day) -> dt.datetime:
    """The job's time: 08:00 on the morning after ``day``, as the daily schedule runs."""
    return dt.datetime.combine(day + dt.timedelta(days=1), dt.time(8, 0))


def existing_warehouse(spark: SparkSession, folder: str, label: str,
                       with_challenges: bool = True, with_ledger: bool = True) -> Warehouse:
    wh = Warehouse(spark, fresh_folder(spark, label))
    return wh.load_existing(
        games=T.game_ledger(spark, folder) if with_ledger else None,
        challenges=T.challenge_log(spark, folder) if with_challenges else None,
    )


def _landed(spark: SparkSession, folder: str) -> Landed:
    return Landed(T.schedule_pages(spark, folder), T.game_feeds(spark, folder))


def create_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create the tables over a warehouse that already holds data.

    The warehouse adopts the folder's ledger and challenge table, then table
    creation runs again; the row count of each keyed table shows that the
    existing rows survived (missing tables are created empty).
    """
    wh = existing_warehouse(spark, folder, "create-tables").create_tables()
    return wh.row_counts()


def ingest_range(spark: SparkSession, folder: str, start=SEASON[0], end=SEASON[1],
                 collected_at: dt.datetime | None = None) -> DataFrame:
    wh = existing_warehouse(spark, folder, "ingest-range")
    P.ingest_range(spark, _landed(spark, folder), wh, start, end, collected_at or _run_time(end))
    return wh.challenges()


def ingest_season_to_date(spark: SparkSession, folder: str, as_of=None,
                          collected_at: dt.datetime | None = None) -> DataFrame:
    as_of = as_of or dt.date.today()
    wh = existing_warehouse(spark, folder, "ingest-season")
    P.ingest_season_to_date(spark, _landed(spark, folder), wh, as_of,
                            collected_at or _run_time(as_of))
    return wh.challenges()


def next_collection_day(spark: SparkSession, folder: str) -> dt.date:
    """The as_of date whose previous day is the first day after the ledger's coverage."""
    latest = T.game_ledger(spark, folder).agg(F.max("game_date")).first()[0]
    return (latest or S.OPENING_DAY - dt.timedelta(days=1)) + dt.timedelta(days=2)


def ingest_previous_day(spark: SparkSession, folder: str, as_of=None,
                        collected_at: dt.datetime | None = None) -> DataFrame:
    as_of = as_of or next_collection_day(spark, folder)
    wh = existing_warehouse(spark, folder, "ingest-day")
    P.ingest_previous_day(spark, _landed(spark, folder), wh, as_of,
                          collected_at or _run_time(as_of))
    return wh.challenges()


def ingest_catch_up(spark: SparkSession, folder: str, as_of=S.SEASON_END + dt.timedelta(days=1),
                    collected_at: dt.datetime | None = None) -> DataFrame:
    wh = existing_warehouse(spark, folder, "ingest-catch-up")
    failed = P.ingest_catch_up(spark, _landed(spark, folder), wh, as_of, collected_at or _run_time(as_of))
    for day, error in failed.items():
        log.error("Games of %s were not collected: %s", day, str(error).splitlines()[0])
    return wh.games().drop("collected_at")


def recollect_games(spark: SparkSession, folder: str,
                    collected_at: dt.datetime = _run_time(S.SEASON_END)) -> DataFrame:
    """The challenge table after games with newer feeds or lost challenges were collected anew."""
    wh = existing_warehouse(spark, folder, "recollect-before")
    return PR.recollect_games(spark, T.game_feeds(spark, folder), wh, fresh_folder(spark, "recollect"),
                              collected_at).challenges()


def games_append(spark: SparkSession, folder: str, start=SEASON[0], end=SEASON[1],
                 collected_at: dt.datetime | None = None) -> DataFrame:
    """The ledger after a range ingest's append of accepted new games."""
    wh = existing_warehouse(spark, folder, "games-append")
    run = P.RangeIngest(spark, _landed(spark, folder), wh, start, end,
                        collected_at or _run_time(end)).prepare()
    run.write_ledger()
    return wh.games()


def challenges_append(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """The challenge table after inserting every listed game's batch, stored keys kept."""
    wh = existing_warehouse(spark, folder, "challenges-append", with_ledger=False)
    pages, feeds = T.schedule_pages(spark, folder), T.game_feeds(spark, folder)
    games = G.schedule_filter(pages, start, end).select("game_pk", "game_date")
    docs = G.accepted_documents(games, feeds, dedupe=True)
    batch = G.conformed(explode_reviews(docs, "reviews", ["game_pk", "game_date"])).checkpoint()
    wh.insert_new("abs_challenges", batch)
    return wh.challenges()


def leaderboard_snapshot(spark: SparkSession, folder: str, as_of=None,
                         year: int = S.LEADERBOARD_YEAR) -> DataFrame:
    as_of = as_of or latest_pull_day(spark, folder, year)
    wh = Warehouse(spark, fresh_folder(spark, "leaderboard-snapshot")).create_tables()
    PL.leaderboard_snapshot(spark, T.leaderboard_files(spark, folder), wh, as_of, year)
    return wh.leaderboard().where(F.col("pulled_date") == F.lit(as_of))


def leaderboard_backfill(spark: SparkSession, folder: str, year: int = S.LEADERBOARD_YEAR) -> DataFrame:
    wh = Warehouse(spark, fresh_folder(spark, "leaderboard-backfill")).create_tables()
    PL.leaderboard_backfill(spark, T.leaderboard_files(spark, folder), wh, year)
    return wh.leaderboard()


def daily_refresh(spark: SparkSession, folder: str, as_of=None,
                  collected_at: dt.datetime | None = None) -> DataFrame:
    """The daily job on a warehouse holding the landed ledger and challenges.

    The default as_of is the latest leaderboard pull day, so the run both
    ingests a day of games and takes a snapshot.
    """
    as_of = as_of or latest_pull_day(spark, folder)
    wh = existing_warehouse(spark, folder, "daily")
    return PD.daily_refresh(spark, _landed(spark, folder), T.leaderboard_files(spark, folder), wh,
                            as_of, collected_at or _run_time(as_of - dt.timedelta(days=1)))


# Models ------------------------------------------------------------------

def overturn_model(spark: SparkSession, folder: str) -> DataFrame:
    return M.overturn_model(T.challenge_log(spark, folder))


def challenger_shrunk_rates(spark: SparkSession, folder: str) -> DataFrame:
    return M.challenger_shrunk_rates(T.challenge_log(spark, folder))


# Leaderboard against stored challenges ---------------------------------------

def _latest_board(spark: SparkSession, folder: str, year: int = S.LEADERBOARD_YEAR) -> DataFrame:
    return LB.leaderboard_latest(leaderboard_backfill_rows(spark, folder, year),
                                 LB.LATEST_COLUMNS + ("total_vs_expected",))


def leaderboard_player_link(spark: SparkSession, folder: str, year: int = S.LEADERBOARD_YEAR) -> DataFrame:
    return LK.leaderboard_player_link(_latest_board(spark, folder, year), T.challenge_log(spark, folder),
                                      T.teams(spark, folder), T.game_ledger(spark, folder))


def expected_overturns_estimate(spark: SparkSession, folder: str,
                                year: int = S.LEADERBOARD_YEAR) -> DataFrame:
    return LK.expected_overturns_estimate(T.challenge_log(spark, folder),
                                          _latest_board(spark, folder, year))
