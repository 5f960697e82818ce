"""Jobs that write: repeatable, order-safe, and equal to the batch they describe."""

import datetime as dt
import os
import tempfile
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pitchreview import catalog
from pitchreview import schemas as S
from pitchreview.operators import games
from pitchreview.plans.daily import daily_refresh
from pitchreview.plans.warehouse import Warehouse
from pitchreview.sources import landed as T

from . import brute
from .compare import assert_same_rows, rows_of
from .conftest import scale_folder

SEASON = (dt.date(2026, 3, 26), dt.date(2026, 9, 27))
AT = dt.datetime(2026, 9, 28, 8, 0)


def fresh(spark, folder=None, seed=True) -> Warehouse:
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-", dir=os.environ.get("TMPDIR", "/tmp")))
    if seed:
        return wh.load_existing(games=T.game_ledger(spark, folder),
                                challenges=T.challenge_log(spark, folder))
    return wh.create_tables()


def keys(df):
    return {tuple(r) for r in df.select(*S.CHALLENGE_KEY).collect()}


def same_rows(a, b):
    cols = a.columns
    assert_same_rows(rows_of(a.toPandas(), cols), rows_of(b.select(*cols).toPandas(), cols))


def contained(small, big):
    cols = small.columns
    have = set(rows_of(big.select(*cols).toPandas(), cols))
    return all(r in have for r in rows_of(small.toPandas(), cols))


def test_snapshot_adds_only_names_not_stored_for_the_day(spark, sf001):
    rows = catalog.leaderboard_append(spark, sf001)
    day = {r[0] for r in rows.select("pulled_date").distinct().collect()}
    same_rows(rows, catalog.leaderboard_snapshot(spark, sf001))
    stored = rows.where("challenge_type = 'batter'").withColumn("n_challenges", F.lit(0))
    added = catalog.leaderboard_append(spark, sf001, stored=stored)
    assert len(day) == 1 and added.count() > 0
    same_rows(added, rows.where("challenge_type != 'batter'"))
    assert catalog.leaderboard_append(spark, sf001, stored=rows).count() == 0


def test_rejected_games_are_recorded(spark, sf001):
    rows = catalog.game_rejects(spark, sf001)
    assert rows.count() > 0
    same_rows(rows, games.game_rejects(T.schedule_pages(spark, sf001), T.game_ledger(spark, sf001),
                                       T.game_feeds(spark, sf001), *SEASON))


def test_stored_rows_are_read_in_place(spark, sf001):
    wh = fresh(spark, sf001)
    assert wh.challenges().count() == T.challenge_log(spark, sf001).count()
    assert spark.read.schema(S.CHALLENGES).parquet(wh.path("abs_challenges")).count() == 0


def test_games_of_any_season_are_appended(spark, sf0001):
    moved = tempfile.mkdtemp(prefix="moved-")
    pages = spark.read.parquet(f"{sf0001}/schedule_pages.parquet")
    pages.withColumn("body", F.replace("body", F.lit("2026-"), F.lit("2031-"))).write.parquet(f"{moved}/schedule_pages.parquet")
    for name in ("game_feeds", "challenge_log"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{moved}/{name}.parquet")
    assert keys(catalog.challenges_append(spark, moved)) == keys(catalog.challenges_append(spark, sf0001))


@pytest.mark.parametrize("body", ["<html>", '{"dates": []} <html>oops', '{"dates": []}, {}', "", "null", None])
def test_counting_schedule_pages_fails_on_an_unreadable_one(spark, sf0001, body):
    pages = T.schedule_pages(spark, sf0001)
    with pytest.raises(Exception, match="unreadable schedule page"):
        games.schedule_scan(pages.withColumn("body", F.lit(body).cast("string"))).count()


def stored_and(folder, start, end):
    """The stored challenges and those that a range ingest adds, in table order."""
    rows = brute.load(folder, "challenge_log") + brute.ingest_batch(folder, start, end)
    return rows_of(pd.DataFrame(rows, columns=S.CHALLENGE_COLUMNS), list(S.CHALLENGE_COLUMNS))


def busiest_day(folder):
    """A day with several new games whose challenges are not stored yet."""
    return Counter(r["game_date"] for r in brute.ingest_batch(folder, *SEASON)).most_common(1)[0][0]


def test_previous_day_takes_that_day(spark, sf001):
    day = busiest_day(sf001)
    found = catalog.ingest_previous_day(spark, sf001, day + dt.timedelta(days=1))
    expected = stored_and(sf001, day, day)
    assert len(expected) > len(brute.load(sf001, "challenge_log"))
    assert_same_rows(rows_of(found.toPandas(), list(S.CHALLENGE_COLUMNS)), expected)


def test_season_to_date_ends_with_the_given_day(spark, sf001):
    day = busiest_day(sf001)
    found = catalog.ingest_season_to_date(spark, sf001, day)
    expected = stored_and(sf001, SEASON[0], day)
    assert len(expected) < len(stored_and(sf001, *SEASON))
    assert_same_rows(rows_of(found.toPandas(), list(S.CHALLENGE_COLUMNS)), expected)


def test_daily_refresh_adds_a_day_to_each_table(spark, sf001):
    day = catalog.latest_pull_day(spark, sf001)
    before = day - dt.timedelta(days=1)
    counts = {r.table_name: r.n_rows for r in catalog.daily_refresh(spark, sf001).collect()}
    games = brute.new_games(sf001, before, before)
    assert counts == {
        "games": len(brute.load(sf001, "game_ledger")) + len(games.keys() & brute.chosen_landing(brute.landings(sf001)).keys()),
        "abs_challenges": len(stored_and(sf001, before, before)),
        "savant_leaderboard": sum(k[0] == day for k in brute.leaderboard_backfill(sf001)),
    }


def test_results_do_not_depend_on_partitioning(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = rows_of(catalog.first_row_per_key(spark, sf001).toPandas(), list(S.EXTRACTED_COLUMNS) + ["feed_id"])
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        seven = rows_of(catalog.first_row_per_key(spark, sf001).toPandas(), list(S.EXTRACTED_COLUMNS) + ["feed_id"])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(one, seven)


def test_create_tables_keeps_existing_rows(spark, sf001):
    counts = {r.table_name: r.n_rows for r in catalog.create_tables(spark, sf001).collect()}
    ledger = T.game_ledger(spark, sf001).select("game_pk").distinct().count()
    stored = T.challenge_log(spark, sf001).select(*S.CHALLENGE_KEY).distinct().count()
    assert counts == {"games": ledger, "abs_challenges": stored, "savant_leaderboard": 0}


def test_catch_up_over_unreadable_schedule_writes_nothing_and_goes_on(spark):
    odd = scale_folder("odd")
    games = catalog.ingest_catch_up(spark, odd)
    ledger = T.game_ledger(spark, odd).select("game_pk").distinct()
    assert {r.game_pk for r in games.collect()} == {r.game_pk for r in ledger.collect()}
