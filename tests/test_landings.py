"""Feed, schedule and leaderboard queries against a plain-Python reading of the rules."""

import datetime as dt

import pytest

from pitchreview import catalog

from . import brute
from .compare import assert_same_rows, rows_of, spark_rows
from .conftest import scale_folder

SEASON = (dt.date(2026, 3, 26), dt.date(2026, 9, 27))
CHALLENGE = ["game_pk", "at_bat_index", "pitch_index", "inning", "half_inning", "batter_id",
             "batter_name", "pitcher_id", "pitcher_name", "challenging_team", "challenger_id",
             "challenger_name", "original_call", "is_overturned", "px", "pz", "sz_top", "sz_bot",
             "zone", "pitch_type"]


def _spark(spark, name, folder, columns, **kw):
    df = getattr(catalog, name)(spark, folder, **kw)
    cols, _ = spark_rows(df.limit(0))
    return rows_of(df.select(*columns).toPandas(), columns)


def _expected(dicts, columns):
    import pandas as pd
    return rows_of(pd.DataFrame([{c: d[c] for c in columns} for d in dicts], columns=columns), columns)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return scale_folder(request.param)


def test_play_by_play_scan(spark, folder):
    cols = ["feed_id", "game_pk", "status", "n_plays"]
    assert_same_rows(_spark(spark, "play_by_play_scan", folder, cols),
                     _expected(brute.landings(folder), cols))


def test_first_valid_feed_per_game(spark, folder):
    rows = brute.landings(folder)
    chosen = brute.chosen_landing(rows)
    exp = [{"game_pk": pk, "feed_id": f["feed_id"],
            "n_landings": sum(r["game_pk"] == pk for r in rows),
            "n_valid": sum(r["game_pk"] == pk and r["status"] == "valid" for r in rows)}
           for pk, f in chosen.items()]
    cols = ["game_pk", "feed_id", "n_landings", "n_valid"]
    assert_same_rows(_spark(spark, "first_valid_feed_per_game", folder, cols), _expected(exp, cols))


def test_challenge_extract(spark, folder):
    exp = [{"feed_id": f["feed_id"], "game_pk": f["game_pk"], **r}
           for f in brute.landings(folder) if f["status"] == "valid"
           for r in brute.reviewed_rows(f["doc"])]
    cols = ["feed_id", "play_pos", "event_pos"] + CHALLENGE
    assert_same_rows(_spark(spark, "challenge_extract", folder, cols), _expected(exp, cols))


def test_first_row_per_key(spark, folder):
    best = {}
    for f in brute.landings(folder):
        if f["status"] != "valid":
            continue
        for r in brute.reviewed_rows(f["doc"]):
            key = (f["game_pk"], r["at_bat_index"], r["pitch_index"])
            order = (f["landed_at"], f["feed_id"], r["play_pos"], r["event_pos"])
            if key not in best or order < best[key][0]:
                best[key] = (order, {"feed_id": f["feed_id"], "game_pk": f["game_pk"], **r})
    cols = ["feed_id"] + CHALLENGE
    assert_same_rows(_spark(spark, "first_row_per_key", folder, cols),
                     _expected([v for _, v in best.values()], cols))


def test_duplicate_feed_report(spark, folder):
    by_game = {}
    for f in brute.load(folder, "game_feeds"):
        by_game.setdefault(f["game_pk"], []).append(f)
    exp = [{"game_pk": pk, "n_landings": len(fs),
            "n_distinct_bodies": len({f["body"] for f in fs if f["body"] is not None})}
           for pk, fs in by_game.items() if len(fs) >= 2]
    cols = ["game_pk", "n_landings", "n_distinct_bodies"]
    assert_same_rows(_spark(spark, "duplicate_feed_report", folder, cols), _expected(exp, cols))


def test_schedule_queries(spark):
    folder = scale_folder("sf0.01")
    listed = brute.listings(folder)
    cols = ["page_id", "date_pos", "game_pos", "game_pk", "game_date", "home_team_id",
            "away_team_id", "home_team", "away_team", "status"]
    assert_same_rows(_spark(spark, "schedule_flatten", folder, cols), _expected(listed, cols))
    first = brute.earliest(listed)
    cols = ["game_pk", "game_date", "home_team_id", "away_team_id", "home_team", "away_team"]
    assert_same_rows(_spark(spark, "schedule_filter", folder, cols), _expected(first.values(), cols))


def test_unreadable_schedule_page_fails(spark):
    with pytest.raises(Exception, match="unreadable schedule page"):
        catalog.schedule_scan(spark, scale_folder("odd")).collect()


def test_challenges_with_game_date(spark):
    folder = scale_folder("sf0.01")
    exp = brute.ingest_batch(folder, *SEASON)
    cols = ["game_date"] + CHALLENGE
    assert_same_rows(_spark(spark, "challenges_with_game_date", folder, cols), _expected(exp, cols))


def test_leaderboard_backfill(spark, folder):
    exp = list(brute.leaderboard_backfill(folder).values())
    cols = ["pulled_date", "challenge_type"] + brute.WANTED
    assert_same_rows(_spark(spark, "leaderboard_backfill", folder, cols), _expected(exp, cols))


def test_leaderboard_rejects(spark, folder):
    files = [f for f in brute.load(folder, "leaderboard_files") if f["year"] == 2026]
    days = sorted({f["pulled_date"] for f in files})
    for day in days:
        exp = []
        for f in files:
            if f["pulled_date"] != day or f["level"] != "mlb" or f["game_type"] != "regular":
                continue
            reason, detail, _ = brute.conform_file(f["csv_text"])
            if reason:
                exp.append({"file_id": f["file_id"], "challenge_type": f["challenge_type"],
                            "reason": reason, "detail": detail})
        cols = ["file_id", "challenge_type", "reason", "detail"]
        assert_same_rows(_spark(spark, "leaderboard_rejects", folder, cols, as_of=day),
                         _expected(exp, cols))
