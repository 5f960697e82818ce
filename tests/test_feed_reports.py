"""Events, counts and reports drawn from feeds, against a plain-Python reading of the same documents."""

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pitchreview import catalog
from pitchreview.operators import games
from pitchreview.operators.landings import landing_status
from pitchreview.sources import landed as T

from . import brute
from .compare import assert_same_rows, spark_rows
from .conftest import scale_folder
from .test_landings import CHALLENGE, SEASON


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return scale_folder(request.param)


def check(frame, columns, expected):
    """Compares the named columns of a result with expected tuples."""
    assert_same_rows(spark_rows(frame.select(*columns))[1],
                     [tuple(_plain(v) for v in row) for row in expected])


def _plain(v):
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime.combine(v, dt.time())
    return float(v) if isinstance(v, int) and not isinstance(v, bool) else v


def events(folder):
    for feed in brute.landings(folder):
        if feed["status"] == "valid":
            for i, play in enumerate(feed["doc"].get("allPlays") or []):
                for j, event in enumerate(play.get("playEvents") or []):
                    yield feed, i, play, j, event


def newest(folder):
    return brute.chosen_landing(brute.landings(folder), latest=True, played=True)


def keys_of(review):
    return len(review) if isinstance(review, dict) else None


def test_play_events(spark, folder):
    columns = ["feed_id", "play_pos", "event_pos", "at_bat_index", "half_inning", "batter_id", "event_type",
               "event_index", "review_keys"]
    check(catalog.play_events_flatten(spark, folder), columns, [
        (f["feed_id"], i, j, p["atBatIndex"], p["about"]["halfInning"], p["matchup"]["batter"].get("id"),
         e.get("type"), e.get("index"), keys_of(e.get("reviewDetails"))) for f, i, p, j, e in events(folder)])


def test_pitches_and_reviews(spark, folder):
    pitches = [(f["feed_id"], i, j, e.get("index"), e.get("reviewDetails"))
               for f, i, _, j, e in events(folder) if e.get("type") == "pitch"]
    columns = ["feed_id", "play_pos", "event_pos", "event_index"]
    check(catalog.pitch_filter(spark, folder), columns, [p[:4] for p in pitches])
    check(catalog.review_filter(spark, folder), columns + ["review_keys"],
          [(*p[:4], keys_of(p[4])) for p in pitches if keys_of(p[4])])


def test_count_context(spark, folder):
    cells = defaultdict(list)
    for feed in brute.chosen_landing(brute.landings(folder)).values():
        for r in brute.first_per_key(brute.reviewed_rows(feed["doc"])):
            count = r["count"] or {}
            cells[count.get("balls"), count.get("strikes")].append(r["is_overturned"] is True)
    check(catalog.challenge_count_context(spark, folder), ["balls", "strikes", "n", "n_overturned", "rate"],
          [(*k, len(v), sum(v), sum(v) / len(v)) for k, v in cells.items()])


def test_revisions(spark, folder):
    stored = {(r["game_pk"], r["at_bat_index"], r["pitch_index"]): (r["is_overturned"], r["original_call"])
              for r in brute.load(folder, "challenge_log")}
    expected = []
    for game, feed in brute.chosen_landing(brute.landings(folder), latest=True).items():
        for r in brute.first_per_key(brute.reviewed_rows(feed["doc"])):
            key, fresh = (game, r["at_bat_index"], r["pitch_index"]), (r["is_overturned"], r["original_call"])
            if key in stored and stored[key] != fresh:
                expected.append((*key, stored[key][0], fresh[0], feed["feed_id"]))
    check(catalog.challenge_revisions(spark, folder),
          ["game_pk", "at_bat_index", "pitch_index", "stored_overturned", "fresh_overturned", "feed_id"], expected)


def test_rebuilt_leaderboards(spark, folder):
    rows = defaultdict(list)
    for feed in newest(folder).values():
        for r in brute.first_per_key(brute.reviewed_rows(feed["doc"])):
            rows[brute.role(r), r["challenger_id"]].append(r)
            if brute.role(r) == "batter":
                rows["batting-team", r["challenging_team"]].append(r)
    clubs = {t["team_id"]: t["team_name"] for t in brute.load(folder, "teams")}
    expected = []
    for (kind, who), rs in rows.items():
        if who is None:
            continue
        names = Counter(r["challenger_name"] for r in rs if r["challenger_name"] is not None)
        name = clubs.get(who) if kind == "batting-team" else min(
            names, key=lambda n: (-names[n], n.encode()), default=None)
        won = [r["count"] or {} for r in rs if r["is_overturned"]]
        expected.append((kind, who, name, len(rs), len(won), sum(r["is_overturned"] is False for r in rs),
                         len(won) / len(rs), sum(c.get("strikes") == 2 for c in won),
                         sum(c.get("balls") == 3 for c in won)))
    board = catalog.leaderboard_rebuild(spark, folder)
    assert expected
    check(board, board.columns, expected)


def test_called_pitches(spark):
    folder = scale_folder("sf0.01")
    games_of = brute.earliest(brute.listings(folder))
    clubs = {t["team_id"]: t["team_name"] for t in brute.load(folder, "teams")}
    cells = defaultdict(lambda: [0, 0, 0, 0])
    for game, feed in newest(folder).items():
        for play in feed["doc"]["allPlays"] if game in games_of else []:
            half = play["about"]["halfInning"]
            for e in play.get("playEvents") or []:
                call = brute._get(e, "details", "call", "description")
                if e.get("type") != "pitch" or call not in ("Called Strike", "Ball") or half not in ("top", "bottom"):
                    continue
                away = (half == "top") == (call == "Called Strike")
                pitch = e.get("pitchData") or {}
                x, z = (brute._get(pitch, "coordinates", c) for c in ("pX", "pZ"))
                top, bottom = pitch.get("strikeZoneTop"), pitch.get("strikeZoneBottom")
                wrong = None not in (x, z, top, bottom) and \
                    (abs(x) <= 0.83 and bottom <= z <= top) == (call == "Ball")
                asked = brute.is_reviewed(e)
                cell = cells[games_of[game]["away_team_id" if away else "home_team_id"], call]
                for i, flag in enumerate((True, wrong, asked, wrong and asked)):
                    cell[i] += flag
    usage = catalog.called_pitch_usage(spark, folder)
    check(usage, usage.columns, [(team, call, clubs.get(team), *c) for (team, call), c in cells.items()])


def test_conformed_batches(spark):
    folder = scale_folder("sf0.01")
    listed = brute.earliest(brute.listings(folder))
    expected = [(listed[pk]["game_date"], *[{"game_pk": pk, **r}[c] for c in CHALLENGE])
                for pk, f in brute.chosen_landing(brute.landings(folder)).items() if pk in listed
                for r in brute.reviewed_rows(f["doc"])]
    columns = ["game_date", *CHALLENGE]
    check(catalog.challenge_conform(spark, folder), columns, expected)
    check(catalog.challenges_union(spark, folder), columns, expected)


def test_gaps_and_summary(spark):
    folder = scale_folder("sf0.01")
    known = {g["game_pk"] for g in brute.load(folder, "game_ledger")}
    landed = brute.landings(folder)
    listed = brute.listings(folder)
    valid = {f["game_pk"] for f in landed if f["status"] == "valid"}
    times = Counter(f["game_pk"] for f in landed)
    check(catalog.ledger_gaps(spark, folder), ["game_pk", "game_date", "n_landings", "has_valid"],
          [(pk, g["game_date"], times[pk], pk in valid) for pk, g in brute.earliest(listed).items() if pk not in known])
    check(catalog.ingest_summary(spark, folder), ["n_found", "n_new", "n_offered"],
          [(len(listed), sum(g["game_pk"] not in known for g in listed), len(brute.ingest_batch(folder, *SEASON)))])


def test_documents_of_other_types_are_rejected(spark):
    """The documents are made up for this test, each with one fault."""
    def document(half="top", batter="A", challenger="A", kind="pitch"):
        return json.dumps({"allPlays": [{
            "atBatIndex": 0, "about": {"inning": 1, "halfInning": half},
            "matchup": {"batter": {"id": 1, "fullName": batter}, "pitcher": {"id": 2}},
            "playEvents": [{"type": kind, "index": 0, "details": {"type": {"description": "4-Seam Fastball"}},
                            "reviewDetails": {"player": {"id": 1, "fullName": challenger}}}]}]})

    bodies = [document(), document(half=7), document(batter=5), document(challenger=True), document(kind={}),
              document(batter="7"), document(batter="true"), "{'allPlays': []}", '{"allPlays": []} and more',
              '{"allPlays": []} {}', "{}", "", None, "null", "[]"]
    rows = spark.createDataFrame(list(enumerate(bodies)), "feed_id long, body string").select(
        "feed_id", F.col("feed_id").alias("game_pk"), F.lit("2026-04-01").cast("timestamp_ntz").alias("landed_at"), "body")
    check(landing_status(rows), ["feed_id", "status", "n_plays"],
          [(i, *brute.classify(b)[:2]) for i, b in enumerate(bodies)])


def test_bodies_are_not_shuffled_for_many_games(spark, monkeypatch):
    folder = scale_folder("sf0.01")
    tables = T.schedule_pages(spark, folder), T.game_ledger(spark, folder), T.game_feeds(spark, folder)
    few = [f(*tables) for f in (games.ingest_batch, games.game_rejects)]
    monkeypatch.setattr(games, "BROADCAST_GAMES", 0)
    many = [f(*tables) for f in (games.ingest_batch, games.game_rejects)]
    for a, b in zip(few, many):
        assert_same_rows(spark_rows(a)[1], spark_rows(b)[1])
        plan = b._jdf.queryExecution().optimizedPlan().toString()
        joins = [line for line in plan.splitlines() if "Join LeftSemi" in line]
        assert not joins
