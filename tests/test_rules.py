"""Hand-built inputs for the rules the jobs must follow.

Every document, CSV text and name below is made up for the test.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from pitchreview import schemas as S
from pitchreview.operators import landings as L
from pitchreview.operators import leaderboards as LB
from pitchreview.operators import reports as R
from pitchreview.operators.models import fit_beta_prior, _log_likelihood
from pitchreview.sources.leaderboard import cells

from . import brute

LANDED = dt.datetime(2026, 4, 2, 1, 0)


def feeds(spark, bodies):
    rows = [(i + 1, 100 + i if pk is None else pk, LANDED + dt.timedelta(minutes=i), b)
            for i, (pk, b) in enumerate(bodies)]
    return spark.createDataFrame(rows, "feed_id bigint, game_pk bigint, landed_at timestamp_ntz, body string")


def play(ab, events, about=True, inning=1):
    p = {"atBatIndex": ab, "matchup": {"batter": {"id": 11, "fullName": "Bo Reed"},
                                       "pitcher": {"id": 21, "fullName": "Pat Lune"}},
         "playEvents": events}
    if about:
        p["about"] = {"inning": inning, "halfInning": "top"}
    return p


FULL_REVIEW = {"challengeTeamId": 102, "isOverturned": True, "player": {"id": 11, "fullName": "Bo Reed"}}
DOC = {"allPlays": [play(0, [
    {"type": "action", "index": 0, "reviewDetails": {"isOverturned": True}},
    {"type": "pitch", "index": 1},
    {"type": "pitch", "index": 2, "reviewDetails": {}},
    {"type": "pitch", "index": 3,
     "details": {"call": {"description": "Ball"}, "type": {"description": "Slider"}},
     "pitchData": {"strikeZoneTop": 3.4, "strikeZoneBottom": 1.6, "zone": 14,
                   "coordinates": {"pX": 0.9, "pZ": 1.5}},
     "reviewDetails": FULL_REVIEW},
    {"type": "pitch", "index": 4, "reviewDetails": {"other": 1}},
    {"type": "pitch", "index": 5, "reviewDetails": None},
    {"type": "Pitch", "index": 6, "reviewDetails": FULL_REVIEW},
])]}


def test_reviews_and_positions(spark):
    rows = L.challenge_extract(feeds(spark, [(None, json.dumps(DOC))])).orderBy("event_pos").collect()
    assert [r.pitch_index for r in rows] == [3, 4]
    first, second = rows
    assert first.is_overturned is True and first.challenger_id == 11 and first.px == 0.9
    assert first.original_call == "Ball" and first.zone == 14 and first.event_pos == 3
    assert second.is_overturned is None and second.challenger_id is None and second.px is None


def test_status_of_bad_bodies(spark):
    bodies = [
        (1, None), (2, ""), (3, "<html><head><title>502 Bad Gateway</title></head></html>"),
        (4, json.dumps(DOC)[:50]), (5, "{}"), (6, '{"allPlays": []}'),
        (7, json.dumps({"allPlays": [play("7", [])]})),
        (8, json.dumps({"allPlays": [play(0, [], about=False)]})),
        (9, json.dumps({"allPlays": [play(0, [{"type": "pitch", "reviewDetails": FULL_REVIEW}])]})),
        (10, json.dumps({"allPlays": [play(0, [{"type": "pitch", "index": 0, "reviewDetails": {}}])]})),
        (11, "[1, 2]"), (12, '{"allPlays": []}, {}'), (13, '{"allPlays": []}]} trailing'), (14, ' \n{"allPlays": []}\n '),
        (15, json.dumps({"allPlays": [play("7", [])]}) + ", {}"), (16, '{"allPlays": []} <html>oops'), (17, "{}, null"),
    ]
    got = {r.game_pk: (r.status, r.n_plays) for r in L.landing_status(feeds(spark, bodies)).collect()}
    assert got == {
        1: ("missing", None), 2: ("unparsable", None), 3: ("unparsable", None),
        4: ("unparsable", None), 5: ("valid", 0), 6: ("valid", 0), 7: ("invalid", 1),
        8: ("invalid", 1), 9: ("invalid", 1), 10: ("valid", 1), 11: ("unparsable", None),
        12: ("unparsable", None), 13: ("unparsable", None), 14: ("valid", 0), 15: ("unparsable", None),
        16: ("unparsable", None), 17: ("unparsable", None),
    }
    assert got == {pk: brute.classify(body)[:2] for pk, body in bodies}


def test_first_reviewed_pitch_per_key_wins(spark):
    dup = {"allPlays": [
        play(0, [{"type": "pitch", "index": 1, "reviewDetails": dict(FULL_REVIEW, isOverturned=False)}]),
        play(0, [{"type": "pitch", "index": 1, "reviewDetails": FULL_REVIEW}]),
    ]}
    rows = L.first_landing_reviews(feeds(spark, [(7, json.dumps(dup))])).collect()
    assert [c.is_overturned for c in rows[0].reviews] == [False]


def test_earliest_valid_landing_is_used(spark):
    late_good = json.dumps(DOC)
    bad = json.dumps({"allPlays": [play(0, [], about=False)]})
    other = json.dumps({"allPlays": []})
    df = feeds(spark, [(5, bad), (5, other), (5, late_good)])
    chosen = L.first_valid_feed_per_game(df).collect()[0]
    assert (chosen.feed_id, chosen.n_landings, chosen.n_valid) == (2, 3, 2)


def challenge_rows(spark, rows):
    cols = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in S.CHALLENGES.fields)
    full = []
    for r in rows:
        base = dict.fromkeys(S.CHALLENGE_COLUMNS)
        base.update(r)
        full.append(tuple(base[c] for c in S.CHALLENGE_COLUMNS))
    return spark.createDataFrame(full, cols)


def test_null_challenger_is_catcher(spark):
    df = challenge_rows(spark, [
        {"game_pk": 1, "at_bat_index": 0, "pitch_index": 0, "challenger_id": None, "batter_id": None},
        {"game_pk": 1, "at_bat_index": 1, "pitch_index": 0, "challenger_id": 5, "batter_id": 5, "pitcher_id": 5},
        {"game_pk": 1, "at_bat_index": 2, "pitch_index": 0, "challenger_id": 6, "batter_id": 5, "pitcher_id": 6},
    ])
    roles = [r.challenger_position for r in R.challenger_roles(df).orderBy("at_bat_index").collect()]
    assert roles == ["catcher", "batter", "pitcher"]


def test_success_rate_keeps_null_outcomes_in_denominator(spark):
    df = challenge_rows(spark, [
        {"game_pk": 1, "at_bat_index": i, "pitch_index": 0, "is_overturned": v}
        for i, v in enumerate([True, False, None])])
    assert R.success_rate(df).collect()[0].rate == 33.33
    none = challenge_rows(spark, [{"game_pk": 1, "at_bat_index": 0, "pitch_index": 0, "is_overturned": False}])
    assert R.success_rate(none).count() == 0


@pytest.mark.parametrize("k,n,text", [(1, 2, "50%"), (1, 16, "6.2%"), (2, 3, "66.7%")])
def test_role_table_formatting(spark, k, n, text):
    df = challenge_rows(spark, [
        {"game_pk": 1, "at_bat_index": i, "pitch_index": 0, "challenger_id": 9, "batter_id": 9,
         "is_overturned": i < k} for i in range(n)])
    assert R.role_success_table(df).collect()[0]["Success Rate"] == text


def test_published_figures(spark):
    # Counts that reproduce the four published percentages (invented rows).
    rows, i = [], 0
    for role, won, total in (("batter", 64, 96), ("catcher", 63, 115), ("pitcher", 2, 6)):
        for j in range(total):
            ids = {"batter": (1, 1, 2), "catcher": (3, 1, 2), "pitcher": (2, 1, 2)}[role]
            rows.append({"game_pk": 1, "at_bat_index": i, "pitch_index": 0, "challenger_id": ids[0],
                         "batter_id": ids[1], "pitcher_id": ids[2], "is_overturned": j < won})
            i += 1
    df = challenge_rows(spark, rows)
    table = {r["Position"]: r["Success Rate"] for r in R.role_success_table(df).collect()}
    assert table == {"batter": "66.7%", "catcher": "54.8%", "pitcher": "33.3%"}
    assert R.success_rate(df).collect()[0].rate == 59.45


def test_histogram_drops_nulls_and_keeps_extra_innings(spark):
    df = challenge_rows(spark, [
        {"game_pk": 1, "at_bat_index": i, "pitch_index": 0, "inning": v}
        for i, v in enumerate([1, 1, 11, None])])
    got = {(r.inning, r.n) for r in R.role_histogram(df, "inning").collect()}
    assert got == {(1, 2), (11, 1)}


def test_shares_sum_to_hundred(spark, sf001):
    from pitchreview.sources.landed import challenge_log

    shares = R.role_outcome_share(challenge_log(spark, sf001))
    for row in shares.groupBy("challenger_position").agg(F.sum("percent").alias("p")).collect():
        assert abs(row.p - 100.0) < 1e-9


def files(spark, texts, day=dt.date(2026, 5, 1)):
    rows = [(i + 1, day, 2026, t, "mlb", "regular", dt.datetime(2026, 5, 1, 8, i), text)
            for i, (t, text) in enumerate(texts)]
    return spark.createDataFrame(rows, "file_id bigint, pulled_date date, year int, challenge_type string, "
                                       "level string, game_type string, landed_at timestamp_ntz, csv_text string")


HEADER = ",".join(S.LEADERBOARD_COLUMNS)
GOOD = (" Entity_Name ,TEAM_ABBR," + ",".join(S.LEADERBOARD_COLUMNS[2:]) + ",extra\n"
        '"Reed, Bo",OTT,4,3,1,0.75,0.8,1.2,-0.4,1,0,2,1,0.5,x\n'
        '"Vale, Jo",HER,2.0,0,2,0,-1.1,-1.1,0,0,,0,0,NA,y\n')


def test_csv_conform_casts_and_missing_values(spark):
    rows = LB.leaderboard_conform(files(spark, [("batter", GOOD)])).orderBy("row_no").collect()
    assert [r.entity_name for r in rows] == ["Reed, Bo", "Vale, Jo"]
    assert rows[1].n_challenges == 2 and rows[1].n_walks_flip is None
    assert rows[1].rate_overturns_against is None and all(r.is_clean for r in rows)


def test_csv_quotes_and_line_breaks(spark):
    text = 'a,b\n"x ""q"", y","line\nbreak"\n\nshort\n'
    got = cells(files(spark, [("batter", text)])).orderBy("row_no", "column_name").collect()
    assert [(r.row_no, r.column_name, r.value) for r in got] == [
        (1, "a", 'x "q", y'), (1, "b", "line\nbreak"), (2, "a", "short"), (2, "b", None)]


def test_rejected_files_leave_other_types(spark):
    missing = GOOD.replace(",n_confirms", ",n_confirmz")
    bad = GOOD.replace("OTT,4,", "OTT,abc,")
    no_name = GOOD.replace('"Vale, Jo"', "")
    df = files(spark, [("batter", GOOD), ("catcher", missing), ("pitcher", bad),
                       ("batting-team", no_name), ("batter", None)])
    rejects = {r.file_id: (r.reason, r.detail) for r in
               LB.leaderboard_rejects(df, dt.date(2026, 5, 1)).collect()}
    assert rejects == {2: ("missing_column", "n_confirms"), 3: ("bad_number", None),
                       4: ("null_name", None), 5: ("unreadable", None)}
    snap = LB.snapshot_rows(df, dt.date(2026, 5, 1))
    assert {r.challenge_type for r in snap.collect()} == {"batter"}


def test_same_day_repeat_adds_only_unseen_names(spark):
    again = GOOD + '"New, Name",OTT,1,1,0,1,0,0,0,0,0,0,0,0,z\n'
    df = files(spark, [("batter", GOOD), ("batter", again.replace("4,3,1", "9,9,0"))])
    snap = {r.entity_name: r.n_challenges for r in LB.snapshot_rows(df, dt.date(2026, 5, 1)).collect()}
    assert snap == {"Reed, Bo": 4, "Vale, Jo": 2, "New, Name": 1}


def test_beta_prior_is_a_likelihood_maximum():
    import numpy as np

    # Invented overdispersed counts: rates spread well beyond binomial noise.
    k = np.array([0, 1, 5, 9, 10, 2, 8], float)
    m = np.array([10, 10, 10, 10, 10, 10, 10], float)
    w = np.ones_like(k)
    counts = (k, w), (m - k, w), (m, w)
    a, b = fit_beta_prior(*counts)
    best = _log_likelihood(a, b, *counts)
    for da in (0.97, 1.03):
        for db in (0.97, 1.03):
            assert _log_likelihood(a * da, b * db, *counts) <= best + 1e-9
    # No spread at all: the pooled rate with alpha + beta = 1000.
    a, b = fit_beta_prior(*[(np.full(3, v), np.ones(3)) for v in (5.0, 5.0, 10.0)])
    assert abs(a - 500) < 1e-6 and abs(b - 500) < 1e-6
