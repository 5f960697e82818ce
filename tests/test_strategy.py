"""Reports on counts, stakes, exhausted challenges, the called zone and feed fields, against plain Python."""

import datetime as dt
import json
import math
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from pitchreview import catalog
from pitchreview.operators.field_profile import body_fields

from . import brute
from .compare import assert_same_rows, duck, rows_of
from .conftest import scale_folder


@pytest.fixture(scope="module")
def newest(sf001):
    return brute.chosen_landing(brute.landings(sf001), latest=True, played=True)


def same(found, expected, columns):
    assert expected
    assert_same_rows(rows_of(found.toPandas(), columns), rows_of(pd.DataFrame(expected, columns=columns), columns))


def events(doc):
    return [(play, e) for play in doc["allPlays"] for e in play.get("playEvents") or []]


def is_called(e):
    return e["type"] == "pitch" and brute._get(e, "details", "call", "description") in ("Ball", "Called Strike")


def place(e):
    pitch = e.get("pitchData") or {}
    at = pitch.get("coordinates") or {}
    return at.get("pX"), at.get("pZ"), pitch.get("strikeZoneTop"), pitch.get("strikeZoneBottom")


def is_wrong(e, width=0.83):
    x, z, top, bottom = place(e)
    if not is_called(e) or None in (x, z, top, bottom):
        return False
    return (abs(x) <= width and bottom <= z <= top) == (e["details"]["call"]["description"] == "Ball")


def test_role_success_by_count(spark, sf001):
    n, won = Counter(), Counter()
    for feed in brute.chosen_landing(brute.landings(sf001)).values():
        for r in brute.first_per_key(brute.reviewed_rows(feed["doc"])):
            key = (brute.role(r), brute._get(r, "count", "balls"), brute._get(r, "count", "strikes"))
            n[key] += 1
            won[key] += r["is_overturned"] is True
    same(catalog.role_success_by_count(spark, sf001), [(*k, n[k], won[k], won[k] / n[k]) for k in n],
         ["challenger_position", "balls", "strikes", "n", "n_overturned", "rate"])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_role_rate_differences(spark, scale):
    counts = defaultdict(lambda: [0, 0])
    for r in brute.load(scale_folder(scale), "challenge_log"):
        for game in (r["game_pk"], None):
            counts[brute.role(r), game][0] += 1
            counts[brute.role(r), game][1] += r["is_overturned"] is True
    games = {g for _, g in counts} - {None}
    expected = []
    for a, b in (("batter", "catcher"), ("batter", "pitcher"), ("catcher", "pitcher")):
        (na, oa), (nb, ob) = counts[a, None], counts[b, None]
        parts = [(counts[a, g][1] - oa / na * counts[a, g][0]) / na - (counts[b, g][1] - ob / nb * counts[b, g][0]) / nb for g in games]
        diff, se = oa / na - ob / nb, math.sqrt(len(games) / (len(games) - 1) * sum(u * u for u in parts))
        low, high = diff - 1.96 * se, diff + 1.96 * se
        expected.append((a, b, oa / na, ob / nb, diff, se, low, high, not low <= 0 <= high))
    same(catalog.role_rate_differences(spark, scale_folder(scale)), expected,
         ["role_a", "role_b", "rate_a", "rate_b", "diff", "se", "low", "high", "is_clear"])


def test_challenge_stakes(spark, sf001, newest):
    plays = defaultdict(list)
    for feed in newest.values():
        for play in feed["doc"]["allPlays"]:
            end = play.get("count") or {}
            for count in {(e["count"]["balls"], e["count"]["strikes"]) for e in play["playEvents"] if e["type"] == "pitch" and e.get("count")}:
                plays[count].append((end.get("balls") == 4, end.get("strikes") == 3))

    def chance(balls, strikes, k):
        if balls == 4 or strikes == 3:
            return float((balls == 4, strikes == 3)[k])
        reached = plays.get((balls, strikes))
        return sum(p[k] for p in reached) / len(reached) if reached else None

    expected = []
    for pk, feed in newest.items():
        for r in brute.first_per_key(brute.reviewed_rows(feed["doc"])):
            if r["original_call"] in ("Ball", "Called Strike"):
                balls, strikes = r["count"]["balls"], r["count"]["strikes"]
                stakes = []
                for k in (0, 1):
                    ball, strike = chance(balls + 1, strikes, k), chance(balls, strikes + 1, k)
                    known = balls < 4 and strikes < 3 and None not in (ball, strike)
                    stakes.append((strike - ball) * (1 if r["original_call"] == "Ball" else -1) if known else None)
                expected.append((pk, r["at_bat_index"], r["pitch_index"], r["challenging_team"], r["original_call"],
                                 r["is_overturned"], balls, strikes, *stakes))
    same(catalog.challenge_stakes(spark, sf001), expected, [
        "game_pk", "at_bat_index", "pitch_index", "challenging_team", "original_call", "is_overturned", "balls", "strikes",
        "walk_stake", "strikeout_stake"])


@pytest.mark.parametrize("allowed", [2, 1])
def test_challenges_run_out(spark, sf001, newest, allowed):
    games, totals = brute.earliest(brute.listings(sf001)), defaultdict(lambda: [0, 0, 0, 0])
    for pk in newest.keys() & games.keys():
        home, away = games[pk]["home_team_id"], games[pk]["away_team_id"]
        left, out, latest = {home: allowed, away: allowed}, set(), 9
        for play, e in events(newest[pk]["doc"]):
            inning, half = play["about"]["inning"], play["about"]["halfInning"]
            if inning > latest:
                latest, left = inning, {t: max(1, n) for t, n in left.items()}
            if is_wrong(e) and half in ("top", "bottom"):
                batting, fielding = (away, home) if half == "top" else (home, away)
                team = batting if e["details"]["call"]["description"] == "Called Strike" else fielding
                totals[team][2] += 1
                totals[team][3] += left[team] == 0
            if brute.is_reviewed(e) and e["reviewDetails"].get("isOverturned") is False:
                team = e["reviewDetails"].get("challengeTeamId")
                if left.get(team):
                    left[team] -= 1
                    out |= {team} if not left[team] else set()
        for team in (home, away):
            totals[team][0] += 1
            totals[team][1] += team in out
    names = {t["team_id"]: t["team_name"] for t in brute.load(sf001, "teams")}
    assert sum(t[3] for t in totals.values()) > 0
    same(catalog.challenges_run_out(spark, sf001, allowed=allowed), [(t, names.get(t), *v) for t, v in totals.items()],
         ["team_id", "team_name", "n_games", "n_games_out", "n_wrong", "n_wrong_out"])


def misfits(pitches, width, top, bottom):
    """pitches: |pX|, pZ, top and bottom of the zone in thousandths, and whether a strike was called."""
    x, z, high, low, strike = pitches.T
    inside = (x <= 10 * width) & (z >= low + 10 * bottom) & (z <= high + 10 * top)
    return int((inside != strike.astype(bool)).sum())


def test_called_zone_by_month(spark, sf001, newest):
    games, months = brute.earliest(brute.listings(sf001)), defaultdict(list)
    for pk in newest.keys() & games.keys():
        for _, e in events(newest[pk]["doc"]):
            if is_called(e) and None not in place(e):
                x, z, top, bottom = (round(v * 1000) for v in place(e))
                months[games[pk]["game_date"].replace(day=1)].append(
                    (abs(x), z, top, bottom, e["details"]["call"]["description"] == "Called Strike"))
    found = {r.month: r for r in catalog.called_zone_by_month(spark, sf001).collect()}
    assert found.keys() == months.keys()
    rng = np.random.default_rng(1)
    for month, r in found.items():
        pitches = np.array(months[month])
        zone = [round(100 * v) for v in (r.half_width, r.top_shift, r.bottom_shift)]
        assert (r.n_called, r.n_misfit, r.n_rule_misfit) == (len(pitches), misfits(pitches, *zone), misfits(pitches, 83, 0, 0))
        near = [np.clip(np.array(zone) + d, [50, -40, -40], [120, 40, 40]) for d in rng.integers(-6, 7, (300, 3))]
        assert r.n_misfit <= min(misfits(pitches, *z) for z in near)


def test_feed_field_profile(spark, sf001):
    fields, seen = Counter(), defaultdict(list)

    def walk(path, value):
        inner = [(f"{path}.{k}" if path else k, v) for k, v in value.items()] if isinstance(value, dict) else [
            (path + "[]", v) for v in value] if isinstance(value, list) else []
        for p, v in inner:
            kind = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}.get(type(v), "number")
            yield p, kind
            yield from walk(p, v)

    for f in brute.landings(sf001):
        if isinstance(f["doc"], dict):
            found = Counter(walk("", f["doc"]))
            fields += found
            for key in found:
                seen[key].append(f["landed_at"])
    same(catalog.feed_field_profile(spark, sf001), [(*k, n, len(seen[k]), min(seen[k]), max(seen[k])) for k, n in fields.items()],
         ["path", "json_type", "n_values", "n_feeds", "first_landed", "last_landed"])


def test_fields_of_odd_bodies():
    assert body_fields('{"a": 1, "a": [null, [true]], "B.c": {"": "x"}}') == {
        ("a", "array"): 1, ("a[]", "null"): 1, ("a[]", "array"): 1, ("a[][]", "boolean"): 1, ("B.c", "object"): 1, ("B.c.", "string"): 1}
    bad = [None, "", "[1]", "3", "<html>", '{"a": 1} x', '{"a": NaN}', '{"a": 1}, {}', "[" * 100_000]
    assert not any(body_fields(b) for b in bad)
    assert body_fields('{"": {"a": -1.5e3}}') == {("", "object"): 1, (".a", "number"): 1}
    assert body_fields('{"a.b": 1, "a": {"b": 2}, "c": [{"d": 1}, {}, [{"d": null}], {"d": "x", "e": []}], "c[]": {"d": 3}}') == {
        ("a.b", "number"): 2, ("a", "object"): 1, ("c", "array"): 1, ("c[]", "object"): 4, ("c[]", "array"): 1, ("c[][]", "object"): 1,
        ("c[].d", "number"): 2, ("c[].d", "string"): 1, ("c[].e", "array"): 1, ("c[][].d", "null"): 1}


def test_fields_of_a_long_list_are_counted_without_a_path_for_each_value():
    body = json.dumps({"a": [0.5] * 100_000})
    tracemalloc.start()
    assert body_fields(body) == {("a", "array"): 1, ("a[]", "number"): 100_000}
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 8_000_000


def test_top_challengers_are_named_by_their_commonest_name(spark, sf001):
    rows = duck(sf001, "SELECT challenger_id, challenger_name FROM challenge_log WHERE challenger_name IS NOT NULL")
    names = rows.groupby("challenger_id").challenger_name.agg(set)
    found = catalog.top_challengers(spark, sf001, min_n=1).collect()
    assert found and all(r.challenger_name in names[r.challenger_id] for r in found)
