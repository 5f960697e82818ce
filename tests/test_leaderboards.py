"""Leaderboard steps and reports, and the quality of estimates and models."""

import csv
import io
import math
from collections import Counter, defaultdict

import pytest

from pitchreview import catalog

from . import brute
from .conftest import scale_folder
from .test_feed_reports import check


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return scale_folder(request.param)


def files(folder):
    return [f for f in brute.load(folder, "leaderboard_files")
            if (f["year"], f["level"], f["game_type"]) == (2026, "mlb", "regular")]


def test_headers(spark, folder):
    expected = []
    for f in files(folder):
        if brute.conform_file(f["csv_text"])[0] == "unreadable":
            continue
        for i, raw in enumerate(next(csv.reader(io.StringIO(f["csv_text"]))), start=1):
            name = raw.strip().lower()
            expected.append((f["file_id"], i, raw, name, name in brute.WANTED))
    rows = catalog.leaderboard_headers(spark, folder)
    check(rows, rows.columns, expected)


def test_one_pull_day(spark, folder):
    day = max(f["pulled_date"] for f in files(folder))
    stamped, accepted, offered = [], [], Counter()
    for f in files(folder):
        if f["pulled_date"] != day:
            continue
        reason, _, rows = brute.conform_file(f["csv_text"])
        rows = [(f["file_id"], r["row_no"], day, f["challenge_type"], *[r[c] for c in brute.WANTED]) for r in rows]
        stamped += rows
        if reason is None:
            accepted += rows
            offered[f["challenge_type"]] += len(rows)
    columns = ["file_id", "row_no", "pulled_date", "challenge_type", *brute.WANTED]
    check(catalog.leaderboard_stamp(spark, folder), columns, stamped)
    check(catalog.leaderboard_union(spark, folder), columns, accepted)
    check(catalog.leaderboard_counts(spark, folder), ["challenge_type", "n_offered"], offered.items())


def test_changes_and_latest(spark, folder):
    days = defaultdict(list)
    for (day, kind, name), row in sorted(brute.leaderboard_backfill(folder).items(), key=lambda e: e[0][0]):
        days[kind, name].append((day, row))
    changes = []
    for who, rows in days.items():
        for (before, old), (day, new) in zip([(None, {})] + rows, rows):
            diff = [None if None in (new[c], old.get(c)) else new[c] - old[c] for c in ("n_challenges", "n_overturns")]
            down = any(d is not None and d < 0 for d in diff) or (None if None in diff else False)
            changes.append((*who, day, before, *diff, down))
    rows = catalog.leaderboard_changes(spark, folder)
    check(rows, rows.columns, changes)
    rows = catalog.leaderboard_latest(spark, folder)
    check(rows, rows.columns, [(*who, r[-1][0], *[r[-1][1][c] for c in rows.columns[3:]]) for who, r in days.items()])


def test_reconciliation(spark, folder):
    stored, board = defaultdict(lambda: [0, 0]), {}
    for r in brute.load(folder, "challenge_log"):
        if r["challenger_name"] is not None and r["game_date"] is not None:
            first, space, last = r["challenger_name"].partition(" ")
            cell = stored[brute.role(r), f"{last}, {first}" if space else first]
            cell[0] += 1
            cell[1] += r["is_overturned"] is True
    for (day, kind, name), r in sorted(brute.leaderboard_backfill(folder).items(), key=lambda e: e[0][0]):
        if kind != "batting-team":
            board[kind, name] = [r["n_challenges"], r["n_overturns"]]
    expected = []
    for who in stored.keys() | board.keys():
        ours, theirs = stored.get(who, [None] * 2), board.get(who, [None] * 2)
        expected.append((*who, *ours, *theirs, None if None in (ours[0], theirs[0]) else theirs[0] - ours[0]))
    rows = catalog.leaderboard_reconcile(spark, folder)
    check(rows, rows.columns, expected)


def test_distinct_challengers_are_close(spark, folder):
    seen, rows = defaultdict(set), Counter()
    for r in brute.load(folder, "challenge_log"):
        seen[r["challenging_team"], brute.role(r)].add(r["challenger_id"])
        rows[r["challenging_team"], brute.role(r)] += 1
    found = {r[:2]: r[2:] for r in map(tuple, catalog.distinct_challengers_approx(spark, folder).collect())}
    assert found.keys() == rows.keys()
    for group, (estimate, n) in found.items():
        exact = len(seen[group] - {None})
        assert n == rows[group] and abs(estimate - exact) <= max(1, 0.05 * exact)


def test_quantiles_lie_near_their_rank(spark, folder):
    heights = defaultdict(list)
    for r in brute.load(folder, "challenge_log"):
        if None not in (r["pz"], r["sz_top"], r["sz_bot"], r["is_overturned"]) and r["sz_top"] != r["sz_bot"]:
            heights[brute.role(r), r["is_overturned"]].append((r["pz"] - r["sz_bot"]) / (r["sz_top"] - r["sz_bot"]))
    rows = catalog.location_quantiles_approx(spark, folder).collect()
    assert len(rows) == 5 * len(heights)
    for role, outcome, q, value, n in rows:
        group = heights[role, outcome]
        below, upto = (sum(f(v) for v in group) for f in (lambda v: v < value - 1e-9, lambda v: v <= value + 1e-9))
        assert n == len(group) and below - 1 <= q * n <= upto + 1


def test_overturn_model_predicts_unseen_games(spark):
    folder = scale_folder("sf0.1")
    rows = [r for r in brute.load(folder, "challenge_log") if r["is_overturned"] is not None]
    truth = {(r["game_pk"], r["at_bat_index"], r["pitch_index"]): r for r in rows if r["game_pk"] % 5 == 0}
    train = [r["is_overturned"] for r in rows if r["game_pk"] % 5]
    base = sum(train) / len(train)
    scored = {tuple(r)[:3]: r.p_overturn for r in catalog.overturn_model(spark, folder).collect()}
    assert scored.keys() == truth.keys()
    known = [(p, truth[k]["is_overturned"]) for k, p in scored.items()
             if None not in [truth[k][c] for c in ("px", "pz", "sz_top", "sz_bot", "original_call")]]
    assert sum((p >= 0.5) == y for p, y in known) >= 0.9 * len(known)

    def loss(p, y):
        return -math.log(max(p if y else 1 - p, 1e-15))

    assert sum(loss(p, y) for p, y in known) < sum(loss(base, y) for _, y in known)


def test_shrunk_rates(spark, folder):
    made = defaultdict(list)
    for r in brute.load(folder, "challenge_log"):
        if None not in (r["challenger_id"], r["is_overturned"]):
            made[brute.role(r), r["challenger_id"]].append(r["is_overturned"])
    rows = catalog.challenger_shrunk_rates(spark, folder)
    check(rows, ["challenger_position", "challenger_id", "m", "k"], [(*who, len(v), sum(v)) for who, v in made.items()])

    def likelihood(role, a, b):
        return sum(math.lgamma(sum(v) + a) + math.lgamma(len(v) - sum(v) + b) - math.lgamma(len(v) + a + b)
                   - math.lgamma(a) - math.lgamma(b) + math.lgamma(a + b) for who, v in made.items() if who[0] == role)

    found = rows.collect()
    assert all(math.isclose(r.shrunk_rate, (r.k + r.alpha) / (r.m + r.alpha + r.beta)) for r in found)
    for role, a, b in {(r.challenger_position, r.alpha, r.beta) for r in found}:
        if not math.isclose(a + b, 1000):
            assert all(likelihood(role, a * x, b * y) <= likelihood(role, a, b) + 1e-7
                       for x, y in ((1.02, 1), (0.98, 1), (1, 1.02), (1, 0.98), (1.02, 1.02), (0.98, 0.98)))
