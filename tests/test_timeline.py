"""The running per-team timeline, against a plain-Python count over the rows."""

import random
from collections import defaultdict

from pitchreview.operators.reports import game_challenge_timeline

SCHEMA = ("game_pk bigint, challenging_team bigint, at_bat_index int, pitch_index int, "
          "is_overturned boolean")
TIE_ORDER = {True: 0, False: 1, None: 2}


def _brute(rows):
    """Rows tied on position are taken overturned first, then lost, then unresolved."""
    groups = defaultdict(list)
    for r in rows:
        if r[1] is not None:
            groups[(r[0], r[1])].append(r)
    out = []
    for rs in groups.values():
        rs.sort(key=lambda r: (r[2], r[3], TIE_ORDER[r[4]]))
        won = lost = 0
        for i, r in enumerate(rs, 1):
            won += r[4] is True
            lost += r[4] is False
            out.append((r[0], r[1], r[2], r[3], i, i, won, lost))
    return sorted(out)


def test_timeline_with_repeated_positions_matches_brute_force(spark):
    rng = random.Random(7)
    rows = [
        (rng.choice([1, 2]), rng.choice([10, 20, None]), rng.randint(0, 3), rng.randint(0, 2),
         rng.choice([True, False, None]))
        for _ in range(400)
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    # A chunk of 3 makes most positions expand over several pieces.
    for chunk in (3, 1 << 16):
        got = sorted(tuple(r) for r in game_challenge_timeline(df, chunk=chunk).collect())
        assert got == _brute(rows)


def test_one_hot_position_is_expanded_in_pieces(spark):
    rows = [(5, 1, 0, 0, i % 3 == 0) for i in range(1000)] + [(5, 1, 1, 0, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted(tuple(r) for r in game_challenge_timeline(df, chunk=64).collect())
    assert got == _brute(rows)
    assert got[-1] == (5, 1, 1, 0, 1001, 1001, 334, 666)
