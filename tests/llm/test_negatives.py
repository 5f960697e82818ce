import math
import random

from pitchreview.llm import negatives
from pitchreview.llm.negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label string, score string"


def _by_hand(rows, anchors, low=50, high=95):
    """Every anchor against every row."""
    rows = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows]
    found = {}
    for anchor, vector, label in rows:
        if anchor in anchors:
            scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, v, other in rows if i != anchor)
            for s, positive, _ in [x for x in scored if x[2] == label][:5]:
                fit = [(i, -s, -n) for n, i, other in scored if other != label and low * -s <= 100 * -n <= high * -s]
                found |= {(anchor, positive, k + 1): x for k, x in enumerate(fit[:3])}
    return found


def _found(spark, rows, anchors):
    table = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(3)
    out = hard_negatives(table, table.filter(table.vec_id.isin([*anchors])))
    assert out.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    return {tuple(r)[:3]: tuple(r)[3:] for r in out.collect()}


def _vectors(rng, count, length=6, places=8, spread=0.2):
    centres = [[rng.gauss(0, 1) for _ in range(length)] for _ in range(places)]
    return [(i, [x + rng.gauss(0, spread) for x in centres[i % places]], str(rng.randrange(3))) for i in range(count)]


def test_results_equal_a_comparison_of_all_rows(spark, monkeypatch):
    for name, value in (("CELL_VECTORS", 10), ("_NEAR_VECTORS", 20), ("_PART_VECTORS", 16), ("_PART_WINDOWS", 8)):
        monkeypatch.setattr(negatives, name, value)
    rng = random.Random(2)
    rows = _vectors(rng, 400) + [(1000 + k, [0.5] * 6, str(k % 2)) for k in range(60)] + [(2000, [0.0] * 6, "0")]
    anchors = {*range(0, 400, 25), 1000, 1001, 2000}
    assert _found(spark, rows, anchors) == _by_hand(rows, anchors)


def test_cells_come_by_their_bounds_and_far_ones_are_left_out(spark):
    rng = random.Random(3)
    rows = spark.createDataFrame([(i, v, 0) for i, v, _ in _vectors(rng, 20_000, 4, 30, 0.02)],
                                 "id long, vector array<double>, label long")
    index = negatives._Index.of(rows.selectExpr("id", "label", "transform(vector, x -> int(floor(256 * x))) AS vector"))
    vectors = {r.id: (r.cell, r.vector) for r in index.rows.collect()}
    asked = negatives._matrix(negatives.pa.array([vectors[0][1]]))[0]
    bounds = list(index.cells.by_bound(asked))
    assert [b for b, _ in bounds] == sorted((b for b, _ in bounds), reverse=True)
    assert len({c for _, c in bounds}) == len(index.cells.counts) == len(bounds)
    highest = dict((c, b) for b, c in bounds)
    scores = {i: sum(x * y for x, y in zip(asked, v)) for i, (_, v) in vectors.items()}
    assert all(scores[i] <= highest[c] + 0.5 for i, (c, _) in vectors.items())
    fifth = sorted(scores.values())[-5]
    assert sum(index.cells.counts[c] for b, c in bounds if b >= fifth) < len(vectors) / 4


def test_odd_rows(spark):
    rows = [(1, [1.0, 0.0], "a"), (2, [1.0, 0.0], "a"), (3, [0.9, 0.0], "b"), (4, [0.6, 0.0], "c"), (5, None, "a"),
            (6, [1.0, None], "a"), (7, [1.0, math.nan], "a"), (8, [1.0], "a"), (9, [1.0, 1e30], "a"), (10, [1.0, 0.0], None),
            (None, [1.0, 0.0], "a"), (11, [-1.0, 0.0], "d"), (12, [-1.0, 0.0], "b")]
    assert _found(spark, rows, {1, 5, 8, 10, 11}) == {(1, 2, 1): (3, 65536, 230 * 256), (1, 2, 2): (4, 65536, 153 * 256)}
    assert _found(spark, rows + rows[:4] + [(1, [1.0, 0.1], "b")], {1}) == _found(spark, rows, {1})
    assert _found(spark, rows, set()) == {}
    assert _found(spark, [(1, None, "a")], {1}) == {}
