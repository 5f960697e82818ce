import hashlib
import math
import random

from pitchreview.llm import clusters
from pitchreview.llm.clusters import cluster_vectors

SCHEMA = "vec_id long, embedding array<double>, cluster string"


def _by_hand(vectors, k, rounds, scale):
    """Lloyd's rounds over plain Python integers."""
    scaled = {i: [math.floor(scale * x) for x in v] for i, v in vectors.items()}
    centroids = [scaled[i] for i in sorted(scaled, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:k]]

    def assigned():
        return {i: min((sum((x - y)**2 for x, y in zip(v, c)), n) for n, c in enumerate(centroids)) for i, v in scaled.items()}

    for _ in range(rounds):
        of = assigned()
        for n in range(len(centroids)):
            own = [scaled[i] for i in of if of[i][1] == n]
            if own:
                centroids[n] = [sum(x) // len(own) for x in zip(*own)]
    return {i: (n, d, sum(e for e, m in assigned().values() if m == n), sum(e for e, _ in assigned().values()), centroids[n])
            for i, (d, n) in assigned().items()}


def _found(spark, rows, **settings):
    out = cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), **settings)
    return {r.vec_id: tuple(r)[1:] for r in out.collect()}


def test_clusters_equal_plain_rounds(spark, monkeypatch):
    monkeypatch.setattr(clusters, "GROUP_VECTORS", 50)
    rng = random.Random(1)
    vectors = {i: [rng.gauss(i % 4, 1) for _ in range(5)] for i in range(300)}
    vectors |= {1000 + i: vectors[7] for i in range(40)} | {-5: [0.0] * 5, -6: [-1e4] * 5}
    rows = [(i, v, "x") for i, v in vectors.items()]
    assert _found(spark, rows, clusters=7, length=5, scale=8) == _by_hand(vectors, 7, 3, 8)


def test_ties_and_centroids_without_vectors(spark):
    vectors = {i: [0.0, 1.0] for i in range(9)} | {9: [5.0, 5.0]}
    rows = [(i, v, None) for i, v in vectors.items()]
    assert _found(spark, rows, clusters=4, length=2) == _by_hand(vectors, 4, 3, 64)


def test_odd_rows_take_no_part(spark):
    rows = [(1, None, "x"), (2, [1.0], "x"), (3, [1.0, None], "x"), (4, [1.0, math.nan], "x"), (5, [1.0, -math.inf], "x"),
            (6, [1.0, 1e30], "x"), (7, [1.0, 2.0], "x"), (None, [1.0, 2.0], "x")]
    assert _found(spark, rows, length=2) == dict.fromkeys([7, None], (0, 0, 0, 0, [64, 128]))
    assert _found(spark, rows[:6], length=2) == {}
