import numpy as np

from pitchreview.llm.neighbours import nearest_vectors

KIND = "vec_id long, embedding array<float>"


def _by_hand(ids, vectors, asked, k):
    out = {}
    for q in asked:
        score = np.sqrt(((vectors - vectors[ids.index(q)])**2).sum(1))
        near = sorted((float(s), i) for s, i in zip(score, ids) if i != q)[:k]
        out[q] = [(i, s) for s, i in near]
    return out


def _found(rows):
    out = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        assert r.rank == len(out.setdefault(r.query_id, [])) + 1
        out[r.query_id].append((r.vec_id, r.score))
    return out


def test_recall_against_a_search_of_all(spark):
    rng = np.random.default_rng(19)
    vectors = rng.normal(size=(3000, 24)).astype(np.float32)
    docs = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], KIND)
    found = _found(nearest_vectors(docs, docs.filter("vec_id % 100 = 0")).collect())
    true = _by_hand(list(range(3000)), vectors.astype(float), range(0, 3000, 100), 10)
    assert found.keys() == true.keys() and all(len(x) == 10 for x in found.values())
    assert np.mean([i in dict(found[q]) for q in true for i, _ in true[q]]) >= 0.9


def test_copies_ties_and_odd_rows(spark):
    rows = [(k, [1.0, 0.0]) for k in range(40)] + [(50, [0.0, 1.0]), (51, [0.0, -1.0]), (52, [3.0, 0.0]), (100, [1.0, 0.0])]
    odd = [(None, [1.0, 0.0]), (60, None), (61, [0.0, 0.0]), (62, [float("nan"), 1.0]), (63, [None, 1.0]), (64, [1.0]), (65, [])]
    vectors = np.array([v for _, v in rows])
    docs = spark.createDataFrame(rows + odd, KIND)
    found = _found(nearest_vectors(docs, docs, k=12).collect())
    assert found == _by_hand([i for i, _ in rows], vectors, [i for i, _ in rows], 12)
    few = docs.filter("vec_id IN (50, 51, 52)")
    assert {q: len(x) for q, x in _found(nearest_vectors(few, few).collect()).items()} == {50: 2, 51: 2, 52: 2}
    assert nearest_vectors(docs.limit(0), docs).count() == 0
