import random

from pitchreview.llm.mixing import mix_sources
from tests.llm.made import documents, words


def _targets(sizes, weights=(5, 2, 1), share=1.5, most=2):
    """Shares the budget again and again until no source is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[k % 3] for k, s in enumerate(order)}
    left, rest, target = share * sum(sizes.values()), set(order), {}
    while rest:
        level = left / sum(weight[s] for s in rest)
        full = {s for s in rest if level * weight[s] > most * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in rest}
        target |= {s: most * sizes[s] for s in full}
        left -= sum(most * sizes[s] for s in full)
        rest -= full
    return target


def test_targets_are_met_and_repeat(spark):
    rng = random.Random(9)
    texts = [" ".join(words(rng, rng.randrange(40))) for _ in range(1500)]
    sources = [rng.choice(["a", "a", "a", "a", "b", "c", "Ü", "d", None]) for _ in texts]
    docs = documents(spark, texts + [None, "", "x"], sources + ["a", "empty", "one"])
    rows = mix_sources(docs).collect()
    sizes, taken = {}, {}
    for r in rows:
        assert 0 <= r.copies <= 2
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.copies * r.size
    targets = _targets(sizes)
    for r in rows:
        assert r.source_size == sizes[r.source] and abs(r.target - targets[r.source]) < 1e-6 * max(1, r.target)
    assert all(abs(taken[s] - targets[s]) <= 20 for s in sizes)
    assert sorted(map(str, mix_sources(docs.repartition(5)).collect())) == sorted(map(str, rows))


def test_a_larger_budget_takes_all_that_a_smaller_one_does(spark):
    rng = random.Random(10)
    docs = documents(spark, [" ".join(words(rng, rng.randrange(40))) for _ in range(300)])
    small, large = ({r.doc_id: r.copies for r in mix_sources(docs, (1,), share).collect()} for share in (0.4, 0.7))
    assert all(small[k] <= large[k] for k in small) and sum(small.values()) < sum(large.values())


def test_odd_rows(spark):
    docs = documents(spark, {None: "a b c", 1: None}, [None, None])
    assert {r.doc_id: r["size"] for r in mix_sources(docs).collect()} == {None: 3, 1: 0}
    assert mix_sources(docs.limit(0)).count() == 0
