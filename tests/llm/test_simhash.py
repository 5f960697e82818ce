import random

import numpy as np
import xxhash

from pitchreview.llm.components import smallest_reachable
from pitchreview.llm.simhash import GROUP_ROWS, _gray_rank, group_near_copies, linked_pairs, with_fingerprints
from tests.llm.made import documents, words


def _print_by_hand(text):
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    shingles = [b" ".join(found[k:k + 4]) for k in range(max(1, len(found) - 3))]
    hashes = [xxhash.xxh64_intdigest(x, 42) for x in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(prints, max_bits):
    """The smallest id each id reaches, by a plain search."""
    root = {}
    for start in sorted(prints):
        if start not in root:
            todo = [start]
            while todo:
                doc = todo.pop()
                if doc not in root:
                    root[doc] = start
                    todo += [x for x in prints if x not in root and (prints[doc] ^ prints[x]).bit_count() <= max_bits]
    return root


def test_fingerprints_match_the_definition(spark):
    rng = random.Random(5)
    texts = dict(enumerate([None, "", " \n", "One", "a b c", "a b c d", "É É é b", " ".join(words(rng, 40_000)),
                            *[" ".join(words(rng, rng.randrange(1, 60), 50)) for _ in range(60)]]))
    rows = with_fingerprints(documents(spark, texts)).collect()
    assert {r.doc_id: r.fingerprint % 2**64 for r in rows} == {k: _print_by_hand(t) for k, t in texts.items()}


def _grouped(spark, prints, max_bits=4):
    signed = [(k, p - 2**64 if p >> 63 else p) for k, p in prints.items()]
    rows = group_near_copies(spark.createDataFrame(signed, "doc_id long, fingerprint long"), max_bits).collect()
    return {r.doc_id: r.component_id for r in rows}


def _drifting(rng, count, bits):
    prints = {}
    for k in range(count):
        seed = prints[rng.randrange(k)] if k and rng.random() < 0.7 else rng.getrandbits(64)
        for _ in range(rng.randrange(bits)):
            seed ^= 1 << rng.randrange(64)
        prints[k] = seed
    return prints


def test_groups_match_a_search_of_all_pairs(spark):
    prints = _drifting(random.Random(6), 700, 8) | {700: 0, 701: 0, 702: 2**64 - 1, 703: 0b1111, 704: 0b111110000}
    assert _grouped(spark, prints) == _components(prints, 4)
    assert _grouped(spark, prints, 0) == _components(prints, 0)


def test_a_group_larger_than_one_search_is_split(spark):
    rng = random.Random(7)
    prints = {k: (k % 4096) | (1 << 40 if k % 2 else 0) for k in range(3 * GROUP_ROWS)} | {9000: rng.getrandbits(64)}
    found = _grouped(spark, prints)
    assert {v for k, v in found.items() if k != 9000} == {0} and found[9000] == 9000


def test_index_finds_all_pairs():
    rng = np.random.default_rng(8)
    values = rng.integers(0, 2**12, 900).astype(np.uint64) << rng.integers(0, 3, 900).astype(np.uint64)
    group = np.sort(rng.integers(0, 9, 900))
    order = np.lexsort((_gray_rank(values), group))
    values = values[order]
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= 2
    a, b = np.nonzero(np.triu(near & (group[:, None] == group[None, :]), 1))
    assert sorted(zip(*map(list, linked_pairs(values, group, 2)))) == sorted(zip(a, b))


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(-60, 60)] + [(100, 101), (102, 101), (7, 7)], "a long, b long")
    assert {r.node: r.root for r in smallest_reachable(links).collect()} == {
        **{k: -60 for k in range(-59, 61)}, 101: 100, 102: 100}


def test_odd_rows(spark):
    docs = documents(spark, {None: "a b", 1: "a b", 2: None}).withColumnRenamed("lang", "component_id")
    marked = with_fingerprints(docs)
    assert {r.doc_id: r.component_id for r in group_near_copies(marked).collect()} == {None: None, 1: None, 2: 2}
    assert group_near_copies(marked.limit(0)).count() == 0
