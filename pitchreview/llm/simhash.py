"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in few bits agree in some of their blocks of bits. The
distinct fingerprints meet in groups that agree in so many blocks that a group
stays small. Within a group, a hierarchical index in Gray order finds the
links: sorted by Gray rank, neighbours share most bits, upper nodes hold the
bits that all their fingerprints share, and a search adds up the differences on
its way down and leaves out each node where they exceed the limit.

Copies share one fingerprint, so that they cost one row. A group answers with
one link for each fingerprint, not with all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchreview.llm.components import smallest_reachable
from pitchreview.llm.rows import NO_ID, durable, filled_id, packed, unpacked
from pitchreview.session import ship_package

_SEED = 42
#: Fingerprints that a search handles together; larger groups are searched in pairs of parts.
GROUP_ROWS = 2048
_FAN_OUT = 8
#: Shingles whose bits are added up at once.
_SHINGLES = 1 << 15


def with_fingerprints(docs: DataFrame, shingle_words: int = 4, text_col: str = "text") -> DataFrame:
    """``docs`` with the SimHash ``fingerprint`` (long) of each text's word shingles.

    A bit is set if more than half of the shingles' hashes have it. A text of
    fewer words is one shingle; a null text or one without words gives zero.
    """
    ship_package(docs.sparkSession)
    rows = packed(docs, None, text_col)
    schema = T.StructType([*rows.schema, T.StructField("fingerprint", T.LongType())])
    marked = rows.mapInArrow(partial(_fingerprint_rows, shingle_words), schema)
    return unpacked(marked, docs.columns, {text_col: F.col("text"), "fingerprint": F.col("fingerprint")})


def group_near_copies(marked: DataFrame, max_bits: int = 4, id_col: str = "doc_id",
                      fingerprint_col: str = "fingerprint") -> DataFrame:
    """``marked`` with ``component_id``, the smallest id that a row reaches over links, its own included.

    Rows link if their fingerprints differ in at most ``max_bits`` bits. A null
    id counts as the smallest. An empty table gives an empty result. The rows
    are read twice: pass fingerprints that are stored.
    """
    rows = _with_reached(marked, filled_id(id_col), max_bits, fingerprint_col)
    return unpacked(rows, marked.columns, {"component_id": F.when(F.col("reached") != NO_ID, F.col("reached"))})


def drop_near_copies(docs: DataFrame, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near copies, the one with the smallest id.

    A null id counts as the smallest. Of rows that share that id, any one stays,
    the same each time. An empty table gives an empty result. ``docs`` is read
    several times.
    """
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                        F.xxhash64(*[_hashable(docs, c) for c in docs.columns]).alias("key"))
    marked = durable(with_fingerprints(keyed.select(
        F.col("row").getField(id_col).alias("id"), "key", F.col("row").getField(text_col).alias("text"))).drop("text"))
    place = F.struct(filled_id("id").alias("id"), F.col("key").alias("key"))
    rows = _with_reached(marked.select(place.alias("place"), "fingerprint"), F.col("place"), max_bits, "fingerprint")
    # Equal rows share a key, so those that stay are told apart by their number only.
    found = durable(rows.select(F.col("row.place.key").alias("of"), (F.col("row.place") != F.col("reached")).alias("copy"))
                    .groupBy("of", "copy").count().filter("copy or count > 1").select("of", "copy"))
    single = keyed.join(found, F.col("key") == F.col("of"), "left_anti")
    repeated = keyed.join(found.filter("not copy"), F.col("key") == F.col("of"), "left_semi").dropDuplicates(["key"])
    return single.unionByName(repeated).select("row.*")


def _hashable(docs: DataFrame, column: str) -> Column:
    """A column, or its text if it holds maps, which can't be hashed."""
    value = F.col(f"`{column}`")
    return F.to_json(F.struct(value)) if "map<" in docs.schema[column].dataType.simpleString() else value


def _with_reached(marked: DataFrame, place: Column, max_bits: int, fingerprint_col: str) -> DataFrame:
    """Each ``row`` of ``marked`` with the least ``place`` that it reaches over links, its own included."""
    ship_package(marked.sparkSession)
    smallest = durable(marked.groupBy(F.col(f"`{fingerprint_col}`").alias("print")).agg(F.min(place).alias("first")))
    roots = smallest_reachable(_links(smallest.select("print"), max_bits))
    rooted = smallest.join(roots, F.col("print") == F.col("node"), "left").select(
        "print", "first", F.coalesce("root", "print").alias("root"))
    reached = rooted.groupBy("root").agg(F.min("first").alias("reached"))
    found = rooted.join(reached, "root").select("print", "reached")
    rows = marked.select(F.struct(*[F.col(f"`{c}`") for c in marked.columns]).alias("row"),
                         F.col(f"`{fingerprint_col}`").alias("print"))
    return rows.join(found, "print")


def _fingerprint(text: str | None, width: int) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, count = b" ".join(words), max(1, len(words) - width + 1)
    stops = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], stops[:count - 1] + 1]).tolist()
    stops = stops[min(width, len(words)) - 1:].tolist()
    total = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for k in range(0, count, _SHINGLES):
        hashes = [digest(joined[a:b], _SEED) for a, b in zip(starts[k:k + _SHINGLES], stops[k:k + _SHINGLES])]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8), bitorder="little")
        total += bits.reshape(-1, 64).sum(0, dtype=np.int32)
    return int(np.packbits(2 * total > count, bitorder="little").view("<i8")[0])


def _fingerprint_rows(width: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [_fingerprint(text.as_py(), width) for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(found, pa.int64())], [*batch.schema.names, "fingerprint"])


def _block_masks(count: int, max_bits: int) -> list[int]:
    """Masks of blocks, one of which holds no difference between linked fingerprints.

    More blocks give more masks of more bits, which keep groups of many fingerprints small.
    """
    blocks = max_bits + 1
    while blocks < min(64, 2 * max_bits) and count >> (64 * (blocks - max_bits) // blocks) > 64:
        blocks += 1
    edges = [64 * k // blocks for k in range(blocks + 1)]
    own = [sum(1 << b for b in range(a, z)) for a, z in zip(edges, edges[1:])]
    masks = [sum(m) for m in combinations(own, blocks - max_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links (node, other) that connect all fingerprints within ``max_bits`` of each other."""
    masks = _block_masks(fingerprints.count(), max_bits)
    keyed = fingerprints.select("print", F.explode(F.array(*[
        F.struct(F.lit(k).alias("block"), F.col("print").bitwiseAND(F.lit(m)).alias("bits"))
        for k, m in enumerate(masks)])).alias("key"))
    large = keyed.groupBy("key").count().filter(F.col("count") > GROUP_ROWS).select(
        "key", F.ceil(2 * F.col("count") / GROUP_ROWS).cast("int").alias("parts"))
    dealt = keyed.join(large, "key", "left").select("key", "print", F.explode(_part_pairs()).alias("pair"))
    groups = dealt.groupBy("key", "pair").agg(F.collect_list("print").alias("members")).filter(
        F.size("members") > 1).select("members")
    return groups.mapInArrow(partial(_linked_rows, max_bits), "node long, other long").distinct()


def _part_pairs() -> Column:
    """The pairs of parts of a large group that a fingerprint is searched in."""
    part = F.pmod(F.xxhash64("print"), F.col("parts")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                        lambda other: F.struct(F.least(part, other).alias("a"), F.greatest(part, other).alias("b")))
    return F.when(F.col("parts").isNull(), F.array(F.struct(F.lit(0).alias("a"), F.lit(0).alias("b")))).otherwise(pairs)


def _gray_rank(values: np.ndarray) -> np.ndarray:
    for shift in (1, 2, 4, 8, 16, 32):
        values = values ^ (values >> np.uint64(shift))
    return values


def _index(values: np.ndarray, first: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """Levels of nodes from the leaves up, each with shared bits, their mask, first child and last leaf.

    ``first`` has the first leaf of each group; no node reaches over two groups.
    """
    full = np.full(len(values), np.iinfo(np.uint64).max)
    levels = [(values, full, np.arange(len(values) + 1), np.arange(len(values)))]
    while len(first) < len(levels[-1][0]):
        bits, mask, _, last = levels[-1]
        sizes = np.diff(np.append(first, len(bits)))
        parents = -(-sizes // _FAN_OUT)
        tops = np.cumsum(parents) - parents
        group = np.repeat(np.arange(len(first)), parents)
        child = first[group] + (np.arange(len(group)) - tops[group]) * _FAN_OUT
        both, either = np.bitwise_and.reduceat(bits, child), np.bitwise_or.reduceat(bits | ~mask, child)
        shared = np.bitwise_and.reduceat(mask, child) & ~(both ^ either)
        ends = np.append(child[1:], len(bits))
        levels.append((both & shared, shared, np.append(child, len(bits)), last[ends - 1]))
        first = tops
    return levels


def linked_pairs(values: np.ndarray, group: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the pairs within ``max_bits``; ``values`` are in Gray order within each group."""
    first = np.flatnonzero(np.diff(group, prepend=-1))
    levels = _index(values, first)
    query, node = np.arange(len(values)), np.cumsum(np.diff(group, prepend=group[:1]) != 0)
    apart, above = np.zeros(len(values), np.uint8), np.zeros(len(values), np.uint64)
    for depth in range(len(levels) - 1, -1, -1):
        bits, mask, child, last = levels[depth]
        apart = apart + np.bitwise_count((values[query] ^ bits[node]) & mask[node] & ~above)
        near = (apart <= max_bits) & (last[node] > query)
        query, node, apart = query[near], node[near], apart[near]
        if depth:
            above = mask[node]
            sizes = child[node + 1] - child[node]
            begins = np.cumsum(sizes) - sizes
            node = np.repeat(child[node] - begins, sizes) + np.arange(sizes.sum())
            query, apart, above = (np.repeat(x, sizes) for x in (query, apart, above))
    return query, node


def _linked_rows(max_bits: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members = batch.column("members")
        sizes = members.value_lengths().to_numpy().astype(np.int64)
        values, ends = members.flatten().to_numpy().view(np.uint64), np.cumsum(sizes)
        work, start = np.cumsum(sizes * sizes), 0
        while start < len(sizes):
            stop = max(start + 1, int(np.searchsorted(work, (work[start - 1] if start else 0) + GROUP_ROWS**2)))
            own = values[ends[start] - sizes[start]:ends[stop - 1]]
            group = np.repeat(np.arange(stop - start), sizes[start:stop])
            order = np.lexsort((_gray_rank(own), group))
            own, group = own[order], group[order]
            root = _local_roots(len(own), *linked_pairs(own, group, max_bits))
            linked = np.flatnonzero(root != np.arange(len(own)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(own[linked].view(np.int64)), pa.array(own[root[linked]].view(np.int64))], ["node", "other"])
            start = stop


def _local_roots(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least position that each position reaches over the pairs."""
    root = np.arange(count)
    while len(a):
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        root = root[root]
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    while (root != root[root]).any():
        root = root[root]
    return root
