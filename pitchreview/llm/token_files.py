"""Token ids of documents in compressed files that can be read at any place.

Each shard is a run of documents in the order of their ids, compressed by
Re-Pair: pairs of neighbouring symbols that are frequent are replaced by new
symbols, again and again. A shard stores its sequence, the rule of each new
symbol and how many ids that stands for, so that one document is decoded
without the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pitchreview.llm.rows import packed
from pitchreview.llm.tokens import word_ids
from pitchreview.session import ship_package

#: A shard is full at this many ids; a document is never split.
SHARD_IDS = 1 << 18
#: A pair is replaced if it is found so often; rounds end once they shorten a sequence by less than this share.
_FREQUENT, _LEAST_GAIN = 8, 0.03
_SHARD = ("part int, start long, n_ids long, first_doc long, last_doc long, docs array<long>, sizes array<int>, "
          "base int, lefts array<int>, rights array<int>, lengths array<int>, sequence array<int>")


@dataclass(frozen=True)
class Grammar:
    """A sequence of symbols; those from ``base`` on stand for a left and a right symbol, ``lengths`` ids in all."""

    base: int
    lefts: np.ndarray
    rights: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray


def compress(ids: np.ndarray) -> Grammar:
    """Re-Pair over one shard, all pairs that don't overlap a more frequent one at a time."""
    sequence = ids.astype(np.int32)
    base = int(sequence.max(initial=0)) + 1
    lefts, rights, lengths = [np.zeros(0, np.int32)], [np.zeros(0, np.int32)], np.ones(base, np.int32)
    while len(sequence) > 2:
        left, right = sequence[:-1], sequence[1:]
        slot = (left * np.int32(-1640531527) + right * np.int32(-862048943)).view(np.uint32) >> np.uint32(14)
        often = np.bincount(slot, minlength=1 << 18).astype(np.int32)[slot]
        at = _apart(often)
        pairs = left[at].astype(np.int64) << 32 | right[at]
        found, which, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        frequent = counts >= _FREQUENT
        taken = frequent[which]
        if taken.sum() < _LEAST_GAIN * len(sequence):
            break
        symbol = len(lengths) + np.cumsum(frequent) - 1
        a, b = (found[frequent] >> 32).astype(np.int32), found[frequent].astype(np.int32)
        lefts.append(a)
        rights.append(b)
        lengths = np.concatenate([lengths, lengths[a] + lengths[b]])
        at = at[taken]
        sequence = sequence.copy()
        sequence[at] = symbol[which[taken]]
        sequence = np.delete(sequence, at + 1)
    return Grammar(base, np.concatenate(lefts), np.concatenate(rights), lengths[base:], sequence)


def _apart(often: np.ndarray) -> np.ndarray:
    """Frequent pairs that don't overlap each other or a more frequent one; every second pair of equal neighbours."""
    chosen = often >= _FREQUENT
    chosen[1:] &= often[1:] >= often[:-1]
    chosen[:-1] &= often[:-1] >= often[1:]
    at = np.flatnonzero(chosen)
    after = np.flatnonzero(np.diff(at) == 1) + 1
    first = np.flatnonzero(np.diff(after, prepend=-1) != 1)
    within = np.arange(len(after)) - np.repeat(first, np.diff(first, append=len(after)))
    return np.delete(at, after[within % 2 == 0])


def expand(grammar: Grammar, start: int, stop: int) -> np.ndarray:
    """The ids from ``start`` to ``stop`` of a shard."""
    base, lengths = grammar.base, np.concatenate([np.ones(grammar.base, np.int32), grammar.lengths])
    ends = np.cumsum(lengths[grammar.sequence], dtype=np.int64)
    first, last = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, stop, side="left") + 1
    symbols = grammar.sequence[first:last]
    skipped = int(ends[first - 1]) if first else 0
    while len(where := np.flatnonzero(symbols >= base)):
        rules = symbols[where] - base
        begin = np.arange(len(symbols))
        begin[1:] += np.cumsum(symbols[:-1] >= base)
        longer = np.empty(len(symbols) + len(where), np.int32)
        longer[begin] = symbols
        longer[begin[where]], longer[begin[where] + 1] = grammar.lefts[rules], grammar.rights[rules]
        symbols = longer
    return symbols[start - skipped:stop - skipped]


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int = 2, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Writes the ids of all texts, each with ``end_id`` after it, in ascending order of the documents' ids.

    ``folder`` must be new. A null text has the end id only; a null id comes
    first; rows that share an id are in the order of their texts.
    """
    ship_package(docs.sparkSession)
    rows = packed(docs, id_col, text_col).select("id", "text")
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    ordered.mapInArrow(partial(_shards, vocabulary, end_id), _SHARD).write.option("compression", "zstd").parquet(folder)


def read_token_files(spark: SparkSession, folder: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Each document's ``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (4 bytes each, little-endian).

    With ``doc_ids``, only their shards are read and only they are decoded. A
    document without an id has the smallest long.
    """
    ship_package(spark)
    files = spark.read.schema(_SHARD).parquet(folder)
    parts = files.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    if doc_ids is not None:
        holds = [F.lit(i).between(F.col("first_doc"), F.col("last_doc")) for i in doc_ids]
        files = files.filter(F.array_contains(F.array(*holds), True) if holds else F.lit(False))
    rows = files.mapInArrow(partial(_documents, None if doc_ids is None else set(doc_ids)),
                            "part int, doc_id long, start long, ids binary")
    return rows.join(F.broadcast(starts), "part").select("doc_id", (F.col("before") + F.col("start")).alias("start"), "ids")


def _shards(vocabulary: str, end_id: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    encode_all, end = word_ids(vocabulary).encode_all, np.array([end_id], "<u4").tobytes()
    part, start, docs, held, total = TaskContext.get().partitionId(), 0, [], [], 0
    for batch in batches:
        encoded = encode_all(text.as_py() or "" for text in batch.column("text"))
        for doc, ids in zip(batch.column("id").to_pylist(), encoded):
            held.append(ids + end)
            docs.append(doc)
            total += len(held[-1]) // 4
            if total >= SHARD_IDS:
                yield _shard(part, start, docs, held)
                start, docs, held, total = start + total, [], [], 0
    if docs:
        yield _shard(part, start, docs, held)


def _shard(part: int, start: int, docs: list[int], held: list[bytes]) -> pa.RecordBatch:
    ids = np.frombuffer(b"".join(held), "<u4")
    grammar = compress(ids)
    values = (part, start, len(ids), docs[0], docs[-1], docs, [len(x) // 4 for x in held], grammar.base,
              grammar.lefts, grammar.rights, grammar.lengths, grammar.sequence)
    kinds = [pa.int32(), *[pa.int64()] * 4, pa.list_(pa.int64()), pa.list_(pa.int32()), pa.int32(),
             *[pa.list_(pa.int32())] * 4]
    return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)],
                                      [column.split()[0] for column in _SHARD.split(", ")])


def _documents(wanted: set[int] | None, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(len(batch)):
            row = {name: batch.column(name)[k] for name in batch.schema.names}
            arrays = [row[c].values.to_numpy() for c in ("lefts", "rights", "lengths", "sequence")]
            grammar = Grammar(row["base"].as_py(), *arrays)
            docs, ends = row["docs"].values.to_numpy(), np.cumsum(row["sizes"].values.to_numpy(), dtype=np.int64)
            starts = np.concatenate([[0], ends[:-1]])
            chosen = np.arange(len(docs)) if wanted is None else np.flatnonzero(np.isin(docs, list(wanted)))
            if wanted is None:
                ids = expand(grammar, 0, int(ends[-1])).astype("<u4")
                found = [ids[a:b].tobytes() for a, b in zip(starts, ends)]
            else:
                found = [expand(grammar, starts[x], ends[x]).astype("<u4").tobytes() for x in chosen]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(chosen), row["part"].as_py(), np.int32)), pa.array(docs[chosen]),
                 pa.array(starts[chosen] + row["start"].as_py()), pa.array(found, pa.binary())],
                ["part", "doc_id", "start", "ids"])
