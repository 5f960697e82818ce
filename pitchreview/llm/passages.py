"""Removal of passages that occur earlier in the collection.

The collection is its own reference, and documents are factored against it as in
relative Lempel-Ziv parsing. The reference is the text that is new where it
stands, so each window of ``words`` words has exactly one place in it: the
first document that holds it, and its first position there.

The reference index is spread over the cluster in blocks by hash:

1. Every window has an anchor, the least of its short word sequences by hash,
   so equal windows have equal anchors. Counting the anchors shows which occur
   once; their windows can't repeat.
2. The other windows are looked up in the reference blocks, which name the
   first document that holds each.
3. Each document is parsed from left to right. A factor starts at a window that
   occurs earlier, and grows by whole windows for as long as they follow each
   other in the reference too. Where they don't, the next factor starts. The
   windows that cross the boundary between two factors or end a passage are
   looked up like all others, so nothing that repeats is left at the edges.
4. The factors are the duplicate spans; their words are removed.

All counts and first documents are partial aggregates, so that a passage that
a third of all documents share costs one row for each task. Only one window in
``words`` of what repeats asks for its place in the reference. Windows are told
apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchreview.llm.hashing import (
    blocks, mixed, sliding, text_bytes, whole_windows, window_hashes, word_hashes,
)
from pitchreview.llm.rows import NO_ID, packed, unpacked
from pitchreview.session import ship_package

_FACTOR = ["first_word", "end_word", "source_id", "source_word"]


def remove_repeated_passages(docs: DataFrame, words: int = 20, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """``docs`` without the words of windows that start earlier in the collection.

    Earlier means in a document with a smaller id, or earlier in the same
    document. Windows are judged on the input. The text becomes its kept words
    joined by one space; new columns are ``n_words``, ``n_removed`` and
    ``factors``: an array of each removed span's first word and end, and of the
    document (``source_id``) and word (``source_word``) where the same words
    stand earlier.

    A null text has no words. A null id sorts before all others. Rows that
    share an id count as one document in different versions: they don't repeat
    each other, and a factor may stand in any of them. An empty table gives an
    empty result.
    """
    if words < 2:
        raise ValueError("words must be at least 2")
    ship_package(docs.sparkSession)
    rows = packed(docs, id_col, text_col)
    anchors = rows.select("id", "text").mapInArrow(partial(_anchor_rows, words), "hash long, id long")
    single = _by_document(
        anchors.groupBy("hash").agg(F.count("*").alias("n"), F.min("id").alias("id")).filter("n = 1"), "single")
    # All uses of these rows are the same plan up to here, so the texts are shuffled once.
    marked = rows.join(single, "id", "left")
    windows = marked.mapInArrow(partial(_window_rows, words), "hash long not null, id long, word int, times int")
    # The reference is shuffled once for both its uses: the filter keeps all columns in
    # either, and hashes that can't be null need no filter of their own in the join. The
    # word comes first, beside the hash, because shuffled rows compress far better so.
    reference = windows.groupBy("hash").agg(
        F.min_by("word", "id").alias("word"), F.min("id").alias("id"), F.sum("times").alias("times"),
    ).filter("word >= 0 and times > 0")
    repeats = marked.join(_by_document(reference, "first"), "id", "left").mapInArrow(
        partial(_repeat_rows, words), "hash long, id long, version long, word int")
    # The key differs from the one that counted the windows, so that Spark shuffles
    # both sides for this join and can split a window that very many documents hold.
    places = repeats.withColumn("key", F.bitwise_not("hash")).join(
        reference.filter("times > 1").select(F.bitwise_not("hash").alias("key"), F.col("id").alias("source_id"),
                         F.col("word").alias("source_word")), "key")
    found = places.groupBy("id").agg(
        F.collect_list(F.struct("version", "word", "source_id", "source_word")).alias("places"))
    schema = T.StructType([
        rows.schema["row"], T.StructField("text", T.StringType()), T.StructField("n_words", T.LongType()),
        T.StructField("n_removed", T.LongType()),
        T.StructField("factors", T.ArrayType(T.StructType([T.StructField(c, T.LongType()) for c in _FACTOR]))),
    ])
    parsed = rows.join(found, "id", "left").mapInArrow(partial(_parsed_rows, words), schema)
    results = {text_col: F.col("text")} | {c: F.col(c) for c in ("n_words", "n_removed", "factors")}
    return unpacked(parsed, docs.columns, results)


def _by_document(hashes: DataFrame, name: str) -> DataFrame:
    """Each document's hashes as one array, which is never longer than its text."""
    return hashes.groupBy("id").agg(F.collect_list("hash").alias(name))


def _anchor_width(words: int) -> int:
    return max(1, min(6, words // 2))


def _anchors(hashes: np.ndarray, first_word: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the short sequences, and which of them are some window's least one."""
    width = _anchor_width(words)
    short, reach = window_hashes(hashes, width), words - width + 1
    chosen = np.zeros(len(short), bool)
    if len(hashes) < words:
        return short, chosen
    least = sliding(short, reach, np.minimum)
    least[~whole_windows(first_word, len(least), words)] = 0
    edge = np.zeros(reach - 1, np.uint64)
    return short, (short == sliding(np.concatenate([edge, least, edge]), reach, np.maximum)) & (short != 0)


def _text_of(positions: np.ndarray, first_word: np.ndarray) -> np.ndarray:
    return np.searchsorted(first_word, positions, side="right") - 1


def _member(hashes: np.ndarray, owners: np.ndarray, lists: pa.Array) -> np.ndarray:
    """Whether each hash is in the list of the text that owns it."""
    lists = lists.cast(pa.large_list(pa.int64()))
    values = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    listed = mixed(np.repeat(np.arange(len(lists), dtype=np.uint64), sizes)) ^ values
    return np.isin(mixed(owners.astype(np.uint64)) ^ hashes, listed)


def _repeatable(hashes: np.ndarray, first_word: np.ndarray, single: pa.Array, words: int) -> np.ndarray:
    """Positions of the windows whose own anchor is found more than once in the collection."""
    if len(hashes) < words:
        return np.zeros(0, np.int64)
    short, chosen = _anchors(hashes, first_word, words)
    at = np.flatnonzero(chosen)
    reach = words - _anchor_width(words) + 1
    alone = np.full(len(short), np.iinfo(np.uint64).max)
    alone[at] = np.where(_member(short[at], _text_of(at, first_word), single), short[at], alone[at])
    free = sliding(short, reach, np.minimum) != sliding(alone, reach, np.minimum)
    return np.flatnonzero(free & whole_windows(first_word, len(free), words))


def _anchor_rows(words: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("id").to_numpy()
        data, offsets = text_bytes(batch.column("text"))
        for a, b in blocks(offsets):
            hashes, first_word = word_hashes(data, offsets[a:b + 1])
            short, chosen = _anchors(hashes, first_word, words)
            at = np.flatnonzero(chosen)
            yield pa.RecordBatch.from_arrays(
                [pa.array(short[at].view(np.int64)), pa.array(ids[a:b][_text_of(at, first_word)])], ["hash", "id"])


def _first_of_each(owners: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each hash comes first in the text that owns it, and how often it comes there."""
    _, starts, times = np.unique(mixed(owners.astype(np.uint64)) ^ hashes, return_index=True, return_counts=True)
    order = np.argsort(starts)
    return starts[order], times[order]


def _window_rows(words: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("id").to_numpy()
        data, offsets = text_bytes(batch.column("text"))
        for a, b in blocks(offsets):
            hashes, first_word = word_hashes(data, offsets[a:b + 1])
            at = _repeatable(hashes, first_word, batch.column("single").slice(a, b - a), words)
            owners, whole = _text_of(at, first_word), window_hashes(hashes, words)[at]
            starts, times = _first_of_each(owners, whole)
            owners, at = owners[starts], at[starts]
            yield pa.RecordBatch.from_arrays(
                [pa.array(whole[starts].view(np.int64)), pa.array(ids[a:b][owners]),
                 pa.array((at - first_word[owners]).astype(np.int32)), pa.array(times.astype(np.int32))],
                ["hash", "id", "word", "times"])


def _repeat_rows(words: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows that together cover all that occurs earlier: one in ``words`` of each run, and its last."""
    for batch in batches:
        ids = batch.column("id").to_numpy()
        data, offsets = text_bytes(batch.column("text"))
        for a, b in blocks(offsets):
            hashes, first_word = word_hashes(data, offsets[a:b + 1])
            part = batch.slice(a, b - a)
            at = _repeatable(hashes, first_word, part.column("single"), words)
            owners, whole = _text_of(at, first_word), window_hashes(hashes, words)[at]
            # A window is new if its document is the first to hold it, where it starts there first.
            earlier = np.ones(len(at), bool)
            starts, _ = _first_of_each(owners, whole)
            earlier[starts] = ~_member(whole[starts], owners[starts], part.column("first"))
            at, owners, whole = at[earlier], owners[earlier], whole[earlier]
            begins = np.diff(at, prepend=-2) != 1
            step = at - at[begins][np.cumsum(begins) - 1]
            asked = (step % words == 0) | np.append(begins[1:], True)[:len(at)]
            at, owners, whole = at[asked], owners[asked], whole[asked]
            versions = np.zeros(b - a, np.int64)
            for k in np.unique(owners):
                versions[k] = _version(part.column("text")[k].as_py().encode())
            yield pa.RecordBatch.from_arrays(
                [pa.array(whole.view(np.int64)), pa.array(ids[a:b][owners]), pa.array(versions[owners]),
                 pa.array((at - first_word[owners]).astype(np.int32))], ["hash", "id", "version", "word"])


def _version(text: bytes) -> int:
    """Tells apart the texts of rows that share an id."""
    return xxhash.xxh3_64_intdigest(text) >> 1


def _factors(places: pa.StructArray, version: int, words: int) -> np.ndarray:
    """A text's factors as rows of first word, end, source document and source word."""
    own = places.flatten()
    own = np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in own], axis=1)
    own = own[own[:, 0] == version][:, 1:]
    own = own[np.argsort(own[:, 0], kind="stable")]
    if not len(own):
        return np.zeros((0, 4), np.int64)
    word, source, shift = own[:, 0], own[:, 1], own[:, 2] - own[:, 0]
    begins = np.ones(len(own), bool)
    begins[1:] = (np.diff(word) > words) | (source[1:] != source[:-1]) | (np.diff(shift) != 0)
    end = word[np.append(begins[1:], True)] + words
    first = np.maximum(word[begins], np.append(0, end[:-1]))
    found = np.stack([first, end, source[begins], first + shift[begins]], axis=1)
    return found[first < end]


def _parsed_rows(words: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the words of their factors."""
    for batch in batches:
        texts, total, removed, sizes, factors = [], [], [], [0], []
        for text, places in zip(batch.column("text"), batch.column("places")):
            data = (text.as_py() or "").encode()
            found = data.split()
            total.append(len(found))
            own = _factors(places.values, _version(data), words) if places.is_valid else np.zeros((0, 4), np.int64)
            kept, done = [], 0
            for first, end in own[:, :2].tolist():
                kept += found[done:first]
                done = end
            kept += found[done:]
            texts.append(b" ".join(kept))
            removed.append(len(found) - len(kept))
            sizes.append(sizes[-1] + len(own))
            factors.append(own)
        columns = np.concatenate(factors).T if factors else np.zeros((4, 0), np.int64)
        columns = [pa.array(columns[k], mask=columns[k] == NO_ID) for k in range(4)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(total, pa.int64()),
             pa.array(removed, pa.int64()),
             pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.StructArray.from_arrays(columns, _FACTOR))],
            ["row", "text", "n_words", "n_removed", "factors"])
