"""Finds the phrases of test items in a collection of documents by a positional index.

Each row of the index is an inverted file over a block of documents: its terms,
and for each term the ascending positions (postings) of its words. A block is
built and searched by one task, so that no word is shuffled and a common word
is never gathered in one place. Stored once, an index serves any number of searches.

A search cuts the items into windows. In each block, a window with a missing
term is dropped. The postings of its rarest term there give the places where it
may lie; they are intersected with those of its other terms, shifted by their
distance in the window, rarest first.

Terms are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchreview.llm.hashing import BLOCK_BYTES, blocks, text_bytes, word_hashes
from pitchreview.llm.rows import NO_ID, durable, filled_id
from pitchreview.session import ship_package

#: Words that one row of the index holds, or a few more.
INDEX_WORDS = 1 << 20
#: A text may lie in several rows. Each repeats this many words of the one before.
REPEATED_WORDS = 64
#: Index rows in one stored file. Parquet files are read by thousands of rows at once, which would be gigabytes here.
FILE_ROWS = 4
#: Windows that a task gets at once, and places that it looks at together.
SEARCHED_WINDOWS, _PLACES = 200_000, 1 << 21

_INDEX = ("keys array<long>, ids array<long>, starts array<int>, skipped array<long>, n_words int, "
          "terms binary, ends binary, postings binary")
_MATCH = "array<struct<item_id: long, first_word: long, end_word: long>>"


def _lowered_words() -> np.ndarray:
    """For each byte: lower case for A-Z, a space for ASCII that is no letter or digit, else itself."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[[c for c in range(128) if not chr(c).isalnum()]] = 32
    return table


_LOWERED = _lowered_words()


def build_phrase_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The positional index of ``docs``, in rows of several megabytes; see ``write_phrase_index``.

    Words are runs of ASCII letters and digits and of all characters beyond
    ASCII; A-Z count as a-z. A null or empty text has no words. Rows may share an
    id or have none: each is a document. An empty table gives an empty index.
    """
    ship_package(docs.sparkSession)
    return docs.select(filled_id(id_col).alias("id"), F.col(f"`{text_col}`").alias("text")).mapInArrow(_index_rows, _INDEX)


def write_phrase_index(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Stores the positional index of ``docs`` in a new folder, a few rows to a file, so that tasks hold little at once."""
    build_phrase_index(docs, id_col, text_col).write.option("maxRecordsPerFile", FILE_ROWS).parquet(folder)


def find_phrases(index: DataFrame, items: DataFrame, words: int = 10, slop: int = 0, item_col: str = "item_id",
                 text_col: str = "text") -> DataFrame:
    """One row for each document of a stored ``index``: doc_id, n_words, n_hit and matches.

    A window is ``words`` consecutive words of an item; an item with fewer is
    one window. A match is a window's words in order, with up to ``slop`` other
    words between them. ``matches`` names the items and the words (first, and end
    exclusive) that their matches cover, in parts where these don't overlap;
    ``n_hit`` counts the document's words that any match covers.

    Items may share an id or have none. Items without words match nothing; with
    no items at all, every document is returned without a match.
    """
    if words < 1 or slop < 0 or words + slop > REPEATED_WORDS:
        raise ValueError(f"words must be positive, and with slop at most {REPEATED_WORDS}")
    ship_package(index.sparkSession)
    rows = items.select(filled_id(item_col).alias("id"), F.col(f"`{text_col}`").alias("text"))
    windows = durable(rows.mapInArrow(partial(_window_rows, words), "terms array<long>, id long").groupBy("terms").agg(
        F.collect_set("id").alias("ids")))
    parts = max(1, -(-windows.count() // SEARCHED_WINDOWS))
    part = F.pmod(F.xxhash64("terms"), F.lit(parts))
    found = reduce(DataFrame.unionByName, [
        index.mapInArrow(partial(_matches, _Windows.of(windows.filter(part == k).toArrow()), slop),
                         f"key long, id long, n_words long, matches {_MATCH}") for k in range(parts)])
    whole = found.groupBy("key").agg(F.first("id").alias("id"), F.max("n_words").alias("n_words"),
                                     F.flatten(F.collect_list("matches")).alias("matches"))
    spans = F.array_sort(F.transform("matches", lambda m: F.struct(m["first_word"], m["end_word"])))
    zero = F.lit(0).cast("long")
    hit = F.aggregate(
        spans, F.struct(zero.alias("end"), zero.alias("n")),
        lambda done, m: F.struct(F.greatest(done["end"], m["end_word"]).alias("end"), (done["n"] + F.greatest(
            zero, m["end_word"] - F.greatest(done["end"], m["first_word"]))).alias("n")), lambda done: done["n"])
    named = F.transform("matches", lambda m: m.withField("item_id", F.nullif(m["item_id"], F.lit(NO_ID))))
    return whole.select(F.nullif("id", F.lit(NO_ID)).alias("doc_id"), "n_words", hit.alias("n_hit"), named.alias("matches"))


def _runs(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, int]]:
    """A text column's words by their hashes: the first row, the words, each row's first word and end, words skipped.

    A long text comes in pieces, so that memory doesn't grow with it.
    """
    data, offsets = text_bytes(column)
    for a, b in blocks(offsets):
        low, high = int(offsets[a]), int(offsets[b])
        text = _LOWERED[data[low:high]]
        if high - low <= 2 * BLOCK_BYTES:
            hashes, first = word_hashes(text, offsets[a:b + 1] - low)
            yield a, hashes, first, 0
            continue
        gaps = np.append(np.flatnonzero(text == 32), len(text))
        start, done, last = 0, 0, np.zeros(0, np.uint64)
        while start < len(text):
            end = int(gaps[min(np.searchsorted(gaps, start + BLOCK_BYTES), len(gaps) - 1)])
            hashes = np.concatenate([last, word_hashes(text, np.array([start, end]))[0]])
            yield a, hashes, np.array([0, len(hashes)]), done - len(last)
            done += len(hashes) - len(last)
            start, last = end + 1, hashes[-REPEATED_WORDS:]


def _index_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    next_key, held, size = TaskContext.get().partitionId() << 40, [], 0
    for batch in batches:
        ids = batch.column("id").to_numpy()
        for row, hashes, first, skipped in _runs(batch.column("text")):
            count = len(first) - 1
            held.append((np.arange(count) + next_key + row, ids[row:row + count], first, np.full(count, skipped), hashes))
            size += len(hashes)
            if size >= INDEX_WORDS:
                yield _inverted(held)
                held, size = [], 0
        next_key += len(batch)
    if held:
        yield _inverted(held)


def _inverted(held: list[tuple]) -> pa.RecordBatch:
    keys, ids, firsts, skipped, hashes = zip(*held)
    before = np.cumsum([0, *map(len, hashes)])
    starts = np.concatenate([first[:-1] + n for first, n in zip(firsts, before)])
    words = np.concatenate(hashes)
    order = np.argsort(words, kind="stable")
    words = words[order]
    ends = np.append(np.flatnonzero(words[1:] != words[:-1]) + 1, len(words)) if len(words) else np.zeros(0, np.int64)
    row = {"keys": [np.concatenate(keys)], "ids": [np.concatenate(ids)], "starts": [starts.astype(np.int32)],
           "skipped": [np.concatenate(skipped)], "n_words": [len(words)], "terms": [words[ends - 1].tobytes()],
           "ends": [ends.astype(np.int32).tobytes()], "postings": [order.astype(np.int32).tobytes()]}
    kinds = [pa.list_(pa.int64())] * 2 + [pa.list_(pa.int32()), pa.list_(pa.int64()), pa.int32()] + [pa.binary()] * 3
    return pa.RecordBatch.from_arrays([pa.array(v, kind) for v, kind in zip(row.values(), kinds)], list(row))


def _window_rows(words: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("id").to_numpy()
        for row, hashes, first, skipped in _runs(batch.column("text")):
            for k, (start, end) in enumerate(zip(first, first[1:])):
                if end - start >= words:
                    found = np.lib.stride_tricks.sliding_window_view(hashes[start:end], words)
                elif end > start and not skipped:
                    found = hashes[None, start:end]
                else:
                    continue
                offsets = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(offsets, pa.array(found.ravel().view(np.int64))),
                     pa.array(np.full(len(found), ids[row + k]))], ["terms", "id"])


class _Windows(NamedTuple):
    """Distinct windows: their terms (rows filled up with zeros), their sizes, and the items that hold each."""

    terms: np.ndarray
    sizes: np.ndarray
    first_item: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> _Windows:
        terms, ids = (table.column(c).combine_chunks() for c in ("terms", "ids"))
        sizes = terms.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        matrix = np.zeros((len(sizes), max(sizes, default=1)), np.uint64)
        matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = terms.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
        held = ids.value_lengths().to_numpy(zero_copy_only=False)
        return cls(matrix, sizes, np.concatenate([[0], np.cumsum(held)]).astype(np.int64), ids.flatten().to_numpy(zero_copy_only=False))


class _Postings:
    """One row of the index. A posting's key is its term's number times ``span``, plus its position."""

    def __init__(self, row: dict) -> None:
        self.terms = np.frombuffer(row["terms"], np.uint64)
        self.ends, self.positions = (np.frombuffer(row[c], np.int32).astype(np.int64) for c in ("ends", "postings"))
        self.span = row["n_words"] + 1
        self.begins = np.concatenate([[0], self.ends])[:len(self.ends)]
        self.keys = np.repeat(np.arange(len(self.ends)) * self.span, self.ends - self.begins) + self.positions

    def next(self, term: np.ndarray, position: np.ndarray) -> np.ndarray:
        """The first position of each term from the given one on; a large number if there is none."""
        at = np.searchsorted(self.keys, term * self.span + np.clip(position, 0, self.span - 1))
        return np.where(at < self.ends[term], self.positions[np.minimum(at, len(self.keys) - 1)], 1 << 40)

    def last(self, term: np.ndarray, position: np.ndarray) -> np.ndarray:
        """The last position of each term up to the given one; a negative number if there is none."""
        at = np.searchsorted(self.keys, term * self.span + np.clip(position, -1, self.span - 1), side="right") - 1
        return np.where((at >= self.begins[term]) & (position >= 0), self.positions[at], -1 << 40)


def _places(postings: _Postings, windows: _Windows, slop: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The windows found in a row of the index, each with its first word's position and its end."""
    width = windows.terms.shape[1]
    used = np.arange(width) < windows.sizes[:, None]
    number = np.minimum(np.searchsorted(postings.terms, windows.terms), max(len(postings.terms) - 1, 0))
    if not len(postings.terms) or not len(number):
        return
    chosen = np.flatnonzero(((postings.terms[number] == windows.terms) | ~used).all(1))
    number, used = number[chosen], used[chosen]
    count = np.where(used, (postings.ends - postings.begins)[number], np.iinfo(np.int64).max)
    rarest = np.argsort(count, axis=1, kind="stable")
    fewest = count[np.arange(len(count)), rarest[:, 0]] if len(count) else np.zeros(0, np.int64)
    total, done = np.cumsum(fewest), 0
    while done < len(chosen):
        upto = max(done + 1, int(np.searchsorted(total, (total[done - 1] if done else 0) + _PLACES, side="right")))
        window = np.repeat(np.arange(done, upto), fewest[done:upto])
        pivot = rarest[window, 0]
        within = np.arange(len(window)) - np.repeat(np.cumsum(fewest[done:upto]) - fewest[done:upto], fewest[done:upto])
        place = postings.positions[postings.begins[number[window, pivot]] + within]
        size = windows.sizes[chosen]
        for step in range(1, width):
            other = rarest[window, step]
            shifted = place + other - pivot
            after = other > pivot
            found = postings.next(number[window, other], np.where(after, shifted, np.maximum(shifted - slop, 0)))
            keep = (step >= size[window]) | (found <= np.where(after, shifted + slop, shifted))
            window, pivot, place = window[keep], pivot[keep], place[keep]
        first, last = place - pivot, place - pivot + size[window] - 1
        if slop:
            # The earliest end from here, the latest start for that end, and the earliest end from there:
            # a match that holds no shorter one.
            last = _followed(postings, number[window], size[window], pivot, place, 1)
            first = _followed(postings, number[window], size[window], size[window] - 1, last, -1)
            last = _followed(postings, number[window], size[window], np.zeros_like(pivot), first, 1)
        near = (first >= 0) & (last - first < size[window] + slop)
        yield chosen[window[near]], first[near], last[near] + 1
        done = upto


def _followed(postings: _Postings, terms: np.ndarray, sizes: np.ndarray, column: np.ndarray, place: np.ndarray,
              way: int) -> np.ndarray:
    """Where each window's last (``way`` 1) or first (-1) term lies, going from one term to the nearest next one."""
    for step in range(1, terms.shape[1]):
        other = column + way * step
        term = terms[np.arange(len(terms)), np.clip(other, 0, terms.shape[1] - 1)]
        found = postings.next(term, place + 1) if way > 0 else postings.last(term, place - 1)
        place = np.where((other >= 0) & (other < sizes), found, place)
    return place


def _matches(windows: _Windows, slop: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in (batch.slice(k, 1).to_pylist()[0] for k in range(len(batch))):
            starts = np.array([*row["starts"], row["n_words"]], np.int64)
            parts = [(np.zeros(0, np.int64),) * 3, *_places(_Postings(row), windows, slop)]
            window, first, end = map(np.concatenate, zip(*parts))
            text = np.searchsorted(starts, first, side="right") - 1
            inside = end <= starts[text + 1]
            window, first, end, text = window[inside], first[inside], end[inside], text[inside]
            held = windows.first_item[window + 1] - windows.first_item[window]
            within = np.arange(held.sum()) - np.repeat(np.cumsum(held) - held, held)
            item = windows.items[np.repeat(windows.first_item[window], held) + within]
            yield _by_text(row, starts, np.repeat(text, held), item, np.repeat(first, held), np.repeat(end, held))


def _by_text(row: dict, starts: np.ndarray, text: np.ndarray, item: np.ndarray, first: np.ndarray,
             end: np.ndarray) -> pa.RecordBatch:
    """One row for each text, with the words that each item's matches cover."""
    order = np.lexsort((first, item, text))
    text, item, first, end = text[order], item[order], first[order], end[order]
    other = np.ones(len(text), bool)
    other[1:] = (text[1:] != text[:-1]) | (item[1:] != item[:-1])
    shift = np.cumsum(other) * (row["n_words"] + 1)
    reach = np.maximum.accumulate(end + shift) - shift
    begins = other.copy()
    begins[1:] |= first[1:] > reach[:-1]
    at = np.flatnonzero(begins)
    upto = np.append(at[1:], len(text))[:len(at)] - 1
    moved = np.array(row["skipped"], np.int64) - starts[:-1]
    spans = pa.StructArray.from_arrays(
        [pa.array(item[at]), pa.array(first[at] + moved[text[at]]), pa.array(reach[upto] + moved[text[at]])],
        ["item_id", "first_word", "end_word"])
    offsets = np.searchsorted(text[at], np.arange(len(starts))).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [pa.array(row["keys"], pa.int64()), pa.array(row["ids"], pa.int64()), pa.array(np.diff(starts) + row["skipped"]),
         pa.ListArray.from_arrays(offsets, spans)], ["key", "id", "n_words", "matches"])
