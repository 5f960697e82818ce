"""Removal of lines that many documents share.

Two Bloom filters hold the hashes of lines seen once and seen twice. They are
built in segments, so that no task holds or sends a whole filter. Only lines
that the second filter suspects of repeating are shuffled, to count their
documents exactly and to choose the one that keeps them. A filter of limited
size can only suspect too many lines, never too few.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchreview.llm.rows import durable, packed, sent_if_small, unpacked
from pitchreview.session import ship_package

_SPACE = " \t\n\r\x0b\x0c"
#: Filter bits for each line that may differ from all others.
_BITS_A_LINE = 8


def remove_common_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, id_col: str = "doc_id",
                        text_col: str = "text", max_filter_bytes: int = 64 << 20) -> DataFrame:
    """``docs`` without lines found in at least ``min_docs`` documents, but for one of these.

    Lines are compared without white space at their ends and with A-Z in lower
    case; those under ``min_chars`` code points always stay. The document with
    the largest id keeps its lines. New columns: ``n_lines``, ``n_dropped``.

    A null or empty text is one empty line. Each row counts as a document; rows
    that share the largest id all keep their lines, and a null id is the
    smallest. An empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    rows = packed(docs, id_col, text_col)
    twice = docs.sparkSession.sparkContext.broadcast(_seen_twice(rows, min_chars, max_filter_bytes))
    suspects = durable(rows.select("id", "text").mapInArrow(
        partial(_suspects, min_chars, twice), "line binary, doc long"))
    # Stored first, so that a line that very many documents hold can be split over tasks in the join.
    common = durable(suspects.groupBy("line").agg(F.count("*").alias("n"), F.max("doc").alias("keeper")).filter(
        F.col("n") >= min_docs))
    dropped = suspects.join(sent_if_small(common), "line").filter("doc != keeper").groupBy("doc").agg(
        F.collect_set("line").alias("dropped"))
    schema = T.StructType([rows.schema["row"], T.StructField("text", T.StringType()),
                           T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())])
    kept = rows.join(dropped, F.col("id") == F.col("doc"), "left").mapInArrow(partial(_without, min_chars), schema)
    return unpacked(kept, docs.columns, {c: F.col(c) for c in ("n_lines", "n_dropped")} | {text_col: F.col("text")})


def _keys(text: str | None, min_chars: int) -> list[bytes | None]:
    """A digest of each line that is long enough to be compared, else None."""
    found = (line.strip(_SPACE) for line in (text or "").split("\n"))
    return [xxhash.xxh3_128_digest(x.encode().lower()) if len(x) >= min_chars else None for x in found]


def _documents(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[tuple[int, set[bytes]]]:
    for batch in batches:
        for doc, text in zip(batch.column("id").to_pylist(), batch.column("text")):
            yield doc, set(_keys(text.as_py(), min_chars)) - {None}


def _seen_twice(rows: DataFrame, min_chars: int, max_bytes: int) -> tuple[int, int, dict[int, bytes]]:
    """The bits of a segment, the number of segments, and the second filter's segments that have any set.

    The text's bytes bound the number of lines, and so the size that is useful.
    """
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(8 * max_bytes, max(1 << 16, _BITS_A_LINE * size // max(1, min_chars)))
    width = 1 << min(20, bits.bit_length() - 1)
    segments = max(1, bits // width)
    parts = rows.select("id", "text").mapInArrow(
        partial(_hashes, min_chars, segments), "segment int, hashes array<long>")
    spark = rows.sparkSession
    tasks = min(segments, int(spark.conf.get("spark.sql.shuffle.partitions")))
    filled = parts.repartition(tasks, "segment").mapInArrow(partial(_filter_rows, width), "segment int, bits binary")
    table = filled.toArrow()
    return width, segments, dict(zip(table.column("segment").to_pylist(), table.column("bits").to_pylist()))


def _numbers(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), np.uint64)[::2]


def _hashes(min_chars: int, segments: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each segment's line hashes of a batch, at most twice each."""
    for batch in batches:
        keys = _numbers([k for _, found in _documents([batch], min_chars) for k in found])
        keys, counts = np.unique(keys, return_counts=True)
        keys = np.repeat(keys, np.minimum(counts, 2))
        segment = keys % np.uint64(segments)
        order = np.argsort(segment, kind="stable")
        own, starts = np.unique(segment[order], return_index=True)
        offsets = np.append(starts, len(keys)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [pa.array(own.astype(np.int32)), pa.ListArray.from_arrays(offsets, pa.array(keys[order].view(np.int64)))],
            ["segment", "hashes"])


def _places(hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The two bits of a hash within its segment."""
    mask = np.uint64(width - 1)
    return (hashes >> np.uint64(40)) & mask, (hashes >> np.uint64(20)) & mask


def _filter_rows(width: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    filters: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for segment, hashes in zip(batch.column("segment").to_pylist(), batch.column("hashes")):
            once, twice = filters.setdefault(segment, (np.zeros(width, bool), np.zeros(width, bool)))
            found, counts = np.unique(hashes.values.to_numpy().view(np.uint64), return_counts=True)
            a, b = _places(found, width)
            again = (once[a] & once[b]) | (counts > 1)
            twice[a[again]] = twice[b[again]] = True
            once[a] = once[b] = True
    for segment, (_, twice) in filters.items():
        if twice.any():
            yield pa.RecordBatch.from_pydict({
                "segment": pa.array([segment], pa.int32()), "bits": pa.array([np.packbits(twice).tobytes()])})


def _suspects(min_chars: int, shared: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    width, segments, filled = shared.value
    twice = np.zeros((segments, width // 8), np.uint8)
    for segment, bits in filled.items():
        twice[segment] = np.frombuffer(bits, np.uint8)
    for batch in batches:
        lines, docs = [], []
        for doc, keys in _documents([batch], min_chars):
            lines += keys
            docs += [doc] * len(keys)
        hashes = _numbers(lines)
        segment = hashes % np.uint64(segments)
        suspected = np.ones(len(hashes), bool)
        for at in _places(hashes, width):
            suspected &= (twice[segment, at >> np.uint64(3)] >> (np.uint8(7) - (at & np.uint64(7)).astype(np.uint8))) & 1 > 0
        chosen = pa.array(suspected)
        yield pa.RecordBatch.from_arrays(
            [pa.array(lines, pa.binary()).filter(chosen), pa.array(docs, pa.int64()).filter(chosen)], ["line", "doc"])


def _without(min_chars: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, total, gone = [], [], []
        for text, dropped in zip(batch.column("text"), batch.column("dropped")):
            text, dropped = text.as_py() or "", set(dropped.as_py() or ())
            lines = text.split("\n")
            kept = [x for x, k in zip(lines, _keys(text, min_chars)) if k not in dropped] if dropped else lines
            texts.append("\n".join(kept))
            total.append(len(lines))
            gone.append(len(lines) - len(kept))
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), pa.array(texts, pa.string()), pa.array(total, pa.int64()), pa.array(gone, pa.int64())],
            ["row", "text", "n_lines", "n_dropped"])
