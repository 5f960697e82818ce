"""Finds hard negatives: vectors of another label that score close below an anchor's positives.

The search runs on an inverted multi-index. Each half of the dimensions has a
codebook, and a cell holds the vectors with the same two nearest codes. A half's
score in a cell is at most that of the code plus the anchor half's length times the
code's radius. A heap visits an anchor's cells by the sum of its two bounds, highest first.

What is looked for are windows: the best few vectors of the right label whose
scores lie in a range. The first cells show what a window can do without, and
the rest are visited until no cell can hold anything better. Then the window is
certified, so that results are exact, however well the codes fit.

Cells and the anchors that visit them are dealt out in parts, so that copies of
one vector or anchors of one place don't pile up in a task.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pitchreview.llm.rows import durable
from pitchreview.session import ship_package

#: Components are below this, so that scores of up to 2^10 dimensions are exact.
LARGEST = 1 << 20
#: Vectors in a cell on average, and those whose cells each window visits first.
CELL_VECTORS, _NEAR_VECTORS = 512, 2048
#: The most vectors of a cell, and windows that visit it, that one task compares.
_PART_VECTORS, _PART_WINDOWS = 8192, 4096
#: Vectors that the codebooks are learnt from, and the most codes of each.
_LEARNT_FROM, _MOST_CODES = 8192, 256

_WINDOW = "anchor long, positive long, score long, label long, vector array<int>, low long, high long, stop long"
_ENDLESS = 1 << 60


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, low: int = 50,
                   high: int = 95, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label") -> DataFrame:
    """For each of ``anchors`` and its best ``positives``, the best ``negatives`` that score close below them.

    Both tables have the same columns. A component x counts as floor(``scale`` *
    x), and a score is the inner product with the anchor. Positives have the
    anchor's label and another id, negatives another label and ``low`` to ``high``
    percent of the positive's score. Higher scores come first, then smaller ids. The
    result is anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    Rows take no part if their id, label or vector is null, if the vector has
    another length than most, or if it holds a null, a non-finite number or one of
    2^20 or more after scaling. Of rows that share an id, the one with the least
    vector counts. No vectors or no anchors give no rows.
    """
    ship_package(vectors.sparkSession)
    rows = _usable(vectors, scale, id_col, vector_col, label_col)
    length = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    length = length.length if length else 0
    rows, asked = (x.filter(F.size("vector") == length) for x in (
        rows, _usable(anchors, scale, id_col, vector_col, label_col)))
    index = _Index.of(rows)
    everything = F.lit(-_ENDLESS), F.lit(_ENDLESS)
    near = index.best(_windows(asked, F.lit(None), F.lit(None), *everything), positives, same_label=True)
    pairs = near.select("anchor", F.col("id").alias("positive"), F.col("found").alias("score")).join(
        asked.withColumnRenamed("id", "anchor"), "anchor")
    below, above = F.ceil(F.col("score") * low / 100), F.floor(F.col("score") * high / 100)
    wanted = _windows(pairs.withColumnRenamed("anchor", "id"), F.col("positive"), F.col("score"), below, above).filter("low <= high")
    found = index.best(wanted, negatives, same_label=False)
    return found.select(F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
                        F.col("id").alias("negative_id"), F.col("score").alias("positive_score"),
                        F.col("found").alias("negative_score"))


def _usable(vectors: DataFrame, scale: int, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    vector = F.col(f"`{vector_col}`")
    fits = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LARGEST, F.lit(False)))
    used = F.col(f"`{id_col}`").isNotNull() & F.col(f"`{label_col}`").isNotNull() & vector.isNotNull() & fits
    rows = vectors.filter(F.coalesce(used, F.lit(False))).select(
        F.col(f"`{id_col}`").cast("long").alias("id"), F.struct(
            F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("vector"),
            F.xxhash64(F.col(f"`{label_col}`").cast("string")).alias("label")).alias("row"))
    return rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.label", "row.vector")


def _windows(asked: DataFrame, positive: Column, score: Column, low: Column, high: Column) -> DataFrame:
    return asked.select(F.col("id").alias("anchor"), positive.cast("long").alias("positive"), score.cast("long").alias("score"),
                        "label", "vector", low.cast("long").alias("low"), high.cast("long").alias("high"),
                        low.cast("long").alias("stop"))


class _Cells(NamedTuple):
    """For each half: codes and radii. For each pair of codes: its number of vectors."""

    codes: list[np.ndarray]
    radii: list[np.ndarray]
    counts: np.ndarray

    def by_bound(self, vector: np.ndarray) -> Iterator[tuple[float, int]]:
        """All cells, by the highest score that one of their vectors may have."""
        bounds, orders, start = [], [], 0
        for codes, radii in zip(self.codes, self.radii):
            half = vector[start:start + codes.shape[1]]
            bound = codes @ half + np.sqrt(half @ half) * radii
            orders.append(np.argsort(-bound, kind="stable"))
            bounds.append(bound[orders[-1]])
            start += codes.shape[1]
        (first, second), heap = bounds, [(-bounds[0][0] - bounds[1][0], 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            yield -bound, int(orders[0][i]) * len(second) + int(orders[1][j])
            if j + 1 < len(second):
                heapq.heappush(heap, (-first[i] - second[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(first):
                heapq.heappush(heap, (-first[i + 1] - second[0], i + 1, 0))


class _Index:
    """Vectors with their cells, and what is known of the cells."""

    def __init__(self, rows: DataFrame, cells: _Cells) -> None:
        self.rows, self.cells = rows, cells

    @classmethod
    def of(cls, rows: DataFrame) -> _Index:
        rows = durable(rows)
        count = rows.count()
        number = int(np.clip(round((count / CELL_VECTORS)**0.5), 2, _MOST_CODES))
        # Few vectors lie below this hash, so that tasks don't send a limit's worth of rows each.
        below = min(2**63 - 1, 4 * _LEARNT_FROM * 2**64 // max(1, count) - 2**63)
        sample = rows.select("vector").filter(F.xxhash64("vector") <= below).orderBy(F.xxhash64("vector")).limit(
            _LEARNT_FROM).toArrow()
        matrix = _matrix(sample.column("vector").combine_chunks())
        half = matrix.shape[1] // 2
        codes = [_codebook(matrix[:, :half], number), _codebook(matrix[:, half:], number)]
        coded = durable(rows.mapInArrow(partial(_coded, codes), "id long, label long, vector array<int>, cell int, "
                                        "away array<double>, place int"))
        # One row for each pair of codes, at most.
        known = coded.groupBy("cell").agg(F.count("*").alias("n"), *[F.max(F.col("away")[k]).alias(f"r{k}") for k in (0, 1)]).collect()
        radii, counts = [np.zeros(len(c)) for c in codes], np.zeros(len(codes[0]) * len(codes[1]), np.int64)
        for r in known:
            counts[r.cell] = r.n
            for k, code in enumerate(divmod(r.cell, len(codes[1]))):
                radii[k][code] = max(radii[k][code], r[f"r{k}"])
        return cls(coded, _Cells(codes, radii, counts))

    def best(self, windows: DataFrame, wanted: int, same_label: bool) -> DataFrame:
        """The ``wanted`` best vectors (``id``, ``found``) of each window, by ``rank``."""
        windows = durable(windows)
        key = ["anchor", "positive", "score"]
        first = durable(_ranked(self._compared(windows, True, wanted, same_label), wanted))
        full = first.filter(F.col("rank") == wanted).select(
            "anchor", F.coalesce("positive", F.lit(0)).alias("of"), F.col("found").alias("least"))
        rest = windows.withColumn("of", F.coalesce("positive", F.lit(0))).join(full, ["anchor", "of"], "left").withColumn(
            "stop", F.coalesce("least", "stop")).select(*windows.columns)
        others = self._compared(rest, False, wanted, same_label)
        return _ranked(first.select(*key, "id", "found").unionByName(others), wanted)

    def _compared(self, windows: DataFrame, near: bool, wanted: int, same_label: bool) -> DataFrame:
        """The best vectors of each part of the cells that windows visit first (``near``), or after that."""
        visits = durable(windows.mapInArrow(partial(_visits, self.cells, near), f"{_WINDOW}, cell int"))
        parts = visits.groupBy("cell").agg(F.ceil(F.count("*") / _PART_WINDOWS).cast("int").alias("visit_parts"))
        sizes = self.rows.sparkSession.createDataFrame(
            [(k, -(-int(n) // _PART_VECTORS)) for k, n in enumerate(self.cells.counts)], "cell int, row_parts int")
        parts = F.broadcast(parts.join(sizes, "cell"))
        together = ["cell", "part", "visit_part"]
        rows = self.rows.join(parts, "cell").withColumn("part", F.col("place") % F.col("row_parts")).withColumn(
            "visit_part", F.explode(F.sequence(F.lit(0), F.col("visit_parts") - 1))).select("id", "label", "vector", *together)
        dealt = visits.join(parts, "cell").withColumn(
            "visit_part", F.pmod(F.xxhash64("anchor", "positive"), F.col("visit_parts")).cast("int")).withColumn(
            "part", F.explode(F.sequence(F.lit(0), F.col("row_parts") - 1))).drop("row_parts", "visit_parts")
        return dealt.groupBy(*together).cogroup(rows.groupBy(*together)).applyInArrow(
            partial(_compared, wanted, same_label), "anchor long, positive long, score long, id long, found long")


def _ranked(found: DataFrame, wanted: int) -> DataFrame:
    order = Window.partitionBy("anchor", "positive").orderBy(F.desc("found"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= wanted)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1 if len(column) else 0).astype(np.float64)


def _nearest(vectors: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return ((codes**2).sum(1) - 2 * vectors @ codes.T).argmin(1)


def _codebook(vectors: np.ndarray, number: int, rounds: int = 8) -> np.ndarray:
    """At most ``number`` codes near many of the vectors."""
    codes = vectors[:number].copy() if len(vectors) else np.zeros((1, vectors.shape[1]))
    for _ in range(rounds if len(vectors) else 0):
        code = _nearest(vectors, codes)
        for k in np.unique(code):
            codes[k] = vectors[code == k].mean(0)
    return codes


def _coded(codes: list[np.ndarray], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        matrix, cell, away = _matrix(batch.column("vector")), 0, []
        for part, half in zip(np.split(matrix, [codes[0].shape[1]], axis=1), codes):
            code = _nearest(part, half)
            cell = cell * len(half) + code
            away.append(np.sqrt(((part - half[code])**2).sum(1)))
        both = pa.ListArray.from_arrays(np.arange(len(batch) + 1, dtype=np.int32) * 2, pa.array(np.stack(away, 1).ravel()))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(cell, pa.int32()), both, pa.array(np.arange(len(batch)), pa.int32())],
            [*batch.schema.names, "cell", "away", "place"])


def _visits(cells: _Cells, near: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each window beside the cells that it visits."""
    for batch in batches:
        rows, visited = [], []
        for k, (vector, stop) in enumerate(zip(_matrix(batch.column("vector")), batch.column("stop").to_pylist())):
            seen = 0
            for bound, cell in cells.by_bound(vector):
                # Scores are integers, so that half of one allows for rounding.
                if bound < stop - 0.5 or near and seen >= _NEAR_VECTORS:
                    break
                if cells.counts[cell] and near == (seen < _NEAR_VECTORS):
                    rows.append(k)
                    visited.append(cell)
                seen += cells.counts[cell]
            if len(rows) > 10_000 or k == len(batch) - 1:
                yield pa.RecordBatch.from_arrays([*batch.take(pa.array(rows, pa.int32())).columns, pa.array(visited, pa.int32())],
                                                 [*batch.schema.names, "cell"])
                rows, visited = [], []


def _compared(wanted: int, same_label: bool, windows: pa.Table, rows: pa.Table) -> pa.Table:
    out = [[np.zeros(0, np.int64)] for _ in range(3)]
    if len(windows) and len(rows):
        rows = rows.sort_by("id").combine_chunks()
        windows = windows.combine_chunks()
        vectors, asked = (_matrix(x.column("vector").combine_chunks()) for x in (rows, windows))
        ids, labels = (rows.column(c).to_numpy() for c in ("id", "label"))
        # Vectors that score below ``stop`` can't be among the best any more.
        own, label, low, high = (windows.column(c).to_numpy()[:, None] for c in ("anchor", "label", "stop", "high"))
        step = max(1, (1 << 21) // len(ids))
        for at in range(0, len(asked), step):
            part = slice(at, at + step)
            score = (asked[part] @ vectors.T).astype(np.int64)
            fits = (score >= low[part]) & (score <= high[part]) & ((labels == label[part]) == same_label) & (ids != own[part])
            # Rows are in the order of their ids, which settles ties.
            order = np.where(fits, score * len(ids) - np.arange(len(ids)), np.iinfo(np.int64).min)
            top = np.argpartition(order, max(0, len(ids) - wanted), axis=1)[:, -wanted:]
            window, column = np.nonzero(np.take_along_axis(fits, top, 1))
            row = top[window, column]
            for values, new in zip(out, (window + at, ids[row], score[window, row])):
                values.append(new)
    window, ids, found = map(np.concatenate, out)
    names = windows.select(["anchor", "positive", "score"]).take(pa.array(window))
    return names.append_column("id", pa.array(ids)).append_column("found", pa.array(found))
