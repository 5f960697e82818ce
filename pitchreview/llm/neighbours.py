"""Nearest neighbours by a permutation index.

Each vector is represented by its nearest pivots in order. An inverted file
holds, for each pivot, the vectors that have it among their first ones. A query
reads the lists of its own first pivots, ranks what it finds there by how far
the two orders differ (Spearman's footrule), and compares the best part of each
list with the query itself.

Equal vectors are one entry with their smallest ids. Long lists are split into
parts, each searched by a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pitchreview.llm.rows import durable
from pitchreview.session import ship_package

#: The most entries and queries of a list that one task compares.
_PART_ENTRIES, _PART_QUERIES = 8192, 512


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, pivots: int = 128, order: int = 32,
                    posted: int = 12, compared: float = 0.4, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest of all ``vectors`` to each of ``queries``: query_id, rank, vec_id, score.

    Nearness is the Euclidean distance (``score``), with ties to the smaller
    id; a query's own id is left out. ``pivots`` vectors, chosen by hash, span
    the index, and a vector is represented by its ``order`` nearest and posted
    under the ``posted`` first of them. The best ``compared`` share of each
    list, and at least 200 entries, are compared exactly.

    Rows take no part if their id is null, or if their vector is null, zero, of
    another length than most, or holds a null or non-finite number. Rows that
    share an id count as one neighbour, the nearest. No vectors give no rows.
    """
    ship_package(vectors.sparkSession)
    rows = _usable(vectors, id_col, vector_col)
    length = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if length is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    same = F.size("vector") == length[0]
    asked = _usable(queries, id_col, vector_col).filter(same)
    smallest = Window.partitionBy("vector").orderBy("id")
    entries = durable(rows.filter(same).withColumn("place", F.row_number().over(smallest)).filter(
        F.col("place") <= k + 1).groupBy("vector").agg(F.collect_list("id").alias("ids")))
    # Few entries lie below this hash, so that tasks don't send a limit's worth of rows each.
    below = min(2**63 - 1, 4 * pivots * 2**64 // max(1, entries.count()) - 2**63)
    chosen = entries.select("vector").filter(F.xxhash64("vector") <= below).orderBy(
        F.xxhash64("vector"), "vector").limit(pivots).toArrow()
    centres = _matrix(chosen.column("vector"))
    place = partial(_posted_rows, centres, order, posted)
    posts = durable(entries.mapInArrow(place, "pivot int, vector array<double>, ids array<long>, nearest array<short>"))
    asked_once = asked.groupBy("vector").agg(F.array(F.min("id")).alias("ids"))
    probes = durable(asked_once.mapInArrow(place, posts.schema))
    parts, query_parts = _parts(posts, len(centres), _PART_ENTRIES), _parts(probes, len(centres), _PART_QUERIES)
    found = _dealt(probes, query_parts, parts, "part", "other").groupBy("pivot", "part", "other").cogroup(
        _dealt(posts, parts, query_parts, "other", "part").groupBy("pivot", "part", "other")).applyInArrow(
        partial(_searched, k, len(centres), compared), "query long, id long, score double")
    best = Window.partitionBy("query").orderBy("score", "id")
    found = found.groupBy("query", "id").agg(F.min("score").alias("score")).withColumn(
        "place", F.row_number().over(best)).filter(F.col("place") <= k + 1)
    lists = found.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("score", "id"))).alias("found"))
    named = asked_once.select("vector", F.col("ids")[0].alias("query")).join(lists, "query").select("vector", "found")
    others = F.filter("found", lambda x: x["id"] != F.col("id"))
    return asked.select("id", "vector").distinct().join(named, "vector").select(
        F.col("id").alias("query_id"), F.posexplode(F.slice(others, 1, k)).alias("place", "near")).select(
        "query_id", (F.col("place") + 1).alias("rank"), F.col("near.id").alias("vec_id"), F.col("near.score").alias("score"))


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    rows = vectors.select(F.col(f"`{id_col}`").cast("long").alias("id"),
                          F.col(f"`{vector_col}`").cast("array<double>").alias("vector"))
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return rows.filter(F.col("id").isNotNull() & F.col("vector").isNotNull()).filter(
        ~bad & F.exists("vector", lambda x: x != 0))


def _parts(rows: DataFrame, pivots: int, size: int) -> Column:
    """Into how many parts the list of each pivot is split."""
    counts = {r.pivot: -(-r["count"] // size) for r in rows.groupBy("pivot").count().collect()}
    return F.get(F.array(*[F.lit(counts.get(p, 1)) for p in range(pivots)]), F.col("pivot"))


def _dealt(rows: DataFrame, own: Column, others: Column, each: str, name: str) -> DataFrame:
    """``rows`` in their own part of a list, once for each part of the other side."""
    return rows.withColumn(name, F.pmod(F.xxhash64("vector"), own).cast("int")).withColumn(
        each, F.explode(F.sequence(F.lit(0), others.cast("int") - 1)))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _posted_rows(centres: np.ndarray, order: int, posted: int,
                 batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    order = min(order, len(centres))
    for batch in batches:
        if not len(batch):
            continue
        distances = (centres**2).sum(1) - 2 * _matrix(batch.column("vector")) @ centres.T
        nearest = np.argsort(distances, axis=1, kind="stable")[:, :order].astype(np.int16)
        first = nearest[:, :posted]
        rows = pa.array(np.repeat(np.arange(len(batch)), first.shape[1]))
        orders = pa.ListArray.from_arrays(np.arange(len(batch) + 1, dtype=np.int32) * order, pa.array(nearest.ravel()))
        yield pa.RecordBatch.from_arrays(
            [pa.array(first.ravel().astype(np.int32)), batch.column("vector").take(rows),
             batch.column("ids").take(rows), orders.take(rows)], ["pivot", "vector", "ids", "nearest"])


def _footrule(query: np.ndarray, entries: np.ndarray, pivots: int) -> np.ndarray:
    """How far the order of each entry's pivots is from the query's; a missing pivot is past the end."""
    order = len(query)
    place = np.full(pivots, order, np.int16)
    place[query] = np.arange(order, dtype=np.int16)
    total = np.full(len(entries), order * (order + 1) // 2, np.int16)
    for k in range(order):
        at = place[entries[:, k]]
        total += np.abs(at - np.int16(k)) - (np.int16(order) - at)
    return total


def _searched(k: int, pivots: int, compared: float, queries: pa.Table, entries: pa.Table) -> pa.Table:
    out = [], [], []
    if len(queries) and len(entries):
        vectors, orders = _matrix(entries.column("vector")), np.ascontiguousarray(_matrix(entries.column("nearest")))
        ids = entries.column("ids").to_pylist()
        asked = queries.column("ids").to_pylist()
        taken = min(len(ids), max(200, int(compared * len(ids))))
        for own, vector, order in zip(asked, _matrix(queries.column("vector")), _matrix(queries.column("nearest"))):
            near = np.argpartition(_footrule(order, orders, pivots), taken - 1)[:taken]
            score = np.sqrt(((vectors[near] - vector)**2).sum(1))
            # Each entry has an id at least, so that the k + 1 nearest entries, with ties, are enough.
            edge = np.partition(score, min(k, taken - 1))[min(k, taken - 1)]
            found = sorted((float(score[x]), i) for x in np.flatnonzero(score <= edge) for i in ids[near[x]])[:k + 1]
            out[0].extend(own * len(found))
            out[1].extend(i for _, i in found)
            out[2].extend(s for s, _ in found)
    return pa.table({"query": pa.array(out[0], pa.int64()), "id": pa.array(out[1], pa.int64()),
                     "score": pa.array(out[2], pa.float64())})
