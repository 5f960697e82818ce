"""Clusters vectors around centroids, with each distance summed from a dictionary.

The dimensions are cut into blocks. Groups of vectors are stored with a dictionary
for each block, as Parquet's row groups are: the distinct parts that vectors have
there, and each vector's code. This loses nothing, and no dictionary grows with the
table. A round computes the distance of every distinct part to every centroid once.
A vector's distance to a centroid is the sum of those that its codes name.

All numbers are integers, so that results don't depend on how vectors are dealt.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchreview.llm.rows import durable
from pitchreview.session import ship_package

#: Vectors that share dictionaries, at most.
GROUP_VECTORS = 1 << 16
#: Components are below this, so that squared distances of up to 2^10 dimensions fit a long.
LARGEST = 1 << 25

_ENCODED = "ids array<long>, parts binary, sizes array<int>, codes binary"


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, scale: int = 64, length: int = 64,
                    block: int = 2, seed: str = "1", id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The cluster of each vector: the id, cluster, distance, cluster_inertia, inertia and centroid.

    A component x counts as floor(``scale`` * x). The first centroids are the
    vectors whose ids have the smallest SHA-256 behind ``seed`` and a colon. Each of
    ``rounds`` rounds assigns every vector to the nearest centroid (squared
    Euclidean distance; ties to the smaller number), then moves each centroid to
    the floor of its vectors' mean. A centroid without vectors stays. At the end,
    all vectors are assigned once more. ``cluster_inertia`` and ``inertia`` are
    the distances summed over the cluster and over all.

    Vectors take no part if they are null, haven't ``length`` components, or hold
    a null, a non-finite number or one of 2^25 or more after scaling. Rows may share
    an id or have none. Fewer vectors than ``clusters`` make fewer clusters; none
    give no rows. Other columns are left out.
    """
    ship_package(vectors.sparkSession)
    scaled = F.transform(F.col(f"`{vector_col}`"), lambda x: F.floor(x.cast("double") * scale))
    fits = F.forall(f"`{vector_col}`", lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LARGEST, F.lit(False)))
    usable = (F.size(f"`{vector_col}`") == length) & fits
    rows = vectors.filter(F.coalesce(usable, F.lit(False))).select(F.col(f"`{id_col}`").cast("long").alias("id"), scaled.alias("vector"))
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    first = rows.orderBy(F.sha2(text, 256), "vector").limit(clusters).collect()
    names = (id_col, "cluster", "distance", "cluster_inertia", "inertia", "centroid")
    if not first:
        return vectors.sparkSession.createDataFrame([], "id long, n int, d long, c long, a long, v array<long>").toDF(*names)
    centroids = np.array([r.vector for r in first], np.int64)
    encoded = durable(rows.mapInArrow(partial(_encoded, block), _ENCODED))
    for _ in range(rounds):
        sums = encoded.mapInArrow(partial(_sums, block, centroids), "cluster int, place int, total long, n long")
        for r in sums.groupBy("cluster", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
            centroids[r.cluster, r.place] = r.total // r.n
    placed = durable(encoded.mapInArrow(partial(_assigned, block, centroids), "id long, cluster int, distance long"))
    inertia = {r.cluster: r.total for r in placed.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    # One row for each cluster.
    about = vectors.sparkSession.createDataFrame(
        [(k, total, sum(inertia.values()), centroids[k].tolist()) for k, total in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return placed.join(F.broadcast(about), "cluster").select(
        "id", "cluster", "distance", "cluster_inertia", "inertia", "centroid").toDF(*names)


def _encoded(block: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Groups of vectors with their dictionaries: all distinct parts, how many each block has, and codes by block."""
    held, count = [], 0
    for batch in batches:
        for start in range(0, len(batch), GROUP_VECTORS):
            part = batch.slice(start, GROUP_VECTORS)
            if count + len(part) > GROUP_VECTORS:
                yield _group(block, held)
                held, count = [], 0
            held.append(part)
            count += len(part)
    if count:
        yield _group(block, held)


def _group(block: int, held: list[pa.RecordBatch]) -> pa.RecordBatch:
    table = pa.Table.from_batches(held).combine_chunks()
    matrix = table.column("vector").combine_chunks().flatten().to_numpy().reshape(len(table), -1).astype(np.int32)
    parts, sizes, codes = [], [], []
    for at in range(0, matrix.shape[1], block):
        distinct, code = np.unique(matrix[:, at:at + block], axis=0, return_inverse=True)
        parts.append(distinct.tobytes())
        sizes.append(len(distinct))
        codes.append(code.astype(np.uint16).tobytes())
    return pa.RecordBatch.from_arrays(
        [pa.array([table.column("id").to_pylist()], pa.list_(pa.int64())), pa.array([b"".join(parts)]),
         pa.array([sizes], pa.list_(pa.int32())), pa.array([b"".join(codes)])], ["ids", "parts", "sizes", "codes"])


def _blocks(row: dict, block: int, length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each block's first dimension, its distinct parts and the vectors' codes."""
    parts, codes = np.frombuffer(row["parts"], np.int32), np.frombuffer(row["codes"], np.uint16).reshape(-1, len(row["ids"]))
    done = 0
    for k, size in enumerate(row["sizes"]):
        width = min(block, length - k * block)
        yield k * block, parts[done:done + size * width].reshape(size, width).astype(np.int64), codes[k]
        done += size * width


def _nearest(row: dict, block: int, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The cluster of each vector of a group, and the squared distance to its centroid."""
    total = np.zeros((len(row["ids"]), len(centroids)), np.int64)
    for at, parts, codes in _blocks(row, block, centroids.shape[1]):
        away = ((parts[:, None, :] - centroids[None, :, at:at + parts.shape[1]])**2).sum(2)
        total += away[codes]
    cluster = total.argmin(1)
    return cluster, total[np.arange(len(total)), cluster]


def _sums(block: int, centroids: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each cluster's componentwise sum over a group of vectors: how often it has each part, times the part."""
    clusters, length = centroids.shape
    for batch in batches:
        for row in batch.to_pylist():
            cluster, _ = _nearest(row, block, centroids)
            sums = np.zeros((clusters, length), np.int64)
            for at, parts, codes in _blocks(row, block, length):
                often = np.bincount(cluster * len(parts) + codes, minlength=clusters * len(parts)).reshape(clusters, -1)
                sums[:, at:at + parts.shape[1]] = often @ parts
            found = np.bincount(cluster, minlength=clusters)
            some = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(some, length), pa.int32()), pa.array(np.tile(np.arange(length), len(some)), pa.int32()),
                 pa.array(sums[some].ravel()), pa.array(np.repeat(found[some], length))], ["cluster", "place", "total", "n"])


def _assigned(block: int, centroids: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            cluster, distance = _nearest(row, block, centroids)
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["ids"], pa.int64()), pa.array(cluster, pa.int32()), pa.array(distance)], ["id", "cluster", "distance"])
