"""Packing of documents into batches of similar length.

Documents of a batch are padded to the length of their bucket. The best bucket
edges follow from the histogram of all lengths by dynamic programming. Lengths up
to 16,384 have a cell each and longer ones share some, so that the histogram
stays small, whatever the number of documents.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Lengths that agree in this many leading bits share a cell.
_CELL_BITS = 14
#: Batches that are numbered together.
_BATCHES = 32


def pack_by_length(docs: DataFrame, budget: int = 16_384, buckets: int = 16, id_col: str = "doc_id",
                   length_col: str = "n_tokens") -> DataFrame:
    """``docs`` with the ``padded_length`` of each document's bucket and the ``batch`` it belongs to.

    A batch holds documents of one bucket, and at most ``budget`` tokens with
    padding; a longer document is a batch of its own. The edges of at most
    ``buckets`` buckets minimise the padding of all documents.

    A null length counts as zero; a null id is an id like any other. An empty
    table gives an empty result. ``docs`` is read twice, so it should be stored.
    """
    length = F.coalesce(F.col(f"`{length_col}`"), F.lit(0)).cast("long")
    cells = docs.select(length.alias("length")).groupBy(_cell(F.col("length")).alias("cell")).agg(
        F.max("length").alias("longest"), F.count("*").alias("n"), F.sum("length").alias("total")).toPandas()
    cells = cells.sort_values("cell")
    edges = bucket_edges(cells.longest.to_numpy(), cells.n.to_numpy(), cells.total.to_numpy(), buckets)
    counts = [int(cells.n[(cells.longest > low) & (cells.longest <= high)].sum())
              for low, high in zip([-1, *edges], edges)]
    size = [max(1, budget // max(1, edge)) for edge in edges]
    slots = [max(1, count // (n * _BATCHES)) for count, n in zip(counts, size)]
    bucket = F.size(F.filter(_numbers(edges or [0]), lambda edge: edge < length))
    slot = F.pmod(F.xxhash64(f"`{id_col}`"), F.get(_numbers(slots or [1]), bucket))
    names = [c for c in docs.columns if c.lower() not in ("padded_length", "batch")]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), bucket.alias("bucket"), slot.alias("slot"),
                       length.alias("length"))
    number = F.row_number().over(Window.partitionBy("bucket", "slot").orderBy(F.col(f"row.`{id_col}`"), "length")) - 1
    within = F.floor(number / F.get(_numbers(size or [1]), F.col("bucket")))
    return rows.select(*[F.col("row").getField(c).alias(c) for c in names],
                       F.get(_numbers(edges or [0]), F.col("bucket")).alias("padded_length"),
                       F.concat_ws("-", "bucket", "slot", within).alias("batch"))


def _numbers(values: list[int]) -> Column:
    return F.array(*[F.lit(int(v)).cast("long") for v in values])


def _cell(length: Column) -> Column:
    """The length without its trailing bits: exact up to 16,384 tokens, within 0.02% beyond."""
    step = F.pow(F.lit(2.0), F.greatest(F.length(F.bin(length)) - _CELL_BITS, F.lit(0)))
    return (F.floor(length / step) * step).cast("long")


def bucket_edges(longest: np.ndarray, n: np.ndarray, total: np.ndarray, buckets: int) -> list[int]:
    """The lengths to pad to, so that all padding is least; cells are in order of length.

    A bucket from cell i to j pads longest[j] * (rows up to j - rows before i) minus
    the tokens between. For a given j this is a line in longest[j] for each i, so
    that the best i is found on the lower hull of these lines.
    """
    longest = [int(x) for x in longest]
    count = len(longest)
    if not count:
        return []
    rows, tokens = ([0, *(int(x) for x in np.cumsum(v))] for v in (n, total))
    best, starts = [longest[j] * rows[j + 1] - tokens[j + 1] for j in range(count)], [[0] * count]
    for _ in range(min(buckets, count) - 1):
        hull, at, new, start = [(0, 0, 0)], 0, [], []
        for j in range(count):
            if j:
                line = (-rows[j], best[j - 1] + tokens[j], j)
                while len(hull) > 1 and _hidden(hull[-2], hull[-1], line):
                    hull.pop()
                hull.append(line)
            at = min(at, len(hull) - 1)
            while at + 1 < len(hull) and hull[at + 1][0] * longest[j] + hull[at + 1][1] < hull[at][0] * longest[j] + hull[at][1]:
                at += 1
            slope, height, first = hull[at]
            new.append(longest[j] * rows[j + 1] - tokens[j + 1] + slope * longest[j] + height)
            start.append(first)
        best = new
        starts.append(start)
    edges, last = [], count - 1
    for start in reversed(starts):
        edges.append(longest[last])
        last = start[last] - 1
        if last < 0:
            break
    return edges[::-1]


def _hidden(first: tuple, middle: tuple, last: tuple) -> bool:
    """Whether the middle one of three lines, in order of falling slope, is nowhere the lowest."""
    return (last[1] - first[1]) * (first[0] - middle[0]) <= (middle[1] - first[1]) * (first[0] - last[0])
