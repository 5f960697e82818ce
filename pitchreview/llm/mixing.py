"""Mixing of sources to target weights.

Whether a document is taken, and how often, depends on its hash alone: each
source has a threshold, and documents below it are taken once more than the
rest. Sums of sizes by source and hash bucket show the bucket in which a
threshold lies; only that bucket is divided further. Nothing is sorted, and a
larger budget takes all that a smaller one does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pitchreview.llm.rows import WORD, durable, packed, sent_if_small, unpacked

#: Each level of the histogram divides a bucket by this many bits of the hash.
_BITS, _LEVELS = 12, 4


def n_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, max_repeats: int = 2,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``docs`` with ``copies``, from 0 to ``max_repeats``: how often the mix takes each document.

    The sources, by name with null last, weigh ``weights``, repeating. They
    share ``share`` times the size (number of words) of all documents. No
    source gets more than ``max_repeats`` times its own size; the rest of its
    share goes to the others by weight. More new columns: ``size``, and the
    document's ``source_size`` and ``target``.

    Equal rows are taken alike. A null text has size zero; an empty table gives
    an empty result. Equal input gives equal output.
    """
    rows = packed(docs, id_col, text_col).select(
        "row", "text", F.col(f"row.`{source_col}`").alias("source"), n_words(F.col("text")).alias("size"),
        F.xxhash64("id", "text").alias("hash"))
    sized = durable(rows.select("source", "size", "hash"))
    sources = durable(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")),
                                     weights, share, max_repeats))
    copies = F.col("whole") + F.when(_bucket(_LEVELS) < F.col("threshold"), 1).otherwise(0)
    return unpacked(_with_source(rows, _with_threshold(sized, sources)), docs.columns, {
        text_col: F.col("text"), "size": F.col("size"), "source_size": F.col("source_size"), "target": F.col("target"),
        "copies": F.least(copies, F.lit(max_repeats)).cast("int")})


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, max_repeats: int) -> DataFrame:
    """``sizes`` (source, source_size) with each source's ``target``.

    Sources reach their limit in the order of limit over weight. What they leave
    of the budget fills all others up to one level, in proportion to weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    limit = F.lit(float(max_repeats)) * F.col("source_size")
    weighed = sizes.withColumn("weight", F.get(cycle, F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))))
    by_limit = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = by_limit.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.lit(float(share)) * F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    levels = weighed.select("*", (left / open_weight).alias("level"), limit.alias("most"))
    level = F.max(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))).over(everything)
    return levels.select("source", "source_size", F.coalesce(
        F.least(F.col("most"), level * F.col("weight")), F.col("most")).alias("target"))


def _bucket(level: int) -> Column:
    """The leading bits of a document's hash, as a number from zero."""
    return F.shiftrightunsigned("hash", 64 - _BITS * level)


def _with_source(sized: DataFrame, sources: DataFrame) -> DataFrame:
    sources = sent_if_small(sources.withColumnRenamed("source", "own"))
    return sized.join(sources, F.col("source").eqNullSafe(F.col("own"))).drop("own")


def _with_threshold(sized: DataFrame, sources: DataFrame) -> DataFrame:
    """``sources`` with ``whole``, the copies that all documents get, and the ``threshold`` for one more."""
    size, target = F.col("source_size"), F.col("target")
    whole = F.when(size > 0, F.floor(target / size)).otherwise(0)
    found = sources.select("*", whole.alias("whole"), (target - whole * size).alias("wanted"),
                           F.lit(0).cast("long").alias("threshold"))
    for level in range(1, _LEVELS + 1):
        inside = sized if level == 1 else _with_source(sized, found.select("source", "threshold")).filter(
            _bucket(level - 1) == F.col("threshold"))
        sums = inside.groupBy("source", _bucket(level).alias("bucket")).agg(F.sum("size").alias("words"))
        running = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
        places = sums.select(F.col("source").alias("own"), "bucket", "words", running.alias("reached"))
        # A bucket that ends nearer to the target than it begins is taken whole at the last level.
        edge = F.col("reached") - (F.col("words") / 2 if level == _LEVELS else F.lit(0))
        first = found.join(places, F.col("source").eqNullSafe(F.col("own")) & (edge > F.col("wanted"))).groupBy(
            F.col("own")).agg(F.min(F.struct("bucket", (F.col("reached") - F.col("words")).alias("below"))).alias("edge"))
        past = F.shiftleft(F.col("threshold") + 1, _BITS)
        found = durable(found.join(first, F.col("source").eqNullSafe(F.col("own")), "left").select(
            "source", "source_size", "target", "whole",
            F.when(F.col("edge").isNull(), F.col("wanted")).otherwise(F.col("wanted") - F.col("edge.below")).alias("wanted"),
            F.coalesce("edge.bucket", past if level > 1 else F.lit(1 << _BITS)).alias("threshold")))
    return found
