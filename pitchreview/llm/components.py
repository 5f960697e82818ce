"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchreview.llm.rows import durable


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it reaches, for each node that reaches a smaller one.

    ``links`` has two columns of numbers. Each round hangs every node's larger
    neighbours, then its smaller ones, under the smallest of them, until all
    components are stars. That takes few rounds, for long chains too.
    """
    links = durable(links.toDF("node", "root").select(
        F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")).filter("node != root").distinct())
    state = _state(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        larger = _under_least(both).filter("node > hub").select("node", F.col("least").alias("root")).distinct()
        smaller = _under_least(larger)
        own = smaller.select(F.col("hub").alias("node"), "least")
        links = smaller.select("node", "least").unionByName(own).filter("node != least").select(
            "node", F.col("least").alias("root")).distinct()
        links = durable(links)
        before, state = state, _state(links)
        if state == before:
            break
    return links


def _under_least(links: DataFrame) -> DataFrame:
    """Each neighbour (``node``) of a ``hub`` beside the least of them all, the hub included."""
    least = links.groupBy("node").agg(F.min("root").alias("least")).select(
        F.col("node").alias("hub"), F.least("node", "least").alias("least"))
    return links.join(least, F.col("node") == F.col("hub")).select(F.col("root").alias("node"), "hub", "least")


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())
