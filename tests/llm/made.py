"""Small tables of documents made up for the tests, odd rows among them."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark: SparkSession, texts: list[str | None] | dict[int | None, str | None],
              sources: list[str | None] | None = None) -> DataFrame:
    pairs = list(texts.items()) if isinstance(texts, dict) else list(enumerate(texts))
    rows = [(i, t, "en", sources[k] if sources else f"s{k % 3}", len(t or "")) for k, (i, t) in enumerate(pairs)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def words(rng: random.Random, count: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]
