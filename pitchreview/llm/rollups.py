"""Token totals kept up to date by signed changes.

A batch of changes adds documents (+1), removes them (-1), or does both for a
revised one. Each commit stores the batch's sums by source, language and
tokenizer version under the batch's name; totals are the sums of all commits. A
batch that is committed already is left alone, so that a job can be rerun.
"""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchreview.llm.tokens import with_token_counts

_KEYS = ("source", "lang", "tokenizer")


class TokenTotals:
    """The totals under a folder that all executors share."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder.rstrip("/")
        self._files = self._path("").getFileSystem(spark._jsc.hadoopConfiguration())

    def commit(self, batch: str, changes: DataFrame, vocabulary: str, version: str, sign_col: str = "sign",
               text_col: str = "text", source_col: str = "source", lang_col: str = "lang") -> bool:
        """Adds the ``changes`` of a ``batch``; false if the batch was committed before.

        ``sign_col`` is 1 for a text that is new and -1 for one that is gone.
        Null texts have no tokens but count as documents; null sources and
        languages have totals of their own; a null sign changes nothing.
        """
        if self._files.exists(self._path(f"batch={batch}")):
            return False
        sign = F.coalesce(F.col(f"`{sign_col}`"), F.lit(0)).cast("long")
        rows = changes.select(F.col(f"`{source_col}`").alias("source"), F.col(f"`{lang_col}`").alias("lang"),
                              F.lit(version).alias("tokenizer"), sign.alias("sign"), F.col(f"`{text_col}`").alias("text"))
        pending = f"_pending-{uuid.uuid4().hex}"
        counted = with_token_counts(rows, vocabulary)
        counted.groupBy(*_KEYS).agg(
            F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("n_tokens")).alias("tokens"),
        ).write.parquet(f"{self.folder}/{pending}")
        # The batch appears at once or not at all; the loser of two commits removes its own sums.
        if self._files.rename(self._path(pending), self._path(f"batch={batch}")):
            return True
        self._files.delete(self._path(pending), True)
        return False

    def totals(self) -> DataFrame:
        """``documents`` and ``tokens`` by source, language and tokenizer version, over all batches."""
        kinds = "source string, lang string, tokenizer string, documents long, tokens long"
        if self._files.exists(self._path("")):
            deltas = self.spark.read.schema(kinds).parquet(self.folder)
        else:
            deltas = self.spark.createDataFrame([], kinds)
        return deltas.groupBy(*_KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).filter(
            "documents != 0 OR tokens != 0")

    def _path(self, name: str) -> JavaObject:
        return self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
