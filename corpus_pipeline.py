"""Prepares a collection of documents for training, stage by stage.

Each stage takes the documents that the one before it kept, as stored in
Parquet. All but the last return documents with the same columns; the last
assigns them to batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchreview.llm.lines import remove_common_lines
from pitchreview.llm.mixing import mix_sources
from pitchreview.llm.packing import pack_by_length
from pitchreview.llm.quality import apply_quality_rules
from pitchreview.llm.simhash import drop_near_copies
from pitchreview.llm.tokens import default_vocabulary, with_token_counts
from pitchreview.session import fresh_folder


def _documents(found: DataFrame, docs: DataFrame) -> DataFrame:
    return found.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines that many documents of their source share."""
    return _documents(apply_quality_rules(docs).filter("kept"), docs)


def unique_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the long lines that several of them share, but for one."""
    return _documents(remove_common_lines(docs), docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    return drop_near_copies(docs)


def weighted_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: not at all, once or twice."""
    mixed = mix_sources(docs).filter("copies > 0")
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*docs.columns)


def training_batches(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their number of tokens, the length they are padded to and their batch.

    Packing reads its input twice, so the counted documents are stored first.
    """
    target = fresh_folder(spark, "counted")
    with_token_counts(docs, default_vocabulary()).write.parquet(target)
    return pack_by_length(spark.read.parquet(target))


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", unique_lines),
    ("near-copy removal", without_near_copies),
    ("source mixing", weighted_sources),
    ("packing", training_batches),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The batches of all documents in ``folder``; each stage's result is stored in the shared folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        target = fresh_folder(spark, "corpus")
        stage(spark, docs, folder).write.parquet(target)
        docs = spark.read.parquet(target)
    return docs
