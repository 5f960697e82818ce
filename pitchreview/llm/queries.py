"""The text operators over a folder of tables, each with its production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchreview.llm.clusters import cluster_vectors
from pitchreview.llm.language import fit_languages, with_language
from pitchreview.llm.lines import remove_common_lines
from pitchreview.llm.mixing import mix_sources
from pitchreview.llm.neighbours import nearest_vectors
from pitchreview.llm.packing import pack_by_length
from pitchreview.llm.passages import remove_repeated_passages
from pitchreview.llm.phrases import find_phrases, write_phrase_index
from pitchreview.llm.quality import apply_quality_rules
from pitchreview.llm.rollups import TokenTotals
from pitchreview.llm.rows import durable
from pitchreview.llm.simhash import group_near_copies, with_fingerprints
from pitchreview.llm.token_files import read_token_files, write_token_files
from pitchreview.llm.tokens import default_vocabulary, with_token_counts
from pitchreview.session import fresh_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Which words of each document repeat 20-word windows found earlier, and a digest of the rest."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs, words=20).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"), "factors")


def length_batches(spark: SparkSession, folder: str) -> DataFrame:
    """The batch of each document, with little padding, by its number of tokens."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return pack_by_length(durable(with_token_counts(docs, default_vocabulary()).select("doc_id", "n_tokens")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language by its text, learned without the third of documents held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = fit_languages(docs.filter(~held_out))
    return with_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def without_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines of each document are dropped because many share them, and a digest of the rest."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return remove_common_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's token ids lie in the files written for all, with a checksum of what is read back."""
    target = fresh_folder(spark, "token-files")
    write_token_files(_table(spark, folder, "documents").select("doc_id", "text"), target, default_vocabulary())
    return read_token_files(spark, target).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors to every hundredth one."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", "embedding")
    return nearest_vectors(vectors, vectors.filter("vec_id % 100 = 0"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a weighted mix of the sources takes."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "source")
    return mix_sources(docs).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each document passes the quality rules, with the counts they rest on."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "source")
    return apply_quality_rules(docs).drop("text", "source")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of each document and the smallest id of its group of near copies."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    marked = durable(with_fingerprints(docs).select("doc_id", "fingerprint"))
    return group_near_copies(marked).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens by source and language, after all documents were added to new totals."""
    totals = TokenTotals(spark, fresh_folder(spark, "token-totals"))
    docs = _table(spark, folder, "documents").select("text", "source", "lang", F.lit(1).alias("sign"))
    totals.commit("documents", docs, default_vocabulary(), "byte_bpe_50k")
    return totals.totals()


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat ten consecutive words of a benchmark item, and of which items."""
    target = fresh_folder(spark, "phrase-index")
    write_phrase_index(_table(spark, folder, "documents").select("doc_id", "text"), target)
    found = find_phrases(spark.read.parquet(target), _table(spark, folder, "benchmark"), words=10)
    items = F.array_distinct(F.transform("matches", lambda m: m["item_id"]))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(F.transform(items, lambda i: i.cast("string"))), ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), "matches")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of each embedding among sixteen, how far it lies from the centroid, and a digest of that."""
    found = cluster_vectors(_table(spark, folder, "embeddings"))
    return found.withColumn("centroid_sha256", F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)).drop("centroid")
