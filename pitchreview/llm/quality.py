"""Quality rules for documents, with line frequencies across documents.

Lines that many documents of a host share, such as menus and notices, are
removed, and documents that lose most of their words with them are rejected.
Copies of a document would make all its lines look like that, so documents
with the same words in the same order count once.

All steps are DataFrame functions. The counting of repeated windows sorts and
compares arrays within a row, and only for texts that repeat a window.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchreview.llm.rows import SPACE, WORD, durable, packed, sent_if_small, unpacked

_SYMBOLS = r"[#*$%&|<>]"
_WINDOW = 8


def apply_quality_rules(docs: DataFrame, min_words: int = 20, max_repeat_percent: int = 30,
                        min_docs: int = 5, small_share: float = 0.3, max_docs: int = 100, max_share: float = 0.01,
                        max_lost: float = 0.5,
                        id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """``docs`` without lines that too many documents of a host share, and whether each is ``kept``.

    On a small host, a line goes if more than ``small_share`` of the documents have
    it, and more than ``min_docs``. On others, more than ``max_docs`` are enough, if
    they are more than ``max_share`` of all. Documents that differ only in case and
    white space count once. A document is kept unless it has under
    ``min_words`` words, over ``max_repeat_percent`` percent of its words lie
    in repeated windows (``base_failed``), or more than ``max_lost`` of them go
    with such lines. The counts ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words`` and ``n_lost_words`` describe the input.

    A null text has no words and becomes empty; documents without a host share
    one. Equal rows are judged alike. An empty table gives an empty result.
    """
    rows = packed(docs, id_col, text_col).select(
        "row", "id", F.coalesce("text", F.lit("")).alias("text"), F.col(f"row.`{host_col}`").alias("host"))
    rows = rows.withColumn("key", F.xxhash64("id", "text"))
    lines = durable(_lines(rows))
    common = sent_if_small(durable(_common_lines(lines, min_docs, small_share, max_docs, max_share)))
    same = F.col("line").eqNullSafe(F.col("common_line")) & F.col("host").eqNullSafe(F.col("common_host"))
    lost = lines.join(common, same).dropDuplicates(["key", "at"]).groupBy("key").agg(
        F.sum("words").alias("lost"), F.collect_set("line").alias("common"))
    judged = _counted(rows).join(lost.withColumnRenamed("key", "of"), F.col("key") == F.col("of"), "left")
    n_words, n_lost = F.col("n_words"), F.coalesce("lost", F.lit(0))
    failed = (n_words < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * n_words)
    left = F.filter(F.split("text", "\n"), lambda x: ~F.array_contains("common", _line_hash(x)))
    return unpacked(judged, docs.columns, {
        text_col: F.when(F.col("common").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")),
        **{c: F.col(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")},
        "n_lost_words": n_lost, "base_failed": failed, "kept": ~failed & (n_lost <= max_lost * n_words)})


def _words(text: Column) -> Column:
    return F.filter(F.split(text, f"{SPACE}+"), lambda x: x != "")


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.lower(F.btrim(line, F.lit(" \t\n\r\x0b\x0c"))))


def _lines(rows: DataFrame) -> DataFrame:
    """Each line with a word: its place (``at``), hash and words, and its document's ``key``, ``host`` and ``sign``."""
    sign = F.xxhash64(_words(F.lower("text")))
    split = rows.select("key", "host", sign.alias("sign"), F.split("text", "\n").alias("lines"))
    return split.select("key", "host", "sign", F.posexplode("lines").alias("at", "text")).select(
        "key", "host", "sign", "at", _line_hash(F.col("text")).alias("line"),
        F.regexp_count("text", F.lit(WORD)).cast("long").alias("words")).filter("words > 0")


def _common_lines(lines: DataFrame, min_docs: int, small_share: float, max_docs: int, max_share: float) -> DataFrame:
    docs = lines.groupBy("host").agg(F.count_distinct("sign").alias("docs")).withColumnRenamed("host", "of")
    counts = lines.select("host", "line", "sign").distinct().groupBy("host", "line").count().filter(
        F.col("count") > min_docs)
    limit = F.greatest(F.least(small_share * F.col("docs"), F.lit(max_docs)), max_share * F.col("docs"))
    return counts.join(docs, F.col("host").eqNullSafe(F.col("of"))).filter(
        F.col("count") > limit).select(
        F.col("host").alias("common_host"), F.col("line").alias("common_line"))


def _counted(rows: DataFrame) -> DataFrame:
    """``rows`` with the counts of each text. Each step is a column of its own, so that it is computed once."""
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(WORD))
    rows = rows.select("*", _words(F.col("text")).alias("found"), lines.alias("lines"))
    rows = rows.select("*", F.transform("found", lambda x: F.xxhash64(x)).alias("windows"))
    reach = 1
    while reach < _WINDOW:
        rows = rows.withColumn("windows", _neighbours("windows", reach, lambda a, b: F.xxhash64(a, b)))
        reach *= 2
    repeated = F.array_size(F.array_distinct("windows")) < F.array_size("windows")
    rows = rows.withColumn("windows", F.when(repeated, F.sort_array(
        F.transform("windows", lambda x, at: F.struct(x.alias("hash"), at.alias("at"))))))
    both = _neighbours("windows", 1, lambda a, b: F.when(
        a["hash"] == b["hash"], F.array(a["at"], b["at"])).otherwise(F.array().cast("array<int>")))
    rows = rows.withColumn("starts", F.sort_array(F.array_distinct(F.flatten(both))))
    covered = F.aggregate(_neighbours("starts", 1, lambda a, b: F.least(b - a, F.lit(_WINDOW))),
                          F.lit(_WINDOW), lambda total, x: total + x)
    counts = {
        "n_words": F.array_size("found"),
        "word_chars": F.char_length("text") - F.regexp_count("text", F.lit(SPACE)),
        "n_symbols": F.regexp_count("text", F.lit(_SYMBOLS)),
        "n_dup_lines": F.array_size("lines") - F.array_size(F.array_distinct("lines")),
        "n_repeat_words": F.coalesce(covered, F.lit(0)),
    }
    # A generator, so that a later filter on a count isn't moved below these steps, which would repeat them.
    return rows.select("row", "key", "text", F.inline(F.array(F.struct(
        *[value.cast("long").alias(name) for name, value in counts.items()]))))


def _neighbours(column: str, apart: int, combine: Callable[[Column, Column], Column]) -> Column:
    """``combine`` over all pairs of elements that are ``apart`` places from each other."""
    pairs = F.greatest(F.array_size(column) - apart, F.lit(0))
    return F.zip_with(F.slice(column, 1, pairs), F.slice(column, apart + 1, pairs), combine)
