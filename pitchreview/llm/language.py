"""Language identification with string kernels.

The kernel of two texts is the number of letter sequences that both have (of
one to three bytes each), relative to how many each has. A ridge regression for
each language is fitted in the space that a few landmark texts span (Nyström
approximation). A text's kernels with the landmarks, times the regressions'
weights, are one matrix product for a whole batch of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from pitchreview.llm.rows import packed, sent_if_small, unpacked
from pitchreview.session import ship_package

#: The language of a text without letters.
UNKNOWN = "und"
_CODES = (1 << 24) + (1 << 16) + (1 << 8)
_PIECE_BYTES, _BATCH = 1 << 20, 256
#: ASCII characters that are no letters are all one.
_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


@dataclass(frozen=True)
class LanguageModel:
    """``grams``: the letter sequences of the landmarks; ``landmarks``: which each has; ``weights``: by landmark and language."""

    languages: list[str]
    grams: np.ndarray
    landmarks: np.ndarray
    weights: np.ndarray


def _codes(text: str) -> Iterator[np.ndarray]:
    data = b"  " + text.lower().encode().translate(_LETTERS) + b"  "
    for k in range(0, len(data) - 2, _PIECE_BYTES):
        x = np.frombuffer(data[k:k + _PIECE_BYTES + 2], np.uint8).astype(np.int32)
        pairs = x[:-1] << 8 | x[1:]
        yield np.concatenate([pairs[:-1] << 8 | x[2:], pairs + (1 << 24), x + (1 << 24) + (1 << 16)])


def fit_languages(labelled: DataFrame, sample_rows: int = 1200, landmarks: int = 240, ridge: float = 1e-4,
                  id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learns from about ``sample_rows`` whole texts, chosen by hash and equally for each language.

    Rows without a text or a language are left out. Without any others, the
    model knows no language.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.select(F.xxhash64(f"`{id_col}`").alias("hash"), F.col(f"`{text_col}`").alias("text"),
                           F.col(f"`{lang_col}`").alias("lang")).filter("text IS NOT NULL AND lang IS NOT NULL")
    counts = rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(sample_rows).collect()
    if not counts:
        return LanguageModel([], np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros((0, 0)))
    spark, each = labelled.sparkSession, max(1, sample_rows // len(counts))
    # A hash below this share picks about twice as many texts as are needed, whatever their number.
    shares = spark.createDataFrame(
        [(r.lang, min(2**63 - 1, int((2 * each + 20) / r["count"] * 2**63))) for r in counts], "own string, below long")
    near = rows.join(F.broadcast(shares), F.col("lang") == F.col("own")).filter(
        F.col("hash").bitwiseAND(F.lit(2**63 - 1)) <= F.col("below"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("hash", "text"))
    sample = near.withColumn("place", place).filter(F.col("place") <= each).select("lang", "text")
    found = sample.mapInArrow(_gram_rows, "lang string, grams array<int>").toArrow().to_pydict()
    order = sorted(range(len(found["lang"])), key=lambda k: (found["lang"][k], found["grams"][k]))
    langs = np.array([found["lang"][k] for k in order])
    grams = [np.array(found["grams"][k]) for k in order]
    return _fitted(langs, grams, landmarks, ridge)


def _gram_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        grams = [np.unique(np.concatenate([np.unique(x) for x in _codes(t.as_py())])) for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("lang"), pa.array(grams, pa.list_(pa.int32()))], ["lang", "grams"])


def _fitted(langs: np.ndarray, grams: list[np.ndarray], landmarks: int, ridge: float) -> LanguageModel:
    languages = sorted(set(langs.tolist()))
    at = np.linspace(0, len(langs) - 1, min(landmarks, len(langs))).astype(int)
    known = np.unique(np.concatenate([grams[k] for k in at]))
    marks = np.stack([_normal(np.isin(known, grams[k], assume_unique=True)) for k in at])
    kernels = np.stack([marks @ _normal(np.isin(known, x, assume_unique=True)) for x in grams]).astype(float)
    wanted = np.where(langs[:, None] == np.array(languages)[None, :], 1.0, 0.0)
    among = (marks @ marks.T).astype(float)
    weights = np.linalg.lstsq(kernels.T @ kernels + ridge * len(langs) * among, kernels.T @ wanted, rcond=1e-10)[0]
    return LanguageModel(languages, known, marks, weights)


def _normal(present: np.ndarray) -> np.ndarray:
    return present.astype(np.float32) / np.sqrt(max(1, present.sum()), dtype=np.float32)


def with_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, the language of each whole text, and its ``score`` from 0 to 1.

    A null text and one without letters get ``und`` and 0, as do all texts if
    the model knows no language.
    """
    ship_package(docs.sparkSession)
    rows = packed(docs, None, text_col)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([*rows.schema, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    found = rows.mapInArrow(partial(_scored, shared), schema)
    known = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)) & F.col("lang_pred").isNotNull()
    return unpacked(found, docs.columns, {
        text_col: F.col("text"), "lang_pred": F.when(known, F.col("lang_pred")).otherwise(UNKNOWN),
        "score": F.when(known, F.col("score")).otherwise(0.0)})


def _scored(shared: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    model = shared.value
    place = np.zeros(_CODES, np.int32)
    place[model.grams] = np.arange(1, len(model.grams) + 1)
    for batch in batches:
        for k in range(0, len(batch), _BATCH):
            part = batch.slice(k, _BATCH)
            if not model.languages:
                nothing = [pa.nulls(len(part), pa.string()), pa.nulls(len(part), pa.float64())]
                yield pa.RecordBatch.from_arrays([*part.columns, *nothing], [*part.schema.names, "lang_pred", "score"])
                continue
            present = np.zeros((len(part), len(model.grams) + 1), np.float32)
            for row, text in zip(present, part.column("text")):
                for codes in _codes(text.as_py() or ""):
                    row[place[codes]] = 1
            present = present[:, 1:]
            kernels = present @ model.landmarks.T / np.sqrt(np.maximum(1, present.sum(1, keepdims=True)))
            scores = kernels @ model.weights
            best = scores.argmax(1)
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array([model.languages[x] for x in best]),
                 pa.array(np.clip(scores[np.arange(len(best)), best], 0, 1).astype(float))],
                [*part.schema.names, "lang_pred", "score"])
