"""Statistical models over stored challenges.

* ``overturn_model``: a logistic regression (Spark MLlib) that scores the
  chance a challenge is overturned from where the pitch crossed relative to
  the zone, the umpire's call and the challenger's role. Training and
  scoring are distributed; held-out games are those with game_pk % 5 = 0.
* ``challenger_shrunk_rates``: per-challenger overturn rates shrunk toward
  their role's rate with an empirical-Bayes beta prior. The likelihood only
  depends on how many challengers share each (k, m), so Spark reduces the
  data to that histogram and the two-parameter fit per role runs in one
  small pandas task per role.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas as S
from ..functions.columns import challenger_role, signed_edge_distance
from ..session import ship_package

HALF_PLATE_FEET = 0.83
HELD_OUT_MODULUS = 5


def _features(challenges: DataFrame) -> DataFrame:
    d = signed_edge_distance("px", "pz", "sz_top", "sz_bot", HALF_PLATE_FEET)
    strike = (F.col("original_call") == F.lit("Called Strike")).cast("double")
    ball = (F.col("original_call") == F.lit("Ball")).cast("double")
    role = challenger_role()
    located = F.col("dist").isNotNull()
    return (
        challenges.withColumn("dist", d)
        .withColumn("role", role)
        .select(
            *S.CHALLENGE_KEY, "is_overturned",
            F.coalesce(strike, F.lit(0.0)).alias("f_strike"),
            F.coalesce(ball, F.lit(0.0)).alias("f_ball"),
            F.when(located, F.col("dist") * F.coalesce(strike, F.lit(0.0))).otherwise(0.0).alias("f_dist_strike"),
            F.when(located, F.col("dist") * F.coalesce(ball, F.lit(0.0))).otherwise(0.0).alias("f_dist_ball"),
            F.when(located, F.lit(0.0)).otherwise(F.lit(1.0)).alias("f_no_location"),
            (F.col("role") == "batter").cast("double").alias("f_batter"),
            (F.col("role") == "pitcher").cast("double").alias("f_pitcher"),
            F.coalesce(F.col("zone"), F.lit(0)).between(1, 9).cast("double").alias("f_zone_inside"),
        )
    )


FEATURES = ["f_strike", "f_ball", "f_dist_strike", "f_dist_ball", "f_no_location", "f_batter",
            "f_pitcher", "f_zone_inside"]


def overturn_model(challenges: DataFrame) -> DataFrame:
    """p_overturn for every labelled challenge of the held-out games."""
    rows = _features(challenges.where(F.col("is_overturned").isNotNull()))
    held_out = (F.col("game_pk") % F.lit(HELD_OUT_MODULUS)) == 0
    train = rows.where(~held_out).withColumn("label", F.col("is_overturned").cast("double"))
    # Stored rows sharing a key are copies: score each key once.
    test = rows.where(held_out).dropDuplicates(list(S.CHALLENGE_KEY))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=200,
                           regParam=1e-4, elasticNetParam=0.0),
    ])
    model = pipeline.fit(train)
    scored = model.transform(test)
    return scored.select(
        *S.CHALLENGE_KEY,
        vector_to_array(F.col("probability")).getItem(1).alias("p_overturn"),
    )


# Beta-binomial fit -------------------------------------------------------------

_HALF_LOG_2PI = 0.5 * math.log(2 * math.pi)


def _lgamma(x: np.ndarray) -> np.ndarray:
    """log Gamma for positive x: shift to x >= 8, then the Stirling series."""
    x = np.asarray(x, dtype=float)
    shift = np.zeros_like(x)
    y = x.copy()
    for _ in range(8):
        small = y < 8.0
        if not small.any():
            break
        shift = shift + np.where(small, np.log(y), 0.0)
        y = np.where(small, y + 1.0, y)
    inv = 1.0 / y
    inv2 = inv * inv
    series = inv * (1 / 12 - inv2 * (1 / 360 - inv2 * (1 / 1260 - inv2 / 1680)))
    return (y - 0.5) * np.log(y) - y + _HALF_LOG_2PI + series - shift


# Values with the number of challengers that have each.
Histogram = tuple[np.ndarray, np.ndarray]


def _log_likelihood(alpha: float, beta: float, won: Histogram, lost: Histogram, made: Histogram) -> float:
    """Beta-binomial likelihood; it adds up over overturned, upheld and resolved challenges apart."""
    def rise(start: float, counts: Histogram) -> float:
        values, w = counts
        base = np.full_like(values, start, dtype=float)
        return float(np.sum(w * (_lgamma(values + base) - _lgamma(base))))

    return rise(alpha, won) + rise(beta, lost) - rise(alpha + beta, made)


def _golden(f, lo: float, hi: float, iters: int = 80) -> float:
    g = (math.sqrt(5) - 1) / 2
    x1, x2 = hi - g * (hi - lo), lo + g * (hi - lo)
    f1, f2 = f(x1), f(x2)
    for _ in range(iters):
        if f1 < f2:
            lo, x1, f1 = x1, x2, f2
            x2 = lo + g * (hi - lo)
            f2 = f(x2)
        else:
            hi, x2, f2 = x2, x1, f1
            x1 = hi - g * (hi - lo)
            f1 = f(x1)
    return (lo + hi) / 2


LOG_S_RANGE = (math.log(1e-3), math.log(1e7))
NO_SPREAD_TOTAL = 1000.0


def overdispersed(won: Histogram, lost: Histogram, made: Histogram, mu: float) -> bool:
    """Whether the likelihood rises when leaving the binomial limit.

    With theta = 1 / (alpha + beta), the score at theta = 0 and mean mu is
    sum w * (k(k-1) / (2 mu) + (m-k)(m-k-1) / (2 (1-mu)) - m(m-1) / 2).
    When it is not positive the maximum lies at theta = 0: no spread.
    """
    def pairs(counts: Histogram) -> float:
        values, w = counts
        return float(np.sum(w * values * (values - 1)) / 2)

    return pairs(won) / mu + pairs(lost) / (1 - mu) - pairs(made) > 0


def fit_beta_prior(won: Histogram, lost: Histogram, made: Histogram) -> tuple[float, float]:
    """Maximum-likelihood (alpha, beta) of a beta-binomial over overturned, upheld and resolved challenges.

    Searched as mean mu and total s = alpha + beta: for each s the best mu
    (golden section on its logit), then the best log s. When the best s runs
    to the top of the range, or the score test finds no overdispersion, the
    data show no spread beyond binomial noise, and the pooled rate with
    alpha + beta = 1000 is used instead.
    """
    pooled = float(np.sum(won[0] * won[1]) / np.sum(made[0] * made[1]))
    if pooled <= 0.0 or pooled >= 1.0 or not overdispersed(won, lost, made, pooled):
        return pooled * NO_SPREAD_TOTAL, (1 - pooled) * NO_SPREAD_TOTAL

    def best_mu(s: float) -> tuple[float, float]:
        def ll(t):
            mu = 1 / (1 + math.exp(-t))
            return _log_likelihood(mu * s, (1 - mu) * s, won, lost, made)
        t = _golden(ll, -12.0, 12.0)
        return 1 / (1 + math.exp(-t)), ll(t)

    log_s = _golden(lambda ls: best_mu(math.exp(ls))[1], *LOG_S_RANGE)
    if log_s > LOG_S_RANGE[1] - 0.5:
        return pooled * NO_SPREAD_TOTAL, (1 - pooled) * NO_SPREAD_TOTAL
    s = math.exp(log_s)
    mu, _ = best_mu(s)
    return mu * s, (1 - mu) * s


PRIOR = T.StructType([
    T.StructField("challenger_position", T.StringType()),
    T.StructField("alpha", T.DoubleType()),
    T.StructField("beta", T.DoubleType()),
])


def _fit_role(pdf: pd.DataFrame) -> pd.DataFrame:
    def counts(kind: str) -> Histogram:
        part = pdf[pdf["kind"] == kind]
        return part["value"].to_numpy(float), part["w"].to_numpy(float)

    alpha, beta = fit_beta_prior(counts("won"), counts("lost"), counts("made"))
    return pd.DataFrame({"challenger_position": [pdf["challenger_position"].iloc[0]],
                         "alpha": [alpha], "beta": [beta]})


def challenger_shrunk_rates(challenges: DataFrame) -> DataFrame:
    """Per (role, challenger): resolved challenges m, overturns k and the shrunk rate.

    A role's prior is fitted in one task, from three histograms instead of all
    challengers. N challenges give each at most sqrt(2N) different values.
    """
    pairs = (
        challenges.where(F.col("challenger_id").isNotNull())
        .withColumn("challenger_position", challenger_role())
        .groupBy("challenger_position", "challenger_id")
        .agg(F.count(F.col("is_overturned")).alias("m"),
             F.count(F.when(F.col("is_overturned"), F.lit(1))).alias("k"))
        .where(F.col("m") > 0)
    )
    kinds = {"won": F.col("k"), "lost": F.col("m") - F.col("k"), "made": F.col("m")}
    values = F.array(*[F.struct(F.lit(kind).alias("kind"), v.alias("value")) for kind, v in kinds.items()])
    histogram = (
        pairs.select("challenger_position", F.explode(values).alias("v"))
        .groupBy("challenger_position", "v.kind", "v.value").agg(F.count(F.lit(1)).alias("w"))
    )
    ship_package(challenges.sparkSession)
    priors = histogram.groupBy("challenger_position").applyInPandas(_fit_role, PRIOR)
    # One prior per role: three rows, so they are broadcast to the pairs.
    return pairs.join(F.broadcast(priors), "challenger_position").select(
        "challenger_position", "challenger_id", "m", "k", "alpha", "beta",
        ((F.col("k") + F.col("alpha")) / (F.col("m") + F.col("alpha") + F.col("beta"))).alias("shrunk_rate"),
    )
