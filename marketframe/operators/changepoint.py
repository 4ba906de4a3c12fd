"""Poisson change-point model over each ticker's label series.

Labels ``y[0..n-1]`` (quantile bins in a chosen order) are treated as
Poisson counts with rate ``lambda1`` before split ``t`` and ``lambda2``
from ``t`` on. Both rates have Gamma priors with shape ``alpha`` and rate
``beta``; the split is uniform on ``0..n-1``. With ``S(t)`` the sum of the
first ``t`` labels and ``R(t) = S(n) - S(t)``:

* ``changepoint_scores``: split probabilities at fixed rates,
  ``log w(t) = (S + a - 1) ln l1 - (t + b) l1 + (R + a - 1) ln l2 - (n - t + b) l2``.
* ``changepoint_posterior``: both rates integrated out,
  ``log p(t) = lnG(S + a) - (S + a) ln(t + b) + lnG(R + a) - (R + a) ln(n - t + b)``.
* ``changepoint_summary``: most probable split and posterior mean rates.
* ``changepoint_trace``: a seeded Gibbs sampler targeting the same posterior.
* ``changepoint_histogram`` / ``changepoint_mc_summary``: what the sampler's
  draws show.

Everything is normalised in log space (log-sum-exp), so long series
whose weights would overflow or underflow still give finite
probabilities. Prefix sums are window aggregates computed once per
ticker, not once per split and iteration.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.numeric import log_gamma
from marketframe.operators.returns import ORDERED_BIN_SERIES_SQL, ordered_bin_series_sql

ALPHA = 1.0
BETA = 10.0


def split_sums(series: DataFrame) -> DataFrame:
    """Add ``t`` (= idx), ``S`` (sum of labels before t), ``R`` and ``n`` per row."""
    ordered = Window.partitionBy("ticker").orderBy("idx")
    whole = Window.partitionBy("ticker")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    return series.select(
        "*",
        F.col("idx").alias("t"),
        F.coalesce(F.sum("bin").over(before), F.lit(0)).cast("double").alias("S"),
        F.sum("bin").over(whole).cast("double").alias("total"),
        F.count(F.lit(1)).over(whole).cast("double").alias("n"),
    ).withColumn("R", F.col("total") - F.col("S"))


def _normalise(df: DataFrame, log_weight: Column) -> DataFrame:
    whole = Window.partitionBy("ticker")
    lw = df.withColumn("_lw", log_weight)
    shifted = lw.withColumn("_e", F.exp(F.col("_lw") - F.max("_lw").over(whole)))
    return shifted.withColumn("prob", F.col("_e") / F.sum("_e").over(whole)).drop("_lw", "_e")


def fixed_rate_log_weight(lambda1: float, lambda2: float, alpha: float = ALPHA, beta: float = BETA) -> Column:
    a, b = F.lit(float(alpha)), F.lit(float(beta))
    l1, l2 = F.lit(float(lambda1)), F.lit(float(lambda2))
    t, S, R, n = F.col("t"), F.col("S"), F.col("R"), F.col("n")
    return (S + a - 1) * F.log(l1) - (t + b) * l1 + (R + a - 1) * F.log(l2) - (n - t + b) * l2


def integrated_log_weight(alpha: float = ALPHA, beta: float = BETA) -> Column:
    a, b = F.lit(float(alpha)), F.lit(float(beta))
    t, S, R, n = F.col("t"), F.col("S"), F.col("R"), F.col("n")
    return (
        log_gamma(S + a) - (S + a) * F.log(t + b) + log_gamma(R + a) - (R + a) * F.log(n - t + b)
    )


def changepoint_scores(series: DataFrame, lambda1: float = 3.0, lambda2: float = 5.0,
                       alpha: float = ALPHA, beta: float = BETA) -> DataFrame:
    """Probability of each split position given fixed early and late rates."""
    scored = _normalise(split_sums(series), fixed_rate_log_weight(lambda1, lambda2, alpha, beta))
    return scored.select("ticker", F.col("t").cast("int").alias("t"), "prob")


def posterior_frame(series: DataFrame, alpha: float = ALPHA, beta: float = BETA) -> DataFrame:
    """Split sums plus the closed-form posterior probability of every split."""
    return _normalise(split_sums(series), integrated_log_weight(alpha, beta))


def changepoint_posterior(series: DataFrame, alpha: float = ALPHA, beta: float = BETA) -> DataFrame:
    """Closed-form posterior of the split, both rates integrated out."""
    return posterior_frame(series, alpha, beta).select("ticker", F.col("t").cast("int").alias("t"), "prob")


def changepoint_summary(series: DataFrame, alpha: float = ALPHA, beta: float = BETA,
                        split_value: str = "close", split_name: str = "split_close") -> DataFrame:
    """Per ticker: most probable split (ties to the smallest), its value, mean rates.

    ``split_value`` is the column reported at the best split: the close in
    price order, the bar date in date order.
    """
    post = posterior_frame(series, alpha, beta)
    a, b = F.lit(float(alpha)), F.lit(float(beta))
    best = F.max_by(F.struct(F.col("t"), F.col(split_value).alias("v"), F.col("prob")), F.struct(F.col("prob"), -F.col("t")))
    return post.groupBy("ticker").agg(
        F.max("n").cast("int").alias("n"),
        best.alias("best"),
        F.sum(F.col("prob") * (F.col("S") + a) / (F.col("t") + b)).alias("mean_lambda1"),
        F.sum(F.col("prob") * (F.col("R") + a) / (F.col("n") - F.col("t") + b)).alias("mean_lambda2"),
    ).select(
        "ticker",
        "n",
        F.col("best.t").cast("int").alias("best_t"),
        F.col("best.prob").alias("best_prob"),
        F.col("best.v").alias(split_name),
        "mean_lambda1",
        "mean_lambda2",
    )


def changepoint_interval(series: DataFrame, level: float = 0.95,
                         alpha: float = ALPHA, beta: float = BETA) -> DataFrame:
    """Per ticker, the smallest set of split positions holding ``level`` of the posterior.

    Positions are taken from the most probable down (ties to the smaller
    position) until their probabilities reach ``level``. Reported: the set
    size, its probability, and its lowest and highest positions with the
    series values there (close levels in price order). A narrow band means
    the change point is well located; a wide one that the series shows
    little evidence of where it lies. One window per ticker over its
    bounded series; no shuffle beyond the posterior's own.
    """
    post = posterior_frame(series, alpha, beta)
    strongest = Window.partitionBy("ticker").orderBy(F.col("prob").desc(), F.col("t").asc())
    before = F.sum("prob").over(strongest.rowsBetween(Window.unboundedPreceding, -1))
    kept = post.withColumn("_before", F.coalesce(before, F.lit(0.0))).where(F.col("_before") < F.lit(float(level)))
    return kept.groupBy("ticker").agg(
        F.count(F.lit(1)).cast("int").alias("n_positions"),
        F.sum("prob").alias("coverage"),
        F.min("t").cast("int").alias("t_low"),
        F.max("t").cast("int").alias("t_high"),
        F.min_by("close", "t").alias("close_low"),
        F.max_by("close", "t").alias("close_high"),
    )


# ---------------------------------------------------------------------------
# Gibbs sampler
# ---------------------------------------------------------------------------

TRACE_SCHEMA = "ticker string, iteration int, lambda1 double, lambda2 double, tau int"


def _collapsed_cdf(S: np.ndarray, R: np.ndarray, n: int, alpha: float, beta: float) -> np.ndarray:
    """Cumulative closed-form split posterior (both rates integrated out), unnormalised."""
    t = np.arange(n, dtype=float)
    lgamma = np.vectorize(math.lgamma, otypes=[float])
    lp = lgamma(S + alpha) - (S + alpha) * np.log(t + beta) + lgamma(R + alpha) - (R + alpha) * np.log(n - t + beta)
    return np.cumsum(np.exp(lp - lp.max()))


def _gibbs(ticker: str, labels: np.ndarray, seed: int, iterations: int, alpha: float, beta: float,
           refresh: bool = True, start=(6.0, 2.0, 50)) -> pd.DataFrame:
    n = len(labels)
    S = np.concatenate(([0.0], np.cumsum(labels, dtype=float)[:-1]))
    R = float(labels.sum()) - S
    t = np.arange(n, dtype=float)
    rng = np.random.default_rng(seed)
    lam1 = np.empty(iterations + 1)
    lam2 = np.empty(iterations + 1)
    tau = np.empty(iterations + 1, dtype=np.int64)
    lam1[0], lam2[0], tau[0] = start[0], start[1], min(start[2], n - 1)
    c1 = S + alpha - 1.0
    c2 = R + alpha - 1.0
    d1 = t + beta
    d2 = n - t + beta
    collapsed = _collapsed_cdf(S, R, n, alpha, beta) if refresh else None
    for i in range(1, iterations + 1):
        k = tau[i - 1]
        if collapsed is not None:
            k = min(int(np.searchsorted(collapsed, rng.random() * collapsed[-1], side="left")), n - 1)
        l1 = rng.gamma(S[k] + alpha, 1.0 / (k + beta))
        l2 = rng.gamma(R[k] + alpha, 1.0 / (n - k + beta))
        lw = c1 * np.log(l1) - d1 * l1 + c2 * np.log(l2) - d2 * l2
        w = np.exp(lw - lw.max())
        cdf = np.cumsum(w)
        u = rng.random() * cdf[-1]
        k = int(np.searchsorted(cdf, u, side="left"))
        lam1[i], lam2[i], tau[i] = l1, l2, min(k, n - 1)
    return pd.DataFrame({
        "ticker": ticker,
        "iteration": np.arange(iterations + 1, dtype=np.int32),
        "lambda1": lam1,
        "lambda2": lam2,
        "tau": tau.astype(np.int32),
    })


def changepoint_trace(series: DataFrame, seed: int = 42, iterations: int = 1000,
                      alpha: float = ALPHA, beta: float = BETA, refresh: bool = True) -> DataFrame:
    """Gibbs draws of both rates and the split for every ticker, repeatable under ``seed``.

    Iteration 0 is the start ``(6, 2, min(50, n - 1))``. Each iteration
    draws ``lambda1 ~ Gamma(S(tau) + a, rate tau + b)``, then
    ``lambda2 ~ Gamma(R(tau) + a, rate n - tau + b)``, then ``tau`` from the
    fixed-rate split probabilities at those rates.

    With ``refresh`` (the default) the ``tau`` that the rates are drawn
    from is first redrawn from its collapsed posterior, the rates
    integrated out: a blocked Gibbs step with the same target. Without it,
    the plain sweep is absorbed at either end of the series under the
    strong rate prior: once ``tau`` is at 0 (or ``n - 1``), the rate of the
    near-empty segment is drawn from about its prior mean of 0.1, which in
    turn pins ``tau`` there, whichever end the chain reached first and
    wherever the posterior mass lies. With the step every recorded row is a
    draw from the joint posterior, and the recorded ``tau`` still comes from
    the fixed-rate probabilities at the recorded rates.

    Each ticker's generator is seeded with a hash of ``seed`` and the
    ticker, so results do not depend on how tickers are spread over tasks.
    Runs as a grouped pandas function: one group is one ticker's label
    series, whose length is bounded by the return window.
    """
    # The label series are small in bytes but costly in Python, so adaptive
    # execution would merge them into very few tasks; an explicit hash
    # partitioning by ticker over every core keeps the sampler parallel and
    # already satisfies the grouping (no second exchange).
    cores = series.sparkSession.sparkContext.defaultParallelism
    keyed = series.select(
        "ticker", "idx", "bin",
        F.xxhash64(F.lit(int(seed)), F.col("ticker")).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)).alias("seed"),
    ).repartition(cores, "ticker")

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("idx")
        labels = pdf["bin"].to_numpy(dtype=float)
        return _gibbs(pdf["ticker"].iloc[0], labels, int(pdf["seed"].iloc[0]), iterations, alpha, beta, refresh)

    return keyed.groupBy("ticker").applyInPandas(run, schema=TRACE_SCHEMA)


def changepoint_histogram(trace: DataFrame, burn_in: int = 500, bins: int = 10) -> DataFrame:
    """Equal-width histograms of the post burn-in draws per ticker and parameter.

    Bins run from the least to the greatest draw, the right edge of the last
    bin included; when all draws are equal they all fall in bin 1. Every
    bin is reported, empty ones with count 0.
    """
    long = trace.where(F.col("iteration") >= burn_in).select(
        "ticker",
        F.explode(F.array(
            F.struct(F.lit("lambda1").alias("parameter"), F.col("lambda1").cast("double").alias("x")),
            F.struct(F.lit("lambda2").alias("parameter"), F.col("lambda2").cast("double").alias("x")),
            F.struct(F.lit("tau").alias("parameter"), F.col("tau").cast("double").alias("x")),
        )).alias("d"),
    ).select("ticker", "d.parameter", "d.x")
    g = Window.partitionBy("ticker", "parameter")
    lo, hi = F.min("x").over(g), F.max("x").over(g)
    framed = long.select("ticker", "parameter", "x", lo.alias("lo"), hi.alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    raw = F.floor(F.try_divide(F.col("x") - F.col("lo"), width)) + 1
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(F.least(F.lit(bins), raw.cast("int")))
    counts = framed.withColumn("bin", b).groupBy("ticker", "parameter", "lo", "hi").agg(
        F.array(*[F.count_if(F.col("bin") == k) for k in range(1, bins + 1)]).alias("counts")
    )
    return counts.select(
        "ticker", "parameter", "lo", "hi", F.posexplode("counts").alias("p", "count")
    ).select(
        "ticker",
        "parameter",
        (F.col("p") + 1).cast("int").alias("bin"),
        (F.col("lo") + (F.col("hi") - F.col("lo")) * F.col("p") / F.lit(float(bins))).alias("lower"),
        (F.col("lo") + (F.col("hi") - F.col("lo")) * (F.col("p") + 1) / F.lit(float(bins))).alias("upper"),
        F.col("count").cast("bigint").alias("count"),
    )


def changepoint_mc_summary(trace: DataFrame, burn_in: int = 100) -> DataFrame:
    """Sampler estimates: mean rates and the most frequent split (ties to the smallest)."""
    kept = trace.where(F.col("iteration") >= burn_in)
    return kept.groupBy("ticker").agg(
        F.avg("lambda1").alias("mean_lambda1"),
        F.avg("lambda2").alias("mean_lambda2"),
        F.mode("tau", deterministic=True).cast("int").alias("mode_tau"),
    )


# ---------------------------------------------------------------------------
# Expected results as DuckDB SQL, used by the tests
# ---------------------------------------------------------------------------

def _sums_sql(series_sql: str) -> str:
    return f"""
series AS ({series_sql}),
sums AS (
  SELECT ticker, idx AS t, bar_date, close, bin,
         CAST(coalesce(sum(bin) OVER (PARTITION BY ticker ORDER BY idx
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS DOUBLE) AS S,
         CAST(sum(bin) OVER (PARTITION BY ticker) AS DOUBLE) AS total,
         CAST(count(*) OVER (PARTITION BY ticker) AS DOUBLE) AS n
  FROM series),
sr AS (SELECT *, total - S AS R FROM sums)"""


def _prob_sql(log_weight: str) -> str:
    return f"""
lw AS (SELECT *, {log_weight} AS lw FROM sr),
e AS (SELECT *, exp(lw - max(lw) OVER (PARTITION BY ticker)) AS e FROM lw),
p AS (SELECT *, e / sum(e) OVER (PARTITION BY ticker) AS prob FROM e)"""


def changepoint_scores_sql(lambda1=3.0, lambda2=5.0, alpha=ALPHA, beta=BETA) -> str:
    lw = (f"(S + {alpha} - 1) * ln({lambda1}) - (t + {beta}) * {lambda1} "
          f"+ (R + {alpha} - 1) * ln({lambda2}) - (n - t + {beta}) * {lambda2}")
    return f"WITH {_sums_sql(ORDERED_BIN_SERIES_SQL)},{_prob_sql(lw)}\nSELECT ticker, CAST(t AS INTEGER) AS t, prob FROM p"


def _posterior_lw(alpha=ALPHA, beta=BETA) -> str:
    return (f"lgamma(S + {alpha}) - (S + {alpha}) * ln(t + {beta}) "
            f"+ lgamma(R + {alpha}) - (R + {alpha}) * ln(n - t + {beta})")


def changepoint_posterior_sql(alpha=ALPHA, beta=BETA) -> str:
    return (f"WITH {_sums_sql(ORDERED_BIN_SERIES_SQL)},{_prob_sql(_posterior_lw(alpha, beta))}\n"
            "SELECT ticker, CAST(t AS INTEGER) AS t, prob FROM p")


def changepoint_summary_sql(order_by="price", alpha=ALPHA, beta=BETA) -> str:
    value, name = ("close", "split_close") if order_by == "price" else ("bar_date", "split_date")
    return f"""WITH {_sums_sql(ordered_bin_series_sql(order_by))},{_prob_sql(_posterior_lw(alpha, beta))}
SELECT ticker, CAST(max(n) AS INTEGER) AS n,
       CAST(arg_max(t, (prob, -t)) AS INTEGER) AS best_t,
       max(prob) AS best_prob,
       arg_max({value}, (prob, -t)) AS {name},
       sum(prob * (S + {alpha}) / (t + {beta})) AS mean_lambda1,
       sum(prob * (R + {alpha}) / (n - t + {beta})) AS mean_lambda2
FROM p GROUP BY ticker
"""


CHANGEPOINT_SCORES_SQL = changepoint_scores_sql()
CHANGEPOINT_POSTERIOR_SQL = changepoint_posterior_sql()
CHANGEPOINT_SUMMARY_SQL = changepoint_summary_sql("price")
CHANGEPOINT_BY_DATE_SQL = changepoint_summary_sql("date")


def changepoint_interval_sql(level=0.95, alpha=ALPHA, beta=BETA) -> str:
    return f"""WITH {_sums_sql(ORDERED_BIN_SERIES_SQL)},{_prob_sql(_posterior_lw(alpha, beta))},
ranked AS (
  SELECT *, coalesce(sum(prob) OVER (PARTITION BY ticker ORDER BY prob DESC, t
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM p)
SELECT ticker, CAST(count(*) AS INTEGER) AS n_positions, sum(prob) AS coverage,
       CAST(min(t) AS INTEGER) AS t_low, CAST(max(t) AS INTEGER) AS t_high,
       arg_min(close, t) AS close_low, arg_max(close, t) AS close_high
FROM ranked WHERE before < {level} GROUP BY ticker
"""


CHANGEPOINT_INTERVAL_SQL = changepoint_interval_sql()
