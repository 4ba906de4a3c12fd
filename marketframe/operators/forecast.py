"""Forecast each ticker's growth over the next three months from its growth features.

Each month has its own linear model, fitted to what was known by its end. The
fit needs only counts, means and covariances, which add up over months: every
example is aggregated once, and the models come from one small row per month.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.operators.backtest import MONTHS_AHEAD, first_day, month_number

FEATURES = ("r2", "mse", "coefficient", "total_growth")
#: Smallest eigenvalue of the features' correlations at which they still tell one model from another.
LEAST_EIGENVALUE = 1e-11


def month_moments(monthly: DataFrame) -> DataFrame:
    """Per month ``m``: the number ``n`` of rows with growth afterwards, their means, and their covariances row by row."""
    columns = [*FEATURES, "forward"]
    example = [F.when(F.col("forward").isNotNull(), F.col(c)) for c in columns]
    return monthly.groupBy("m").agg(
        F.count("forward").alias("n"), F.array(*[F.avg(x) for x in example]).alias("means"),
        F.array(*[F.covar_pop(x, y) for x in example for y in example]).alias("covariances"),
    )


def least_squares(counts: np.ndarray, means: np.ndarray, covariances: np.ndarray) -> np.ndarray | None:
    """Intercept and weights of the last variable's fit on the others, from the moments of several groups of rows; None unless they are unique."""
    share = counts / counts.sum()
    mean = share @ means
    apart = means - mean
    joint = np.tensordot(share, covariances, 1) + (apart * share[:, None]).T @ apart
    spread = np.sqrt(np.diag(joint)[:-1])
    if not (spread > 1e-12 * (1 + np.abs(mean[:-1]))).all():
        return None
    # Scaled features keep the system well-conditioned whatever their units.
    correlation = joint[:-1, :-1] / np.outer(spread, spread)
    if np.linalg.eigvalsh(correlation)[0] < LEAST_EIGENVALUE:
        return None
    weights = np.linalg.solve(correlation, joint[:-1, -1] / spread) / spread
    return np.array([mean[-1] - weights @ mean[:-1], *weights])


def monthly_models(moments: DataFrame, least_examples: int = 100) -> DataFrame:
    """``m``, ``n_examples`` and ``weights`` (intercept first) of each month whose examples suffice.

    A month knows the examples whose third following month has come by then.
    The window spans one row per calendar month, whatever the number of tickers.
    """
    known = F.collect_list(F.when(F.col("n") > 0, F.struct("n", "means", "covariances"))).over(Window.orderBy("m").rangeBetween(Window.unboundedPreceding, -MONTHS_AHEAD))
    months = moments.select("m", known.alias("known")).select(
        "m", F.aggregate("known", F.lit(0).cast("bigint"), lambda a, k: a + k["n"]).alias("n_examples"),
        F.col("known.n").alias("counts"), F.flatten("known.means").alias("means"), F.flatten("known.covariances").alias("covariances"),
    )
    size = len(FEATURES) + 1

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            models = [
                least_squares(np.asarray(r.counts, float), np.reshape(r.means, (-1, size)), np.reshape(r.covariances, (-1, size, size)))
                for r in batch.itertuples()
            ]
            done = pd.DataFrame({"m": batch.m, "n_examples": batch.n_examples, "weights": models})
            yield done[done.weights.notna()]

    return months.where(F.col("n_examples") >= least_examples).mapInPandas(fit, "m int, n_examples long, weights array<double>")


def growth_forecast(monthly: DataFrame, newest, least_bars: int = 234, least_examples: int = 100) -> DataFrame:
    """Forecast and later growth of every ticker with ``least_bars`` or more, month by month.

    ``monthly`` comes from :func:`~marketframe.operators.backtest.monthly_trends`,
    best read from storage since it is used twice; ``newest`` is the date up to
    which bars are known. Growth counts as known once three months have followed.
    """
    taking_part = monthly.where(F.col("kept") >= least_bars)
    models = monthly_models(month_moments(taking_part), least_examples)
    weight = F.col("weights")
    forecast = sum((weight[i] * F.col(name) for i, name in enumerate(FEATURES, 1)), weight[0])
    over = F.col("m") + MONTHS_AHEAD <= month_number(F.lit(newest).cast("date"))
    return taking_part.join(models, "m").select(
        first_day("m").alias("month"), "ticker", "n_examples", forecast.alias("forecast_pct"), F.when(over, F.col("forward")).alias("actual_pct")
    )
