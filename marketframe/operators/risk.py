"""How risky each ticker is: volatility, sensitivity to the market, and its worst fall.

Works on adjusted histories, whose products of factors differ in the last
digits even where prices don't; prices within ``CLOSE`` of each other count as equal.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.operators.performance import ADJUSTED_HISTORY_SQL

CLOSE = 1e-9


def change_pct(new: str, old: str) -> Column:
    """Change between two prices in percent, exactly 0 when they count as equal."""
    ratio = F.col(new) / F.col(old) - 1
    return F.when(F.abs(ratio) <= CLOSE, 0.0).otherwise(ratio * 100)


def marked_days(traded: DataFrame) -> DataFrame:
    """Everything that takes a ticker's days in order, from one shuffle and one sort by ticker and date.

    ``own`` is the return since ``day_before``, the ticker's previous day. ``max_fall_pct`` is its deepest fall below an
    earlier greatest price. The days at that depth have their date as ``trough_date`` and those of peak and recovery; the others have nulls.
    """
    days = Window.partitionBy("ticker").orderBy("bar_date")
    so_far = days.rowsBetween(Window.unboundedPreceding, 0)
    deepest = (F.col("fall") < 0) & (F.col("fall") <= F.col("max_fall_pct") * (1 - CLOSE))
    return (
        traded.select(
            "ticker", "bar_date", "rebuilt_close", F.lag("bar_date").over(days).alias("day_before"),
            F.lag("rebuilt_close").over(days).alias("before"), F.max("rebuilt_close").over(so_far).alias("top"),
        )
        .select("ticker", "bar_date", "day_before", change_pct("rebuilt_close", "before").alias("own"), change_pct("rebuilt_close", "top").alias("fall"))
        # Until a fall is made good the top stays, so days at the top are its peak before and its recovery after.
        .withColumn("at_top", F.when(F.col("fall") == 0, F.col("bar_date")))
        .withColumn("peak", F.last("at_top", ignorenulls=True).over(so_far))
        .withColumn("recovery", F.expr("lead(at_top) IGNORE NULLS OVER (PARTITION BY ticker ORDER BY bar_date)"))
        .withColumn("max_fall_pct", F.min("fall").over(Window.partitionBy("ticker")))
        .select(
            "ticker", "bar_date", "day_before", "own", "max_fall_pct", F.when(deepest, F.col("peak")).alias("peak_date"),
            F.when(deepest, F.col("bar_date")).alias("trough_date"), F.when(deepest, F.col("recovery")).alias("recovered_on"),
        )
    )


def market_returns(marked: DataFrame) -> DataFrame:
    """Return of each ticker over neighbouring market days, beside the mean return of all tickers on that date.

    A day on which a ticker has no price gives it no return for that day and the
    next. The market's days and returns are one row per date, so they are as short
    as the calendar at every number of tickers: one window orders them, and they are broadcast.
    """
    days = marked.select("bar_date").distinct().withColumn("day_before", F.lag("bar_date").over(Window.orderBy("bar_date")))
    returns = marked.join(F.broadcast(days), ["bar_date", "day_before"]).select("ticker", "bar_date", "own")
    return returns.join(F.broadcast(returns.groupBy("bar_date").agg(F.avg("own").alias("market"))), "bar_date")


def worst_falls(marked: DataFrame) -> DataFrame:
    """Per ticker, its deepest fall below an earlier greatest price, with the dates of peak, trough and recovery; 0 without dates if it never fell."""
    return marked.groupBy("ticker").agg(
        F.min("max_fall_pct").alias("max_fall_pct"), F.min_by("peak_date", "trough_date").alias("peak_date"),
        F.min("trough_date").alias("trough_date"), F.min_by("recovered_on", "trough_date").alias("recovered_on"),
    )


def risk_profile(history: DataFrame, keep: Callable[[DataFrame], DataFrame] = lambda marked: marked) -> DataFrame:
    """One row per ticker with an adjusted close above zero.

    ``volatility`` is the population standard deviation of its ``n_returns`` daily
    returns. ``beta`` is their covariance with the market's over the variance of
    the market's on the same dates, null when that doesn't vary.

    The marked days are read several times. ``keep`` can store them and return them
    read back, so that they are worked out once.
    """
    marked = keep(marked_days(history.where(F.col("rebuilt_close") > 0)))
    varies = F.stddev_pop("market") > CLOSE * F.max(F.abs("market"))
    moves = market_returns(marked).groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_returns"), F.stddev_pop("own").alias("volatility"),
        F.when(varies, F.covar_pop("own", "market") / F.var_pop("market")).alias("beta"),
    )
    return worst_falls(marked).join(moves, "ticker", "left").select(
        "ticker", F.coalesce("n_returns", F.lit(0)).cast("bigint").alias("n_returns"), "volatility", "beta",
        "max_fall_pct", "peak_date", "trough_date", "recovered_on",
    )


RISK_PROFILE_SQL = f"""
WITH traded AS (SELECT ticker, bar_date, rebuilt_close AS c FROM ({ADJUSTED_HISTORY_SQL}) WHERE rebuilt_close > 0),
days AS (SELECT bar_date, row_number() OVER (ORDER BY bar_date) AS n FROM (SELECT DISTINCT bar_date FROM traded)),
numbered AS (SELECT * FROM traded JOIN days USING (bar_date)),
returns AS (
  SELECT a.ticker, a.bar_date, CASE WHEN abs(a.c / b.c - 1) <= 1e-9 THEN 0 ELSE (a.c / b.c - 1) * 100 END AS own
  FROM numbered a JOIN numbered b ON a.ticker = b.ticker AND a.n = b.n + 1),
market AS (SELECT bar_date, avg(own) AS market FROM returns GROUP BY bar_date),
moves AS (
  SELECT ticker, count(*) AS n_returns, stddev_pop(own) AS volatility,
         CASE WHEN stddev_pop(market) > 1e-9 * max(abs(market)) THEN covar_pop(own, market) / var_pop(market) END AS beta
  FROM returns JOIN market USING (bar_date) GROUP BY ticker),
tops AS (SELECT *, max(c) OVER (PARTITION BY ticker ORDER BY bar_date) AS top FROM traded),
troughs AS (
  SELECT ticker, min(bar_date) AS trough_date FROM tops t
  WHERE c / top - 1 < -1e-9
    AND c / top - 1 <= (SELECT min(c / top - 1) FROM tops o WHERE o.ticker = t.ticker) * (1 - 1e-9)
  GROUP BY ticker),
deepest AS (
  SELECT r.ticker, trough_date, top, (c / top - 1) * 100 AS fall
  FROM troughs r JOIN tops t ON t.ticker = r.ticker AND bar_date = trough_date),
dated AS (
  SELECT d.ticker, any_value(fall) AS fall, any_value(trough_date) AS trough_date,
         max(t.bar_date) FILTER (WHERE t.bar_date < trough_date AND t.c >= d.top * (1 - 1e-9)) AS peak_date,
         min(t.bar_date) FILTER (WHERE t.bar_date > trough_date AND t.c >= d.top * (1 - 1e-9)) AS recovered_on
  FROM deepest d JOIN traded t USING (ticker) GROUP BY d.ticker)
SELECT ticker, coalesce(n_returns, 0) AS n_returns, volatility, beta, coalesce(fall, 0) AS max_fall_pct, peak_date, trough_date, recovered_on
FROM (SELECT DISTINCT ticker FROM traded) LEFT JOIN moves USING (ticker) LEFT JOIN dated USING (ticker)
"""
