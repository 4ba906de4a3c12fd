"""Prices that compare over time, and what they say about watchlists.

A split or a dividend moves a raw close without any gain or loss. The
adjusted closes of the feed allow for that, but only up to the day of their
fetch, so a history pieced together from many fetches has jumps. Here one
factor per bar is rebuilt from the splits and dividends themselves.

After cleaning, a ticker has one bar per trading day, so its windows stay
small however often it was fetched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.spread import spread
from marketframe.functions.text import normalise_symbol
from marketframe.operators.bars import CLEAN_BARS_SQL


def running_product(factor: Column, window) -> Column:
    """Product of positive factors over ``window``, 1 where it is empty.

    Spark has no product over a window. Factors of 1 add exactly nothing, so
    a series without events keeps its values to the last digit.
    """
    return F.exp(F.coalesce(F.sum(F.log(factor)).over(window), F.lit(0.0)))


def adjusted_history(clean: DataFrame) -> DataFrame:
    """Every clean bar with ``factor`` and ``rebuilt_close``, its close in today's terms.

    A bar's factor is the product of (1 - dividend / close before it) / split
    over all later bars. Splits that aren't above zero count as none, and so do
    dividends that are negative, not below the close before them, or have no
    such close. The newest bar has factor 1; a null close stays null.
    """
    past = Window.partitionBy("ticker").orderBy("bar_date").rowsBetween(Window.unboundedPreceding, -1)
    # Newest first, the later bars are the preceding rows: a running sum instead of one sum a row.
    later = Window.partitionBy("ticker").orderBy(F.col("bar_date").desc()).rowsBetween(Window.unboundedPreceding, -1)
    before = F.last(F.when(F.col("close") > 0, F.col("close")), ignorenulls=True).over(past)
    paid = F.when((F.col("dividend_amount") >= 0) & (F.col("dividend_amount") < F.col("before")), F.col("dividend_amount") / F.col("before"))
    split = F.when(F.col("split_coefficient") > 0, F.col("split_coefficient")).otherwise(1.0)
    return (
        clean.select("ticker", "bar_date", "close", "adjusted_close", "dividend_amount", "split_coefficient")
        .withColumn("before", before)
        .withColumn("step", (1 - F.coalesce(paid, F.lit(0.0))) / split)
        .withColumn("factor", running_product(F.col("step"), later))
        .select("ticker", "bar_date", "close", "adjusted_close", "factor", (F.col("close") * F.col("factor")).alias("rebuilt_close"))
    )


ADJUSTED_HISTORY_SQL = f"""
WITH clean_bars AS ({CLEAN_BARS_SQL}),
known AS (
  SELECT *, last_value(CASE WHEN close > 0 THEN close END IGNORE NULLS) OVER (
              PARTITION BY ticker ORDER BY bar_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p
  FROM clean_bars),
steps AS (
  SELECT *, (1 - CASE WHEN dividend_amount >= 0 AND dividend_amount < p THEN dividend_amount / p ELSE 0 END)
            / CASE WHEN split_coefficient > 0 THEN split_coefficient ELSE 1 END AS step
  FROM known),
factors AS (
  SELECT *, coalesce(product(step) OVER (PARTITION BY ticker ORDER BY bar_date
                                         ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1) AS factor
  FROM steps)
SELECT ticker, bar_date, close, adjusted_close, factor, close * factor AS rebuilt_close FROM factors
"""


def daily_returns(history: DataFrame) -> DataFrame:
    """Percent change of each rebuilt close above zero from the one before it, however long ago."""
    traded = history.where(F.col("rebuilt_close") > 0)
    before = F.lag("rebuilt_close").over(Window.partitionBy("ticker").orderBy("bar_date"))
    change = (F.col("rebuilt_close") / before - 1) * 100
    return traded.select("ticker", "bar_date", change.alias("return_pct")).where(F.col("return_pct").isNotNull())


#: Blocks into which each ticker's days are dealt before they meet the watchlists.
DAY_BLOCKS = 32
#: Watchlist entries whose days, a few thousand each, one task adds up.
ENTRIES_PER_TASK = 100


def watchlist_performance(watchlists: DataFrame, history: DataFrame) -> DataFrame:
    """Per watchlist and day: members with a return, their mean return, and the index it compounds to from 100.

    Symbols are trimmed and upper-cased; a repeated entry counts once. A symbol
    that is on every list has a row for each list and day, so its days are dealt
    in blocks over many tasks before the join.
    """
    members = watchlists.select("watchlist", normalise_symbol("symbol_text").alias("ticker"))
    everywhere = members.select("*", F.explode(F.sequence(F.lit(0), F.lit(DAY_BLOCKS - 1))).alias("block")).distinct()
    returns = daily_returns(history.join(members.select("ticker").distinct(), "ticker", "left_semi"))
    dealt = returns.withColumn("block", F.pmod(F.xxhash64("bar_date"), F.lit(DAY_BLOCKS)).cast("int"))
    daily = everywhere.join(spread(dealt, watchlists.count(), ENTRIES_PER_TASK, "ticker", "block"), ["ticker", "block"]).groupBy("watchlist", "bar_date").agg(
        F.count(F.lit(1)).alias("n_members"), F.avg("return_pct").alias("return_pct")
    )
    so_far = Window.partitionBy("watchlist").orderBy("bar_date").rowsBetween(Window.unboundedPreceding, 0)
    index = 100 * running_product(1 + F.col("return_pct") / 100, so_far)
    return daily.select("watchlist", "bar_date", "n_members", "return_pct", index.alias("index_value"))


WATCHLIST_PERFORMANCE_SQL = f"""
WITH returns AS (
  SELECT ticker, bar_date, (rebuilt_close / lag(rebuilt_close) OVER (PARTITION BY ticker ORDER BY bar_date) - 1) * 100 AS r
  FROM ({ADJUSTED_HISTORY_SQL}) WHERE rebuilt_close > 0),
members AS (SELECT DISTINCT watchlist, upper(regexp_replace(symbol_text, '^\\s+|\\s+$', '', 'g')) AS ticker FROM watchlists),
daily AS (
  SELECT watchlist, bar_date, count(*) AS n_members, avg(r) AS return_pct
  FROM members JOIN returns USING (ticker) WHERE r IS NOT NULL GROUP BY watchlist, bar_date)
SELECT *, 100 * product(1 + return_pct / 100) OVER (PARTITION BY watchlist ORDER BY bar_date
                                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS index_value
FROM daily
"""
