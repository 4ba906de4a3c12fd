"""Holes in the stored price history, measured against the exchanges' calendars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.spread import spread

#: Bars that a compact pull returns.
COMPACT_BARS = 100
#: Symbols whose days, a few thousand each, one task puts in order.
SYMBOLS_PER_TASK = 200


def expected_days(symbols: DataFrame, calendar: DataFrame, held: DataFrame, newest) -> DataFrame:
    """``symbol``, ``expected`` and ``held``: the days on which its listings and its exchange's open days call for a bar, up to ``newest``, and the days with one.

    ``held`` has one row per ``symbol`` with its days and its ``first_bar``. A listing
    without a start begins with the symbol's first bar, or with the calendar if it has none.
    """
    newest = F.lit(newest).cast("date")
    opened = calendar.where(F.col("is_open") & (F.col("day") <= newest)).groupBy("exchange").agg(F.array_sort(F.collect_set("day")).alias("days"))
    listings = symbols.select("symbol", "exchange", "listed_on", "delisted_on").distinct()
    start, end = F.coalesce("listed_on", "first_bar"), F.coalesce("delisted_on", newest)
    # One row per exchange, each no longer than the calendar: small at every number of symbols.
    known = spread(listings, symbols.count(), SYMBOLS_PER_TASK, "symbol").join(held, "symbol", "left").join(F.broadcast(opened), "exchange")
    listed = F.filter("days", lambda d: (start.isNull() | (d >= start)) & (d <= end))
    return known.select("symbol", "held", listed.alias("listed")).groupBy("symbol").agg(
        F.array_distinct(F.flatten(F.collect_list("listed"))).alias("expected"), F.coalesce(F.first("held"), F.array().cast("array<date>")).alias("held")
    )


def price_backfill_plan(symbols: DataFrame, calendar: DataFrame, feed: DataFrame, newest) -> DataFrame:
    """Every longest run of expected days without a bar, and the smallest pull that closes it.

    ``newest`` is the date of the newest bar. A bar counts whatever its prices.
    Each task that reads the feed first gathers a symbol's days in one row, so repeated
    fetches add little to what is shuffled. All days of a symbol then meet in one row, no
    longer than the calendar, and are taken apart in the task that puts them in order.
    """
    bars = feed.groupBy(F.col("ticker").alias("symbol")).agg(F.collect_set("bar_date").alias("held"), F.min("bar_date").alias("first_bar"))
    days = expected_days(symbols, calendar, spread(bars, symbols.count(), SYMBOLS_PER_TASK, "symbol"), newest)

    def marked(days, held: bool):
        return F.transform(days, lambda d: F.struct(d.alias("day"), F.lit(held).alias("held")))

    both = F.concat(marked(F.array_intersect("expected", "held"), True), marked(F.array_except("expected", "held"), False))
    merged = days.select("symbol", F.inline(both))
    in_order, all_days = Window.partitionBy("symbol").orderBy("day"), Window.partitionBy("symbol")
    # The number of bars so far stays the same throughout a hole.
    numbered = merged.select(
        "symbol", "day", "held", F.count_if("held").over(in_order).alias("bars_before"),
        (F.count(F.lit(1)).over(all_days) - F.row_number().over(in_order)).alias("days_after"),
    )
    holes = numbered.where(~F.col("held")).groupBy("symbol", "bars_before").agg(
        F.min("day").alias("from_day"), F.max("day").alias("to_day"), F.count(F.lit(1)).alias("n_days"), F.max("days_after").alias("days_after")
    )
    size = F.when(F.col("days_after") < COMPACT_BARS, "compact").otherwise("full")
    return holes.select("symbol", "from_day", "to_day", "n_days", size.alias("output_size"))


PRICE_BACKFILL_PLAN_SQL = f"""
WITH bars AS (SELECT DISTINCT ticker, bar_date FROM bar_feed),
opened AS (SELECT DISTINCT exchange, day FROM exchange_days WHERE is_open AND day <= (SELECT max(bar_date) FROM bars)),
expected AS (
  SELECT DISTINCT s.symbol, o.day FROM symbols s JOIN opened o USING (exchange)
  WHERE o.day >= coalesce(s.listed_on, (SELECT min(bar_date) FROM bars WHERE ticker = s.symbol), o.day)
    AND o.day <= coalesce(s.delisted_on, o.day)),
numbered AS (
  SELECT symbol, day, row_number() OVER (PARTITION BY symbol ORDER BY day) AS n, row_number() OVER (PARTITION BY symbol ORDER BY day DESC) AS from_end
  FROM expected),
missing AS (
  SELECT *, n - row_number() OVER (PARTITION BY symbol ORDER BY day) AS hole
  FROM numbered LEFT JOIN bars ON ticker = symbol AND bar_date = day WHERE ticker IS NULL)
SELECT symbol, min(day) AS from_day, max(day) AS to_day, count(*) AS n_days,
       CASE WHEN max(from_end) <= {COMPACT_BARS} THEN 'compact' ELSE 'full' END AS output_size
FROM missing GROUP BY symbol, hole
"""
