"""How steady growers fared after each month in which they would have been picked.

Every month is judged with the bars known by then. One window over a
ticker's bars gives the closes that the growth features of each month need,
so all months cost one pass, and bars that arrive later never change an
earlier pick.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.numeric import pct_change
from marketframe.operators.bars import CLEAN_BARS_SQL
from marketframe.operators.features import GrowthSpec, growth_columns

MONTHS_AHEAD = 3


def month_number(date):
    """Months since the year 0, so that neighbouring months differ by one."""
    return F.year(date) * 12 + F.month(date) - 1


def first_day(month: str):
    """The first day of a month given by its :func:`month_number`."""
    return F.make_date(F.floor(F.col(month) / 12).cast("int"), (F.col(month) % 12 + 1).cast("int"), F.lit(1))


def monthly_trends(clean: DataFrame, spec: GrowthSpec = GrowthSpec()) -> DataFrame:
    """Growth trend of every accepted ticker at the end of each month with a bar, and its growth afterwards.

    ``kept`` counts its bars by then. ``forward`` is the last close above zero of the following months over that
    of the month itself, in percent; null when either is missing.
    """
    days = Window.partitionBy("ticker").orderBy("bar_date")
    so_far = days.rowsBetween(Window.unboundedPreceding, 0)

    def close_at(rank: int):
        # Counted back from the current bar; a short history repeats its oldest close.
        return F.when(F.col("rank") >= rank, F.lag("close", rank - 1).over(days)).otherwise(F.first("close").over(so_far))

    bars = clean.select("ticker", "bar_date", "close", month_number("bar_date").alias("m")).withColumn("rank", F.row_number().over(days))
    ends = bars.select(
        "ticker", "m", F.col("rank").alias("kept"),
        F.lag("close", spec.anchor_rank - 1).over(days).alias("c_anchor"),
        F.array(*[close_at(spec.step * k) for k in range(1, spec.periods + 1)]).alias("boundaries"),
        F.last(F.when(F.col("close") > 0, F.struct("m", "close")), ignorenulls=True).over(so_far).alias("traded"),
        F.lead("m").over(days).alias("next_m"),
    ).where(F.col("next_m").isNull() | (F.col("next_m") > F.col("m")))
    ahead = Window.partitionBy("ticker").orderBy("m").rangeBetween(1, MONTHS_AHEAD)
    own = F.when(F.col("traded.m") == F.col("m"), F.col("traded.close"))
    ends = ends.withColumn("own", own).withColumn("later", F.last("own", ignorenulls=True).over(ahead))
    reason, growth, slope, r2, mse = growth_columns(spec)
    fitted = F.array(*growth[1:])
    return ends.where(reason.isNull()).select(
        "ticker", "m", "kept", slope.alias("coefficient"), r2.alias("r2"), mse.alias("mse"), growth[-1].alias("total_growth"),
        (F.array_max(fitted) > F.array_min(fitted)).alias("moves"), pct_change("later", "own").alias("forward"),
    )


def monthly_growers(clean: DataFrame, spec: GrowthSpec = GrowthSpec()) -> DataFrame:
    """What picking growers takes of :func:`monthly_trends`; fits that differ only by rounding are ties."""
    return monthly_trends(clean, spec).select("ticker", "m", "coefficient", F.round("r2", 9).alias("r2"), "moves", "forward")


def steady_growers_backtest(monthly: DataFrame, newest, k: int = 25) -> DataFrame:
    """Mean growth after each month of its ``k`` steadiest growers and of all tickers.

    ``monthly`` comes from :func:`monthly_growers`, best read from storage since
    it is used twice; ``newest`` is the date up to which bars are known. Months
    whose following ones haven't begun by then are left out. Only the best
    ``k`` rows of each task and month are shuffled for the picks.
    """
    monthly = monthly.where(F.col("m") + MONTHS_AHEAD <= month_number(F.lit(newest).cast("date")))
    best = Window.partitionBy("m").orderBy(F.col("r2").desc(), F.col("coefficient").desc(), F.col("ticker"))
    rising = monthly.where((F.col("coefficient") > 0) & F.col("moves"))
    picks = rising.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k)
    picked = picks.groupBy("m").agg(F.count(F.lit(1)).alias("n_picked"), F.avg("forward").alias("picked_growth"))
    everyone = monthly.groupBy("m").agg(F.count(F.lit(1)).alias("n_tickers"), F.avg("forward").alias("all_growth"))
    return everyone.join(picked, "m", "left").select(
        first_day("m").alias("month"),
        "n_tickers", F.coalesce("n_picked", F.lit(0)).cast("bigint").alias("n_picked"), "picked_growth", "all_growth",
    )


def steady_growers_backtest_sql(k: int = 25, weeks: int = 52) -> str:
    """The same month by month: each month ranks all bars up to its end anew."""
    spec = GrowthSpec(weeks)
    s, periods = spec.step, range(1, spec.periods + 1)
    bounds = ", ".join(f"CASE WHEN max(rank) >= {s * p} THEN max(close) FILTER (WHERE rank = {s * p}) ELSE arg_max_null(close, rank) END AS b{p}" for p in periods)
    good = " AND ".join(f"b{p} <> 0" for p in periods)
    growth = ", ".join(f"(c2 / b{p} - 1) * 100" for p in periods)
    return f"""
WITH clean_bars AS ({CLEAN_BARS_SQL}),
bars AS (SELECT ticker, bar_date, close, CAST(date_trunc('month', bar_date) AS DATE) AS month FROM clean_bars),
months AS (SELECT DISTINCT ticker, month FROM bars),
known AS (
  SELECT m.ticker, m.month, b.close, row_number() OVER (PARTITION BY m.ticker, m.month ORDER BY b.bar_date DESC) AS rank
  FROM months m JOIN bars b ON b.ticker = m.ticker AND b.month <= m.month),
s AS (
  SELECT ticker, month, max(close) FILTER (WHERE rank = 2) AS c2, {bounds}
  FROM known WHERE rank <= {spec.lookback} GROUP BY ticker, month),
g AS (SELECT ticker, month, [{growth}] AS g FROM s WHERE c2 <> 0 AND {good}),
points AS (SELECT ticker, month, unnest(range(1, {spec.periods})) AS x, unnest(g[2:]) AS y FROM g),
fit AS (
  SELECT ticker, month, regr_slope(y, x) AS slope, max(y) = min(y) AS flat,
         round(CASE WHEN max(y) = min(y) THEN 1 ELSE regr_r2(y, x) END, 9) AS r2
  FROM points GROUP BY ticker, month),
ends AS (SELECT ticker, month, arg_max(close, bar_date) AS price FROM bars WHERE close > 0 GROUP BY ticker, month),
ahead AS (
  SELECT f.ticker, f.month, f.slope, f.flat, f.r2,
         (arg_max(l.price, l.month) / any_value(e.price) - 1) * 100 AS forward
  FROM fit f LEFT JOIN ends e ON e.ticker = f.ticker AND e.month = f.month
  LEFT JOIN ends l ON l.ticker = f.ticker AND l.month > f.month AND l.month <= f.month + INTERVAL 3 MONTH
  WHERE f.month + INTERVAL 3 MONTH <= (SELECT max(month) FROM bars)
  GROUP BY ALL),
placed AS (
  SELECT *, CASE WHEN slope > 0 AND NOT flat THEN row_number() OVER (
              PARTITION BY month, slope > 0 AND NOT flat ORDER BY r2 DESC, slope DESC, ticker) END AS place
  FROM ahead)
SELECT month, count(*) AS n_tickers, count(*) FILTER (WHERE place <= {k}) AS n_picked,
       avg(forward) FILTER (WHERE place <= {k}) AS picked_growth, avg(forward) AS all_growth
FROM placed GROUP BY month
"""


STEADY_GROWERS_BACKTEST_SQL = steady_growers_backtest_sql()
