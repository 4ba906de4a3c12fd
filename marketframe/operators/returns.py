"""Returns, quantile bins and the ordered label series behind the change-point model.

All operators are windows partitioned by ticker over clean bars. Clean bars
hold at most one row per trading day, so each window partition is bounded
by the calendar; the chain below shares one exchange by ticker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.numeric import pct_change
from marketframe.operators.bars import CLEAN_BARS_SQL


def _priced(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("close").isNotNull() & (F.col("close") > 0)).select("ticker", "bar_date", "close")


def step_growth(clean: DataFrame, step: int = 5) -> DataFrame:
    """Percent change between every ``step``-th close counted from the oldest bar.

    Bars with a NULL or non-positive close are skipped before numbering.
    The first kept bar has no predecessor and gives no row.
    """
    if step < 1:
        raise ValueError("step must be positive")
    asc = Window.partitionBy("ticker").orderBy("bar_date")
    kept = (
        _priced(clean)
        .withColumn("n", F.row_number().over(asc))
        .where((F.col("n") - 1) % step == 0)
    )
    prev = F.lag("close").over(asc)
    return (
        kept.select("ticker", "bar_date", "close", pct_change(F.col("close"), prev).alias("growth_pct"))
        .where(F.col("growth_pct").isNotNull())
    )


def step_growth_sql(step: int = 5) -> str:
    return f"""
WITH clean_bars AS ({CLEAN_BARS_SQL}),
n AS (SELECT ticker, bar_date, close, row_number() OVER (PARTITION BY ticker ORDER BY bar_date) AS n
      FROM clean_bars WHERE close IS NOT NULL AND close > 0),
k AS (SELECT * FROM n WHERE (n - 1) % {step} = 0),
g AS (SELECT ticker, bar_date, close,
             (close / lag(close) OVER (PARTITION BY ticker ORDER BY bar_date) - 1) * 100 AS growth_pct FROM k)
SELECT * FROM g WHERE growth_pct IS NOT NULL
"""


STEP_GROWTH_SQL = step_growth_sql()


def trailing_returns(clean: DataFrame, first_rank: int = 61, last_rank: int = 365, stride: int = 1) -> DataFrame:
    """Returns over bars ranked ``first_rank``..``last_rank`` newest first.

    ``position`` is the rank minus ``first_rank``. With ``stride`` k only
    every k-th of those bars is kept, counted from the newest (k = 1: daily
    returns). The return of a bar is against the next older kept bar; the
    oldest kept bar gets 0 even when an older bar exists, since the slice
    is taken before the returns.
    """
    if stride < 1:
        raise ValueError("stride must be positive")
    desc = Window.partitionBy("ticker").orderBy(F.col("bar_date").desc())
    ranked = (
        _priced(clean)
        .withColumn("rk", F.row_number().over(desc))
        .where(F.col("rk").between(first_rank, last_rank) & ((F.col("rk") - first_rank) % stride == 0))
    )
    older = F.lead("close").over(Window.partitionBy("ticker").orderBy("rk"))
    return ranked.select(
        "ticker",
        (F.col("rk") - first_rank).cast("int").alias("position"),
        "bar_date",
        "close",
        F.coalesce(pct_change(F.col("close"), older), F.lit(0.0)).alias("growth_pct"),
    )


def trailing_returns_sql(first_rank: int = 61, last_rank: int = 365) -> str:
    return f"""
WITH clean_bars AS ({CLEAN_BARS_SQL}),
r AS (SELECT ticker, bar_date, close, row_number() OVER (PARTITION BY ticker ORDER BY bar_date DESC) AS rk
      FROM clean_bars WHERE close IS NOT NULL AND close > 0)
SELECT ticker, CAST(rk - {first_rank} AS INTEGER) AS position, bar_date, close,
       coalesce((close / lead(close) OVER (PARTITION BY ticker ORDER BY rk) - 1) * 100, 0.0) AS growth_pct
FROM r WHERE rk BETWEEN {first_rank} AND {last_rank}
"""


TRAILING_RETURNS_SQL = trailing_returns_sql()


def quantile_bins(returns: DataFrame, q: int = 7) -> DataFrame:
    """Label each ticker's returns 1..q by equal-frequency quantile.

    With ``r`` the smallest-shared rank of the value and ``m`` the series
    length, ``bin = max(1, ceil((r - 1) q / (m - 1)))``, in integer
    arithmetic. This equals right-closed, linearly interpolated quantile
    edges with the minimum in bin 1; ties go to the lowest bin they reach
    and a one-row series is bin 1. (``ntile`` differs: it splits ties.)
    """
    per = Window.partitionBy("ticker")
    r = F.rank().over(per.orderBy("growth_pct"))
    m = F.count(F.lit(1)).over(per)
    ceil_div = F.floor(F.try_divide((r - 1) * q + (m - 2), m - 1))
    bin_ = F.when(m <= 1, F.lit(1)).otherwise(F.greatest(F.lit(1), ceil_div))
    return returns.select("ticker", "position", "bar_date", "close", "growth_pct", bin_.cast("int").alias("bin"))


def quantile_bins_sql(q: int = 7) -> str:
    return f"""
WITH trailing_rows AS ({TRAILING_RETURNS_SQL}),
r AS (SELECT *, rank() OVER (PARTITION BY ticker ORDER BY growth_pct) AS r,
             count(*) OVER (PARTITION BY ticker) AS m FROM trailing_rows)
SELECT ticker, position, bar_date, close, growth_pct,
       CAST(CASE WHEN m <= 1 THEN 1 ELSE greatest(1, ((r - 1) * {q} + (m - 2)) // (m - 1)) END AS INTEGER) AS bin
FROM r
"""


QUANTILE_BINS_SQL = quantile_bins_sql()


def ordered_bin_series(bins: DataFrame, order_by: str = "price") -> DataFrame:
    """Number each ticker's labels from 0 in ascending close (or date) order.

    In price order (ties by date) the change point found later is a price
    level; ``order_by="date"`` numbers the labels oldest first instead.
    """
    if order_by == "price":
        keys = ["close", "bar_date"]
    elif order_by == "date":
        keys = ["bar_date"]
    else:
        raise ValueError("order_by must be 'price' or 'date'")
    w = Window.partitionBy("ticker").orderBy(*keys)
    return bins.select(
        "ticker",
        (F.row_number().over(w) - 1).cast("int").alias("idx"),
        "bar_date",
        "close",
        "growth_pct",
        "bin",
    )


def ordered_bin_series_sql(order_by: str = "price") -> str:
    keys = "close, bar_date" if order_by == "price" else "bar_date"
    return f"""
WITH bins AS ({QUANTILE_BINS_SQL})
SELECT ticker, CAST(row_number() OVER (PARTITION BY ticker ORDER BY {keys}) - 1 AS INTEGER) AS idx,
       bar_date, close, growth_pct, bin FROM bins
"""


ORDERED_BIN_SERIES_SQL = ordered_bin_series_sql()


def bin_growth_sum(bins: DataFrame, chosen=(3, 4)) -> DataFrame:
    """Per ticker, the sum of returns in the chosen bins (0 when none) and their count."""
    inside = F.col("bin").isin(list(chosen))
    return bins.groupBy("ticker").agg(
        F.sum(F.when(inside, F.col("growth_pct")).otherwise(F.lit(0.0))).alias("growth_sum"),
        F.count_if(inside).alias("n_rows"),
    )


def bin_growth_sum_sql(chosen=(3, 4)) -> str:
    members = ", ".join(str(int(b)) for b in chosen)
    return f"""
WITH bins AS ({QUANTILE_BINS_SQL})
SELECT ticker, sum(CASE WHEN bin IN ({members}) THEN growth_pct ELSE 0.0 END) AS growth_sum,
       count(*) FILTER (WHERE bin IN ({members})) AS n_rows
FROM bins GROUP BY ticker
"""


BIN_GROWTH_SUM_SQL = bin_growth_sum_sql()
