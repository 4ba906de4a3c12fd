"""Operators on the raw bar feed and on clean daily bars.

The feed holds one row per ticker, date and fetch: reruns append the same
bars again and refetches revise adjusted closes. ``clean_bars`` reduces it
to one current bar per (ticker, bar_date); every analytic job reads that.

Scale notes. ``clean_bars`` keeps the newest fetch per (ticker, bar_date)
with a partial top-1 before the shuffle, so repeated fetches of a hot symbol
collapse early and the shuffle key spreads one symbol over all reducers.
After cleaning a ticker holds at most one row per trading day, which
bounds every later per-ticker window by the calendar, not by the number
of fetches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.numeric import nan_to_null

BAR_VALUE_COLUMNS = (
    "open",
    "high",
    "low",
    "close",
    "adjusted_close",
    "volume",
    "dividend_amount",
    "split_coefficient",
)
DOUBLE_COLUMNS = (
    "open",
    "high",
    "low",
    "close",
    "adjusted_close",
    "dividend_amount",
    "split_coefficient",
)
FEED_COLUMNS = ("ticker", "bar_date") + BAR_VALUE_COLUMNS + ("bucket", "batch_id", "fetched_at")


def _nan_clean(name: str) -> Column:
    return nan_to_null(F.col(name)).alias(name) if name in DOUBLE_COLUMNS else F.col(name)


def clean_bars(feed: DataFrame) -> DataFrame:
    """One current bar per (ticker, bar_date), NaN prices turned into NULL.

    The kept row is the one fetched last (latest ``fetched_at``, then the
    largest ``batch_id``); all its columns are copied. Tickers are compared
    exactly as stored.

    Planned as ``row_number() = 1`` over (ticker, bar_date): Spark applies a
    partial top-1 per key before the exchange (``WindowGroupLimit``), so
    repeated fetches collapse map-side, and the final pick is one sort per
    reducer. Measured faster than ``max_by`` over a struct, which Spark can
    only run as a sort-based aggregate, on a feed with twenty fetches per bar.
    """
    latest = Window.partitionBy("ticker", "bar_date").orderBy(F.col("fetched_at").desc(), F.col("batch_id").desc())
    return without_nan(
        feed.select(*FEED_COLUMNS)
        .withColumn("_fetch_rank", F.row_number().over(latest))
        .where(F.col("_fetch_rank") == 1)
    )


def without_nan(bars: DataFrame) -> DataFrame:
    """The feed columns of ``bars`` with NaN prices and amounts turned into NULL."""
    return bars.select(*[_nan_clean(c) for c in FEED_COLUMNS])


CLEAN_BARS_SQL = """
SELECT ticker, bar_date,
       CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
       CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
       CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
       CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
       CASE WHEN isnan(adjusted_close) THEN NULL ELSE adjusted_close END AS adjusted_close,
       volume,
       CASE WHEN isnan(dividend_amount) THEN NULL ELSE dividend_amount END AS dividend_amount,
       CASE WHEN isnan(split_coefficient) THEN NULL ELSE split_coefficient END AS split_coefficient,
       bucket, batch_id, fetched_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker, bar_date
                               ORDER BY fetched_at DESC, batch_id DESC) AS rn
  FROM bar_feed
) WHERE rn = 1
"""


# ---------------------------------------------------------------------------
# Validity checks on raw rows
# ---------------------------------------------------------------------------

def _any_nan(columns) -> Column:
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.coalesce(F.isnan(F.col(c)), F.lit(False))
    return cond


def bar_quarantine(feed: DataFrame) -> DataFrame:
    """One row per raw bar row and failed validity check.

    Checks: ``null_close``, ``nonpositive_close``, ``nan_value`` (any
    price or amount is NaN), ``high_below_low``, ``null_volume`` and
    ``bucket_out_of_range`` (NULL or outside 1..9). Repeated input rows
    give repeated output rows. A narrow map: no shuffle.
    """
    checks = [
        ("null_close", F.col("close").isNull()),
        ("nonpositive_close", F.col("close") <= 0),
        ("nan_value", _any_nan(DOUBLE_COLUMNS)),
        ("high_below_low", F.col("high").isNotNull() & F.col("low").isNotNull() & (F.col("high") < F.col("low"))),
        ("null_volume", F.col("volume").isNull()),
        ("bucket_out_of_range", F.col("bucket").isNull() | ~F.col("bucket").between(1, 9)),
    ]
    reasons = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks])
    return (
        feed.select("ticker", "bar_date", "batch_id", "fetched_at", F.filter(reasons, lambda r: r.isNotNull()).alias("reasons"))
        .where(F.size("reasons") > 0)
        .select("ticker", "bar_date", "batch_id", "fetched_at", F.explode("reasons").alias("reason"))
    )


BAR_QUARANTINE_SQL = """
WITH checks AS (
  SELECT ticker, bar_date, batch_id, fetched_at, [
    CASE WHEN close IS NULL THEN 'null_close' END,
    CASE WHEN close <= 0 THEN 'nonpositive_close' END,
    CASE WHEN coalesce(isnan(open), false) OR coalesce(isnan(high), false) OR coalesce(isnan(low), false)
           OR coalesce(isnan(close), false) OR coalesce(isnan(adjusted_close), false)
           OR coalesce(isnan(dividend_amount), false) OR coalesce(isnan(split_coefficient), false)
         THEN 'nan_value' END,
    CASE WHEN high IS NOT NULL AND low IS NOT NULL AND high < low THEN 'high_below_low' END,
    CASE WHEN volume IS NULL THEN 'null_volume' END,
    CASE WHEN bucket IS NULL OR bucket NOT BETWEEN 1 AND 9 THEN 'bucket_out_of_range' END
  ] AS reasons
  FROM bar_feed
)
SELECT ticker, bar_date, batch_id, fetched_at, reason
FROM (SELECT ticker, bar_date, batch_id, fetched_at, unnest(reasons) AS reason FROM checks)
WHERE reason IS NOT NULL
"""


def bar_quality_report(feed: DataFrame) -> DataFrame:
    """Per-ticker data-quality profile of the raw feed.

    Three aggregation levels: whole distinct rows (NaN equal to NaN, as
    Spark's grouping normalises it), then (ticker, bar_date), then ticker.
    The feed is hash-partitioned once on (ticker, bar_date), which serves
    both of the first two levels (exact copies are rare, so little is lost
    by not collapsing them before that shuffle) and spreads a hot symbol
    over every reducer by date. Distinct batches come from a second small
    aggregate joined on ticker.
    """
    by_date = feed.repartition("ticker", "bar_date")
    rows = by_date.groupBy(*FEED_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    adj = nan_to_null(F.col("adjusted_close"))
    per_date = rows.groupBy("ticker", "bar_date").agg(
        F.sum("copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        (F.min(adj) != F.max(adj)).alias("revised"),
        F.sum(F.when(F.col("close").isNull(), F.col("copies")).otherwise(0)).alias("n_null_close"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    per_ticker = per_date.groupBy("ticker").agg(
        F.sum("n_rows").alias("n_rows"),
        F.count(F.lit(1)).alias("n_dates"),
        (F.sum("n_rows") - F.sum("n_distinct")).alias("n_exact_repeats"),
        F.count_if(F.coalesce(F.col("revised"), F.lit(False))).alias("n_revised_dates"),
        F.sum("n_null_close").alias("n_null_close"),
        F.min("bar_date").alias("first_date"),
        F.max("bar_date").alias("last_date"),
        F.max("last_fetched_at").alias("last_fetched_at"),
    )
    batches = rows.select("ticker", "batch_id").distinct().groupBy("ticker").agg(F.count(F.lit(1)).alias("n_batches"))
    return per_ticker.join(batches, "ticker").select(
        "ticker",
        F.col("n_rows").cast("bigint").alias("n_rows"),
        "n_dates",
        F.col("n_exact_repeats").cast("bigint").alias("n_exact_repeats"),
        "n_revised_dates",
        F.col("n_null_close").cast("bigint").alias("n_null_close"),
        "n_batches",
        "first_date",
        "last_date",
        "last_fetched_at",
    )


BAR_QUALITY_REPORT_SQL = """
WITH distinct_rows AS (
  SELECT ticker, count(*) AS n FROM (
    SELECT DISTINCT ticker, bar_date, open, high, low, close, adjusted_close, volume,
           dividend_amount, split_coefficient, bucket, batch_id, fetched_at FROM bar_feed)
  GROUP BY ticker
), revised AS (
  SELECT ticker, count(*) AS n FROM (
    SELECT ticker, bar_date FROM bar_feed
    WHERE adjusted_close IS NOT NULL AND NOT isnan(adjusted_close)
    GROUP BY ticker, bar_date HAVING count(DISTINCT adjusted_close) >= 2)
  GROUP BY ticker
)
SELECT f.ticker, count(*) AS n_rows, count(DISTINCT bar_date) AS n_dates,
       count(*) - any_value(d.n) AS n_exact_repeats,
       coalesce(any_value(r.n), 0) AS n_revised_dates,
       count(*) FILTER (WHERE close IS NULL) AS n_null_close,
       count(DISTINCT batch_id) AS n_batches,
       min(bar_date) AS first_date, max(bar_date) AS last_date, max(fetched_at) AS last_fetched_at
FROM bar_feed f JOIN distinct_rows d ON d.ticker = f.ticker LEFT JOIN revised r ON r.ticker = f.ticker
GROUP BY f.ticker
"""


def adjusted_close_revisions(feed: DataFrame) -> DataFrame:
    """Bars whose adjusted close changed between fetches.

    Rows with a NULL or NaN adjusted close are ignored. First and last
    values follow fetch order (``fetched_at``, then ``batch_id``).
    """
    order = F.struct("fetched_at", "batch_id")
    values = (
        feed.where(F.col("adjusted_close").isNotNull() & ~F.isnan("adjusted_close"))
        .groupBy("ticker", "bar_date", "adjusted_close")
        .agg(F.min(order).alias("first_seen"), F.max(order).alias("last_seen"))
    )
    return (
        values.groupBy("ticker", "bar_date")
        .agg(
            F.min_by("adjusted_close", "first_seen").alias("first_value"),
            F.max_by("adjusted_close", "last_seen").alias("last_value"),
            F.count(F.lit(1)).alias("n_values"),
        )
        .where(F.col("n_values") >= 2)
        .select(
            "ticker",
            "bar_date",
            "first_value",
            "last_value",
            "n_values",
            F.when(F.col("first_value") == 0, F.lit(None).cast("double"))
            .otherwise(F.try_divide("last_value", "first_value"))
            .alias("ratio"),
        )
    )


ADJUSTED_CLOSE_REVISIONS_SQL = """
WITH v AS (SELECT * FROM bar_feed WHERE adjusted_close IS NOT NULL AND NOT isnan(adjusted_close))
SELECT ticker, bar_date,
       arg_min_null(adjusted_close, (fetched_at, batch_id)) AS first_value,
       arg_max_null(adjusted_close, (fetched_at, batch_id)) AS last_value,
       count(DISTINCT adjusted_close) AS n_values,
       CASE WHEN arg_min_null(adjusted_close, (fetched_at, batch_id)) = 0 THEN NULL
            ELSE arg_max_null(adjusted_close, (fetched_at, batch_id)) / arg_min_null(adjusted_close, (fetched_at, batch_id)) END AS ratio
FROM v GROUP BY ticker, bar_date HAVING count(DISTINCT adjusted_close) >= 2
"""


def latest_bars(clean: DataFrame, feed: DataFrame | None = None) -> DataFrame:
    """The most recent clean bar per ticker and how stale it is.

    ``days_stale`` counts calendar days to the newest bar date of the whole
    table; that single date is a scalar subquery, computed once, so no row
    is moved to one partition for it. Cleaning drops no date, so the raw ``feed``
    gives the same one without being cleaned again.
    """
    latest = clean.groupBy("ticker").agg(
        F.max_by(F.struct("bar_date", "close", "adjusted_close", "volume"), "bar_date").alias("b")
    ).select("ticker", "b.*")
    newest = (clean if feed is None else feed).select(F.max("bar_date")).scalar()
    return latest.select(
        "ticker",
        "bar_date",
        "close",
        "adjusted_close",
        "volume",
        F.datediff(newest, F.col("bar_date")).cast("int").alias("days_stale"),
    )


LATEST_BARS_SQL = f"""
WITH clean_bars AS ({CLEAN_BARS_SQL}),
latest AS (
  SELECT ticker, arg_max_null(bar_date, bar_date) AS bar_date, arg_max_null(close, bar_date) AS close,
         arg_max_null(adjusted_close, bar_date) AS adjusted_close, arg_max_null(volume, bar_date) AS volume
  FROM clean_bars GROUP BY ticker
)
SELECT ticker, bar_date, close, adjusted_close, volume,
       CAST(date_diff('day', bar_date, (SELECT max(bar_date) FROM clean_bars)) AS INTEGER) AS days_stale
FROM latest
"""


def price_history(clean: DataFrame, symbol: str = "ZQXV") -> DataFrame:
    """One symbol's full clean history; the symbol is trimmed and upper-cased.

    The ticker filter is pushed below the cleaning aggregate (it is a
    grouping key) down to the Parquet scan.
    """
    wanted = symbol.strip().upper()
    return clean.where(F.col("ticker") == F.lit(wanted)).select(
        "ticker", "bar_date", *BAR_VALUE_COLUMNS
    )


def price_history_sql(symbol: str = "ZQXV") -> str:
    wanted = symbol.strip().upper().replace("'", "''")
    return f"""
WITH clean_bars AS ({CLEAN_BARS_SQL})
SELECT ticker, bar_date, open, high, low, close, adjusted_close, volume, dividend_amount, split_coefficient
FROM clean_bars WHERE ticker = '{wanted}'
"""


PRICE_HISTORY_SQL = price_history_sql()


def table_scan_buckets(feed: DataFrame, buckets=range(1, 10)) -> DataFrame:
    """Every stored row whose bucket is in ``buckets``, repeats kept.

    On a feed stored partitioned by ``bucket`` the ``isin`` filter prunes
    whole partitions; on a plain Parquet file it is pushed into the scan.
    """
    wanted = sorted({int(b) for b in buckets})
    return feed.where(F.col("bucket").isin(wanted)).select(*FEED_COLUMNS)


TABLE_SCAN_BUCKETS_SQL = """
SELECT ticker, bar_date, open, high, low, close, adjusted_close, volume, dividend_amount,
       split_coefficient, bucket, batch_id, fetched_at
FROM bar_feed WHERE bucket BETWEEN 1 AND 9
"""


def trading_calendar(clean: DataFrame) -> DataFrame:
    """Every date on which any ticker has a bar with a close, numbered from 1.

    The calendar is bounded by the number of distinct days, not by the
    number of bars or tickers, so numbering it with one ordered window is
    a single small task.
    """
    days = clean.where(F.col("close").isNotNull()).select("bar_date").distinct()
    return days.select("bar_date", F.row_number().over(Window.orderBy("bar_date")).alias("day_no"))


def bar_gaps(clean: DataFrame) -> DataFrame:
    """Per ticker, trading days missing inside its clean history.

    A ticker has a bar on a day when its clean bar holds a close. Between
    its first and last such day, every trading day of the calendar (days
    on which any ticker traded) without one is missing. ``longest_gap`` is
    the longest run of consecutive missing trading days and
    ``longest_gap_after`` the date of the bar just before it (the earliest
    such run on ties; NULL when nothing is missing).

    The calendar is joined by date with no broadcast hint: adaptive
    execution measures the materialised calendar (one row per trading day)
    and broadcasts it only when it is under the broadcast threshold,
    keeping the shuffle join otherwise.
    """
    calendar = trading_calendar(clean)
    traded = clean.where(F.col("close").isNotNull()).select("ticker", "bar_date").join(calendar, "bar_date")
    by_date = Window.partitionBy("ticker").orderBy("day_no")
    stepped = traded.select(
        "ticker", "bar_date", "day_no",
        F.lag("bar_date").over(by_date).alias("prev_date"),
        (F.col("day_no") - F.lag("day_no").over(by_date) - 1).alias("gap"),
    )
    summary = stepped.groupBy("ticker").agg(
        F.min("bar_date").alias("first_date"),
        F.max("bar_date").alias("last_date"),
        F.count(F.lit(1)).alias("n_bars"),
        (F.max("day_no") - F.min("day_no") + 1 - F.count(F.lit(1))).alias("missing_days"),
        F.coalesce(F.max("gap"), F.lit(0)).alias("longest_gap"),
        F.max_by("prev_date", F.struct(F.col("gap"), -F.col("day_no"))).alias("gap_after"),
    )
    return summary.select(
        "ticker", "first_date", "last_date", "n_bars",
        F.col("missing_days").cast("bigint").alias("missing_days"),
        F.col("longest_gap").cast("int").alias("longest_gap"),
        F.when(F.col("longest_gap") > 0, F.col("gap_after")).alias("longest_gap_after"),
    )


BAR_GAPS_SQL = f"""
WITH clean_bars AS ({CLEAN_BARS_SQL}),
traded AS (SELECT ticker, bar_date FROM clean_bars WHERE close IS NOT NULL),
calendar AS (SELECT bar_date, row_number() OVER (ORDER BY bar_date) AS day_no FROM (SELECT DISTINCT bar_date FROM traded)),
stepped AS (
  SELECT t.ticker, t.bar_date, c.day_no,
         lag(t.bar_date) OVER (PARTITION BY t.ticker ORDER BY c.day_no) AS prev_date,
         c.day_no - lag(c.day_no) OVER (PARTITION BY t.ticker ORDER BY c.day_no) - 1 AS gap
  FROM traded t JOIN calendar c ON c.bar_date = t.bar_date
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY gap DESC NULLS LAST, day_no) AS gap_rank FROM stepped
)
SELECT ticker, min(bar_date) AS first_date, max(bar_date) AS last_date, count(*) AS n_bars,
       CAST(max(day_no) - min(day_no) + 1 - count(*) AS BIGINT) AS missing_days,
       CAST(coalesce(max(gap), 0) AS INTEGER) AS longest_gap,
       CASE WHEN coalesce(max(gap), 0) > 0 THEN max(prev_date) FILTER (WHERE gap_rank = 1) END AS longest_gap_after
FROM ranked GROUP BY ticker
"""
