"""Analytic jobs: clean bars, growth features, returns, change points, correlation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.functions.spread import spread
from marketframe.operators import backfill, backtest, bars, changepoint, clusters, correlation, features, forecast, performance, returns, risk, universe
from marketframe.sources.buckets import by_bucket
from marketframe.sources.store import loads, scoped, stored
from marketframe.sources.tables import read_table, table_path


def _feed(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "bar_feed")


def clean_bars(spark: SparkSession, tables: str) -> DataFrame:
    """One current bar per (ticker, bar_date) of the feed as it is now."""
    return bars.clean_bars(_feed(spark, tables))


#: Feed rows whose bars one task puts in order when a job needs each ticker's whole history.
BARS_PER_TASK = 500_000


def _histories(spark: SparkSession, tables: str) -> DataFrame:
    """The clean bars with each ticker's whole history in one partition, in as many partitions as the feed calls for."""
    return spread(clean_bars(spark, tables), _feed(spark, tables).count(), BARS_PER_TASK, "ticker")


# -- bar feed -----------------------------------------------------------------

def bar_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantined raw rows, written to their own stored table and returned."""
    rows = bars.bar_quarantine(_feed(spark, tables))
    return stored(rows, "bar_quarantine")


def bar_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    return bars.bar_quality_report(_feed(spark, tables))


def adjusted_close_revisions(spark: SparkSession, tables: str) -> DataFrame:
    return bars.adjusted_close_revisions(_feed(spark, tables))


def bar_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Trading days missing inside each ticker's clean history."""
    return bars.bar_gaps(clean_bars(spark, tables))


def latest_bars(spark: SparkSession, tables: str) -> DataFrame:
    return bars.latest_bars(clean_bars(spark, tables), _feed(spark, tables))


def price_history(spark: SparkSession, tables: str, symbol: str = "ZQXV") -> DataFrame:
    return bars.price_history(clean_bars(spark, tables), symbol)


def table_scan_buckets(spark: SparkSession, tables: str, buckets=range(1, 10)) -> DataFrame:
    """Feed rows of the chosen buckets, from a copy in folders by bucket that follows the feed's files."""
    return bars.table_scan_buckets(by_bucket(spark, table_path(tables, "bar_feed")), buckets)


# -- growth features ----------------------------------------------------------

def growth_features(spark: SparkSession, tables: str, weeks: int = 52) -> DataFrame:
    """Feature table of accepted tickers; rejected tickers are stored with their reason.

    One pass computes both: the scored tickers are written once,
    partitioned by status, and each output reads its own partition.
    """
    scored = features.scored_tickers(clean_bars(spark, tables), features.GrowthSpec(weeks))
    status = F.when(F.col("reason").isNull(), "accepted").otherwise("rejected").alias("status")
    rows = stored(
        scored.select(status, "reason", *features.FEATURE_COLUMNS), f"growth_features_{weeks}w",
        partition_by=["status"],
    )
    return rows.where(F.col("status") == "accepted").select(*features.FEATURE_COLUMNS)


def growth_features_13w(spark: SparkSession, tables: str) -> DataFrame:
    return growth_features(spark, tables, weeks=13)


def growth_rejects(spark: SparkSession, tables: str, weeks: int = 52) -> DataFrame:
    return features.growth_rejects(clean_bars(spark, tables), weeks)


def period_growth(spark: SparkSession, tables: str) -> DataFrame:
    return features.period_growth(clean_bars(spark, tables))


def recent_bars(spark: SparkSession, tables: str) -> DataFrame:
    return features.recent_bars(clean_bars(spark, tables))


def price_summary(spark: SparkSession, tables: str) -> DataFrame:
    return features.price_summary(clean_bars(spark, tables))


def growth_trend(spark: SparkSession, tables: str) -> DataFrame:
    return features.growth_trend(clean_bars(spark, tables))


def growth_threshold_counts(spark: SparkSession, tables: str) -> DataFrame:
    return features.growth_threshold_counts(clean_bars(spark, tables))


def steady_growers(spark: SparkSession, tables: str, k: int = 25) -> DataFrame:
    """Top ``k`` tickers by fit quality among those with a rising trend.

    A top-k report: ``limit`` is the feature. Spark plans it as a
    take-ordered over per-partition top-k lists, so only k rows per task
    reach the final merge.
    """
    feats = features.growth_features(clean_bars(spark, tables))
    return features.steady_growers(feats, k)


def steady_growers_backtest(spark: SparkSession, tables: str, k: int = 25) -> DataFrame:
    """Each month's steadiest growers as known then, against all tickers over the next three months."""
    monthly = stored(backtest.monthly_growers(_histories(spark, tables)), scoped("monthly_growers", tables))
    newest = _feed(spark, tables).agg(F.max("bar_date")).first()[0]
    return backtest.steady_growers_backtest(monthly, newest, k)


def growth_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Each month's forecasts of growth over the next three months, from what was known then, beside what came."""
    bars_now = adjusted_history(spark, tables).select("ticker", "bar_date", F.col("rebuilt_close").alias("close"))
    monthly = stored(backtest.monthly_trends(bars_now), scoped("monthly_trends", tables))
    newest = _feed(spark, tables).agg(F.max("bar_date")).first()[0]
    return forecast.growth_forecast(monthly, newest)


def growth_clusters(spark: SparkSession, tables: str, k: int = 8) -> DataFrame:
    """Tickers grouped by growth behaviour."""
    return clusters.growth_clusters(stored(_features(spark, tables), scoped("cluster_features", tables)), k)


# -- prices over time ----------------------------------------------------------

def adjusted_history(spark: SparkSession, tables: str) -> DataFrame:
    """Every clean bar with its close adjusted for all later splits and dividends."""
    return performance.adjusted_history(_histories(spark, tables))


def watchlist_performance(spark: SparkSession, tables: str) -> DataFrame:
    """Daily mean return of each watchlist and the index it compounds to."""
    return performance.watchlist_performance(read_table(spark, tables, "watchlists"), adjusted_history(spark, tables))


def risk_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Volatility, beta and worst fall of every ticker, from adjusted prices."""
    history = stored(adjusted_history(spark, tables), scoped("adjusted_history", tables))
    return risk.risk_profile(history, keep=lambda marked: stored(marked, scoped("marked_days", tables)))


def price_backfill_plan(spark: SparkSession, tables: str) -> DataFrame:
    """Holes in the price history of every listed symbol, and the pull that closes each."""
    feed = _feed(spark, tables)
    newest = feed.agg(F.max("bar_date")).first()[0]
    return backfill.price_backfill_plan(read_table(spark, tables, "symbols"), read_table(spark, tables, "exchange_days"), feed, newest)


# -- returns and change points -----------------------------------------------

def step_growth(spark: SparkSession, tables: str, step: int = 5) -> DataFrame:
    return returns.step_growth(clean_bars(spark, tables), step)


def trailing_returns(spark: SparkSession, tables: str) -> DataFrame:
    return returns.trailing_returns(clean_bars(spark, tables))


def quantile_bins(spark: SparkSession, tables: str) -> DataFrame:
    return returns.quantile_bins(trailing_returns(spark, tables))


def ordered_bin_series(spark: SparkSession, tables: str, order_by: str = "price") -> DataFrame:
    return returns.ordered_bin_series(quantile_bins(spark, tables), order_by)


def bin_growth_sum(spark: SparkSession, tables: str) -> DataFrame:
    return returns.bin_growth_sum(quantile_bins(spark, tables))


def changepoint_scores(spark: SparkSession, tables: str) -> DataFrame:
    return changepoint.changepoint_scores(ordered_bin_series(spark, tables))


def changepoint_posterior(spark: SparkSession, tables: str) -> DataFrame:
    return changepoint.changepoint_posterior(ordered_bin_series(spark, tables))


def changepoint_summary(spark: SparkSession, tables: str) -> DataFrame:
    return changepoint.changepoint_summary(ordered_bin_series(spark, tables))


def changepoint_by_date(spark: SparkSession, tables: str) -> DataFrame:
    return changepoint.changepoint_summary(
        ordered_bin_series(spark, tables, "date"), split_value="bar_date", split_name="split_date"
    )


def changepoint_interval(spark: SparkSession, tables: str, level: float = 0.95) -> DataFrame:
    return changepoint.changepoint_interval(ordered_bin_series(spark, tables), level)


def changepoint_trace(spark: SparkSession, tables: str, seed: int = 42) -> DataFrame:
    return changepoint.changepoint_trace(ordered_bin_series(spark, tables), seed=seed)


def changepoint_histogram(spark: SparkSession, tables: str, seed: int = 42) -> DataFrame:
    return changepoint.changepoint_histogram(changepoint_trace(spark, tables, seed))


def changepoint_mc_summary(spark: SparkSession, tables: str, seed: int = 42) -> DataFrame:
    return changepoint.changepoint_mc_summary(changepoint_trace(spark, tables, seed))


# -- universe, watchlists and correlation -------------------------------------

def ticker_universe(spark: SparkSession, tables: str) -> DataFrame:
    return universe.ticker_universe(read_table(spark, tables, "symbols"))


def ticker_universe_distinct(spark: SparkSession, tables: str) -> DataFrame:
    return universe.ticker_universe_distinct(read_table(spark, tables, "symbols"))


def request_manifest(spark: SparkSession, tables: str, templates=None) -> DataFrame:
    return universe.request_manifest(read_table(spark, tables, "symbols"), templates)


def symbol_resolution(spark: SparkSession, tables: str) -> DataFrame:
    return correlation.symbol_resolution(
        read_table(spark, tables, "watchlists"), read_table(spark, tables, "symbols"), _feed(spark, tables)
    )


def _features(spark: SparkSession, tables: str) -> DataFrame:
    return features.growth_features(clean_bars(spark, tables))


def watchlist_filter(spark: SparkSession, tables: str) -> DataFrame:
    return correlation.watchlist_filter(symbol_resolution(spark, tables), _features(spark, tables))


def feature_matrix(spark: SparkSession, tables: str) -> DataFrame:
    return correlation.feature_matrix(_features(spark, tables))


def ticker_correlation(spark: SparkSession, tables: str) -> DataFrame:
    """Per-watchlist correlation matrices.

    The member feature rows are written once to the store and read back, so
    the growth-feature plan under them runs once, not once per side of the
    pair join.
    """
    members = stored(watchlist_filter(spark, tables), scoped("watchlist_members", tables))
    return correlation.ticker_correlation(members)


def period_growth_correlation(spark: SparkSession, tables: str) -> DataFrame:
    """Per-watchlist correlation matrices over the period growth rates instead of the summary features."""
    periods = range(1, features.GrowthSpec(52).periods + 1)
    growth = period_growth(spark, tables).groupBy("ticker").pivot("period", list(periods)).agg(F.first("growth_pct"))
    growth = growth.select("ticker", *[F.col(str(p)).alias(f"growth_{p}") for p in periods])
    members = symbol_resolution(spark, tables).select("watchlist", F.col("resolved").alias("ticker")).distinct().join(growth, "ticker")
    return correlation.ticker_correlation(stored(members, scoped("watchlist_growth", tables)), [f"growth_{p}" for p in periods])


# -- across tables -------------------------------------------------------------

def industry_growth_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Growth features compared across industries (tickers on both sides only)."""
    from marketframe.operators import pages as page_ops

    industries = page_ops.industry_classify(read_table(spark, tables, "company_pages"))
    return features.industry_growth_summary(_features(spark, tables), industries)


def growth_features_refresh(spark: SparkSession, tables: str, weeks: int = 52) -> DataFrame:
    """Recompute features only for tickers whose clean bars changed; add them to the stored feature table.

    See :func:`marketframe.operators.features.refreshed_features`.
    """
    table = scoped(f"growth_feature_table_{weeks}w", tables)
    known = features.newest_features(loads(spark, table, features.refresh_schema()))
    stored(features.refreshed_features(known, clean_bars(spark, tables), features.GrowthSpec(weeks)), table)
    current = features.newest_features(loads(spark, table, features.refresh_schema()))
    return current.where(F.col("status") == "accepted").select(*features.FEATURE_COLUMNS)


def peer_correlation_topk(spark: SparkSession, tables: str, k: int = 5) -> DataFrame:
    """Each ticker's ``k`` most correlated peers over the whole universe.

    The feature table is written once and read back, so the feature plan
    does not rerun under each branch of the candidate search.
    """
    feats = stored(_features(spark, tables), scoped("peer_features", tables))
    return correlation.peer_correlation_topk(feats, k)
