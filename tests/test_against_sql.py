"""Each job against SQL stating its expected result, run by DuckDB over the same tables.

Runs on the sf0.01 tables and on the small table copy with nulls, repeated
rows and repeated keys.
"""

from __future__ import annotations

import pytest

from marketframe.operators import backfill, backtest, bars, changepoint, correlation, features, pages, performance, returns, risk, sectors, universe
from marketframe.plans import analytics, ingest
from marketframe.plans import pages as page_jobs
from marketframe.plans import sql as sql_jobs
from marketframe.streaming import jobs as stream_jobs
from tests.conftest import data_dir
from tests.oracle import assert_same, duck

CASES = {
    "clean_bars": (analytics.clean_bars, bars.CLEAN_BARS_SQL),
    "bar_quarantine": (analytics.bar_quarantine, bars.BAR_QUARANTINE_SQL),
    "bar_quality_report": (analytics.bar_quality_report, bars.BAR_QUALITY_REPORT_SQL),
    "adjusted_close_revisions": (analytics.adjusted_close_revisions, bars.ADJUSTED_CLOSE_REVISIONS_SQL),
    "latest_bars": (analytics.latest_bars, bars.LATEST_BARS_SQL),
    "bar_gaps": (analytics.bar_gaps, bars.BAR_GAPS_SQL),
    "price_history": (analytics.price_history, bars.PRICE_HISTORY_SQL),
    "sql_query": (sql_jobs.sql_query, sql_jobs.BARS_PER_SYMBOL_SQL),
    "table_scan_buckets": (analytics.table_scan_buckets, bars.TABLE_SCAN_BUCKETS_SQL),
    "growth_features": (analytics.growth_features, features.GROWTH_FEATURES_SQL),
    "growth_features_13w": (analytics.growth_features_13w, features.GROWTH_FEATURES_13W_SQL),
    "growth_rejects": (analytics.growth_rejects, features.GROWTH_REJECTS_SQL),
    "period_growth": (analytics.period_growth, features.PERIOD_GROWTH_SQL),
    "recent_bars": (analytics.recent_bars, features.RECENT_BARS_SQL),
    "price_summary": (analytics.price_summary, features.PRICE_SUMMARY_SQL),
    "growth_trend": (analytics.growth_trend, features.GROWTH_TREND_SQL),
    "growth_threshold_counts": (analytics.growth_threshold_counts, features.GROWTH_THRESHOLD_COUNTS_SQL),
    "steady_growers": (analytics.steady_growers, features.STEADY_GROWERS_SQL),
    "steady_growers_backtest": (analytics.steady_growers_backtest, backtest.STEADY_GROWERS_BACKTEST_SQL),
    "adjusted_history": (analytics.adjusted_history, performance.ADJUSTED_HISTORY_SQL),
    "watchlist_performance": (analytics.watchlist_performance, performance.WATCHLIST_PERFORMANCE_SQL),
    "risk_profile": (analytics.risk_profile, risk.RISK_PROFILE_SQL),
    "price_backfill_plan": (analytics.price_backfill_plan, backfill.PRICE_BACKFILL_PLAN_SQL),
    "step_growth": (analytics.step_growth, returns.STEP_GROWTH_SQL),
    "trailing_returns": (analytics.trailing_returns, returns.TRAILING_RETURNS_SQL),
    "quantile_bins": (analytics.quantile_bins, returns.QUANTILE_BINS_SQL),
    "ordered_bin_series": (analytics.ordered_bin_series, returns.ORDERED_BIN_SERIES_SQL),
    "bin_growth_sum": (analytics.bin_growth_sum, returns.BIN_GROWTH_SUM_SQL),
    "changepoint_scores": (analytics.changepoint_scores, changepoint.CHANGEPOINT_SCORES_SQL),
    "changepoint_posterior": (analytics.changepoint_posterior, changepoint.CHANGEPOINT_POSTERIOR_SQL),
    "changepoint_summary": (analytics.changepoint_summary, changepoint.CHANGEPOINT_SUMMARY_SQL),
    "changepoint_by_date": (analytics.changepoint_by_date, changepoint.CHANGEPOINT_BY_DATE_SQL),
    "changepoint_interval": (analytics.changepoint_interval, changepoint.CHANGEPOINT_INTERVAL_SQL),
    "ticker_universe": (analytics.ticker_universe, universe.TICKER_UNIVERSE_SQL),
    "ticker_universe_distinct": (analytics.ticker_universe_distinct, universe.TICKER_UNIVERSE_DISTINCT_SQL),
    "request_manifest": (analytics.request_manifest, universe.REQUEST_MANIFEST_SQL),
    "symbol_resolution": (analytics.symbol_resolution, correlation.SYMBOL_RESOLUTION_SQL),
    "watchlist_filter": (analytics.watchlist_filter, correlation.WATCHLIST_FILTER_SQL),
    "feature_matrix": (analytics.feature_matrix, correlation.FEATURE_MATRIX_SQL),
    "ticker_correlation": (analytics.ticker_correlation, correlation.TICKER_CORRELATION_SQL),
    "peer_correlation_topk": (analytics.peer_correlation_topk, correlation.PEER_CORRELATION_TOPK_SQL),
    "bar_ingest": (ingest.bar_ingest, ingest.BAR_INGEST_SQL),
    "append_table": (ingest.append_table, ingest.APPEND_TABLE_SQL),
    "bar_upsert": (ingest.bar_upsert, ingest.BAR_UPSERT_SQL),
    "sector_snapshot": (ingest.sector_snapshot, ingest.SECTOR_SNAPSHOT_SQL),
    "sector_snapshot_latest": (ingest.sector_snapshot_latest, sectors.SECTOR_SNAPSHOT_LATEST_SQL),
    "statement_flatten": (ingest.statement_flatten, ingest.STATEMENT_FLATTEN_SQL),
    "statement_items": (ingest.statement_items, ingest.STATEMENT_ITEMS_SQL),
    "statement_latest": (ingest.statement_latest, ingest.STATEMENT_LATEST_SQL),
    "trailing_fundamentals": (ingest.trailing_fundamentals, ingest.TRAILING_FUNDAMENTALS_SQL),
    "industry_classify": (page_jobs.industry_classify, pages.INDUSTRY_CLASSIFY_SQL),
    "industry_growth_summary": (analytics.industry_growth_summary, features.INDUSTRY_GROWTH_SUMMARY_SQL),
    "growth_features_refresh": (analytics.growth_features_refresh, features.GROWTH_FEATURES_SQL),
    "bar_stream_ingest": (stream_jobs.bar_stream_ingest, stream_jobs.BAR_STREAM_INGEST_SQL),
    "sector_snapshot_stream": (stream_jobs.sector_snapshot_stream, stream_jobs.SECTOR_SNAPSHOT_STREAM_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_its_sql(spark, name, scale):
    job, sql = CASES[name]
    base = data_dir(scale)
    assert_same(job(spark, base), duck(base, sql))
