"""Fetch coverage on made-up fetches, and the research sheet against its parts joined in pandas."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from marketframe.operators import features, pages
from marketframe.operators.universe import fetch_coverage
from marketframe.plans import ingest, research
from marketframe.plans import pages as page_jobs
from marketframe.sources import payloads
from marketframe.streaming import jobs as stream_jobs
from tests.conftest import data_dir


def test_all_four_states_and_ties(spark):
    noon, later = dt.datetime(2026, 1, 1, 12), dt.datetime(2026, 1, 2)
    manifest = spark.createDataFrame([(s, "profile", "u") for s in ("OK", "STALE", "FAILED", "NEVER", "TIE")], "symbol string, source string, url string")
    fetches = spark.createDataFrame(
        [("OK", 1, noon), ("OK", 2, later), ("STALE", 3, noon), ("STALE", 4, later), ("FAILED", 5, noon), ("TIE", 6, noon), ("TIE", 7, noon), ("OTHER", 8, noon)],
        "symbol string, record_id long, fetched_at timestamp_ntz").selectExpr("symbol", "'profile' AS source", "'pages' AS input", "record_id", "fetched_at")
    # The payload numbered 7 of another input is fine here.
    rejects = spark.createDataFrame([("pages", 1, "layout"), ("pages", 4, "http_status"), ("pages", 5, "layout"), ("pages", 6, "layout"), ("prices", 7, "no_data")], "input string, record_id long, reason string")
    got = {r.symbol: tuple(r)[2:] for r in fetch_coverage(manifest, fetches, rejects).collect()}
    assert got == {
        "OK": (2, 1, later, None, "ok"),
        "STALE": (2, 1, noon, "http_status", "stale"),
        "FAILED": (1, 0, None, "layout", "failed"),
        "NEVER": (0, 0, None, None, "never"),
        "TIE": (2, 1, noon, None, "ok"),
    }


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_sheet_equals_its_parts(spark, scale):
    base = data_dir(scale)
    sheet = research.research_sheet(spark, base).toPandas()
    again = research.research_sheet(spark, base).toPandas()
    key = ["symbol"]
    pd.testing.assert_frame_equal(sheet.sort_values(key, ignore_index=True), again.sort_values(key, ignore_index=True))

    def by_ticker(df):
        return df.toPandas().set_index("ticker")

    bars = ingest.bar_upsert(spark, base)
    last = by_ticker(bars.select("ticker", "bar_date", "close")).sort_values("bar_date").groupby("ticker").tail(1)
    growth, industry = by_ticker(features.growth_features(bars)), by_ticker(page_jobs.industry_classify(spark, base))
    pages = by_ticker(page_jobs.company_snapshot_latest(spark, base))
    year = by_ticker(ingest.trailing_fundamentals(spark, base)).sort_values("period_date").groupby("ticker").tail(1)
    sectors = stream_jobs.sector_snapshot_stream(spark, base).toPandas().sort_values("snapshot_date").groupby("sector").tail(1).set_index("sector")
    symbols = page_jobs.universe_refresh(spark, base).toPandas().set_index("symbol").company_name
    assert sorted(sheet.symbol) == sorted(symbols.index)

    def same(a, b):
        if pd.isna(a) or pd.isna(b):
            return pd.isna(a) and pd.isna(b)
        return a == b or (isinstance(b, float) and a == pytest.approx(b, rel=1e-9))

    def part(table, symbol, column):
        return table[column].get(symbol)

    labels = {s: part(industry, s, "industry") for s in symbols.index}
    grown = {s: part(growth, s, "total_growth") for s in symbols.index}
    for row in sheet.itertuples():
        s = row.symbol
        assert row.company_name == symbols[s]
        for table, columns in (
            (last, {"bar_date": "last_date", "close": "last_close"}),
            (growth, {c: c for c in ("coefficient", "r2", "total_growth")}),
            (industry, {"industry": "industry"}),
            (pages, {c: c for c in ("mkt_cap", "pe_ratio", "community_rating")}),
            (year, {c: c for c in ("revenue_ttm", "net_income_ttm")}),
        ):
            for column, name in columns.items():
                assert same(getattr(row, name), part(table, s, column)), (s, name)
        assert same(row.sector_year_1, part(sectors, labels[s], "year_performance_1"))
        peers = [g for t, g in grown.items() if same(labels[t], labels[s]) and not pd.isna(g)]
        assert same(row.industry_rank, None if pd.isna(grown[s]) else 1 + sum(g > grown[s] for g in peers))


def test_sheet_parses_each_fetched_input_once(spark, monkeypatch):
    parsed = []

    def counting(module, name):
        parse = getattr(module, name)

        def counted(*args, **kwargs):
            parsed.append(name)
            return parse(*args, **kwargs)

        monkeypatch.setattr(module, name, counted)

    for module, name in ((payloads, "price_payload_outcomes"), (payloads, "statement_outcomes"), (pages, "parse_profiles")):
        counting(module, name)
    research.research_sheet(spark, data_dir("sf0.001"))
    assert sorted(parsed) == ["parse_profiles", "price_payload_outcomes", "statement_outcomes"]
