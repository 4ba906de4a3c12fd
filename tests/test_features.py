"""Growth features on small built series with known answers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketframe.operators import features

# Closes, newest first; the last two lie outside an 18-bar lookback.
GOLDEN_CLOSES = [130, 120, 110, 100, 98, 96, 90, 80, 78, 75, 70, 60, 50, 48, 45, 40, 35, 30, 1000, 1]


def bars_frame(spark, series: dict[str, list]):
    """Clean bars from closes given newest first, one trading day apart."""
    rows = []
    end = dt.date(2026, 12, 31)
    for ticker, closes in series.items():
        for i, c in enumerate(closes):
            rows.append((ticker, end - dt.timedelta(days=i), None if c is None else float(c)))
    return spark.createDataFrame(rows, "ticker string, bar_date date, close double")


def test_spec_constants():
    assert (features.GrowthSpec(52).step, features.GrowthSpec(52).periods, features.GrowthSpec(52).lookback) == (26, 9, 234)
    assert (features.GrowthSpec(13).step, features.GrowthSpec(13).periods, features.GrowthSpec(13).lookback) == (6, 10, 60)
    assert features.GrowthSpec(4).lookback == 18
    with pytest.raises(ValueError):
        features.GrowthSpec(3)


def test_golden_growth_features(spark):
    clean = bars_frame(spark, {"G": GOLDEN_CLOSES})
    growth = [r["growth_pct"] for r in features.period_growth(clean, 4).orderBy("period").collect()]
    assert growth == pytest.approx([0, 20, 25, 50, 60, 100, 150, 200, 300])
    row = features.growth_features(clean, 4).collect()[0]
    assert row["coefficient"] == pytest.approx(37.797619, abs=1e-6)
    assert row["r2"] == pytest.approx(0.892290, abs=1e-6)
    assert row["mse"] == pytest.approx(905.394345, abs=1e-6)
    assert (row["current_price"], row["min_price"], row["max_price"]) == (130, 30, 130)
    assert row["average_price"] == pytest.approx(75.277778, abs=1e-6)
    assert row["variance"] == pytest.approx(860.089506, abs=1e-6)
    assert (row["total_growth"], row["total_periods"]) == (pytest.approx(300), 9)
    counts = [row[f"periods_gt_{t}"] for t in features.THRESHOLDS]
    assert counts == [8, 8, 6, 6, 6, 5]


def test_short_history_repeats_oldest_close(spark):
    clean = bars_frame(spark, {"S": GOLDEN_CLOSES[:4]})
    growth = [r["growth_pct"] for r in features.period_growth(clean, 4).orderBy("period").collect()]
    assert growth == pytest.approx([0] + [20] * 8)
    row = features.growth_features(clean, 4).collect()[0]
    assert (row["coefficient"], row["r2"], row["mse"]) == (pytest.approx(0), 1.0, 0.0)


def test_rejections(spark):
    zero_at_4 = GOLDEN_CLOSES[:3] + [0] + GOLDEN_CLOSES[4:]
    clean = bars_frame(spark, {"ONE": [10], "ZERO": zero_at_4, "NULLANCHOR": [5, None, 4, 3], "OK": GOLDEN_CLOSES})
    rejected = {r["ticker"]: r["reason"] for r in features.growth_rejects(clean, 4).collect()}
    assert rejected == {"ONE": "too_few_bars", "ZERO": "zero_boundary_close", "NULLANCHOR": "null_anchor_close"}
    assert [r["ticker"] for r in features.growth_features(clean, 4).collect()] == ["OK"]


def test_growth_ignores_price_scale_and_partitioning(spark):
    clean = bars_frame(spark, {"A": GOLDEN_CLOSES, "B": [c * 7.5 for c in GOLDEN_CLOSES]})
    rows = {r["ticker"]: r for r in features.growth_features(clean.repartition(5), 4).collect()}
    for col in ("coefficient", "r2", "mse", "total_growth"):
        assert rows["A"][col] == pytest.approx(rows["B"][col], rel=1e-9, abs=1e-9)


def test_threshold_counts_never_rise(spark, sf001):
    from marketframe.plans import analytics

    for r in analytics.growth_threshold_counts(spark, sf001).collect():
        counts = [r[f"periods_gt_{t}"] for t in features.THRESHOLDS]
        assert counts == sorted(counts, reverse=True)
        assert counts[0] <= r["total_periods"] == 9


def test_price_summary_keeps_every_ticker(spark):
    clean = bars_frame(spark, {"ONE": [10], "NULLS": [None, None]})
    rows = {r["ticker"]: r for r in features.price_summary(clean, 234).collect()}
    assert rows["ONE"]["current_price"] == 10 and rows["ONE"]["total_growth"] is None
    assert rows["NULLS"]["average_price"] is None and rows["NULLS"]["total_growth"] is None


def test_steady_growers_rank(spark, sf001):
    from marketframe.plans import analytics

    rows = analytics.steady_growers(spark, sf001).collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    assert all(r["coefficient"] > 0 for r in rows)
    keys = [(-r["r2"], -r["coefficient"], r["ticker"]) for r in rows]
    assert keys == sorted(keys)
