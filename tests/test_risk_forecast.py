"""Risk, forecasts, missing bars and comparisons between companies on small made-up tables."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from marketframe.operators import backfill, backtest, companies, forecast, risk

DAY = dt.date(2026, 1, 5)


def day(n):
    return DAY + dt.timedelta(n)


def test_falls_recoveries_and_days_without_a_price(spark):
    prices = {
        "DIP": [10, 8, 9, 10, 5, 12], "UP": [1, 2, 3, None, 5, 6], "LOST": [4, 4, 2, 2, 3, 3.9], "ONE": [None, 7, None, None, None, None],
        # Equal but for the last digits: no fall, no return.
        "FLAT": [3, 3 * (1 - 1e-15), 3, 3, 3 * (1 + 1e-15), 3], "NONE": [0, None, -1, None, 0, 0],
    }
    rows = [(t, day(d), None if p is None else float(p)) for t, series in prices.items() for d, p in enumerate(series)]
    got = {r.ticker: r for r in risk.risk_profile(spark.createDataFrame(rows, "ticker string, bar_date date, rebuilt_close double")).collect()}
    assert set(got) == set(prices) - {"NONE"}
    falls = {t: (r.max_fall_pct, r.peak_date, r.trough_date, r.recovered_on) for t, r in got.items()}
    assert falls["DIP"] == (pytest.approx(-50), day(3), day(4), day(5))
    assert falls["LOST"] == (pytest.approx(-50), day(1), day(2), None)
    assert falls["UP"] == falls["ONE"] == falls["FLAT"] == (0, None, None, None)
    assert {t: r.n_returns for t, r in got.items()} == {"DIP": 5, "UP": 3, "LOST": 5, "ONE": 0, "FLAT": 5}
    assert got["FLAT"].volatility == 0 and got["FLAT"].beta == 0 and got["ONE"].volatility is None and got["ONE"].beta is None
    assert got["UP"].volatility == pytest.approx(np.std([100, 50, 20]))


def test_risk_of_rows_without_ticker_or_date(spark):
    schema = "ticker string, bar_date date, rebuilt_close double"
    rows = [(None, day(0), 10.0), (None, day(1), 5.0), ("A", day(0), 10.0), ("A", day(1), 10.0), ("A", day(2), 11.0), ("B", None, 10.0), ("B", day(0), 5.0), ("B", day(1), 10.0)]
    got = {r.ticker: tuple(r)[1:] for r in risk.risk_profile(spark.createDataFrame(rows, schema)).collect()}
    # Prices without a ticker count for the market but have no returns of their own; one without a date comes first.
    assert got[None] == (0, None, None, pytest.approx(-50), day(0), day(1), None)
    assert got["B"] == (1, 0, None, pytest.approx(-50), None, day(0), day(1))
    market = np.array([(-50 + 0 + 100) / 3, 10])
    assert got["A"][:3] == (2, pytest.approx(5), pytest.approx(np.cov([0, 10], market, bias=True)[0, 1] / market.var()))
    assert risk.risk_profile(spark.createDataFrame([], schema)).count() == 0


def test_risk_puts_each_history_in_order_once(spark, tmp_path):
    history = spark.createDataFrame([(t, day(d), 10.0 + d) for t in "AB" for d in range(5)], "ticker string, bar_date date, rebuilt_close double")

    def keep(marked):
        marked.write.parquet(f"{tmp_path}/marked")
        return spark.read.parquet(f"{tmp_path}/marked")

    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = risk.risk_profile(history, keep=keep)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    # However large the histories, they stay where they are for the joins with the calendar, and only sums are shuffled.
    joins = [line for line in plan.splitlines() if "Join [" in line]
    assert [("BroadcastHashJoin" in line) for line in joins if "bar_date" in line] == [True] * 3
    assert not [line for line in plan.splitlines() if "Window [" in line and "[ticker" in line]


def test_forecasts_equal_a_fit_on_what_was_known(spark):
    rng = np.random.default_rng(5)
    rows = []
    for m in range(24300, 24312):
        for t in range(30):
            r2, mse, slope, growth = rng.uniform(0, 1), rng.exponential(500), rng.normal(0, 3), rng.normal(5, 30)
            later = None if t % 7 == 0 else 3 * r2 - 0.01 * mse + slope + 0.1 * growth + rng.normal()
            rows.append((f"T{t}", m, 200 if t == 29 else 300, slope, r2, mse, growth, later))
    schema = "ticker string, m int, kept int, coefficient double, r2 double, mse double, total_growth double, forward double"
    newest = dt.date(24311 // 12, 24311 % 12 + 1, 9)
    got = {(r.month.year * 12 + r.month.month - 1, r.ticker): r for r in forecast.growth_forecast(spark.createDataFrame(rows, schema), newest).collect()}
    expected = {}
    part = [r for r in rows if r[2] >= 234]
    for m in range(24300, 24312):
        known = [r for r in part if r[1] + 3 <= m and r[7] is not None]
        if len(known) >= 100:
            x = np.array([[1, r[4], r[5], r[3], r[6]] for r in known])
            weights = np.linalg.lstsq(x, np.array([r[7] for r in known]), rcond=None)[0]
            for r in part:
                if r[1] == m:
                    expected[m, r[0]] = (len(known), weights @ [1, r[4], r[5], r[3], r[6]], r[7] if m + 3 <= 24311 else None)
    assert expected and set(got) == set(expected)
    for key, (n, value, actual) in expected.items():
        assert got[key].n_examples == n and got[key].forecast_pct == pytest.approx(value, rel=1e-8, abs=1e-8) and got[key].actual_pct == actual
    # A feature that never varies leaves the model open.
    same = [(*r[:4], 1.0, *r[5:]) for r in rows]
    assert forecast.growth_forecast(spark.createDataFrame(same, schema), newest).count() == 0
    assert forecast.growth_forecast(spark.createDataFrame([], schema), newest).count() == 0


def test_later_bars_never_change_a_forecast(spark):
    rows = [(f"T{k}", day(d), 50 + 0.01 * k * d + (1 + k % 5) * math.sin(d * (k + 1) / 40)) for k in range(60) for d in range(0, 480)]

    def forecasts(rows):
        bars = spark.createDataFrame(rows, "ticker string, bar_date date, close double")
        return {(r.month, r.ticker): r.forecast_pct for r in forecast.growth_forecast(backtest.monthly_trends(bars), max(r[1] for r in rows)).collect()}

    whole, early = forecasts(rows), forecasts([r for r in rows if r[1] < dt.date(2027, 3, 1)])
    assert early and len(whole) > len(early)
    assert {k: whole[k] for k in early} == pytest.approx(early, rel=1e-6)


def test_holes_follow_listings_and_the_calendar(spark):
    calendar = spark.createDataFrame([("X", day(d), d % 7 < 5 and d != 9) for d in range(300)] * 2 + [("Y", day(2), True)], "exchange string, day date, is_open boolean")
    listings = [("A", "X", day(0), None), ("A", "X", day(0), None), ("LATE", "X", None, day(11)), ("NEW", "X", None, None), ("TWO", "X", day(0), day(1)), ("TWO", "Y", day(0), None), ("GONE", "X", day(20), day(3)), ("x", "Z", None, None)]
    symbols = spark.createDataFrame(listings, "symbol string, exchange string, listed_on date, delisted_on date")
    held = [("A", d) for d in range(200) if d not in (7, 8, 10, 11, 198)] * 2 + [("LATE", 8), ("LATE", 11), ("TWO", 1), ("OTHER", 3)]
    feed = spark.createDataFrame([(t, day(d)) for t, d in held], "ticker string, bar_date date")
    got = {(r.symbol, (r.from_day - DAY).days, (r.to_day - DAY).days, r.n_days, r.output_size) for r in backfill.price_backfill_plan(symbols, calendar, feed, day(199)).collect()}
    opened = [d for d in range(200) if d % 7 < 5 and d != 9]
    assert got == {
        ("A", 7, 11, 4, "full"), ("A", 198, 198, 1, "compact"), ("LATE", 10, 10, 1, "compact"),
        ("NEW", 0, opened[-1], len(opened), "full"), ("TWO", 0, 0, 1, "compact"), ("TWO", 2, 2, 1, "compact"),
    }


def test_days_are_gathered_by_symbol_before_they_are_shuffled(spark):
    calendar = spark.createDataFrame([("X", day(d), True) for d in range(4)], "exchange string, day date, is_open boolean")
    symbols = spark.createDataFrame([(s, "X", None, None) for s in ("A", "B", None)], "symbol string, exchange string, listed_on date, delisted_on date")
    # Rows without a ticker or a date are no bars.
    feed = spark.createDataFrame([("A", day(1)), ("A", day(1)), ("A", day(3)), ("A", None), ("B", None), (None, day(0)), (None, None)], "ticker string, bar_date date").repartition(3)
    plan = backfill.price_backfill_plan(symbols, calendar, feed, day(3))
    assert {(r.symbol, (r.from_day - DAY).days, r.n_days) for r in plan.collect()} == {("A", 2, 1), ("B", 0, 4), (None, 0, 4)}
    steps = plan._jdf.queryExecution().executedPlan().toString()
    assert "partial_collect_set(bar_date" in steps
    assert not [line for line in steps.splitlines() if "Exchange hashpartitioning" in line and "bar_date" in line]


def test_premiums_compare_with_the_medians_of_the_industry(spark):
    texts = [("A", "10", "1", "", "2"), ("B", "20", "3", "(4)", "2.0"), ("C", "40", "-", "0", None), ("D", "5", "5", "5", "5"), ("E", ".", "", "", ""), ("F", "5", "5", "5", "5.0")]
    industries = spark.createDataFrame([(t, "Energy", 1) for t in "ABCE"] + [("D", None, 1)], "ticker string, industry string, page_id int")

    def valued(scale=1):
        rows = [(t, str(float(p) * scale) if p.isdigit() else p, *rest) for t, p, *rest in texts]
        return {r.ticker: r for r in companies.industry_valuation(spark.createDataFrame(rows, f"ticker string, {', '.join(c + ' string' for c in companies.RATIOS.values())}"), industries).collect()}

    got = valued()
    assert {t: (r.industry, r.value_rank) for t, r in got.items()} == {"A": ("Energy", 1), "B": ("Energy", 2), "C": ("Energy", 3), "E": ("Energy", None), "D": (None, 1), "F": (None, 1)}
    assert [got[t].premium_pct for t in "ABCDE"] == [pytest.approx((-50 - 50 + 0) / 3), pytest.approx(50 / 3), pytest.approx(100), 0, None]
    assert got["B"].price_cash_flow is None and got["C"].price_sales is None
    assert {t: r.premium_pct for t, r in valued(7).items() if t != "E"} == pytest.approx({t: r.premium_pct for t, r in got.items() if t != "E"})


def test_competitors_are_found_by_any_of_their_names(spark):
    named = spark.createDataFrame([("A", ["Bée  Corp", " bée corp", "Twins", "Alpha", "Unknown", "unknown ", " "]), ("B", []), ("C", ["Nobody"]), ("D", ["Alpha"])], "ticker string, competitors array<string>")
    names = [("BÉE CORP ", "B"), ("Bée Corp", "B"), ("Bee Corp", "X"), ("twins", "C"), ("Twins", "D"), ("alpha", "A"), ("Twins", "D")]
    facts = spark.createDataFrame([("A", 5.0, None), ("B", 9.0, 1.0), ("C", None, 3.0), ("D", 5.0, 3.0)], "ticker string, total_growth double, net_margin double")
    got = {r[0]: tuple(r[1:]) for r in companies.competitor_comparison(named, spark.createDataFrame(names, "name string, symbol string"), facts).collect()}
    assert got == {
        "A": (3, 1, 5.0, 7.0, 2, None, pytest.approx(7 / 3), None), "B": (0, 0, 9.0, None, 1, 1.0, None, 1),
        "C": (0, 1, None, None, None, 3.0, None, 1), "D": (1, 0, 5.0, 5.0, 1, 3.0, None, 1),
    }
