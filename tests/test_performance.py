"""Adjusted prices, watchlist index, backtest and trailing results on small made-up tables."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from marketframe.operators import backtest, performance
from marketframe.operators.statements import trailing_fundamentals

BARS = "ticker string, bar_date date, close double, adjusted_close double, dividend_amount double, split_coefficient double"
MONDAY = dt.date(2026, 1, 5)


def bars(spark, rows):
    """Rows of (ticker, day number, close, dividend, split)."""
    return spark.createDataFrame([(t, MONDAY + dt.timedelta(d), c, 7.0, v, s) for t, d, c, v, s in rows], BARS)


def test_factors_follow_splits_and_dividends_only(spark):
    rows = [("PLAIN", d, 10.1 + d / 3, 0.0, 1.0) for d in range(50)]
    rows += [("PLAIN", 50, None, None, None)]
    # A split in two on day 2, a dividend of a tenth on day 3; zero, negative and too large events count as none.
    rows += [("EVENT", 0, 40.0, 5.0, 0.0), ("EVENT", 1, 40.0, -1.0, -3.0), ("EVENT", 2, 20.0, 0.0, 2.0), ("EVENT", 3, 18.0, 2.0, 1.0), ("EVENT", 4, 18.0, 18.0, 1.0)]
    got = {(r.ticker, (r.bar_date - MONDAY).days): r for r in performance.adjusted_history(bars(spark, rows)).collect()}
    assert all(got["PLAIN", d].rebuilt_close == 10.1 + d / 3 for d in range(50))
    assert got["PLAIN", 50].rebuilt_close is None and got["PLAIN", 50].factor == 1.0
    expected = [40 * 0.9 / 2, 40 * 0.9 / 2, 20 * 0.9, 18.0, 18.0]
    assert [got["EVENT", d].rebuilt_close for d in range(5)] == pytest.approx(expected)


def test_index_counts_members_once_and_sees_no_split(spark):
    rows = [("A", 0, 100.0, 0.0, 1.0), ("A", 1, 55.0, 0.0, 2.0), ("A", 4, 55.0, 0.0, 1.0), ("B", 0, 10.0, 0.0, 1.0), ("B", 3, 12.0, 0.0, 1.0), ("B", 4, 0.0, 0.0, 1.0)]
    lists = spark.createDataFrame([("both", " a\n"), ("both", "A"), ("both", "b"), ("both", "?"), ("none", "Z"), ("none", None)], "watchlist string, symbol_text string")
    got = performance.watchlist_performance(lists, performance.adjusted_history(bars(spark, rows))).orderBy("bar_date").collect()
    assert [((r.bar_date - MONDAY).days, r.n_members) for r in got] == [(1, 1), (3, 1), (4, 1)]
    assert [r.return_pct for r in got] == pytest.approx([10.0, 20.0, 0.0], abs=1e-9)
    assert [r.index_value for r in got] == pytest.approx([110.0, 132.0, 132.0])


def test_later_bars_never_change_earlier_months(spark):
    days = [(t, d, 50 + 0.01 * k * d + math.sin(d * k), 0.0, 1.0) for k, t in enumerate("ABCDE", 1) for d in range(0, 420)]
    whole, early = bars(spark, days), bars(spark, [r for r in days if r[1] < 300])
    last = MONDAY + dt.timedelta(299)
    columns = ["ticker", "m", "coefficient", "r2", "moves"]
    full = {tuple(r) for r in backtest.monthly_growers(whole).select(columns).collect()}
    known = {tuple(r) for r in backtest.monthly_growers(early).select(columns).collect() if r.m < last.year * 12 + last.month - 1}
    assert known and known <= full
    report = backtest.steady_growers_backtest(backtest.monthly_growers(whole), MONDAY + dt.timedelta(419), k=2).collect()
    assert max(r.month for r in report) == dt.date(2026, 11, 1)
    assert all(r.n_tickers == 5 and r.n_picked <= 2 for r in report)


def test_trailing_year_needs_four_near_dates(spark):
    quarters = [dt.date(2024, 3, 31), dt.date(2024, 6, 30), dt.date(2024, 9, 30), dt.date(2024, 12, 31), dt.date(2025, 3, 31)]
    rows = []
    for ticker, dates in {
        "FULL": quarters,
        "GAP": quarters[:2] + quarters[3:],
        "EDGE": [dt.date(2024, 1, 1), *quarters[1:3], dt.date(2024, 1, 1) + dt.timedelta(300)],
        "OVER": [dt.date(2024, 1, 1), *quarters[1:3], dt.date(2024, 1, 1) + dt.timedelta(301)],
    }.items():
        for i, day in enumerate(dates):
            rows += [(ticker, "income", day, "Revenue", 100.0 + i), (ticker, "income", day, "NetIncome", None if ticker == "FULL" and i == 0 else 10.0)]
            rows += [(ticker, "cash-flow", day, "FreeCashFlow", 1.0), (ticker, "balance-sheet", day, "Totaldebt", 6.0), (ticker, "balance-sheet", day, "Totalshareholdersequity", 0.0 if i == 4 else 3.0)]
    # A date with a balance sheet alone is no income date.
    rows += [("FULL", "balance-sheet", dt.date(2024, 5, 1), "Totaldebt", 9.0)]
    latest = spark.createDataFrame(rows, "ticker string, kind string, period_date date, item string, value double")
    got = {(r.ticker, r.period_date): r for r in trailing_fundamentals(latest).collect()}
    assert set(got) == {("FULL", quarters[3]), ("FULL", quarters[4]), ("EDGE", dt.date(2024, 1, 1) + dt.timedelta(300))}
    first, second = got["FULL", quarters[3]], got["FULL", quarters[4]]
    assert (first.revenue_ttm, first.net_income_ttm, first.net_margin, first.debt_equity) == (406.0, None, None, 2.0)
    assert (second.revenue_ttm, second.net_income_ttm, second.free_cash_flow_ttm, second.debt_equity) == (410.0, 40.0, 4.0, None)
    assert second.net_margin == pytest.approx(4000 / 410)
