"""Work over whole histories is dealt over partitions that follow the data."""

import datetime

from marketframe.functions.spread import spread
from marketframe.operators import backfill, performance
from marketframe.plans import analytics

DAY = datetime.date(2026, 3, 2)


def test_partitions_follow_the_size(spark):
    assert spread(spark.range(10), 5_000_001, 500_000, "id").rdd.getNumPartitions() == 11


def test_histories_follow_the_feed(spark, monkeypatch):
    feed = spark.createDataFrame([(f"T{i}", DAY) for i in range(40)], "ticker string, bar_date date")
    monkeypatch.setattr(analytics, "_feed", lambda *_: feed)
    monkeypatch.setattr(analytics, "clean_bars", lambda *_: feed)
    monkeypatch.setattr(analytics, "BARS_PER_TASK", 2)
    assert analytics._histories(spark, "").rdd.getNumPartitions() == 20


def test_expected_days_of_many_symbols_do_not_meet_in_one_task(spark, monkeypatch):
    monkeypatch.setattr(backfill, "SYMBOLS_PER_TASK", 2)
    symbols = spark.createDataFrame([(f"T{i}", "X", None, None) for i in range(40)], "symbol string, exchange string, listed_on date, delisted_on date")
    calendar = spark.createDataFrame([("X", DAY + datetime.timedelta(i), True) for i in range(3)], "exchange string, day date, is_open boolean")
    feed = spark.createDataFrame([("T0", DAY), ("T0", DAY + datetime.timedelta(2))], "ticker string, bar_date date")
    plan = backfill.price_backfill_plan(symbols, calendar, feed, DAY + datetime.timedelta(2))
    assert plan.rdd.getNumPartitions() == 20
    assert {r.symbol: r.n_days for r in plan.collect()} == {"T0": 1} | {f"T{i}": 3 for i in range(1, 40)}


def test_days_of_a_symbol_on_every_list_are_dealt_out(spark, monkeypatch):
    monkeypatch.setattr(performance, "ENTRIES_PER_TASK", 1)
    lists = spark.createDataFrame([(f"L{i}", "hot") for i in range(30)], "watchlist string, symbol_text string")
    history = spark.createDataFrame([("HOT", DAY + datetime.timedelta(i), 100.0 + i) for i in range(5)], "ticker string, bar_date date, rebuilt_close double")
    found = performance.watchlist_performance(lists, history)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert any("RepartitionByExpression" in x and "ticker" in x and "block" in x and x.rstrip().endswith("30") for x in plan.splitlines())
    assert found.count() == 30 * 4
