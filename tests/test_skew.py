"""A symbol holding most of the raw rows must not land in one task."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from marketframe.operators import bars
from tests.test_clean_bars import FEED_SCHEMA


def test_hot_symbol_spreads_over_the_cleaning_exchange(spark):
    # Made-up feed: one symbol re-pulled five times over 400 days (2,000 rows),
    # twenty others with 20 bars each (400 rows).
    start, fetched = dt.date(2020, 1, 1), dt.datetime(2026, 1, 1)
    rows = [("HOT", start + dt.timedelta(days=d), 1.0, 1.0, 1.0, 1.0, 1.0, 1, 0.0, 1.0, 1, b, fetched + dt.timedelta(hours=b))
            for d in range(400) for b in range(5)]
    rows += [(f"C{t:02d}", start + dt.timedelta(days=d), 1.0, 1.0, 1.0, 1.0, 1.0, 1, 0.0, 1.0, 1, 0, fetched)
             for t in range(20) for d in range(20)]
    feed = spark.createDataFrame(rows, FEED_SCHEMA).repartition(4)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        clean = bars.clean_bars(feed)
        sizes = [r["n"] for r in clean.groupBy(F.spark_partition_id().alias("p")).agg(F.count(F.lit(1)).alias("n")).collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert sum(sizes) == 800
    # The hot symbol alone is half of the cleaned rows; no reducer may hold it whole.
    assert max(sizes) < 0.35 * sum(sizes), sizes
