"""Stored tables and the restart-safe streaming ingest."""

from __future__ import annotations

import os
import re
import tempfile

import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F

from marketframe.operators import features, merge
from marketframe.plans import analytics, ingest
from marketframe.sources.store import loads, scoped, stored
from marketframe.streaming import jobs as stream_jobs
from marketframe.streaming.keyed_ingest import run_keyed_ingest
from tests.conftest import data_dir
from tests.oracle import assert_same, duck


def test_loads_add_up_and_read_back(spark):
    table = scoped("numbers", tempfile.mkdtemp())
    batch = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    assert loads(spark, table, batch.schema).count() == 0
    first = stored(batch, table, ["v"])
    second = stored(batch.where("k > 5"), table, ["v"])
    assert sorted(map(tuple, first.collect())) == [(1, "a"), (2, "b")] and second.count() == 0
    stored(batch, table, ["v"])
    every = loads(spark, table, batch.schema)
    assert every.count() == 4 and every.select("load").distinct().count() == 2


def test_a_failed_write_leaves_no_rows(spark):
    table = scoped("failing", tempfile.mkdtemp())
    rows = spark.range(100).select(F.when(F.col("id") == 99, F.raise_error(F.lit("made to fail"))).otherwise(F.col("id")).cast("long").alias("k"))
    with pytest.raises(Exception, match="made to fail"):
        stored(rows, table)
    assert loads(spark, table, rows.schema).count() == 0


def test_appending_again_writes_nothing(spark):
    base = data_dir("odd")
    table = scoped("appended", tempfile.mkdtemp())
    feed = analytics.clean_bars(spark, base).select(*merge.STORED_BAR_COLUMNS).where("pmod(hash(bar_date), 3) > 0")
    batch = ingest.payload_batch(spark, base).select(*merge.STORED_BAR_COLUMNS)
    once = ingest.append_batch(feed, batch, table)
    n = once.count()
    newer = batch.withColumn("close", F.lit(-1.0))
    again = ingest.append_batch(feed, newer, table)
    assert n > 0 and again.count() == n and again.where("close = -1").count() == 0


def test_refresh_writes_changed_tickers_only(spark):
    tables = tempfile.mkdtemp()
    feed = spark.read.parquet(f"{data_dir('odd')}/bar_feed.parquet")
    tickers = [r[0] for r in feed.groupBy("ticker").count().orderBy(F.desc("count")).limit(3).collect()]
    path = f"{tables}/bar_feed.parquet"
    table = scoped("growth_feature_table_52w", tables)

    def run(rows):
        rows.write.mode("overwrite").parquet(path)
        got = analytics.growth_features_refresh(spark, tables)
        assert_same(got, duck(tables, features.GROWTH_FEATURES_SQL))
        return loads(spark, table, features.refresh_schema()).groupBy("ticker").count().collect()

    every = run(feed)
    assert {r["count"] for r in run(feed)} == {1}
    changed = feed.where(F.col("ticker") != tickers[0]).withColumn("close", F.when(F.col("ticker") == tickers[1], F.col("close") + 1).otherwise(F.col("close")))
    counts = {r["ticker"]: r["count"] for r in run(changed)}
    assert len(counts) == len(every) and {t for t, n in counts.items() if n > 1} == set(tickers[:2])
    run(feed)


def _split_payloads(base: str, parts: int) -> str:
    """Copy the payload table into a folder of several files, oldest fetch first."""
    folder = tempfile.mkdtemp(prefix="payload-files-")
    table = pq.read_table(os.path.join(base, "price_payloads.parquet")).sort_by("fetched_at")
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))
    return folder


def test_stream_restart_gives_the_same_table(spark):
    base = data_dir("odd")
    expected = duck(base, stream_jobs.BAR_STREAM_INGEST_SQL)
    folder = _split_payloads(base, 4)
    files = sorted(os.listdir(folder))
    staging = tempfile.mkdtemp(prefix="payload-stream-")
    key, order = ("ticker", "bar_date"), ("fetched_at", "payload_id")

    def run():
        return run_keyed_ingest(spark, staging, "bars", stream_jobs._parse_price_batch, key, order,
                                stream_jobs.BAR_STREAM_COLUMNS, max_files_per_trigger=1)

    # First run sees the newest files only; the restart sees older (late) files too.
    for name in files[2:]:
        os.link(os.path.join(folder, name), os.path.join(staging, name))
    run()
    for name in files[:2]:
        os.link(os.path.join(folder, name), os.path.join(staging, name))
    assert_same(run(), expected)
    # A run with nothing new leaves the table as it was.
    assert_same(run(), expected)


def _feed_folder(spark, feed) -> str:
    tables = tempfile.mkdtemp(prefix="feed-folder-")
    feed.write.parquet(f"{tables}/bar_feed.parquet")
    return tables


def test_clean_bars_and_bucket_scan_follow_the_feed(spark, sf001):
    """A replaced feed and an added file with an old modification time both show at once."""
    from marketframe.operators import bars

    feed = spark.read.parquet(f"{sf001}/bar_feed.parquet")
    half = feed.where("pmod(hash(ticker), 2) = 0")
    tables = _feed_folder(spark, feed)
    path = f"{tables}/bar_feed.parquet"

    def assert_current():
        now = spark.read.parquet(path)
        clean, expected = analytics.clean_bars(spark, tables), bars.clean_bars(now)
        assert clean.count() == expected.count() and clean.exceptAll(expected).count() == 0
        assert analytics.table_scan_buckets(spark, tables).count() == now.where("bucket between 1 and 9").count()

    assert_current()
    half.write.mode("overwrite").parquet(path)
    assert_current()
    before = set(os.listdir(path))
    feed.where("pmod(hash(ticker), 2) = 1").write.mode("append").parquet(path)
    for name in set(os.listdir(path)) - before:
        os.utime(os.path.join(path, name), (1_000_000_000, 1_000_000_000))
    assert_current()
    assert analytics.clean_bars(spark, tables).select("ticker").distinct().count() == feed.select("ticker").distinct().count()
    # A removed file is gone at once, and a few buckets are read from their folders alone.
    os.remove(os.path.join(path, max(name for name in os.listdir(path) if name.endswith(".parquet"))))
    assert_current()
    plan = analytics.table_scan_buckets(spark, tables, [2, 5])._jdf.queryExecution().toString()
    assert re.search(r"PartitionFilters: \[bucket#\d+ IN \(2,5\)\]", plan)


def test_stream_reads_a_late_file_with_an_old_modification_time(spark):
    base = data_dir("odd")
    folder, staging = _split_payloads(base, 2), tempfile.mkdtemp(prefix="payload-stream-")
    for age, name in enumerate(sorted(os.listdir(folder))):
        copied = os.path.join(staging, name)
        with open(os.path.join(folder, name), "rb") as source, open(copied, "wb") as target:
            target.write(source.read())
        if age:
            os.utime(copied, (1_000_000_000, 1_000_000_000))
        rows = run_keyed_ingest(spark, staging, "bars", stream_jobs._parse_price_batch, ("ticker", "bar_date"),
                                ("fetched_at", "payload_id"), stream_jobs.BAR_STREAM_COLUMNS)
    assert_same(rows, duck(base, stream_jobs.BAR_STREAM_INGEST_SQL))
