"""The single reject list over all fetched inputs, on a made-up table folder."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

from pyspark.sql import functions as F

from marketframe.operators import pages as page_ops
from marketframe.plans import rejects
from marketframe.sources import payloads as P
from tests.test_pages import ANSWERS, CELLS, FUND, QUESTIONS, QUOTE, listing_html, profile_html

T0 = dt.datetime(2026, 2, 2, 9, 0)


def _write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_every_source_and_reason_listed_once(spark):
    folder = tempfile.mkdtemp(prefix="reject-tables-")
    good_bars = json.dumps({"symbol": "P", "series": {"2026-01-30": {"close": "10.5"}}})
    _write(spark, folder, "price_payloads", [
        (1, "P", "compact", T0, 1, 429, "Note: rate limit"),
        (2, "P", "compact", T0, 1, 200, None),
        (3, "P", "compact", T0, 1, 200, '{"series": {"2026-01-30": {"close": "1'),   # truncated
        (4, "P", "compact", T0, 1, 200, '{"Error Message": "unknown symbol"}'),
        (5, "P", "compact", T0, 1, 200, good_bars),
    ], "payload_id long, ticker string, output_size string, fetched_at timestamp_ntz, batch_id long, http_status int, body string")
    _write(spark, folder, "sector_payloads", [
        (10, T0, 200, '{"meta": {"info": "x"}}'),
        (11, T0, 200, json.dumps({"meta": {}, "day_1": {"Energy": "1.5%"}})),
    ], "snapshot_id long, fetched_at timestamp_ntz, http_status int, body string")
    statement = json.dumps({"financials": [
        {"date": "2025-12-31", "Net Income": "1"},
        {"date": "2025-09-30", "Net Income": "2", "NetIncome": "2"},   # names collide once cleaned
    ]})
    _write(spark, folder, "statement_payloads", [
        (20, "S", "income", T0, 1, 200, "{}"),
        (21, "S", "income", T0, 1, 200, statement),
        (22, "S", "cash-flow", T0, 1, 503, None),
    ], "payload_id long, ticker string, kind string, fetched_at timestamp_ntz, batch_id long, http_status int, body string")
    good_profile = profile_html(QUOTE, FUND, CELLS, QUESTIONS, ANSWERS)
    short_profile = profile_html(QUOTE, FUND[:-1], CELLS, QUESTIONS, ANSWERS)
    _write(spark, folder, "company_pages", [
        (30, "C", "profile", T0, 1, 403, "<p>Access denied</p>"),
        (31, "C", "summary", T0, 1, 200, "<p>No sector named here</p>"),
        (32, "C", "profile", T0, 1, 200, short_profile),
        (33, "C", "profile", T0, 1, 200, good_profile),
    ], "page_id long, ticker string, page_kind string, fetched_at timestamp_ntz, batch_id long, http_status int, html string")
    _write(spark, folder, "listing_pages", [
        (40, "uA0", "A", 0, T0, "<p>Too many requests</p>"),
        (41, "uB0", "B", 0, T0, listing_html(1, [("BBB", "Bravo")])),
    ], "page_id long, url string, letter string, page_no int, fetched_at timestamp_ntz, html string")

    got = sorted(tuple(r) for r in rejects.rejected_inputs(spark, folder).collect())
    assert got == sorted([
        ("price_payloads", 1, None, "P", "http_status"),
        ("price_payloads", 2, None, "P", "empty_body"),
        ("price_payloads", 3, None, "P", "bad_json"),
        ("price_payloads", 4, None, "P", "no_data"),
        ("sector_payloads", 10, None, None, "no_data"),
        ("statement_payloads", 20, None, "S", "no_data"),
        ("statement_payloads", 21, 1, "S", "key_collision"),
        ("statement_payloads", 22, None, "S", "http_status"),
        ("company_pages", 30, None, "C", "http_status"),
        ("company_pages", 32, None, "C", "layout"),
        ("listing_pages", 40, None, None, "layout"),
    ])


def test_white_space_alone_counts_as_empty(spark):
    blank = ["\n", "\t ", "\u00a0\r\n", "", None]
    rows = [(i, "A", "summary" if i % 2 else "profile", 200, b, b) for i, b in enumerate(blank)]
    made = spark.createDataFrame(rows, "payload_id long, ticker string, page_kind string, http_status int, body string, html string")
    made = made.withColumn("batch_id", F.lit(1)).withColumn("fetched_at", F.lit(None).cast("timestamp_ntz")).withColumn("page_id", F.col("payload_id"))
    assert [r.reason for r in P.price_payload_outcomes(made).collect()] == ["empty_body"] * len(blank)
    assert [r.reason for r in page_ops.company_page_rejects(made).collect()] == ["empty_body"] * len(blank)
