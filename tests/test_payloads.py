"""Payload parsing: JSON round trips from known bars, reject reasons, statement items."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from marketframe.operators import merge, statements
from marketframe.sources import payloads as P

PAYLOAD_SCHEMA = "payload_id long, ticker string, batch_id long, fetched_at timestamp_ntz, http_status int, body string"
T0 = dt.datetime(2026, 1, 5, 9, 0)


def price_body(bars: dict[str, dict]) -> str:
    return json.dumps({"symbol": "X", "series": bars})


def test_price_round_trip_and_rejects(spark):
    bars = {
        "2026-01-02": {"open": "1.5", "high": "2.5", "low": "0.5", "close": "2.0", "adjusted_close": "1.9",
                       "volume": "1200", "dividend_amount": "0.1", "split_coefficient": "1.0"},
        "2026-01-01": {"open": "", "close": "3.25", "volume": "x"},
        "not-a-date": {"close": "9"},
    }
    # Made-up payloads, some deliberately broken: rate limit, null, truncated, error object, blank.
    rows = [
        (1, "X", 7, T0, 200, price_body(bars)),
        (2, "X", 7, T0, 429, '{"note": "Request limit reached"}'),
        (3, "X", 7, T0, 200, None),
        (4, "X", 7, T0, 200, '{"series": {"2026-01-02": {"open": "1'),
        (5, "X", 7, T0, 200, '{"error": "Unknown symbol"}'),
        (6, "X", 7, T0, 200, "   "),
    ]
    payloads = spark.createDataFrame(rows, PAYLOAD_SCHEMA)
    outcomes = P.price_payload_outcomes(payloads)
    reasons = {r["payload_id"]: r["reason"] for r in outcomes.collect()}
    assert reasons == {1: None, 2: "http_status", 3: "empty_body", 4: "bad_json", 5: "no_data", 6: "empty_body"}
    got = {r["bar_date"].isoformat(): r for r in P.price_bars(outcomes).collect()}
    assert set(got) == {"2026-01-01", "2026-01-02"}
    full = got["2026-01-02"]
    assert (full["open"], full["high"], full["low"], full["close"], full["adjusted_close"]) == (1.5, 2.5, 0.5, 2.0, 1.9)
    assert (full["volume"], full["dividend_amount"], full["split_coefficient"]) == (1200, 0.1, 1.0)
    sparse = got["2026-01-01"]
    assert sparse["open"] is None and sparse["close"] == 3.25 and sparse["volume"] is None and sparse["high"] is None


def test_one_odd_bar_costs_only_itself(spark):
    # Made-up payloads with an odd bar, units after a number, text after the body and a JSON number.
    bodies = [
        '{"series": {"2026-01-02": "N/A", "2026-01-01": {"open": "12d", "high": 1234567890123.50, "close": "3"}}}',
        '{"series": {"2026-01-02": {"close": "1"}}} trailing',
        '{"series": {"2026-01-02": {"close": "1"}}}}',
        '[{"series": {}}]',
        '{"series": {"2026-01-02": {"close": 01}}}',
    ]
    outcomes = P.price_payload_outcomes(spark.createDataFrame([(i, "X", 7, T0, 200, b) for i, b in enumerate(bodies)], PAYLOAD_SCHEMA))
    reasons = {r["payload_id"]: r["reason"] for r in outcomes.collect()}
    assert reasons == {0: None, 1: "bad_json", 2: "bad_json", 3: "bad_json", 4: "bad_json"}
    got = {r["bar_date"].day: (r["open"], r["high"], r["close"]) for r in P.price_bars(outcomes).collect()}
    assert got == {2: (None, None, None), 1: (None, 1234567890123.5, 3.0)}


def test_upsert_and_append_semantics(spark):
    key_cols = "ticker string, bar_date date, open double, high double, low double, close double, " \
               "adjusted_close double, volume long, dividend_amount double, split_coefficient double, fetched_at timestamp_ntz"
    d1, d2 = dt.date(2026, 1, 1), dt.date(2026, 1, 2)
    stored = spark.createDataFrame(
        [("A", d1, 1.0, 1.0, 1.0, 1.0, 1.0, 1, 0.0, 1.0, T0), ("A", d2, 2.0, 2.0, 2.0, 2.0, float("nan"), 2, 0.0, 1.0, T0)],
        key_cols,
    )
    new = spark.createDataFrame(
        [(10, "A", d1, 9.0, 9.0, 9.0, 9.0, 9.0, 9, 0.0, 1.0, 0, T0),
         (11, "A", d2, 8.0, 8.0, 8.0, 8.0, 8.0, 8, 0.0, 1.0, 0, T0 - dt.timedelta(days=1)),
         (12, "A", dt.date(2026, 1, 3), 7.0, 7.0, 7.0, 7.0, 7.0, 7, 0.0, 1.0, 0, T0)],
        "payload_id long, " + key_cols.replace(", fetched_at timestamp_ntz", "") + ", batch_id long, fetched_at timestamp_ntz",
    )
    merged = {r["bar_date"]: r for r in merge.upsert_bars(stored, new).collect()}
    assert merged[d1]["close"] == 9.0 and merged[d1]["source"] == "payload"  # equal time: payload wins
    assert merged[d2]["close"] == 2.0 and merged[d2]["adjusted_close"] is None  # older payload loses; NaN -> NULL
    assert len(merged) == 3
    batch = merge.latest_per_key(new)
    once = merge.append_new_keys(stored, batch)
    assert [r["bar_date"] for r in once.collect()] == [dt.date(2026, 1, 3)]
    after = stored.unionByName(once.select(*stored.columns))
    assert merge.append_new_keys(after, batch).count() == 0


def statement_frame(spark, bodies):
    rows = [(i, "X", "income", 7, T0, 200, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(
        rows, "payload_id long, ticker string, kind string, batch_id long, fetched_at timestamp_ntz, http_status int, body string"
    )


def test_statement_records_items_and_collisions(spark):
    # Made-up statement bodies, one deliberately truncated.
    bodies = [
        "{}",
        '{"financials": [{"date": "2025-06-30", "Revenue": "12',
        '{"financials": []}',
        json.dumps({"financials": [
            {"date": "2025-03-31", "R&D Expenses": "1.5", "Autres éléments": "", "Tax": None},
            {"date": "bad", "a b": "1", "ab": "2"},
        ]}),
    ]
    outcomes = P.statement_outcomes(statement_frame(spark, bodies))
    reasons = {r["payload_id"]: r["reason"] for r in outcomes.collect()}
    assert reasons == {0: "no_data", 1: "bad_json", 2: None, 3: None}
    records = P.statement_records(outcomes)
    recs = {(r["payload_id"], r["position"]): r for r in records.collect()}
    assert set(recs) == {(3, 0), (3, 1)}
    assert recs[(3, 0)]["period_date"] == dt.date(2025, 3, 31) and recs[(3, 1)]["period_date"] is None
    assert recs[(3, 0)]["items"] == {"R&D Expenses": "1.5", "Autres éléments": "", "Tax": None}
    items = {r["item"]: r["value"] for r in P.statement_item_rows(records).collect()}
    assert items == {"RDExpenses": 1.5, "Autreséléments": None, "Tax": None}
    rejects = [(r["record_id"], r["position"], r["reason"]) for r in P.statement_collision_rejects(records).collect()]
    assert rejects == [(3, 1, "key_collision")]


def test_statement_numbers_stay_as_written(spark):
    # Made-up statement: bare numbers, a text with quotes and digits, and an element that isn't a record.
    body = r'{"financials": [{"date": "2025-03-31", "Revenue": 1234567890123.50, "Note": "say \"x\": 12, or -3", "Tax": -0.10}, "odd"]}'
    records = P.statement_records(P.statement_outcomes(statement_frame(spark, [body])))
    got = {r["position"]: (r["period_date"], r["items"]) for r in records.collect()}
    assert got == {
        0: (dt.date(2025, 3, 31), {"Revenue": "1234567890123.50", "Note": 'say "x": 12, or -3', "Tax": "-0.10"}),
        1: (None, {}),
    }


def test_item_names_keep_letters_digits_and_underscores(spark):
    frame = spark.createDataFrame([("Cafe\u0301 no_1 (net)",)], "raw string")
    assert frame.select(P.clean_item_name("raw")).first()[0] == "Cafeno_1net"


def test_statement_latest_prefers_newest_fetch_even_blank(spark):
    a = json.dumps({"financials": [{"date": "2025-03-31", "Revenue": "10"}]})
    b = json.dumps({"financials": [{"date": "2025-03-31", "Revenue": ""}]})
    frame = statement_frame(spark, [a, b])
    frame = frame.withColumn("fetched_at", frame.fetched_at + (frame.payload_id * 3600).cast("interval second"))
    items = P.statement_item_rows(P.statement_records(P.statement_outcomes(frame)))
    latest = statements.statement_latest(items).collect()
    assert len(latest) == 1 and latest[0]["value"] is None and latest[0]["payload_id"] == 1


def test_sector_rows(spark):
    body = json.dumps({
        "meta": {"refreshed": "x"},
        "realtime": {"Energy": "-1.23%", "Health Care": "N/A"},
        "year_10": {"Energy": "5%", "Healthcare": "2.5%"},
    })
    payloads = spark.createDataFrame(
        [(1, T0, 200, body), (2, T0, 200, '{"note": "limit"}'), (3, T0, 503, None)],
        "snapshot_id long, fetched_at timestamp_ntz, http_status int, body string",
    )
    outcomes = P.sector_payload_outcomes(payloads)
    assert {r["snapshot_id"]: r["reason"] for r in outcomes.collect()} == {1: None, 2: "no_data", 3: "http_status"}
    rows = {r["sector"]: r for r in P.sector_rows(outcomes).collect()}
    assert set(rows) == {"Energy", "Health Care", "Healthcare"}
    assert rows["Energy"]["real_time_performance"] == -1.23 and rows["Energy"]["year_performance_10"] == 5.0
    assert rows["Health Care"]["real_time_performance"] is None
    assert rows["Healthcare"]["real_time_performance"] is None and rows["Healthcare"]["year_performance_10"] == 2.5


def test_one_odd_horizon_costs_only_itself(spark):
    # Made-up snapshots: one horizon holds text; the second has no usable horizon.
    bodies = ['{"realtime": "closed", "day_1": {"Energy": "2%"}}', '{"realtime": "closed"}']
    payloads = spark.createDataFrame(
        [(i, T0, 200, b) for i, b in enumerate(bodies)], "snapshot_id long, fetched_at timestamp_ntz, http_status int, body string"
    )
    outcomes = P.sector_payload_outcomes(payloads)
    assert {r["snapshot_id"]: r["reason"] for r in outcomes.collect()} == {0: None, 1: "no_data"}
    rows = [(r["sector"], r["real_time_performance"], r["day_performance_1"]) for r in P.sector_rows(outcomes).collect()]
    assert rows == [("Energy", None, 2.0)]


def test_statement_table_one_column_per_item(spark):
    first = json.dumps({"financials": [
        {"date": "2025-12-31", "Revenue": "10", "R&D Expenses": "2"},
        {"date": "2025-09-30", "Revenue": "9"},
    ]})
    balance = json.dumps({"financials": [{"date": "2025-12-31", "Total assets": "50"}]})
    frame = statement_frame(spark, [first, balance])
    frame = frame.withColumn("kind", frame.payload_id.cast("int").cast("string"))
    frame = frame.replace({"0": "income", "1": "balance-sheet"}, subset=["kind"])
    latest = statements.statement_latest(P.statement_item_rows(P.statement_records(P.statement_outcomes(frame))))
    wide = statements.statement_table(latest, "income")
    assert wide.columns == ["ticker", "period_date", *statements.STATEMENT_COLUMNS["income"], "other_items"]
    rows = {r["period_date"]: r for r in wide.collect()}
    assert (rows[dt.date(2025, 12, 31)]["Revenue"], rows[dt.date(2025, 12, 31)]["RDExpenses"]) == (10.0, 2.0)
    assert (rows[dt.date(2025, 9, 30)]["Revenue"], rows[dt.date(2025, 9, 30)]["RDExpenses"]) == (9.0, None)
    every = statements.statement_table(latest)
    assert every.columns[:3] == ["ticker", "kind", "period_date"]
    keyed = {(r["kind"], r["period_date"]): r for r in every.collect()}
    assert set(keyed) == {("income", dt.date(2025, 12, 31)), ("income", dt.date(2025, 9, 30)),
                          ("balance-sheet", dt.date(2025, 12, 31))}
    assert (keyed[("balance-sheet", dt.date(2025, 12, 31))]["Totalassets"],
            keyed[("balance-sheet", dt.date(2025, 12, 31))]["Revenue"]) == (50.0, None)


def test_statement_table_loses_no_item(spark):
    names = {f"Item {i}": str(i) for i in range(3000)}
    frame = statement_frame(spark, [json.dumps({"financials": [{"date": "2025-12-31", "Revenue": "7", **names}]})])
    latest = statements.statement_latest(P.statement_item_rows(P.statement_records(P.statement_outcomes(frame))))
    row = statements.statement_table(latest, "income").first()
    assert row["Revenue"] == 7.0 and row["NetIncome"] is None
    assert row["other_items"] == {f"Item{i}": float(i) for i in range(3000)}
