"""Streaming jobs over the fetched-payload tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.sources import payloads as P
from marketframe.sources.tables import table_path
from marketframe.streaming.keyed_ingest import run_keyed_ingest

BAR_STREAM_COLUMNS = (
    "ticker", "bar_date", "open", "high", "low", "close", "adjusted_close", "volume", "dividend_amount",
    "split_coefficient", "payload_id", "fetched_at",
)

SECTOR_STREAM_COLUMNS = ("snapshot_date", "sector", "snapshot_id") + tuple(P.SECTOR_HORIZONS.values())


def _parse_price_batch(batch: DataFrame):
    outcomes = P.price_payload_outcomes(batch)
    return P.price_bars(outcomes), P.payload_rejects(outcomes, "price_payloads", "payload_id")


def _parse_sector_batch(batch: DataFrame):
    outcomes = P.sector_payload_outcomes(batch)
    rows = P.sector_rows(outcomes)
    return rows, P.payload_rejects(outcomes, "sector_payloads", "snapshot_id", F.lit(None))


def bar_stream_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Stream price payloads into a bar table keyed by (ticker, bar_date), newest fetch winning."""
    return run_keyed_ingest(
        spark,
        table_path(tables, "price_payloads"),
        "bar_stream",
        _parse_price_batch,
        key=("ticker", "bar_date"),
        order=("fetched_at", "payload_id"),
        columns=BAR_STREAM_COLUMNS,
    )


def sector_snapshot_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Daily sector table from a stream of snapshots, the last snapshot of each day winning."""
    return run_keyed_ingest(
        spark,
        table_path(tables, "sector_payloads"),
        "sector_stream",
        _parse_sector_batch,
        key=("snapshot_date", "sector"),
        order=("fetched_at", "snapshot_id"),
        columns=SECTOR_STREAM_COLUMNS + ("fetched_at",),
    ).select(*SECTOR_STREAM_COLUMNS)


BAR_STREAM_INGEST_SQL = f"""
SELECT ticker, bar_date, open, high, low, close, adjusted_close, volume, dividend_amount, split_coefficient,
       payload_id, fetched_at
FROM (SELECT *, row_number() OVER (PARTITION BY ticker, bar_date ORDER BY fetched_at DESC, payload_id DESC) AS rn
      FROM ({P.PRICE_BARS_SQL})) WHERE rn = 1
"""

SECTOR_SNAPSHOT_STREAM_SQL = f"""
WITH rows AS (
  SELECT r.*, s.fetched_at FROM ({P.SECTOR_ROWS_SQL}) r
  JOIN (SELECT snapshot_id, fetched_at FROM sector_payloads) s ON s.snapshot_id = r.snapshot_id)
SELECT snapshot_date, sector, snapshot_id, {", ".join(P.SECTOR_HORIZONS.values())}
FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_date, sector ORDER BY fetched_at DESC, snapshot_id DESC) AS rn
      FROM rows) WHERE rn = 1
"""
