"""Sector performance: the current value table from parsed snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.sources.payloads import SECTOR_HORIZONS, SECTOR_ROWS_SQL

LATEST_SECTOR_COLUMNS = ("sector", "snapshot_id", "snapshot_date", "fetched_at") + tuple(SECTOR_HORIZONS.values())


def sector_snapshot_latest(rows: DataFrame) -> DataFrame:
    """Per sector name, the row of the newest usable snapshot naming it.

    Newest is the latest ``fetched_at``, then the largest ``snapshot_id``.
    Names are compared exactly as written. The top-1 window is reduced to
    one row per sector in each task before the shuffle, so the sectors'
    few keys never gather all snapshots in one place.
    """
    newest = Window.partitionBy("sector").orderBy(F.col("fetched_at").desc(), F.col("snapshot_id").desc())
    return (
        rows.withColumn("_newest", F.row_number().over(newest))
        .where(F.col("_newest") == 1)
        .select(*LATEST_SECTOR_COLUMNS)
    )


SECTOR_SNAPSHOT_LATEST_SQL = f"""
WITH rows AS (
  SELECT r.*, s.fetched_at FROM ({SECTOR_ROWS_SQL}) r
  JOIN (SELECT snapshot_id, fetched_at FROM sector_payloads) s ON s.snapshot_id = r.snapshot_id)
SELECT sector, snapshot_id, snapshot_date, fetched_at, {", ".join(SECTOR_HORIZONS.values())}
FROM (SELECT *, row_number() OVER (PARTITION BY sector ORDER BY fetched_at DESC, snapshot_id DESC) AS rn FROM rows)
WHERE rn = 1
"""
