"""Keyed merges of bar tables: append new keys only, or upsert newest-wins.

Both are expressed as one top-1 window or one anti join keyed by
(ticker, bar_date): the window's partial top-1 collapses a hot ticker's
repeated rows map-side, and the shuffle spreads one ticker over every
reducer by date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.numeric import nan_to_null
from marketframe.operators.bars import BAR_VALUE_COLUMNS, DOUBLE_COLUMNS

KEY = ("ticker", "bar_date")
STORED_BAR_COLUMNS = KEY + BAR_VALUE_COLUMNS + ("fetched_at",)


def latest_per_key(bars: DataFrame, order_columns=("fetched_at", "payload_id"), keep=STORED_BAR_COLUMNS) -> DataFrame:
    """One row per (ticker, bar_date): the greatest ``order_columns`` wins (NULLs lowest)."""
    carried = [c for c in keep if c not in KEY]
    newest = Window.partitionBy(*KEY).orderBy(*[F.col(c).desc_nulls_last() for c in order_columns])
    return (
        bars.withColumn("_merge_rank", F.row_number().over(newest))
        .where(F.col("_merge_rank") == 1)
        .select(*KEY, *carried)
    )


def append_new_keys(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Rows of ``batch`` whose (ticker, bar_date) is not in ``stored``.

    Appending these to the stored table never overwrites a stored value, and
    applying the same batch again finds every key stored and adds nothing.
    """
    return batch.join(stored.select(*KEY), list(KEY), "left_anti")


def upsert_bars(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Merge ``new`` payload bars into ``stored`` bars, newest fetch winning.

    Candidates are ordered by ``fetched_at``; on a tie a payload bar beats a
    stored bar, then the larger ``payload_id`` wins. Stored keys absent from
    ``new`` keep their values; nothing is deleted. NaN becomes NULL.
    """
    cols = list(STORED_BAR_COLUMNS)
    left = stored.select(*cols, F.lit(0).alias("from_payload"), F.lit(None).cast("bigint").alias("payload_id"),
                         F.lit("feed").alias("source"))
    right = new.select(*cols, F.lit(1).alias("from_payload"), F.col("payload_id").cast("bigint"),
                       F.lit("payload").alias("source"))
    merged = latest_per_key(
        left.unionByName(right),
        order_columns=("fetched_at", "from_payload", "payload_id"),
        keep=STORED_BAR_COLUMNS + ("source",),
    )
    return merged.select(
        *[nan_to_null(F.col(c)).alias(c) if c in DOUBLE_COLUMNS else F.col(c) for c in cols], "source"
    )
