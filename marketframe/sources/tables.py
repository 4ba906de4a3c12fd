"""Input tables kept as one Parquet dataset per table under a common folder.

A folder ``base`` holds ``base/<name>.parquet`` for each table. Reading is
lazy: filters and column selections applied later reach the Parquet scan
(predicate pushdown, column pruning), so a job touching three columns of
``bar_feed`` reads only those three.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The raw tables an equity-research ingest receives.
INPUT_TABLES = (
    "bar_feed",
    "price_payloads",
    "sector_payloads",
    "statement_payloads",
    "company_pages",
    "listing_pages",
    "symbols",
    "watchlists",
    "exchange_days",
    "company_names",
)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Lazily read table ``name`` from the folder ``base``."""
    return spark.read.parquet(table_path(base, name))


def register_tables(spark: SparkSession, base: str, names=INPUT_TABLES) -> dict[str, DataFrame]:
    """Register each table as a temporary view under its own name, for SQL."""
    frames = {}
    for name in names:
        df = read_table(spark, base, name)
        df.createOrReplaceTempView(name)
        frames[name] = df
    return frames
