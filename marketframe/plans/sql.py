"""Caller-supplied SQL over the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketframe.sources.tables import INPUT_TABLES, register_tables

# Rows and newest bar per stored symbol: a typical question for the tables.
# The feed is aggregated per ticker before the join, so a symbol holding a
# large share of the rows is collapsed map-side instead of landing in one
# join task.
BARS_PER_SYMBOL_SQL = """
SELECT s.symbol, s.exchange, coalesce(b.n_rows, 0) AS n_bar_rows, b.last_bar_date
FROM (SELECT DISTINCT symbol, exchange FROM symbols) s
LEFT JOIN (SELECT ticker, count(*) AS n_rows, max(bar_date) AS last_bar_date FROM bar_feed GROUP BY ticker) b
  ON b.ticker = s.symbol
"""


def run_sql(spark: SparkSession, tables: str, query: str, args: dict | None = None, names=INPUT_TABLES) -> DataFrame:
    """Register each input table as a view under its own name and run ``query``.

    ``args`` binds named parameters (``:name`` markers) without string
    formatting. The query is planned by Catalyst like any DataFrame job,
    so filters and column choices reach the Parquet scans.
    """
    register_tables(spark, tables, names)
    return spark.sql(query, args=args) if args else spark.sql(query)


def sql_query(spark: SparkSession, tables: str) -> DataFrame:
    return run_sql(spark, tables, BARS_PER_SYMBOL_SQL)
