"""Fetched inputs that ingestion could not use, and what is still to be fetched."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.operators import pages as page_ops
from marketframe.operators import universe
from marketframe.sources import payloads as P
from marketframe.sources.store import stored
from marketframe.sources.tables import read_table

REJECT_COLUMNS = ("source", "record_id", "position", "ticker", "reason")


def _price_rejects(spark: SparkSession, tables: str) -> DataFrame:
    return P.payload_rejects(P.price_payload_outcomes(read_table(spark, tables, "price_payloads")), "price_payloads", "payload_id")


def _statement_rejects(outcomes: DataFrame) -> DataFrame:
    return P.payload_rejects(outcomes, "statement_payloads", "payload_id")


def _company_rejects(spark: SparkSession, tables: str, profiles: DataFrame | None = None) -> DataFrame:
    return page_ops.company_page_rejects(read_table(spark, tables, "company_pages"), profiles).select(
        F.lit("company_pages").alias("source"), F.col("page_id").alias("record_id"),
        F.lit(None).cast("int").alias("position"), "ticker", "reason",
    )


def rejected_inputs_frame(
    spark: SparkSession, tables: str, prices: DataFrame | None = None, statements: DataFrame | None = None, profiles: DataFrame | None = None
) -> DataFrame:
    """(source, record_id, position, ticker, reason) over all five fetched inputs.

    ``prices``, ``statements`` and ``profiles`` are the rows of these inputs if they are parsed already.
    """
    sectors = P.payload_rejects(P.sector_payload_outcomes(read_table(spark, tables, "sector_payloads")),
                                "sector_payloads", "snapshot_id", F.lit(None))
    if statements is None:
        statements = P.statement_outcomes(read_table(spark, tables, "statement_payloads"))
        records = P.statement_records(statements)
    else:
        records = P.usable_records(statements)
    collisions = P.statement_collision_rejects(records)
    price_rejects = _price_rejects(spark, tables) if prices is None else P.payload_rejects(prices, "price_payloads", "payload_id")
    listings = page_ops.listing_rejects(read_table(spark, tables, "listing_pages")).select(
        F.lit("listing_pages").alias("source"), F.col("page_id").alias("record_id"),
        F.lit(None).cast("int").alias("position"), F.lit(None).cast("string").alias("ticker"), "reason",
    )
    parts = [price_rejects, sectors, _statement_rejects(statements), collisions, _company_rejects(spark, tables, profiles), listings]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select(*REJECT_COLUMNS)


def fetch_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """For every symbol and data source, whether usable data has arrived: what the next fetch run should request."""

    def fetched(table: str, source, record_id: str) -> DataFrame:
        return read_table(spark, tables, table).select(
            F.col("ticker").alias("symbol"), source.alias("source"), F.lit(table).alias("input"),
            F.col(record_id).cast("bigint").alias("record_id"), "fetched_at",
        )

    fetches = (
        fetched("price_payloads", F.lit("daily_bars"), "payload_id")
        .unionByName(fetched("company_pages", F.col("page_kind"), "page_id"))
        .unionByName(fetched("statement_payloads", F.col("kind"), "payload_id"))
    )
    statements = _statement_rejects(P.statement_outcomes(read_table(spark, tables, "statement_payloads")))
    rejects = _price_rejects(spark, tables).unionByName(statements).unionByName(_company_rejects(spark, tables))
    manifest = universe.request_manifest(read_table(spark, tables, "symbols"))
    return universe.fetch_coverage(manifest, fetches, rejects.withColumnRenamed("source", "input"))


def rejected_inputs(spark: SparkSession, tables: str, **parsed: DataFrame) -> DataFrame:
    """Rejects written to their own stored table (good rows continue elsewhere); ``parsed`` as in ``rejected_inputs_frame``."""
    return stored(rejected_inputs_frame(spark, tables, **parsed), "rejected_inputs")
