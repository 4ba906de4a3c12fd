"""Page jobs: listings, industries and company snapshots from fetched pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.operators import pages as page_ops
from marketframe.sources.store import loads, scoped, stored
from marketframe.sources.tables import read_table


def _company_pages(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "company_pages")


def _listing_pages(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "listing_pages")


def quote_extract(spark: SparkSession, tables: str) -> DataFrame:
    return page_ops.quote_extract(_company_pages(spark, tables))


def fundamentals_extract(spark: SparkSession, tables: str) -> DataFrame:
    return page_ops.fundamentals_extract(_company_pages(spark, tables))


def competitors_extract(spark: SparkSession, tables: str) -> DataFrame:
    return page_ops.competitors_extract(_company_pages(spark, tables))


def community_rating_extract(spark: SparkSession, tables: str) -> DataFrame:
    return page_ops.community_rating_extract(_company_pages(spark, tables))


def company_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """Snapshots appended to the stored snapshot table; rejected pages listed with reason."""
    pages = _company_pages(spark, tables)
    rejects = page_ops.company_page_rejects(pages)
    table = scoped("company_page_rejects", tables)
    # A rerun over the same pages lists each rejected page once.
    listed = loads(spark, table, rejects.schema).select("page_id")
    stored(rejects.join(listed, "page_id", "left_anti"), table)
    return stored(page_ops.company_snapshot(pages), "company_snapshots")


def company_snapshot_typed(spark: SparkSession, tables: str) -> DataFrame:
    return page_ops.company_snapshot_typed(_company_pages(spark, tables)).drop("fetched_at")


def parsed_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """The blocks of every profile page with markup, stored for the jobs that need them."""
    return stored(page_ops.written_profiles(_company_pages(spark, tables)), scoped("parsed_profiles", tables))


def company_snapshot_latest(spark: SparkSession, tables: str, profiles: DataFrame | None = None) -> DataFrame:
    """Newest snapshot per ticker, added to the stored company table, whose newest row per ticker counts.

    Only tickers of the current pages are returned. ``profiles`` are these pages if they are parsed already.
    """
    profiles = page_ops.profile_pages(_company_pages(spark, tables)) if profiles is None else profiles
    latest = page_ops.company_snapshot_latest(page_ops.typed_snapshots(profiles))
    return stored(latest, scoped("companies", tables))


def industry_classify(spark: SparkSession, tables: str) -> DataFrame:
    """Industry per ticker from its latest summary page, added to the stored industry table.

    The newest row per ticker counts there; only tickers of the current pages are returned.
    """
    labels = page_ops.industry_classify(_company_pages(spark, tables))
    return stored(labels, scoped("industries", tables)).select("ticker", "industry", "page_id")


def listing_extract(spark: SparkSession, tables: str) -> DataFrame:
    return page_ops.listing_extract(_listing_pages(spark, tables))


def listing_page_plan(spark: SparkSession, tables: str) -> DataFrame:
    """Listing pages to fetch; letters without a usable pager go to their own stored table."""
    pages = _listing_pages(spark, tables)
    stored(page_ops.listing_plan_rejects(pages), scoped("listing_plan_rejects", tables))
    return page_ops.listing_page_plan(pages)


def universe_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """Merged symbol universe, written in place of the stored symbol table."""
    merged = page_ops.universe_refresh(read_table(spark, tables, "symbols"), _listing_pages(spark, tables))
    return stored(merged, "symbols")
