"""Research across tables: the sheet of all symbols, valuation by industry, and comparison with competitors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketframe.operators import companies, features
from marketframe.operators import pages as page_ops
from marketframe.plans import analytics, ingest, rejects
from marketframe.plans import pages as page_jobs
from marketframe.sources.store import scoped, stored
from marketframe.sources.tables import read_table
from marketframe.streaming import jobs as stream_jobs

SHEET_COLUMNS = (
    "symbol", "company_name", "last_date", "last_close", "coefficient", "r2", "total_growth", "industry", "industry_rank",
    "mkt_cap", "pe_ratio", "community_rating", "revenue_ttm", "net_income_ttm", "sector_year_1",
)


def with_industry_rank(sheet: DataFrame) -> DataFrame:
    """Adds ``industry_rank``: place of ``total_growth`` within the industry, greatest first, equal values alike, null without growth.

    Symbols without an industry are one group. Only a few bytes a listed symbol are sorted for it.
    """
    grown = sheet.where(F.col("total_growth").isNotNull()).select("symbol", "industry", "total_growth")
    place = F.rank().over(Window.partitionBy("industry").orderBy(F.col("total_growth").desc()))
    return sheet.join(grown.select("symbol", place.alias("industry_rank")), "symbol", "left")


def assemble(universe: DataFrame, bars: DataFrame, industries: DataFrame, snapshots: DataFrame, results: DataFrame, sectors: DataFrame) -> DataFrame:
    """One row per symbol of ``universe``; whatever a symbol lacks elsewhere is null.

    ``bars`` are merged bars, ``results`` trailing fundamentals and ``sectors`` daily
    sector rows. Every part is reduced to one row per ticker (or sector) before its join.
    """
    # Plain columns, since Spark sorts all bars to aggregate structs.
    last = bars.groupBy("ticker").agg(F.max("bar_date").alias("last_date"), F.max_by("close", "bar_date").alias("last_close"))
    growth = features.growth_features(bars).select("ticker", "coefficient", "r2", "total_growth")
    year = results.groupBy("ticker").agg(F.max_by(F.struct("revenue_ttm", "net_income_ttm"), "period_date").alias("year"))
    sector = sectors.groupBy(F.col("sector").alias("industry")).agg(F.max_by(F.struct("year_performance_1"), "snapshot_date").alias("performance"))
    sheet = universe.select("symbol", "company_name")
    for part in (last, growth, industries.select("ticker", "industry"), snapshots.select("ticker", "mkt_cap", "pe_ratio", "community_rating"), year):
        sheet = sheet.join(part.withColumnRenamed("ticker", "symbol"), "symbol", "left")
    sheet = sheet.join(sector, "industry", "left").select(
        "symbol", "company_name", "last_date", "last_close",
        "coefficient", "r2", "total_growth", "industry", "mkt_cap", "pe_ratio", "community_rating",
        "year.revenue_ttm", "year.net_income_ttm", F.col("performance.year_performance_1").alias("sector_year_1"),
    )
    return sheet


def research_sheet(spark: SparkSession, tables: str) -> DataFrame:
    """Bring every stored table up to date, in the order in which they need each other, and write the sheet.

    Payloads and profile pages are parsed once, and each part is computed once; both are
    read back from storage. Inputs that can't be used are listed with their reason and
    cost only themselves; a rerun gives the same sheet.
    """
    prices, statements = ingest.parsed_prices(spark, tables), ingest.parsed_statements(spark, tables)
    profiles = page_jobs.parsed_profiles(spark, tables)
    rejects.rejected_inputs(spark, tables, prices=prices, statements=statements, profiles=profiles)
    sheet = assemble(
        universe=page_jobs.universe_refresh(spark, tables),
        bars=ingest.bar_upsert(spark, tables, prices),
        industries=page_jobs.industry_classify(spark, tables),
        snapshots=page_jobs.company_snapshot_latest(spark, tables, profiles),
        results=ingest.trailing_fundamentals(spark, tables, statements),
        sectors=stream_jobs.sector_snapshot_stream(spark, tables),
    )
    known = stored(sheet, scoped("research_parts", tables))
    return stored(with_industry_rank(known).select(*SHEET_COLUMNS), scoped("research_sheet", tables))


def industry_valuation(spark: SparkSession, tables: str) -> DataFrame:
    """Companies that look cheap or dear for their industry, by four price ratios of their newest profile page."""
    pages = read_table(spark, tables, "company_pages")
    # Both uses of the snapshots read them from storage, so each page is parsed once.
    snapshots = stored(page_ops.latest_fundamentals(pages), scoped("latest_fundamentals", tables))
    return companies.industry_valuation(snapshots, page_ops.industry_classify(pages))


def competitor_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Growth and net margin of each company beside those of the competitors its profile page names."""
    growth = analytics.growth_features(spark, tables).select("ticker", "total_growth")
    margins = ingest.trailing_fundamentals(spark, tables).groupBy("ticker").agg(F.max_by("net_margin", "period_date").alias("net_margin"))
    facts = stored(growth.join(margins, "ticker", "full_outer"), scoped("growth_and_margins", tables))
    named = page_ops.latest_competitors(read_table(spark, tables, "company_pages"))
    return companies.competitor_comparison(named, read_table(spark, tables, "company_names"), facts)
