"""Companies measured against others: their industry's price ratios and the competitors their pages name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.text import strip

RATIOS = {
    "pe_ratio": "trailing_pe_ratio",
    "price_sales": "price_sales_ratio",
    "price_cash_flow": "price_cash_flow_ratio",
    "price_book": "price_book_ratio",
}


def industry_valuation(snapshots: DataFrame, industries: DataFrame) -> DataFrame:
    """Each company's price ratios, their mean premium over the medians of its industry, and its place by that, cheapest first.

    ``snapshots`` has one row per ticker with the ratios as text; anything but a
    number above zero counts as missing. Companies without an industry are a group of their own.
    """
    numbers = {name: F.col(text).try_cast("double") for name, text in RATIOS.items()}
    companies = snapshots.join(industries.select("ticker", "industry"), "ticker", "left").select(
        "ticker", "industry", *[F.when(number > 0, number).alias(name) for name, number in numbers.items()]
    )
    medians = companies.groupBy(F.col("industry").alias("group")).agg(*[F.median(name).alias(f"median_{name}") for name in RATIOS])
    compared = companies.join(medians, F.col("industry").eqNullSafe(F.col("group")))
    premiums = F.filter(F.array(*[(F.col(name) / F.col(f"median_{name}") - 1) * 100 for name in RATIOS]), lambda p: p.isNotNull())
    total = F.aggregate(premiums, F.lit(0.0), lambda done, p: done + p)
    rated = compared.withColumn("premium_pct", F.when(F.size(premiums) > 0, total / F.size(premiums)))
    place = F.rank().over(Window.partitionBy("industry").orderBy(F.round("premium_pct", 9).asc_nulls_last()))
    return rated.select("ticker", "industry", *RATIOS, "premium_pct", F.when(F.col("premium_pct").isNotNull(), place).alias("value_rank"))


def name_key(name: Column | str) -> Column:
    """A company name as it is compared: lower case, single spaces, none at the ends."""
    return F.lower(F.regexp_replace(strip(name), r"(?U)\s+", " "))


def competitor_comparison(named: DataFrame, directory: DataFrame, facts: DataFrame) -> DataFrame:
    """Growth and net margin of each ticker beside those of its competitors.

    ``named`` has one row per ticker with the names of its ``competitors``; ``directory``
    gives each ``name`` one or more symbols; ``facts`` has ``total_growth`` and
    ``net_margin`` per ticker, best read from storage since it is used twice.
    The ticker itself is no competitor and each symbol counts once. A rank is 1
    plus the number of competitors with a greater value.
    """
    symbols = directory.select(name_key("name").alias("key"), F.col("symbol").alias("peer")).where("peer IS NOT NULL").distinct()
    keys = F.filter(F.transform("competitors", name_key), lambda k: k != "")
    listed = named.join(facts, "ticker", "left").select("ticker", "total_growth", "net_margin", F.explode_outer(keys).alias("key"))
    found = listed.join(symbols, "key", "left").withColumn("unmatched", F.when(F.col("peer").isNull(), F.col("key")))
    peer = F.when(F.col("peer") != F.col("ticker"), F.col("peer")).alias("peer")
    each = found.select("ticker", "total_growth", "net_margin", peer, "unmatched").distinct()
    theirs = facts.select(F.col("ticker").alias("peer"), F.col("total_growth").alias("peer_growth"), F.col("net_margin").alias("peer_margin"))

    def rank(own: str, other: str) -> Column:
        return F.when(F.col(own).isNotNull(), 1 + F.count_if(F.col(other) > F.col(own))).cast("int")

    return each.join(theirs, "peer", "left").groupBy("ticker", "total_growth", "net_margin").agg(
        F.count("peer").alias("n_competitors"), F.count("unmatched").alias("n_unmatched"),
        F.avg("peer_growth").alias("competitor_growth"), rank("total_growth", "peer_growth").alias("growth_rank"),
        F.avg("peer_margin").alias("competitor_margin"), rank("net_margin", "peer_margin").alias("margin_rank"),
    ).select("ticker", "n_competitors", "n_unmatched", "total_growth", "competitor_growth", "growth_rank", "net_margin", "competitor_margin", "margin_rank")
