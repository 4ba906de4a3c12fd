"""The symbol universe: root symbols, share classes and fetch requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.functions.text import root_symbol

# Data sources a fetcher pulls per symbol.
SOURCES = ("daily_bars", "profile", "summary", "income", "balance-sheet", "cash-flow")

# Illustrative URL templates; deployments pass their own. "{symbol}" is
# replaced by the URL-encoded symbol.
DEFAULT_TEMPLATES = {
    "daily_bars": "https://prices.example/query?function=daily_adjusted&symbol={symbol}",
    "profile": "https://profiles.example/stocks/{symbol}/",
    "summary": "https://quotes.example/quote/{symbol}/profile",
    "income": "https://statements.example/financials/income-statement/{symbol}",
    "balance-sheet": "https://statements.example/financials/balance-sheet-statement/{symbol}",
    "cash-flow": "https://statements.example/financials/cash-flow-statement/{symbol}",
}


def ticker_universe(symbols: DataFrame) -> DataFrame:
    """Each stored symbol with its root (text before the first '.'), repeats kept."""
    return symbols.select("symbol", root_symbol("symbol").alias("root"))


def ticker_universe_distinct(symbols: DataFrame) -> DataFrame:
    """Distinct roots with the number of distinct symbols (share classes) under each."""
    return (
        ticker_universe(symbols)
        .select("root", "symbol")
        .distinct()
        .groupBy("root")
        .agg(F.count(F.lit(1)).alias("n_classes"))
    )


def request_manifest(symbols: DataFrame, templates: dict[str, str] | None = None) -> DataFrame:
    """One fetch request per distinct symbol and data source.

    The per-source templates are a literal array exploded on each distinct
    symbol: a narrow generator, no join.
    """
    templates = dict(DEFAULT_TEMPLATES if templates is None else templates)
    entries = F.array(*[
        F.struct(F.lit(src).alias("source"), F.lit(tpl).alias("template")) for src, tpl in templates.items()
    ])
    return (
        symbols.select("symbol").distinct()
        .select("symbol", F.explode(entries).alias("e"))
        .select(
            "symbol",
            F.col("e.source").alias("source"),
            F.replace(F.col("e.template"), F.lit("{symbol}"), F.url_encode("symbol")).alias("url"),
        )
    )


def fetch_coverage(manifest: DataFrame, fetches: DataFrame, rejects: DataFrame) -> DataFrame:
    """What has arrived for each request of ``manifest`` (``symbol``, ``source``), and whether to ask again.

    ``fetches`` has ``symbol``, ``source``, ``input``, ``record_id`` and ``fetched_at`` of every
    fetch; ``rejects`` has ``input``, ``record_id`` and ``reason`` of the unusable ones. The newest fetch
    has the latest time, then the largest id. ``status`` is ``never`` without a
    fetch, ``failed`` when none is usable, ``stale`` when only the newest isn't, else ``ok``.
    """
    reasons = rejects.groupBy("input", "record_id").agg(F.min("reason").alias("reason"))
    usable = F.col("reason").isNull()
    arrived = fetches.join(reasons, ["input", "record_id"], "left").groupBy("symbol", "source").agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.count_if(usable).alias("n_usable"),
        F.max(F.when(usable, F.col("fetched_at"))).alias("last_usable_at"),
        # A struct around the reason keeps a null one, which stands for a usable fetch.
        F.max_by(F.struct("reason"), F.struct("fetched_at", "record_id")).alias("last"),
    )
    n, good = F.coalesce("n_fetches", F.lit(0)), F.coalesce("n_usable", F.lit(0))
    status = (
        F.when(n == 0, "never").when(good == 0, "failed").when(F.col("last.reason").isNotNull(), "stale").otherwise("ok")
    )
    return manifest.select("symbol", "source").join(arrived, ["symbol", "source"], "left").select(
        "symbol", "source", n.cast("bigint").alias("n_fetches"), good.cast("bigint").alias("n_usable"),
        "last_usable_at", F.col("last.reason").alias("last_reason"), status.alias("status"),
    )


TICKER_UNIVERSE_SQL = """
SELECT symbol, CASE WHEN strpos(symbol, '.') = 0 THEN symbol ELSE substr(symbol, 1, strpos(symbol, '.') - 1) END AS root
FROM symbols
"""

TICKER_UNIVERSE_DISTINCT_SQL = f"""
SELECT root, count(DISTINCT symbol) AS n_classes FROM ({TICKER_UNIVERSE_SQL}) GROUP BY root
"""


def request_manifest_sql(templates: dict[str, str] | None = None) -> str:
    templates = dict(DEFAULT_TEMPLATES if templates is None else templates)
    values = ", ".join(f"('{src}', '{tpl}')" for src, tpl in templates.items())
    # Form encoding writes a space as '+'.
    return f"""
SELECT s.symbol, t.source, replace(t.template, '{{symbol}}', replace(url_encode(s.symbol), '%20', '+')) AS url
FROM (SELECT DISTINCT symbol FROM symbols) s, (VALUES {values}) AS t(source, template)
"""


REQUEST_MANIFEST_SQL = request_manifest_sql()
