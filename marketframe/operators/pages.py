"""Extraction jobs over fetched company, summary and listing pages.

The page pass in :mod:`marketframe.sources.html` turns each page into
arrays and maps; everything here is Spark column logic over them:
acceptance rules, positions, cleaning and typing. Each job parses each
page once and carries the blocks through a single select.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.text import is_blank, keep_chars, strip
from marketframe.sources.html import parse_listings, parse_profiles

# Sector keywords in the priority used to label a summary page.
INDUSTRY_KEYWORDS = (
    "Basic Materials",
    "Consumer Cyclical",
    "Real Estate",
    "Consumer Defensive",
    "Healthcare",
    "Utilities",
    "Communication Services",
    "Energy",
    "Industrials",
    "Financial Services",
    "Technology",
)

QUOTE_FIELDS = ("volume", "avg_volume", "mkt_cap", "pe_ratio", "dividend_yield", "beta")
FUNDAMENTAL_FIELDS = (
    "phone", "debt_equity_ratio", "current_ratio", "quick_ratio", "trailing_pe_ratio", "forward_pe_ratio",
    "pe_growth", "annual_sales", "price_sales_ratio", "cash_flow", "price_cash_flow_ratio", "book_value",
    "price_book_ratio", "eps_most_recent_fy", "net_income", "net_margin", "return_on_equity",
    "return_on_assets", "employees", "outstanding_shares", "mkt_cap2", "next_earnings_date",
)
FUNDAMENTALS_FIRST = 9
FUNDAMENTALS_COUNT = 32
COMMUNITY_FIELDS = ("community_rating", "outperform_votes", "underperform_votes", "total_votes")
COMMUNITY_CELLS = (2, 5, 8, 11)
MAX_COMPETITORS = 25

SNAPSHOT_COLUMNS = (
    ("date", "ticker") + QUOTE_FIELDS + FUNDAMENTAL_FIELDS + COMMUNITY_FIELDS + ("number_of_competitors", "page_id")
)


def _latest_per(df: DataFrame, keys, order) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


# ---------------------------------------------------------------------------
# Profile pages
# ---------------------------------------------------------------------------

def profile_pages(pages: DataFrame) -> DataFrame:
    """Profile pages fetched with status 200, with their parsed blocks."""
    return parse_profiles(pages.where((F.col("page_kind") == "profile") & (F.col("http_status") == 200)))


def _quote_ok() -> Column:
    return F.col("price_updated").isNotNull() & F.coalesce(F.size("quote") >= len(QUOTE_FIELDS), F.lit(False))


def _fundamentals_ok() -> Column:
    return F.coalesce(F.size("fundamentals") == FUNDAMENTALS_COUNT, F.lit(False))


def _community_ok() -> Column:
    return F.coalesce(F.size("cells") >= max(COMMUNITY_CELLS) + 1, F.lit(False))


def _quote_columns() -> list[Column]:
    return [
        F.split_part(F.col("price_updated"), F.lit(" "), F.lit(3)).alias("as_of"),
        *[keep_chars(F.col("quote")[i], r"\d.").alias(name) for i, name in enumerate(QUOTE_FIELDS)],
    ]


def _fundamental_columns() -> list[Column]:
    return [
        keep_chars(F.col("fundamentals")[FUNDAMENTALS_FIRST + i], r"\d.()\-").alias(name)
        for i, name in enumerate(FUNDAMENTAL_FIELDS)
    ]


def _community_columns() -> list[Column]:
    return [keep_chars(F.col("cells")[i], r"\d.").alias(name) for i, name in zip(COMMUNITY_CELLS, COMMUNITY_FIELDS)]


def _competitors() -> Column:
    """Names under the answer to the first 'Who are some of' question after the first question."""
    later = F.slice(F.col("questions"), 2, 1_000_000)
    asked = F.filter(later, lambda q: q["text"].startswith("Who are some of"))
    number = F.regexp_extract(F.get(asked, 0)["id"], r"(\d+)$", 1)
    answer = F.when(number != "", F.col("answers")[F.concat(F.lit("answer"), number)])
    names = F.transform(F.coalesce(answer, F.array().cast("array<string>")), strip)
    return F.slice(names, 1, MAX_COMPETITORS)


def quote_extract(pages: DataFrame) -> DataFrame:
    p = profile_pages(pages)
    return p.where(_quote_ok()).select("page_id", "ticker", *_quote_columns())


def fundamentals_extract(pages: DataFrame) -> DataFrame:
    p = profile_pages(pages)
    return p.where(_fundamentals_ok()).select("page_id", "ticker", *_fundamental_columns())


def community_rating_extract(pages: DataFrame) -> DataFrame:
    p = profile_pages(pages)
    return p.where(_community_ok()).select("page_id", "ticker", *_community_columns())


def competitors_extract(pages: DataFrame) -> DataFrame:
    p = profile_pages(pages)
    return p.select("page_id", "ticker", _competitors().alias("competitors")).select(
        "page_id", "ticker", "competitors", F.size("competitors").cast("int").alias("number_of_competitors")
    )


def _snapshot_accepted() -> Column:
    return _quote_ok() & _fundamentals_ok() & _community_ok()


def company_snapshot(pages: DataFrame) -> DataFrame:
    """35-column snapshot per profile page accepted by every extract, in stored order."""
    p = profile_pages(pages).where(_snapshot_accepted())
    wide = p.select(
        "page_id", "ticker", *_quote_columns(), *_fundamental_columns(), *_community_columns(),
        F.size(_competitors()).cast("int").alias("number_of_competitors"),
    )
    return wide.withColumnRenamed("as_of", "date").select(*SNAPSHOT_COLUMNS)


def written_profiles(pages: DataFrame) -> DataFrame:
    """``profile_pages`` that have markup; the blank ones hold no blocks."""
    return profile_pages(pages.where(~is_blank("html")))


def company_page_rejects(pages: DataFrame, profiles: DataFrame | None = None) -> DataFrame:
    """Company pages ingestion cannot use: bad status, blank page, or profile layout.

    Summary pages are never rejected for lacking a keyword. Only profile
    pages with status 200 and markup are parsed, unless ``profiles`` holds
    these ``written_profiles`` already.
    """
    parse_me = (F.col("page_kind") == "profile") & (F.col("http_status") == 200) & ~is_blank("html")
    parsed = written_profiles(pages) if profiles is None else profiles
    layout = parsed.where(~_snapshot_accepted()).select("page_id", "ticker", F.lit("layout").alias("reason"))
    plain = pages.where(~parse_me).select(
        "page_id", "ticker",
        F.when(F.coalesce(F.col("http_status") != 200, F.lit(True)), F.lit("http_status"))
        .when(is_blank("html"), F.lit("empty_body")).alias("reason"),
    ).where(F.col("reason").isNotNull())
    return plain.unionByName(layout)


# -- typed values ----------------------------------------------------------------

_MAGNITUDE = {"million": 1e6, "billion": 1e9, "trillion": 1e12}
_NUMBER = r"(-?\d+(?:\.\d+)?)"


def typed_number(text: Column) -> Column:
    """A figure read with sign and magnitude: '$4.50 billion' gives 4.5e9, '-1.2%' gives -1.2.

    Commas and '$' are ignored; text holding no number gives NULL.
    """
    plain = F.regexp_replace(text, r"[,$]", "")
    digits = F.regexp_extract(plain, _NUMBER, 1)
    word = F.lower(F.regexp_extract(plain, _NUMBER + r"\s*(?i)(million|billion|trillion)\b", 2))
    scale = F.coalesce(
        F.create_map(*[x for k, v in _MAGNITUDE.items() for x in (F.lit(k), F.lit(v))])[word], F.lit(1.0)
    )
    return F.when(digits != "", digits.try_cast("double") * scale)


def company_snapshot_typed(pages: DataFrame) -> DataFrame:
    """Snapshot figures typed from the raw element text: sign, magnitude, percent kept."""
    return typed_snapshots(profile_pages(pages))


def typed_snapshots(profiles: DataFrame) -> DataFrame:
    """``company_snapshot_typed`` of pages that are parsed already."""
    p = profiles.where(_snapshot_accepted())
    q = [typed_number(F.col("quote")[i]) for i in range(len(QUOTE_FIELDS))]
    cells = [F.col("cells")[i] for i in COMMUNITY_CELLS]
    return p.select(
        "page_id",
        "ticker",
        F.try_to_date(F.regexp_extract("price_updated", r"(\d{1,2}/\d{1,2}/\d{4})", 1), "M/d/yyyy").alias("as_of_date"),
        F.round(q[0]).cast("bigint").alias("volume"),
        F.round(q[1]).cast("bigint").alias("avg_volume"),
        q[2].alias("mkt_cap"),
        q[3].alias("pe_ratio"),
        q[4].alias("dividend_yield"),
        q[5].alias("beta"),
        typed_number(cells[0]).alias("community_rating"),
        F.round(typed_number(cells[1])).cast("bigint").alias("outperform_votes"),
        F.round(typed_number(cells[2])).cast("bigint").alias("underperform_votes"),
        F.round(typed_number(cells[3])).cast("bigint").alias("total_votes"),
        F.size(_competitors()).cast("int").alias("number_of_competitors"),
        "fetched_at",
    )


LATEST_SNAPSHOT_COLUMNS = (
    "ticker", "page_id", "fetched_at", "as_of_date", "volume", "avg_volume", "mkt_cap", "pe_ratio",
    "dividend_yield", "beta", "community_rating", "total_votes", "number_of_competitors",
)


def company_snapshot_latest(typed: DataFrame) -> DataFrame:
    """Newest accepted snapshot per ticker (latest fetch, then largest page id)."""
    best = F.max_by(F.struct(*[c for c in LATEST_SNAPSHOT_COLUMNS if c != "ticker"]),
                    F.struct("fetched_at", "page_id")).alias("s")
    return typed.groupBy("ticker").agg(best).select("ticker", "s.*").select(*LATEST_SNAPSHOT_COLUMNS)


def latest_fundamentals(pages: DataFrame) -> DataFrame:
    """Fundamentals as text from the newest accepted profile page of each ticker."""
    p = profile_pages(pages).where(_snapshot_accepted()).select("page_id", "ticker", "fetched_at", *_fundamental_columns())
    return _latest_per(p, ["ticker"], ["fetched_at", "page_id"])


def latest_competitors(pages: DataFrame) -> DataFrame:
    """The ``competitors`` named on the newest profile page of each ticker, an empty list when it names none."""
    p = profile_pages(pages).select("page_id", "ticker", "fetched_at", _competitors().alias("competitors"))
    return _latest_per(p, ["ticker"], ["fetched_at", "page_id"]).select("ticker", "competitors")


# ---------------------------------------------------------------------------
# Summary pages
# ---------------------------------------------------------------------------

def industry_classify(pages: DataFrame, keywords=INDUSTRY_KEYWORDS) -> DataFrame:
    """Industry of each ticker from its latest summary page: first keyword by priority.

    A keyword counts when it occurs case-sensitively in the raw markup at its
    third character or later. No occurrence gives NULL.
    """
    summaries = pages.where((F.col("page_kind") == "summary") & (F.col("http_status") == 200))
    label = F.coalesce(*[F.when(F.locate(k, F.col("html"), 3) > 0, F.lit(k)) for k in keywords])
    # Label each page where it lies, so only the label (not the markup) is shuffled.
    labelled = summaries.select("ticker", "page_id", "fetched_at", label.alias("industry"))
    latest = F.max_by(F.struct("industry", "page_id", "fetched_at"), F.struct("fetched_at", "page_id")).alias("l")
    return labelled.groupBy("ticker").agg(latest).select("ticker", "l.industry", "l.page_id", "l.fetched_at")


INDUSTRY_CLASSIFY_SQL = f"""
WITH summaries AS (
  SELECT ticker, page_id, fetched_at,
         CASE {" ".join(f"WHEN strpos(substr(html, 3), '{k}') > 0 THEN '{k}'" for k in INDUSTRY_KEYWORDS)} END AS industry
  FROM company_pages WHERE page_kind = 'summary' AND http_status = 200)
SELECT ticker, industry, page_id FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY fetched_at DESC, page_id DESC) AS rn FROM summaries)
WHERE rn = 1
"""


# ---------------------------------------------------------------------------
# Listing pages
# ---------------------------------------------------------------------------

def parsed_listings(listing_pages: DataFrame) -> DataFrame:
    return parse_listings(listing_pages)


def listing_rejects(listing_pages: DataFrame) -> DataFrame:
    """Listing pages without a table R1 ('layout') or without markup ('empty_body')."""
    parsed = parse_listings(listing_pages.where(~is_blank("html")), carry=("page_id",))
    layout = parsed.where(F.col("rows").isNull()).select("page_id", F.lit("layout").alias("reason"))
    empty = listing_pages.where(is_blank("html")).select("page_id", F.lit("empty_body").alias("reason"))
    return empty.unionByName(layout)


def listing_extract(listing_pages: DataFrame) -> DataFrame:
    """One row per data row of each page's table R1, numbered from 1."""
    parsed = parsed_listings(listing_pages)
    return listing_rows(parsed).select("page_id", "row_no", "letter", "ticker", "company_name")


def listing_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("rows").isNotNull()).select(
        "page_id", "url", "letter", "page_no", "fetched_at", F.posexplode("rows").alias("i", "r")
    ).select(
        "page_id", "url", "letter", "page_no", "fetched_at",
        (F.col("i") + 1).cast("int").alias("row_no"),
        F.col("r.ticker").alias("ticker"),
        F.col("r.company_name").alias("company_name"),
    )


PAGER_LAST_LINK = 10


def listing_page_plan(listing_pages: DataFrame) -> DataFrame:
    """Every page of each letter to fetch, from the letter's latest usable first page.

    ``last`` is the first run of digits in pager link 10; pages run from 0 to
    ``last - 1``, the final page included.
    """
    first_pages = listing_pages.where(F.col("page_no") == 0)
    parsed = parsed_listings(first_pages).where(F.coalesce(F.size("pager") > PAGER_LAST_LINK, F.lit(False)))
    latest = _latest_per(parsed, ["letter"], ["fetched_at", "page_id"])
    last = F.regexp_extract(F.col("pager")[PAGER_LAST_LINK], r"(\d+)", 1).try_cast("int")
    with_last = latest.select("letter", last.alias("last_page")).where(F.col("last_page") >= 1)
    return with_last.select(
        "letter", F.explode(F.sequence(F.lit(0), F.col("last_page") - 1)).alias("page_no"), "last_page"
    ).select("letter", F.col("page_no").cast("int"), F.col("last_page").cast("int"))


def listing_plan_rejects(listing_pages: DataFrame) -> DataFrame:
    """Letters whose first page never had a usable pager."""
    plan_letters = listing_page_plan(listing_pages).select("letter").distinct()
    letters = listing_pages.select("letter").distinct()
    return letters.join(plan_letters, "letter", "left_anti").select("letter", F.lit("no_pager").alias("reason"))


def universe_refresh(symbols: DataFrame, listing_pages: DataFrame) -> DataFrame:
    """Stored symbols merged with the symbols on the latest fetch of each listing page."""
    rows = listing_rows(parsed_listings(listing_pages))
    latest_fetch = rows.select("url", "page_id", "fetched_at").distinct()
    latest_fetch = _latest_per(latest_fetch, ["url"], ["fetched_at", "page_id"]).select("page_id")
    listed = rows.join(latest_fetch, "page_id").where(F.col("ticker").isNotNull())
    listed = listed.groupBy(F.col("ticker").alias("symbol")).agg(
        F.max_by("company_name", F.struct("fetched_at", "page_id", "row_no")).alias("listed_name"),
        F.lit(True).alias("on_list"),
    )
    stored = symbols.groupBy("symbol").agg(
        F.max_by(F.struct("company_name", "exchange", "listed_on", "delisted_on"), "company_name").alias("s")
    )
    merged = stored.join(listed, "symbol", "full_outer")
    return merged.select(
        "symbol",
        F.when(F.col("on_list"), F.col("listed_name")).otherwise(F.col("s.company_name")).alias("company_name"),
        F.col("s.exchange").alias("exchange"),
        F.col("s.listed_on").alias("listed_on"),
        F.col("s.delisted_on").alias("delisted_on"),
        F.col("s").isNull().alias("is_new"),
        F.coalesce(F.col("on_list"), F.lit(False)).alias("is_listed"),
    )
