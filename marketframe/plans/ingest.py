"""Ingest jobs: fetched payloads become stored tables; unusable inputs are listed.

Each job keeps good rows moving and writes rejects to their own stored
table, so one bad payload never stops a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.operators import bars as bar_ops
from marketframe.operators import merge, sectors, statements
from marketframe.plans.analytics import clean_bars as stored_clean_bars
from marketframe.sources import payloads as P
from marketframe.sources.store import loads, scoped, stored
from marketframe.sources.tables import read_table
from marketframe.streaming.keyed_ingest import quarantine

BAR_TABLE = "bars"
QUARANTINE = "quarantine"


def _price_outcomes(spark: SparkSession, tables: str) -> DataFrame:
    return P.price_payload_outcomes(read_table(spark, tables, "price_payloads"))


def _quarantine(spark: SparkSession, tables: str, rejects: DataFrame) -> None:
    """Add reject rows to the quarantine of these inputs, each record and position once."""
    quarantine(rejects, scoped(QUARANTINE, tables))


# -- daily bars ---------------------------------------------------------------

def bar_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Parse price payloads, quarantine unusable ones, append the bars to the bar table.

    Returns the appended bars, read back from storage.
    """
    outcomes = _price_outcomes(spark, tables)
    _quarantine(spark, tables, P.payload_rejects(outcomes, "price_payloads", "payload_id"))
    return stored(P.price_bars(outcomes), BAR_TABLE)


def payload_batch(spark: SparkSession, tables: str) -> DataFrame:
    """Parsed payload bars reduced to one per key: latest fetch, then largest payload id."""
    return merge.latest_per_key(P.price_bars(_price_outcomes(spark, tables)))


def append_table(spark: SparkSession, tables: str) -> DataFrame:
    """The clean bars of the feed, plus payload bars of keys that it lacks.

    The feed itself is never copied: only new keys are written, and a key that an
    earlier run has written keeps its values, so a rerun writes no rows.
    """
    feed = stored_clean_bars(spark, tables).select(*merge.STORED_BAR_COLUMNS)
    batch = payload_batch(spark, tables).select(*merge.STORED_BAR_COLUMNS)
    table = scoped("appended_bars", tables)
    appended = append_batch(feed, batch, table)
    return feed.withColumn("origin", F.lit("stored")).unionByName(
        merge.append_new_keys(feed, appended).withColumn("origin", F.lit("appended")))


def append_batch(feed: DataFrame, batch: DataFrame, table: str) -> DataFrame:
    """Append to ``table`` the rows of ``batch`` whose key neither it nor ``feed`` has; returns all its rows."""
    spark, columns = batch.sparkSession, batch.columns
    earlier = loads(spark, table, batch.schema).select(*columns)
    stored(merge.append_new_keys(earlier, merge.append_new_keys(feed, batch)), table)
    return loads(spark, table, batch.schema).select(*columns)


BAR_INGEST_SQL = P.PRICE_BARS_SQL

_BATCH_SQL = f"""
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticker, bar_date
                                            ORDER BY fetched_at DESC, payload_id DESC) AS rn
               FROM ({P.PRICE_BARS_SQL})) WHERE rn = 1
"""

_STORED_SQL = f"""
SELECT ticker, bar_date, open, high, low, close, adjusted_close, volume, dividend_amount,
       split_coefficient, fetched_at FROM ({bar_ops.CLEAN_BARS_SQL})
"""

APPEND_TABLE_SQL = f"""
WITH stored AS ({_STORED_SQL}), batch AS ({_BATCH_SQL})
SELECT *, 'stored' AS origin FROM stored
UNION ALL
SELECT b.ticker, b.bar_date, b.open, b.high, b.low, b.close, b.adjusted_close, b.volume, b.dividend_amount,
       b.split_coefficient, b.fetched_at, 'appended' AS origin
FROM batch b ANTI JOIN stored s ON s.ticker = b.ticker AND s.bar_date = b.bar_date
"""

BAR_UPSERT_SQL = f"""
WITH cand AS (
  SELECT *, 0 AS from_payload, CAST(NULL AS BIGINT) AS payload_id, 'feed' AS source FROM ({_STORED_SQL})
  UNION ALL
  SELECT ticker, bar_date, open, high, low, close, adjusted_close, volume, dividend_amount, split_coefficient,
         fetched_at, 1, payload_id, 'payload' FROM ({P.PRICE_BARS_SQL})
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, bar_date
                               ORDER BY fetched_at DESC, from_payload DESC, payload_id DESC NULLS LAST) AS rn
  FROM cand)
SELECT ticker, bar_date,
       CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
       CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
       CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
       CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
       CASE WHEN isnan(adjusted_close) THEN NULL ELSE adjusted_close END AS adjusted_close,
       volume,
       CASE WHEN isnan(dividend_amount) THEN NULL ELSE dividend_amount END AS dividend_amount,
       CASE WHEN isnan(split_coefficient) THEN NULL ELSE split_coefficient END AS split_coefficient,
       fetched_at, source
FROM ranked WHERE rn = 1
"""


def parsed_prices(spark: SparkSession, tables: str) -> DataFrame:
    """Bars and rejects of all price payloads, stored for the jobs that need them."""
    return stored(P.price_rows(_price_outcomes(spark, tables)), scoped("parsed_prices", tables))


def bar_upsert(spark: SparkSession, tables: str, prices: DataFrame | None = None) -> DataFrame:
    """Merge payload bars into the clean feed, newest fetch winning; store the merge.

    The merged table is written as the new version of the stored bar table.
    ``prices`` are the payloads' rows if they are parsed already.
    """
    prices = parsed_prices(spark, tables) if prices is None else prices
    _quarantine(spark, tables, P.payload_rejects(prices, "price_payloads", "payload_id"))
    merged = merge.upsert_bars(stored_clean_bars(spark, tables), P.usable_bars(prices))
    return stored(merged, "merged_bars")


# -- sector performance -------------------------------------------------------

SECTOR_COLUMNS = ("snapshot_id", "snapshot_date", "sector") + tuple(P.SECTOR_HORIZONS.values())


def sector_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """One row per usable snapshot and sector, appended to the sector table."""
    outcomes = P.sector_payload_outcomes(read_table(spark, tables, "sector_payloads"))
    _quarantine(spark, tables, P.payload_rejects(outcomes, "sector_payloads", "snapshot_id", F.lit(None)))
    rows = P.sector_rows(outcomes).select(*SECTOR_COLUMNS)
    return stored(rows, "sector_performance")


def sector_snapshot_latest(spark: SparkSession, tables: str) -> DataFrame:
    """Current performance per sector: the newest usable snapshot naming it."""
    outcomes = P.sector_payload_outcomes(read_table(spark, tables, "sector_payloads"))
    return sectors.sector_snapshot_latest(P.sector_rows(outcomes))


# -- statements ---------------------------------------------------------------

def _statement_records(spark: SparkSession, tables: str) -> DataFrame:
    return P.statement_records(P.statement_outcomes(read_table(spark, tables, "statement_payloads")))


SECTOR_SNAPSHOT_SQL = P.SECTOR_ROWS_SQL
STATEMENT_ITEMS_SQL = P.STATEMENT_ITEMS_SQL
STATEMENT_FLATTEN_SQL = P.STATEMENT_FLATTEN_SQL

STATEMENT_LATEST_SQL = f"""
SELECT ticker, kind, period_date, item, value, payload_id FROM (
  SELECT i.*, row_number() OVER (PARTITION BY i.ticker, i.kind, i.period_date, i.item
                                 ORDER BY p.fetched_at DESC, i.payload_id DESC, i.position) AS rn
  FROM ({P.STATEMENT_ITEMS_SQL}) i JOIN (SELECT payload_id, fetched_at FROM statement_payloads) p
    ON p.payload_id = i.payload_id
  WHERE period_date IS NOT NULL) WHERE rn = 1
"""


TRAILING_FUNDAMENTALS_SQL = f"""
WITH latest AS ({STATEMENT_LATEST_SQL}),
income AS (
  SELECT ticker, period_date, max(value) FILTER (WHERE item = 'Revenue') AS revenue, max(value) FILTER (WHERE item = 'NetIncome') AS net_income
  FROM latest WHERE kind = 'income' GROUP BY ticker, period_date),
cash AS (SELECT ticker, period_date, value AS free_cash_flow FROM latest WHERE kind = 'cash-flow' AND item = 'FreeCashFlow'),
debt AS (SELECT ticker, period_date, value AS total_debt FROM latest WHERE kind = 'balance-sheet' AND item = 'Totaldebt'),
equity AS (SELECT ticker, period_date, value AS equity FROM latest WHERE kind = 'balance-sheet' AND item = 'Totalshareholdersequity'),
numbered AS (
  SELECT i.*, free_cash_flow, row_number() OVER (PARTITION BY ticker ORDER BY period_date) AS n
  FROM income i LEFT JOIN cash USING (ticker, period_date)),
years AS (
  SELECT a.ticker, a.period_date,
         CASE WHEN count(b.revenue) = 4 THEN sum(b.revenue) END AS revenue_ttm,
         CASE WHEN count(b.net_income) = 4 THEN sum(b.net_income) END AS net_income_ttm,
         CASE WHEN count(b.free_cash_flow) = 4 THEN sum(b.free_cash_flow) END AS free_cash_flow_ttm
  FROM numbered a JOIN numbered b ON b.ticker = a.ticker AND b.n BETWEEN a.n - 3 AND a.n
  GROUP BY a.ticker, a.period_date
  HAVING count(*) = 4 AND date_diff('day', min(b.period_date), a.period_date) <= 300)
SELECT ticker, period_date, revenue_ttm, net_income_ttm, free_cash_flow_ttm,
       net_income_ttm / nullif(revenue_ttm, 0) * 100 AS net_margin, total_debt, equity, total_debt / nullif(equity, 0) AS debt_equity
FROM years LEFT JOIN debt USING (ticker, period_date) LEFT JOIN equity USING (ticker, period_date)
"""


def statement_flatten(spark: SparkSession, tables: str) -> DataFrame:
    return _statement_records(spark, tables).drop("fetched_at")


def statement_items(spark: SparkSession, tables: str) -> DataFrame:
    """Long line items; records whose cleaned names collide go to the quarantine."""
    records = _statement_records(spark, tables)
    _quarantine(spark, tables, P.statement_collision_rejects(records))
    return P.statement_item_rows(records).drop("fetched_at")


def parsed_statements(spark: SparkSession, tables: str) -> DataFrame:
    """Records and rejects of all statement payloads, stored for the jobs that need them."""
    outcomes = P.statement_outcomes(read_table(spark, tables, "statement_payloads"))
    return stored(P.statement_rows(outcomes), scoped("parsed_statements", tables))


def _latest(spark: SparkSession, tables: str, parsed: DataFrame | None = None) -> DataFrame:
    records = _statement_records(spark, tables) if parsed is None else P.usable_records(parsed)
    return statements.statement_latest(P.statement_item_rows(records))


def statement_latest(spark: SparkSession, tables: str) -> DataFrame:
    """Latest value per ticker, kind, period and item, added to the stored statements.

    The newest row of each key counts there; only keys of the current payloads are returned.
    """
    return stored(_latest(spark, tables), scoped("statements", tables)).select("ticker", "kind", "period_date", "item", "value", "payload_id")


def statement_table(spark: SparkSession, tables: str, kind: str | None = None) -> DataFrame:
    """Wide statements of every kind (or of one ``kind``), latest values."""
    return statements.statement_table(_latest(spark, tables), kind)


def income_statements(spark: SparkSession, tables: str) -> DataFrame:
    """Wide income statements, a row per ticker and period."""
    return statement_table(spark, tables, "income")


def balance_sheets(spark: SparkSession, tables: str) -> DataFrame:
    """Wide balance sheets, a row per ticker and period."""
    return statement_table(spark, tables, "balance-sheet")


def cash_flow_statements(spark: SparkSession, tables: str) -> DataFrame:
    """Wide cash-flow statements, a row per ticker and period."""
    return statement_table(spark, tables, "cash-flow")


def trailing_fundamentals(spark: SparkSession, tables: str, parsed: DataFrame | None = None) -> DataFrame:
    """Trailing-year revenue, net income, free cash flow and ratios per ticker and income statement.

    ``parsed`` are the statement payloads' rows if they are parsed already.
    """
    return statements.trailing_fundamentals(_latest(spark, tables, parsed))
