"""Financial statements: records, long items, latest values and wide tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LATEST_KEY = ("ticker", "kind", "period_date", "item")

# Columns of the wide tables: the cleaned item names that each kind of statement usually reports.
STATEMENT_COLUMNS = {
    "income": (
        "Revenue", "RevenueGrowth", "CostofRevenue", "GrossProfit", "GrossMargin", "RDExpenses", "SGAExpense",
        "OperatingExpenses", "OperatingIncome", "InterestExpense", "EarningsbeforeTax", "IncomeTaxExpense",
        "NetIncome", "EPS", "EPSDiluted", "DividendperShare",
    ),
    "balance-sheet": (
        "Cashandcashequivalents", "Shortterminvestments", "Receivables", "Inventories", "Totalcurrentassets",
        "PropertyPlantEquipmentNet", "GoodwillandIntangibleAssets", "Totalassets", "Payables", "Shorttermdebt",
        "Totalcurrentliabilities", "Longtermdebt", "Totaldebt", "Totalliabilities", "Totalshareholdersequity",
    ),
    "cash-flow": (
        "DepreciationAmortization", "Stockbasedcompensation", "OperatingCashFlow", "CapitalExpenditure",
        "Acquisitionsanddisposals", "InvestingCashflow", "Issuancerepaymentofdebt", "Dividendpayments",
        "FinancingCashFlow", "NetcashflowChangeincash", "FreeCashFlow",
    ),
}


def statement_latest(items: DataFrame) -> DataFrame:
    """Current value per (ticker, kind, period_date, item).

    The row from the latest fetch wins (``fetched_at``, then the largest
    ``payload_id``, then the smallest ``position``); its value is taken even
    when NULL, so a later blank overrides an earlier number.
    """
    dated = items.where(F.col("period_date").isNotNull())
    order = F.struct(F.col("fetched_at"), F.col("payload_id"), (-F.col("position")).alias("neg_position"))
    winner = F.max_by(F.struct("value", "payload_id", "fetched_at", "position"), order).alias("w")
    return dated.groupBy(*LATEST_KEY).agg(winner).select(
        *LATEST_KEY, F.col("w.value").alias("value"), F.col("w.payload_id").alias("payload_id"),
        F.col("w.fetched_at").alias("fetched_at"), F.col("w.position").alias("position"),
    )


def statement_table(latest: DataFrame, kind: str | None = None, items=None) -> DataFrame:
    """Wide statement table: a row per (ticker, kind, period_date), a column per usual item.

    ``kind`` restricts it to one statement kind (and drops the ``kind``
    column); by default every kind is kept. ``items`` names the columns
    (default: ``STATEMENT_COLUMNS`` of the kind or of all kinds), NULL where
    a statement lacks the item. Whatever else was reported is in the map
    ``other_items``, however many items there are.
    """
    rows = latest if kind is None else latest.where(F.col("kind") == kind)
    if items is None:
        kinds = STATEMENT_COLUMNS if kind is None else [kind]
        items = [item for k in kinds for item in STATEMENT_COLUMNS[k]]
    keys = ["ticker", "period_date"] if kind is not None else ["ticker", "kind", "period_date"]
    columns = [F.max(F.when(F.col("item") == item, F.col("value"))).alias(item) for item in items]
    other = F.when(~F.col("item").isin(*items), F.struct("item", "value"))
    return rows.groupBy(*keys).agg(*columns, F.map_from_entries(F.collect_list(other)).alias("other_items"))


def trailing_fundamentals(latest: DataFrame, longest_span: int = 300) -> DataFrame:
    """Trailing-year results per ticker and income statement, with two ratios in percent and as a quotient.

    A year is the statement's date and the ticker's three earlier income dates,
    the first of them at most ``longest_span`` days before it; other dates give no
    row. A sum is null when one of its four values is missing, and a ratio when
    a part is null or its divisor 0.
    """

    def reported(kind: str, item: str):
        return F.max(F.when((F.col("kind") == kind) & (F.col("item") == item), F.col("value")))

    dates = latest.groupBy("ticker", "period_date").agg(
        F.bool_or(F.col("kind") == "income").alias("is_income"),
        reported("income", "Revenue").alias("revenue"),
        reported("income", "NetIncome").alias("net_income"),
        reported("cash-flow", "FreeCashFlow").alias("free_cash_flow"),
        reported("balance-sheet", "Totaldebt").alias("total_debt"),
        reported("balance-sheet", "Totalshareholdersequity").alias("equity"),
    ).where("is_income")
    by_date = Window.partitionBy("ticker").orderBy("period_date")
    year = by_date.rowsBetween(-3, 0)

    def total(column: str):
        return F.when(F.count(column).over(year) == 4, F.sum(column).over(year)).alias(f"{column}_ttm")

    years = dates.select(
        "ticker", "period_date", total("revenue"), total("net_income"), total("free_cash_flow"), "total_debt", "equity",
        F.lag("period_date", 3).over(by_date).alias("first_date"),
    ).where(F.datediff("period_date", "first_date") <= longest_span)
    return years.select(
        "ticker", "period_date", "revenue_ttm", "net_income_ttm", "free_cash_flow_ttm",
        (F.try_divide("net_income_ttm", "revenue_ttm") * 100).alias("net_margin"),
        "total_debt", "equity", F.try_divide("total_debt", "equity").alias("debt_equity"),
    )
