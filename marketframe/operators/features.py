"""Growth features per ticker: nested-lookback growth, its trend, a price
summary over the lookback and threshold counts.

Definitions, for ``weeks`` of five trading days:

* step ``s = 5 * weeks // 10``, periods ``P = (5 * weeks - 1) // s``,
  lookback ``L = P * s`` (52 weeks: s = 26, P = 9, L = 234).
* Rank each ticker's clean bars newest first; ``c[r]`` is the close at
  rank ``r`` and ``n`` the number of bars.
* Period growth ``g[k] = (c[2] / c[min(s k, n)] - 1) * 100``, k = 1..P. All
  periods share the anchor ``c[2]``, the second-newest close, and a short
  history repeats its oldest close in the later periods.
* Trend: least squares with intercept of ``g[k]`` on ``k - 1`` for
  k = 2..P (period 1 is left out of the fit but kept in the counts).
* Price summary over the non-NULL closes of ranks 1..min(L, n).

A ticker with fewer than two bars, or a NULL or zero anchor or boundary
close, is rejected with a reason instead of producing features.

Plan shape: one shuffle by ticker for the rank window; the window keeps
only ranks up to ``L`` (Spark applies it as a per-group limit before the
sort completes) and the per-ticker aggregate reuses the same partitioning,
so the whole feature job is a single exchange after cleaning. Since
``s k <= L`` for every period, ``c[min(s k, n)]`` only needs the kept rows:
it is the close at rank ``s k`` when that rank exists, else the oldest
kept close.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketframe.functions.numeric import pct_change
from marketframe.operators.bars import CLEAN_BARS_SQL
from marketframe.operators.pages import INDUSTRY_CLASSIFY_SQL

THRESHOLDS = (0, 10, 25, 35, 45, 55)
FEATURE_COLUMNS = (
    "ticker",
    "r2",
    "mse",
    "coefficient",
    "current_price",
    "average_price",
    "min_price",
    "max_price",
    "total_growth",
    "variance",
    "total_periods",
) + tuple(f"periods_gt_{t}" for t in THRESHOLDS)


@dataclass(frozen=True)
class GrowthSpec:
    """Step, period count and lookback derived from a number of weeks."""

    weeks: int = 52
    anchor_rank: int = 2

    def __post_init__(self):
        if self.weeks < 4:
            raise ValueError("weeks must be at least 4, or no growth period has two bars")

    @property
    def step(self) -> int:
        return (5 * self.weeks) // 10

    @property
    def periods(self) -> int:
        return (5 * self.weeks - 1) // self.step

    @property
    def lookback(self) -> int:
        return self.periods * self.step


def recent_bars(clean: DataFrame, lookback: int = 234) -> DataFrame:
    """Each ticker's newest ``lookback`` clean bars, ranked newest first from 1.

    NULL closes keep their rank.
    """
    w = Window.partitionBy("ticker").orderBy(F.col("bar_date").desc())
    return (
        clean.select("ticker", "bar_date", "close")
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= lookback)
        .select("ticker", F.col("rank").cast("int").alias("rank"), "bar_date", "close")
    )


def recent_bars_sql(lookback: int = 234) -> str:
    return f"""
WITH clean_bars AS ({CLEAN_BARS_SQL})
SELECT ticker, CAST(rank AS INTEGER) AS rank, bar_date, close FROM (
  SELECT ticker, bar_date, close, row_number() OVER (PARTITION BY ticker ORDER BY bar_date DESC) AS rank
  FROM clean_bars) WHERE rank <= {lookback}
"""


RECENT_BARS_SQL = recent_bars_sql()


def _close_at(rank: int) -> Column:
    return F.max(F.when(F.col("rank") == rank, F.col("close")))


def lookback_summary(recent: DataFrame, spec: GrowthSpec = GrowthSpec()) -> DataFrame:
    """Per-ticker aggregate of the ranked lookback rows.

    Carries everything the feature outputs need: the anchor, the closes at
    period boundaries, the oldest kept close, the number of kept rows and
    the price statistics.
    """
    s, P = spec.step, spec.periods
    aggs = [
        _close_at(1).alias("c_first"),
        _close_at(spec.anchor_rank).alias("c_anchor"),
        F.max("rank").alias("kept"),
        F.max_by("close", "rank").alias("c_oldest"),
        F.avg("close").alias("average_price"),
        F.min("close").alias("min_price"),
        F.max("close").alias("max_price"),
        F.var_pop("close").alias("variance"),
    ] + [_close_at(s * k).alias(f"b{k}") for k in range(1, P + 1)]
    summary = recent.groupBy("ticker").agg(*aggs)
    boundaries = [
        F.when(F.col("kept") >= s * k, F.col(f"b{k}")).otherwise(F.col("c_oldest"))
        for k in range(1, P + 1)
    ]
    return summary.select(
        "ticker",
        "c_first",
        "c_anchor",
        "kept",
        "c_oldest",
        "average_price",
        "min_price",
        "max_price",
        "variance",
        F.array(*boundaries).alias("boundaries"),
    )


def _rejection(spec: GrowthSpec) -> Column:
    b = F.col("boundaries")
    any_null = F.exists(b, lambda x: x.isNull())
    any_zero = F.exists(b, lambda x: x == 0)
    return (
        F.when(F.col("kept") < spec.anchor_rank, F.lit("too_few_bars"))
        .when(F.col("c_anchor").isNull(), F.lit("null_anchor_close"))
        .when(F.col("c_anchor") == 0, F.lit("zero_anchor_close"))
        .when(any_null, F.lit("null_boundary_close"))
        .when(any_zero, F.lit("zero_boundary_close"))
    )


def _growth(spec: GrowthSpec) -> list[Column]:
    return [pct_change(F.col("c_anchor"), F.col("boundaries")[k]) for k in range(spec.periods)]


def _trend(g: list[Column]) -> tuple[Column, Column, Column]:
    """Slope, R squared and MSE of the least-squares line through (k - 1, g[k]), k >= 2."""
    ys = g[1:]
    m = len(ys)
    xs = [float(k) for k in range(1, m + 1)]
    xbar = sum(xs) / m
    sxx = sum((x - xbar) ** 2 for x in xs)
    ybar = sum(ys, F.lit(0.0)) / F.lit(float(m))
    sxy = sum((F.lit(x - xbar) * y for x, y in zip(xs, ys)), F.lit(0.0))
    syy = sum(((y - ybar) * (y - ybar) for y in ys), F.lit(0.0))
    flat = F.greatest(*ys) == F.least(*ys)
    slope = sxy / F.lit(sxx)
    r2 = F.when(flat, F.lit(1.0)).otherwise(F.try_divide(sxy * sxy, F.lit(sxx) * syy))
    resid = F.when(flat, F.lit(0.0)).otherwise(syy - sxy * sxy / F.lit(sxx))
    mse = F.greatest(F.lit(0.0), resid / F.lit(float(m)))
    return slope, r2, mse


def growth_columns(spec: GrowthSpec) -> tuple[Column, list[Column], Column, Column, Column]:
    """Reject reason, period growths, slope, R squared and MSE over the columns ``kept``, ``c_anchor`` and ``boundaries``."""
    growth = _growth(spec)
    return _rejection(spec), growth, *_trend(growth)


def scored_tickers(clean: DataFrame, spec: GrowthSpec = GrowthSpec()) -> DataFrame:
    """Per ticker: rejection reason (NULL when accepted), growth array and features.

    The single plan behind every feature output, so one job can write the
    accepted features and the rejected tickers from one pass.
    """
    summary = lookback_summary(recent_bars(clean, spec.lookback), spec)
    g = _growth(spec)
    slope, r2, mse = _trend(g)
    counts = [
        sum((F.when(x > t, 1).otherwise(0) for x in g), F.lit(0)).cast("bigint").alias(f"periods_gt_{t}")
        for t in THRESHOLDS
    ]
    return summary.select(
        "ticker",
        _rejection(spec).alias("reason"),
        F.array(*g).alias("growth"),
        r2.alias("r2"),
        mse.alias("mse"),
        slope.alias("coefficient"),
        F.col("c_first").alias("current_price"),
        "average_price",
        "min_price",
        "max_price",
        g[-1].alias("total_growth"),
        "variance",
        F.lit(spec.periods).cast("bigint").alias("total_periods"),
        *counts,
    )


def growth_features(clean: DataFrame, weeks: int = 52) -> DataFrame:
    """One row of 16 growth measures per accepted ticker."""
    scored = scored_tickers(clean, GrowthSpec(weeks))
    return scored.where(F.col("reason").isNull()).select(*FEATURE_COLUMNS)


def growth_rejects(clean: DataFrame, weeks: int = 52) -> DataFrame:
    """Tickers left out of the features, with the reason."""
    scored = scored_tickers(clean, GrowthSpec(weeks))
    return scored.where(F.col("reason").isNotNull()).select("ticker", "reason")


def period_growth(clean: DataFrame, weeks: int = 52) -> DataFrame:
    """Long form of the period growth: (ticker, period, growth_pct), accepted tickers only."""
    scored = scored_tickers(clean, GrowthSpec(weeks))
    return scored.where(F.col("reason").isNull()).select(
        "ticker", F.posexplode("growth").alias("p", "growth_pct")
    ).select("ticker", (F.col("p") + 1).cast("int").alias("period"), "growth_pct")


def growth_trend(clean: DataFrame, weeks: int = 52) -> DataFrame:
    return growth_features(clean, weeks).select("ticker", "coefficient", "r2", "mse")


def growth_threshold_counts(clean: DataFrame, weeks: int = 52) -> DataFrame:
    return growth_features(clean, weeks).select(
        "ticker", "total_periods", *[f"periods_gt_{t}" for t in THRESHOLDS]
    )


def price_summary(clean: DataFrame, lookback: int = 234, anchor_rank: int = 2) -> DataFrame:
    """Latest, mean, min, max close, population variance and total growth over the lookback.

    Every ticker with bars gets a row; total growth is NULL when it cannot
    be computed.
    """
    recent = recent_bars(clean, lookback)
    s = recent.groupBy("ticker").agg(
        _close_at(1).alias("current_price"),
        _close_at(anchor_rank).alias("c_anchor"),
        F.max("rank").alias("kept"),
        F.max_by("close", "rank").alias("c_oldest"),
        F.avg("close").alias("average_price"),
        F.min("close").alias("min_price"),
        F.max("close").alias("max_price"),
        F.var_pop("close").alias("variance"),
    )
    total = F.when(F.col("kept") >= anchor_rank, pct_change("c_anchor", "c_oldest"))
    return s.select(
        "ticker", "current_price", "average_price", "min_price", "max_price", "variance",
        total.alias("total_growth"),
    )


# ---------------------------------------------------------------------------
# Expected results as DuckDB SQL, used by the tests for the feature outputs
# ---------------------------------------------------------------------------

def growth_features_sql(weeks: int = 52) -> str:
    spec = GrowthSpec(weeks)
    s, P, L = spec.step, spec.periods, spec.lookback
    bounds = ",\n       ".join(
        f"CASE WHEN kept >= {s * k} THEN max(close) FILTER (WHERE rank = {s * k}) ELSE arg_max_null(close, rank) END AS b{k}"
        for k in range(1, P + 1)
    )
    growth = ",\n       ".join(f"(c2 / b{k} - 1) * 100 AS g{k}" for k in range(1, P + 1))
    pts = " UNION ALL ".join(f"SELECT ticker, {k - 1} AS x, g{k} AS y FROM g" for k in range(2, P + 1))
    bad = " OR ".join(f"b{k} IS NULL OR b{k} = 0" for k in range(1, P + 1))
    counts = ",\n       ".join(
        "CAST(" + " + ".join(f"(CASE WHEN g{k} > {t} THEN 1 ELSE 0 END)" for k in range(1, P + 1)) + f" AS BIGINT) AS periods_gt_{t}"
        for t in THRESHOLDS
    )
    return f"""
WITH clean_bars AS ({CLEAN_BARS_SQL}),
recent AS (
  SELECT * FROM (SELECT ticker, bar_date, close,
                        row_number() OVER (PARTITION BY ticker ORDER BY bar_date DESC) AS rank
                 FROM clean_bars) WHERE rank <= {L}
),
s AS (
  SELECT ticker, max(rank) AS kept,
         max(close) FILTER (WHERE rank = 1) AS c1,
         max(close) FILTER (WHERE rank = 2) AS c2,
         avg(close) AS average_price, min(close) AS min_price, max(close) AS max_price,
         var_pop(close) AS variance,
         {bounds}
  FROM recent GROUP BY ticker
),
ok AS (SELECT * FROM s WHERE kept >= 2 AND c2 IS NOT NULL AND c2 <> 0 AND NOT ({bad})),
g AS (SELECT ticker, c1, average_price, min_price, max_price, variance, {growth} FROM ok),
fit AS (
  SELECT ticker, regr_slope(y, x) AS coefficient, regr_sxx(y, x) AS sxx, regr_sxy(y, x) AS sxy,
         regr_syy(y, x) AS syy, max(y) = min(y) AS flat, count(*) AS m
  FROM ({pts}) GROUP BY ticker
)
SELECT g.ticker,
       CASE WHEN flat THEN 1.0 ELSE sxy * sxy / (sxx * syy) END AS r2,
       CASE WHEN flat THEN 0.0 ELSE greatest(0.0, (syy - sxy * sxy / sxx) / m) END AS mse,
       sxy / sxx AS coefficient,
       c1 AS current_price, average_price, min_price, max_price, g{P} AS total_growth, variance,
       CAST({P} AS BIGINT) AS total_periods,
       {counts}
FROM g JOIN fit ON fit.ticker = g.ticker
"""


GROWTH_FEATURES_SQL = growth_features_sql(52)
GROWTH_FEATURES_13W_SQL = growth_features_sql(13)


def growth_rejects_sql(weeks: int = 52) -> str:
    """Tickers the feature job refuses, first failing rule named."""
    P = GrowthSpec(weeks).periods
    core = growth_features_sql(weeks)
    head = core[: core.index("ok AS (")]
    null_b = " OR ".join(f"b{k} IS NULL" for k in range(1, P + 1))
    zero_b = " OR ".join(f"b{k} = 0" for k in range(1, P + 1))
    return head + f"""dummy AS (SELECT 1)
SELECT ticker, reason FROM (
  SELECT ticker, CASE WHEN kept < 2 THEN 'too_few_bars'
                      WHEN c2 IS NULL THEN 'null_anchor_close'
                      WHEN c2 = 0 THEN 'zero_anchor_close'
                      WHEN {null_b} THEN 'null_boundary_close'
                      WHEN {zero_b} THEN 'zero_boundary_close' END AS reason
  FROM s) WHERE reason IS NOT NULL
"""


GROWTH_REJECTS_SQL = growth_rejects_sql(52)


def period_growth_sql(weeks: int = 52) -> str:
    P = GrowthSpec(weeks).periods
    core = growth_features_sql(weeks)
    # Reuse the growth CTEs: replace the final projection with the long form.
    head = core[: core.index("fit AS (")]
    unions = " UNION ALL ".join(
        f"SELECT ticker, CAST({k} AS INTEGER) AS period, g{k} AS growth_pct FROM g" for k in range(1, P + 1)
    )
    return head + f"dummy AS (SELECT 1)\n{unions}\n"


PERIOD_GROWTH_SQL = period_growth_sql(52)

GROWTH_TREND_SQL = f"SELECT ticker, coefficient, r2, mse FROM ({GROWTH_FEATURES_SQL})"

GROWTH_THRESHOLD_COUNTS_SQL = (
    "SELECT ticker, total_periods, "
    + ", ".join(f"periods_gt_{t}" for t in THRESHOLDS)
    + f" FROM ({GROWTH_FEATURES_SQL})"
)

PRICE_SUMMARY_SQL = f"""
WITH recent AS ({RECENT_BARS_SQL})
SELECT ticker,
       max(close) FILTER (WHERE rank = 1) AS current_price,
       avg(close) AS average_price, min(close) AS min_price, max(close) AS max_price,
       var_pop(close) AS variance,
       CASE WHEN max(rank) >= 2 AND arg_max_null(close, rank) <> 0
            THEN (max(close) FILTER (WHERE rank = 2) / arg_max_null(close, rank) - 1) * 100 END AS total_growth
FROM recent GROUP BY ticker
"""


def steady_growers(features: DataFrame, k: int = 25) -> DataFrame:
    """Tickers with a rising trend, best fit first (r2, then slope, then ticker), top ``k``."""
    rising = features.where(F.col("coefficient") > 0)
    top = rising.orderBy(F.col("r2").desc(), F.col("coefficient").desc(), F.col("ticker").asc()).limit(k)
    w = Window.orderBy(F.col("r2").desc(), F.col("coefficient").desc(), F.col("ticker").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "ticker", "r2", "coefficient", "total_growth"
    )


STEADY_GROWERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY r2 DESC, coefficient DESC, ticker) AS INTEGER) AS rank,
       ticker, r2, coefficient, total_growth
FROM ({GROWTH_FEATURES_SQL}) WHERE coefficient > 0
ORDER BY r2 DESC, coefficient DESC, ticker LIMIT 25
"""


def industry_growth_summary(features: DataFrame, industries: DataFrame) -> DataFrame:
    """Per industry (NULL industry as its own group): ticker count, mean slope, fit, total growth.

    ``best_ticker`` has the greatest total growth, ties to the smallest ticker.
    """
    joined = features.join(industries.select("ticker", "industry"), "ticker")
    best = F.min_by("ticker", F.struct((-F.col("total_growth")).alias("neg_growth"), F.col("ticker")))
    return joined.groupBy("industry").agg(
        F.count(F.lit(1)).alias("n_tickers"),
        F.avg("coefficient").alias("avg_coefficient"),
        F.avg("r2").alias("avg_r2"),
        F.avg("total_growth").alias("avg_total_growth"),
        best.alias("best_ticker"),
    )


def bar_fingerprints(clean: DataFrame) -> DataFrame:
    """Order-independent fingerprint of each ticker's clean bars (XOR of row hashes, row count).

    Clean bars hold one row per (ticker, bar_date), so no two rows of a
    ticker are equal and the XOR never cancels a row against its copy.
    """
    row_hash = F.xxhash64(*[F.col(c) for c in clean.columns])
    return clean.groupBy("ticker").agg(
        F.bit_xor(row_hash).alias("fingerprint"), F.count(F.lit(1)).alias("n_bars")
    )


def refresh_schema() -> StructType:
    """Columns of the stored feature table: a ticker's bar fingerprint, its status and its features."""
    counts = {"total_periods", *(f"periods_gt_{t}" for t in THRESHOLDS)}
    measures = ", ".join(f"{c} {'bigint' if c in counts else 'double'}" for c in FEATURE_COLUMNS[1:])
    return StructType.fromDDL(f"ticker string, fingerprint bigint, n_bars bigint, status string, reason string, {measures}")


def newest_features(rows: DataFrame) -> DataFrame:
    """The newest row of each ticker in the stored feature table (``load`` tells when it was written)."""
    newest = Window.partitionBy("ticker").orderBy(F.col("load").desc())
    return rows.withColumn("_newest", F.row_number().over(newest)).where(F.col("_newest") == 1).drop("_newest", "load")


def refreshed_features(known: DataFrame, clean: DataFrame, spec: GrowthSpec = GrowthSpec()) -> DataFrame:
    """Rows to add to the stored feature table so that it describes the bars ``clean``.

    ``known`` holds the newest stored row of each ticker. Tickers whose bars have
    the fingerprint stored there get no row; changed and new ones are
    computed from their own bars only, with status ``accepted`` or
    ``rejected``; tickers gone from the bars get status ``gone``. A second run
    over the same bars adds nothing.
    """
    key = ["ticker", "fingerprint", "n_bars"]
    prints = bar_fingerprints(clean)
    changed = prints.join(known.where("status <> 'gone'").select(*key), key, "left_anti")
    todo = clean.join(changed.select("ticker"), "ticker", "left_semi")
    fresh = scored_tickers(todo, spec).join(changed, "ticker").withColumn(
        "status", F.when(F.col("reason").isNull(), "accepted").otherwise("rejected"))
    gone = known.where("status <> 'gone'").join(prints, "ticker", "left_anti").withColumn("status", F.lit("gone"))
    columns = refresh_schema().names
    return fresh.select(*columns).unionByName(gone.select(*columns))


INDUSTRY_GROWTH_SUMMARY_SQL = f"""
WITH feats AS ({GROWTH_FEATURES_SQL}), latest AS ({INDUSTRY_CLASSIFY_SQL})
SELECT l.industry, count(*) AS n_tickers, avg(f.coefficient) AS avg_coefficient, avg(f.r2) AS avg_r2,
       avg(f.total_growth) AS avg_total_growth, arg_min(f.ticker, (-f.total_growth, f.ticker)) AS best_ticker
FROM feats f JOIN latest l ON l.ticker = f.ticker GROUP BY l.industry
"""
