"""Ticker-by-ticker Pearson correlation across growth features.

Each ticker is a vector of eight features (r2, mse, coefficient, current,
average, minimum and maximum price, total growth); correlation runs across
the features, not across time, over the features both tickers have.

``ticker_correlation`` returns a full symmetric matrix per watchlist; the
matrix itself is the output, so it is quadratic in the watchlist size, and
each unordered pair is computed once and mirrored. ``peer_correlation_topk``
finds each ticker's strongest peers over the whole universe without
forming all pairs; see its docstring.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.spread import spread
from marketframe.functions.text import normalise_symbol
from marketframe.operators.features import GROWTH_FEATURES_SQL
from marketframe.sources.store import ensure_checkpoint_dir

CORR_FEATURES = (
    "r2",
    "mse",
    "coefficient",
    "current_price",
    "average_price",
    "min_price",
    "max_price",
    "total_growth",
)


def feature_matrix(features: DataFrame, names=CORR_FEATURES) -> DataFrame:
    """Long form (ticker, feature, value) of the named features, NULL values kept."""
    return features.select("ticker", *[F.col(n).cast("double") for n in names]).unpivot(
        "ticker", list(names), "feature", "value"
    )


def symbol_resolution(watchlists: DataFrame, symbols: DataFrame, feed: DataFrame) -> DataFrame:
    """Resolve typed watchlist entries: trimmed, upper-cased, matched exactly.

    A typed symbol matches when it equals a stored symbol or a ticker of the
    bar feed. The known-symbol set is aggregated first (partial aggregation
    collapses the feed to its distinct tickers before any shuffle) and the
    join is left to the optimiser, which broadcasts it when it is small.
    """
    known = (
        symbols.select(F.col("symbol").alias("known"))
        .unionByName(feed.select(F.col("ticker").alias("known")))
        .distinct()
    )
    resolved = watchlists.select(
        "entry_id", "watchlist", "symbol_text", normalise_symbol("symbol_text").alias("resolved")
    )
    return resolved.join(known, resolved["resolved"] == known["known"], "left").select(
        "entry_id", "watchlist", "symbol_text", "resolved", F.col("known").isNotNull().alias("matched")
    )


def watchlist_filter(resolution: DataFrame, features: DataFrame) -> DataFrame:
    """Growth-feature rows of each watchlist's symbols, one per (watchlist, ticker)."""
    members = resolution.select("watchlist", F.col("resolved").alias("ticker")).distinct()
    return members.join(features, "ticker").select("watchlist", "ticker", *CORR_FEATURES)


def with_pair_corr(df: DataFrame, left: str, right: str, out: str = "corr") -> DataFrame:
    """Add the Pearson correlation of two equal-length double arrays, pairwise complete.

    Built in stages with array functions (shared values, then means, then
    centred sums), so each intermediate is computed once and the generated
    code stays small. NULL when fewer than two positions hold both values,
    or either side is constant on them (tested exactly, min = max, rather
    than on a variance that rounding may leave non-zero).
    """
    both = F.filter(
        F.zip_with(left, right, lambda x, y: F.struct(x.alias("x"), y.alias("y"))),
        lambda e: e["x"].isNotNull() & e["y"].isNotNull(),
    )
    def total(arr, f):
        return F.aggregate(arr, F.lit(0.0), lambda acc, e: acc + f(e))

    staged = df.withColumn("_p", both).withColumn("_n", F.size("_p").cast("double"))
    staged = (
        staged.withColumn("_mx", total(F.col("_p"), lambda e: e["x"]) / F.col("_n"))
        .withColumn("_my", total(F.col("_p"), lambda e: e["y"]) / F.col("_n"))
        .withColumn("_xs", F.transform("_p", lambda e: e["x"]))
        .withColumn("_ys", F.transform("_p", lambda e: e["y"]))
    )
    mx, my = F.col("_mx"), F.col("_my")
    staged = (
        staged.withColumn("_sxx", total(F.col("_p"), lambda e: (e["x"] - mx) * (e["x"] - mx)))
        .withColumn("_syy", total(F.col("_p"), lambda e: (e["y"] - my) * (e["y"] - my)))
        .withColumn("_sxy", total(F.col("_p"), lambda e: (e["x"] - mx) * (e["y"] - my)))
    )
    flat = (F.array_max("_xs") == F.array_min("_xs")) | (F.array_max("_ys") == F.array_min("_ys"))
    r = F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.col("_sxy") / F.sqrt(F.col("_sxx") * F.col("_syy"))))
    value = F.when((F.col("_n") < 2) | flat, F.lit(None).cast("double")).otherwise(r)
    return staged.withColumn(out, value).drop("_p", "_n", "_mx", "_my", "_xs", "_ys", "_sxx", "_syy", "_sxy")


#: Blocks into which each watchlist is cut to correlate its tickers.
LIST_BLOCKS = 8


def ticker_correlation(members: DataFrame, names=CORR_FEATURES) -> DataFrame:
    """Per watchlist, the full symmetric correlation matrix of its tickers.

    ``members`` is the output of :func:`watchlist_filter`. Each unordered
    pair is computed once (a < b) and mirrored, which makes the matrix
    exactly symmetric; the diagonal is 1 unless the ticker's correlation
    with itself is undefined.
    """
    vec = members.select("watchlist", "ticker", F.array(*[F.col(n).cast("double") for n in names]).alias("v"))
    # Each list is cut into blocks and every two blocks meet in a key of their own, so a long list spreads over many tasks.
    block = F.pmod(F.xxhash64("ticker"), F.lit(LIST_BLOCKS)).cast("int")
    every = F.sequence(F.lit(0), F.lit(LIST_BLOCKS - 1))
    a = vec.select("watchlist", block.alias("i"), F.explode(every).alias("j"), F.col("ticker").alias("ticker_a"), F.col("v").alias("va"))
    b = vec.select("watchlist", F.explode(every).alias("i"), block.alias("j"), F.col("ticker").alias("ticker_b"), F.col("v").alias("vb"))
    pairs = a.join(b, ["watchlist", "i", "j"]).where(F.col("ticker_a") < F.col("ticker_b"))
    upper = with_pair_corr(pairs, "va", "vb")
    both_ways = upper.select(
        "watchlist",
        F.explode(F.array(
            F.struct(F.col("ticker_a").alias("a"), F.col("ticker_b").alias("b"), F.col("corr").alias("c")),
            F.struct(F.col("ticker_b").alias("a"), F.col("ticker_a").alias("b"), F.col("corr").alias("c")),
        )).alias("e"),
    ).select("watchlist", F.col("e.a").alias("ticker_a"), F.col("e.b").alias("ticker_b"), F.col("e.c").alias("corr"))
    diagonal = with_pair_corr(vec, "v", "v", "self").select(
        "watchlist", F.col("ticker").alias("ticker_a"), F.col("ticker").alias("ticker_b"),
        F.when(F.col("self").isNotNull(), F.lit(1.0)).alias("corr"),
    )
    return both_ways.unionByName(diagonal)


def feature_vectors(features: DataFrame, names=CORR_FEATURES) -> DataFrame:
    return features.select("ticker", F.array(*[F.col(n).cast("double") for n in names]).alias("v"))


# ---------------------------------------------------------------------------
# Expected results as DuckDB SQL, used by the tests
# ---------------------------------------------------------------------------

SYMBOL_RESOLUTION_SQL = """
WITH known AS (SELECT symbol AS known FROM symbols UNION SELECT ticker FROM bar_feed)
SELECT entry_id, watchlist, symbol_text, upper(trim(symbol_text)) AS resolved,
       upper(trim(symbol_text)) IN (SELECT known FROM known WHERE known IS NOT NULL) AS matched
FROM watchlists
"""

WATCHLIST_FILTER_SQL = f"""
WITH members AS (SELECT DISTINCT watchlist, resolved AS ticker FROM ({SYMBOL_RESOLUTION_SQL})),
feats AS ({GROWTH_FEATURES_SQL})
SELECT m.watchlist, f.ticker, f.r2, f.mse, f.coefficient, f.current_price, f.average_price,
       f.min_price, f.max_price, f.total_growth
FROM members m JOIN feats f ON f.ticker = m.ticker
"""

FEATURE_MATRIX_SQL = f"""
WITH feats AS (SELECT ticker, r2, mse, coefficient, current_price, average_price, min_price, max_price,
                      total_growth FROM ({GROWTH_FEATURES_SQL}))
SELECT ticker, feature, value FROM feats UNPIVOT INCLUDE NULLS (value FOR feature IN
  (r2, mse, coefficient, current_price, average_price, min_price, max_price, total_growth))
"""

TICKER_CORRELATION_SQL = f"""
WITH wf AS ({WATCHLIST_FILTER_SQL}),
long AS (
  UNPIVOT wf ON r2, mse, coefficient, current_price, average_price, min_price, max_price, total_growth
  INTO NAME feature VALUE value
),
pairs AS (
  SELECT a.watchlist, a.ticker AS ticker_a, b.ticker AS ticker_b, a.value AS x, b.value AS y
  FROM long a JOIN long b ON a.watchlist = b.watchlist AND a.feature = b.feature
  WHERE a.value IS NOT NULL AND b.value IS NOT NULL
),
stats AS (
  SELECT watchlist, ticker_a, ticker_b, count(*) AS n, corr(y, x) AS r,
         max(x) = min(x) OR max(y) = min(y) AS flat
  FROM pairs GROUP BY watchlist, ticker_a, ticker_b
),
tickers AS (SELECT DISTINCT watchlist, ticker FROM wf)
SELECT t1.watchlist, t1.ticker AS ticker_a, t2.ticker AS ticker_b,
       CASE WHEN s.n IS NULL OR s.n < 2 OR s.flat THEN NULL
            WHEN t1.ticker = t2.ticker THEN 1.0 ELSE s.r END AS corr
FROM tickers t1 JOIN tickers t2 ON t1.watchlist = t2.watchlist
LEFT JOIN stats s ON s.watchlist = t1.watchlist AND s.ticker_a = t1.ticker AND s.ticker_b = t2.ticker
"""


# ---------------------------------------------------------------------------
# Strongest peers over the whole universe, without forming all pairs
# ---------------------------------------------------------------------------

#: Correlations computed in different ways differ by less than this.
PEER_EPS = 1e-9
#: Rows of a block of vectors that is compared at once.
PEER_BLOCK = 1024
#: Vectors whose peers one task looks for.
PEERS_PER_TASK = 2000


def standardised(values: np.ndarray, shared: int) -> np.ndarray:
    """Rows of ``values`` centred and scaled over the positions in the bit mask ``shared``; a row that is constant there, or not finite, becomes NaN.

    Pearson correlation over these positions is then the rows' dot product, and
    ``1 - d**2 / 2`` of their distance ``d``.
    """
    inside = values[:, [i for i in range(values.shape[1]) if shared >> i & 1]]
    varies = np.isfinite(inside).all(axis=1) & (inside.max(axis=1) > inside.min(axis=1))
    centred = np.where(varies[:, None], inside, np.nan)
    centred = centred - centred.mean(axis=1, keepdims=True)
    return centred / np.sqrt((centred * centred).sum(axis=1, keepdims=True))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.array([[np.nan if x is None else x for x in row] for row in column], float)


def _best(dots: np.ndarray, k: int) -> np.ndarray:
    """The ``k``-th greatest value of each row, -1 where there are fewer."""
    if dots.shape[1] < k:
        return np.full(len(dots), -1.0)
    return np.partition(dots, dots.shape[1] - k, axis=1)[:, -k]


def peer_candidates(points: DataFrame, k: int = 5) -> DataFrame:
    """Pairs (``id_a``, ``id_b``) that contain every vector's ``k`` most correlated others.

    ``points`` has ``id``, ``v`` and ``mask`` (the positions of ``v`` that aren't
    null), best with no vector twice. A query meets the vectors of each mask
    over the positions both have. There, about the square root of their number
    are drawn as centres, and every vector belongs to the cell of its nearest
    centre. The ``k``-th best in a query's own cell bounds how far its peers can
    be; only cells that reach into that distance are searched, the others can't
    hold a closer vector.
    """
    sizes = points.groupBy("mask").agg(F.count(F.lit(1)).alias("n"))
    counts = {r["mask"]: r["n"] for r in sizes.collect()}
    drawn = points.join(F.broadcast(sizes), "mask").where(F.pmod(F.xxhash64("id"), F.floor(F.sqrt("n"))) == 0)
    centre_rows = drawn.select("mask", "v").toPandas()
    centres = {}
    for own in counts:
        held = _matrix(centre_rows.v[centre_rows["mask"] == own])
        for shared in {own & other for other in counts}:
            z = standardised(held, shared) if len(held) and shared.bit_count() >= 2 else held[:0]
            z = z[np.isfinite(z).all(axis=1)] if len(z) else z
            # Without a centre that varies, all vectors are one cell around the origin.
            centres[own, shared] = z if len(z) else np.zeros((1, shared.bit_count()))

    def spaces(batch: pd.DataFrame, as_query: bool) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Mask of the vectors met, shared positions, rows of ``batch`` and their standardised vectors."""
        values, masks = _matrix(batch.v), batch["mask"].to_numpy()
        for own in np.unique(masks).tolist():
            rows = np.flatnonzero(masks == own)
            for met, shared in {(other if as_query else own, own & other) for other in counts}:
                if shared.bit_count() >= 2:
                    z = standardised(values[rows], shared)
                    good = np.isfinite(z).all(axis=1)
                    yield met, shared, rows[good], z[good]

    def distances(z: np.ndarray, around: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum((z * z).sum(axis=1)[:, None] + (around * around).sum(axis=1) - 2 * z @ around.T, 0))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for met, shared, rows, z in spaces(batch, False):
                apart = distances(z, centres[met, shared])
                yield pd.DataFrame({"met": met, "shared": shared, "cell": apart.argmin(axis=1), "id": batch.id.to_numpy()[rows], "z": list(z), "away": apart.min(axis=1)})

    keys = ["met", "shared", "cell"]
    kinds = "met int, shared int, cell int, id string, z array<double>"
    placed = points.mapInPandas(place, kinds + ", away double").checkpoint()
    reach = {}
    for r in placed.groupBy(*keys).agg(F.max("away").alias("away")).collect():
        reach.setdefault((r.met, r.shared), np.full(len(centres[r.met, r.shared]), -np.inf))[r.cell] = r.away

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for met, shared, rows, z in spaces(batch, True):
                cell = distances(z, centres[met, shared]).argmin(axis=1)
                yield pd.DataFrame({"met": met, "shared": shared, "cell": cell, "id": batch.id.to_numpy()[rows], "z": list(z)})

    def blocks(queries: pd.DataFrame, held: pd.DataFrame) -> Iterator[tuple[slice, np.ndarray]]:
        """Correlations of the queries with the vectors of a cell, block by block; -2 with themselves."""
        if len(queries) and len(held):
            a, b, itself = np.stack(queries.z), np.stack(held.z), pd.Index(held.id).get_indexer(queries.id)
            for at in range(0, len(a), PEER_BLOCK):
                rows = slice(at, at + PEER_BLOCK)
                dots, own = a[rows] @ b.T, itself[rows]
                dots[np.flatnonzero(own >= 0), own[own >= 0]] = -2.0
                yield rows, dots

    def bound(queries: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        least = np.full(len(queries), -1.0)
        for rows, dots in blocks(queries, held):
            least[rows] = np.maximum(_best(dots, k), -1.0)
        return queries.assign(least=least)

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (met, shared), part in batch.groupby(["met", "shared"]):
                if (met, shared) in reach:
                    around, z = centres[met, shared], np.stack(part.z)
                    radius = np.sqrt(np.maximum(2 - 2 * part.least.to_numpy(), 0) + 2 * PEER_EPS)
                    row, cell = np.nonzero(distances(z, around) <= (radius + PEER_EPS)[:, None] + reach[met, shared])
                    for at in range(0, len(row), 10_000):
                        yield part.iloc[row[at : at + 10_000]].assign(cell=cell[at : at + 10_000])

    def search(queries: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        names, ids, least = queries.id.to_numpy(), held.id.to_numpy(), queries.least.to_numpy()
        found = [(names[:0], ids[:0])]
        for rows, dots in blocks(queries, held):
            row, column = np.nonzero(dots >= np.maximum(least[rows], _best(dots, k))[:, None] - PEER_EPS)
            found.append((names[rows][row], ids[column]))
        return pd.DataFrame({"id_a": np.concatenate([f[0] for f in found]), "id_b": np.concatenate([f[1] for f in found])})

    def meet(queries: DataFrame, found, schema: str) -> DataFrame:
        a, b = (spread(side, sum(counts.values()), PEERS_PER_TASK, *keys).groupBy(*keys) for side in (queries, placed))
        return a.cogroup(b).applyInPandas(found, schema)

    bounded = meet(points.mapInPandas(nearest, kinds), bound, kinds + ", least double")
    return meet(bounded.mapInPandas(route, kinds + ", least double"), search, "id_a string, id_b string")


def peer_correlation_topk(features: DataFrame, k: int = 5, names=CORR_FEATURES) -> DataFrame:
    """For every ticker, the ``k`` other tickers whose feature vectors correlate most.

    Ranked by correlation descending, then ``ticker_b``; pairs with an
    undefined correlation are skipped and tickers without any defined pair
    give no rows. Equal vectors correlate alike with all others, so each is
    searched once and stands for its first ``k + 1`` tickers, more than a list can
    hold. Candidates come from :func:`peer_candidates`, so the work
    follows each vector's neighbourhood, not the square of the
    universe; the correlations are then computed exactly, pair by pair.
    """
    ensure_checkpoint_dir(features.sparkSession)
    dims = len(names)
    alike = Window.partitionBy("v").orderBy("ticker")
    vectors = feature_vectors(features.where(F.col("ticker").isNotNull()), names).select(
        "ticker", "v", F.first("ticker").over(alike).alias("id"), F.row_number().over(alike).alias("place"),
        sum((F.when(F.col("v")[i].isNotNull(), F.lit(1 << i)).otherwise(F.lit(0)) for i in range(dims)), F.lit(0)).alias("mask"),
    ).checkpoint()
    points = vectors.where("place = 1").select("id", "v", "mask")
    itself = vectors.where("place = 2").select(F.col("id").alias("id_a"), F.col("id").alias("id_b"))
    pairs = peer_candidates(points, k).unionByName(itself)
    va, vb = (points.select(F.col("id").alias(f"id_{x}"), F.col("v").alias(f"v{x}")) for x in "ab")
    compared = spread(pairs.join(va, "id_a").join(vb, "id_b"), vectors.count(), PEERS_PER_TASK, "id_a")
    scored = with_pair_corr(compared, "va", "vb").where(F.col("corr").isNotNull())
    first = vectors.where(F.col("place") <= k + 1).select(F.col("id").alias("id_b"), F.col("ticker").alias("ticker_b"))
    best = Window.partitionBy("id_a").orderBy(F.col("corr").desc(), F.col("ticker_b").asc())
    lists = scored.join(first, "id_b").select("id_a", "ticker_b", "corr", F.row_number().over(best).alias("n")).where(F.col("n") <= k + 1)
    own = vectors.select(F.col("id").alias("id_a"), F.col("ticker").alias("ticker_a"))
    w = Window.partitionBy("ticker_a").orderBy(F.col("corr").desc(), F.col("ticker_b").asc())
    return own.join(lists, "id_a").where(F.col("ticker_a") != F.col("ticker_b")).select(
        "ticker_a", "ticker_b", "corr", F.row_number().over(w).alias("rank")
    ).where(F.col("rank") <= k).select("ticker_a", F.col("rank").cast("int").alias("rank"), "ticker_b", "corr")


PEER_CORRELATION_TOPK_SQL = f"""
WITH feats AS ({GROWTH_FEATURES_SQL}),
long AS (
  SELECT ticker, feature, value FROM feats UNPIVOT (value FOR feature IN
    (r2, mse, coefficient, current_price, average_price, min_price, max_price, total_growth))
),
pairs AS (
  SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, a.value AS x, b.value AS y
  FROM long a JOIN long b ON a.feature = b.feature AND a.ticker <> b.ticker
  WHERE a.value IS NOT NULL AND b.value IS NOT NULL
),
stats AS (
  SELECT ticker_a, ticker_b, count(*) AS n, corr(y, x) AS r, max(x) = min(x) OR max(y) = min(y) AS flat
  FROM pairs GROUP BY ticker_a, ticker_b
),
ok AS (SELECT ticker_a, ticker_b, r AS corr FROM stats WHERE n >= 2 AND NOT flat)
SELECT ticker_a, CAST(rank AS INTEGER) AS rank, ticker_b, corr FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker_a ORDER BY corr DESC, ticker_b) AS rank FROM ok)
WHERE rank <= 5
"""
