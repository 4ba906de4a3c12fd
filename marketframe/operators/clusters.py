"""Group tickers by growth behaviour: k-means over their growth features, each scaled to 0..1.

Spark's own k-means finds the starting centres, the best of several seeds. A
few rounds of plain column expressions then settle them: every cluster keeps at least
one point and its centre is the mean of its points.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.operators.correlation import CORR_FEATURES
from marketframe.sources.store import ensure_checkpoint_dir


def scaled_points(features: DataFrame, names=CORR_FEATURES) -> DataFrame:
    """``ticker`` and ``point``, the features scaled between their least and greatest value; null when one is missing.

    A constant feature becomes 0. Tickers without a point don't count for the range.
    """
    whole = features.dropna(subset=list(names))
    edges = whole.agg(*[f(n).alias(f"{f.__name__}_{n}") for n in names for f in (F.min, F.max)]).first()
    scaled = []
    for n in names:
        low, high = edges[f"min_{n}"], edges[f"max_{n}"]
        value = (F.col(n) - F.lit(low)) / F.lit(high - low) if low is not None and high > low else F.lit(0.0)
        scaled.append(value)
    complete = F.lit(True)
    for n in names:
        complete = complete & F.col(n).isNotNull()
    return features.select("ticker", F.when(complete, F.array(*scaled)).alias("point"))


def nearest(point: str, centres: list[list[float]]) -> Column:
    """Squared distance to the nearest centre and its number, the smaller one on ties."""

    def distance(centre: list[float]) -> Column:
        return sum(((F.col(point)[i] - x) * (F.col(point)[i] - x) for i, x in enumerate(centre)), F.lit(0.0))

    return F.array_min(F.array(*[F.struct(distance(c).alias("square"), F.lit(n).alias("cluster")) for n, c in enumerate(centres)]))


def starting_centres(points: DataFrame, k: int, seeds) -> list[list[float]]:
    """The centres with the least total squared distance over ``seeds``; ``points`` has ``point`` and its ``weight``."""
    vectors = points.select(array_to_vector("point").alias("features"), "weight").persist()
    models = [KMeans(k=k, seed=seed, weightCol="weight", maxIter=50).fit(vectors) for seed in seeds]
    best = min(models, key=lambda m: m.summary.trainingCost)
    vectors.unpersist()
    return [[float(x) for x in c] for c in best.clusterCenters()]


def settled_centres(points: DataFrame, centres: list[list[float]], k: int, rounds: int = 60) -> list[list[float]]:
    """Move each centre to the mean of its points until all stay; a cluster without points starts anew at the farthest point."""
    size = len(centres[0])
    for _ in range(rounds):
        near = points.withColumn("near", nearest("point", centres)).select("point", "weight", "near.*")
        means = [(F.sum(F.col("point")[i] * F.col("weight")) / F.sum("weight")).alias(f"x{i}") for i in range(size)]
        moved = [[r[f"x{i}"] for i in range(size)] for r in near.groupBy("cluster").agg(*means).orderBy("cluster").collect()]
        if len(moved) < k:
            farthest = near.orderBy(F.col("square").desc(), "point").limit(k - len(moved)).collect()
            centres = moved + [list(r.point) for r in farthest]
        elif max(abs(a - b) for old, new in zip(centres, moved, strict=True) for a, b in zip(old, new, strict=True)) < 1e-12:
            break
        else:
            centres = moved
    return centres


def growth_clusters(features: DataFrame, k: int = 8, seed: int = 1, restarts: int = 4) -> DataFrame:
    """``cluster`` of each ticker (0 to ``k`` - 1) and its distance to the cluster's mean.

    Tickers that lack a feature get neither. Equal points share a cluster, and
    with at most ``k`` distinct points each is one. ``features`` is read several
    times, so pass a stored table. The same seed gives the same clusters.
    """
    ensure_checkpoint_dir(features.sparkSession)
    placed = scaled_points(features).checkpoint()
    points = placed.where("point IS NOT NULL").groupBy("point").agg(F.count(F.lit(1)).alias("weight")).orderBy("point").checkpoint()
    few = [list(r.point) for r in points.limit(k + 1).collect()]
    if not few:
        return placed.select("ticker", F.lit(None).cast("int").alias("cluster"), F.lit(None).cast("double").alias("distance"))
    centres = few if len(few) <= k else settled_centres(points, starting_centres(points, k, range(seed, seed + restarts)), k)
    found = placed.select("ticker", F.when(F.col("point").isNotNull(), nearest("point", centres)).alias("near"))
    return found.select("ticker", F.col("near.cluster").cast("int").alias("cluster"), F.sqrt("near.square").alias("distance"))
