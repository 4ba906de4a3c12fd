"""Group integer vectors around centroids, with distances read from lookup tables.

Vectors hold few different integers per dimension. Each round therefore
tabulates the squared difference of every dimension, occurring integer and
centroid once; a distance is then a sum of table entries. All sums are
integers, so results don't depend on how Spark deals the rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.shared import staged
from marketframe.sources.tables import read_table

#: Integers stay below this, so that squared distances and the sums over 2**34 vectors fit in 64 bits.
LARGEST = 1 << 28


def integer_vectors(vectors: DataFrame, dimensions: int = 64, scale: int = 64, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id`` and ``values``: each component times ``scale``, rounded down.

    Vectors that are null, have another number of components, or hold a null
    or non-finite one are left out. A component too large for exact sums
    stops the job with a message.
    """
    x = F.transform(F.col(vector_col), lambda v: v.cast("double"))
    usable = (F.size(x) == dimensions) & F.forall(x, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    kept = vectors.where(usable).select(F.col(id_col).cast("long").alias("vec_id"), F.transform(x, lambda v: F.floor(v * scale)).alias("values"))
    fits = F.forall("values", lambda v: F.abs(v) < LARGEST)
    return kept.select("vec_id", F.when(fits, F.col("values")).otherwise(F.raise_error(F.lit("a vector component is too large for exact distances")).cast("array<bigint>")).alias("values"))


def difference_tables(codes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row of each component in the tables, and the tables: squared difference by (dimension, occurring integer) and centroid."""
    rows, tables, start = np.empty(codes.shape, np.int64), [], 0
    for d in range(codes.shape[1]):
        occurring, rows[:, d] = np.unique(codes[:, d], return_inverse=True)
        rows[:, d] += start
        tables.append((occurring[:, None] - centroids[None, :, d]) ** 2)
        start += len(occurring)
    return rows, np.concatenate(tables)


def nearest(codes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid of each vector (the smallest number on ties) and the squared distance."""
    rows, tables = difference_tables(codes, centroids)
    distance = np.zeros((len(codes), len(centroids)), np.int64)
    for d in range(codes.shape[1]):
        distance += tables[rows[:, d]]
    cluster = distance.argmin(axis=1)
    return cluster, distance[np.arange(len(codes)), cluster]


def _blocks(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        if batch.num_rows:
            yield batch.column(0), batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: floor of the mean of each one's vectors; those without vectors stay."""
    k, dimensions = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((k, dimensions), np.int64), np.zeros(k, np.int64)
        for _, codes in _blocks(batches, dimensions):
            cluster, _ = nearest(codes, centroids)
            for c in range(k):
                total[c] += codes[cluster == c].sum(axis=0)
            count += np.bincount(cluster, minlength=k)
        rows = [np.repeat(np.arange(k), dimensions), np.tile(np.arange(dimensions), k), total.ravel(), np.repeat(count, dimensions)]
        yield pa.RecordBatch.from_arrays([pa.array(r) for r in rows], ["cluster", "dimension", "total", "n"])

    parts = vectors.select("vec_id", "values").mapInArrow(sums, "cluster long, dimension long, total long, n long")
    out = centroids.copy()
    # One row per centroid and dimension, whatever the number of vectors.
    for row in parts.groupBy("cluster", "dimension").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).where("n > 0").collect():
        out[row.cluster, row.dimension] = row.total // row.n
    return out


def first_centroids(vectors: DataFrame, clusters: int) -> np.ndarray:
    """The vectors whose ids have the smallest digests; equal ids follow their values."""
    drawn = vectors.orderBy(F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256), "values").limit(clusters).collect()
    return np.array([row["values"] for row in drawn], np.int64)


def cluster(vectors: DataFrame, clusters: int = 16, rounds: int = 3) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``cluster`` and squared ``distance`` of all ``vectors`` (``vec_id``, ``values``), and the final centroids.

    With fewer vectors than ``clusters`` each vector starts a cluster; an empty
    table gives no rows. Rows that repeat an id are clustered each.
    """
    vectors = staged(vectors.select("vec_id", "values"), "integer-vectors")
    centroids = first_centroids(vectors, clusters)
    if not len(centroids):
        return vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    for _ in range(rounds):
        centroids = moved(vectors, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, codes in _blocks(batches, centroids.shape[1]):
            number, distance = nearest(codes, centroids)
            yield pa.RecordBatch.from_arrays([ids, pa.array(number.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return staged(vectors.mapInArrow(assign, "vec_id long, cluster int, distance long"), "clustered"), centroids


def clustered_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster of every usable embedding, with the spread of its cluster and of all, and its centroid's digest."""
    assigned, centroids = cluster(integer_vectors(read_table(spark, tables, "embeddings")))
    spread = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    texts = [(c, ",".join(map(str, row))) for c, row in enumerate(centroids.tolist())]
    digests = spark.createDataFrame(texts, "cluster int, components string").select("cluster", F.sha2("components", 256).alias("centroid_sha256"))
    # At most one row per centroid on this side of the join.
    about = spread.join(digests, "cluster").withColumn("inertia", spread.select(F.sum("cluster_inertia")).scalar())
    return assigned.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
