"""Near-duplicate vectors by cosine, through int8 tile products with proven error bounds.

Vectors are dealt to tiles and every two tiles meet in one task. Their int8
versions are multiplied as whole matrices. Each vector knows the length of its
own rounding error, which bounds how far the product can be off; only pairs
that may reach the threshold are computed again in double precision.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType

from marketframe.llm.components import components, local_roots
from marketframe.llm.shared import staged
from marketframe.sources.tables import read_table

#: Products of int8 values add up exactly in single precision over this many dimensions.
EXACT_WIDTH = 1024


def quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Int8 version of unit vectors (held as float32 for the matrix product), its scale, and the length of the error."""
    scale = np.abs(unit).max(axis=1) / 127
    whole = np.rint(unit / scale[:, None])
    return whole.astype(np.float32), scale, np.linalg.norm(unit - whole * scale[:, None], axis=1)


def linked_pairs(one: np.ndarray, two: np.ndarray, threshold: float, rows: int = 1024) -> tuple[np.ndarray, np.ndarray]:
    """Indices of all pairs between two sets of vectors whose cosine is at least ``threshold``."""
    length_one, length_two = np.linalg.norm(one, axis=1), np.linalg.norm(two, axis=1)
    q1, s1, e1 = quantised(one / length_one[:, None])
    q2, s2, e2 = quantised(two / length_two[:, None])
    found_i, found_j = [], []
    # |x.y - s1 s2 q1.q2| <= e1 + e2 + e1 e2; the little more covers rounding in double precision.
    enough = threshold - 1e-9
    for start in range(0, len(one), rows):
        part = slice(start, start + rows)
        product = reduce(np.add, (q1[part, k : k + EXACT_WIDTH] @ q2[:, k : k + EXACT_WIDTH].T for k in range(0, one.shape[1], EXACT_WIDTH)))
        # First with the tile's largest scale and error, then each survivor with its own.
        least = (enough - e1[part] - e2.max() * (1 + e1[part])) / (s1[part] * s2.max())
        # Few pairs are left; NumPy finds them several times faster in a flat array than in a matrix.
        i, j = np.divmod(np.flatnonzero(product >= np.float32(0.999999) * least.astype(np.float32)[:, None]), len(two))
        bound = product[i, j] * s1[part][i] * s2[j] + e1[part][i] + e2[j] * (1 + e1[part][i])
        i, j = i[bound >= enough] + start, j[bound >= enough]
        for k in range(0, len(i), 200_000):
            a, b = i[k : k + 200_000], j[k : k + 200_000]
            cosine = np.einsum("ij,ij->i", one[a], two[b]) / (length_one[a] * length_two[b])
            found_i.append(a[cosine >= threshold])
            found_j.append(b[cosine >= threshold])
    return np.concatenate([np.zeros(0, np.int64), *found_i]), np.concatenate([np.zeros(0, np.int64), *found_j])


def _single(vectors: DataFrame, column: str) -> bool:
    """Whether ``column`` holds arrays of single-precision numbers."""
    kind = vectors.schema[column].dataType
    return isinstance(kind, ArrayType) and isinstance(kind.elementType, FloatType)


def near_vectors(vectors: DataFrame, threshold: float = 0.9, tile_rows: int = 4096, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per vector with the vectors linked to it by a cosine of at least ``threshold`` (above 0).

    Returns ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable over links) and ``kept``. Vectors
    that are null, empty, all zero or hold null or non-finite numbers link with
    nothing, nor do vectors of different length. Rows that repeat an id count as
    one vector, the smallest of them. Other columns are ignored; an empty table
    gives no rows.
    """
    # Single-precision vectors stay so until they are compared: fewer bytes to shuffle, and no digit lost.
    kind = ArrayType(FloatType() if _single(vectors, vector_col) else DoubleType())
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast(kind).alias("v"))
    # NaN counts as larger than infinity.
    infinity = F.lit(float("inf")).cast(kind.elementType)
    usable = F.forall("v", lambda x: F.coalesce(F.abs(x) < infinity, F.lit(False))) & F.exists("v", lambda x: x != 0)
    # Every component is looked at once, here; later the width alone tells which vectors can link.
    rows = staged(rows.groupBy("vec_id").agg(F.min("v").alias("v")).withColumn("width", F.when(usable, F.size("v"))), "vectors")
    usable = rows.where("width IS NOT NULL")
    tiles = {r.width: max(1, math.ceil(r["count"] / tile_rows)) for r in usable.groupBy("width").count().collect()}
    links = staged(_tile_links(usable, tiles, threshold), "vector-links") if tiles else rows.select(F.col("vec_id").alias("a"), F.lit(0).cast("long").alias("links"), F.col("vec_id").alias("b")).limit(0)
    degree = links.groupBy(F.col("a").alias("vec_id")).agg(F.sum("links").alias("n_links"))
    group = components(links.select("a", "b")).withColumnRenamed("node", "vec_id")
    found = rows.select("vec_id").join(degree, "vec_id", "left").join(group, "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return found.select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def _tile_links(usable: DataFrame, tiles: dict[int, int], threshold: float) -> DataFrame:
    """``a``, how many vectors one pair of tiles links with it, and ``b``, the smallest vector connected there."""
    precision = np.float32 if _single(usable, "v") else np.float64

    def tile(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id")
        return pd.DataFrame({"width": [key[0]], "tile": [key[1]], "ids": [rows["vec_id"].to_numpy(np.int64).tobytes()], "data": [np.stack(rows["v"].to_numpy()).astype(precision).tobytes()]})

    def meet(key: tuple, both: pd.DataFrame) -> pd.DataFrame:
        both = both.sort_values("tile")
        ids = [np.frombuffer(x, np.int64) for x in both["ids"]]
        data = [np.frombuffer(x, precision).reshape(len(i), -1).astype(np.float64) for i, x in zip(ids, both["data"], strict=True)]
        i, j = linked_pairs(data[0], data[-1], threshold)
        if len(data) == 1:
            i, j = i[i < j], j[i < j]
            names = ids[0]
        else:
            j, names = j + len(ids[0]), np.concatenate(ids)
        count = np.bincount(np.concatenate((i, j)), minlength=len(names))
        order = np.argsort(names)
        place = np.argsort(order)
        root = names[order[local_roots(len(names), place[i], place[j])[place]]]
        used = count > 0
        return pd.DataFrame({"a": names[used], "links": count[used], "b": root[used]})

    count = F.element_at(F.create_map(*[F.lit(x) for pair in tiles.items() for x in pair]), F.col("width"))
    made = usable.withColumn("tile", F.pmod(F.xxhash64("vec_id"), count).cast("int")).groupBy("width", "tile").applyInPandas(tile, "width int, tile int, ids binary, data binary")
    dealt = staged(made, "tiles").withColumn("other", F.explode(F.sequence(F.lit(0), count - 1)))
    pairs = dealt.withColumns({"i": F.least("tile", "other"), "j": F.greatest("tile", "other")})
    return pairs.groupBy("width", "i", "j").applyInPandas(meet, "a long, links long, b long")


def near_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of embeddings whose cosine is at least 0.9."""
    return near_vectors(read_table(spark, tables, "embeddings"))
