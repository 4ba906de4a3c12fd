"""Connected components of a link table by alternating star contraction."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.shared import staged


#: Parts into which the links of each node are dealt, so that no task gets all links of a node with very many.
PARTS = 256


def with_least(links: DataFrame) -> DataFrame:
    """Adds ``m``, the smallest ``v`` of each ``u``, to the links ``u``, ``v``.

    The minimum is sent to just the parts that a node's links fill, so there are
    never more copies of it than links.
    """
    dealt = links.withColumn("part", F.pmod(F.xxhash64("v"), F.lit(PARTS)))
    parts = dealt.groupBy("u", "part").agg(F.min("v").alias("m"))
    least = parts.groupBy("u").agg(F.min("m").alias("m"), F.collect_list("part").alias("parts"))
    return dealt.join(least.select("u", "m", F.explode("parts").alias("part")), ["u", "part"]).select("u", "v", "m")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every node of ``links`` (``a``, ``b``), but for the smallest ones.

    Each round hangs the larger neighbours of every node, then its smaller
    ones, on the smallest node in sight. A node's links are dealt over many
    tasks, however many it has. Rounds end when the links stay the same; their
    number grows with the logarithm of the nodes.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct()
    current = staged(edges, "links")
    mark = (F.count("*").alias("n"), F.sum(F.xxhash64("u", "v") % 1_000_003).alias("h"))
    before = current.agg(*mark).first()
    while before.n:
        both = with_least(current.union(current.select("v", "u")))
        large = both.where("v > u").select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct()
        told = with_least(staged(large, "links"))
        # A node hangs on its smallest neighbour, and so do the others that it has.
        small = told.select(F.explode(F.array(F.struct("u", "m"), F.struct(F.col("v").alias("u"), "m"))).alias("link")).select("link.u", F.col("link.m").alias("v"))
        current = staged(small.where("u <> v").distinct(), "links")
        after = current.agg(*mark).first()
        if after == before:
            break
        before = after
    return current.select(F.col("u").alias("node"), F.col("v").alias("component"))


def local_roots(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The smallest row connected with each of ``n`` rows over the links ``i[k]`` to ``j[k]``."""
    label = np.arange(n)
    while True:
        before = label.copy()
        least = np.minimum(label[i], label[j])
        np.minimum.at(label, i, least)
        np.minimum.at(label, j, least)
        label = label[label]
        if (label == before).all():
            return label
