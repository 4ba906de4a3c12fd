"""Clustering of integer vectors against a plain version of the same rounds. All vectors are made up."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from marketframe.llm.centroids import cluster, clustered_embeddings, integer_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster int, values int, distance int"


def plain_clusters(vectors: dict[int, list[int]], clusters: int, rounds: int):
    """Vector by vector, component by component."""
    order = sorted(vectors, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    centroids = [list(vectors[i]) for i in order[:clusters]]

    def assign():
        return {i: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids)) for i, v in vectors.items()}

    for _ in range(rounds):
        members: dict[int, list[int]] = {}
        for i, (_, n) in assign().items():
            members.setdefault(n, []).append(i)
        for n, ids in members.items():
            centroids[n] = [sum(column) // len(ids) for column in zip(*(vectors[i] for i in ids))]
    return assign(), centroids


def test_query_equals_the_plain_rounds(spark, tmp_path):
    rng = random.Random(5)
    rows = [(i, [float(np.float32(rng.gauss(i % 5, 0.4))) for _ in range(64)]) for i in range(300)]
    rows += [(1000 + i, rows[7][1]) for i in range(20)]
    unusable = [(2000, None), (2001, [0.5] * 63), (2002, [math.nan] * 64), (2003, [math.inf] + [0.0] * 63), (2004, [None] + [0.0] * 63)]
    spark.createDataFrame([(*r, 1, 2, 3) for r in rows + unusable], SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    expected, centroids = plain_clusters({i: [math.floor(64 * x) for x in v] for i, v in rows}, 16, 3)
    got = {r.vec_id: r for r in clustered_embeddings(spark, str(tmp_path)).collect()}
    assert got.keys() == expected.keys()
    total = sum(d for d, _ in expected.values())
    for i, (distance, number) in expected.items():
        row = got[i]
        assert (row.cluster, row.distance, row.inertia) == (number, distance, total)
        assert row.cluster_inertia == sum(d for d, n in expected.values() if n == number)
        assert row.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[number])).encode()).hexdigest()


def test_few_equal_and_no_vectors(spark):
    def clustered(rows):
        return cluster(integer_vectors(spark.createDataFrame(rows, SCHEMA), 2))[0].collect()

    assert clustered([]) == []
    twice = clustered([(1, [0.5, -0.5], None, None, None), (1, [0.5, -0.5], None, None, None), (2, [9.0, 9.0], 0, 0, 0)])
    assert sorted((r.vec_id, r.distance) for r in twice) == [(1, 0), (1, 0), (2, 0)]
    assert len({r.cluster for r in twice if r.vec_id == 1}) == 1
