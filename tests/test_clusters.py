"""Growth clusters against many seeded runs of plain k-means. Feature rows are made up."""

from __future__ import annotations

import random

import numpy as np

from marketframe.operators.clusters import growth_clusters
from marketframe.operators.correlation import CORR_FEATURES

SCHEMA = "ticker string, " + ", ".join(f"{n} double" for n in CORR_FEATURES)


def best_known(points: np.ndarray, k: int, runs: int = 60) -> float:
    rng, best = np.random.default_rng(0), np.inf
    for _ in range(runs):
        centres = points[rng.choice(len(points), k, replace=False)]
        for _ in range(40):
            near = ((points[:, None] - centres) ** 2).sum(-1).argmin(1)
            centres = np.array([points[near == c].mean(0) if (near == c).any() else centres[c] for c in range(k)])
        best = min(best, ((points[:, None] - centres) ** 2).sum(-1).min(1).sum())
    return best


def test_clusters_are_full_stable_and_near_the_best(spark):
    rng = random.Random(4)
    rows = [(f"T{i}", *[(i % 9) * (j + 1) + rng.gauss(0, 1.5) for j in range(7)], 5.0) for i in range(150)]
    rows += [("SAME", *rows[3][1:]), ("LACKS", None, *rows[5][2:])]
    frame = spark.createDataFrame(rows, SCHEMA)
    got = {r.ticker: r for r in growth_clusters(frame).collect()}
    assert len(got) == 152 and got["LACKS"].cluster is None and got["LACKS"].distance is None
    assert got["SAME"].cluster == got["T3"].cluster
    raw = np.array([r[1:] for r in rows[:-1]])
    spread = np.ptp(raw, axis=0)
    points = (raw - raw.min(0)) / np.where(spread > 0, spread, 1)
    number = np.array([got[r[0]].cluster for r in rows[:-1]])
    assert set(number) == set(range(8))
    means = np.array([points[number == c].mean(0) for c in range(8)])
    distance = np.sqrt(((points[:, None] - means) ** 2).sum(-1))
    own = distance[np.arange(len(points)), number]
    assert np.allclose(own, [got[r[0]].distance for r in rows[:-1]], atol=1e-6)
    assert (own <= distance.min(1) + 0.01).all()
    assert (own**2).sum() <= 1.25 * best_known(points, 8)


def test_few_distinct_points_and_none(spark):
    rows = [(f"T{i}", *[float(i % 3)] * 8) for i in range(12)]
    got = growth_clusters(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.distance for r in got} == {0.0} and len({r.cluster for r in got}) == 3
    assert growth_clusters(spark.createDataFrame([], SCHEMA)).collect() == []
