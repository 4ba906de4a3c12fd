"""Correlation, watchlists and the symbol universe on built inputs."""

from __future__ import annotations

import pytest

from marketframe.operators import correlation, universe


def members(spark, vectors: dict[str, tuple]):
    names = ["f1", "f2", "f3", "f4"]
    rows = [("wl", t, *[None if v is None else float(v) for v in vec]) for t, vec in vectors.items()]
    df = spark.createDataFrame(rows, "watchlist string, ticker string, " + ", ".join(f"{n} double" for n in names))
    return df, names


def test_correlation_golden(spark):
    df, names = members(spark, {
        "A": (1, 2, 3, 4), "B": (8, 6, 4, 2), "C": (1, 3, 2, 4), "D": (1, None, 3, 4), "E": (5, 5, 5, 5),
    })
    got = {(r["ticker_a"], r["ticker_b"]): r["corr"] for r in correlation.ticker_correlation(df, names).collect()}
    assert got[("A", "B")] == pytest.approx(-1.0)
    assert got[("A", "C")] == pytest.approx(0.8)
    assert got[("A", "D")] == pytest.approx(1.0)
    assert got[("A", "E")] is None and got[("E", "E")] is None
    assert len(got) == 25
    for (a, b), v in got.items():
        assert v == got[(b, a)]
        if a == b and v is not None:
            assert v == 1.0


def test_feature_matrix_keeps_nulls(spark):
    feats = spark.createDataFrame(
        [("X", 0.5, None, 1.0, 10.0, 11.0, 9.0, 12.0, 3.0)],
        "ticker string, " + ", ".join(f"{n} double" for n in correlation.CORR_FEATURES),
    )
    rows = {r["feature"]: r["value"] for r in correlation.feature_matrix(feats).collect()}
    assert len(rows) == 8 and rows["mse"] is None and rows["r2"] == 0.5


def test_symbol_resolution_and_universe(spark):
    # Made-up typed watchlist entries: padded, lower case and misspelt.
    watch = spark.createDataFrame(
        [(1, "w", " aaa "), (2, "w", "bbb"), (3, "w", "zzz"), (4, "w", "aaa")],
        "entry_id long, watchlist string, symbol_text string",
    )
    symbols = spark.createDataFrame(
        [("AAA.A", "n"), ("AAA.B", "n"), ("BBB", "n"), (".X", "n"), ("BBB", "n")], "symbol string, company_name string"
    )
    feed = spark.createDataFrame([("AAA",)], "ticker string")
    res = {r["entry_id"]: (r["resolved"], r["matched"]) for r in correlation.symbol_resolution(watch, symbols, feed).collect()}
    assert res == {1: ("AAA", True), 2: ("BBB", True), 3: ("ZZZ", False), 4: ("AAA", True)}
    roots = [r["root"] for r in universe.ticker_universe(symbols).collect()]
    assert sorted(roots) == sorted(["AAA", "AAA", "BBB", "", "BBB"])
    classes = {r["root"]: r["n_classes"] for r in universe.ticker_universe_distinct(symbols).collect()}
    assert classes == {"AAA": 2, "BBB": 1, "": 1}
    manifest = universe.request_manifest(symbols, {"profile": "https://p.example/{symbol}"}).collect()
    assert sorted(r["url"] for r in manifest) == sorted(
        ["https://p.example/AAA.A", "https://p.example/AAA.B", "https://p.example/BBB", "https://p.example/.X"]
    )


def test_watchlist_filter_one_row_per_pair(spark, sf001):
    from marketframe.plans import analytics

    rows = analytics.watchlist_filter(spark, sf001).collect()
    keys = [(r["watchlist"], r["ticker"]) for r in rows]
    assert len(keys) == len(set(keys))


def test_peer_topk_matches_brute_force_with_missing_values(spark):
    import math
    import random

    rng = random.Random(11)
    names = list(correlation.CORR_FEATURES)
    rows = []
    for i in range(60):
        vec = [rng.uniform(-5, 5) * (j + 1) for j in range(8)]
        if i % 7 == 0:
            vec[3] = None
        if i % 11 == 0:
            vec[0] = None
        if i == 5:
            vec = [2.0] * 8
        rows.append((f"T{i:02d}", *vec))
    feats = spark.createDataFrame(rows, "ticker string, " + ", ".join(f"{n} double" for n in names))
    got = [(r["ticker_a"], r["rank"], r["ticker_b"], r["corr"]) for r in correlation.peer_correlation_topk(feats).collect()]

    def corr(a, b):
        pts = [(x, y) for x, y in zip(a, b) if x is not None and y is not None]
        xs, ys = [p[0] for p in pts], [p[1] for p in pts]
        if len(pts) < 2 or max(xs) == min(xs) or max(ys) == min(ys):
            return None
        mx, my = sum(xs) / len(xs), sum(ys) / len(ys)
        sxy = sum((x - mx) * (y - my) for x, y in pts)
        return sxy / math.sqrt(sum((x - mx) ** 2 for x in xs) * sum((y - my) ** 2 for y in ys))

    vecs = {r[0]: list(r[1:]) for r in rows}
    expected = []
    for a in vecs:
        scored = [(b, corr(vecs[a], vecs[b])) for b in vecs if b != a]
        scored = sorted([s for s in scored if s[1] is not None], key=lambda s: (-s[1], s[0]))[:5]
        expected += [(a, i + 1, b, c) for i, (b, c) in enumerate(scored)]
    assert sorted(g[:3] for g in got) == sorted(e[:3] for e in expected)
    lookup = {g[:3]: g[3] for g in got}
    for e in expected:
        assert lookup[e[:3]] == pytest.approx(e[3], abs=1e-12)


def test_correlation_over_period_growth(spark):
    """Two tickers move alike, one against them, one not at all."""
    rows = [("w", "UP", 1.0, 2.0, 3.0), ("w", "UP2", 10.0, 20.0, 30.0), ("w", "DOWN", 3.0, 2.0, 1.0), ("w", "FLAT", 5.0, 5.0, 5.0)]
    members = spark.createDataFrame(rows, "watchlist string, ticker string, growth_1 double, growth_2 double, growth_3 double")
    found = {(r.ticker_a, r.ticker_b): r["corr"] for r in correlation.ticker_correlation(members, ["growth_1", "growth_2", "growth_3"]).collect()}
    assert len(found) == 16
    assert abs(found["UP", "UP2"] - 1) < 1e-12 and abs(found["DOWN", "UP"] + 1) < 1e-12
    assert found["FLAT", "UP"] is None and found["FLAT", "FLAT"] is None and found["UP", "UP"] == 1


def test_peers_equal_all_pairs_beyond_five(spark):
    """Enough tickers for the search to prune, and more peers than the usual five."""
    import numpy as np

    rng = np.random.default_rng(5)
    centres = rng.standard_normal((40, 8))
    x = centres[rng.integers(0, 40, 1200)] + 0.2 * rng.standard_normal((1200, 8))
    names = [f"T{i:04d}" for i in range(len(x))]
    features = spark.createDataFrame([(n, *map(float, v)) for n, v in zip(names, x)], ["ticker", *correlation.CORR_FEATURES])
    got = {(r.ticker_a, r.ticker_b) for r in correlation.peer_correlation_topk(features, 10).collect()}
    z = x - x.mean(axis=1, keepdims=True)
    z /= np.linalg.norm(z, axis=1, keepdims=True)
    similar = z @ z.T
    np.fill_diagonal(similar, -2)
    assert got == {(names[i], names[j]) for i, row in enumerate(similar) for j in np.argsort(-row)[:10]}


def test_peer_candidates_stay_few_among_copies(spark):
    """Copies of a vector are searched once, and the candidates of the others don't grow with the universe."""
    import numpy as np

    rng = np.random.default_rng(8)
    x = rng.standard_normal((3000, 3)) @ rng.standard_normal((3, 8))
    points = spark.createDataFrame([(f"T{i:04d}", [*map(float, v)], 255) for i, v in enumerate(x)], "id string, v array<double>, mask int")
    correlation.ensure_checkpoint_dir(spark)
    assert correlation.peer_candidates(points).count() < 30 * len(x)
    same = spark.createDataFrame([(f"C{i:03d}", *map(float, x[i % 2])) for i in range(400)], ["ticker", *correlation.CORR_FEATURES])
    got = {(r.ticker_a, r["rank"]): r.ticker_b for r in correlation.peer_correlation_topk(same).collect()}
    assert len(got) == 2000
    assert [got["C000", n] for n in range(1, 6)] == ["C002", "C004", "C006", "C008", "C010"]
    assert [got["C399", n] for n in range(1, 6)] == ["C001", "C003", "C005", "C007", "C009"]
