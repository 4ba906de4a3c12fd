"""Returns, bins and change points on built series with known answers."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketframe.operators import changepoint, returns

START = dt.date(2026, 1, 1)


def oldest_first(spark, ticker, closes):
    rows = [(ticker, START + dt.timedelta(days=i), float(c)) for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, "ticker string, bar_date date, close double")


def test_step_growth_from_oldest(spark):
    clean = oldest_first(spark, "W", [100, 110, 120, 90, 60, 180])
    got = [r["growth_pct"] for r in returns.step_growth(clean, 2).orderBy("bar_date").collect()]
    assert got == pytest.approx([20, -50])


def test_trailing_returns_newest_first_with_padding(spark):
    clean = oldest_first(spark, "W", [100, 110, 120, 90, 60, 180])
    got = [r["growth_pct"] for r in returns.trailing_returns(clean, 1, 365, stride=2).orderBy("position").collect()]
    assert got == pytest.approx([100, -18.181818, 0], abs=1e-6)


def test_trailing_returns_pads_oldest_kept_bar(spark):
    clean = oldest_first(spark, "W", list(range(1, 401)))
    rows = returns.trailing_returns(clean).orderBy("position").collect()
    assert len(rows) == 305 and rows[0]["position"] == 0 and rows[-1]["growth_pct"] == 0.0
    assert rows[0]["close"] == 340.0


def test_quantile_bins_golden(spark):
    frame = spark.createDataFrame(
        [("Q", i, START, 1.0, float(v)) for i, v in enumerate(range(1, 11))],
        "ticker string, position int, bar_date date, close double, growth_pct double",
    )
    bins = [r["bin"] for r in returns.quantile_bins(frame).orderBy("growth_pct").collect()]
    assert bins == [1, 1, 2, 3, 4, 4, 5, 6, 7, 7]
    total = returns.bin_growth_sum(returns.quantile_bins(frame)).collect()[0]
    assert total["growth_sum"] == 15 and total["n_rows"] == 3


def test_quantile_bins_ties_and_single_row(spark):
    frame = spark.createDataFrame(
        [("T", i, START, 1.0, v) for i, v in enumerate([0.0, 0.0, 0.0, 1.0])] + [("S", 0, START, 1.0, 5.0)],
        "ticker string, position int, bar_date date, close double, growth_pct double",
    )
    got = {(r["ticker"], r["position"]): r["bin"] for r in returns.quantile_bins(frame).collect()}
    assert [got[("T", i)] for i in range(4)] == [1, 1, 1, 7]
    assert got[("S", 0)] == 1


def series(spark, ticker, labels):
    rows = [(ticker, i, START + dt.timedelta(days=i), float(i), 0.0, int(y)) for i, y in enumerate(labels)]
    return spark.createDataFrame(rows, "ticker string, idx int, bar_date date, close double, growth_pct double, bin int")


def test_posterior_golden(spark):
    post = changepoint.changepoint_posterior(series(spark, "P", [1] * 20 + [7] * 20))
    probs = {r["t"]: r["prob"] for r in post.collect()}
    assert probs[20] == pytest.approx(0.865756, abs=1e-6)
    assert probs[19] == pytest.approx(0.114263, abs=1e-6)
    assert probs[18] == pytest.approx(0.016608, abs=1e-6)
    assert sum(probs.values()) == pytest.approx(1.0)
    summary = changepoint.changepoint_summary(series(spark, "P", [1] * 20 + [7] * 20)).collect()[0]
    assert summary["best_t"] == 20 and summary["n"] == 40


def test_scores_do_not_overflow(spark):
    rng = np.random.default_rng(3)
    labels = [4] * 305
    scores = changepoint.changepoint_scores(series(spark, "F", labels), 4.0, 4.0).collect()
    assert len(scores) == 305
    assert all(r["prob"] == pytest.approx(1 / 305) for r in scores)
    noisy = changepoint.changepoint_scores(series(spark, "N", rng.integers(1, 8, 305).tolist())).collect()
    assert all(not math.isnan(r["prob"]) for r in noisy)
    assert sum(r["prob"] for r in noisy) == pytest.approx(1.0)


def test_log_gamma_matches_math(spark):
    from marketframe.functions.numeric import log_gamma

    xs = [0.1, 0.5, 1.0, 2.5, 7.0, 11.0, 123.4, 1e5]
    got = spark.createDataFrame([(x,) for x in xs], "x double").select(log_gamma("x").alias("g")).collect()
    for x, r in zip(xs, got):
        assert r["g"] == pytest.approx(math.lgamma(x), rel=1e-12, abs=1e-12)


def test_sampler_repeats_and_agrees_with_closed_form(spark):
    labels = {"A": [1] * 60 + [6] * 60, "B": [2, 5, 3, 6, 1, 7, 4] * 20}
    frame = series(spark, "A", labels["A"]).unionByName(series(spark, "B", labels["B"]))
    one = changepoint.changepoint_trace(frame, seed=7, iterations=400).orderBy("ticker", "iteration").collect()
    two = changepoint.changepoint_trace(frame.repartition(3), seed=7, iterations=400).orderBy("ticker", "iteration").collect()
    assert one == two
    assert all(0 <= r["tau"] < 120 and r["lambda1"] > 0 and r["lambda2"] > 0 for r in one if r["iteration"] > 0)
    start = [r for r in one if r["iteration"] == 0]
    assert all((r["lambda1"], r["lambda2"], r["tau"]) == (6.0, 2.0, 50) for r in start)
    trace = changepoint.changepoint_trace(frame, seed=7)
    mc = {r["ticker"]: r for r in changepoint.changepoint_mc_summary(trace).collect()}
    exact = {r["ticker"]: r for r in changepoint.changepoint_summary(frame).collect()}
    for t in labels:
        assert mc[t]["mean_lambda1"] == pytest.approx(exact[t]["mean_lambda1"], rel=0.05)
        assert mc[t]["mean_lambda2"] == pytest.approx(exact[t]["mean_lambda2"], rel=0.05)
    assert mc["A"]["mode_tau"] == exact["A"]["best_t"]


def test_histogram_against_numpy(spark):
    # A deterministic stand-in trace: the histogram must not depend on sampling.
    rows = []
    for i in range(1001):
        rows.append(("H", i, 1.0 + (i * 37 % 101) / 10.0, 3.0, i % 13))
    trace = spark.createDataFrame(rows, "ticker string, iteration int, lambda1 double, lambda2 double, tau int")
    hist = changepoint.changepoint_histogram(trace).collect()
    kept = [r for r in rows if r[1] >= 500]
    for param, pos in (("lambda1", 2), ("tau", 4)):
        values = np.array([r[pos] for r in kept], dtype=float)
        counts, edges = np.histogram(values, bins=10)
        got = sorted((r["bin"], r["count"], r["lower"], r["upper"]) for r in hist if r["parameter"] == param)
        assert [g[1] for g in got] == counts.tolist()
        assert [g[2] for g in got] == pytest.approx(edges[:-1].tolist())
        assert [g[3] for g in got] == pytest.approx(edges[1:].tolist())
    flat = sorted((r["bin"], r["count"]) for r in hist if r["parameter"] == "lambda2")
    assert flat == [(1, 501)] + [(b, 0) for b in range(2, 11)]


def test_sampler_split_frequencies_approach_closed_form(spark):
    # Series whose posterior sits at the low end while the start (tau = 50)
    # sits inside a high-label stretch: the plain sweep can be absorbed at
    # the far end; the refreshed chain must not be.
    labels = {
        "C": [7, 6, 7, 5, 7] * 12 + [4, 3, 5, 4, 2, 6, 4] * 30,
        "D": [2, 5, 3, 6, 1, 7, 4] * 40,
        "E": [1] * 80 + [6] * 80,
    }
    frame = None
    for t, ys in labels.items():
        part = series(spark, t, ys)
        frame = part if frame is None else frame.unionByName(part)
    trace = changepoint.changepoint_trace(frame, seed=11).where("iteration >= 100").collect()
    post = changepoint.changepoint_posterior(frame).collect()
    for t, ys in labels.items():
        taus = np.array([r["tau"] for r in trace if r["ticker"] == t])
        freq = np.bincount(taus, minlength=len(ys)) / len(taus)
        prob = np.zeros(len(ys))
        for r in post:
            if r["ticker"] == t:
                prob[r["t"]] = r["prob"]
        assert 0.5 * np.abs(freq - prob).sum() < 0.1, t


def _bins_from_edges(values, q=7):
    """Bins from right-closed, linearly interpolated quantile edges; the minimum is in bin 1."""
    xs = np.asarray(values, dtype=float)
    if len(xs) == 1:
        return [1]
    edges = np.quantile(xs, [k / q for k in range(q + 1)])
    return [max(1, int(np.searchsorted(edges, x, side="left"))) for x in xs]


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(st.integers(-6, 6), min_size=1, max_size=40), min_size=1, max_size=25))
def test_quantile_bins_match_interpolated_edges(spark, many):
    # Small integer returns force many ties; each list is one ticker's series.
    rows = [(f"T{i}", j, float(v)) for i, ys in enumerate(many) for j, v in enumerate(ys)]
    frame = spark.createDataFrame(rows, "ticker string, position int, growth_pct double").select(
        "ticker", "position", F.lit(None).cast("date").alias("bar_date"), F.lit(1.0).alias("close"), "growth_pct"
    )
    got = {(r["ticker"], r["position"]): r["bin"] for r in returns.quantile_bins(frame).collect()}
    for i, ys in enumerate(many):
        assert [got[(f"T{i}", j)] for j in range(len(ys))] == _bins_from_edges(ys)
