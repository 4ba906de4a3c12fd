"""The quality classifier on made-up texts: held-out accuracy, and odd rows."""

from __future__ import annotations

import random

import numpy as np

from marketframe.llm.quality import Learning, followed_leader, hashed_ngrams, learn, probability, score

DOCS = "doc_id long, text string, score double, label double, quality int"
SMALL = Learning(bits=14)


def made(seed: int, n: int) -> list[tuple[int, str, int]]:
    """Plain sentences (1), and ones full of signs or of one repeated phrase (0)."""
    rng, words = random.Random(seed), [f"word{i}" for i in range(500)]
    out = []
    for i in range(n):
        text, good = [rng.choice(words) for _ in range(rng.randrange(20, 200))], i % 3 > 0
        if not good:
            text = [w + "$$$" for w in text] if rng.random() < 0.5 else text[:2] * 40
        out.append((i + seed * n, " ".join(text), int(good)))
    return out


def frame(spark, rows):
    return spark.createDataFrame([(i, t, None, 9.0, 7) for i, t in rows], DOCS)


def test_held_out_texts_are_told_apart(spark):
    known, new = made(1, 300), made(2, 150)
    labels = spark.createDataFrame([(i, q) for i, _, q in known] + [(known[0][0], None), (-5, 1), (known[1][0], 7)], "doc_id long, quality int")
    weights = learn(frame(spark, [(i, t) for i, t, _ in known]), labels, SMALL)
    assert np.array_equal(weights, learn(frame(spark, [(i, t) for i, t, _ in known[::-1]]), labels, SMALL))
    scores = {r.doc_id: r.score for r in score(frame(spark, [(i, t) for i, t, _ in new]), weights).collect()}
    right = [(scores[i] >= 0.7) == bool(q) for i, _, q in new]
    assert np.mean(right) >= 0.95


def test_weights_follow_the_rule_for_each_coordinate():
    how, rng = Learning(bits=4, sparsity=0.1), np.random.default_rng(3)
    examples = [(np.sort(rng.choice(16, 5, replace=False)), rng.random(5), float(rng.integers(2))) for _ in range(60)]
    z, n = [0.0] * 16, [0.0] * 16

    def weight(i):
        if abs(z[i]) <= how.sparsity:
            return 0.0
        return -(z[i] - np.sign(z[i]) * how.sparsity) / ((how.smoothing + n[i] ** 0.5) / how.rate + how.shrinkage)

    for buckets, values, label in examples:
        w = {i: weight(i) for i in buckets}
        p = probability(sum(w[i] * v for i, v in zip(buckets, values, strict=True)))
        for i, v in zip(buckets, values, strict=True):
            g = (p - label) * v
            z[i] += g - ((n[i] + g * g) ** 0.5 - n[i] ** 0.5) / how.rate * w[i]
            n[i] += g * g
    assert np.allclose(followed_leader(iter(examples), how), [weight(i) for i in range(16)])


def test_features_of_odd_texts():
    texts = ["", "a a a a", " \n", "é" * 5000, "x y x y", "a"]
    row, bucket, value = hashed_ngrams(texts, 18)
    for i, text in enumerate(texts):
        mine = dict(zip(bucket[row == i].tolist(), value[row == i].tolist(), strict=True))
        assert mine.pop(0) == 1.0
        assert not mine or np.isclose(sum(v * v for v in mine.values()), 1.0)
        assert (1 in mine) == (text in ("a a a a", "x y x y"))


def test_null_empty_repeated_and_no_rows(spark):
    texts = [(1, None), (2, ""), (3, "some words"), (3, "some words"), (4, "long " * 100_000)]
    nothing = spark.createDataFrame([], "doc_id long, quality int")
    weights = learn(frame(spark, texts), nothing, SMALL)
    assert sorted((r.doc_id, r.score) for r in score(frame(spark, texts), weights).collect()) == [(i, 0.5) for i in (1, 2, 3, 3, 4)]
    assert score(frame(spark, []), weights).collect() == []
