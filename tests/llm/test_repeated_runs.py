"""Repeated runs against trying every period at every place. All texts are made up."""

from __future__ import annotations

import hashlib
import random

from marketframe.llm.repeated_runs import repeated_runs, run_digests

DOCS = "doc_id long, text string, runs int, start int, words int"


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Every longest stretch of each period, without those that have a smaller period."""
    n, out = len(words), []
    for q in range(1, n // 4 + 1):
        start = 0
        while start + q < n:
            end = start
            while end + q < n and words[end] == words[end + q]:
                end += 1
            stretch = words[start : end + q]
            if len(stretch) >= max(6, 4 * q) and not any(stretch[r:] == stretch[:-r] for r in range(1, q)):
                out.append((start, len(stretch), q))
            start = end + 1
    return sorted(out)


def texts() -> list[str | None]:
    rng = random.Random(11)
    out = [None, "", " \n\t ", "a", "x " * 5, "x " * 6, "no\x1cbreak here " * 4, "a b a b a b a", "a b a b a b a b", "a a b " * 9 + "c " * 30]
    for _ in range(300):
        letters = "ab" if rng.random() < 0.5 else "abcdefgh"
        words: list[str] = []
        while len(words) < rng.randrange(1, 120):
            unit = [rng.choice(letters) for _ in range(rng.randrange(1, 12))]
            words += (unit * 9)[: rng.randrange(1, 9 * len(unit))]
        out.append(rng.choice([" ", "\n", "\t "]).join(words))
    return out


def test_runs_and_collapsed_texts_equal_the_plain_search(spark):
    made = texts()
    docs = spark.createDataFrame([(i, t, 1, 2, 3) for i, t in enumerate(made)], DOCS)
    found = repeated_runs(docs)
    digests = {r.doc_id: r for r in run_digests(found).collect()}
    rows = found.collect()
    assert len(rows) == len(digests) == len(made)
    for row in rows:
        words = [w.decode() for w in (made[row.doc_id] or "").encode().split()]
        expected = plain_runs(words)
        assert [tuple(r) for r in row.runs] == expected, words
        dropped = {i for s, n, q in expected for i in range(s + q, s + n)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
        d = digests[row.doc_id]
        best = min(expected, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None, None, None))
        assert (d.n_runs, d.start, d.length, d.period) == (len(expected), *best)
        assert d.exponent_milli == (best[1] * 1000 // best[2] if expected else None)
        assert d.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{q}\n" for s, n, q in expected).encode()).hexdigest()
        assert d.collapsed_sha256 == hashlib.sha256(row.collapsed.encode()).hexdigest()


def test_long_text_and_empty_table(spark):
    unit = [f"w{i}" for i in range(700)]
    text = " ".join(unit * 60 + ["end"])
    row = repeated_runs(spark.createDataFrame([(1, text, 1, 2, 3)], DOCS)).first()
    assert [tuple(r) for r in row.runs] == [(0, 42_000, 700)] and row.collapsed == " ".join([*unit, "end"])
    assert run_digests(repeated_runs(spark.createDataFrame([], DOCS))).collect() == []
