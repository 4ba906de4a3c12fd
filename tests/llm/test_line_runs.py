"""Deleted line runs and their sources against brute force on made-up texts."""

from __future__ import annotations

import random

from marketframe.llm import line_dedup


def test_deleted_runs_and_their_sources_equal_brute_force(spark):
    rng = random.Random(11)
    passages = [[rng.choice(["a", "b c", "d", "", "e", "f g h"]) + (str(rng.randrange(9)) if rng.random() < 0.6 else "") for _ in range(rng.randint(1, 13))] for _ in range(9)]
    docs = {i: [line for _ in range(rng.randint(0, 5)) for line in rng.choice([*passages, [f"only {i}"], ["", ""]])] for i in range(60)}
    texts = {i: "\n".join(lines) for i, lines in docs.items()}
    docs = {i: text.split("\n") for i, text in texts.items()}
    first: dict[tuple, tuple[int, int]] = {}
    for i, lines in docs.items():
        for k in range(len(lines)):
            for size in (1, 2, 4, 8, 16, 32, 64):
                if k + size <= len(lines):
                    first.setdefault(tuple(lines[k : k + size]), (i, k))

    def copied(i, k, size):
        return k >= 0 and k + size <= len(docs[i]) and first[tuple(docs[i][k : k + size])] != (i, k)

    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r for r in line_dedup.without_repeated_lines(rows, least_words=1).collect()}
    plain = 0
    for i, lines in docs.items():
        gone = {k for k in range(len(lines)) if lines[k] and copied(i, k, 1)}
        # Blank lines go with the words that they were copied with.
        k = 0
        while k < len(lines):
            end = k
            while copied(i, end, 2):
                end += 1
            if end > k and any(lines[k : end + 1]):
                gone |= set(range(k, end + 1))
            k = end + 1
        assert got[i].text == "\n".join(line for k, line in enumerate(lines) if k not in gone) and got[i].removed_lines == len(gone)
        assert sorted(k for r in got[i].removed_runs for k in range(r.line, r.line + r.lines)) == sorted(gone)
        for r in got[i].removed_runs:
            assert (r.from_doc, r.from_line) < (i, r.line)
            assert docs[r.from_doc][r.from_line : r.from_line + r.lines] == lines[r.line : r.line + r.lines]
            longest = max(size for size in (1, 2, 4, 8, 16, 32, 64) if copied(i, r.line, size))
            assert r.lines >= longest and (r.from_doc, r.from_line) == first[tuple(lines[r.line : r.line + longest])]
            plain += first[(lines[r.line],)] == (r.from_doc, r.from_line)
    # The first place of a line alone often isn't where its run came from.
    assert plain < sum(len(r.removed_runs) for r in got.values())
