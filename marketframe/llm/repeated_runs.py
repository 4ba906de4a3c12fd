"""Find stretches of words that repeat with a fixed period, and collapse them to one period.

For each power-of-two length, every stretch of that many words gets a number,
equal for equal stretches of one document: the numbers of its two halves
make it. A stretch that comes back twice, both times after the same gap of at
most twice its length, proposes that gap as a period. A proposal is then
extended to both sides word by word, and found runs are kept once. Every run
that holds its period three times is proposed at the length that first
covers the period.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.shared import slices, texts_of

RUNS = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
ABSENT = -1


def proposals(words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and the period that each proposes, for every power-of-two length in turn.

    ``words`` numbers the words so that no two documents share a number.
    Only stretches with three or more occurrences go on to the next length,
    since shorter parts of a repeating stretch repeat as well.
    """
    at, key, length = np.arange(len(words)), words.astype(np.int64), 1
    while len(at):
        order = np.argsort(key, kind="stable")
        at, key = at[order], key[order]
        new = np.r_[True, key[1:] != key[:-1]]
        name = np.cumsum(new) - 1
        often = np.bincount(name)[name] >= 3
        at, name = at[often], name[often]
        if not len(at):
            return
        gap = np.diff(at)
        # Three occurrences in a row, evenly spaced.
        even = (name[2:] == name[:-2]) & (gap[1:] == gap[:-1]) & (gap[1:] <= 2 * length)
        yield at[:-2][even], gap[:-1][even]
        numbers = np.full(len(words) + length, ABSENT)
        numbers[at] = name
        follows = numbers[at + length]
        at, key = at[follows >= 0], name[follows >= 0] * len(words) + follows[follows >= 0]
        length *= 2


def extended(words: np.ndarray, at: np.ndarray, period: int, least: int) -> list[tuple[int, int, int]]:
    """The longest stretches of at least ``least`` words with ``period`` around the positions ``at``."""
    same = np.r_[False, words[period:] == words[:-period], False]
    edges = np.flatnonzero(same[1:] != same[:-1])
    starts, stops = edges[::2], edges[1::2]
    hit = np.unique(np.searchsorted(starts, at, side="right") - 1)
    return [(s, e - s + period, period) for s, e in zip(starts[hit].tolist(), stops[hit].tolist(), strict=True) if e - s + period >= least]


def runs_of(words: np.ndarray, document: np.ndarray, bounds: np.ndarray, least_words: int, least_periods: int) -> dict[int, list[tuple[int, int, int]]]:
    """Runs (start, length, period) by document; ``bounds`` are the documents' first places in ``words``, and the end."""
    found: dict[int, set[tuple[int, int, int]]] = {}
    for at, periods in proposals(words):
        if not len(at):
            continue
        order = np.lexsort((at, periods, document[at]))
        at, periods = at[order], periods[order]
        owner = document[at]
        cuts = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (periods[1:] != periods[:-1])])
        for first, last in zip(cuts, [*cuts[1:], len(at)], strict=True):
            d, p = int(owner[first]), int(periods[first])
            begin, end = bounds[d], bounds[d + 1]
            found.setdefault(d, set()).update(extended(words[begin:end], at[first:last] - begin, p, max(least_words, least_periods * p)))
    return {d: sorted(runs) for d, runs in found.items() if runs}


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by single spaces, without those that lie after the first period of a run."""
    if runs:
        keep = np.ones(len(words), bool)
        for start, length, period in runs:
            keep[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(keep)]
    return b" ".join(words)


def repeated_runs(docs: DataFrame, least_words: int = 6, least_periods: int = 4) -> DataFrame:
    """``runs`` of every document, by start and period, and its ``collapsed`` text.

    Words are cut at ASCII white space and compared as they are; texts are
    read whole. A run has at least ``least_words`` words and ``least_periods``
    (three or more) times its smallest period, and no neighbouring word
    continues it. Runs may overlap. Null and empty texts have no runs and an empty
    collapsed text. Repeated rows are answered each, other columns are ignored.
    """
    if least_periods < 3:
        raise ValueError("least_periods must be at least 3")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1, 1 << 20):
            # Splitting bytes cuts at ASCII white space only.
            texts = [text.encode().split() for text in batch.column(1).to_pylist()]
            sizes = np.array([len(t) for t in texts], np.int64)
            bounds = np.r_[0, np.cumsum(sizes)]
            document = np.repeat(np.arange(len(texts)), sizes)
            every = pa.array([w for t in texts for w in t], pa.binary()).dictionary_encode()
            words = document * max(1, len(every.dictionary)) + every.indices.to_numpy().astype(np.int64)
            runs = runs_of(words, document, bounds, least_words, least_periods)
            named = [[{"start": s, "length": n, "period": p} for s, n, p in runs.get(d, ())] for d in range(len(texts))]
            collapsed = [collapse(t, runs.get(d, [])).decode() for d, t in enumerate(texts)]
            kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(named, kind), pa.array(collapsed, pa.string())], ["doc_id", "runs", "collapsed"])

    return texts_of(docs).mapInArrow(find, RUNS)


def run_digests(found: DataFrame) -> DataFrame:
    """Per document of :func:`repeated_runs`: number of runs, the run that repeats most often, and digests of all runs and the collapsed text."""
    # Runs come by start and period, so the first of equal exponents stays; cross products compare them exactly.
    none = F.lit(None).cast("struct<start: long, length: long, period: long>")
    most = F.reduce("runs", none, lambda best, r: F.when(best.isNull() | (r["length"] * best["period"] > best["length"] * r["period"]), r).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n")))
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), most.alias("most"), F.array_join(lines, "").alias("lines"), "collapsed").select(
        "doc_id", "n_runs", "most.start", "most.length", "most.period",
        F.expr("most.length * 1000 div most.period").alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
