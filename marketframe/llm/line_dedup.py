"""Delete repeated runs of lines, found with a suffix array over line ids.

All documents are one long sequence of line ids. Prefix doubling sorts its
suffixes: round k ranks them by their first 2^k lines, using the ranks of round
k-1 at each suffix and 2^(k-1) lines on. Suffixes of equal rank form an interval
with a common prefix of at least 2^k lines. In each interval the first place
in the corpus keeps its lines and all others are later copies of it. Suffixes that no
other shares leave the sort, so each round has fewer rows. The longest prefix a
deleted line shares with an earlier place tells where its run was copied from.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketframe.llm.shared import slices, staged, texts_of
from marketframe.sources.tables import read_table


def ranked(suffixes: DataFrame, *keys: str) -> DataFrame:
    """Rank the suffixes (``doc_id``, ``line``) that share their ``keys`` with others by these keys.

    Adds ``rank``, growing with the keys, and the place of the ``first`` suffix of each rank. Keys are counted before they are sorted, so a very
    common line is one row in the sort.
    """
    shared = suffixes.groupBy(*keys).agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "line")).alias("first")).where("n > 1").drop("n")
    order = staged(shared.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("place", F.monotonically_increasing_id()), "line-ranks")
    return staged(suffixes.join(order, list(keys)).select("doc_id", "line", F.col("place").alias("rank"), "first"), "suffixes")


def later_copies(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``line`` and ``size`` of all blocks of 1, 2, 4, ... lines that occurred before, and ``from_doc`` and ``from_line``, where first."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n", -1)).alias("line", "content"))
    # Two hashes make an id of 96 bits.
    later, source = F.struct("doc_id", "line") != F.col("first"), (F.col("first.doc_id").alias("from_doc"), F.col("first.line").alias("from_line"))
    suffixes, size, found = ranked(lines.select("doc_id", "line", F.xxhash64("content").alias("x"), F.hash("content").alias("y")), "x", "y"), 1, []
    while not suffixes.isEmpty():
        found.append(suffixes.where(later).select("doc_id", "line", F.lit(size).alias("size"), *source))
        # The rank of the suffix that starts ``size`` lines on; there is none if its block is unique or the document ends.
        on = Window.partitionBy("doc_id").orderBy("line").rangeBetween(size, size)
        pairs = suffixes.select("doc_id", "line", "rank", F.max("rank").over(on).alias("next")).where("next is not null")
        suffixes, size = ranked(pairs, "rank", "next"), 2 * size
    return functools.reduce(DataFrame.union, found) if found else suffixes.select("doc_id", "line", F.lit(1).alias("size"), *source)


def repeated_runs(copies: list[tuple[int, int]], words: list[int], least_words: int) -> list[tuple[int, int]]:
    """Maximal runs of lines (first, one past the last) covered by later copies (size, line) of one document.

    Copies of one size that start on neighbouring lines overlap in all but one
    line and are parts of one longer run; single lines stand for themselves.
    """
    runs: list[list[int]] = []
    before = (0, 0)
    for size, line in sorted(copies):
        if runs and size > 1 and before == (size, line - 1):
            runs[-1][1] = line + size
        else:
            runs.append([line, line + size])
        before = (size, line)
    merged: list[tuple[int, int]] = []
    for first, stop in sorted(r for r in runs if sum(words[r[0] : r[1]]) >= least_words):
        if merged and first <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(stop, merged[-1][1]))
        else:
            merged.append((first, stop))
    return merged


def traced(run: tuple[int, int], first: dict[tuple[int, int], tuple[int, int]], sizes: dict[int, int]) -> list[dict]:
    """A deleted run as pieces that each were copied from one place, in order.

    ``first`` gives the first place of each copied block (size, line), ``sizes``
    the greatest block copied at each line. A piece starts with the greatest
    block there and goes on while the blocks that follow first stood side by side too.
    """
    pieces, (line, stop) = [], run
    while line < stop:
        size, n = sizes[line], sizes[line]
        doc, source = first[size, line]
        while first.get((size, line + n - size + 1)) == (doc, source + n - size + 1):
            n += 1
        n = min(n, stop - line)
        pieces.append({"line": line, "lines": n, "from_doc": doc, "from_line": source})
        line += n
    return pieces


def without_repeated_lines(docs: DataFrame, least_words: int = 10) -> DataFrame:
    """``docs`` with the later copies of repeated line runs deleted.

    Returns ``doc_id``, ``text`` (the lines that stay), ``removed_lines`` and
    ``removed_runs``: the first ``line`` and number of ``lines`` of each piece that was copied as a
    whole, and the document and line where it first stood. A run counts if it has
    ``least_words`` words or more, so short lines that agree by chance stay; with 1,
    all runs count but blank lines alone, which only space the text. The
    first copy, in order of document and line, always stays. Null texts are
    empty and stay so. Rows that repeat a ``doc_id``
    with one text each get the same result. Other columns are ignored; an empty table gives no rows.
    """
    texts = texts_of(docs)
    by_doc = later_copies(texts).groupBy("doc_id").agg(F.collect_list(F.struct("size", "line", "from_doc", "from_line")).alias("copies"))

    def delete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1, 1 << 20):
            kept, removed, runs = [], [], []
            for text, found in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                cut, pieces = [], []
                if found:
                    lines = text.split("\n")
                    cut = repeated_runs([(c["size"], c["line"]) for c in found], [len(x.split()) for x in lines], least_words)
                    places = {(c["size"], c["line"]): (c["from_doc"], c["from_line"]) for c in found}
                    sizes = {line: size for size, line in sorted(places)}
                    pieces = [piece for run in cut for piece in traced(run, places, sizes)]
                    for first, stop in reversed(cut):
                        del lines[first:stop]
                    text = "\n".join(lines)
                kept.append(text)
                removed.append(sum(b - a for a, b in cut))
                runs.append(pieces)
            spans = pa.array(runs, pa.list_(pa.struct([(name, pa.int64()) for name in ("line", "lines", "from_doc", "from_line")])))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.string()), pa.array(removed, pa.int64()), spans], ["doc_id", "text", "removed_lines", "removed_runs"])

    # The copies grow with the corpus, so they are never broadcast: texts move once at every size.
    return texts.join(staged(by_doc, "line-copies").hint("merge"), "doc_id", "left").mapInArrow(delete, "doc_id long, text string, removed_lines long, removed_runs array<struct<line:long,lines:long,from_doc:long,from_line:long>>")


def documents_without_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the line runs that an earlier document or line already has, however short, and where each came from."""
    return without_repeated_lines(read_table(spark, tables, "documents"), least_words=1)
