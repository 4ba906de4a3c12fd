"""Similarity join of texts on the Jaccard index of their word n-grams.

MinHash signatures are cut into bands. Texts that agree on a whole band meet in
a bucket, and every pair there is verified on the full n-gram sets. The number
of rows and bands follows from the recall wanted at the threshold.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.components import components, local_roots
from marketframe.llm.shared import slices, staged, texts_of
from marketframe.sources.tables import read_table

#: Texts of a bucket that one task compares with each other; larger buckets are cut into blocks, and pairs of blocks are dealt out.
BLOCK = 256
BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True


def band_plan(threshold: float, recall: float, most_hashes: int = 64) -> tuple[int, int]:
    """Rows and bands: the most selective plan of up to ``most_hashes`` hash
    functions that finds a pair just at ``threshold`` with probability ``recall``."""
    for rows in range(16, 0, -1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows))
        if rows * bands <= most_hashes:
            return rows, bands
    raise ValueError("no plan of that many hash functions reaches the recall")


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def ngram_hashes(texts: list[bytes], words: int) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the word n-grams of all texts in a row, repeats included, and where each text's begin and end.

    Words are what ASCII white space separates. A text of fewer words is one n-gram; one without words has none.
    """
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    space = SPACES[data]
    starts = np.flatnonzero(~space & np.concatenate(([True], space[:-1])))
    stops = np.flatnonzero(space & np.concatenate(([False], ~space[:-1])))
    powers = np.full(len(data) + 1, BASE)
    powers[0] = 1
    np.cumprod(powers, out=powers)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:-1])))
    powers[1:] = INVERSE
    powers[0] = 1
    np.cumprod(powers, out=powers)
    word = mixed((sums[stops] - sums[starts]) * powers[starts])
    ends = np.cumsum([len(t) + 1 for t in texts])
    last = np.searchsorted(starts, ends)  # one past each text's last word
    first = np.concatenate(([0], last[:-1]))
    count = last - first
    grams = np.where(count >= words, count - words + 1, np.minimum(count, 1))
    stop = np.cumsum(grams)
    owner = np.repeat(np.arange(len(texts)), grams)
    at = np.arange(len(owner)) - (stop - grams)[owner] + first[owner]
    padded = np.concatenate((word, np.zeros(words, np.uint64)))
    out = np.zeros(len(owner), np.uint64)
    for k in range(words):
        out = mixed(out + np.where(at + k < last[owner], padded[at + k], np.uint64(k)))
    return out, np.column_stack((stop - grams, stop))


def signatures(docs: DataFrame, words: int, rows: int, bands: int) -> DataFrame:
    """``doc_id``, ``digest`` of the text's words and ``bands``, one hash for each band (none for texts without words)."""
    seeds = mixed(np.arange(1, rows * bands + 1, dtype=np.uint64) * BASE) | np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1, 1 << 20):
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            grams, spans = ngram_hashes(texts, words)
            full = np.flatnonzero(spans[:, 1] > spans[:, 0])
            found = np.zeros((len(texts), bands), np.uint64)
            if len(full):
                for k, seed in enumerate(seeds):
                    least = np.minimum.reduceat(grams * seed ^ (grams >> np.uint64(32)), spans[full, 0])
                    found[full, k // rows] = mixed(found[full, k // rows] + least)
            has = spans[:, 1] > spans[:, 0]
            banded = [row if ok else row[:0] for row, ok in zip(found.view(np.int64), has, strict=True)]
            digests = [hashlib.md5(b" ".join(t.split())).digest() for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(digests, pa.binary()), pa.array(banded, pa.list_(pa.int64()))], ["doc_id", "digest", "bands"])

    return docs.mapInArrow(sign, "doc_id long, digest binary, bands array<long>")


def gram_sets(docs: DataFrame, wanted: DataFrame, words: int, filter_words: int = 1 << 20) -> DataFrame:
    """``doc_id`` and ``grams``, the text's distinct n-gram hashes as packed integers, of the ``wanted`` documents.

    A bitmap of hashed ids, never over ``filter_words`` times 64 bits, picks them
    while texts are read, so texts aren't shuffled. A few others may slip through; the caller's join drops them.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(64 * filter_words))
    bits = wanted.select(F.shiftright(place, 6).alias("word"), F.expr("shiftleft(1L, cast(pmod(xxhash64(doc_id), 64) as int))").alias("bit"))
    found = bits.groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas()
    bitmap = np.zeros(filter_words, np.int64)
    bitmap[found["word"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            at = whole.column(2).to_numpy()
            yield from packed(whole.filter(pa.array((shared.value[at >> 6] >> (at & 63) & 1) == 1)))

    def packed(whole: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for batch in slices([whole], 1, 1 << 20):
            grams, spans = ngram_hashes(batch.column(1).cast(pa.binary()).to_pylist(), words)
            packed = [np.unique(grams[a:b]).tobytes() for a, b in spans.tolist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], ["doc_id", "grams"])

    return docs.select("doc_id", "text", place.alias("place")).mapInArrow(collect, "doc_id long, grams binary")


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many members each set on the left shares with each on the right."""
    both = left + right
    owner = np.repeat(np.arange(len(both)), [len(s) for s in both])
    _, column, times = np.unique(np.concatenate(both), return_inverse=True, return_counts=True)
    shared = times > 1
    place = np.cumsum(shared) - 1
    keep = shared[column]
    owner, column = owner[keep], place[column[keep]]
    total = np.zeros((len(left), len(right)), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for start in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(column, (start, start + 4096))
        held = np.zeros((len(both), 4096), np.float32)
        held[owner[a:b], column[a:b] - start] = 1
        total += held[: len(left)] @ held[len(left) :].T
    return total.astype(np.int64)


def compare_block(band: int, rows: dict[str, list], sides: np.ndarray, crossed: bool, threshold: float) -> list[tuple[int, int, int]]:
    """(text, copies linked, smallest text connected here) for the texts of one block, or of two blocks against each other.

    A pair counts only in the first band that it shares, so it counts once.
    """
    ids = np.array(rows["doc_id"])
    keep = np.unique(ids, return_index=True)[1]
    ids, sides = ids[keep], sides[keep]
    bands = np.array([rows["bands"][i] for i in keep])
    sets = [np.frombuffer(rows["grams"][i], np.uint64) for i in keep]
    sizes, copies = np.array([len(s) for s in sets]), np.array(rows["copies"])[keep]
    one, two = (np.flatnonzero(sides == 0), np.flatnonzero(sides == 1)) if crossed else (np.arange(len(ids)),) * 2
    wanted = np.minimum(sizes[one][:, None], sizes[two]) >= threshold * np.maximum(sizes[one][:, None], sizes[two])
    if not crossed:
        wanted &= one[:, None] < two
    for k in range(band):
        wanted &= bands[one, k][:, None] != bands[two, k]
    a, b = np.flatnonzero(wanted.any(axis=1)), np.flatnonzero(wanted.any(axis=0))
    if not len(a):
        return []
    one, two, wanted = one[a], two[b], wanted[np.ix_(a, b)]
    common = overlaps([sets[i] for i in one], [sets[i] for i in two])
    union = sizes[one][:, None] + sizes[two] - common
    i, j = np.nonzero(wanted & (common >= threshold * union - 1e-9))
    i, j = one[i], two[j]
    links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
    roots = local_roots(len(ids), i, j)
    return [(int(ids[r]), int(links[r]), int(ids[roots[r]])) for r in np.flatnonzero(links)]


def verified(members: DataFrame, threshold: float) -> DataFrame:
    """Compare the texts of each bucket. Needs the columns of ``compare_block`` and the keys ``bucket``, ``i``, ``j``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, rows, out = None, {}, []

        def finish() -> None:
            if key and len(rows["doc_id"]) > 1:
                out.extend(compare_block(rows["band"][0], rows, np.array(rows["side"]), key[1] != key[2], threshold))

        def told() -> pa.RecordBatch:
            columns = list(zip(*out, strict=True)) or [[]] * 3
            out.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["a", "links", "b"])

        for batch in batches:
            for row in batch.to_pylist():
                here = (row["bucket"], row["i"], row["j"])
                if here != key:
                    finish()
                    key, rows = here, {name: [] for name in row}
                for name, value in row.items():
                    rows[name].append(value)
            if len(out) > 10_000:
                yield told()
        finish()
        yield told()

    dealt = members.repartition("bucket", "i", "j").sortWithinPartitions("bucket", "i", "j")
    return dealt.mapInArrow(run, "a long, links long, b long")


def similar_texts(docs: DataFrame, threshold: float = 0.8, words: int = 5, recall: float = 0.999) -> DataFrame:
    """One row per document of ``docs`` (``doc_id``, ``text``) with its group of similar texts.

    Returns ``doc_id``; ``class_id``, the smallest id reachable over links;
    ``n_links``, how many other rows are linked with it directly; and ``kept``,
    true for one row of each group. Texts of the same words are linked whatever
    their length; so are texts without words (null, empty), among each other.
    Copies are compared once and counted as often as they occur. Other columns
    are ignored; an empty table gives no rows. ``recall`` is the chance that a
    pair exactly at ``threshold`` meets in a band; closer pairs are surer.
    """
    rows, bands = band_plan(threshold, recall)
    texts = texts_of(docs)
    signed = staged(signatures(texts, words, rows, bands), "signatures")
    classes = staged(signed.groupBy("digest").agg(F.min("doc_id").alias("rep"), F.count("*").alias("copies"), F.first("bands").alias("bands")), "text-classes")

    # Buckets with the same members are compared once, in the first band.
    placed = classes.select("rep", F.posexplode("bands").alias("band", "hash"))
    buckets = placed.groupBy("band", "hash").agg(F.count("*").alias("size"), F.sum(F.xxhash64("rep").cast("decimal(38,0)")).alias("mark")).where("size > 1")
    first = buckets.groupBy("size", "mark").agg(F.min(F.struct("band", "hash")).alias("at")).select("at.band", "at.hash", "size")
    members = staged(placed.join(first, ["band", "hash"]), "bucket-members")

    compared = classes.select(F.col("rep").alias("doc_id"), "copies", "bands").join(members.select(F.col("rep").alias("doc_id")).distinct(), "doc_id", "left_semi")
    sets = staged(gram_sets(texts, compared, words).join(compared, "doc_id"), "gram-sets")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int")
    dealt = members.withColumn("blocks", blocks).withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    keyed = dealt.select(F.col("rep").alias("doc_id"), "band", F.xxhash64("band", "hash").alias("bucket"), F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), (F.col("own") > F.col("other")).cast("int").alias("side"))
    full = keyed.join(sets, "doc_id")
    links = staged(verified(full, threshold), "similar-links")

    degree = links.groupBy(F.col("a").alias("rep")).agg(F.sum("links").alias("links"))
    group = components(links.select("a", "b")).withColumnRenamed("node", "rep")
    known = classes.select("digest", "rep", "copies").join(degree, "rep", "left").join(group, "rep", "left")
    known = known.select("digest", F.coalesce("component", "rep").alias("class_id"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return signed.select("doc_id", "digest").join(known, "digest").select("doc_id", "class_id", "n_links", (F.col("doc_id") == F.col("class_id")).alias("kept"))


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share at least 0.8 of their five-word n-grams."""
    return similar_texts(read_table(spark, tables, "documents"))
