"""Score the quality of texts with logistic regression on hashed word n-grams.

Weights follow the regularised leader: every coordinate keeps the sum of its
gradients and of their squares, which give its own learning rate, and stays at
zero until the evidence outweighs the penalty. Learning reads a bounded number of
labelled texts one after the other in one task; scoring is a sparse dot
product in every task.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.shared import slices, staged, texts_of
from marketframe.sources.tables import read_table

#: A word is a run of letters and digits, or one of other signs.
WORDS = re.compile(r"\w+|[^\w\s]+")
MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Learning:
    """How weights are learned. ``bits`` sets their number, ``most_texts`` bounds the labelled texts that are read."""

    bits: int = 18
    most_texts: int = 20_000
    passes: int = 6
    rate: float = 1.0
    smoothing: float = 1.0
    sparsity: float = 0.05
    shrinkage: float = 0.01


def _bucket(keys: np.ndarray, bits: int) -> np.ndarray:
    # Bucket 0 is the constant, 1 counts repeated pairs of words.
    return ((keys * MIX) >> np.uint64(64 - bits)).astype(np.int64) | 2


def hashed_ngrams(texts: list[str], bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, bucket and value of all non-zero features, by text.

    Features are single words and pairs of neighbours. A pair that the text had
    before counts as repetition instead. Values grow with the logarithm of the
    count and have length 1 a text, so long texts weigh no more than short ones.
    """
    words = [WORDS.findall(t) for t in texts]
    every = pa.array([w for t in words for w in t], pa.string()).dictionary_encode()
    hashes = np.array([zlib.crc32(w.encode("utf-8", "surrogatepass")) for w in every.dictionary.to_pylist()], np.uint64)
    single = hashes[every.indices.to_numpy()] if len(every) else np.zeros(0, np.uint64)
    text = np.repeat(np.arange(len(texts)), [len(t) for t in words])
    inside = text[1:] == text[:-1]
    pair, pair_text = ((single[:-1] << np.uint64(32)) | single[1:])[inside], text[1:][inside]
    order = np.lexsort((pair, pair_text))
    pair, pair_text = pair[order], pair_text[order]
    again = np.r_[False, (pair[1:] == pair[:-1]) & (pair_text[1:] == pair_text[:-1])][: len(pair)]
    buckets = np.r_[_bucket(single, bits), np.where(again, 1, _bucket(pair, bits))]
    key, count = np.unique(np.r_[text, pair_text] << bits | buckets, return_counts=True)
    row, value = key >> bits, np.log1p(count)
    value /= np.sqrt(np.bincount(row, value**2, len(texts)))[row]
    constant = np.arange(len(texts))
    row, bucket, value = np.r_[row, constant], np.r_[key & ((1 << bits) - 1), np.zeros(len(texts), np.int64)], np.r_[value, np.ones(len(texts))]
    order = np.argsort(row, kind="stable")
    return row[order], bucket[order], value[order]


def followed_leader(examples: Iterator[tuple[np.ndarray, np.ndarray, float]], how: Learning) -> np.ndarray:
    """Weights after one pass over ``examples`` (buckets, values, label 0 or 1)."""
    z, n = np.zeros(1 << how.bits), np.zeros(1 << how.bits)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        pulled = np.sign(z) * how.sparsity - z
        return np.where(np.abs(z) <= how.sparsity, 0.0, pulled / ((how.smoothing + np.sqrt(n)) / how.rate + how.shrinkage))

    for bucket, value, label in examples:
        w = weights(z[bucket], n[bucket])
        gradient = (probability(w @ value) - label) * value
        squares = n[bucket] + gradient**2
        z[bucket] += gradient - (np.sqrt(squares) - np.sqrt(n[bucket])) / how.rate * w
        n[bucket] = squares
    return weights(z, n)


def probability(sums: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(sums, -35.0, 35.0)))


def learn(docs: DataFrame, labels: DataFrame, how: Learning = Learning(), id_col: str = "doc_id", label_col: str = "quality") -> np.ndarray:
    """Weights from the texts of ``docs`` that ``labels`` marks 0 or 1.

    Of more than ``how.most_texts`` labelled rows, those with the smallest hash of
    their id are read. Other and null labels are left out; a text labelled twice
    counts twice. Without labelled texts all weights are zero, which scores 0.5.
    """
    marked = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).cast("long").alias("doc_id"), F.col(label_col).cast("double").alias("label"))
    drawn = staged(marked.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(how.most_texts), "labelled")
    # The drawn labels are bounded, so they can go to every task.
    texts = texts_of(docs).join(F.broadcast(drawn), "doc_id").select("doc_id", "text", "label")
    columns = "doc_id long, label double, buckets binary, values binary"

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1, 1 << 20):
            row, bucket, value = hashed_ngrams(batch.column(1).to_pylist(), how.bits)
            ends = np.searchsorted(row, np.arange(1, batch.num_rows))
            packed = [pa.array([part.tobytes() for part in np.split(x, ends)], pa.binary()) for x in (bucket.astype("<i4"), value.astype("<f4"))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), *packed], ["doc_id", "label", "buckets", "values"])

    found = staged(texts.mapInArrow(features, columns), "labelled-features")
    # One task reads the rows once for each pass, in an order of their own; Spark sorts them, so the task holds one batch.
    turns = found.repartition(1).withColumn("turn", F.explode(F.sequence(F.lit(1), F.lit(how.passes))))
    line = turns.sortWithinPartitions("turn", F.xxhash64("doc_id", "turn"), "doc_id", "label", "buckets")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def examples() -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
            for batch in batches:
                for label, buckets, values in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                    yield np.frombuffer(buckets, "<i4"), np.frombuffer(values, "<f4").astype(float), label

        w = followed_leader(examples(), how)
        used = np.flatnonzero(w)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(w[used])], ["bucket", "weight"])

    weights = np.zeros(1 << how.bits)
    for row in line.select("label", "buckets", "values").mapInArrow(fit, "bucket long, weight double").collect():
        weights[row.bucket] = row.weight
    return weights


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every row of ``docs``.

    Texts are read whole. Null and empty ones get the score that the constant
    alone gives; repeated rows are scored each, other columns are ignored.
    """
    bits = len(weights).bit_length() - 1
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1, 1 << 20):
            row, bucket, value = hashed_ngrams(batch.column(1).to_pylist(), bits)
            sums = np.bincount(row, shared.value[bucket] * value, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(probability(sums))], ["doc_id", "score"])

    return texts_of(docs).mapInArrow(run, "doc_id long, score double")


def held_out(doc_id: Column) -> Column:
    """The quarter of the documents whose labels are never learned from."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def document_quality(spark: SparkSession, tables: str, threshold: float = 0.7) -> DataFrame:
    """Quality score of every document, and whether it reaches ``threshold``."""
    docs, labels = read_table(spark, tables, "documents"), read_table(spark, tables, "labels")
    scored = score(docs, learn(docs, labels.where(~held_out(F.col("doc_id")))))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
