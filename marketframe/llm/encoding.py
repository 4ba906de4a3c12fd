"""Encode texts to token ids with a lexicon of the corpus's own frequent words, and decode them.

Spark counts the words of all documents. The most frequent ones are
compiled with their ids into a shared-suffix automaton in one file, which
every task maps into memory. Words outside it are merged exactly. The
lexicon decides only the speed, never the ids.
"""

from __future__ import annotations

import os
import uuid
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.lexicon import Lexicon, compiled
from marketframe.llm.shared import shared_folder, slices, staged, texts_of
from marketframe.llm.subwords import Subwords, subwords, words_of
from marketframe.sources.tables import read_table

ENCODED = "doc_id long, ids binary"


def word_counts(docs: DataFrame, longest: int = 64) -> DataFrame:
    """How often each word of up to ``longest`` characters occurs in all texts.

    Tasks count slice by slice; Spark adds up the slices' counts before and after its shuffle.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1, 1 << 20):
            held = Counter(w for text in batch.column(1).to_pylist() for w in words_of(text) if 0 < len(w) <= longest)
            yield pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])

    return texts_of(docs).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def share_lexicon(docs: DataFrame, vocabulary: str, words: int) -> str:
    """Compile up to ``words`` most frequent words and hand the file to all executors; returns its name."""
    spark = docs.sparkSession
    # Eight classes for each doubling of the count, at most about 500: the driver takes the most frequent ones that fit.
    counts = staged(word_counts(docs).where("n > 1").withColumn("often", F.floor(8 * F.log2("n"))), "word-counts")
    total, least = 0, 0
    for often, of_them in sorted(((r.often, r["count"]) for r in counts.groupBy("often").count().collect()), reverse=True):
        if total + of_them > words:
            least = often + 1
            break
        total += of_them
    frequent = [r.word for r in counts.where(F.col("often") >= least).collect()]
    data = compiled(dict(zip(frequent, subwords(vocabulary).encode_words(frequent), strict=True)))
    name = f"lexicon-{uuid.uuid4().hex}.bin"
    jvm, path = spark.sparkContext._jvm, f"{shared_folder(spark)}/{name}"
    target = jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target, False)
    out.write(bytearray(data))
    out.close()
    spark.sparkContext.addFile(path)
    return name


def encoded_texts(texts: list[str], lexicon: Lexicon, model: Subwords) -> list[bytes]:
    """Packed ids of each text: the automaton gives those of its words, and words that it lacks are merged."""
    words = [words_of(t) for t in texts]
    distinct = list(set().union(*words))
    ids = dict(zip(distinct, lexicon.encode(distinct), strict=True))
    missing = [w for w, known in ids.items() if known is None]
    ids.update(zip(missing, model.encode_words(missing), strict=True))
    return [b"".join(map(ids.__getitem__, w)) for w in words]


def encode(docs: DataFrame, vocabulary: str, lexicon_words: int = 50_000) -> DataFrame:
    """``doc_id`` and ``ids`` (packed little-endian 32-bit token ids) of every row of ``docs``.

    Null and empty texts have no ids, repeated rows are encoded each, other
    columns are ignored. Texts are read whole. ``lexicon_words`` bounds the
    lexicon, which the driver compiles.
    """
    name = share_lexicon(docs, vocabulary, lexicon_words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Both live as long as the task; nothing is remembered from slice to slice.
        lexicon, model = Lexicon(SparkFiles.get(name)), subwords(vocabulary)
        for batch in slices(batches, 1, 2 << 20):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(encoded_texts(batch.column(1).to_pylist(), lexicon, model), pa.binary())], ["doc_id", "ids"])

    return texts_of(docs).mapInArrow(run, ENCODED)


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Adds ``decoded``, the text of ``ids``, to ``doc_id`` and ``ids``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = subwords(vocabulary)
        for batch in slices(batches, 1, 2 << 20):
            texts = [model.decode(np.frombuffer(ids, "<u4")) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, ENCODED + ", decoded string")


def encoded_documents(spark: SparkSession, tables: str, vocabulary: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    both = decode(encode(read_table(spark, tables, "documents"), vocabulary), vocabulary)
    return both.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
