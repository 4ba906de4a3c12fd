"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, tables) and returns the documents that go on,
with all their columns; the last one returns pieces of packed sequences. An
empty table passes through all of them. Stages
are written out in between, so a lost executor or a failed stage costs no more
than that stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.exact_dedup import deduplicate_once
from marketframe.llm.jaccard_join import similar_texts
from marketframe.llm.language import evidence, identify
from marketframe.llm.packing import pack
from marketframe.llm.secret_scan import redact, scan
from marketframe.llm.shared import staged
from marketframe.sources.tables import read_table


def _without(docs: DataFrame, judged: DataFrame) -> DataFrame:
    """``docs`` without those that ``judged`` doesn't keep. Their ids grow with the corpus, so they are never broadcast."""
    rejected = staged(judged.where("not kept").select("doc_id").distinct(), "rejected").hint("merge")
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents in a language that can be told. Null and empty texts, and those without letters, go."""
    return _without(docs, identify(evidence(docs, declared_col="lang", host_col="source")))


def one_of_each_text(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each text, the largest id, and one row of a document that is listed repeatedly. Null counts as empty."""
    kept = _without(docs, deduplicate_once(docs))
    repeated = staged(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated").hint("merge")
    if repeated.isEmpty():
        return kept
    return kept.join(repeated, "doc_id", "left_anti").union(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of similar texts, the smallest id. Texts without words are one group."""
    return _without(docs, similar_texts(docs))


def without_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with credentials blacked out and ``n_chars``, where there is one, counted anew."""
    clean = redact(docs, scan(docs, path_col="source"))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Sequences of 4096 tokens, as pieces of documents with their token ids. A null text is just its end mark."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("exact copies", one_of_each_text),
    ("similar texts", one_of_each_group),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the table ``documents`` in the folder ``tables``."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, tables), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables)
