"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest. New documents are reduced
to one row per digest, anti-joined with the index bucket by bucket, and only
digests not seen before are appended. Everything runs as DataFrame operations.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.shared import staged, texts_of
from marketframe.sources.tables import read_table


#: Names the catalog table that keeps the digests from run to run; unset, a run compares its own documents only.
INDEX_CONF = "marketframe.digest.index"


class DigestIndex:
    """The digests of all texts taken in so far, with the document kept for each.

    ``name`` is a catalog table, made on first use with a bucket for every
    ``bucket_rows`` digests expected. A digest stays with the document that
    brought it first, since that document is already published.
    """

    def __init__(self, spark: SparkSession, name: str, expected: int = 0, bucket_rows: int = 2_000_000):
        self.spark, self.name, self.expected, self.bucket_rows = spark, name, expected, bucket_rows

    def entries(self) -> DataFrame | None:
        return self.spark.table(self.name) if self.spark.catalog.tableExists(self.name) else None

    def buckets(self, rows: int) -> int:
        """Buckets of the table, or those that a new one for ``rows`` digests needs."""
        if self.spark.catalog.tableExists(self.name):
            about = self.spark.sql(f"DESCRIBE EXTENDED {self.name}").where("col_name = 'Num Buckets'").first()
            return int(about.data_type)
        return max(16, -(-max(rows, self.expected) // self.bucket_rows))

    def add(self, digests: DataFrame) -> None:
        """Append the digests (``digest``, ``doc_id``) that the index lacks; of equal ones the largest id."""
        buckets = self.buckets(digests.count())
        new = digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"))
        known = self.entries()
        if known is not None:
            new = new.join(known.select("digest").hint("merge"), "digest", "left_anti")
        rows = new.repartition(buckets, "digest")
        rows.write.bucketBy(buckets, "digest").sortBy("digest").mode("append").saveAsTable(self.name)


def deduplicate(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Take ``docs`` into ``index``; one row per document with the document that stays for its text.

    Texts are compared whole and unchanged; null counts as empty. Of equal new
    texts the largest ``doc_id`` stays, unless the index already holds the text:
    then the earlier document stays and all new ones are dropped. ``group_size``
    counts the rows of ``docs`` with that text. Rows that repeat a ``doc_id``
    each get a row. Other columns are ignored; an empty table gives no rows.
    """
    digests = staged(texts_of(docs).select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest")), "digests")
    index.add(digests)
    sizes = digests.groupBy("digest").agg(F.count("*").alias("group_size"))
    # The groups hold one row per digest; adaptive execution splits a digest that many documents share.
    groups = staged(sizes.join(index.entries().hint("merge"), "digest"), "digest-groups")
    return digests.join(groups, "digest").select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def new_index(spark: SparkSession) -> DigestIndex:
    """An empty index under a name of its own."""
    return DigestIndex(spark, f"digest_index_{uuid.uuid4().hex}")


def deduplicate_once(docs: DataFrame) -> DataFrame:
    """:func:`deduplicate` among ``docs`` alone, with an index that is dropped again."""
    index = new_index(docs.sparkSession)
    result = deduplicate(docs, index)
    # The result reads staged groups, not the index made above.
    docs.sparkSession.sql(f"DROP TABLE {index.name}")
    return result


def deduplicated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """For every document: which document stays for its text, and how many share that text.

    With ``marketframe.digest.index`` set, documents are also compared with those of
    earlier runs, and the index grows. Otherwise it lasts only for this run.
    """
    docs, kept = read_table(spark, tables, "documents"), spark.conf.get(INDEX_CONF, None)
    return deduplicate(docs, DigestIndex(spark, kept)) if kept else deduplicate_once(docs)
