"""Language of documents by fusing all evidence in Bayes' rule.

Four kinds of evidence meet: how likely the text is in each language, the
language that the markup or record declares, the address suffix, and what
other documents of the same host are written in. Host priors are smoothed
level by level: a host leans on its site, a site on its suffix, a suffix on
the whole corpus. All counts come from grouped aggregation over all documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.shared import slices, staged
from marketframe.sources.tables import read_table

BUCKETS = 1 << 14
#: Trigrams that the text evidence counts for at most; they overlap, so a long text proves less than its length says.
MOST_TRIGRAMS = 200
#: Documents that a parent level counts for in the prior of a host, site or suffix.
PARENT_WEIGHT = 5.0


def _letters() -> np.ndarray:
    """Bytes of letters stay, all others become 0."""
    kept = np.zeros(256, np.int64)
    for b in [*range(ord("a"), ord("z") + 1), *range(128, 256)]:
        kept[b] = b
    return kept


def trigram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed letter trigrams of all texts in a row, and for each the index of its text."""
    lower = pc.utf8_lower(texts)
    joined = pc.binary_join_element_wise(pa.scalar("  "), lower, pa.scalar(""))
    size = pc.binary_length(joined).to_numpy(zero_copy_only=False).astype(np.int64)
    data = _letters()[np.frombuffer("".join(joined.to_pylist()).encode(), np.uint8)]
    if len(data) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    first, second, third = data[:-2], data[1:-1], data[2:]
    bucket = (first * 1_000_003 ^ second * 8191 ^ third * 131) % BUCKETS
    owner = np.repeat(np.arange(len(size)), size)[:-2]
    told = (second != 0) & ((first != 0) | (third != 0))
    return bucket[told], owner[told]


def evidence(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", declared_col: str | None = None, host_col: str | None = None) -> DataFrame:
    """The columns that identification reads: declared languages as primary tags
    (``de-AT`` is ``de``), hosts in lower case, anything missing as empty."""

    def text(name: str | None) -> Column:
        return F.coalesce(F.col(name).cast("string"), F.lit("")) if name else F.lit("")

    declared = F.regexp_extract(F.lower(F.trim(text(declared_col))), "^([a-z]{2,3})(?:$|[-_])", 1)
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), text(text_col).alias("text"), declared.alias("declared"), F.lower(F.trim(text(host_col))).alias("host"))


def declared_languages(rows: DataFrame, least_documents: int = 1) -> list[str]:
    """Languages that at least ``least_documents`` documents declare, whatever the size of the corpus."""
    counts = rows.where("declared <> ''").groupBy("declared").count().where(F.col("count") >= least_documents)
    return sorted(r.declared for r in counts.collect())


def fit_text_model(rows: DataFrame, languages: list[str], training_rows: int = 20_000) -> np.ndarray:
    """Log-likelihood of every trigram bucket (row) in every language (column).

    Fitted on about ``training_rows`` documents that declare a language, chosen by a hash of their ids.
    Each language has an equal part of them, 100 at least, so rare ones are learned too.
    """
    declaring = rows.where(F.col("declared").isin(languages))
    most = max(100, training_rows / len(languages))
    shares = [F.lit(x) for r in declaring.groupBy("declared").count().collect() for x in (r.declared, most / r["count"])]
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 52)) / float(1 << 52)
    sample = declaring.where(draw < F.element_at(F.create_map(*shares), F.col("declared"))) if shares else declaring

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(BUCKETS * len(languages), np.int64)
        for batch in slices(batches, 0, 1 << 20):
            language = np.array([languages.index(x) for x in batch.column(1).to_pylist()], np.int64)
            bucket, owner = trigram_buckets(batch.column(0))
            held += np.bincount(bucket * len(languages) + language[owner], minlength=len(held))
        used = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(held[used])], ["cell", "n"])

    cells = sample.select("text", "declared").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    table = np.full(BUCKETS * len(languages), 0.5)
    table[cells["cell"].to_numpy(np.int64)] += cells["n"].to_numpy(float)
    table = table.reshape(BUCKETS, len(languages))
    return np.log(table / table.sum(axis=0)).astype(np.float32)


def text_likelihoods(rows: DataFrame, model: np.ndarray) -> DataFrame:
    """Adds to each document ``trigrams`` and ``likelihood``, its text's log-likelihood in each language."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1, 1 << 20):
            bucket, owner = trigram_buckets(batch.column(1))
            n = np.bincount(owner, minlength=batch.num_rows)
            sums = np.stack([np.bincount(owner, model[bucket, k], batch.num_rows) for k in range(model.shape[1])], axis=1)
            scaled = sums * (np.minimum(n, MOST_TRIGRAMS) / np.maximum(n, 1))[:, None]
            scaled -= scaled.max(axis=1, keepdims=True)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), batch.column(3), pa.array(n), pa.array(list(scaled), pa.list_(pa.float64()))], ["doc_id", "declared", "host", "trigrams", "likelihood"])

    return rows.select("doc_id", "text", "declared", "host").mapInArrow(score, "doc_id long, declared string, host string, trigrams long, likelihood array<double>")


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` applied to ``value``, which is worked out once however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), 0)


def normalised(logs: Column) -> Column:
    """Probabilities from an array of logarithms."""
    weights = bound(logs, lambda x: bound(F.array_max(x), lambda top: F.transform(x, lambda v: F.exp(v - top))))
    return bound(weights, lambda w: bound(F.aggregate(w, F.lit(0.0), lambda a, b: a + b), lambda total: F.transform(w, lambda v: v / total)))


def identify(rows: DataFrame, least_posterior: float = 0.5, languages: list[str] | None = None) -> DataFrame:
    """Most probable language of each document of ``rows`` (see ``evidence``).

    Returns ``doc_id``, ``language``, ``posterior`` and ``kept``. A document is
    rejected if its text has no letters (language ``und``, posterior 0) or if no
    language reaches ``least_posterior``. Where no document declares a language
    there is nothing to learn from: all are ``und`` and those with a text stay.
    Repeated rows each get a result; an empty table gives none.
    """
    languages = languages or declared_languages(rows)
    if not languages:
        return rows.select("doc_id", F.lit("und").alias("language"), F.lit(0.0).alias("posterior"), (F.col("text") != "").alias("kept"))
    k = len(languages)
    scored = staged(text_likelihoods(rows, fit_text_model(rows, languages)).withColumn("by_text", normalised(F.col("likelihood"))), "language-evidence")
    site = F.when(F.size(F.split("host", r"\.")) > 1, F.substring_index("host", ".", -2)).otherwise(F.col("host"))
    suffix = F.when(F.col("host").contains("."), F.substring_index("host", ".", -1)).otherwise(F.lit(""))
    told = scored.where("trigrams > 0")

    # How often each language comes with each declaration; at most one row per language declared.
    said = F.when(F.col("declared").isin(languages), F.col("declared")).otherwise("")
    sums = [F.sum(F.col("by_text")[i]).alias(f"s{i}") for i in range(k)]
    matrix = {r.said: np.array([r[f"s{i}"] for i in range(k)]) for r in told.groupBy(said.alias("said")).agg(*sums).collect()}
    total = sum(matrix.values(), np.zeros(k)) + 1.0
    corpus = total / total.sum()
    names = ["", *languages]
    given = [(d, np.log((matrix.get(d, np.zeros(k)) + 0.5) / (total + 0.5 * len(names))).tolist()) for d in names]
    # One row for each declared language.
    declared_evidence = F.broadcast(rows.sparkSession.createDataFrame(given, "said string, given array<double>"))

    # Counts of languages by host, then rolled up; each level leans on the one above.
    hosts = staged(told.groupBy("host").agg(*sums, F.count("*").alias("n")).withColumns({"site": site, "suffix": suffix}), "hosts")

    def rolled(level: str, name: str) -> DataFrame:
        return hosts.groupBy(level).agg(F.array(*[F.sum(f"s{i}") for i in range(k)]).alias(f"{name}_sums"), F.sum("n").alias(f"{name}_n"))

    def prior(own: Column, n: Column, parent: Column) -> Column:
        return F.zip_with(own, parent, lambda s, p: (s + PARENT_WEIGHT * p) / (n + PARENT_WEIGHT))

    base = F.array(*[F.lit(float(p)) for p in corpus])
    levels = hosts.join(rolled("suffix", "suffix"), "suffix").join(rolled("site", "site"), "site")
    by_suffix = levels.withColumn("suffix_prior", prior(F.col("suffix_sums"), F.col("suffix_n"), base))
    by_site = by_suffix.withColumn("site_prior", prior(F.col("site_sums"), F.col("site_n"), F.col("suffix_prior")))
    priors = staged(by_site.select("host", "site_prior", F.array(*[f"s{i}" for i in range(k)]).alias("host_sums"), "n"), "host-priors")

    # A document doesn't vouch for itself: its own share is taken out of its host's counts.
    others = F.zip_with("host_sums", "by_text", lambda a, b: F.greatest(a - b, F.lit(0.0)))
    by_host = F.coalesce(prior(others, F.col("n") - 1, F.col("site_prior")), base)
    fused = F.zip_with(F.zip_with("likelihood", "given", lambda x, y: x + y), by_host, lambda x, p: x + F.ln(F.greatest(p, F.lit(1e-9))))
    posterior = scored.withColumn("said", said).join(declared_evidence, "said").join(priors, "host", "left").select("doc_id", "trigrams", normalised(fused).alias("p"))
    best = posterior.withColumn("top", F.array_max("p"))
    known = F.col("trigrams") > 0
    language = F.element_at(F.array(*map(F.lit, languages)), F.array_position("p", F.col("top")).cast("int"))
    return best.select("doc_id", F.when(known, language).otherwise("und").alias("language"), F.when(known, F.col("top")).otherwise(0.0).alias("posterior"), (known & (F.col("top") >= least_posterior)).alias("kept"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, with its declared language and its source as further evidence."""
    return identify(evidence(read_table(spark, tables, "documents"), declared_col="lang", host_col="source"))
