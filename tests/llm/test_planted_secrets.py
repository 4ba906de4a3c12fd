"""The forest against the rules behind its first labels, on made-up findings that it wasn't fitted on."""

from __future__ import annotations

from pyspark.sql import functions as F

from marketframe.llm import secret_scan
from marketframe.llm.planted_secrets import WORDS


def test_forest_beats_the_rules_on_held_out_findings(spark):
    texts = spark.createDataFrame([(i, " ".join(WORDS[i % 7 :])) for i in range(50)], "doc_id long, text string")
    counts = secret_scan.word_counts(texts)
    words, bits = secret_scan.dictionary(counts), secret_scan.transitions(counts)
    assert len(bits) == 27 * 27
    nothing = secret_scan.planted_findings(spark, 0)
    forest = secret_scan.train(nothing, words, bits, made_up=3000)
    held_out = secret_scan.planted_findings(spark, 1000, seed=7)
    assert held_out.count() == 1000
    judged = forest.transform(secret_scan.features(held_out, words, bits))
    right = judged.where(F.col("verdict") == F.col("label")).count()
    ruled = secret_scan.first_labels(held_out.withColumnRenamed("label", "known")).where(F.col("label") == F.col("known")).count()
    assert right > 970 and ruled < 800


def test_surprise_grows_with_unusual_letters(spark):
    counts = spark.createDataFrame([("that", 50), ("then", 40), ("hate", 10)], "word string, count long")
    bits = secret_scan.transitions(counts)
    rows = spark.createDataFrame([("then",), ("xqzj",), ("",)], "found string").select("found", F.lit("").alias("before"), F.lit("").alias("after"), F.lit("").alias("path"))
    got = {r.found: r.surprise for r in secret_scan.features(rows, ["then"], bits).where("found <> ''").collect()}
    assert got["then"] < 2 < got["xqzj"]
