"""Each stage of the corpus pipeline on a few made-up documents, and all stages on none."""

from __future__ import annotations

import pytest

import corpus_pipeline as pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long, kept boolean, words int"
PLAIN = "the quick brown fox jumps over the lazy dog near the old river bank every single morning of the year "


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", None, 5, None, 1) for i, t in texts], DOCS)


def ids(stage, frame):
    after = stage(frame.sparkSession, frame, "")
    assert after.columns == frame.columns
    return sorted(r.doc_id for r in after.collect())


def test_texts_without_a_language_go(spark):
    assert ids(pipeline.known_language, docs(spark, [(1, PLAIN), (2, None), (3, ""), (4, "123 456"), (5, PLAIN + "and more"), (5, PLAIN + "and more")])) == [1, 5, 5]


def test_one_copy_and_one_row_stay(spark):
    assert ids(pipeline.one_of_each_text, docs(spark, [(1, "a"), (2, "a"), (3, None), (4, ""), (5, "b"), (5, "b")])) == [2, 4, 5]


def test_one_of_similar_texts_stays(spark):
    near = PLAIN * 3
    assert ids(pipeline.one_of_each_group, docs(spark, [(1, near), (2, near + "end"), (3, "something else entirely stands in this short text"), (4, None)])) == [1, 3, 4]


def test_secrets_are_blacked_out_and_all_documents_stay(spark):
    frame = docs(spark, [(1, 'password = "Zk9vQ2xT7pLw4RbN"'), (2, None), (3, "nothing here"), (4, "")])
    after = {r.doc_id: r for r in pipeline.without_secrets(spark, frame, "").collect()}
    assert sorted(after) == [1, 2, 3, 4] and "Zk9vQ2xT7pLw4RbN" not in after[1].text
    assert after[3].text == "nothing here" and after[3].n_chars == 12
    assert pipeline.without_secrets(spark, frame.drop("n_chars"), "").columns == [c for c in frame.columns if c != "n_chars"]


@pytest.mark.parametrize("name, stage", pipeline.STAGES)
def test_an_empty_table_passes(spark, name, stage):
    assert stage(spark, docs(spark, []), "").collect() == []
