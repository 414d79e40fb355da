"""Stages of the corpus pipeline on rows with missing and repeated ids."""

from collections import Counter

import corpus_pipeline

GOOD = "a plain text of more than ten words that says each thing only once"
OTHER = "quite another story about seven boats which left their harbour early one cold morning"


def ids_and_texts(stage, spark, docs):
    found = stage(spark, docs, "")
    assert found.columns == docs.columns
    return Counter((r.doc_id, r.text) for r in found.collect())


def test_rows_without_an_id_are_judged_one_by_one(spark):
    docs = spark.createDataFrame([(None, GOOD, "en"), (None, "too short", "en"), (1, OTHER, "en")], "doc_id long, text string, lang string")
    assert ids_and_texts(corpus_pipeline.pass_quality_rules, spark, docs) == {(None, GOOD): 1, (1, OTHER): 1}


def test_one_row_of_repeated_ones_stays(spark):
    rows = [(4, GOOD), (4, GOOD), (3, GOOD), (None, GOOD), (None, OTHER), (None, OTHER)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert ids_and_texts(corpus_pipeline.drop_exact_copies, spark, docs) == {(4, GOOD): 1, (None, OTHER): 1}
    assert ids_and_texts(corpus_pipeline.drop_near_copies, spark, docs) == {(3, GOOD): 1, (None, OTHER): 1}
