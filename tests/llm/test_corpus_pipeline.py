"""The stages from raw documents to packed sequences, alone and in a row."""

from __future__ import annotations

import pytest

from corpus_pipeline import STAGES, keep_one_of_each_class, run
from tests.llm.conftest import SCHEMA, prose

ITEM = "Which of the seven rivers that cross the northern plain carries the most water in a dry summer?"
ADDRESS = "jane.doe@mail.example.com"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Made-up good and bad texts with copies, a benchmark item, personal data and odd rows."""
    good = {i: prose(i, 120 + i) for i in range(60)}
    bad = {100 + i: " ".join(word + "%%%" for word in prose(i, 120).split()) for i in range(30)}
    texts = {**good, **bad, 200: good[5], 201: f"{prose(201, 90)} {ITEM}", 202: f"{prose(202, 90)} {ADDRESS}"}
    rows = [(doc_id, text, "en", None, len(text)) for doc_id, text in texts.items()]
    rows += [rows[3], rows[3], (300, None, None, None, None), (301, "", "en", "web", 0), (None, None, None, None, None)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i in good), 0) for i in [*good, *bad]] + [(1, None, None), (None, 1, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_stages_take_effect(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    kept = {}
    for name, stage in STAGES[:-1]:
        docs = stage(spark, docs, corpus).persist()
        assert sorted(docs.columns) == ["doc_id", "lang", "n_chars", "source", "text"]
        kept[name] = [row.doc_id for row in docs.collect()]
    assert not {*range(100, 130)} & {*kept["quality"]} and {*range(60), 200, 201, 202} <= {*kept["quality"]}
    assert kept["near_duplicates"].count(3) == 1 and 200 not in kept["near_duplicates"]
    assert {*range(60), 201, 202} <= {*kept["near_duplicates"]}
    assert {*kept["near_duplicates"]} - {*kept["decontamination"]} == {201}
    text, n_chars = docs.where("doc_id = 202").select("text", "n_chars").first()
    assert text.endswith("<EMAIL>") and n_chars == len(text)


def test_rows_that_share_an_id_but_not_the_text_stay(spark, corpus):
    docs = spark.createDataFrame([(1, prose(1, 90)), (1, prose(2, 90)), (1, prose(2, 90))], "doc_id long, text string")
    assert keep_one_of_each_class(spark, docs, corpus).count() == 2


def test_no_text_is_lost_to_repeated_or_missing_ids(spark, corpus):
    a, b = prose(1, 90), prose(2, 90)
    docs = spark.createDataFrame([(3, b), (5, a), (5, b), (None, a), (None, a)], "doc_id long, text string")
    kept = [tuple(row) for row in keep_one_of_each_class(spark, docs, corpus).collect()]
    assert {(3, b), (5, a)} <= set(kept) and kept.count((None, a)) == 2


def test_stages_keep_columns_named_like_their_own(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet").selectExpr("*", "'q' AS quality_score", "'p' AS personal_data")
    for name, stage in STAGES[:-1]:
        docs = stage(spark, docs, corpus)
        assert {tuple(row) for row in docs.select("quality_score", "personal_data").collect()} == {("q", "p")}


def test_whole_run_packs_what_was_kept(spark, corpus):
    packed = {row.doc_id for row in run(spark, corpus).collect()}
    assert {*range(60), 202} <= packed and not {200, 201, *range(100, 130)} & packed


def test_stages_take_an_empty_table(spark, corpus, no_documents):
    for _, stage in STAGES:
        assert stage(spark, no_documents, corpus).count() == 0
