"""The corpus pipeline, stage by stage and as a whole, on documents made up for the test."""

import random

import pytest

import corpus_pipeline

DICE = random.Random(4)
WORDS = {"en": [f"the{a}ing" for a in "abcdefghijklmnopqrst"], "de": [f"sch{a}ung" for a in "abcdefghijklmnopqrst"]}
text = lambda lang, n=60: " ".join(DICE.choice(WORDS[lang]) for _ in range(n))
LEAK = "a question that only the benchmark has, with these twelve words in it"
COPY, BASE = text("en"), text("de", 100)
ROWS = [(i, text(lang), lang) for i, lang in enumerate(["en", "de"] * 20)] + [
    (100, None, "en"), (101, "", None), (102, "1234 !!", "en"), (103, "short", None),
    (110, COPY, "en"), (111, COPY, "en"), (112, COPY, None),
    (120, BASE, "de"), (121, f"{BASE} neu", "de"), (122, f"alt {BASE}", "de"),
    (130, f"{text('en')} {LEAK} {text('en')}", "en"),
]


@pytest.fixture(scope="module")
def tables_dir(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("pipeline"))
    rows = spark.createDataFrame(ROWS, "doc_id long, text string, lang string").selectExpr("*", "'web' source", "length(text) n_chars")
    rows.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([("b1", LEAK), ("b2", None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def kept(spark, stage, tables_dir, rows=None):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet") if rows is None else rows
    out = dict(corpus_pipeline.STAGES)[stage](spark, docs, tables_dir)
    assert out.columns == docs.columns
    return {r.doc_id for r in out.collect()}


ALL = {r[0] for r in ROWS}


def test_each_stage_drops_what_it_is_for(spark, tables_dir):
    assert kept(spark, "language", tables_dir) == ALL - {100, 101, 102}
    # A null text equals an empty one; the largest identifier of each text stays.
    assert kept(spark, "exact duplicates", tables_dir) == ALL - {100, 110, 111}
    # Documents without words have no near duplicates; the smallest identifier of each group stays.
    assert kept(spark, "near duplicates", tables_dir) == ALL - {111, 112, 121, 122}
    assert kept(spark, "benchmark decontamination", tables_dir) == ALL - {130}


def test_stages_keep_an_empty_table_empty(spark, tables_dir):
    empty = spark.read.parquet(f"{tables_dir}/documents.parquet").where("false")
    for stage, _ in corpus_pipeline.STAGES[:-1]:
        assert kept(spark, stage, tables_dir, empty) == set()


def test_rows_that_repeat_and_identifiers_that_are_null(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    odd = docs.where("doc_id in (0, 1, 110)").union(docs.where("doc_id = 0")).union(docs.where("doc_id = 1").selectExpr("null", "'other words'", "lang", "source", "n_chars"))
    assert kept(spark, "exact duplicates", tables_dir, odd) == {0, 1, 110, None}
    assert kept(spark, "near duplicates", tables_dir, odd) == {0, 1, 110, None}


def test_the_whole_pipeline(spark, tables_dir):
    rows = corpus_pipeline.run(spark, tables_dir).collect()
    assert {r.doc_id for r in rows} == ALL - {100, 101, 102, 110, 111, 121, 122, 130}
    assert all(r.round_trip and r.n_pieces == len(r.piece_ids) > 0 for r in rows)
