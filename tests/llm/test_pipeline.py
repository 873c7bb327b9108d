"""The stages of the corpus pipeline on small made-up documents."""

import os

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from dailygrid.storage import work_root

SCHEMA = "doc_id long, text string, lang string, source string"


@pytest.mark.parametrize("before,after", [("10000", "1000"), ("0", "1000"), ("50", "50")])
def test_stages_send_few_whole_texts_at_once(spark, before, after):
    usual = spark.conf.get(corpus_pipeline.BATCH_SETTING)
    docs = spark.createDataFrame([(n, f"Made-up text {n}.", "en", "web") for n in range(3)], SCHEMA)
    try:
        spark.conf.set(corpus_pipeline.BATCH_SETTING, before)
        assert {r.doc_id for r in corpus_pipeline.packed(spark, docs, "").collect()} == {0, 1, 2}
        assert spark.conf.get(corpus_pipeline.BATCH_SETTING) == after
    finally:
        spark.conf.set(corpus_pipeline.BATCH_SETTING, usual)


def test_stages_copy_no_stored_texts(spark, tmp_path):
    texts = [" ".join(f"d{i}w{j}" for j in range(30)) for i in range(6)]
    spark.createDataFrame([(i, t, "a") for i, t in enumerate([*texts, texts[0]])], "doc_id long, text string, source string").repartition(3).write.parquet(f"{tmp_path}/docs")
    docs, root = spark.read.parquet(f"{tmp_path}/docs"), work_root(spark)
    before = set(os.listdir(root))
    kept = corpus_pipeline.distinct(spark, docs, "")
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == list(enumerate(texts))
    assert sorted(r.text for r in corpus_pipeline.mixed(spark, docs, "").collect()) == sorted([*texts, texts[0]])
    made = set(os.listdir(root)) - before
    assert made
    assert not [name for name in made if "text" in spark.read.parquet(f"{root}/{name}").columns]


def test_rows_made_from_one_stored_row_are_told_apart(spark, tmp_path):
    spark.createDataFrame([(1, "one text of five words", "a"), (2, "and quite another one here", "a")], "doc_id long, text string, source string").write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    twice = docs.withColumn("text", F.explode(F.array("text", "text")))
    assert sorted(r.doc_id for r in corpus_pipeline.distinct(spark, twice, "").collect()) == [1, 2]
