import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from corpus import prose
from corpus_pipeline import STAGES, keep_one_of_each


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    a, b, c, d, e = (prose(400 + i, 60) for i in range(5))
    rows = [(1, a), (1, a), (None, b), (None, b), (2, c), (5, c), (5, d), (7, e), (6, e), (None, e), (8, None), (8, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    kept = keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [(1, a), (None, b), (2, c), (5, d), (6, e), (8, None), (8, None)], key=str)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A made-up corpus with junk, a near copy, a benchmark passage, personal data and odd rows."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    texts = {i: prose(500 + i, 60) for i in range(60)}
    texts[60] = "### $$$ ".join(prose(1, 60).split())
    texts[61] = texts[3] + " end"
    texts[62] = prose(600, 20) + " " + prose(700, 14) + " " + prose(601, 20)
    texts[63] = prose(602, 200) + " kan@lori.sa"
    texts |= {64: None, 65: "", 66: " \t"}
    names = ["perplexity", "accepted", "row", "_row", "component_id", "shard", "part"]
    docs = spark.createDataFrame([(i, t, None if i % 9 == 0 else "en") for i, t in texts.items()], "doc_id long, text string, lang string")
    docs = docs.select("*", *[F.concat(F.lit(n), "doc_id").alias(n) for n in names])
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(50)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, prose(700, 14)), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_keeps_columns_and_clean_rows(spark, tables):
    docs = start = spark.read.parquet(f"{tables}/documents.parquet").orderBy("doc_id")
    gone = [{60}, {61}, {62}, set()]
    for (_, stage), lost in zip(STAGES, gone):
        before = {r.doc_id for r in docs.collect()}
        docs = stage(spark, docs, tables)
        assert docs.columns == start.columns
        missing = before - {r.doc_id for r in docs.collect()}
        assert missing - {64, 65, 66} == lost
    rows = {r.doc_id: r for r in docs.collect()}
    assert rows[63].text.endswith(" <email>") and rows[63].perplexity == "perplexity63" and rows[63].row == "row63"
    for _, stage in STAGES:
        assert stage(spark, start.limit(0), tables).collect() == []


def test_whole_run_packs_what_the_stages_keep(spark, tables):
    pieces = corpus_pipeline.run(spark, tables).collect()
    kept = {p.doc_id for p in pieces}
    assert kept >= set(range(60)) | {63} and not kept & {60, 61, 62}
