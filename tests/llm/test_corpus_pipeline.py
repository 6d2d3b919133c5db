"""Stages of the corpus pipeline on odd tables: what goes, what stays, and that other columns come through."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

#: Names that operators use for columns of their own.
NAMES = ("cut", "_key", "_ranges", "key", "group", "row", "others")


@pytest.fixture(scope="module")
def odd_documents(documents):
    """The made-up texts with clashing column names, repeated rows, copies without an id, and one very long text."""
    extra = [documents.where("doc_id = 5"), documents.where("doc_id in (7, 8)").withColumn("doc_id", F.lit(None).cast("bigint")),
             documents.where("doc_id = 9").withColumns({"doc_id": F.lit(900).cast("bigint"), "text": F.lit(" ".join(f"long{i}" for i in range(60_000)))}),
             documents.where("doc_id = 9").withColumns({"doc_id": F.lit(None).cast("bigint"), "text": F.lit("only without an id")})]
    for more in extra:
        documents = documents.unionAll(more)
    return documents.withColumns({name: F.concat(F.lit(name), F.col("doc_id")) for name in NAMES}).withColumn("lang", F.lit("xx"))


def texts_by_id(stage, spark, docs, folder="") -> list[tuple]:
    result = stage(spark, docs, str(folder))
    assert result.columns == docs.columns
    rows = result.collect()
    assert all(r[name] == (None if r.doc_id is None else f"{name}{r.doc_id}") for r in rows for name in NAMES)
    return sorted(((r.doc_id, r.text) for r in rows), key=str)


@pytest.mark.parametrize("labels", [[], [(1, None), (2, None)], [(1000, 1), (1001, 0)]],
                         ids=["empty", "only nulls", "other documents"])
def test_all_documents_stay_without_labels(spark, documents, tmp_path, labels):
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = corpus_pipeline.drop_toxic(spark, documents, str(tmp_path))
    assert kept.count() == documents.count()


def test_one_of_each_group_of_copies_stays(spark, odd_documents, texts):
    kept = texts_by_id(corpus_pipeline.drop_near_copies, spark, odd_documents)
    ids = [i for i, _ in kept]
    # 70 to 89 are near copies, 90 and 91 copies of 3, 96 one of 95; 5 came twice, 7 and 8 also without an id.
    gone = set(range(71, 90)) | {90, 91, 96}
    assert sorted(i for i in ids if i is not None) == sorted((set(texts) - gone) | {900})
    assert [t for i, t in kept if i is None] == ["only without an id"]


def test_repeated_passages_are_cut(spark, odd_documents):
    docs = odd_documents.where("doc_id between 60 and 69 or doc_id in (0, 92, 93, 900)")
    before = dict(docs.select("doc_id", "text").collect())
    after = dict(texts_by_id(corpus_pipeline.cut_repeated_passages, spark, docs))
    assert {i: after[i] for i in (0, 92, 93, 900)} == {i: before[i] for i in (0, 92, 93, 900)}
    assert all(len(after[i].split()) == len(before[i].split()) - 50 for i in range(60, 70))


def test_repeated_passages_shuffle_texts_once(spark, documents):
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else the plan shows what is reused only after it ran
    try:
        for docs in (documents, documents.select("doc_id", "text")):
            plan = corpus_pipeline.cut_repeated_passages(spark, docs, "")._jdf.queryExecution().executedPlan().toString()
            assert len(re.findall(r"ReusedExchange \[[^\]]*\btext#", plan)) == 2  # three joins read them
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)


def test_documents_may_have_no_other_columns(spark, documents):
    docs = documents.select("doc_id", "text").where("doc_id between 60 and 69")
    for stage in (corpus_pipeline.drop_near_copies, corpus_pipeline.cut_repeated_passages):
        kept = stage(spark, docs, "")
        assert kept.columns == ["doc_id", "text"] and len(kept.collect()) == 10


def test_benchmark_passages_are_cut(spark, odd_documents, texts, tmp_path):
    passage = " ".join(texts[70].split()[20:60])
    spark.createDataFrame([(1, passage.upper()), (2, None)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = odd_documents.where("doc_id in (0, 70, 92, 93, 900)")
    after = dict(texts_by_id(corpus_pipeline.cut_benchmark_passages, spark, docs, tmp_path))
    assert len(re.findall(r"\w+", after[70])) == 260 and after[0] == texts[0] and after[92] is None


def test_pieces_cover_all_documents(spark, odd_documents):
    rows = corpus_pipeline.encode_pieces(spark, odd_documents, "").select("doc_id", "n_pieces").collect()
    assert len(rows) == odd_documents.count()
    assert max(r.n_pieces or 0 for r in rows) > 60_000


def test_no_documents_run_through(spark, odd_documents, tmp_path):
    odd_documents.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
