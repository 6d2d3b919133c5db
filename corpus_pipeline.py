"""Cleaning of a text corpus for language model training, stage by stage.

``STAGES`` names the stages in order.  Each takes (spark, documents, tables_dir) and returns a
DataFrame that is written before the next stage reads it.  All but the last return the
columns of ``documents``, so stages can be left out or run alone.  Further columns may have any names
and come through unchanged.  An empty table stays empty, and documents without text pass every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paidtrail.llm import decontamination, pieces, repeated_passages, similar_sets, toxicity
from paidtrail.llm.storage import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that the toxicity model scores 0.5 or more.

    Without labelled documents there is nothing to judge by, and all stay.
    """
    model = toxicity.fit(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return docs.where(model.score(F.col("text")) < 0.5) if model.learned else docs


def _aside(docs: DataFrame) -> DataFrame:
    """doc_id, text, and all other columns in one, where their names can't clash with an operator's own.

    No column comes twice: :func:`_back` reads all, so an operator that joins the documents twice can shuffle them once.
    """
    return docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c not in ("doc_id", "text")]).alias("others"))


def _back(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.select(*[F.col(c) if c in ("doc_id", "text") else F.col("others").getField(c).alias(c) for c in columns])


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word runs: the one with the smallest id.

    Of repeated rows one stays, and documents without an id stay only if no copy has one.  Documents
    without words are no copies of each other.
    """
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key"))["key"].alias("key")
    kept = similar_sets.linked_groups(docs.select("doc_id", "text"), 5, 80).groupBy("group").agg(first).select("key")
    # Rows with one key are repeats; the join has dealt them to one place already.
    return _back(_aside(docs).withColumn("key", similar_sets.row_key()).join(kept, "key").dropDuplicates(["key"]), docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut out passages of 35 words and more that occur more than once."""
    cut = repeated_passages.without_repeats(_aside(docs))
    return _back(cut.withColumn("text", F.col("cut.text")), docs.columns)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut the words of benchmark passages out of the documents that hold some."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return _back(decontamination.without_passages(_aside(docs), benchmark), docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode what is left: doc_id, lang, source, pieces and n_pieces."""
    vocabulary = pieces.PieceVocabulary.load(pieces.default_model())
    return docs.select("doc_id", "lang", "source", vocabulary.encode(F.col("text")).alias("pieces")) \
        .withColumn("n_pieces", F.size("pieces"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_passages", cut_benchmark_passages),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir))
    return docs
