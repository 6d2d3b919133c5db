"""Token totals by source, language and tokenizer version, kept by signed changes.

Counting tokens is expensive and corpora change a little at a time, so totals are never
counted anew.  A batch says how documents changed: an inserted document adds its
tokens, a deleted one takes its old count away, a revised one does both.  Each batch's
changes are summed to one row per group and written under the batch's id; the totals are the
sum over all batches.  A batch that is sent again replaces itself, so a retry
after a failure, or a corrected delivery, never counts twice.

Null texts count as documents without tokens; null sources and languages form groups.
"""

from __future__ import annotations

import base64
import os
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paidtrail.session import checkpoint_dir

GROUP = ["source", "lang", "tokenizer"]
#: How the byte-level BPE vocabularies cut a text before they merge bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def token_counter(ranks_path: str):
    """A function from a text column to its number of tokens under a ``.tiktoken`` vocabulary."""
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import tiktoken

        encoding = tiktoken.Encoding("counter", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        for texts in batches:
            yield pa.array([len(encoding.encode_ordinary(t)) if t else 0 for t in texts.to_pylist()], pa.int64())

    return F.arrow_udf(count, "bigint")


def counted(documents: DataFrame, tokens: Column, tokenizer: str) -> DataFrame:
    """doc_id, source, lang, tokenizer and n_tokens of each document."""
    return documents.select("doc_id", "source", "lang", F.lit(tokenizer).alias("tokenizer"), tokens.alias("n_tokens"))


def inserts(after: DataFrame) -> DataFrame:
    """Changes that add counted documents."""
    return after.withColumn("sign", F.lit(1))


def deletes(before: DataFrame) -> DataFrame:
    """Changes that take counted documents away again."""
    return before.withColumn("sign", F.lit(-1))


def revisions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes from one state of some documents to another.

    Documents missing from ``after`` are deleted and new ones inserted; equal rows cancel.
    """
    return inserts(after).unionByName(deletes(before))


@dataclass(frozen=True)
class TokenTotals:
    """Additive totals in a folder that all executors share, one subfolder per batch."""

    spark: SparkSession
    folder: str

    def commit(self, batch_id: str, changes: DataFrame) -> None:
        """Record a batch; the same ``batch_id`` again replaces what it recorded before."""
        if not re.fullmatch(r"[\w-]+", batch_id):
            raise ValueError("a batch id has letters, digits, _ and - only")
        changes.groupBy(*GROUP).agg(
            F.sum("sign").cast("bigint").alias("documents"),
            F.sum(F.col("sign") * F.col("n_tokens")).cast("bigint").alias("tokens"),
        ).write.mode("overwrite").parquet(f"{self.folder}/batch={batch_id}")

    def totals(self) -> DataFrame:
        """source, lang, tokenizer, documents and tokens of all groups that hold documents."""
        return self.spark.read.parquet(self.folder).groupBy(*GROUP) \
            .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")) \
            .where(F.col("documents") != 0)


def corpus_token_totals(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Documents and tokens of the corpus by source, language and tokenizer version.

    ``ranks_path`` defaults to the 50k byte-level vocabulary in the folder TOKENIZER_DIR names.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    tokenizer = os.path.basename(path).removesuffix(".tiktoken")
    ledger = TokenTotals(spark, f"{checkpoint_dir(spark).rstrip('/')}/token-totals-{uuid.uuid4().hex}")
    ledger.commit("first-load", inserts(counted(documents, token_counter(path)(F.col("text")), tokenizer)))
    return ledger.totals()
