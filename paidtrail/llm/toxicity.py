"""Toxicity scores from logistic regression over hashed word n-grams.

The features of a text are the single words, their first seven bytes (which catches
inflected and invented forms), neighbouring pairs, and pairs with one word between
them, each hashed to one of 2**20 places.  Training follows the per-coordinate
FTRL-proximal rule: a place that is updated often gets a smaller step, and the L1
penalty leaves every place at exactly zero whose evidence stays weak.  What is left is a
few thousand weights that travel to the tasks with the scoring function.

Nulls and texts without words have no features; their score follows from the bias alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paidtrail.llm import words as W

PLACES = 1 << 20
#: Training reads at most this many rows of each label, picked by a hash of their id.
ROWS_PER_LABEL = 6000
EPOCHS = 5
ALPHA, BETA, L1, L2 = 1.0, 1.0, 8.0, 1.0
#: Bytes of a word that make its stem.
STEM = 7


@dataclass(frozen=True)
class ToxicityModel:
    """Non-zero weights by place, and the bias."""

    places: np.ndarray
    weights: np.ndarray
    bias: float

    @property
    def learned(self) -> bool:
        """False for a model without labelled rows, whose scores say nothing."""
        return len(self.places) > 0 or self.bias != 0

    def score(self, text: Column) -> Column:
        """Probability that ``text`` is toxic, 0 to 1."""
        return F.arrow_udf(self._scores, "double")(text)

    def _scores(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = np.zeros(PLACES)
        table[self.places] = self.weights
        for texts in batches:
            total = np.full(len(texts), self.bias)
            for row, data, offsets in W.slices(texts):
                text, place = _features(W.words(data, offsets, fold=True))
                known = table[place] != 0
                pairs = np.unique(text[known] * PLACES + place[known])
                total[row:row + len(offsets) - 1] += np.bincount(
                    pairs // PLACES, table[pairs % PLACES], len(offsets) - 1)
            yield pa.array(1 / (1 + np.exp(-np.clip(total, -35, 35))))


def _features(found: W.Words) -> tuple[np.ndarray, np.ndarray]:
    """(text, place) of every feature occurrence."""
    text = found.text_of_word()
    stems = W.run_codes(W.FOLDED[found.data], found.starts, np.minimum(found.starts + STEM, found.ends))
    codes = [found.codes, W.mix(stems + np.uint64(1))]
    owners = [text, text]
    for gap in (1, 2):
        near = text[:-gap] == text[gap:]
        codes.append(W.mix(found.codes[:-gap] * np.uint64(2 * gap + 1) + found.codes[gap:])[near])
        owners.append(text[:-gap][near])
    return np.concatenate(owners), (np.concatenate(codes) >> np.uint64(44)).astype(np.int64)


def train(texts: pa.Array, labels: np.ndarray) -> ToxicityModel:
    """FTRL-proximal logistic regression, several passes in a fixed shuffled order."""
    rows: list[np.ndarray] = []
    for _, data, offsets in W.slices(texts):
        text, place = _features(W.words(data, offsets, fold=True))
        pairs = np.unique(text * PLACES + place)
        cuts = np.searchsorted(pairs, np.arange(1, len(offsets) - 1) * PLACES)
        rows += np.split((pairs % PLACES).astype(np.int32), cuts)
    z, n = np.zeros(PLACES + 1), np.zeros(PLACES + 1)  # the last place is the bias, without L1
    l1 = np.full(PLACES + 1, L1)
    l1[-1] = 0
    order = np.random.default_rng(7)
    for _ in range(EPOCHS):
        for i in order.permutation(len(rows)):
            at = np.append(rows[i], PLACES)
            z_at, n_at = z[at], n[at]
            w = _weights(z_at, n_at, l1[at])
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - labels[i]
            grown = n_at + gradient * gradient
            z[at] = z_at + gradient - (np.sqrt(grown) - np.sqrt(n_at)) / ALPHA * w
            n[at] = grown
    w = _weights(z, n, l1)
    places = np.flatnonzero(w[:-1])
    return ToxicityModel(places.astype(np.int32), w[places], float(w[-1]))


def _weights(z: np.ndarray, n: np.ndarray, l1: np.ndarray) -> np.ndarray:
    return np.where(np.abs(z) <= l1, 0.0,
                    (np.sign(z) * l1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2))


def fit(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on the documents whose id is in ``labels`` with a non-null ``toxic``.

    At most ``ROWS_PER_LABEL`` rows of each label are read, so the driver holds a
    bounded number of texts.  Without labelled rows the model scores every text 0.5.
    """
    picked = None
    for label in (0, 1):
        some = labels.where(F.col("toxic") == label).select("doc_id", F.col("toxic").cast("int").alias("toxic")) \
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(ROWS_PER_LABEL)
        picked = some if picked is None else picked.unionAll(some)
    sample = documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id") \
        .select("text", "toxic").toArrow()
    return train(sample["text"], sample["toxic"].to_numpy())


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside one fold in five.

    One row per document: doc_id, held_out, score (0 to 1), predicted (1 from 0.5 on).
    """
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = fit(documents, labels.where(~held_out(F.col("doc_id"), 5, 0)))
    return documents.select("doc_id", held_out(F.col("doc_id"), 5, 0).alias("held_out"),
                            model.score(F.col("text")).alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
