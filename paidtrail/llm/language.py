"""Language identification with error-correcting output codes.

Every language gets a codeword of +1 and -1 that differs from all others in many places.
For each place one binary classifier learns, from hashed byte n-grams, which of the two
halves of the languages a text belongs to.  A text's language is the one whose codeword
loses least against the classifiers' margins, each place weighted by how well its
classifier separates its halves; a few wrong bits do not change the winner.  When the
runner-up is close the answer is flagged as ambiguous.

A null text and one without a letter have no language (``und``, score 0).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paidtrail.llm import words as W
from paidtrail.llm.toxicity import held_out

UNDETERMINED = "und"
PLACES_BITS = 12
MIN_BITS = 15
#: Training reads about this many rows of each language, picked by a hash of their id.
ROWS_PER_LANGUAGE = 1500
#: Answers whose score is below this are flagged.
CLEAR_SCORE = 0.6


def codewords(n: int) -> np.ndarray:
    """n rows of +1/-1, each column splitting the rows, chosen far apart from each other."""
    bits = max(MIN_BITS, 4 * int(np.ceil(np.log2(max(n, 2)))))
    random = np.random.default_rng(11)
    best, apart = None, -1
    for _ in range(200):
        columns = random.choice([-1, 1], (max(n, 2), bits))
        same = np.abs(columns.sum(0)) == max(n, 2)
        columns[random.integers(max(n, 2)), same] *= -1
        distance = (columns[:, None, :] != columns[None]).sum(2) + bits * np.eye(len(columns), dtype=int)
        if distance.min() > apart:
            best, apart = columns, distance.min()
    return best[:n]


def _grams(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Rows of unit length: how often each hashed run of two, three or four bytes occurs."""
    places = 1 << PLACES_BITS
    shift = np.uint64(64 - PLACES_BITS)
    for row, data, offsets in W.slices(texts):
        n = len(offsets) - 1
        counts = np.zeros(n * places)
        owner = np.repeat(np.arange(n) * places, np.diff(offsets))
        codes = W.FOLDED[data]
        run = codes
        for size in (2, 3, 4):
            if len(data) < size:
                break
            run = run[:-1] * np.uint64(0x9E3779B97F4A7C15) + codes[size - 1:]
            inside = owner[:-size + 1] == owner[size - 1:]
            place = ((run * np.uint64(0xD6E8FEB86659FD93)) >> shift).astype(np.int64)
            counts += np.bincount((owner[:-size + 1] + place)[inside], minlength=n * places)
        counts = np.sqrt(counts.reshape(n, places))
        yield row, counts / np.maximum(np.sqrt((counts * counts).sum(1, keepdims=True)), 1e-9)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    trust: np.ndarray

    def identify(self, text: Column) -> Column:
        """Struct of lang, score (0 to 1) and ambiguous."""
        return F.arrow_udf(self._identify, "lang string, score double, ambiguous boolean")(text)

    def _identify(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = np.array([*self.languages, UNDETERMINED], dtype=object)
        for texts in batches:
            best, score = np.full(len(texts), len(self.languages)), np.zeros(len(texts))
            if self.languages:
                for row, rows in _grams(texts):
                    share = self._shares(rows)
                    best[row:row + len(rows)] = share.argmax(1)
                    score[row:row + len(rows)] = share.max(1)
            lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            best[~lettered], score[~lettered] = len(self.languages), 0
            yield pa.StructArray.from_arrays(
                [pa.array(names[best], pa.string()), pa.array(score), pa.array(score < CLEAR_SCORE)],
                ["lang", "score", "ambiguous"])

    def _shares(self, rows: np.ndarray) -> np.ndarray:
        margins = rows @ self.weights + self.bias
        loss = np.stack([(np.logaddexp(0, -margins * code) * self.trust).sum(1) for code in self.codes], 1)
        share = np.exp(loss.min(1, keepdims=True) - loss)
        return share / share.sum(1, keepdims=True)


def train(texts: pa.Array, languages: np.ndarray) -> LanguageModel:
    """Logistic regression for all code places at once by gradient steps with momentum."""
    names, label = np.unique(languages.astype(str), return_inverse=True) if len(languages) else ([], None)
    codes = codewords(len(names))
    places, bits = 1 << PLACES_BITS, codes.shape[1]
    weights, bias, trust = np.zeros((places, bits)), np.zeros(bits), np.ones(bits)
    if len(names):
        rows = np.concatenate([r.astype(np.float32) for _, r in _grams(texts)])
        wanted = codes[label].astype(np.float32)
        weight = (1 / np.bincount(label))[label][:, None] / len(names)
        step_w, step_b = np.zeros_like(weights), np.zeros(bits)
        for _ in range(150):
            margins = rows @ weights.astype(np.float32) + bias
            pull = wanted * weight / (1 + np.exp(np.clip(wanted * margins, -35, 35)))
            step_w = 0.9 * step_w + 4.0 * (rows.T @ pull.astype(np.float32) - 1e-6 * weights)
            step_b = 0.9 * step_b + 0.4 * pull.sum(0)
            weights, bias = weights + step_w, bias + step_b
        right = (((rows @ weights + bias) * wanted > 0) * weight).sum(0)
        trust = np.clip(2 * right - 1, 0.05, 1)
    return LanguageModel([str(x) for x in names], codes, weights, bias, trust)


def fit(documents: DataFrame) -> LanguageModel:
    """Learn the languages named in ``lang`` from about ``ROWS_PER_LANGUAGE`` rows of each."""
    labelled = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    share = labelled.groupBy("lang").agg((F.lit(float(ROWS_PER_LANGUAGE)) / F.count("*")).alias("share")).collect()
    part = F.lit(0.0)
    for row in share:
        part = F.when(F.col("lang") == row["lang"], row["share"]).otherwise(part)
    picked = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30) < part
    sample = labelled.where(picked).select("text", "lang").toArrow()
    return train(sample["text"], sample["lang"].to_numpy())


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the rows outside one fold in four.

    One row per document: doc_id, held_out, lang_pred, score, ambiguous.
    """
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    aside = held_out(F.col("doc_id"), 4, 2)
    model = fit(documents.where(~aside))
    return documents.select("doc_id", aside.alias("held_out"), model.identify(F.col("text")).alias("found")) \
        .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.ambiguous")
