"""Log-probabilities of texts under a log-bilinear neural language model.

Every word that the corpus holds ``LEAST_COUNT`` times has vectors of its own, so what the model
knows of words and their contexts grows with the corpus.  The rare rest shares a few
classes by their last letters, within which a word's probability follows from its count.

* Own words and classes, the model's units, are dealt to groups by frequency.  A unit's probability
  is that of its group after the two units before it, times that of the unit within the group.
  Both are normalised exactly, at the cost of about the square root of all units.
* The context vector is a sum of one learned vector for each of the two units before.  It is
  multiplied with a vector of each group and of each unit.
* All training texts are read for learning by noise-contrastive estimation.  Each core learns from its
  part of the texts, and the vectors are averaged after each of ``ROUNDS`` parts of the corpus.
* Rare words are joined with the word counts, as their number has no bound.

A null text counts as empty: its only token is the end.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paidtrail.llm import words as W
from paidtrail.llm.storage import stored
from paidtrail.llm.toxicity import held_out

#: Words found this often have vectors of their own; all others share ``SHARED`` classes.
LEAST_COUNT, SHARED = 50, 31
END = np.uint64(0xE4D)
DIMENSIONS, NOISE, BATCH, RATE = 24, 4, 4096, 0.1
_LOG_NOISE = np.float32(np.log(NOISE))
#: Parts of the corpus after which vectors are averaged, and tokens to learn from at least: a
#: smaller corpus is gone through several times.
ROUNDS, LEAST_LEARNED = 2, 2_000_000
#: Vectors that travel in one row, and tokens scored at once.
_BLOCK, _ROWS = 4096, 1024


def _tokens(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """First row, codes, shared class and text of the tokens of each slice, ends included."""
    for row, data, offsets in W.slices(texts):
        found = W.words(data, offsets, fold=True)
        tail = W.FOLDED[data[found.ends - 1]] * np.uint64(3) + W.FOLDED[data[np.maximum(found.ends - 2, found.starts)]]
        shared = (W.mix(tail) % np.uint64(SHARED)).astype(np.int64)
        at, text = found.first[1:], found.text_of_word()
        yield (row, np.insert(found.codes, at, END), np.insert(shared, at, 0),
               np.insert(text, at, np.arange(len(at))))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [(codes, shared) for _, codes, shared, _ in _tokens(batch.column(0))]
        if parts:
            codes, first, counts = np.unique(np.concatenate([p[0] for p in parts]),
                                             return_index=True, return_counts=True)
            yield pa.record_batch([codes.view(np.int64), np.concatenate([p[1] for p in parts])[first], counts],
                                  names=["code", "shared", "n"])


class Units:
    """Vectors of the units, of the groups they are dealt to, and of the contexts.

    ``vectors`` holds the output vectors of all units and groups, then what each unit adds to the
    context one token later, then two tokens later.  The last column is the bias.
    """

    def __init__(self, counts: np.ndarray) -> None:
        """``counts`` of the units, falling."""
        self.size = size = len(counts)
        share = np.cumsum(np.sqrt(counts + 1.0))
        new = np.diff((share / share[-1] * (np.sqrt(size) - 1e-6)).astype(np.int64), prepend=-1) > 0
        first = np.flatnonzero(new)
        groups = len(first)
        # The groups themselves are the members of one more group.
        self.edges = np.append(first, [size, size + groups])
        self.group = np.append(np.cumsum(new) - 1, np.full(groups, groups))
        weights = np.append(counts + 1.0, np.add.reduceat(counts + 1.0, first))
        self.upto = np.append(0, np.cumsum(weights))
        inside = self.upto[self.edges[1:]] - self.upto[self.edges[:-1]]
        self.noise = np.log(weights / inside[self.group]).astype(np.float32)
        # Noise is found by cells, two for each member of a group: ``guide`` has the first member in each.
        self.cells = 2 * np.diff(self.edges)
        self.first_cell = np.cumsum(self.cells) - self.cells
        cell = np.arange(self.cells.sum()) - np.repeat(self.first_cell, self.cells)
        begin = np.repeat(self.upto[self.edges[:-1]], self.cells) + cell / np.repeat(self.cells, self.cells) * np.repeat(inside, self.cells)
        self.guide = np.searchsorted(self.upto, begin, side="right") - 1
        self.ends = self.upto[1:].copy()
        self.ends[self.edges[1:] - 1] = np.inf
        self.near = size + groups
        self.far = self.near + size + 1
        self.vectors = np.random.default_rng(3).normal(0, 0.1, (self.far + size + 1, DIMENSIONS + 1)).astype(np.float32)
        self.vectors[:self.near, -1] = self.noise
        # A context is the sum of two rows, and its last column is 1.
        self.vectors[self.near:self.far, -1], self.vectors[self.far:, -1] = 1, 0
        self.squares = np.full(len(self.vectors), 1e-6, dtype=np.float32)

    def log_probabilities(self, last: np.ndarray, before: np.ndarray, now: np.ndarray) -> np.ndarray:
        """log10 P(now | before, last) of units; ``size`` stands for the start of a text."""
        group, top = self.group[now], len(self.edges) - 2
        order = np.argsort(group, kind="stable")
        context = self.vectors.take(self.near + last[order], 0) + self.vectors.take(self.far + before[order], 0)
        group, now = group[order], now[order]
        cuts = np.searchsorted(group, np.arange(top + 1))
        found = np.zeros(len(now))
        parts = [(g, now, cuts[g], cuts[g + 1]) for g in range(top)] + [(top, self.size + group, 0, len(now))]
        for g, member, start, end in parts:
            low, high = self.edges[g:g + 2]
            if high - low == 1:
                continue
            out = self.vectors[low:high].T
            for at in range(start, end, _ROWS):
                rows = slice(at, min(at + _ROWS, end))
                scores = context[rows] @ out
                scores -= scores.max()
                found[rows] += scores[np.arange(len(scores)), member[rows] - low]
                found[rows] -= np.log(np.exp(scores, out=scores).sum(1))
        total = np.empty(len(now))
        total[order] = found / np.log(10)
        return total

    def learn(self, last: np.ndarray, before: np.ndarray, now: np.ndarray, random: np.random.Generator) -> None:
        """One step of noise-contrastive estimation, for the groups and within them."""
        last, before = self.near + last, self.far + before
        context = self.vectors.take(last, 0) + self.vectors.take(before, 0)
        to_context = np.zeros_like(context)
        units, pulls = [], []
        for truth in (now, self.size + self.group[now]):
            group = self.group[truth]
            for draw in range(NOISE + 1):
                unit = self._drawn(group, random.random(len(now))) if draw else truth
                out = self.vectors.take(unit, 0)
                score = np.einsum("ij,ij->i", out, context) - self.noise[unit] - _LOG_NOISE
                pull = (draw == 0) - 1 / (1 + np.exp(-np.clip(score, -35, 35)))
                out *= pull[:, None]
                to_context += out
                units.append(unit)
                pulls.append(pull)
        to_context[:, -1] = 0
        self._add(np.concatenate(units), context, np.concatenate(pulls))
        self._add(last, to_context)
        self._add(before, to_context)

    def _drawn(self, group: np.ndarray, share: np.ndarray) -> np.ndarray:
        """The member of each group up to which its members have the given share of the group's tokens."""
        low = self.upto[self.edges[group]]
        at = low + share * (self.upto[self.edges[group + 1]] - low)
        unit = self.guide[self.first_cell[group] + (share * self.cells[group]).astype(np.int64)]
        behind = np.flatnonzero(self.ends[unit] <= at)
        while len(behind):
            unit[behind] += 1
            behind = behind[self.ends[unit[behind]] <= at[behind]]
        return unit

    def _add(self, rows: np.ndarray, gradients: np.ndarray, pulls: np.ndarray | None = None) -> None:
        """Move ``rows`` by their ``gradients``; with ``pulls``, these are repeated for all rows and multiplied with them."""
        def of(places: np.ndarray) -> np.ndarray:
            if pulls is None:
                return gradients.take(places, 0)
            found = gradients.take(places % len(gradients), 0)
            found *= pulls.take(places)[:, None]
            return found

        order = np.argsort(rows)
        rows = rows[order]
        first = np.flatnonzero(np.diff(rows, prepend=-1))
        times = np.diff(first, append=len(rows))
        # Most rows come once and have nothing to sum up.
        once, repeated = times == 1, times > 1
        gradient = np.empty((len(first), gradients.shape[1]), dtype=gradients.dtype)
        gradient[once] = of(order[first[once]])
        if repeated.any():
            times_repeated = times[repeated]
            gradient[repeated] = np.add.reduceat(of(order[np.repeat(repeated, times)]), np.cumsum(times_repeated) - times_repeated)
        rows = rows[first]
        squares = self.squares[rows] + np.square(gradient).mean(1)
        self.squares[rows] = squares
        gradient *= RATE
        gradient /= np.sqrt(squares)[:, None]
        gradient += self.vectors.take(rows, 0)
        self.vectors[rows] = gradient


@dataclass(frozen=True)
class LanguageModel:
    """What the tasks need: own words, the sizes of the shared classes, and the vectors."""

    tokens: int
    types: int
    codes: np.ndarray      # sorted codes of the own words
    counts: np.ndarray
    own: np.ndarray        # unit of each own word
    shared: np.ndarray     # unit of each shared class
    class_logs: np.ndarray  # log10 of the tokens and types in each shared class
    units: Units

    def contexts(self, codes: np.ndarray, shared: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, ...]:
        """Unit one and two tokens before each token, its own unit, and its place among the own words or -1."""
        now, place = self.shared[shared], np.full(len(codes), -1)
        if len(self.codes):
            place = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
            place = np.where(self.codes[place] == codes, place, -1)
            now = np.where(place >= 0, self.own[place], now)
        before = np.full((2, len(now)), self.units.size)
        for back in (1, 2):
            same = text[back:] == text[:-back]
            before[back - 1, back:][same] = now[:-back][same]
        return before[0], before[1], now, place

    def learn(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What the texts change in the vectors, each row times the evidence for it."""
        units, random = copy.deepcopy(self.units), np.random.default_rng(7)
        parts = (self.contexts(*tokens)[:3] for batch in batches for _, *tokens in _tokens(batch.column(0)))
        if self.tokens < LEAST_LEARNED:
            parts = list(parts) * -(-LEAST_LEARNED // max(self.tokens, 1))
        for part in parts:
            for at in range(0, len(part[0]), BATCH):
                units.learn(*(p[at:at + BATCH] for p in part), random)
        evidence = (units.squares - self.units.squares)[:, None]
        changes = np.hstack([(units.vectors - self.units.vectors) * evidence, evidence])
        for at in range(0, len(changes), _BLOCK):
            if changes[at:at + _BLOCK].any():
                yield pa.record_batch([[at], [changes[at:at + _BLOCK].tobytes()]], names=["at", "changes"])

    def score(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each text one row with the sums over its own words, and one for each other word."""
        count_logs = np.append(np.log10(self.counts + 1.0), 0.0)
        for batch in batches:
            rows, ids = batch.column(0).to_numpy(), batch.column(1)
            for row, codes, shared, text in _tokens(batch.column(2)):
                n = int(text[-1]) + 1
                *context, place = self.contexts(codes, shared, text)
                common, inside = place >= 0, count_logs[place]
                # An own word has nothing to add for its place within a class.
                model = self.units.log_probabilities(*context) - np.where(common, inside, self.class_logs[shared])
                owner, code = text[~common], codes[~common]
                order = np.lexsort((code, owner))
                owner, code = owner[order], code[order]
                new = np.ones(len(code), dtype=bool)
                new[1:] = (owner[1:] != owner[:-1]) | (code[1:] != code[:-1])
                at = np.flatnonzero(new)
                m = len(at)
                here = rows[row:row + n]
                known = np.bincount(text, common, n).astype(np.int64)
                nothing = pa.nulls(m, pa.float64())
                yield pa.record_batch([
                    pa.array(np.concatenate([here, here[owner[at]]])),
                    pa.concat_arrays([ids.slice(row, n), pa.nulls(m, ids.type)]),
                    pa.array(np.concatenate([W.mix(here.astype(np.uint64)), code[at]]).view(np.int64)),
                    pa.array(np.concatenate([known, np.diff(np.append(at, len(code)))])),
                    pa.concat_arrays([pa.array(np.bincount(text, inside, n)), nothing]),
                    pa.concat_arrays([pa.array(np.bincount(text, model, n)), nothing]),
                ], names=["row", "doc_id", "code", "n", "counts_log", "model_log"])


def _summed(rows: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(c.as_buffer(), dtype=np.float32) for c in rows["changes"])
    return pa.table({"at": rows["at"][:1], "changes": [total.tobytes()]})


def fit(documents: DataFrame) -> tuple[LanguageModel, DataFrame]:
    """Learn from the texts of ``documents``; returns the model and the table of word counts."""
    texts = documents.select("text")
    counts = stored(texts.mapInArrow(_count_words, "code bigint, shared bigint, n bigint")
                    .groupBy("code").agg(F.first("shared").alias("shared"), F.sum("n").alias("n")))
    own = F.col("n") >= LEAST_COUNT
    sizes = np.zeros((2, SHARED))
    for r in counts.where(~own).groupBy("shared").agg(F.sum("n").alias("tokens"), F.count("*").alias("types")).collect():
        sizes[:, r["shared"]] = r["tokens"], r["types"]
    words = counts.where(own).select("code", "n").toPandas().sort_values("code")
    codes, number = words["code"].to_numpy().view(np.uint64), words["n"].to_numpy()
    order = np.argsort(codes)
    codes, number = codes[order], number[order]
    everything = np.append(number, sizes[0])
    falling = np.argsort(-everything, kind="stable")
    unit = np.argsort(falling)
    units = Units(everything[falling])
    model = LanguageModel(int(everything.sum()), len(codes) + int(sizes[1].sum()), codes, number,
                          unit[:len(codes)], unit[len(codes):], np.log10(sizes.sum(0) + 1), units)
    cores = documents.sparkSession.sparkContext.defaultParallelism
    for part in range(ROUNDS):
        changes = texts.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == part).coalesce(cores) \
            .mapInArrow(model.learn, "at bigint, changes binary") \
            .groupBy("at").applyInArrow(_summed, "at bigint, changes binary").toArrow()
        for at, change in zip(changes["at"].to_pylist(), changes["changes"]):
            change = np.frombuffer(change.as_buffer(), dtype=np.float32).reshape(-1, DIMENSIONS + 2)
            rows, evidence = slice(at, at + len(change)), change[:, -1]
            units.vectors[rows] += change[:, :-1] / np.maximum(evidence, 1e-12)[:, None]
            units.squares[rows] += evidence
    return model, counts


def score(documents: DataFrame, model: LanguageModel, counts: DataFrame) -> DataFrame:
    """doc_id, n_tokens, n_known, base_score and score of each row of ``documents``.

    ``base_score`` is the log10 probability under word counts alone, with one added to each.
    """
    parts = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
        model.score, f"row bigint, doc_id {dict(documents.dtypes)['doc_id']}, code bigint, n bigint, "
                     "counts_log double, model_log double")
    found = F.coalesce(F.col("c"), F.lit(0))
    summed = F.col("counts_log").isNotNull()
    return parts.join(counts.select("code", F.col("n").alias("c")), "code", "left").groupBy("row").agg(
        F.max("doc_id").alias("doc_id"),
        F.sum("n").alias("n_tokens"),
        F.sum(F.when(summed | (found > 0), F.col("n")).otherwise(0)).alias("n_known"),
        F.sum(F.coalesce("counts_log", F.col("n") * F.log10(found + 1.0))).alias("counts_log"),
        F.sum("model_log").alias("model_log"),
    ).select("doc_id", "n_tokens", "n_known",
             (F.col("counts_log") - F.col("n_tokens") * F.log10(F.lit(model.tokens + model.types + 1.0)))
             .alias("base_score"),
             (F.col("counts_log") + F.col("model_log")).alias("score"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document, learning from those outside one fold in seven.

    One row per document: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.
    """
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    aside = held_out(F.col("doc_id"), 7, 2)
    model, counts = fit(documents.where(~aside))
    return score(documents, model, counts).select(
        "doc_id", aside.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("bigint").alias("train_tokens"), "base_score", "score")
