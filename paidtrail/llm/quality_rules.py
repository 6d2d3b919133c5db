"""Quality filter learned as a decision list of threshold rules.

Statistics of each text come from DataFrame functions alone.  Labelled texts are counted by
ranges of those statistics, which gives a small table whatever the size of the corpus.
Sequential covering works on it: a rule for bad texts grows one threshold at a time
while that makes it purer, loses thresholds again that do not hold on the part of the labels
set aside for pruning, and takes the texts it covers out before the next rule is sought.
The rules become one ordered Spark expression that anyone can read.

A null text has no words and is never kept.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paidtrail.llm.storage import stored

#: Candidate thresholds of each statistic, in thousandths but for words and repeated lines.
THRESHOLDS = {
    "n_words": (20, 50, 100, 400, 1600),
    "n_dup_lines": (1, 2, 4, 8, 16),
    "symbol_share": (10, 30, 60, 120, 250),
    "repeat_share": (20, 50, 100, 200, 400),
    "upper_share": (30, 60, 120, 300, 600),
    "word_length": (3000, 4000, 5000, 7000, 10000),
}
#: A rule must be right this often on the labels set aside, and cover so many bad texts.
LEAST_PURITY, LEAST_COVER = 0.9, 5
_SPACE = r"[\x20\x09-\x0D]+"


def text_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id`` and n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and n_upper."""
    def without(text: str, characters: str) -> Column:
        return F.length(text) - F.length(F.translate(text, characters, ""))

    filled = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lines = F.filter(F.split("text", "\n"), lambda line: F.length(F.translate(line, " \t\n\x0b\f\r", "")) > 0)
    parts = filled.select(
        "doc_id", F.array_remove(F.split("text", _SPACE), "").alias("words"), lines.alias("lines"),
        without("text", "#*$%&|<>").alias("n_symbols"),
        without("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ").alias("n_upper"))
    hashed = parts.select("*", F.transform("words", lambda w: F.xxhash64(w)).alias("codes"))
    window = F.transform(
        F.slice("codes", 1, F.greatest(F.size("codes") - 4, F.lit(0))),
        lambda code, i: F.xxhash64(code, *[F.get("codes", i + k) for k in range(1, 5)]))
    windows = hashed.select("*", window.alias("windows"))
    # Only texts with equal windows need them in order.
    ordered = F.when(F.size(F.array_distinct("windows")) < F.size("windows"),
                     F.sort_array(F.transform("windows", lambda code, i: F.struct(code.alias("code"), i.alias("at")))))
    sorted_windows = windows.select("*", ordered.alias("ordered"))
    equal = F.transform("ordered", lambda x, i: F.when(
        F.coalesce(F.get("ordered", i + 1)["code"] == x["code"], F.lit(False))
        | ((i > 0) & (F.get("ordered", F.greatest(i - 1, F.lit(0)))["code"] == x["code"])), x["at"]))
    places = sorted_windows.select("*", F.sort_array(F.array_compact(equal)).alias("places"))
    covered = F.aggregate("places", F.struct(F.lit(0).alias("upto"), F.lit(0).alias("n")), lambda seen, at: F.struct(
        (at + 5).alias("upto"), (seen["n"] + at + 5 - F.greatest(seen["upto"], at)).alias("n")))["n"]
    return places.select(
        "doc_id", F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.col("n_symbols").cast("bigint").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("bigint").alias("n_repeat_words"),
        F.col("n_upper").cast("bigint").alias("n_upper"))


def _measures() -> dict[str, Column]:
    def share(part: str, whole: str) -> Column:
        return F.floor(1000 * F.col(part) / F.greatest(F.col(whole), F.lit(1)))

    return {"n_words": F.col("n_words"), "n_dup_lines": F.col("n_dup_lines"),
            "symbol_share": share("n_symbols", "word_chars"), "repeat_share": share("n_repeat_words", "n_words"),
            "upper_share": share("n_upper", "word_chars"), "word_length": share("word_chars", "n_words")}


@dataclass(frozen=True)
class Condition:
    """``statistic`` at least ``threshold``, or below it."""

    statistic: str
    threshold: int
    at_least: bool

    def column(self) -> Column:
        value = _measures()[self.statistic]
        return value >= self.threshold if self.at_least else value < self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>=' if self.at_least else '<'} {self.threshold}"


Rules = list[list[Condition]]


def learn(labelled: DataFrame) -> Rules:
    """Rules for bad texts from statistics with a column ``quality`` (0 is bad)."""
    ranges = [sum((measure >= t).cast("int") for t in THRESHOLDS[name]).alias(f"range_{name}")
              for name, measure in _measures().items()]
    grow = F.pmod(F.xxhash64("doc_id"), F.lit(3)) > 0
    counts = [F.count_if((F.col("quality") == q) & side).alias(f"{part}_{q}")
              for part, side in (("grow", grow), ("prune", ~grow)) for q in (0, 1)]
    cells = labelled.where("quality is not null").groupBy(*ranges).agg(*counts).toPandas()
    names = list(THRESHOLDS)
    place = cells[[f"range_{n}" for n in names]].to_numpy()
    left = {part: cells[[f"{part}_0", f"{part}_1"]].to_numpy().astype(float) for part in ("grow", "prune")}
    tests = {Condition(n, t, up): (place[:, i] > k) == up for i, n in enumerate(names)
             for k, t in enumerate(THRESHOLDS[n]) for up in (True, False)}

    def covered(rule: list[Condition], part: str) -> np.ndarray:
        return left[part][np.all([tests[c] for c in rule], axis=0)].sum(0) if rule else left[part].sum(0)

    def purity(count: np.ndarray) -> float:
        return (count[0] + 0.5) / (count.sum() + 2)

    rules: Rules = []
    while True:
        rule: list[Condition] = []
        while len(rule) < 4:
            now = covered(rule, "grow")
            gains = {c: count[0] * np.log(purity(count) / purity(now)) for c in tests
                     if (count := covered([*rule, c], "grow"))[0] >= LEAST_COVER}
            best = max(gains, key=gains.get, default=None)
            if best is None or gains[best] <= 1e-9:
                break
            rule.append(best)
        while len(rule) > 1:
            shorter = max((rule[:i] + rule[i + 1:] for i in range(len(rule))), key=lambda r: purity(covered(r, "prune")))
            if purity(covered(shorter, "prune")) < purity(covered(rule, "prune")):
                break
            rule = shorter
        both = covered(rule, "grow") + covered(rule, "prune")
        if not rule or both[0] < LEAST_COVER or both[0] < LEAST_PURITY * both.sum() \
                or covered(rule, "prune")[1] > (1 - LEAST_PURITY) * covered(rule, "prune").sum():
            return rules
        rules.append(rule)
        inside = np.all([tests[c] for c in rule], axis=0)
        for part in left.values():
            part[inside] = 0


def verdict(rules: Rules) -> Column:
    """Number of the first rule that a row's statistics meet, 0 if none does."""
    result = F.lit(0)
    for number, rule in reversed(list(enumerate(rules, 1))):
        met = rule[0].column()
        for condition in rule[1:]:
            met = met & condition.column()
        result = F.when(met, number).otherwise(result)
    return result


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of every document and whether it is good enough to keep.

    One row per document: doc_id, the statistics, base_failed (fewer than ten words, or over
    20 % of them in repeated five-word windows), kept, and rule (the learned rule met, or 0).
    """
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "quality").where("quality is not null")
    # Stored numbers, not texts, meet the labels.
    statistics = stored(text_statistics(documents))
    rules = learn(statistics.join(labels, "doc_id"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return statistics.withColumn("rule", verdict(rules)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & (F.col("rule") == 0)).alias("kept"), "rule")
