"""Licence notices in documents, found by a trained paragraph classifier.

A logistic regression over word n-grams (one to three words) tells the licence families from each
other and from ordinary paragraphs.  Its L1 penalty leaves few weights, so the whole model is a small
constant of the scan.  For the family it names, the words shared with that family's templates must confirm it, and no
other family may share more.  Otherwise the notice is ``unknown``.

How sure is sure enough is learned too: the model is fitted again without some families and some notices of the
others, and the cut-offs are those that best keep the families it has never seen apart from the notices it should name.

Scanning uses DataFrame functions only.  Only documents that hold one of the words that tell notices from
ordinary text are cut up.  Single lines are judged, and so are paragraphs between blank lines, their wrapped lines joined:
full licence texts and file headers rarely fit one line.  A paragraph counts when none of its lines is a confirmed notice
of the same family by itself.  Null and empty texts have no notices; repeated documents have theirs each.  Without documents there is
nothing to tell notices from, and the model names the family of any text that holds such a word.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import reduce
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Usual notices of each licence family, and the paragraphs of its file headers and full text.
TEMPLATES = {
    "apache": ["Licensed under the Apache License, Version 2.0.", "SPDX-License-Identifier: Apache-2.0",
               "This project is released under the Apache License 2.0.",
               "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
               "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
               "compliance with the License. You may obtain a copy of the License at",
               "Unless required by applicable law or agreed to in writing, software distributed under the License is "
               "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or "
               "implied. See the License for the specific language governing permissions and limitations under the License."],
    "mit": ["Released under the MIT License.", "SPDX-License-Identifier: MIT", "Licensed under the MIT license.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
            "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
            "The above copyright notice and this permission notice shall be included in all copies or substantial portions "
            "of the Software.",
            "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED "
            "TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL "
            "THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF "
            "CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER "
            "DEALINGS IN THE SOFTWARE."],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.", "SPDX-License-Identifier: GPL-3.0",
            "This program is free software under the terms of the GNU General Public License, version 2.",
            "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
            "option) any later version.",
            "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
            "implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License "
            "for more details.",
            "You should have received a copy of the GNU General Public License along with this program. If not, see "
            "<https://www.gnu.org/licenses/>."],
    "lgpl": ["Licensed under the GNU Lesser General Public License, version 2.1.", "SPDX-License-Identifier: LGPL-2.1",
             "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
             "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
             "Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your "
             "option) any later version.",
             "This library is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
             "implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU Lesser General Public "
             "License for more details."],
    "agpl": ["Licensed under the GNU Affero General Public License, version 3.", "SPDX-License-Identifier: AGPL-3.0",
             "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
             "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
             "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
             "option) any later version."],
    "isc": ["Released under the ISC License.", "SPDX-License-Identifier: ISC",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies.",
            "THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE "
            "INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS."],
    "mpl": ["Licensed under the Mozilla Public License, version 2.0.", "SPDX-License-Identifier: MPL-2.0",
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
            "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."],
    "bsd": ["Licensed under the BSD 3-Clause License.", "SPDX-License-Identifier: BSD-3-Clause",
            "Use of this source code is governed by a BSD-style license.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met:",
            "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
            "following disclaimer.",
            "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
            "following disclaimer in the documentation and/or other materials provided with the distribution.",
            "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
            "products derived from this software without specific prior written permission.",
            "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED "
            "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A "
            "PARTICULAR PURPOSE ARE DISCLAIMED."],
    "cc": ["Licensed under CC BY-NC 4.0.", "Licensed under CC BY-SA 4.0.",
           "This work is licensed under a Creative Commons Attribution 4.0 International License.",
           "Creative Commons Attribution 4.0 International Public License",
           "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions "
           "of this Creative Commons Attribution 4.0 International Public License (\"Public License\")."],
    "proprietary": ["All rights reserved.", "Copyright. All rights reserved.", "Confidential and proprietary.",
                    "Unauthorized copying of this file, via any medium, is strictly prohibited."],
}
NONE, UNKNOWN = "none", "unknown"
#: Ordinary lines read for training: those with the smallest hashes, one from each document at most.
ORDINARY_LINES = 3000
FOLDS = 3


def _words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def _grams(words: list[str]) -> set[str]:
    return {" ".join(words[i:i + size]) for size in (1, 2, 3) for i in range(len(words) - size + 1)}


def _shared(words: set[str], templates: list[tuple[int, set[str]]]) -> dict[int, float]:
    """For each family the largest part of a template's words that are among ``words``."""
    found: dict[int, float] = {}
    for family, template in templates:
        found[family] = max(found.get(family, 0.0), len(words & template) / len(template))
    return found


def _fit(features: np.ndarray, family: np.ndarray, weight: np.ndarray, n: int,
         penalty: float = 0.0005, rounds: int = 360) -> np.ndarray:
    """Weights of a logistic regression with ``n`` classes and an L1 penalty; the last feature, always 1, has none."""
    weight = (weight / weight.sum()).astype(np.float32)[:, None]
    target = np.eye(n, dtype=np.float32)[family]
    vector = np.ones(features.shape[1], dtype=np.float32)
    for _ in range(12):
        vector = features.T @ (weight[:, 0] * (features @ vector))
        size = np.linalg.norm(vector)
        vector /= size
    step = 2 / max(float(size), 1e-6)
    now = ahead = np.zeros((features.shape[1], n), dtype=np.float32)
    for i in range(rounds):
        score = features @ ahead
        score = np.exp(score - score.max(1, keepdims=True))
        new = ahead - step * (features.T @ (weight * (score / score.sum(1, keepdims=True) - target)))
        new[:-1] = np.sign(new[:-1]) * np.maximum(np.abs(new[:-1]) - step * penalty, 0)
        now, ahead = new, new + i / (i + 3) * (new - now)
    return now


@dataclass(frozen=True)
class LicenceModel:
    """Classes, the last of them ordinary text; their scores to start with and by n-gram; telling words; cut-offs."""

    classes: list[str]
    start: list[float]
    added: dict[str, list[float]]
    telling: list[str]
    least_probability: float
    least_shared: float


def _telling_words(ordinary: list[set[str]], least_shared: float) -> list[str]:
    """Few words, rare in ordinary lines, of which any text has one that shares enough words with a template.

    Such a text may lack some words of the template, so the template needs one telling word more than that.
    """
    left = [set(_words(text)) for texts in TEMPLATES.values() for text in texts]
    needed = [1 + sum(n / len(words) >= least_shared for n in range(len(words))) for words in left]
    common = {word: sum(word in line for line in ordinary) for word in set().union(*left)}
    chosen = []
    while any(needed):
        covers = Counter(word for words, n in zip(left, needed) if n for word in words)
        chosen.append(max(covers, key=lambda w: (len(w) > 2, covers[w] / (1 + common[w]) ** 2, w)))
        needed = [max(n - (chosen[-1] in words), 0) for words, n in zip(left, needed)]
        left = [words - {chosen[-1]} for words in left]
    return chosen


def train(documents: DataFrame) -> LicenceModel:
    """Learn from the templates and a bounded number of ordinary lines."""
    lines = F.filter(F.split("text", "\n"), lambda line: F.trim(line) != "")
    picked = F.array_min(F.transform(lines, lambda line: F.struct(F.xxhash64(line).alias("code"), F.substring(line, 1, 2000).alias("line"))))
    rows = documents.select(picked.alias("x")).where("x is not null").groupBy("x.code").agg(F.min("x.line").alias("line")) \
        .orderBy("code").limit(ORDINARY_LINES).collect()
    classes = [*TEMPLATES, NONE]
    none = len(classes) - 1
    known = [(i, _words(text)) for i, texts in enumerate(TEMPLATES.values()) for text in texts]
    templates = [(family, set(words)) for family, words in known]
    # Notices that stand in the documents are no ordinary lines.
    ordinary = [words for words in (_words(r.line) for r in rows) if max(_shared(set(words), templates).values()) < 0.6]

    texts = [words for _, words in known] + ordinary
    family = np.array([f for f, _ in known] + [none] * len(ordinary))
    weight = np.where(family == none, 1.0, 20.0)
    vocabulary = sorted(set().union(*(_grams(words) for _, words in known)))
    place = {gram: i for i, gram in enumerate(vocabulary)}
    features = np.zeros((len(texts), len(vocabulary) + 1), dtype=np.float32)
    features[:, -1] = 1
    for i, words in enumerate(texts):
        features[i, [place[gram] for gram in _grams(words) if gram in place]] = 1
    # Equal rows, such as the many without any known n-gram, become one.
    features, back = np.unique(features, axis=0, return_inverse=True)
    cells, counts = np.unique(np.column_stack([back.ravel(), family]), axis=0, return_inverse=True)
    total = np.bincount(counts.ravel(), weights=weight)

    # How sure it is of notices that it should name, and of those whose family it doesn't know.
    judged = []
    for fold in range(FOLDS):
        away = [i for i, (f, _) in enumerate(known) if f % FOLDS == fold or i % FOLDS == fold]
        unseen = {(back.ravel()[i], known[i][0]) for i in away}
        use = np.array([tuple(cell) not in unseen for cell in cells.tolist()])
        weights = _fit(features[cells[use, 0]], cells[use, 1], total[use], none + 1, rounds=180)
        left = [template for i, template in enumerate(templates) if i not in set(away)]
        for i in away:
            score = features[back.ravel()[i]] @ weights
            guess, part = int(score.argmax()), _shared(templates[i][1], left)
            if guess != none and part.get(guess, 0) >= max(part.values()):
                judged.append((1 / np.exp(score - score.max()).sum(), part[guess], guess == known[i][0]))
    cuts = [(p, s) for p, s in product(np.arange(0.3, 0.96, 0.05), np.arange(0.6, 0.86, 0.05))]
    probability, shared = max(cuts, key=lambda c: (sum(1 if right else -2 for p, s, right in judged if p >= c[0] and s >= c[1]), -c[1], -c[0]))

    weights = _fit(features[cells[:, 0]], cells[:, 1], total, none + 1)
    kept = np.flatnonzero(np.abs(weights[:-1]).max(1) > 1e-6)
    return LicenceModel(classes, weights[-1].astype(float).tolist(), {vocabulary[i]: weights[i].astype(float).round(5).tolist() for i in kept},
                        _telling_words([set(words) for words in ordinary], float(shared)), float(probability), float(shared))


def licence_paragraphs(documents: DataFrame, model: LicenceModel) -> DataFrame:
    """One row per licence notice: doc_id, its first line (from 0), family, probability and shared
    (the part of a template's words that the notice has)."""
    def holds(text: Column, around: str) -> Column:
        return reduce(Column.__or__, [text.contains(f"{around}{word}{around}") for word in model.telling])

    documents = documents.where(holds(F.lower("text"), ""))
    # Each line becomes its words with one space around each.
    spaced = F.regexp_replace(F.regexp_replace(F.lower("text"), r"[^\p{L}\p{N}\n]+", " "), r"\n", " \n ")
    may_be = holds(F.col("words"), " ")
    # Lines carry their number, so that paragraphs can be cut at blank lines and still know where they stand.
    numbered = F.array_join(F.transform(F.split(F.concat(F.lit(" "), spaced, F.lit(" ")), "\n"), lambda words, i: F.when(
        F.trim(words) != "", F.concat(i.cast("string"), F.lit("\t"), words)).otherwise("")), "\n")
    paragraphs = documents.select("doc_id", F.monotonically_increasing_id().alias("row"),
                                  F.posexplode(F.split(numbered, "\n\n+")).alias("paragraph", "words")).where(may_be)
    joined = F.regexp_replace(F.regexp_replace("words", r"\n?\d+\t", " "), " +", " ")
    first = F.regexp_extract("words", r"^\n?(\d+)\t", 1)
    whole = F.when(F.col("words").rlike(r"\t[^\n]*\n\d"), F.array(F.concat(first, F.lit("\t"), joined))).otherwise(F.array())
    lines = paragraphs.select("doc_id", "row", "paragraph", F.posexplode(F.concat(whole, F.filter(
        F.split("words", "\n"), lambda line: line != ""))).alias("at", "piece"), (F.size(whole) > 0).alias("wrapped")) \
        .select("doc_id", "row", "paragraph", (F.col("wrapped") & (F.col("at") == 0)).alias("whole"),
                F.substring_index("piece", "\t", 1).cast("int").alias("line"),
                F.substring_index("piece", "\t", -1).alias("words"))

    # Written as SQL literals, which Spark makes into one constant each.
    def numbers(values: list[float]) -> str:
        return f"array({', '.join(f'{v!r}D' for v in values)})"

    def strings(values: list[str]) -> str:
        return f"array({', '.join(repr(v) for v in values)})"

    weights = F.expr(f"map_from_arrays({strings(list(model.added))}, array({', '.join(map(numbers, model.added.values()))}))")
    templates = F.expr("array({})".format(", ".join(
        f"named_struct('family', {i}, 'words', {strings(sorted(set(_words(text))))})"
        for i, texts in enumerate(TEMPLATES.values()) for text in texts)))

    def runs(words: Column, size: int) -> Column:
        return F.transform(F.slice(words, 1, F.greatest(F.size(words) - (size - 1), F.lit(0))),
                           lambda word, i: F.concat_ws(" ", word, *[F.get(words, i + k) for k in range(1, size)]))

    def summed(words: Column) -> Column:
        known = F.array_intersect(F.concat(words, runs(words, 2), runs(words, 3)), F.expr(strings(list(model.added))))
        return F.aggregate(known, F.expr(numbers(model.start)), lambda total, gram: F.zip_with(
            total, F.element_at(weights, gram), lambda score, more: score + more))

    def compared(words: Column) -> Column:
        return F.transform(templates, lambda t: F.struct(
            t["family"].alias("family"), (F.size(F.array_intersect(words, t["words"])) / F.size(t["words"])).alias("part")))

    # As the one element of an array, a line is split once, not again for each of its words.
    words = F.array(F.split(F.trim("words"), " "))
    scored = lines.where(may_be).withColumn("scores", F.transform(words, summed)[0]) \
        .withColumn("top", F.array_max(F.transform("scores", lambda score, i: F.struct(score.alias("score"), i.alias("class"))))) \
        .select("*", F.col("top.score").alias("best"), F.col("top.class").alias("class")) \
        .where(F.col("class") < len(model.classes) - 1) \
        .withColumn("guess", F.get(F.array(*map(F.lit, model.classes)), F.col("class"))).withColumn("parts", F.transform(words, compared)[0])
    probability = 1 / F.aggregate("scores", F.lit(0.0), lambda total, score: total + F.exp(score - F.col("best")))
    shared = F.array_max(F.filter("parts", lambda p: p["family"] == F.col("class"))["part"])
    sure = (F.col("probability") >= model.least_probability) & (F.col("shared") >= model.least_shared) \
        & (F.col("shared") >= F.array_max("parts.part"))
    notices = scored.withColumns({"probability": probability, "shared": shared}).select(
        "doc_id", "row", "paragraph", "whole", "line", "guess", "probability", "shared", sure.alias("sure"))
    together = Window.partitionBy("row", "paragraph")
    alike = Window.partitionBy("row", "paragraph", "guess")
    return notices.withColumn("sure_line", F.max(F.col("sure") & ~F.col("whole")).over(together)) \
        .withColumn("sure_alike", F.max(F.col("sure") & ~F.col("whole")).over(alike)) \
        .withColumn("sure_whole", F.max(F.col("sure") & F.col("whole")).over(together)) \
        .withColumn("any_line", F.max(~F.col("whole")).over(together)) \
        .where(F.when(F.col("whole"), (F.col("sure") & ~F.col("sure_alike")) | ~F.col("any_line"))
               .otherwise(F.col("sure_line") | ~F.col("sure_whole"))) \
        .select("doc_id", "line", F.when(F.col("sure"), F.col("guess")).otherwise(UNKNOWN).alias("family"),
                "probability", "shared")


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in all documents, one row each."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return licence_paragraphs(documents, train(documents))
