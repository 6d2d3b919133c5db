"""Trained operators on held-out texts, and round trips of pieces and token totals."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from paidtrail.llm import language, language_model, licences, pieces, quality_rules, token_counts, toxicity

#: Words made up for these tests; none is a real insult.
RUDE = ["grobnix", "flarnost", "snurpid"]


def _labelled(n: int, seed: int) -> list[tuple[str, int]]:
    pick = random.Random(seed)
    rows = []
    for i in range(n):
        words = [pick.choice("abcdefgh") * pick.randint(1, 3) + pick.choice("xyz") for _ in range(pick.randint(5, 80))]
        if i % 4 == 0:
            words[pick.randrange(len(words))] = pick.choice(RUDE)
        rows.append((" ".join(words), int(i % 4 == 0)))
    return rows


def test_toxicity_on_new_texts():
    known, new = _labelled(600, 1), _labelled(200, 2)
    model = toxicity.train(pa.array([t for t, _ in known]), np.array([y for _, y in known]))
    scores = next(model._scores(iter([pa.array([t for t, _ in new] + [None, ""])]))).to_numpy()
    assert np.mean((scores[:200] >= 0.5) == [y for _, y in new]) > 0.97
    assert (scores[200:] < 0.5).all() and len(model.places) < 2000


def test_languages_on_new_texts(documents):
    pick = random.Random(3)
    sounds = {"aa": ["lin", "mor", "eth"], "bb": ["szcz", "ow", "ki"], "cc": ["ção", "nh", "ã"]}
    rows = [("".join(pick.choice([*sounds[lang], " "]) for _ in range(60)), lang) for lang in sounds for _ in range(60)]
    model = language.train(pa.array([t for t, _ in rows[::2]]), np.array([y for _, y in rows[::2]]))
    found = next(model._identify(iter([pa.array([t for t, _ in rows[1::2]] + [None, "", "12 !?"])]))).to_pylist()
    assert [f["lang"] for f in found] == [y for _, y in rows[1::2]] + ["und"] * 3
    assert all(0 <= f["score"] <= 1 for f in found)
    codes = language.codewords(6)
    assert min((a != b).sum() for i, a in enumerate(codes) for b in codes[:i]) >= 5


def test_pieces_restore_every_text(documents, texts):
    vocabulary = pieces.PieceVocabulary.load(pieces.default_model())
    rows = documents.select("doc_id", vocabulary.encode(F.col("text")).alias("p")) \
        .select("doc_id", "p", vocabulary.decode(F.col("p")).alias("text")).collect()
    assert {r.doc_id: r.text for r in rows} == texts
    assert {r.doc_id: r.p for r in rows}[93] == [] and {r.doc_id: r.p for r in rows}[92] is None


def test_token_totals_follow_changes(spark, documents, tmp_path):
    counter = token_counts.token_counter(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    rows = token_counts.counted(documents.withColumn("lang", F.lit(None).cast("string")), counter(F.col("text")), "v1")
    ledger = token_counts.TokenTotals(spark, str(tmp_path))
    old, new = rows.where("doc_id < 50"), rows.where("doc_id >= 50")
    for _ in range(2):  # a batch that is sent again counts once
        ledger.commit("old", token_counts.inserts(old))
    ledger.commit("new", token_counts.inserts(new))
    ledger.commit("changes", token_counts.revisions(old, old.where("doc_id != 7").withColumn("n_tokens", F.lit(2))))
    total = ledger.totals().collect()
    assert len(total) == 1 and total[0].documents == documents.count() - 1
    assert total[0].tokens == 2 * 49 + new.agg(F.sum("n_tokens")).first()[0]


def test_language_model_is_normalised_and_beats_word_counts(documents):
    model, counts = language_model.fit(documents)
    size = model.units.size
    last, before, now = (a.ravel() for a in np.indices((size + 1, 3, size)))
    logs = model.units.log_probabilities(last, np.array([0, size // 2, size])[before], now)
    assert np.allclose((10 ** logs).reshape(-1, size).sum(1), 1)
    rows = language_model.score(documents, model, counts).collect()
    assert len(rows) == documents.count()
    assert {r.n_tokens for r in rows if r.doc_id in (92, 93, 94)} == {1}
    assert all(r.n_known == r.n_tokens for r in rows) and sum(r.score for r in rows) > sum(r.base_score for r in rows)


def test_language_model_learns_contexts_of_ordinary_words(spark):
    pick = random.Random(4)
    words = [a + b + c for a in "bdgklm" for b in "aeiou" for c in ["st", "nd", "rm", "lt", "pt"]]
    # Invented texts: "york" always follows "new", and "fork" always "dinner", among many words as frequent.
    rows = [(i, " ".join(pick.choice([*words, "new york", "dinner fork"]) for _ in range(60))) for i in range(500)]
    model, counts = language_model.fit(spark.createDataFrame(rows, "doc_id bigint, text string"))
    asked = spark.createDataFrame([(1, "new york"), (2, "new fork"), (3, "dinner fork"), (4, "dinner york")],
                                  "doc_id bigint, text string")
    score = {r.doc_id: r.score for r in language_model.score(asked, model, counts).collect()}
    assert min(score[1], score[3]) > max(score[2], score[4]) + 1


def test_rules_find_planted_thresholds(spark):
    rows = [(i, 100 + i % 7, 500, (i % 5 == 0) * 200, 0, 0, 0, int(i % 5 != 0)) for i in range(600)]
    labelled = spark.createDataFrame(rows, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                                           "n_repeat_words long, n_upper long, quality int")
    verdict = quality_rules.verdict(quality_rules.learn(labelled))
    assert labelled.where((verdict > 0) != (F.col("quality") == 0)).count() == 0


def test_licence_notices(spark, documents):
    model = licences.train(documents)
    notices = spark.createDataFrame([
        (1, "some words\nReleased under the MIT License."), (2, "licensed under the apache license version 2.0"),
        (3, "ban kerel loto"), (4, None), (5, "")], "doc_id bigint, text string")
    found = {(r.doc_id, r.line, r.family) for r in licences.licence_paragraphs(notices, model).collect()}
    assert found == {(1, 1, "mit"), (2, 0, "apache")}


def test_wrapped_licence_texts(spark, documents):
    model = licences.train(documents)
    notices = spark.createDataFrame([
        (1, "ban kerel\n\nPermission is hereby granted, free of charge, to any person obtaining a copy\n"
            "of this software and associated documentation files (the \"Software\"), to deal\n"
            "in the Software without restriction, including without limitation the rights\n"
            "to use, copy, modify, merge, publish, distribute, sublicense, and/or sell\n"
            "copies of the Software, and to permit persons to whom the Software is\n"
            "furnished to do so, subject to the following conditions:\n\nloto"),
        (2, "This program is free software: you can redistribute it and/or modify\n"
            "it under the terms of the GNU General Public License as published by\n"
            "the Free Software Foundation, either version 3 of the License, or\n"
            "(at your option) any later version."),
        (3, "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007")], "doc_id bigint, text string")
    found = {(r.doc_id, r.line, r.family) for r in licences.licence_paragraphs(notices, model).collect()}
    assert found == {(1, 2, "mit"), (2, 0, "gpl"), (3, 0, "gpl")}


def test_relatives_of_known_licences(spark, documents):
    """Close relatives get their own name, and notices of licences without templates no other's."""
    model = licences.train(documents)
    notices = spark.createDataFrame([
        (1, "This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU Lesser General Public\n"
            "License as published by the Free Software Foundation; either\nversion 2.1 of the License, or (at your option) any later version."),
        (2, "Permission to use, copy, modify, and distribute this software for any\npurpose with or without fee is hereby granted, provided "
            "that the above\ncopyright notice and this permission notice appear in all copies."),
        (3, "Distributed under the Boost Software License, Version 1.0."),
        (4, "This program is made available under the terms of the Eclipse Public License 2.0"),
        (5, "SPDX-License-Identifier: MIT"), (6, "loto " * 50_000 + "\nLicensed under CC BY-SA 4.0.")], "doc_id bigint, text string")
    found = {r.doc_id: r.family for r in licences.licence_paragraphs(notices, model).collect()}
    assert {i: found[i] for i in (1, 2, 5, 6)} == {1: "lgpl", 2: "isc", 5: "mit", 6: "cc"}
    assert found.get(3, licences.UNKNOWN) == found.get(4, licences.UNKNOWN) == licences.UNKNOWN
    assert licences.licence_paragraphs(notices.limit(0), licences.train(notices.limit(0))).count() == 0


def test_notices_that_lack_words_of_their_template(spark, documents):
    """Whichever words a notice lacks, if it shares enough with a template it is looked at."""
    model = licences.train(documents)
    for template in (set(licences._words(text)) for texts in licences.TEMPLATES.values() for text in texts):
        assert len(template - set(model.telling)) / len(template) < model.least_shared


def test_noise_is_drawn_by_token_counts():
    """Cells find the same members as a search over all counts, which took a fifth of the learning time."""
    counts = np.sort(np.random.default_rng(1).zipf(1.3, 5000).clip(max=10**7))[::-1]
    units = language_model.Units(counts)
    group = np.repeat(np.arange(len(units.edges) - 1), 200)
    share = np.random.default_rng(2).random(len(group))
    low, high = units.upto[units.edges[group]], units.upto[units.edges[group + 1]]
    assert (units._drawn(group, share) == np.searchsorted(units.upto, low + share * (high - low), side="right") - 1).all()


def test_gradients_of_repeated_rows_are_summed():
    units = language_model.Units(np.array([9, 5, 2]))
    before, gradients = units.vectors.copy(), np.ones((2, language_model.DIMENSIONS + 1), dtype=np.float32)
    units._add(np.array([1, 0, 1, 2]), gradients, np.array([1, 2, 3, 0], dtype=np.float32))
    # The first steps are as long as the rate, whatever the gradient.
    assert np.allclose((units.vectors - before)[:3, 0], [language_model.RATE, language_model.RATE, 0], atol=1e-5)
    assert np.allclose(units.squares[:3], [4, 16, 0], atol=1e-5)
