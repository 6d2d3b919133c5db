"""Operators with an exact result, against plain brute-force versions."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from paidtrail.llm import decontamination, quality_rules, repeated_passages, similar_sets

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
FOLD = {c: c + 32 for c in range(65, 91)}


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_linked_groups_match_all_pairs(documents, texts, size, percent):
    sets = {}
    for i, text in texts.items():
        words = SPACED.findall((text or "").translate(FOLD))
        sets[i] = {tuple(words[j:j + size]) for j in range(max(len(words) - size + 1, 1))} if words else set()
    group = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_sets.linked_groups(documents, size, percent).collect()}
    assert found == {i: (len(s), group[i]) for i, s in sets.items()}


def test_repeated_passages_match_window_counts(documents, texts):
    size = repeated_passages.WINDOW
    words = {i: SPACED.findall(t or "") for i, t in texts.items()}
    count = Counter(tuple(w[j:j + size]) for w in words.values() for j in range(len(w) - size + 1))
    for row in repeated_passages.without_repeats(documents).collect():
        own = words[row.doc_id]
        gone = {j + k for j in range(len(own) - size + 1) if count[tuple(own[j:j + size])] > 1 for k in range(size)}
        kept = [w for j, w in enumerate(own) if j not in gone]
        assert (row.cut.n_words, row.cut.n_removed, row.cut.joined) == (len(own), len(gone), " ".join(kept))
        assert SPACED.findall(row.cut.text or "") == kept
        if not gone:
            assert row.cut.text == texts[row.doc_id]


def test_benchmark_passages_are_found_and_cut(spark, documents, texts):
    items = spark.createDataFrame([(1, texts[0]), (2, texts[60].upper()), (3, "one"), (4, None), (5, "nowhere at all")],
                                  "item_id bigint, text string")
    cut = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for item, text in ((1, texts[0]), (2, texts[60].upper()), (3, "one"), (5, "nowhere at all")):
        words = cut.findall(text.translate(FOLD))
        for j in range(max(len(words) - 9, 1)):
            windows.setdefault(tuple(words[j:j + 10]), set()).add(str(item))
    for row in decontamination.hit_ranges(documents, items).withColumn(
            "n_hit", decontamination.covered_words(decontamination.F.col("ranges"))).collect():
        words = cut.findall((texts[row.doc_id] or "").translate(FOLD))
        hits = [(j, w) for w in windows for j in range(len(words) - len(w) + 1) if tuple(words[j:j + len(w)]) == w]
        assert row.n_words == len(words)
        assert row.n_hit == len({j + k for j, w in hits for k in range(len(w))})
        assert set(row["items"]) == {i for _, w in hits for i in windows[w]}
    clean = decontamination.without_passages(documents, items)
    assert clean.columns == documents.columns
    left = {r.doc_id: r.text for r in clean.collect()}
    assert cut.findall(left[0]) == [] and left[5] == texts[5] and left[92] is None


def test_text_statistics(documents, texts):
    for row in quality_rules.text_statistics(documents).collect():
        text = texts[row.doc_id] or ""
        words = SPACED.findall(text)
        places = {}
        for j in range(len(words) - 4):
            places.setdefault(tuple(words[j:j + 5]), []).append(j)
        repeated = {j + k for at in places.values() if len(at) > 1 for j in at for k in range(5)}
        lines = [line for line in text.split("\n") if SPACED.search(line)]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == \
            (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))


def test_empty_tables(spark, nothing):
    items = spark.createDataFrame([], "item_id bigint, text string")
    assert similar_sets.linked_groups(nothing).count() == 0
    assert repeated_passages.without_repeats(nothing).count() == 0
    assert decontamination.without_passages(nothing, items).count() == 0
    assert quality_rules.text_statistics(nothing).count() == 0


def test_long_texts_just_too_different_add_no_pairs(spark, monkeypatch):
    """Pairs to compare exactly grow with the number of texts, not with its square; a chain of links is found whole."""
    counted = []
    components = similar_sets.connected_components
    monkeypatch.setattr(similar_sets, "connected_components", lambda links: counted.append(links.count()) or components(links))

    def compared(n: int) -> dict[int, int]:
        pick = random.Random(1)
        base = [f"w{i}" for i in range(3000)]
        rows = []
        for i in range(n):
            # Each edit changes five five-word runs: a similarity of about 0.77 between any two.
            edited = list(base)
            for at in pick.sample(range(0, 3000, 5), 40):
                edited[at] = f"e{i}-{at}"
            rows.append((i, " ".join(edited)))
        chain = [f"c{i}" for i in range(2000)]
        for i in range(12):
            chain[i * 30:i * 30 + 30] = [f"d{i}-{j}" for j in range(30)]
            rows.append((1000 + i, " ".join(chain)))
        counted.clear()
        found = similar_sets.linked_groups(spark.createDataFrame(rows, "doc_id bigint, text string"), 5, 80)
        return {r.doc_id: r.component_id for r in found.collect()}

    for n in (40, 80):
        found = compared(n)
        assert {i: c for i, c in found.items() if i < 1000} == {i: i for i in range(n)} and found[1011] == 1000
        # All pairs would be 780 and 3,160.
        assert max(counted) < 4 * n


def test_long_texts_with_a_common_passage_are_no_neighbours(spark, monkeypatch):
    counted = []
    components = similar_sets.connected_components
    monkeypatch.setattr(similar_sets, "connected_components", lambda links: counted.append(links.count()) or components(links))
    passage = [f"p{i}" for i in range(150)]
    rows = [(i, " ".join([*passage, *(f"w{i}-{j}" for j in range(3000))])) for i in range(60)]
    rows.append((60, rows[0][1] + " end"))
    found = similar_sets.linked_groups(spark.createDataFrame(rows, "doc_id bigint, text string"), 5, 80)
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: i % 60 for i in range(61)}
    assert counted[0] == 1
