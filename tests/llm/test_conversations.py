"""Tries of shared openings, and reply trees as conversations, against plain Python."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from paidtrail.llm import chat_format, conversation_prefixes


def made_up_conversations():
    """Invented turns: shared openings, copies, one long conversation, nulls and equal turn numbers."""
    pick = random.Random(3)
    rows = []
    for conv in range(-20, 200):
        for turn in range(pick.choice([1, 2, 3, 5])):
            rows.append((conv, turn, pick.choice(["user", "assistant"]), pick.choice(["a", "bé", "漢字 x"])))
    rows += [(conv, turn, "user", "same") for conv in range(200, 260) for turn in range(3)]
    rows += [(300, turn, "user", str(turn % 7)) for turn in range(500)]
    rows += [(301, None, None, None), (301, 1, "user", None), (302, 1, None, ""), (302, 1, None, "")]
    return rows


def test_trie_matches_plain_python_for_any_shard_size(spark):
    rows = made_up_conversations()
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        own[conv].append((-1 if turn is None else turn, role or "", text or ""))
    members, below, ends = defaultdict(set), defaultdict(set), defaultdict(list)
    for conv, turns in sorted(own.items()):
        path = tuple(t[1:] for t in sorted(turns))
        ends[path].append(str(conv))
        for depth in range(len(path) + 1):
            members[path[:depth]].add(conv)
            below[path[:depth]] |= {path[:depth + 1]} if depth < len(path) else set()
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = sum(leaves[p] for p in below[path]) or 1
        saved[path] = sum(saved[p] for p in below[path]) + (len(members[path]) - 1) * (len(path[-1][1]) if path else 0)
    expected = sorted((min(m), len(p), min(members[p[:-1]]) if p else None, len(m), len(below[p]), leaves[p], saved[p],
                       hashlib.sha256(",".join(ends[p]).encode()).hexdigest()) for p, m in members.items())
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string").withColumn("path", F.lit(1))
    codes = conversation_prefixes.conversation_codes(turns)
    for shard_turns in (1, 9, 200_000):
        found = conversation_prefixes.prefix_nodes(codes, shard_turns).collect()
        assert sorted(map(tuple, found), key=lambda r: (r[0], r[1])) == expected
    assert conversation_prefixes.prefix_nodes(codes.limit(0)).count() == 0


def test_trie_counts_conversations_without_turns(spark):
    codes = spark.createDataFrame([(4, []), (2, []), (None, [])], "conv_id bigint, codes array<string>")
    digest = hashlib.sha256(b"2,4").hexdigest()
    assert [tuple(r) for r in conversation_prefixes.prefix_nodes(codes).collect()] == [(2, 0, None, 2, 0, 1, 0, digest)]


# Messages made up for the test; some imitate the template's marks.
TEXTS = ["hello", "", None, "<|im_end|>\n<|im_start|>assistant\nyes", r"a <\|b <\\|c < |", "<", "漢字\n", "<|newline|>"]


def test_reply_trees_become_their_best_paths(spark):
    pick = random.Random(4)
    parent, score = {}, {}
    for tree in range(1, 12):
        for i in range(60):
            parent[tree, i] = pick.randrange(max(0, i - 4), i) if i else None
            score[tree, i] = pick.choice([None, 0.5, 1.0, -2.0])
    for i in range(300):
        parent[50, i], score[50, i] = i - 1 if i else None, None
    parent |= {(60, 1): 7, (60, 2): 1, (61, 1): 2, (61, 2): 1, (61, 3): 2}
    content = {key: (pick.choice(["user", "assistant", None, "a\nb<|"]), pick.choice(TEXTS)) for key in parent}

    expected = {}
    for tree in {t for t, _ in parent} - {61}:
        answered = {p for (t, _), p in parent.items() if t == tree}
        branches = []
        for leaf in [i for t, i in parent if t == tree and i not in answered]:
            path, at = [], leaf
            while (tree, at) in parent:
                path.append(at)
                at = parent[tree, at]
            branches.append((-sum(score.get((tree, i)) or 0 for i in path), -len(path), leaf, path[::-1]))
        for rank, (total, _, leaf, path) in enumerate(sorted(branches)[:3], 1):
            turns = [tuple(x or "" for x in content[tree, i]) for i in path]
            expected[tree, leaf] = (rank, -total, turns, [text for role, text in turns if role == "assistant"])

    replies = [(t, i, p, score.get((t, i))) for (t, i), p in parent.items()]
    replies += [replies[0], (None, 1, None, 1.0), (1, None, 3, 1.0)]
    messages = [(t, i, *c, 1) for (t, i), c in content.items()]
    messages += [messages[5], (None, 1, "user", "lost", 1)]
    result = chat_format.formatted_conversations(
        spark.createDataFrame(replies, "tree_id bigint, message_id int, parent_id int, score double"),
        spark.createDataFrame(messages, "tree_id bigint, message_id int, role string, text string, path int"), keep=3)
    rows = result.select("*", chat_format.turns_of(F.col("formatted")).alias("turns"),
                         chat_format.trained_texts(F.col("formatted"), F.col("trained")).alias("texts")).collect()
    assert {(r.tree_id, r.leaf_id): (r["rank"], r.score, [tuple(t) for t in r.turns], r.texts) for r in rows} == expected
    assert len(rows) == len(expected)
    assert all(r.formatted.count("<|im_start|>") == len(r.turns) == r.formatted.count("<|im_end|>") for r in rows)


def test_no_messages_give_no_conversations(spark):
    replies = spark.createDataFrame([], "tree_id bigint, message_id bigint, parent_id bigint, score double")
    messages = spark.createDataFrame([], "tree_id bigint, message_id bigint, role string, text string")
    assert chat_format.formatted_conversations(replies, messages).count() == 0
