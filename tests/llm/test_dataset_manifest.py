"""Proofs of the dataset manifest, against a tree built in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from paidtrail.llm.dataset_manifest import fold, row_digest, with_proofs


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def top(nodes):
    while len(nodes) > 1:
        nodes = [digest(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0]


# Rows per group: single rows, full and broken runs of eight, several levels.
@pytest.mark.parametrize("groups", [{"a": 1}, {"a": 9}, {None: 1, "a": 8, "b": 70}, {f"g{i:02}": i % 3 + 1 for i in range(20)}])
def test_every_row_proves_the_root(spark, groups):
    rows = [(i, group, f"text {i}" if i % 5 else None) for group, n in groups.items() for i in range(n)]
    rows += [(None, "a", "no key"), (0, "a", "repeated"), (0, "a", "repeated")]
    leaves = {row: digest(*("-" if v is None else f"{len(str(v))}:{v}" for v in row)) for row in rows}
    tops = {}
    for group in {g for _, g, _ in rows}:
        own = sorted((i is None, i or 0, leaves[i, g, t]) for i, g, t in rows if g == group)
        tops[group] = top([leaf for *_, leaf in own])
    root = top([tops[g] for g in sorted(tops, key=lambda g: (g is not None, g or ""))])

    table = spark.createDataFrame(rows, "id int, lang string, text string")
    table = table.select("*", row_digest(*map(F.col, table.columns)).alias("leaf"), F.lit(1).alias("tree"), F.lit(2).alias("root"))
    result = with_proofs(table, "lang", "id", "leaf").withColumns({
        "folded": fold(F.col("leaf"), F.col("proof")), "altered": fold(F.sha2("leaf", 256), F.col("proof"))}).collect()
    assert sorted((r.leaf, r.subroot) for r in result) == sorted((leaves[row], tops[row[1]]) for row in rows)
    assert {(r.root, r.folded, r.tree) for r in result} == {(root, root, 1)}
    assert root not in {r.altered for r in result}


def test_no_rows_have_no_root(spark):
    empty = spark.createDataFrame([], "id int, lang string, leaf string")
    assert with_proofs(empty, "lang", "id", "leaf").count() == 0
