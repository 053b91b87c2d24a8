"""Merkle manifests against plain trees built row by row."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from geotrack.llm import merkle_manifest
from geotrack.llm.merkle_manifest import prove_rows, row_digest

SCHEMA = "id long, lang string, text string, changed boolean"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def row_text(*values) -> str:
    return "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)


def plain_tree(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i:i + 2]) for i in range(0, len(levels[-1]), 2)])
    return levels


def siblings(levels: list[list[str]], i: int) -> list[tuple[str, str]]:
    found = []
    for level in levels[:-1]:
        found.append((level[i - 1], "") if i % 2 else ("", level[i + 1] if i + 1 < len(level) else ""))
        i //= 2
    return found


def expected(rows: list[tuple]) -> list[tuple]:
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, digest(row_text(*row[:3])), row))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([leaf[2] for leaf in sorted(groups[g], key=lambda x: x[:3])]) for g in names}
    top = plain_tree([trees[g][-1][0] for g in names])
    out = []
    for rank, g in enumerate(names):
        for i, (_, _, leaf, row) in enumerate(sorted(groups[g], key=lambda x: x[:3])):
            path = siblings(trees[g], i) + siblings(top, rank)
            folded = digest(row_text(row[0], row[1], row[2] + "!")) if row[3] else leaf
            for before, after in path:
                folded = digest(before, folded, after)
            out.append((row[0], leaf, trees[g][-1][0], top[-1][0], "".join(a + b for a, b in path), folded, folded == top[-1][0]))
    return sorted(out, key=str)


def proven(spark, rows: list[tuple]) -> list[tuple]:
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    shown = F.when(F.col("changed"), F.concat("text", F.lit("!"))).otherwise(F.col("text"))
    df = df.select("id", "lang", row_digest(F.col("id"), F.col("lang"), F.col("text")).alias("true_digest"),
                   row_digest(F.col("id"), F.col("lang"), shown).alias("shown_digest"))
    found = prove_rows(df, "lang", "id", "true_digest", "shown_digest")
    assert found.columns == ["id", "lang", "leaf", "subroot", "root", "proof", "folded_root", "verified"]
    return sorted((tuple(r) for r in found.drop("lang").collect()), key=str)


@pytest.mark.parametrize("levels_at_once", [2, 10])
def test_equals_plain_trees(spark, monkeypatch, levels_at_once):
    monkeypatch.setattr(merkle_manifest, "LEVELS_AT_ONCE", levels_at_once)
    rows = [(i, "de" if i % 3 else "fr", f"text {i}", i % 7 == 0) for i in range(75)]
    rows += [(100, None, "no language", True), (101, "é", "", False), (None, "de", "no id", False), (7, "fr", None, False),
             (5, "de", "text 5", False), (5, "de", "text 5", False)]
    assert proven(spark, rows) == expected(rows)


def test_single_row_and_empty_table(spark):
    (row,) = proven(spark, [(1, "de", "alone", False)])
    assert row[1] == row[2] == row[3] == row[5] and row[4] == "" and row[6]
    assert proven(spark, []) == []


def test_recursion_limit_is_put_back(spark):
    key = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(key)
    proven(spark, [(1, "de", "alone", True)])
    assert spark.conf.get(key) == before
