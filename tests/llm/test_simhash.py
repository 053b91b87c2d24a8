"""SimHash against a plain implementation, and components against all pairs."""

from __future__ import annotations

import re

import numpy as np
import pytest
import xxhash

from geotrack.llm.components import connected_components
from geotrack.llm.simhash import drop_near_duplicates, link_fingerprints, near_duplicate_groups

SCHEMA = "doc_id long, text string, fingerprint string, _doc int, `group` string"


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(values, max_bits):
    """Smallest reachable value of each, by comparing all pairs until nothing changes."""
    label = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if ((a ^ b) & (1 << 64) - 1).bit_count() <= max_bits and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


@pytest.mark.parametrize("max_bits", [1, 2, 3])
def test_links_reach_what_all_pairs_reach(spark, max_bits):
    rng = np.random.default_rng(max_bits)
    centres = rng.integers(-2**63, 2**63 - 1, 12)
    flips = [np.int64(np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, n).astype(np.uint64)).view(np.int64))
             for n in rng.integers(1, 6, 150)]
    values = sorted({int(rng.choice(centres) ^ f) for f in flips} | {int(c) for c in centres} | {0, -1, -2})
    links = link_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long"), max_bits)
    found = {v: v for v in values} | {r.node: r.label for r in connected_components(links).collect()}
    assert found == plain_components(values, max_bits)


def test_long_chain_is_one_component(spark):
    order = np.random.default_rng(1).permutation(300).tolist()
    links = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    assert {tuple(r) for r in connected_components(links).collect()} == {(i, 0) for i in range(1, 300)}


BASE = " ".join(f"word{i * i % 97}" for i in range(400))
TEXTS = [(5, BASE), (3, BASE + " tail"), (9, BASE.upper()), (None, BASE), (7, None), (6, ""), (8, " \n"), (2, "alone here"),
         (2, "alone here"), (4, "Alone\there"), (1, "quite different words"), (None, "nobody names this one"), (2, "other text")]


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "x", 1, "y") for i, t in rows], SCHEMA)


def test_groups_of_odd_documents(spark):
    rows = near_duplicate_groups(frame(spark, TEXTS)).collect()
    assert sorted(r.fingerprint for r in rows) == sorted(int(np.uint64(plain_simhash(t)).view(np.int64)) for _, t in TEXTS)
    found = sorted(((r.doc_id, r.component_id) for r in rows), key=str)
    assert found == sorted([(5, 3), (3, 3), (9, 3), (None, 3), (7, 6), (6, 6), (8, 6), (2, 2), (2, 2), (4, 2), (1, 1),
                            (None, None), (2, 2)], key=str)


def test_one_document_of_each_group_stays(spark):
    kept = drop_near_duplicates(frame(spark, TEXTS))
    assert kept.columns == ["doc_id", "text", "fingerprint", "_doc", "group"]
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(
        [(3, BASE + " tail"), (6, ""), (2, "alone here"), (1, "quite different words"), (None, "nobody names this one"),
         (2, "other text")], key=str)


def test_empty_table(spark):
    assert near_duplicate_groups(frame(spark, [])).count() == 0
    assert drop_near_duplicates(frame(spark, [])).count() == 0
