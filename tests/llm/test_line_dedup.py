"""Line dedup against a plain Python count; insertion and deletion cancel out."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from geotrack.llm.cuckoo import CuckooFilter
from geotrack.llm.line_dedup import KEY, LineIndex

SCHEMA = "doc_id long, text string, lines string, _doc int"
SPACES = " \t\n\x0b\x0c\r"


def key(line: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACES))


def plain_dedup(texts, least, min_chars=1):
    split = [(t or "").split("\n") for t in texts]
    seen = Counter(k for lines in split for k in {key(x) for x in lines})
    stay = lambda x: not (len(key(x)) >= min_chars and key(x) and seen[key(x)] >= least)
    return [("\n".join(filter(stay, lines)), len(lines), len(lines) - sum(map(stay, lines))) for lines in split]


def made_up_texts(n=120, seed=5):
    rng = random.Random(seed)
    line = lambda: rng.choice(["Home", "home ", "  HOME\t", "É menu", "é menu", "", " ", f"own {rng.random()}", "x", "y\r"])
    return ["\n".join(line() for _ in range(rng.randrange(1, 9))) for _ in range(n)] + [None, "", "home", "home", "\n\n"]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)


def cleaned(index, docs):
    rows = index.drop_lines(docs).orderBy("doc_id").collect()
    return [(r.text, r.lines.n_lines, r.lines.n_dropped) for r in rows]


def test_matches_plain_count(spark):
    texts = made_up_texts()
    for least, min_chars in ((10, 1), (2, 3)):
        docs = frame(spark, texts)
        assert cleaned(LineIndex.build(docs, least, min_chars), docs) == plain_dedup(texts, least, min_chars)


def test_insert_and_delete_leave_the_index_of_what_is_there(spark):
    first, second = made_up_texts(60, 1), made_up_texts(70, 2)
    one, two = frame(spark, first), frame(spark, second)
    both = LineIndex.build(one, 10).insert(two)
    assert cleaned(both, one) == plain_dedup(first + second, 10)[:len(first)]
    left = both.delete(one)
    assert cleaned(left, two) == plain_dedup(second, 10)
    counts = lambda index: sorted(map(tuple, index.counts.select(*KEY, "n").collect()))
    assert counts(left) == counts(LineIndex.build(two, 10))


def test_empty_table(spark):
    docs = frame(spark, [])
    assert cleaned(LineIndex.build(docs, 10), docs) == []


def test_filter_finds_what_it_holds():
    keys = np.random.default_rng(3).integers(-2**63, 2**63 - 1, 30_000)
    held = CuckooFilter.sized(len(keys) // 2)
    held.add(keys[:20_000])
    assert held.table is not None and held.contains(keys[:20_000]).all()
    assert held.contains(keys[20_000:]).mean() < 0.002
    held.remove(keys[:10_000])
    assert held.contains(keys[10_000:20_000]).all() and held.contains(keys[:10_000]).mean() < 0.002


def test_full_filter_turns_nothing_away():
    held = CuckooFilter.sized(1)
    held.add(np.arange(500) << 48)
    assert held.table is None and CuckooFilter.from_bytes(held.to_bytes()).contains(np.arange(9)).all()
