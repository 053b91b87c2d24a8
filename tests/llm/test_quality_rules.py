"""Quality rules against a plain Python count, and the verdict on clean and spoilt text."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from geotrack.llm.quality_rules import COMMON_WORDS, judge_quality, language_references, measure_quality

SCHEMA = "doc_id long, text string, lang string, quality string, _words int"
CLEAN = " ".join(f"{a} thing{i} {b}" for i, (a, b) in enumerate(zip(COMMON_WORDS["en"] * 3, COMMON_WORDS["en"][7:] * 6)))


def plain_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    grams = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(grams)
    covered = {j for i, g in enumerate(grams) if often[g] > 1 for j in (i, i + 1, i + 2)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


def measured(spark, texts):
    rows = [(i, t, "en", "x", 1) for i, t in enumerate(texts)]
    fields = [f"quality.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    found = measure_quality(spark.createDataFrame(rows, SCHEMA)).select("doc_id", *fields).collect()
    return {r[0]: tuple(r[1:]) for r in found}


def test_counts_of_odd_texts(spark):
    texts = [None, "", " \t\n", "a", "a b c", "a b c a b c", "a a a a a", "x\n\nx\n x\nx", "  é#|é \x0b ß",
             "a b c d " * 3000, "one\r\ntwo\r\none\r\n", CLEAN]
    assert measured(spark, texts) == {i: plain_counts(t) for i, t in enumerate(texts)}


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet="ab \n\té#", max_size=60), min_size=1, max_size=25))
def test_counts_match_plain_python(spark, texts):
    assert measured(spark, texts) == {i: plain_counts(t) for i, t in enumerate(texts)}


@pytest.fixture(scope="module")
def verdicts(spark):
    spoilt = " ".join(w + "###" for w in CLEAN.split())  # made-up junk for the test
    rows = [(i, CLEAN + f" end{i}", "en", None, None) for i in range(8)] + [
        (10, spoilt, "en", None, None), (11, CLEAN.upper() + "!!" * 90, "en", None, None), (12, "the of", "en", None, None),
        (13, None, None, None, None), (14, spoilt, "xx", None, None), (15, "a b c " * 40, "en", None, None),
        (0, CLEAN + " end0", "en", None, None)]
    table = measure_quality(spark.createDataFrame(rows, SCHEMA))
    return [(r.doc_id, r.quality) for r in judge_quality(table).collect()]


def test_clean_documents_stay_and_spoilt_ones_go(verdicts):
    kept = {k for k, q in verdicts if q.kept}
    assert kept == set(range(8)) | {14}
    assert {k for k, q in verdicts if q.base_failed} == {12, 13, 15}
    assert len(verdicts) == 15


def test_long_documents_must_lie_nearer(spark):
    sparse = " ".join(f"{w} more{i}" for i, w in enumerate(CLEAN.split()))
    table = measure_quality(spark.createDataFrame([(0, CLEAN, "en", None, None), (1, sparse, "en", None, None)], SCHEMA))
    references = language_references(table.filter("doc_id = 0"))
    same_use = table.filter("doc_id = 1").withColumn("n", F.explode(F.array(F.lit(60), F.lit(600)))).withColumn(
        "quality", F.col("quality").withField("n_words", F.col("n").cast("long")))
    found = {r.n: r.quality for r in judge_quality(same_use, references).collect()}
    assert 0.27 < found[60].word_distance == found[600].word_distance < 0.33
    assert found[60].kept and not found[600].kept


def test_empty_table(spark):
    table = measure_quality(spark.createDataFrame([], SCHEMA))
    assert language_references(table) == {} and judge_quality(table).count() == 0
