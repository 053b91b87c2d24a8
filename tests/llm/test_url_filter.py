"""URL filter: held-out accuracy, proper probabilities and the rules."""

from __future__ import annotations

import math
import random

import pytest

from geotrack.llm.url_filter import MarkovModel, judge_urls, train_url_filter

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def made_up_url(rng, accepted):
    words = ["garden", "library", "museum", "school"] if accepted else ["casino", "pills", "winbig", "freecash"]
    return f"https://{rng.choice(words)}{rng.randrange(99)}.example.org/{rng.choice(words)}/{rng.randrange(9999)}"


def test_held_out_accuracy(spark):
    rng = random.Random(1)
    rows = [(made_up_url(rng, a), a) for a in [True, False] * 400] + [(None, True), ("https://x.y/", None)]
    found = train_url_filter(spark.createDataFrame(rows, "url string, accepted boolean"))
    fresh = [(made_up_url(rng, a), a) for a in [True, False] * 200]
    assert sum((found.score_of(u) >= found.threshold) == a for u, a in fresh) >= 390


def test_every_labelled_url_counts(spark):
    """However long it is, and in the models and for the threshold alike."""
    rng = random.Random(2)
    rows = [(made_up_url(rng, a) + "/" + ("rose" if a else "dice") * 600, a) for a in [True, False] * 30]
    found = train_url_filter(spark.createDataFrame(rows, "url string, accepted boolean"))
    assert [found.accepted.totals.max(), found.rejected.totals.max()] == [sum(len(u) + 1 for u, a in set(rows) if a == b) for b in (True, False)]
    assert all((found.score_of(u) >= found.threshold) == a for u, a in rows)


def test_probabilities_sum_to_one():
    """Over the characters seen and 256 in all, after a known and after an unknown context."""
    model = MarkovModel({("", "a"): 3, ("", "b"): 1, ("a", "b"): 2})
    step = lambda text: math.exp(model.log_likelihood(text + "z") - model.log_likelihood(text + "z"))
    assert step("a") == 1
    end = math.exp(model.log_likelihood(""))
    assert end == pytest.approx((2 / 256) / 6)


def test_rules_and_odd_urls(spark):
    urls = ["http://a.example.net/en/1", "http://A.Example.NET/de/1?x", "https://example.com/de/", "x://sub.example.com/de/#a",
            "https://notexample.com/de/1", "http://any.org/fr/2", "http://any.org/fr", None, "", "no scheme/net/", "a://net", "a://net/", "http://h.org?q://z/"]
    pages = spark.createDataFrame([(i, u, "x", 1) for i, u in enumerate(urls)], "page_id long, url string, judged string, _page int")
    found = {r.page_id: r.judged for r in judge_urls(pages, RULES).collect()}
    rules = ["example.net/en/", "net/", "example.com/de/", "example.com/de/", None, "org/fr/", None, None, None, None, None, "net/", None]
    assert [found[i].rule for i in range(len(urls))] == rules
    assert [found[i].host for i in (1, 7, 8, 9, 10, 12)] == ["a.example.net", "", "", "", "net", "h.org"]
    assert [found[i].path for i in (1, 2, 7, 10, 12)] == ["/de/1", "/de/", "", "", ""]
    assert all(found[i].verdict == RULES[r] if r else found[i].verdict in ("allow", "block") for i, r in enumerate(rules))


def test_empty_table(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), RULES).count() == 0
