"""URL filter: the likelihood ratio of two character language models.

One model is trained on accepted URLs, the other on rejected ones. Each predicts a character from the longest
run of up to ``ORDER`` characters before it that its training saw, smoothed with the shorter runs (Witten-Bell).
A URL's score is the difference of both log-likelihoods per character. Every different labelled URL counts, both for the
models and for the threshold: the URLs are dealt into two halves, and the threshold is the best one for scores that each
half gets from models of the other. Tasks count the characters; a model keeps its counts in ``SLOTS`` hashed
counters, so its size does not grow with the rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geotrack.llm.storage import stored
from geotrack.llm.texts import ascii_lower

ORDER = 4
ALPHABET = 256
#: Contexts hash to ``SLOTS`` counters; a run is its context's counter and its last character, and hashes to ``RUN_SLOTS``.
SLOTS, RUN_SLOTS = 1 << 20, 1_048_573
#: Characters whose runs are looked at together in a task.
SLICE_CHARS = 500_000
START, END = "\x02", "\x03"


def _slot(context: np.ndarray) -> np.ndarray:
    return ((context * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)).astype("int64")


def _longer(context: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Hash of a context with one more character in front."""
    mixed = (context ^ (before + np.uint64(1))) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(29))


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype("uint64")


def _runs(urls: list[str]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Where each URL's characters start, and for each length of context the run that ends at each character or end."""
    codes = _codes("".join(f"{START * ORDER}{url}{END}" for url in urls))
    sizes = np.array([len(url) + 1 for url in urls])
    starts = np.cumsum(sizes) - sizes
    at = np.arange(sizes.sum()) + np.repeat(ORDER * np.arange(1, len(urls) + 1), sizes)
    context, last, runs = np.zeros(len(at), "uint64"), (codes[at] % ALPHABET).astype("int64"), []
    for size in range(ORDER + 1):
        if size:
            context = _longer(context, codes[at - size])
        runs.append(_slot(context) * ALPHABET + last)
    return starts, runs


def _slices(urls: pd.Series) -> Iterator[pd.Series]:
    """The URLs in pieces of about ``SLICE_CHARS`` characters."""
    for _, piece in urls.groupby((urls.str.len() + 1).cumsum() // SLICE_CHARS):
        yield piece


class MarkovModel:
    """Character counts by context, and smoothed log-probabilities from them."""

    def __init__(self, counts: dict[tuple[str, str], int]):
        self.counts, self.totals, self.kinds = np.zeros(RUN_SLOTS, "float32"), np.zeros(SLOTS, "float32"), np.zeros(SLOTS, "float32")
        for (text, character), n in counts.items():
            context = np.zeros(1, "uint64")
            for before in reversed(text):
                context = _longer(context, _codes(before))
            slot = _slot(context)
            self.counts[(slot * ALPHABET + ord(character) % ALPHABET) % RUN_SLOTS] += n
            self.totals[slot] += n
            self.kinds[slot] += 1

    def log_likelihoods(self, starts: np.ndarray, runs: list[np.ndarray]) -> np.ndarray:
        """Sum over all characters and the end of each URL."""
        p, known = np.full(len(runs[0]), 1 / ALPHABET), True
        for run in runs:
            seen, kinds = self.totals[run // ALPHABET], self.kinds[run // ALPHABET].astype("float64")
            known = known & (seen > 0)
            p = np.where(known, (self.counts[run % RUN_SLOTS] + kinds * p) / np.maximum(seen + kinds, 1), p)
        return np.add.reduceat(np.log(p), starts)

    def log_likelihood(self, url: str) -> float:
        return float(self.log_likelihoods(*_runs([url]))[0])


@dataclass(frozen=True)
class UrlFilter:
    """Both models and the least score of an accepted URL."""

    accepted: MarkovModel
    rejected: MarkovModel
    threshold: float

    def scores_of(self, urls: pd.Series) -> pd.Series:
        found = [pd.Series(dtype="float64")]
        for piece in _slices(urls):
            runs = _runs(piece.tolist())
            ratio = self.accepted.log_likelihoods(*runs) - self.rejected.log_likelihoods(*runs)
            found.append(pd.Series(ratio / (piece.str.len().to_numpy() + 1), index=piece.index))
        return pd.concat(found[1:] or found)

    def score_of(self, url: str) -> float:
        return float(self.scores_of(pd.Series([url])).iloc[0])

    def score(self, url: Column) -> Column:
        """Score of each URL; null counts as an empty text."""
        scores_of = self.scores_of

        @F.pandas_udf(T.DoubleType())
        def scores(urls: pd.Series) -> pd.Series:
            return scores_of(urls.fillna("").astype(object))

        return scores(url)

    def accepts(self, url: Column) -> Column:
        return self.score(url) >= self.threshold


def _count_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        for (accepted, half), part in rows.groupby(["accepted", "half"]):
            for piece in _slices(part["url"]):
                runs, n = np.unique(np.concatenate(_runs(piece.tolist())[1]), return_counts=True)
                yield pd.DataFrame({"accepted": accepted, "half": half, "run": runs, "n": n})


def _models(runs: DataFrame, accepted: bool) -> list[MarkovModel]:
    """Models of the first half of a class, of its second half, and of all its URLs."""
    rows = runs.filter(F.col("accepted") == accepted)
    sums = [F.sum(c).alias(c) for c in ("n0", "n1")]
    counts = rows.groupBy((F.col("run") % RUN_SLOTS).alias("slot")).agg(*sums).toPandas()
    contexts = rows.groupBy(F.floor(F.col("run") / ALPHABET).alias("slot")).agg(
        *sums, F.count_if(F.col("n0") > 0).alias("k0"), F.count_if(F.col("n1") > 0).alias("k1"), F.count("*").alias("k")).toPandas()
    models = [MarkovModel({}) for _ in range(3)]
    for model, n, kinds in zip(models, (["n0"], ["n1"], ["n0", "n1"]), ("k0", "k1", "k")):
        model.counts[counts["slot"]] = counts[n].sum(axis=1)
        model.totals[contexts["slot"]] = contexts[n].sum(axis=1)
        model.kinds[contexts["slot"]] = contexts[kinds]
    return models


def _best_threshold(scores: list[tuple[float, int, int]]) -> float:
    """The threshold with the fewest errors, each class weighing the same; 0 without rows of both classes.

    ``scores`` are different scores with the numbers of accepted and of rejected URLs that have them.
    """
    good, bad = sum(n for _, n, _ in scores), sum(n for _, _, n in scores)
    if not good or not bad:
        return 0.0
    best, threshold, error = 1.0, -math.inf, 1.0  # everything accepted: all rejected ones are wrong
    ordered = sorted(scores)
    for (score, accepted, rejected), (following, *_) in zip(ordered, [*ordered[1:], (math.inf,)]):
        error += accepted / good - rejected / bad
        if error < best - 1e-9:
            best, threshold = error, (score + following) / 2
    return threshold


def train_url_filter(labelled: DataFrame) -> UrlFilter:
    """Train on all rows of ``url`` and boolean ``accepted``; rows with a null in either are left out.

    Scores are rounded to thousandths for the threshold, so that only their counts reach the driver.
    """
    half = F.pmod(F.xxhash64("url"), F.lit(2)).cast("int").alias("half")
    rows = stored(labelled.select("url", "accepted").dropna().distinct().select("*", half), "labelled-urls")
    counted = rows.mapInPandas(_count_runs, "accepted boolean, half int, run long, n long")
    runs = stored(counted.groupBy("accepted", "run").agg(
        *[F.sum(F.when(F.col("half") == k, F.col("n")).otherwise(0)).alias(f"n{k}") for k in (0, 1)]), "url-runs")
    good, bad = _models(runs, True), _models(runs, False)
    scored = [rows.filter(F.col("half") == k).select("accepted", UrlFilter(good[1 - k], bad[1 - k], 0.0).score(F.col("url")).alias("score"))
              for k in (0, 1)]
    scores = scored[0].unionByName(scored[1]).groupBy(F.round("score", 3)).agg(F.count_if("accepted"), F.count_if(~F.col("accepted")))
    return UrlFilter(good[2], bad[2], _best_threshold([tuple(r) for r in scores.collect()]))


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case; else empty."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: dict[str, str], url: str = "url") -> DataFrame:
    """Add a ``judged`` struct: ``host``, ``path``, ``rule`` and ``verdict``, ``allow`` or ``block``.

    ``rules`` maps a host and the start of a path, such as ``example.org/en/``, to a verdict for that host and its
    subdomains; the longest rule that fits decides. URLs that no rule fits get the verdict of a filter trained
    on those that the rules decide. Null URLs have an empty host and path and are scored as an empty text.
    """
    def fits(rule: str) -> Column:
        host, _, path = rule.partition("/")
        return ((F.col("_host") == host) | F.endswith(F.col("_host"), F.lit("." + host))) & F.startswith(F.col("_path"), F.lit("/" + path))

    rule = F.lit(None).cast("string")
    for name in sorted(rules, key=len):
        rule = F.when(fits(name), name).otherwise(rule)
    by_rule = F.lit(None).cast("string")
    for name, verdict in rules.items():
        by_rule = F.when(F.col("_rule") == name, verdict).otherwise(by_rule)

    rows = pages.select(F.struct("*").alias("_page"), F.col(url).alias("_url"), host_of(F.col(url)).alias("_host"),
                        path_of(F.col(url)).alias("_path")).withColumn("_rule", rule).withColumn("_verdict", by_rule)
    trained = train_url_filter(rows.select(F.col("_url").alias("url"), (F.col("_verdict") == "allow").alias("accepted")))
    scored = F.when(trained.accepts(F.col("_url")), "allow").otherwise("block")
    judged = F.struct(F.col("_host").alias("host"), F.col("_path").alias("path"), F.col("_rule").alias("rule"),
                      F.coalesce("_verdict", scored).alias("verdict"))
    others = [c for c in pages.columns if c != "judged"]
    return rows.select("_page", judged.alias("judged")).select(*[F.col("_page")[c].alias(c) for c in others], "judged")
