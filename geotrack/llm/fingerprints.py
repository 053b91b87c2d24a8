"""Document fingerprints whose collision rate is the generalised Jaccard similarity of word counts.

Consistent weighted sampling: for every word and sample, hashes of the word stand for random draws r and c
(gamma with shape 2) and b (uniform). A word that a text holds S times gets the step t = floor(ln S / r + b)
and the value ln c - r (t - b + 1); each sample keeps the smallest value of all words. Two texts agree in a
sample with the probability sum(min of both counts) / sum(max of both counts). Everything is built-in
column functions; a text is reduced to its samples where it is read, before any shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotrack.llm.texts import let, words_of

SAMPLES = 32


def word_counts(text: Column) -> Column:
    """Array of structs ``term`` (hash of a word) and ``n`` (how often the text holds it)."""
    hashes = F.sort_array(F.transform(words_of(text), lambda w: F.xxhash64(w)))

    def counted(h: Column) -> Column:
        changes = F.transform(h, lambda x, i: F.when(x.eqNullSafe(F.get(h, i - 1)), None).otherwise(i))
        starts = F.filter(changes, lambda i: i.isNotNull())
        return let(starts, lambda s: F.transform(s, lambda i, k: F.struct(
            h[i].alias("term"), (F.coalesce(F.get(s, k + 1), F.size(h)) - i).alias("n"))))

    return let(hashes, counted)


def _uniform(bits: Column, shift: int, width: int) -> Column:
    """A number above 0 and below 1 from ``width`` bits of a hash."""
    part = F.call_function("shiftrightunsigned", bits, F.lit(shift)).bitwiseAND(F.lit((1 << width) - 1))
    return (part + 0.5) / float(1 << width)


def _sample(term: Column, log_count: Column, sample: int) -> Column:
    one, two = F.xxhash64(term, F.lit(2 * sample)), F.xxhash64(term, F.lit(2 * sample + 1))
    r = -F.ln(_uniform(one, 0, 21) * _uniform(one, 21, 21))
    b = _uniform(one, 42, 21)
    log_c = F.ln(-F.ln(_uniform(two, 0, 32) * _uniform(two, 32, 32)))
    return log_c - r * (F.floor(log_count / r + b) - b + 1)


def fingerprint_texts(docs: DataFrame, *keys: str, text: str = "text", samples: int = SAMPLES) -> DataFrame:
    """``keys`` of each row of ``docs`` and its text's ``samples``, an array of 16-bit numbers.

    Each number is a hash of a sample, so different samples agree by chance once in 65,536 times. Equal texts have
    equal samples. A text without words, and a null one, has the same number throughout.
    Rows that agree in all keys and in the text come back as often as they were given. ``keys`` must be of
    types that can be grouped by.
    """
    named = [F.col(k).alias(f"key{i}") for i, k in enumerate(keys)]
    rows = docs.select(*named, F.xxhash64(text).alias("text_key"), word_counts(F.col(text)).alias("terms"))
    terms = rows.select(*[f"key{i}" for i in range(len(keys))], "text_key", F.posexplode_outer("terms").alias("at", "word"))
    terms = terms.withColumn("term", F.col("word.term")).withColumn("log_n", F.ln(F.col("word.n").cast("double")))
    least = [F.min(_sample(F.col("term"), F.col("log_n"), i)).alias(f"s{i}") for i in range(samples)]
    copies = F.sum(F.when(F.coalesce("at", F.lit(0)) == 0, 1).otherwise(0)).alias("copies")
    found = terms.drop("word").groupBy(*[f"key{i}" for i in range(len(keys))], "text_key").agg(copies, *least)
    short = lambda s: (F.pmod(F.xxhash64(F.coalesce(s, F.lit(math.inf))), F.lit(1 << 16)) - (1 << 15)).cast("short")
    values = F.array(*[short(f"s{i}") for i in range(samples)])
    found = found.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
    return found.select(*[F.col(f"key{i}").alias(k) for i, k in enumerate(keys)], values.alias("samples"))


def likeness(a: Column, b: Column) -> Column:
    """Share of samples in which two fingerprints agree: an estimate of the texts' similarity."""
    agreed = F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)
    return F.size(agreed) / F.size(a)


def fingerprint_text(samples: Column) -> Column:
    """Samples as a string of four hex digits each."""
    return F.array_join(F.transform(samples, lambda x: F.lpad(F.lower(F.hex(x.cast("long") + (1 << 15))), 4, "0")), "")
