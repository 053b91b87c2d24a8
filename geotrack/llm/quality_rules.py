"""Quality rules: how far a document's character and word use lies from its language's.

Two histograms describe a document: its characters by class (lower case, upper case, other letters,
digits, symbols, the rest) and how often it uses each of its language's most common words. The same
histograms summed over all documents of a language are that language's reference. A document whose
Jensen-Shannon distance to the reference is too large is rejected; chance moves the word use of short
documents further, so the limit for words falls with the length. Everything is built-in column functions: one pass sums the
references (a row per language), a second one over the stored measures compares.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotrack.llm.texts import let, words_of

#: Each language's most common words.
COMMON_WORDS = {
    "en": "the of and to a in is that for it as was with be by on are this from or".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als".split(),
    "fr": "de la le et les des en un du une que est pour qui dans par pas au sur ce".split(),
    "es": "de la que el en y a los se del las un por con no una su para es al".split(),
}
#: Character classes, taken away one after the other; what is left is the last class.
CHARACTER_CLASSES = {"lower": r"\p{Ll}+", "upper": r"\p{Lu}+", "letter": r"\p{L}+", "digit": r"\p{Nd}+",
                     "symbol": r"[#*$%&|<>]+"}
MIN_WORDS = 50
MAX_CHARACTER_DISTANCE = 0.3
#: The limit for common words is the first number plus the second over the square root of the word count.
MAX_WORD_DISTANCE = (0.23, 0.8)


def repeated_window_words(words: Column, size: Column) -> Column:
    """Words that lie in a three-word window found at least twice in the same text.

    Windows are sorted as numbers, hash in the high bits and position in the low bits, so equal windows
    become neighbours; the cost is that of one sort, whatever the text repeats.
    """
    left = lambda x, bits: F.call_function("shiftleft", x, bits)
    right = lambda x, bits: F.call_function("shiftright", x, bits)
    zero = F.lit(0).cast("long")

    def keys(bits: Column) -> Column:
        hashed = lambda i: left(F.xxhash64(words[i], words[i + 1], words[i + 2]), bits)
        return F.sort_array(F.transform(F.sequence(zero, size - 3), lambda i: F.coalesce(hashed(i).bitwiseOR(i), zero)))

    def positions(s: Column, bits: Column) -> Column:
        pairs = F.filter(F.transform(s, lambda x, i: F.when(right(x, bits) == right(F.get(s, i + 1), bits), i)),
                         lambda i: i.isNotNull())
        place = lambda i: s[i].bitwiseAND(left(F.lit(1).cast("long"), bits) - 1)
        return F.sort_array(F.array_distinct(F.flatten(F.transform(pairs, lambda i: F.array(place(i), place(i + 1))))))

    def covered(p: Column) -> Column:
        steps = F.transform(p, lambda x, i: F.least(F.lit(3).cast("long"), F.coalesce(F.get(p, i + 1) - x, F.lit(3))))
        return F.aggregate(steps, zero, lambda total, x: total + x)

    count = lambda bits: let(let(keys(bits), lambda s: positions(s, bits)), covered)
    return F.when(size >= 3, let(F.length(F.bin(size)), count)).otherwise(zero)


def _by_language(lang: Column, values: dict[str, Column], otherwise: Column) -> Column:
    out = otherwise
    for name, value in values.items():
        out = F.when(lang == name, value).otherwise(out)
    return out


def add_histograms(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """Add ``_words``, ``_n``, ``_packed`` (the text without white space), ``_chars`` and ``_common``.

    ``_chars`` counts characters by class, ``_common`` the uses of each common word and, last, all other
    words; it is null for a language without a word list.
    """
    docs = docs.withColumn("_words", words_of(F.col(text)))
    docs = docs.withColumn("_n", F.size("_words")).withColumn("_packed", F.array_join("_words", ""))
    rest, lengths = F.col("_packed"), []
    for i, pattern in enumerate(CHARACTER_CLASSES.values()):
        docs = docs.withColumn(f"_rest{i}", F.regexp_replace(rest, pattern, ""))
        lengths.append(F.length(rest) - F.length(f"_rest{i}"))
        rest = F.col(f"_rest{i}")
    docs = docs.withColumn("_chars", F.array(*lengths, F.length(rest)).cast("array<double>"))
    docs = docs.drop(*[f"_rest{i}" for i in range(len(CHARACTER_CLASSES))])

    everything = sorted({w for words in COMMON_WORDS.values() for w in words})
    lowered = F.split(F.lower(F.array_join("_words", " ")), " ")
    docs = docs.withColumn("_used", F.filter(lowered, lambda w: w.isin(everything)))
    listed = _by_language(F.col(lang), {k: F.array(*map(F.lit, v)) for k, v in COMMON_WORDS.items()},
                          F.lit(None).cast("array<string>"))
    uses = lambda w: (F.size("_used") - F.size(F.array_remove("_used", w))).cast("double")
    docs = docs.withColumn("_counts", F.transform(listed, uses))
    other = lambda c: F.col("_n") - F.aggregate(c, F.lit(0.0), lambda total, x: total + x)
    return docs.withColumn("_common", let(F.col("_counts"), lambda c: F.concat(c, F.array(other(c))))).drop(
        "_used", "_counts")


def distance(a: Column, b: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of two histograms of equal length; null if either is empty."""
    total = lambda h: F.aggregate(h, F.lit(0.0), lambda t, x: t + x)
    term = lambda p, m: F.when(p > 0, p * F.log2(p / m)).otherwise(0.0)

    def between(p: Column, q: Column) -> Column:
        parts = F.zip_with(p, q, lambda x, y: (term(x, (x + y) / 2) + term(y, (x + y) / 2)) / 2)
        return F.sqrt(F.greatest(total(parts), F.lit(0.0)))

    share = lambda h: let(h, lambda x: let(total(x), lambda t: F.when(t > 0, F.transform(x, lambda v: v / t))))
    return let(share(a), lambda p: let(share(b), lambda q: between(p, q)))


def measure_quality(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """Add a ``quality`` struct of plain measures to every document.

    Fields: ``lang``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a word that
    equal an earlier line), ``n_repeat_words`` and the histograms ``characters`` and ``common_words``.
    A null text counts as empty. Other columns pass through, whatever they are called.
    """
    kept = [F.col("_doc")[c].alias(c) for c in docs.columns if c != "quality"]
    rows = docs.select(F.struct("*").alias("_doc"), F.col(text).alias("_text"), F.col(lang).alias("_lang"))
    rows = add_histograms(rows, "_text", "_lang")
    lines = F.filter(F.split(F.coalesce("_text", F.lit("")), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    symbol = list(CHARACTER_CLASSES).index("symbol")
    return rows.select("_doc", F.struct(
        F.col("_lang").alias("lang"), F.col("_n").cast("long").alias("n_words"),
        F.length("_packed").cast("long").alias("word_chars"),
        F.col("_chars")[symbol].cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_window_words(F.col("_words"), F.col("_n")).alias("n_repeat_words"),
        F.col("_chars").alias("characters"), F.col("_common").alias("common_words")).alias("quality")).select(*kept, "quality")


def language_references(measured: DataFrame, min_words: int = MIN_WORDS) -> dict[str, tuple[list, list]]:
    """Both histograms of each listed language, summed over all its measured documents of ``min_words`` or more.

    The result has at most one entry per language of ``COMMON_WORDS``, so it is small at any size.
    """
    q = measured.select("quality.*").filter(F.col("lang").isin(*COMMON_WORDS) & (F.col("n_words") >= min_words))
    sizes = {"characters": len(CHARACTER_CLASSES) + 1, "common_words": len(COMMON_WORDS["en"]) + 1}
    total = [F.array(*[F.sum(F.col(c)[i]) for i in range(n)]).alias(c) for c, n in sizes.items()]
    return {r.lang: (r.characters, r.common_words) for r in q.groupBy("lang").agg(*total).collect()}


def judge_quality(measured: DataFrame, references: dict[str, tuple[list, list]] | None = None,
                  min_words: int = MIN_WORDS, max_character_distance: float = MAX_CHARACTER_DISTANCE,
                  max_word_distance: tuple[float, float] = MAX_WORD_DISTANCE) -> DataFrame:
    """Add the verdict to the ``quality`` struct of :func:`measure_quality`.

    New fields: ``character_distance``, ``word_distance``, ``base_failed`` (fewer than ``min_words`` words,
    or over half of them in repeated three-word windows) and ``kept``. Distances are null, and do not
    reject, for a language without a reference. Without ``references`` they are taken from ``measured``,
    which should then be a stored table, because it is read twice.
    """
    if references is None:
        references = language_references(measured, min_words)
    q, none = F.col("quality"), F.lit(None).cast("array<double>")
    reference = lambda k: _by_language(
        q["lang"], {name: F.array(*map(F.lit, ref[k])) for name, ref in references.items()}, none)
    base_failed = (q["n_words"] < min_words) | (100 * q["n_repeat_words"] > 50 * q["n_words"])
    judged = measured.withColumn("quality", q.withField("character_distance", distance(q["characters"], reference(0)))
                                 .withField("word_distance", distance(q["common_words"], reference(1)))
                                 .withField("base_failed", base_failed))
    near = lambda c, most: F.coalesce(q[c] <= most, F.lit(True))
    floor, spread = max_word_distance
    word_limit = floor + spread / F.sqrt(F.greatest(q["n_words"], F.lit(1)))
    return judged.withColumn("quality", q.withField(
        "kept", ~q["base_failed"] & near("character_distance", max_character_distance)
        & near("word_distance", word_limit)))
