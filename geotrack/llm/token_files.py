"""Token ids as Parquet files that can be read in parts.

Rows are sorted by document id, one list of ids each, with small row groups and pages and the page index
that Parquet's writer adds. A reader that filters on the id or asks only for the lengths therefore skips
the other pages and the id lists. Ids are stored by dictionary (few different ids, 16 bits or less each) or
by delta encoding.
"""

from __future__ import annotations

import functools
import os
import zlib
from struct import pack
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

ENCODINGS = {
    "dictionary": {"parquet.enable.dictionary": "true"},
    "delta": {"parquet.enable.dictionary": "false", "parquet.writer.version": "PARQUET_2_0"},
}
ROW_GROUP_BYTES = 16 << 20
PAGE_BYTES = 256 << 10
CACHED_WORDS = 700_000
ROWS_AT_ONCE = 2000
WORDS_AT_ONCE = 2000


class WordIds(dict):
    """Ids of words as little-endian 32-bit numbers, kept for words seen before.

    A text's ids are those of its words, because the tokenizer drops white space and joins nothing across it.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        ids = lambda *words: [i for w in words for i in self.tokenizer.encode(w, add_special_tokens=False).ids]
        if ids("a b\nc") != ids("a", "b", "c"):
            raise ValueError(f"{path} does not drop white space between words")
        self.joins_plain_words = ids("Ab.", "Cd,", "É.") != ids("ab", ".", "cd", ",", "É", ".")
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        names = map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size()))
        self.ends_word = np.array([bool(suffix) and (name or "").endswith(suffix) for name in names])
        self[""] = b""

    def _parts(self, word: str) -> tuple[str, ...]:
        """The same ids in more common parts: letters, in lower case if they are ASCII, and the mark after them.

        Letters that normalising or lower-casing turns into a letter and an accent stay with their mark.
        """
        stem = word[:-1] if word[-1:] in (",", ".") else word
        if self.joins_plain_words or not stem.isalpha():
            return (word,)
        if not stem.isascii() and not (is_normalized("NFC", stem) and stem.lower().isalpha()):
            return (word,)
        plain = stem.lower() if stem.isascii() else stem
        return (plain, word[len(stem):]) if len(stem) < len(word) else (plain,)

    def _learn(self, words: list[str]) -> None:
        """Encode new words: those of letters many at a time, cut where an id ends a word, the others one by one.

        A word of letters has at least one such id, so as many of them as words means exactly one each.
        """
        letters, single = [w for w in words if w.isalpha()], [w for w in words if not w.isalpha()]
        for i in range(0, len(letters), WORDS_AT_ONCE):
            some = letters[i:i + WORDS_AT_ONCE]
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, "<u4")
            ends = (np.flatnonzero(self.ends_word[ids]) + 1) * ids.itemsize
            if len(ends) != len(some) or ends[-1] != ids.nbytes:
                single += some
                continue
            data, start = ids.tobytes(), 0
            for word, end in zip(some, ends.tolist()):
                self[word], start = data[start:end], end
        for word, found in zip(single, self.tokenizer.encode_batch_fast(single, add_special_tokens=False)):
            self[word] = pack(f"<{len(found.ids)}I", *found.ids)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the number of ids of each text; a null text has none.

        Each different word is looked up once, and its ids are then copied to all its places.
        """
        words = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        coded = words.flatten().dictionary_encode()
        # no word holds a space, so one long text brings them all to Python
        different = pc.binary_join(pa.ListArray.from_arrays([0, len(coded.dictionary)], coded.dictionary), " ")[0].as_py().split(" ")
        places = coded.indices.to_numpy()
        parts = {word: self._parts(word) for word in different if word not in self}
        new = [part for part in set().union(*parts.values()) if part not in self]
        self._learn(new)
        for word, some in parts.items():
            if some != (word,):
                self[word] = b"".join(map(self.__getitem__, some))
        found = list(map(self.__getitem__, different))
        if len(self) > CACHED_WORDS:  # those that came first are the common ones
            for word in {*parts, *new}:
                del self[word]
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        starts, counts = (np.cumsum(sizes) - sizes)[places], sizes[places]
        ends = np.concatenate([[0], np.cumsum(counts)])
        ids = np.frombuffer(b"".join(found), "<u4")[np.repeat(starts - ends[:-1], counts) + np.arange(ends[-1])]
        return ids, np.diff(ends[words.offsets.to_numpy() - words.offsets[0].as_py()])


@functools.lru_cache(1)
def _word_ids(path: str) -> WordIds:
    """One per worker process, so that later tasks find the words of earlier ones.

    Spark runs a task on every core, so the tokenizer gets no threads of its own.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordIds(path)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, encoding: str = "dictionary",
                      doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode every text, append ``end_id`` and write the ids in ascending order of document id.

    Columns: ``doc_id``, ``part`` and ``start_in_part`` (where the ids begin among those of the part), ``n_tokens``
    and ``tokens``. A null text is an empty one. Documents without an id come first; equal ids are all kept,
    ordered by their text's hash.
    """
    def encode(batches):
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            for i in range(0, len(batch), ROWS_AT_ONCE):
                rows = batch.slice(i, ROWS_AT_ONCE)
                ids, counts = _word_ids(tokenizer_file).encode(rows.column(1))
                ids, counts = np.insert(ids, np.cumsum(counts), end_id), counts + 1
                ends = np.cumsum(counts)
                tokens = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()),
                                                  pa.array(ids.view(np.int32)))
                yield pa.record_batch([rows.column(0), pa.array(np.full(len(rows), part), pa.int32()),
                                       pa.array(start + ends - counts), pa.array(counts), tokens],
                                      ["doc_id", "part", "start_in_part", "n_tokens", "tokens"])
                start += int(ends[-1])

    order = ["doc_id", F.xxhash64("text")]
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    schema = T.StructType([rows.schema["doc_id"], T.StructField("part", T.IntegerType()), *[
        T.StructField(c, T.LongType()) for c in ("start_in_part", "n_tokens")], T.StructField("tokens", T.ArrayType(T.IntegerType()))])
    sizes = {"parquet.block.size": str(ROW_GROUP_BYTES), "parquet.page.size": str(PAGE_BYTES), "compression": "zstd"}
    rows.mapInArrow(encode, schema).write.options(**ENCODINGS[encoding], **sizes).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The files' rows with ``start``, the number of ids of all documents before it, in place of the part's columns."""
    rows = spark.read.parquet(path)
    before = F.sum("ids").over(W.orderBy("part").rowsBetween(W.unboundedPreceding, -1))
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("ids")).select("part", F.coalesce(before, F.lit(0)).alias("base"))
    return rows.join(F.broadcast(parts), "part").select(  # a row per written file
        "doc_id", (F.col("base") + F.col("start_in_part")).alias("start"), "n_tokens", "tokens")


@F.arrow_udf(T.LongType())
def ids_crc32(tokens: pa.Array) -> pa.Array:
    """Unsigned CRC-32 of the ids as little-endian unsigned 32-bit numbers."""
    data, edges = memoryview(tokens.values.to_numpy().astype("<i4", copy=False)).cast("B"), (tokens.offsets.to_numpy() * 4).tolist()
    return pa.array([zlib.crc32(data[a:b]) for a, b in zip(edges, edges[1:])], pa.int64())
