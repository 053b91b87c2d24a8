"""Token files against the tokenizer itself, and their layout on disk."""

from __future__ import annotations

import glob
import os
import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from geotrack.llm.token_files import ids_crc32, read_token_files, write_token_files
from geotrack.session import new_output_path

WORDS = ["The", "the,", "don't", "É", "é", "42x7", "<|endoftext|>", "ΑΣ", "́a", "#!", "a\tb", "\r", " ", "日本", "İ,", "\u0958.", "ǅ,", "été."]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("encoding", ["dictionary", "delta"])
def test_ids_come_back_in_order(spark, tokenizer_file, encoding):
    rng = random.Random(2)
    texts = {i: rng.choice([" ", "\n", "  ", " \n "]).join(rng.choices(WORDS, k=rng.randrange(40))) for i in range(300)}
    texts |= {400: None, 401: "", 402: " \n", 403: "long words " * 20_000}
    rows = [(i, t, 1) for i, t in texts.items()]
    rng.shuffle(rows)
    path = new_output_path(spark, "token-test")
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string, tokens int"), path, tokenizer_file, 1, encoding)
    found = read_token_files(spark, path).withColumn("crc", ids_crc32("tokens")).orderBy("start").collect()
    tokenizer, start = Tokenizer.from_file(tokenizer_file), 0
    for r, (i, text) in zip(found, sorted(texts.items()), strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert (r.doc_id, r.start, r.n_tokens, r.tokens) == (i, start, len(ids), ids)
        assert r.crc == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    meta = [pq.ParquetFile(f).metadata for f in glob.glob(path.removeprefix("file:") + "/part-*")]
    chunks = [m.row_group(0).column(4) for m in meta if m.num_row_groups]
    assert all(c.has_offset_index for c in chunks)
    assert any("DICTIONARY" in str(c.encodings) if encoding == "dictionary" else "DELTA" in str(c.encodings) for c in chunks)


def test_repeated_and_missing_ids(spark, tokenizer_file):
    path = new_output_path(spark, "token-test")
    rows = [(2, "b"), (None, "a"), (2, "b"), (None, None), (1, "c")]
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), path, tokenizer_file, 1)
    found = read_token_files(spark, path).orderBy("start").collect()
    assert [r.doc_id for r in found] == [None, None, 1, 2, 2] and found[-1].start == sum(r.n_tokens for r in found[:-1])


def test_empty_table(spark, tokenizer_file):
    path = new_output_path(spark, "token-test")
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), path, tokenizer_file, 1)
    assert read_token_files(spark, path).count() == 0
