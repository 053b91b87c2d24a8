"""Corpus preparation in five stages, from raw documents to token ids.

``run(spark, data_dir)`` applies ``STAGES`` in turn to the ``documents`` table of a folder. Each stage works on what the
one before it kept, read from Parquet in the shared work folder, so that a restarted task never repeats
earlier stages. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrack.llm.line_dedup import LineIndex
from geotrack.llm.mixing import mixed_blocks, plan_mix
from geotrack.llm.quality_rules import judge_quality, measure_quality
from geotrack.llm.queries import read_table
from geotrack.llm.sentencepiece_codec import encode_pieces
from geotrack.llm.simhash import drop_near_duplicates
from geotrack.llm.storage import stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    judged = judge_quality(stored(measure_quality(docs), "document-quality"))
    return judged.filter("quality.kept").select(*docs.columns)


def drop_common_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that ten or more different texts share; a text of which nothing would be left stays whole.

    Copies of a text count once, or all its lines would go and no copy would reach the next stage, which keeps one.
    """
    index = LineIndex.build(docs, min_documents=10, copies_once=True)
    return _with_length(index.drop_lines(docs, keep_emptied=True), docs)


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mix the sources to their weights; from here on a row is a block of the mix and its id the block's place there."""
    return _with_length(mixed_blocks(docs, plan_mix(docs, weights=(1, 2, 3))), docs)


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of each block of the mix; in order of ``doc_id`` they are the mix."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return docs.select("doc_id", "source", encode_pieces(F.col("text"), model).alias("pieces"))


def _with_length(changed: DataFrame, docs: DataFrame) -> DataFrame:
    return changed.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_common_lines),
    ("near duplicates", keep_one_near_duplicate),
    ("source mix", mix_sources),
    ("piece ids", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last stage's result for the ``documents`` of a folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
