"""Jobs over the corpus tables, each ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geotrack.llm.chat_template import format_conversations, read_turns, unescape
from geotrack.llm.conversation_repair import FAULTS, repair_conversations
from geotrack.llm.fingerprints import fingerprint_text, fingerprint_texts, likeness
from geotrack.llm.line_dedup import LineIndex
from geotrack.llm.mixing import plan_mix
from geotrack.llm.nearest_vectors import nearest_vectors
from geotrack.llm.quality_rules import judge_quality, measure_quality
from geotrack.llm.sentencepiece_codec import encode_and_restore
from geotrack.llm.simhash import near_duplicate_groups
from geotrack.llm.storage import stored
from geotrack.llm.substring_dedup import drop_repeated_passages
from geotrack.llm.token_files import ids_crc32, read_token_files, write_token_files
from geotrack.llm.url_filter import judge_urls
from geotrack.session import new_output_path, table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the corpus tables (documents, pages, conversations)."""
    return spark.read.parquet(table_path(data_dir, name))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word and repetition counts of every document and whether it passes the quality rules."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    judged = judge_quality(stored(measure_quality(docs).drop("text", "lang"), "document-quality"))
    fields = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
              "character_distance", "word_distance")
    return judged.select("doc_id", *[F.col("quality")[c].alias(c) for c in fields])


def documents_without_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document after lines found in ten or more documents are dropped: line counts and text digest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = LineIndex.build(docs, min_documents=10).drop_lines(docs)
    return cleaned.select("doc_id", "lines.n_lines", "lines.n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash of every document and the smallest id among its near duplicates."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle_words=3, max_bits=2)
    hexed = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", hexed.alias("fingerprint"), "component_id")


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the runs of 13 words that an earlier one has: word counts and text digest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_passages(docs, window=13).select(
        "doc_id", "words.n_words", "words.n_removed", F.sha2("text", 256).alias("kept_sha256"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources, weighing 1, 2, 3 in turn, takes."""
    mix = plan_mix(read_table(spark, data_dir, "documents"), weights=(1, 2, 3))
    return mix.taken().select("doc_id", "size", "source_size", "target", "taken")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document's ids in token files written from all documents."""
    path = new_output_path(spark, "token-files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer, end_id=1)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", ids_crc32("tokens").alias("ids_crc32"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document and whether decoding them gives the text back."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    docs = docs.select("doc_id", encode_and_restore("text", model).alias("encoded"))
    return docs.select("doc_id", F.size("encoded.pieces").cast("long").alias("n_pieces"), "encoded.*")


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    return judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), rules).select("page_id", "judged.*")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings, among all, of every embedding whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_vectors(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def formatted_conversation_digests(conversations: DataFrame) -> DataFrame:
    """Turns and trained text of every conversation as read back from its formatted text, by length and digest."""
    @F.pandas_udf(T.StructType().add("n_turns", "long").add("turns_sha256", "string").add("loss_chars", "long")
                  .add("loss_sha256", "string").add("formatted_chars", "long"))
    def digests(formatted: pd.Series, loss: pd.Series) -> pd.DataFrame:
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        out = []
        for text, spans in zip(formatted, loss):
            turns = read_turns(text)
            learnt = "".join(unescape(text[s["start"]:s["end"]]) for s in spans)
            out.append((len(turns), digest("".join(f"{role}\n{said}\n" for role, said in turns)), len(learnt), digest(learnt), len(text)))
        return pd.DataFrame(out, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    found = format_conversations(conversations)
    return found.select("conv_id", digests("formatted", "loss").alias("d")).select("conv_id", "d.*")


def turn_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of every conversation's turns, as lines of role, colon and text.

    A conversation's turns pass one task in order and are hashed as they come, so none is held whole.
    """
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, hashed = None, None
        for batch in batches:
            done = []
            for conversation, said in zip(batch["conversation"], batch["said"]):
                if hashed is not None and conversation == last:
                    hashed.update(b"\n")
                else:
                    if hashed is not None:
                        done.append((last, hashed.hexdigest()))
                    last, hashed = conversation, hashlib.sha256()
                hashed.update(said.encode())
            yield pd.DataFrame(done, columns=["conversation", "repaired_sha256"])
        if hashed is not None:
            yield pd.DataFrame([(last, hashed.hexdigest())], columns=["conversation", "repaired_sha256"])

    laid = turns.repartition("conversation").sortWithinPartitions("conversation", "block", "line")
    kind = turns.schema["conversation"].dataType.simpleString()
    return laid.select("conversation", F.concat("role", F.lit(":"), "text").alias("said")).mapInPandas(
        digest, f"conversation {kind}, repaired_sha256 string")


def repaired_conversation_digests(turns: DataFrame) -> DataFrame:
    """Faults of every conversation, its cheapest repair and a digest of the repaired turns."""
    repair = repair_conversations(turns)
    found = repair.conversations.join(turn_digests(repair.turns), "conversation", "left")
    return found.select(F.col("conversation").alias("conv_id"), "gaps", *FAULTS, "illegal", "cost", "audit",
                        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))


def compared_fingerprints(texts: DataFrame) -> DataFrame:
    """Likeness of every document to its edited text and to the next document.

    ``texts`` has ``doc_id``, ``next_id``, ``text`` and ``edited``.
    """
    both = F.explode(F.array(*[F.struct(F.lit(kind).alias("edited"), F.col(c).alias("text"))
                               for kind, c in ((False, "text"), (True, "edited"))])).alias("version")
    rows = texts.select("doc_id", "next_id", F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
                        F.sha2("edited", 256).alias("edited_sha256"), both)
    keys = ["doc_id", "next_id", "n_chars", "edited_sha256"]
    found = stored(fingerprint_texts(rows.select(*keys, "version.*"), *keys, "edited"), "fingerprints")
    own, edited = found.filter(~F.col("edited")).drop("edited"), found.filter("edited")
    edited = edited.select("doc_id", F.col("samples").alias("edited_samples"))
    following = own.select(F.col("doc_id").alias("next_id"), F.col("samples").alias("next_samples"))
    return own.join(edited, "doc_id").join(following, "next_id").select(
        "doc_id", "n_chars", "edited_sha256", fingerprint_text(F.col("samples")).alias("fingerprint"),
        fingerprint_text(F.col("edited_samples")).alias("edited_fingerprint"),
        likeness(F.col("samples"), F.col("edited_samples")).alias("near_edited"),
        likeness(F.col("samples"), F.col("next_samples")).alias("near_next"))
