"""Each corpus operator applied to its whole table, as a job of (spark, root)."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holofoil.llm import language_id, quality, warc
from holofoil.llm.chat_format import format_chats, learned_text, read_turns, text_part
from holofoil.llm.common import stored
from holofoil.llm.embedding_dedup import embedding_groups
from holofoil.llm.mixing import mix_sources
from holofoil.llm.packing import pack_documents, with_token_counts
from holofoil.llm.pii import pseudonymise
from holofoil.llm.simhash import simhash_groups
from holofoil.llm.substring_dedup import remove_repeats
from holofoil.llm.token_alignment import align_tokens
from holofoil.llm.topk_search import top_inner_products
from holofoil.llm.vector_codes import codebook_text, compress_vectors, with_label_errors
from holofoil.session import fresh_work_dir

# Keeps pseudonyms linked between runs; a real deployment passes its own secret.
DEMO_KEY = "holofoil"


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def word_tokenizer() -> str:
    """The tokenizer file used by the packing jobs, below the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pii_pseudonyms(spark: SparkSession, root: str) -> DataFrame:
    """All documents with personal values replaced, and how many there were."""
    docs = pseudonymise(_table(spark, root, "documents"), DEMO_KEY, count_column="n_replaced")
    return docs.select("doc_id", "text", "n_replaced")


def embedding_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of vectors of one label with cosine 0.98 or more."""
    return embedding_groups(_table(spark, root, "embeddings"), 0.98)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack_documents(_table(spark, root, "documents"), word_tokenizer(), 4096, 1)


def warc_captures(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages as WARC records, then read the captures back from the archives."""
    path = fresh_work_dir(spark, "warc")
    warc.write_warc(_table(spark, root, "pages"), path)
    found = warc.captures(warc.read_records(spark, path, with_payloads=False))
    return found.select(warc.page_of("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                        warc.page_of("refers_to").alias("refers_to"), "target_uri", "request", "metadata")


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Documents repeated so that small sources weigh up to twice their share of the tokens."""
    docs = with_token_counts(_table(spark, root, "documents").select("doc_id", "source", "text"), word_tokenizer())
    mixed = mix_sources(stored(docs.drop("text"), "tokens"), max_repeats=2.0, size_column="n_tokens")
    return mixed.select("doc_id", "source", "pass", "block", "block_key")


def simhash_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of three-word shingles, grouped at two differing bits or fewer."""
    return simhash_groups(_table(spark, root, "documents"), words=3, max_bits=2)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    docs = _table(spark, root, "documents")
    held = language_id.in_fold("doc_id", 5, 0)
    model = language_id.learn_languages(docs.filter(~held))
    found = language_id.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, root, "documents")
    held = language_id.in_fold("doc_id", 4, 2)
    model = quality.learn_quality(docs.filter(~held), _table(spark, root, "labels").filter(~held))
    found = quality.score_quality(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations of plain text turns and digest what reads back from the output.

    ``turns`` holds conv_id, turn, role and text.
    """
    chats = format_chats(turns.withColumn("parts", text_part(F.col("text"))))
    read = chats.withColumn("turns", read_turns(F.col("text"))).withColumn("learned", learned_text(F.col("text"), F.col("loss")))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"))


def exact_top_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best inner products of every fiftieth vector with all others."""
    return top_inner_products(_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0, k=5, scale=256)


def without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """All documents without passages of 50 words or more that an earlier document holds."""
    found = remove_repeats(_table(spark, root, "documents"), words=50)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of all documents in a byte-level and a piece vocabulary, aligned with each other."""
    folder = os.environ["TOKENIZER_DIR"]
    found = align_tokens(_table(spark, root, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                         os.path.join(folder, "piece_bpe_32k.model"), digest=True)
    return found.withColumnRenamed("groups", "groups_sha256")


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """All vectors as eight 4-bit codes, with the error of each vector and label."""
    codes, books = compress_vectors(_table(spark, root, "embeddings"), parts=8, entries=16, rounds=6, scale=4096)
    pairs = F.transform("code", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0"))
    return with_label_errors(codes).select(
        "vec_id", F.when(F.col("code").isNotNull(), F.array_join(pairs, "")).alias("code"), "error", "label_error",
        F.lit(hashlib.sha256(codebook_text(books).encode()).hexdigest()).alias("codebooks_sha256"))
