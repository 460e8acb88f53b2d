"""One entry point per job over a folder of tables (``documents``, ``pages``, ``conversations``, ``embeddings``).

Every function takes a Spark session and the folder and returns one row per input document,
page, conversation or vector.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import bpe, chat
from starmart.llm.clusters import clustered
from starmart.llm.codes import compressed
from starmart.llm.exact import exact_duplicates
from starmart.llm.licenses import scanned
from starmart.llm.minhash import near_duplicates
from starmart.llm.mixing import mixed, n_words
from starmart.llm.quality import judged
from starmart.llm.sharding import sharded
from starmart.llm.simhash import similar_fingerprints
from starmart.llm.toxicity import toxicity
from starmart.llm.warc import archived
from starmart.sources.sinks import materialize

SHARDS = 8
SOURCE_WEIGHTS = [5.0, 2.0, 1.0]
RANKS = "byte_bpe_multi_50k.tiktoken"


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_ranks() -> dict[bytes, int]:
    """The ranks of the multilingual vocabulary in the folder that TOKENIZER_DIR names."""
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80% of their four-word shingles."""
    return near_duplicates(_documents(spark, folder), width=4, percent=80)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether it passes the quality rules."""
    found = judged(_documents(spark, folder))
    return found.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        "base_failed", "kept", "mean_word_length", "stop_word_share", "repeated_line_share")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents dealt to eight equal shards by key, and where they go once there are nine."""
    return sharded(_documents(spark, folder), [1.0] * SHARDS, [1.0] * (SHARDS + 1))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices and identifier tags of every document."""
    return scanned(_documents(spark, folder))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned without the fifth that is held out."""
    return toxicity(_documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"),
                    held_out="crc32(cast(doc_id as string)) % 5 = 0")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, with digests of both."""
    tokens = bpe.encoded(_documents(spark, folder), tokenizer_ranks(), decode=True)
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                         F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                         F.sha2("bytes", 256).alias("decoded_sha256"))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which of the documents with the same text stays."""
    return exact_duplicates(_documents(spark, folder))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Web pages written as WARC archives with one gzip member per record, and read back."""
    return archived(spark.read.parquet(f"{folder}/pages.parquet")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def sized_documents(docs: DataFrame) -> DataFrame:
    """Ids, sources and word counts, stored so that the texts are read once."""
    return materialize(docs.select("doc_id", "source", n_words("text").alias("size"), F.xxhash64("doc_id").alias("key")), "sizes")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document a mix takes whose sources weigh 5, 2, 1 and so on."""
    return mixed(sized_documents(_documents(spark, folder)), SOURCE_WEIGHTS).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors compressed to eight bytes each, and how much that loses."""
    return compressed(spark.read.parquet(f"{folder}/embeddings.parquet"))


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in at most two bits."""
    return similar_fingerprints(_documents(spark, folder))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors grouped around eight centroids."""
    return clustered(spark.read.parquet(f"{folder}/embeddings.parquet"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Conversations (conv_id, turn, role, text) formatted for training, and what reading them back gives."""
    log = conversations.select("conv_id", "turn", F.lit(0).alias("seq"), F.lit("message").alias("kind"), "role", "text")
    back = chat.read_back(chat.formatted(chat.placed_messages(log)))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
