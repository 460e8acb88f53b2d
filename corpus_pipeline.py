"""From raw documents to token ids: filter, deduplicate, mix and encode.

Each stage takes the Spark session, the documents that the stage before it left, and the folder of
tables.  ``run`` writes what each stage returns and hands the next one the stored table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import bpe
from starmart.llm.exact import exact_duplicates
from starmart.llm.jobs import SOURCE_WEIGHTS, tokenizer_ranks
from starmart.llm.minhash import near_duplicates
from starmart.llm.mixing import mixed, n_words
from starmart.llm.quality import judged
from starmart.sources.sinks import materialize, materialize_only


def _keyed(docs: DataFrame) -> DataFrame:
    """Each document as a struct ``row`` with a ``key`` of its own, stored: ids may be missing or shared."""
    return materialize(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("key")), "keyed")


def _taken(spark: SparkSession, keyed: DataFrame, picks: Callable[[], DataFrame]) -> DataFrame:
    """The documents of ``keyed`` that ``picks`` (key, copy) names, once for each different ``copy``.

    Picks are stored as bits, one for each document, so that what is joined with the documents stays
    small and their texts needn't be shuffled.
    """
    # Counted from 1, the keys of one input partition start a bitmap of their own.
    place = F.col("key") + 1

    def bits() -> DataFrame:
        at = picks().select("copy", F.bitmap_bucket_number(place).alias("bucket"), F.bitmap_bit_position(place).alias("bit"))
        return at.repartition("copy", "bucket").groupBy("copy", "bucket").agg(F.bitmap_construct_agg("bit").alias("bits"))

    byte = F.conv(F.hex(F.substring("bits", F.floor(F.col("bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (keyed.select("row", F.bitmap_bucket_number(place).alias("bucket"), F.bitmap_bit_position(place).alias("bit"))
            .join(materialize_only(spark, bits, "taken"), "bucket")
            .where(F.getbit(byte, (F.col("bit") % 8).cast("int")) == 1).select("row.*"))


def _standing(docs: DataFrame, grouped: Callable[[DataFrame], DataFrame], group: str) -> DataFrame:
    """Of each group of documents the one with the smallest doc_id; missing ids come last.

    ``grouped`` takes doc_id (here the key) and text and returns doc_id and the column ``group``.
    """
    keyed = _keyed(docs)

    def first_keys() -> DataFrame:
        members = grouped(keyed.select(F.col("key").alias("doc_id"), "row.text")).select(F.col("doc_id").alias("key"), group)
        order = F.struct(F.col("id").isNull(), "id", "key")
        return (members.join(keyed.select("key", F.col("row.doc_id").alias("id")), "key")
                .groupBy(group).agg(F.min_by("key", order).alias("key")).select("key", F.lit(1).alias("copy")))

    return _taken(docs.sparkSession, keyed, first_keys)


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return judged(docs).where("kept").select("row.*")


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each exact text."""
    return _standing(docs, exact_duplicates, "text_sha256")


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles."""
    return _standing(docs, lambda texts: near_duplicates(texts, width=5, percent=80), "component_id")


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in the numbers that bring their sources to the target weights."""
    keyed = _keyed(docs)

    def copies() -> DataFrame:
        # Drawn in an order that depends on the documents alone, not on where they are stored.
        sized = materialize(keyed.select(F.col("key").alias("document"), "row.source", n_words("row.text").alias("size"),
                                         F.xxhash64("row.doc_id", "row.text").alias("key")), "sizes")
        return (mixed(sized, SOURCE_WEIGHTS).where("copies > 0")
                .select(F.col("document").alias("key"), F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")))

    return _taken(spark, keyed, copies)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document of the mix, once per copy."""
    return bpe.encoded(docs, tokenizer_ranks())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", good_documents),
    ("exact dedup", distinct_texts),
    ("near dedup", without_near_copies),
    ("mixing", mixed_sources),
    ("encoding", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies every stage to the documents of a folder and returns the token ids.

    Only the documents that a stage hands on are stored; what it needed on the way is deleted.
    """
    def after(stages: list) -> DataFrame:
        if not stages:
            return spark.read.parquet(f"{folder}/documents.parquet")
        *before, (name, stage) = stages
        return materialize_only(spark, lambda: stage(spark, after(before), folder), name.replace(" ", "-"))

    return after(STAGES)
