"""Dealing records to weighted shards so that few of them move when shards are added."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.ranking import ranked


def rendezvous(key: Column, weights: list[float]) -> Column:
    """The shard that wins a key: each shard draws -weight / ln(u), with u hashed from key and shard.

    A new shard changes no other shard's draw, so keys only ever move to the new one.
    """
    draws = []
    for shard, weight in enumerate(weights):
        u = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + 0.5) / float(1 << 53)
        draws.append(F.struct((-weight / F.ln(u)).alias("draw"), F.lit(shard).alias("shard")))
    return F.array_max(F.array(*draws))["shard"]


def sharded(docs: DataFrame, weights: list[float], grown: list[float] | None = None) -> DataFrame:
    """Shard and slot of every document; ``grown`` are the weights after adding shards.

    ``docs`` needs doc_id and text.  Returns doc_id, size (UTF-8 bytes and one separator),
    text_crc32, law, shard, slot (0, 1, ... within the shard, by doc_id) and grown_shard.  The
    key alone decides: repeated ids share a shard, and so do rows without an id.  A null text has
    size 1.
    """
    key = F.col("doc_id")
    text = F.coalesce("text", F.lit(""))
    dealt = docs.select(
        key, (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).cast("long").alias("text_crc32"),
        F.lit("key").alias("law"), rendezvous(key, weights).alias("shard"),
        (rendezvous(key, grown) if grown else F.lit(None).cast("int")).alias("grown_shard"))
    return (ranked(dealt, "shard", ["doc_id", "text_crc32"])
            .select("doc_id", "size", "text_crc32", "law", "shard", F.col("rank").alias("slot"), "grown_shard"))
