"""Near-duplicate documents from bottom-k sketches.

Each document is the set of its word shingles.  One hash function orders all shingles, and a
document's sketch is its k smallest hashes, a uniform sample of the set.  Steps:

1. Equal sets become one node.
2. Inverted lists of the retained hashes bring similar nodes together.  In each list only the
   most typical member is paired with the others, so a list costs as much as it is long.
3. The union sketch of a pair (the k smallest hashes of both) estimates its similarity and drops
   pairs far below the threshold; exact sets confirm the rest.
4. Nodes that those links leave apart are compared again: all members of short lists, and where
   a node lives mostly in long lists, by an exact search over its full set: first with the likely
   originals, then with every node that is still apart and may be similar.  Union sketches filter
   these pairs, too, the last ones larger sketches.

Only a link whose two sketches disagree by far more than chance allows (five standard
deviations) could be missed.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrow import map_batches, utf8
from starmart.llm.components import connected_components
from starmart.sources.sinks import materialize

SKETCH = 64
INDEXED = 32
SHORT_LIST = 16
# For documents whose shingles are mostly common: large enough to tell 70% from 80%.
LARGE_SKETCH = 512


def shingle_hashes(text: bytes | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the ``width``-word shingles of a text.

    Words are separated by ASCII white space; A-Z count as a-z.  A text with fewer words than
    ``width`` is one shingle, one without words has none.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.int64)
    if len(words) < width:
        return np.array([xxhash.xxh64_intdigest(b" ".join(words), seed=1)], np.uint64).view(np.int64)
    word = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    n = len(words) - width + 1
    mixed = np.zeros(n, np.uint64)
    for i in range(width):
        mixed = (mixed ^ word[i:i + n]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed.view(np.int64))


def _sketches(docs: DataFrame, width: int) -> DataFrame:
    def rows(batch: pa.RecordBatch) -> list:
        sets = [shingle_hashes(t, width) for t in utf8(batch.column(1))]
        return [batch.column(0), [len(s) for s in sets],
                [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                [s[:SKETCH] for s in sets]]

    return map_batches(docs, "doc_id long, n_shingles long, set_id binary, sketch array<long>", pa.schema(
        [("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_id", pa.binary()),
         ("sketch", pa.list_(pa.int64()))]), rows)


def _full_sets(docs: DataFrame, width: int) -> DataFrame:
    return map_batches(docs, "node long, hashes binary", pa.schema(
        [("node", pa.int64()), ("hashes", pa.binary())]),
        lambda b: [b.column(0), [shingle_hashes(t, width).tobytes() for t in utf8(b.column(1))]])


def _close_sizes(a: Column, b: Column, percent: int) -> Column:
    return (a * 100 >= b * percent) & (b * 100 >= a * percent)


def _large_sketches(members: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """The ``LARGE_SKETCH`` smallest hashes of each node in ``members``."""
    texts = docs.join(members.select(F.col("node").alias("doc_id")), "doc_id", "left_semi").select("doc_id", "text")
    return map_batches(texts, "node long, sketch array<long>", pa.schema([("node", pa.int64()), ("sketch", pa.list_(pa.int64()))]),
                       lambda b: [b.column(0), [shingle_hashes(t, width)[:LARGE_SKETCH] for t in utf8(b.column(1))]]).dropDuplicates(["node"])


def _estimate(percent: int, size: int) -> Column:
    """How far the shared part of the union sketch lies above its least credible value.

    Null-safe for callers: not negative means the pair may reach the threshold.
    """
    union = F.slice(F.array_sort(F.array_union("a.sketch", "b.sketch")), 1, size)
    shared = F.size(F.array_intersect(F.array_intersect("a.sketch", "b.sketch"), union))
    p = percent / 100
    return shared - (p * F.size(union) - 5 * math.sqrt(p * (1 - p)) * F.sqrt(F.size(union)))


def _likely(pairs: DataFrame, nodes: DataFrame, percent: int, size: int = SKETCH) -> DataFrame:
    """Pairs (u, v) that the union sketch doesn't rule out, with ``score``."""
    sketches = nodes.select("node", "sketch")
    a = sketches.select(F.col("node").alias("u"), F.struct("sketch").alias("a"))
    b = sketches.select(F.col("node").alias("v"), F.struct("sketch").alias("b"))
    return (pairs.join(a, "u").join(b, "v").select("u", "v", _estimate(percent, size).alias("score"))
            .where("score >= 0"))


def _confirmed(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (u, v) whose full shingle sets reach the threshold."""
    pairs = materialize(pairs.select("u", "v"), "pairs")
    named = pairs.select(F.explode(F.array("u", "v")).alias("doc_id")).distinct()
    sets = materialize(_full_sets(docs.join(named, "doc_id", "left_semi").select("doc_id", "text"), width)
                       .dropDuplicates(["node"]), "sets")
    both = (pairs.join(sets.select(F.col("node").alias("u"), F.col("hashes").alias("a")), "u")
            .join(sets.select(F.col("node").alias("v"), F.col("hashes").alias("b")), "v")
            .select("u", "v", "a", "b"))

    def rows(batch: pa.RecordBatch) -> list:
        linked = []
        for a, b in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
            x, y = np.frombuffer(a, np.int64), np.frombuffer(b, np.int64)
            shared = len(np.intersect1d(x, y, assume_unique=True))
            linked.append(100 * shared >= percent * (len(x) + len(y) - shared))
        keep = pa.array(linked, pa.bool_())
        return [batch.column(0).filter(keep), batch.column(1).filter(keep)]

    return map_batches(both, "u long, v long", pa.schema([("u", pa.int64()), ("v", pa.int64())]), rows)


def _family_prefixes(members: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The rarest shingles of each node in ``members`` (node): node, n, central, at and h.

    Shingles are ordered from rare to common, and ``at`` is a shingle's place in its set.  Sets
    that reach the threshold share one of those listed here.  ``central`` is high for nodes whose
    shingles many others have: the likely originals of the copies.
    """
    t = percent / 100
    sets = _full_sets(docs.join(members.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
                      .select("doc_id", "text"), width).dropDuplicates(["node"])

    def tokens(batch: pa.RecordBatch) -> list:
        hashes = [np.frombuffer(h, np.int64) for h in batch.column(1).to_pylist()]
        lengths = [len(h) for h in hashes]
        ids = np.repeat(np.array(batch.column(0), np.int64), lengths)
        return [ids, np.concatenate(hashes), np.repeat(np.array(lengths, np.int64), lengths)]

    each = materialize(map_batches(sets, "node long, h long, n long", pa.schema(
        [("node", pa.int64()), ("h", pa.int64()), ("n", pa.int64())]), tokens, 100), "tokens")
    often = each.groupBy("h").agg(F.count("*").alias("times"))
    ordered = (each.join(often, "h").groupBy("node", "n")
               .agg(F.sort_array(F.collect_list(F.struct("times", "h"))).alias("all"), F.avg(F.log2("times")).alias("central")))
    reach = F.col("n") - F.ceil(F.col("n") * t - 1e-9) + 1
    return materialize(
        ordered.select("node", "n", "central", F.posexplode(F.slice("all", F.lit(1), reach.cast("int"))).alias("at", "one"))
        .where("one.times > 1").select("node", "n", "central", "at", F.col("one.h").alias("h")), "prefixes")


def _central_pairs(prefixes: DataFrame, percent: int) -> DataFrame:
    """Each node with the most central one of every list that it is in, if they are still apart."""
    pivots = (prefixes.groupBy("h").agg(F.max(F.struct("central", (-F.col("node")).alias("id"), "n", "root")).alias("p"))
              .select("h", (-F.col("p.id")).alias("v"), F.col("p.n").alias("n_v"), F.col("p.root").alias("root_v")))
    return (prefixes.join(pivots, "h").where("root <> root_v").where(_close_sizes(F.col("n"), F.col("n_v"), percent))
            .select(F.col("node").alias("u"), "v").distinct())


def _family_pairs(prefixes: DataFrame, percent: int) -> DataFrame:
    """All pairs across components whose full sets may reach the threshold.

    They share a shingle early enough that what follows can still make up the needed overlap;
    copies that drifted apart start with shingles of their own and meet nobody.
    """
    t = percent / 100
    a, b = (prefixes.select("h", *(F.col(c).alias(f"{c}_{s}") for c in ("node", "n", "at", "root"))) for s in "ab")
    needed = (F.col("n_a") + F.col("n_b")) * (t / (1 + t)) - 1e-6
    rest = F.least(F.col("n_a") - F.col("at_a"), F.col("n_b") - F.col("at_b"))
    return (a.join(b, "h").where("root_a <> root_b")
            .where("n_a < n_b or (n_a = n_b and node_a < node_b)").where(F.col("n_a") >= F.col("n_b") * t - 1e-6)
            .where(rest >= needed).select(F.col("node_a").alias("u"), F.col("node_b").alias("v")).distinct())


def _relabel(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``nodes`` (node, root, ...) with the roots that follow once ``links`` (u, v) are added."""
    roots = nodes.select("node", "root")
    joined = (links.join(roots.select(F.col("node").alias("u"), F.col("root").alias("ru")), "u")
              .join(roots.select(F.col("node").alias("v"), F.col("root").alias("rv")), "v")
              .select(F.col("ru").alias("u"), F.col("rv").alias("v")))
    merged = connected_components(joined).select(F.col("node").alias("root"), F.col("root").alias("to"))
    return (nodes.join(merged, "root", "left").withColumn("root", F.coalesce("to", "root")).drop("to"))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: its shingle count and the smallest id of its group of near copies.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Documents are linked when
    at least ``percent`` percent of their joint shingles are shared, and groups are all documents
    reachable over links.  Returns doc_id, n_shingles, component_id and kept (the document is the
    one that stands for its group).  Texts without words (or null) are linked with nothing and
    kept.  Rows that repeat a doc_id count as one document of the group they fall in; rows
    without an id take the group of an equal text, else none, and are then kept.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketched = materialize(_sketches(docs, width), "sketches")
    sets = (sketched.where("set_id is not null").groupBy("set_id")
            .agg(F.min("doc_id").alias("node")))
    # The sketch of each set is read where its representative stands.
    nodes = materialize(
        sketched.join(sets.where("node is not null").withColumnRenamed("node", "doc_id"), ["set_id", "doc_id"], "left_semi")
        .select(F.col("doc_id").alias("node"), "n_shingles", "sketch").dropDuplicates(["node"]), "nodes")

    entries = nodes.select("node", F.col("n_shingles").alias("n"),
                           F.explode(F.slice("sketch", 1, INDEXED)).alias("h"))
    lengths = entries.groupBy("h").agg(F.count("*").alias("times")).where("times > 1")
    shared = materialize(entries.join(lengths, "h"), "lists")
    typical = shared.groupBy("node").agg(F.sum(F.log2("times")).alias("typical"))
    pivots = (shared.join(typical, "node").groupBy("h")
              .agg(F.max(F.struct("typical", (-F.col("node")).alias("id"), F.col("n").alias("n_v"))).alias("p"))
              .select("h", (-F.col("p.id")).alias("v"), F.col("p.n_v").alias("n_v")))
    stars = (shared.join(pivots, "h").where("node <> v").where(_close_sizes(F.col("n"), F.col("n_v"), percent))
             .select(F.col("node").alias("u"), "v").distinct())
    best = (_likely(stars, nodes, percent).groupBy("u").agg(F.max_by("v", F.struct("score", "v")).alias("v")))
    stars = connected_components(_confirmed(best, docs, width, percent))
    labelled = materialize(nodes.select("node").join(stars, "node", "left")
                           .select("node", F.coalesce("root", "node").alias("root")), "groups")

    apart = materialize(shared.join(labelled, "node"), "members")
    mixed = (apart.groupBy("h").agg(F.min("root").alias("lo"), F.max("root").alias("hi")).where("lo <> hi").select("h"))
    apart = materialize(apart.join(mixed, "h"), "apart")
    short = apart.where(F.col("times") <= SHORT_LIST)
    a, b = (short.select("h", *(F.col(c).alias(f"{c}_{s}") for c in ("node", "n", "root"))) for s in "ab")
    pairs = (a.join(b, "h").where("root_a <> root_b and node_a < node_b")
             .where(_close_sizes(F.col("n_a"), F.col("n_b"), percent))
             .select(F.col("node_a").alias("u"), F.col("node_b").alias("v")).distinct())
    # Linked sketches share this many of the indexed hashes at least, so a node with fewer of
    # them in long lists meets its partners in short ones.
    p = percent / 100
    least = max(1, math.floor(p * INDEXED - 6 * math.sqrt(p * (1 - p) * INDEXED)))
    crowded = (apart.where(F.col("times") > SHORT_LIST).groupBy("node", "root", "n").agg(F.count("*").alias("long"))
               .where(F.col("long") >= F.least(F.lit(least), F.ceil(F.col("n") * p))))
    families = materialize(crowded.select("node"), "families")
    prefixes = _family_prefixes(families, docs, width, percent)
    more = _likely(pairs.unionByName(_central_pairs(prefixes.join(labelled, "node"), percent)).distinct(), nodes, percent)
    labelled = materialize(_relabel(labelled, _confirmed(more, docs, width, percent)), "groups")
    # Documents put together from common passages share many shingles without being copies.  Union
    # sketches rule such pairs out, so that few of them need their full sets.
    rest = materialize(_likely(_family_pairs(prefixes.join(labelled, "node"), percent), nodes, percent).select("u", "v"), "likely")
    doubtful = rest.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    rest = _likely(rest, materialize(_large_sketches(doubtful, docs, width), "large-sketches"), percent, LARGE_SKETCH)
    labelled = materialize(_relabel(labelled, _confirmed(rest, docs, width, percent)), "groups")

    names = labelled.groupBy("root").agg(F.min("node").alias("component_id"))
    groups = (sets.join(labelled.join(names, "root").select("node", "component_id"), "node")
              .select("set_id", "component_id"))
    component = F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return (sketched.select("doc_id", "n_shingles", "set_id").join(groups, "set_id", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull())))
