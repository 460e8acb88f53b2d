"""Near-duplicate documents from 64-bit fingerprints.

A fingerprint holds, for each bit, what most hashes of a document's shingles say, so texts that share
most shingles get fingerprints with few differing bits.  To find those, the 64 bits are cut into 32
segments, and a fingerprint becomes the point whose coordinates count the ones in each segment.  One
differing bit moves a point by at most one step, so fingerprints within two bits lie within a
Manhattan distance of two.  Such points have a grid point at most one step from both.  Every point is
entered there, at itself and its neighbours, and those that meet are compared bit by bit.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrow import map_batches, utf8
from starmart.llm.components import connected_components
from starmart.sources.sinks import materialize

BITS = 2
SEGMENTS = 32
# The lower bit of every segment.
LOW = 0x5555555555555555
CHUNK = 1 << 15


def fingerprint(text: bytes | None, width: int = 3) -> int:
    """The 64-bit fingerprint of a text as a signed number; 0 for a text without words.

    Words are separated by ASCII white space; A-Z count as a-z.  Shingles that occur again count
    again; a text with fewer words than ``width`` is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(width, len(words))
    starts, ends = starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), CHUNK):
        hashes = np.fromiter((xxhash.xxh64_intdigest(line[a:b], seed=42) for a, b in zip(starts[at:at + CHUNK], ends[at:at + CHUNK])), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<i8")[0])


def segment_counts(number: Column) -> Column:
    """How many ones each two-bit segment has, written into that segment."""
    low, high = number.bitwiseAND(F.lit(LOW)), F.shiftrightunsigned(number, 1).bitwiseAND(F.lit(LOW))
    return low.bitwiseXOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def grid_points(counts: Column) -> Column:
    """The point itself and those one step away, each as ``cell`` with the ``step`` that leads there.

    Steps are 0, and i or -i for one more or one less in segment i.
    """
    def neighbours(i: Column) -> Column:
        shift = (i - 1) * BITS
        value = F.call_function("shiftrightunsigned", counts, shift).bitwiseAND(F.lit(3))
        one, three = (F.call_function("shiftleft", F.lit(n).cast("long"), shift) for n in (1, 3))
        # 0, 1 and 2 are written 00, 01 and 10.
        up, down = F.when(value == 0, one).otherwise(three), F.when(value == 1, one).otherwise(three)
        return F.array(F.when(value < 2, F.struct(counts.bitwiseXOR(up).alias("cell"), i.alias("step"))),
                       F.when(value > 0, F.struct(counts.bitwiseXOR(down).alias("cell"), (-i).alias("step"))))

    around = F.flatten(F.transform(F.sequence(F.lit(1), F.lit(SEGMENTS)), neighbours))
    return F.array_append(F.filter(around, lambda x: x.isNotNull()), F.struct(counts.alias("cell"), F.lit(0).alias("step")))


def close_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """All pairs (u, v) of different fingerprints in ``node`` that differ in at most two bits."""
    placed = fingerprints.select("node", F.explode(grid_points(segment_counts(F.col("node")))).alias("at")).select("node", "at.*")
    a = placed.select("cell", F.col("node").alias("u"), F.col("step").alias("step_u"))
    b = placed.select("cell", F.col("node").alias("v"), F.col("step").alias("step_v"))
    # Equal points meet at themselves, not again at each of their neighbours.
    once = (F.col("step_u") != F.col("step_v")) | (F.col("step_u") == 0)
    few = F.bit_count(F.col("u").bitwiseXOR(F.col("v"))) <= 2
    # Some fifty rows stand for a fingerprint here, which the planner's estimate leaves out: it would
    # gather them all on the driver to broadcast them.
    return a.join(b.hint("merge"), (a["cell"] == b["cell"]) & (F.col("u") < F.col("v")) & once & few).select("u", "v")


def similar_fingerprints(docs: DataFrame, width: int = 3) -> DataFrame:
    """One row per document: its fingerprint and the smallest id of its group.

    ``docs`` needs doc_id and text; other columns are ignored.  Documents are linked when their
    fingerprints differ in at most two bits, and groups are all documents reachable over links.  Null
    and texts without words have fingerprint 0 and are linked like any other.  Returns doc_id,
    fingerprint (16 hex digits), component_id (null only where no document of the group has an id)
    and kept (the document stands for its group; all rows that repeat its id do).
    """
    hashed = materialize(map_batches(
        docs.select(F.col("doc_id").cast("long"), "text"), "doc_id long, node long", pa.schema([("doc_id", pa.int64()), ("node", pa.int64())]),
        lambda b: [b.column(0), [fingerprint(t, width) for t in utf8(b.column(1))]]), "fingerprints")
    nodes = materialize(hashed.groupBy("node").agg(F.min("doc_id").alias("first")), "distinct")
    roots = connected_components(close_fingerprints(nodes))
    rooted = materialize(nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")), "roots")
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return (hashed.join(rooted.join(least, "root").select("node", "component_id"), "node")
            .select("doc_id", F.lpad(F.lower(F.hex("node")), 16, "0").alias("fingerprint"), "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept")))
