"""Exact deduplication by Grace hashing.

Texts are partitioned by hash until the distinct ones of a bucket fit an open-addressing table,
which compares complete contents.  The partitions are Spark's own shuffle and tables in the
shared folder, so a lost executor costs no more than its tasks.
"""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrow import utf8
from starmart.sources.sinks import materialize

TABLE_BYTES = 128 << 20
SPACE = b" \t\n\r\x0b\x0c"


def normalized(text: bytes | None) -> bytes:
    """The text with each run of ASCII white space replaced by one space."""
    if not text:
        return b""
    words = text.split()
    if not words:
        return b" "
    return (b" " if text[0] in SPACE else b"") + b" ".join(words) + (b" " if text[-1] in SPACE else b"")


class ContentTable:
    """An open-addressing hash table of complete contents with a bound on what it holds."""

    def __init__(self, limit: int):
        self.limit = limit
        self.clear()

    def clear(self) -> None:
        self.slots = [-1] * 1024
        self.contents: list[bytes] = []
        self.digests: list[bytes] = []
        self.used = 0

    def place(self, digest: bytes, content: bytes) -> int | None:
        """The entry of an equal content or a new one; None if it is new and the table is full."""
        mask = len(self.slots) - 1
        slot = int.from_bytes(digest[:8], "little") & mask
        while (entry := self.slots[slot]) >= 0:
            if self.digests[entry] == digest and self.contents[entry] == content:
                return entry
            slot = (slot + 1) & mask
        if self.contents and self.used + len(content) > self.limit:
            return None
        self.slots[slot] = len(self.contents)
        self.contents.append(content)
        self.digests.append(digest)
        self.used += len(content) + 100
        if 2 * len(self.contents) > len(self.slots):
            self._grow()
        return len(self.contents) - 1

    def _grow(self) -> None:
        size = 2 * len(self.slots)
        self.slots = [-1] * size
        for entry, digest in enumerate(self.digests):
            slot = int.from_bytes(digest[:8], "little") & (size - 1)
            while self.slots[slot] >= 0:
                slot = (slot + 1) & (size - 1)
            self.slots[slot] = entry


def _first(a: tuple, b: tuple) -> tuple:
    """Of two (doc_id, part), the one with the smaller id; missing ids come last."""
    return min(a, b, key=lambda x: (x[0] is None, x))


def _partial_groups(docs: DataFrame, limit: int) -> DataFrame:
    """Equal texts within each input partition, so a text that is everywhere travels once a task.

    ``part`` tells the partial groups of one text apart.
    """
    def run(batches):
        table, members = ContentTable(limit), []

        def flushed():
            for start in range(0, len(members), 500):
                ids = members[start:start + 500]
                yield pa.record_batch([
                    pa.array(table.digests[start:start + 500], pa.binary()),
                    pa.array(table.contents[start:start + 500], pa.binary()),
                    pa.array([min((i for i in x if i is not None), default=None) for x in ids], pa.int64()),
                    pa.array([int.from_bytes(os.urandom(8), "little", signed=True) for _ in ids], pa.int64()),
                    pa.array(ids, pa.list_(pa.int64()))], names=["digest", "content", "keep_id", "part", "members"])

        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                for doc_id, text in zip(part.column(0).to_pylist(), utf8(part.column(1))):
                    content = normalized(text)
                    digest = hashlib.sha256(content).digest()
                    entry = table.place(digest, content)
                    if entry is None:
                        yield from flushed()
                        table.clear()
                        members = []
                        entry = table.place(digest, content)
                    if entry == len(members):
                        members.append([])
                    members[entry].append(doc_id)
        yield from flushed()

    return docs.mapInArrow(run, "digest binary, content binary, keep_id long, part long, members array<long>")


def _merged(bucketed: DataFrame, limit: int) -> DataFrame:
    """Merges the partial groups of each partition.

    Contents that no longer fit come out unmerged, with their content, for the next round.  All
    rows of such a content do, as a full table takes no new entry.
    """
    def run(batches):
        table, keep, size = ContentTable(limit), [], []
        types = [pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        names = ["digest", "content", "keep_id", "part", "group_size"]
        for batch in batches:
            over = []
            for start in range(0, batch.num_rows, 500):
                for row in zip(*(c.to_pylist() for c in batch.slice(start, 500).columns)):
                    digest, content, keep_id, part, n = row
                    entry = table.place(digest, content)
                    if entry is None:
                        over.append(row)
                    elif entry == len(keep):
                        keep.append((keep_id, part))
                        size.append(n)
                    else:
                        keep[entry] = _first(keep[entry], (keep_id, part))
                        size[entry] += n
            if over:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*over), types)], names=names)
        if keep:
            yield pa.record_batch([pa.array(table.digests, pa.binary()), pa.nulls(len(keep), pa.binary()),
                                   *(pa.array(c, pa.int64()) for c in (*zip(*keep), size))], names=names)

    return bucketed.mapInArrow(run, "digest binary, content binary, keep_id long, part long, group_size long")


def exact_duplicates(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """One row per document: which document of its group of equal texts stays.

    ``docs`` needs doc_id and text; null counts as empty.  Returns doc_id, keep_id (smallest id of
    the group), group_size, kept and text_sha256 of the normalised text.  Of rows that repeat
    both id and text every one counts, and one stays.  Rows without an id stay only if no equal
    text has one, and then one of them does.
    """
    partial = materialize(_partial_groups(docs.select(F.col("doc_id").cast("long"), "text"), table_bytes), "partial")
    left = partial.select("digest", "content", "keep_id", "part", F.size("members").cast("long").alias("group_size"))
    groups, level = None, 0
    while True:
        # Each level partitions by another hash, so what overflowed together is now spread.
        merged = materialize(_merged(left.repartition(F.xxhash64("digest", F.lit(level))), table_bytes), "merged")
        done = merged.where("content is null").select("digest", "keep_id", F.col("part").alias("owner"), "group_size")
        groups = done if groups is None else groups.unionByName(done)
        left, level = merged.where("content is not null"), level + 1
        if left.isEmpty():
            break
    # Partial groups, not documents, meet their totals: a text shared by a third of all rows has
    # one row per input partition here.
    found = (partial.select("digest", "part", "members").join(groups, "digest")
             .select("*", F.coalesce(F.array_position("members", F.col("keep_id")) - 1, F.lit(0)).alias("place"),
                     F.posexplode("members").alias("at", "doc_id")))
    return found.select("doc_id", "keep_id", "group_size",
                        ((F.col("part") == F.col("owner")) & (F.col("at") == F.col("place"))).alias("kept"),
                        F.lower(F.hex("digest")).alias("text_sha256"))
