"""Compressing vectors to short codes.

Vectors are cut into equal parts.  Each part position has a codebook of a few typical parts, and a
vector's code names the nearest entry at every position.

Every batch of vectors sorts its distinct parts into a trie with one level per dimension.  A
depth-first walk carries the distances to all entries, summed over the dimensions so far, so parts
with a common prefix share that sum.  At a leaf the smallest sum names the entry, and the leaf counts
as often as its part occurs.  Only the totals of each entry leave a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.vectors import floor_mean, matrix, whole_vectors
from starmart.sources.sinks import materialize

# How many sibling nodes the walk takes at a time, which bounds the sums it holds.
BLOCK = 2048


class PartTrie:
    """The distinct rows of an integer matrix, in lexicographic order, as a trie."""

    def __init__(self, parts: np.ndarray):
        order = np.lexsort(parts.T[::-1])
        rows = parts[order]
        opens = np.ones(rows.shape, bool)  # whether a row starts a new node at a depth
        opens[1:] = np.logical_or.accumulate(rows[1:] != rows[:-1], axis=1)
        starts = [np.flatnonzero(opens[:, depth]) for depth in range(rows.shape[1])]
        self.values = [rows[at, depth].astype(np.int64) for depth, at in enumerate(starts)]
        # The children of node i are the nodes children[i] to children[i + 1] of the next level.
        self.children = [np.append(np.searchsorted(below, at), len(below)) for at, below in zip(starts, starts[1:])]
        self.leaves = rows[starts[-1]].astype(np.int64)
        self.leaf_of = np.empty(len(rows), np.int64)
        self.leaf_of[order] = np.cumsum(opens[:, -1]) - 1
        self.times = np.bincount(self.leaf_of, minlength=len(self.leaves))

    def nearest(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each leaf its nearest entry, of equal ones the first, and the squared distance."""
        code, distance = np.zeros(len(self.leaves), np.int64), np.zeros(len(self.leaves), np.int64)
        last = len(self.values) - 1
        # Nodes lo to hi at a depth, the sums of their parents, and which parent each has.
        waiting = [(0, 0, len(self.values[0]), np.zeros((1, len(entries)), np.int64), np.zeros(len(self.values[0]), np.int64))]
        while waiting:
            depth, lo, hi, above, parent = waiting.pop()
            sums = above[parent] + (self.values[depth][lo:hi, None] - entries[:, depth]) ** 2
            if depth == last:
                code[lo:hi] = sums.argmin(1)
                distance[lo:hi] = sums.min(1)
                continue
            children = self.children[depth]
            for start in reversed(range(lo, hi, BLOCK)):
                end = min(start + BLOCK, hi)
                parent = np.repeat(np.arange(end - start), np.diff(children[start:end + 1]))
                waiting.append((depth + 1, children[start], children[end], sums[start - lo:end - lo], parent))
        return code, distance


def _tries(batch: pa.RecordBatch, at: int, parts: int, dimensions: int) -> Iterator[PartTrie]:
    vectors = matrix(batch.column(at), dimensions)
    return (PartTrie(part) for part in np.split(vectors, parts, axis=1))


def _entry_totals(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """Sums of the parts that each codebook entry is nearest to, by component, and how many there are."""
    parts, entries, width = books.shape

    def run(batches):
        totals, counts = np.zeros(books.shape, np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            if batch.num_rows:
                for p, trie in enumerate(_tries(batch, 0, parts, parts * width)):
                    code, _ = trie.nearest(books[p])
                    np.add.at(totals[p], code, trie.leaves * trie.times[:, None])
                    np.add.at(counts[p], code, trie.times)
        place = np.indices(books.shape).reshape(3, -1)
        used = np.repeat(counts.ravel(), width)
        columns = [c[used > 0] for c in (*place, totals.ravel(), used)]
        yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["part", "entry", "component", "total", "n"])

    return (vectors.select("whole").mapInArrow(run, "part long, entry long, component long, total long, n long")
            .groupBy("part", "entry", "component").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")))


def trained_codebooks(vectors: DataFrame, first: np.ndarray, parts: int, rounds: int) -> np.ndarray:
    """Codebooks (part, entry, component) that start as the parts of the vectors ``first``.

    Each round replaces every entry by the floor of the mean of the parts nearest to it; an entry
    that is nearest to none stays.
    """
    books = np.stack(np.split(first.astype(np.int64), parts, axis=1))
    for _ in range(rounds):
        # One row for each component of each entry, however many vectors there are.
        for r in _entry_totals(vectors, books).collect():
            books[r.part, r.entry, r.component] = floor_mean(r.total, r.n)
    return books


def compressed(vectors: DataFrame, dimensions: int = 64, parts: int = 8, entries: int = 16, rounds: int = 6,
               scale: int = 4096) -> DataFrame:
    """One row per usable vector with its code.

    ``vectors`` needs vec_id, embedding and label; other columns are ignored.  Vectors that are null,
    of another length than ``dimensions``, or that hold null or non-finite components are left out.
    Components are floored to multiples of 1 / ``scale``.  Codebooks start as the vectors with the
    smallest ids (of equal ids, the smaller vector first); with fewer vectors they have fewer entries.
    Returns vec_id, code (two hex digits for each part), error (squared distance between the vector
    and what its code stands for), label_error (errors summed over equal labels, null being one) and
    codebooks_sha256.  Repeated rows each get a row.
    """
    whole = materialize(whole_vectors(vectors.select("vec_id", "label", "embedding"), "embedding", scale, dimensions)
                        .select("vec_id", "label", "whole"), "vectors")
    first = [r.whole for r in whole.orderBy("vec_id", "whole").select("whole").limit(entries).collect()]
    books = trained_codebooks(whole, np.array(first, np.int64).reshape(-1, dimensions), parts, rounds)
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()

    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            codes, errors = [], np.zeros(batch.num_rows, np.int64)
            for book, trie in zip(books, _tries(batch, 2, parts, dimensions)):
                code, distance = trie.nearest(book)
                codes.append(code[trie.leaf_of])
                errors += distance[trie.leaf_of]
            named = np.stack(codes, axis=1).astype(np.uint8)
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array([row.tobytes().hex() for row in named]), pa.array(errors)],
                                  names=["vec_id", "label", "code", "error"])

    schema = whole.select("vec_id", "label").schema.add("code", "string").add("error", "long")
    coded = materialize(whole.mapInArrow(run, schema), "codes")
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
