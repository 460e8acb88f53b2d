"""Byte-level byte-pair encoding with a bitmap queue of merge ranks."""

from __future__ import annotations

import base64
import heapq

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED = 500_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of base64 tokens and numbers."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Encoder(dict):
    """Pre-tokens and their ids (as little-endian 32-bit numbers), found when first asked for.

    Parts of a pre-token wait to be merged in a queue of ranks.  Each rank has a bucket of
    positions; a bitmap marks the ranks whose buckets hold any, and a second one the words of the
    first that aren't zero.  So the next rank is two searches for a lowest set bit, however long
    the pre-token.
    """

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.older: dict[str, bytes] = {}
        self.ranks = ranks
        self.words = [0] * (max(ranks.values()) // 256 + 1)
        self.split = regex.compile(SPLIT).findall

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of one pre-token: the lowest rank is merged first, the leftmost of equals."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        rank_of, words, end = self.ranks.get, self.words, len(piece)
        after = list(range(1, end + 1))      # where the part that begins here ends
        before = list(range(-1, end))        # where the part before begins
        buckets: dict[int, list[int]] = {}
        summary = 0
        for at in range(end - 1):
            rank = rank_of(piece[at:at + 2])
            if rank in buckets:
                buckets[rank].append(at)
            elif rank is not None:
                buckets[rank] = [at]
                words[rank >> 8] |= 1 << (rank & 255)
                summary |= 1 << (rank >> 8)
        while summary:
            word = (summary & -summary).bit_length() - 1
            bits = words[word]
            best = (word << 8) + (bits & -bits).bit_length() - 1
            bucket = buckets[best]
            at = heapq.heappop(bucket)
            if not bucket:
                del buckets[best]
                bits = words[word] = bits & (bits - 1)
                if not bits:
                    summary &= summary - 1
            middle = after[at]
            # A stale entry names a part that is gone or has grown since.
            if middle <= at or middle >= end or rank_of(piece[at:after[middle]]) != best:
                continue
            stop = after[at] = after[middle]
            after[middle] = 0
            before[stop] = at
            left = before[at]
            for start, close in ((left, stop), (at, after[stop] if stop < end else 0)):
                if start >= 0 and close and (rank := rank_of(piece[start:close])) is not None:
                    if rank in buckets:
                        heapq.heappush(buckets[rank], start)
                    else:
                        buckets[rank] = [start]
                        words[rank >> 8] |= 1 << (rank & 255)
                        summary |= 1 << (rank >> 8)
        ids, at = [], 0
        while at < end:
            ids.append(self.ranks[piece[at:after[at]]])
            at = after[at]
        return ids

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece) or np.array(self.merge(piece.encode()), "<i4").tobytes()
        if len(piece) <= 64:
            self[piece] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        ids = np.frombuffer(b"".join(map(self.__getitem__, self.split(text))), "<i4")
        if len(self) > REMEMBERED:  # what was used since the last time stays at hand
            self.older = dict(self)
            self.clear()
        return ids


def id_lists(column: pa.ListArray) -> list[list[int]]:
    """The lists of a column of numbers; null is empty."""
    ends, ids = column.offsets.to_numpy(), column.values.to_numpy()
    return [ids[a:b].tolist() for a, b in zip(ends[:-1], ends[1:])]


def encoded(docs: DataFrame, ranks: dict[bytes, int], decode: bool = False) -> DataFrame:
    """doc_id and token ``ids`` of every text, whole; null and empty texts have none.

    Splitting follows the tokenizer's pattern; strings of special tokens are ordinary text.  With
    ``decode``, ``bytes`` is what the ids stand for, as :func:`decoded` gives it, without sending
    the ids through Spark in between.
    """
    # A Python worker keeps the encoder, with what it remembers, from task to task.
    shared = docs.sparkSession.sparkContext.broadcast(Encoder(ranks))
    pieces = docs.sparkSession.sparkContext.broadcast({rank: piece for piece, rank in ranks.items()}) if decode else None

    def run(batches):
        encode = shared.value.encode
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                ids = [encode(text or "") for text in part.column(1).to_pylist()]
                ends = np.cumsum([0] + [len(x) for x in ids]).astype("<i4")
                columns = [part.column(0), pa.ListArray.from_arrays(ends, np.concatenate(ids))]
                if decode:
                    columns.append(pa.array([text_of(x.tolist(), pieces.value) for x in ids], pa.binary()))
                yield pa.record_batch(columns, names=["doc_id", "ids", "bytes"][:len(columns)])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>" + ", bytes binary" * decode)


def text_of(ids: list[int], pieces: dict[int, bytes]) -> bytes:
    """The bytes that token ids stand for."""
    return b"".join(map(pieces.__getitem__, ids))


def decoded(tokens: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``tokens`` (doc_id, ids) with ``bytes``, the text that the ids stand for."""
    shared = tokens.sparkSession.sparkContext.broadcast({rank: piece for piece, rank in ranks.items()})

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = [text_of(ids, shared.value) for ids in id_lists(part.column(1))]
                yield pa.record_batch([part.column(0), part.column(1), pa.array(texts, pa.binary())],
                                      names=["doc_id", "ids", "bytes"])

    return tokens.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, bytes binary")
