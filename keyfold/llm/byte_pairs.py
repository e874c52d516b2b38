"""Encode texts by byte-level byte-pair ranks and decode the ids again.

A split pattern cuts a text into stretches, and each one is merged by itself: the pair
of neighbours with the lowest rank first, the leftmost of equal ranks.  The next pair
comes from a queue with one bucket per rank, whose filled buckets are marked in a bitmap
of two levels; finding the lowest set bit twice names the next rank.  Buckets hold the
places of pairs in a linked list.  A pair joins the queue once it comes before both pairs
that overlap it; if a merge spoils it, it is skipped when its turn comes.  A stretch of n
bytes thus takes about n log n steps, however long it is.
"""

from __future__ import annotations

import base64
from array import array
from collections import ChainMap
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.llm.common import int_lists, slices
from keyfold.llm.pieces import spread

#: Contractions, then letters, digits and marks with a blank before them, then white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Stretches after which a worker forgets those not met since as many before, and the longest that it remembers.
REMEMBERED, LONGEST = 400_000, 64
#: Texts decoded together.
AT_ONCE = 500
#: Ranks per word of the lower bitmap, as a power of two.
GROUP_BITS = 8
GROUP_MASK = (1 << GROUP_BITS) - 1
#: Above all ranks: no such token.
NONE = (1 << 31) - 1


def load_ranks(path: str) -> dict[bytes, int]:
    """Rank of each token from a file with one base64 token and its rank a line."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


class Codec:
    """Ids of texts for one vocabulary, and the bytes of ids."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT):
        self.ranks = ranks
        self.split = regex.compile(pattern).findall
        self.of_bytes = [ranks.get(bytes((a, b)), NONE) for a in range(256) for b in range(256)]
        # The queue: places by rank, and which ranks of each group have any.  Stretches leave it empty.
        self.buckets: list[list[int]] = [[] for _ in range(max(ranks.values()) + 1)]
        self.groups = [0] * ((len(self.buckets) >> GROUP_BITS) + 1)
        # Stretches met lately and before that, with their ids.
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def merged(self, stretch: bytes) -> list[int]:
        """Ids of one stretch."""
        if (whole := self.ranks.get(stretch)) is not None:
            return [whole]
        rank_of, buckets, groups, n = self.ranks.get, self.buckets, self.groups, len(stretch)
        # Token i ends where the next one starts; ``pair`` is the rank of a token with the next.
        numbers = list if n < 1 << 16 else lambda values: array("i", values)
        after, before = numbers(range(1, n + 2)), numbers(range(-1, n))
        of_bytes = self.of_bytes
        pair = numbers([of_bytes[a << 8 | b] for a, b in zip(stretch, stretch[1:])])
        pair.extend((NONE, NONE))
        # A pair waits outside the queue while a neighbour overlaps it and comes first.
        ready = [(rank, i) for i, rank in enumerate(pair) if rank < pair[i - 1] and rank <= pair[i + 1]]
        filled = 0
        while True:
            for rank, i in ready:
                heappush(buckets[rank], i)
                group = rank >> GROUP_BITS
                groups[group] |= 1 << (rank & GROUP_MASK)
                filled |= 1 << group
            if not filled:
                break
            group = (filled & -filled).bit_length() - 1
            ranks = groups[group]
            lowest = ranks & -ranks
            rank = group << GROUP_BITS | lowest.bit_length() - 1
            bucket = buckets[rank]
            i = heappop(bucket)
            if not bucket:
                groups[group] = ranks = ranks ^ lowest
                if not ranks:
                    filled ^= 1 << group
            ready = []
            if pair[i] != rank:
                continue
            gone, left = after[i], before[i]
            end = after[i] = after[gone]
            before[end] = i
            was_right, was_left = pair[gone], pair[left]
            pair[gone] = NONE
            # The merged token makes a new pair with each neighbour; the pairs beyond may have waited for the old ones.
            new_right = pair[i] = rank_of(stretch[i:after[end]], NONE) if end < n else NONE
            new_left = NONE
            if left >= 0:
                new_left = pair[left] = rank_of(stretch[left:end], NONE)
                beyond = before[left]
                rank = pair[beyond]
                if new_left < rank and new_left <= new_right:
                    ready.append((new_left, left))
                elif was_left < rank <= new_left and rank < pair[before[beyond]]:
                    ready.append((rank, beyond))
            if end < n:
                rank = pair[end]
                if new_right < new_left and new_right <= rank:
                    ready.append((new_right, i))
                elif was_right <= rank < new_right and rank <= pair[after[end]]:
                    ready.append((rank, end))
        ids, i = [], 0
        while i < n:
            ids.append(self.ranks[stretch[i:after[i]]])
            i = after[i]
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian 32-bit integers."""
        stretches, known, older = self.split(text), self.known, self.older
        long = {}
        for s in set(stretches).difference(known):
            ids = older.get(s) or array("i", self.merged(s.encode())).tobytes()
            (known if len(s) <= LONGEST else long)[s] = ids
        if long:
            known = ChainMap(known, long)
        found = b"".join(map(known.__getitem__, stretches))
        if len(self.known) > REMEMBERED:
            self.known, self.older = {}, self.known
        return found


class Spelling:
    """Bytes of token ids for one vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        spelled = {rank: token for token, rank in ranks.items()}
        tokens = [spelled.get(rank, b"") for rank in range(max(spelled) + 1)]
        self.letters = np.frombuffer(b"".join(tokens), np.uint8)
        self.sizes = np.array([len(t) for t in tokens])
        self.starts = np.cumsum(self.sizes) - self.sizes

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes and offsets of texts whose ids lie between ``offsets``."""
        sizes = self.sizes[ids]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        return self.letters[spread(self.starts[ids], sizes)], ends[offsets]


def encoded(docs: DataFrame, ranks: str, pattern: str = SPLIT) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of each text.

    ``ranks`` is the path of a rank file on the driver.  Marks of special tokens in a text are
    ordinary text.  A null or empty text has no ids.  Repeated rows stay repeated; other
    columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(load_ranks(ranks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(shared.value, pattern)
        for batch in slices(batches):
            found = [codec.encode(t or "") for t in batch.column("text").to_pylist()]
            sizes = np.array([len(f) // 4 for f in found])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), int_lists(np.frombuffer(b"".join(found), "<i4"), sizes)], ["doc_id", "ids"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(run, "doc_id long, ids array<int>"))


def decoded(tokens: DataFrame, ranks: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``bytes``, which the ids spell; null ids give no bytes.

    Bytes and not text, as single tokens may end within a character.
    """
    shared = tokens.sparkSession.sparkContext.broadcast(load_ranks(ranks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelling = Spelling(shared.value)
        for whole in batches:
            for i in range(0, len(whole), AT_ONCE):
                batch = whole.slice(i, AT_ONCE)
                ids = batch.column("ids").fill_null([])
                offsets = ids.offsets.to_numpy()
                text, ends = spelling.decode(ids.values.to_numpy()[offsets[0]:offsets[-1]], offsets - offsets[0])
                texts = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(ids), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(text)])
                yield pa.RecordBatch.from_arrays([*batch.columns, texts.cast(pa.binary())], [*batch.schema.names, "bytes"])

    return tokens.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, bytes binary")
