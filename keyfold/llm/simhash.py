"""Near-duplicate documents by SimHash fingerprints and a covering code.

Documents link when their 64-bit fingerprints differ in few bits.  All such
pairs are found through anchors: the code words of a product of two binary
Golay codes over 46 of the 64 bits.  Every fingerprint lies within the code's
covering radius of a home anchor, so a fingerprint that differs from it in at
most ``distance`` bits lies within radius plus distance of that same anchor.
Each fingerprint is therefore copied to all anchors within that range and
compared with the fingerprints at home there; no pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.llm.common import stored
from keyfold.llm.components import components

#: Generator polynomial of the binary Golay code of length 23, dimension 12, radius 3.
GOLAY = 0b101011100011
LENGTH, RADIUS = 23, 3
_CHUNK = 1 << 14


def fingerprint(text: str | None, shingle: int) -> int:
    """64-bit SimHash of the text's word shingles; 0 for a text without words."""
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = list(accumulate(len(w) + 1 for w in found))
    starts = [0, *ends[:-1]]
    size = min(shingle, len(found))
    of = xxhash.xxh64_intdigest
    spans = zip(starts, ends[size - 1:])
    count, set_bits = len(found) - size + 1, np.zeros(64, np.int64)
    for at in range(0, count, _CHUNK):
        h = np.array([of(joined[a:b - 1], 42) for a, b in islice(spans, _CHUNK)], "<u8")
        set_bits += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a long with the 64 bits) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(run, "doc_id long, fingerprint long"))


def _remainder(word: int) -> int:
    for bit in range(LENGTH - 1, 10, -1):
        if word >> bit & 1:
            word ^= GOLAY << (bit - 11)
    return word


@lru_cache(maxsize=2)
def _patterns(distance: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each of the 2048 remainders: the bit patterns of weight up to radius plus
    ``distance`` that lead to a code word, and how far each exceeds the radius.
    Also each single bit's remainder."""
    bits = [_remainder(1 << i) for i in range(LENGTH)]
    found: list[list[tuple[int, int]]] = [[] for _ in range(2048)]
    for weight in range(RADIUS + distance + 1):
        for at in combinations(range(LENGTH), weight):
            r = p = 0
            for i in at:
                r ^= bits[i]
                p |= 1 << i
            found[r].append((p, max(0, weight - RADIUS)))
    width = max(map(len, found))
    pattern, excess = np.zeros((2048, width), np.int64), np.full((2048, width), 99, np.int8)
    for r, row in enumerate(found):
        pattern[r, :len(row)] = [p for p, _ in row]
        excess[r, :len(row)] = [e for _, e in row]
    return pattern, excess, np.array(bits)


def anchors(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors in range of each fingerprint: its index, the anchor, whether it is the home anchor."""
    pattern, excess, bits = _patterns(distance)
    blocks = []
    for shift in (0, LENGTH):
        word = prints >> shift & (1 << LENGTH) - 1
        rest = np.zeros(len(prints), np.int64)
        for i in range(LENGTH):
            rest ^= np.where(word >> i & 1, bits[i], 0)
        blocks.append((word[:, None] ^ pattern[rest], excess[rest]))
    (a, x), (b, y) = blocks
    total = x[:, :, None] + y[:, None, :]
    who, i, j = np.nonzero(total <= distance)
    return who, a[who, i] | b[who, j] << LENGTH, total[who, i, j] == 0


def close_pairs(prints: DataFrame, distance: int = 2) -> DataFrame:
    """All pairs of different fingerprints at ``distance`` bits or fewer, each once, as ``a < b``.

    ``prints`` has distinct values in ``fingerprint``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("fingerprint").to_numpy()
            for at in range(0, len(values), 2048):
                part = values[at:at + 2048]
                who, anchor, home = anchors(part, distance)
                yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(part[who]), pa.array(home)],
                                                 ["anchor", "fingerprint", "home"])

    placed = prints.select("fingerprint").mapInArrow(run, "anchor long, fingerprint long, home boolean")
    at_home = placed.where("home").select("anchor", F.col("fingerprint").alias("a"))
    near = placed.select("anchor", F.col("fingerprint").alias("b"))
    return at_home.hint("merge").join(near, "anchor").where("a < b").where(
        F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance).select("a", "b")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every document.

    Documents belong together when a chain of links joins them; the component's
    id is its smallest ``doc_id``.  Null and blank texts have fingerprint 0 and
    link like any other.  Repeated rows stay repeated.  A row without an id
    takes part but never names a component, unless no member has an id: then the
    component's id is null.  Columns other than ``doc_id`` and ``text`` are ignored.
    Fingerprints are joined by merging, so that none pass through the driver.
    """
    marked = stored(fingerprints(docs, shingle), "fingerprints")
    groups = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprint-groups")
    linked = components(close_pairs(groups, distance))
    member = (groups.join(linked.hint("merge"), groups.fingerprint == linked.node, "left")
              .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")))
    named = member.groupBy("root").agg(F.min("first_id").alias("component_id"))
    of_print = member.join(named.hint("merge"), "root").select("fingerprint", "component_id")
    return marked.join(of_print.hint("merge"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def hex_digits(column: str) -> Column:
    """The long's 64 bits as 16 lowercase hex digits."""
    return F.lower(F.lpad(F.hex(F.col(column)), 16, "0"))
