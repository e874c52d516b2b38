"""Encode texts into SentencePiece pieces and decode them again.

A unigram Viterbi search picks the pieces with the highest sum of log scores.  The
pieces lie in a double-array trie over their UTF-8 bytes, and the search advances
through all distinct words of a slice of texts at once.  Characters without a
piece fall back to byte pieces, so decoding gives back exactly the text encoded.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.llm.common import int_lists, slices, text_buffer
from keyfold.llm.textbytes import byte_codes, segment_hashes

MARKER = "▁"
#: The white-space marker stands for a blank, so in the trie it is one.
BLANK = 0x20


@dataclass
class Vocabulary:
    """``spelled`` has the bytes of each piece, ``score`` its log score; ``bytes_at`` the id of each byte piece.

    ``parts`` are the trie's arrays: the children of node s lie at base[s] + byte,
    where check holds s; ``piece`` is the id of the piece that ends at a node, or -1.
    """

    spelled: list[bytes]
    score: np.ndarray
    bytes_at: np.ndarray
    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray


def double_array(words: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Base, check and piece arrays of a trie over the words' bytes."""
    tree: dict = {}
    for word, id_ in words.items():
        node = tree
        for byte in word:
            node = node.setdefault(byte, {})
        node[-1] = id_
    parent, begins, ends = {0: 0}, {}, {}
    # Cells below 256 stay free, as not every byte could reach them.
    queue, first_free, top = deque([(0, tree)]), 256, 256
    while queue:
        at, node = queue.popleft()
        ends[at] = node.pop(-1, -1)
        if not node:
            continue
        # Single children fill the gaps; larger families look for room near the end only.
        begin = (first_free if len(node) == 1 else max(first_free, top - 256)) - min(node)
        while any(begin + child in parent for child in node):
            begin += 1
        begins[at] = begin
        for child, below in node.items():
            parent[begin + child] = at
            queue.append((begin + child, below))
        top = max(top, begin + max(node))
        while first_free in parent:
            first_free += 1
    # Padding lets a lookup of any byte stay inside the arrays.
    size = max(parent) + 512
    base, check, piece = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
    for array, values in ((base, begins), (check, parent), (piece, ends)):
        array[list(values)] = list(values.values())
    return base, check, piece


def load_vocabulary(model: str) -> Vocabulary:
    """Read a SentencePiece model file with byte pieces.

    A BPE model holds merge ranks instead of log scores; they become log
    probabilities by Zipf's law, p(rank) ~ 1 / (rank + 2.7).
    """
    import sentencepiece

    source = sentencepiece.SentencePieceProcessor(model_file=model)
    ids = range(source.get_piece_size())
    raw = np.array([source.get_score(i) for i in ids])
    plain = np.array([not (source.is_byte(i) or source.is_control(i) or source.is_unknown(i)) for i in ids])
    score = raw.copy()
    ranked = plain & (raw <= 0) & (raw > -1e8)
    if ranked.any() and raw[ranked].min() < -1000:
        weight = 1 / (2.7 - raw[ranked])
        score[ranked] = np.log(weight / weight.sum())
    spelled, words, bytes_at = [], {}, np.full(256, -1, np.int32)
    for i in ids:
        name = source.id_to_piece(i)
        if source.is_byte(i):
            bytes_at[int(name[3:5], 16)] = i
            spelled.append(bytes([int(name[3:5], 16)]))
        elif plain[i]:
            spelled.append(name.replace(MARKER, " ").encode())
            words[spelled[-1]] = i
        else:
            spelled.append(b"")
    if (bytes_at < 0).any():
        raise ValueError("the model has no byte pieces")
    score[bytes_at] = score[ranked].min() - 10
    return Vocabulary(spelled, score, bytes_at, *double_array(words))


def search(v: Vocabulary, data: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best pieces of each byte span: all ids in order, and how many each span has.

    The spans don't overlap within ``data`` and are looked at together, position by position.
    """
    n = int(size.sum())
    first = np.concatenate(([0], np.cumsum(size + 1)))[:-1]
    best = np.full(n + len(size), -np.inf)
    best[first] = 0
    came, length = np.full(len(best), -1, np.int32), np.zeros(len(best), np.int32)
    order = np.argsort(-size, kind="stable")
    sizes = size[order]
    for at in range(int(size.max(initial=0))):
        who = order[:np.searchsorted(-sizes, -at, "left")]
        cell, left = first[who] + at, size[who] - at
        here, source = best[cell], start[who] + at
        byte = data[source]
        ids, to = v.bytes_at[byte], cell + 1
        value = here + v.score[ids]
        better = value > best[to]
        best[to[better]], came[to[better]], length[to[better]] = value[better], ids[better], 1
        node, depth = np.zeros(len(who), np.int32), 0
        while len(node):
            next_ = v.base[node] + byte
            ok = v.check[next_] == node
            node, cell, here, source, left = next_[ok], cell[ok], here[ok], source[ok], left[ok]
            depth += 1
            ids = v.piece[node]
            ends = np.flatnonzero(ids >= 0)
            value, to = here[ends] + v.score[ids[ends]], cell[ends] + depth
            better = value > best[to]
            best[to[better]], came[to[better]], length[to[better]] = value[better], ids[ends][better], depth
            more = left > depth
            node, cell, here, source, left = node[more], cell[more], here[more], source[more], left[more]
            byte = data[source + depth]
    # Walk back from the ends of all spans together.
    who, cell, found = np.arange(len(size)), first + size, []
    while len(who):
        open_ = cell > first[who]
        who, cell = who[open_], cell[open_]
        found.append((who, came[cell]))
        cell = cell - length[cell]
    owner = np.concatenate([w for w, _ in found]) if found else np.zeros(0, int)
    ids = np.concatenate([i for _, i in found]) if found else np.zeros(0, np.int32)
    back = np.argsort(owner[::-1], kind="stable")
    return ids[::-1][back], np.bincount(owner, minlength=len(size))


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indices of all ranges (start, size), one after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


class Codec:
    """Encodes and decodes slices of texts; made once for each task from the vocabulary."""

    def __init__(self, v: Vocabulary):
        self.v = v
        used = np.zeros(256, bool)
        for id_ in v.piece[v.piece >= 0]:
            used[list(v.spelled[id_])] = True
        #: Bytes that no piece holds: a word ends before and after them.
        self.alone = ~used
        self.alone[128:] = False
        self.codes = byte_codes(np.zeros(256, bool), False)
        self.sizes = np.array([len(s) for s in v.spelled])
        self.letters = np.frombuffer(b"".join(v.spelled), np.uint8)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in order, and how many each text has.  A text starts as if a blank stood before it."""
        texts = len(offsets) - 1
        filled = offsets[1:] > offsets[:-1]
        size = np.diff(offsets) + filled
        to = np.concatenate(([0], np.cumsum(size)))
        marked = np.full(to[-1], BLANK, np.uint8)
        marked[np.arange(len(data)) + np.repeat(np.cumsum(filled), np.diff(offsets))] = data
        blank, alone = marked == BLANK, self.alone[marked]
        cut = np.zeros(len(marked), bool)
        # No piece has a blank after another character, so words end before their blanks.
        cut[1:] = (blank[1:] & ~blank[:-1]) | alone[1:] | alone[:-1]
        cut[to[:-1][filled]] = True
        start = np.flatnonzero(cut)
        if not len(start):
            return np.zeros(0, np.int32), np.zeros(texts, int)
        length = np.diff(np.append(start, len(marked)))
        _, one, word = np.unique(segment_hashes(marked, start, self.codes), return_index=True, return_inverse=True)
        ids, counts = search(self.v, marked, start[one], length[one])
        first = np.cumsum(counts) - counts
        per_word = counts[word]
        text = np.searchsorted(to, start, "right") - 1
        return ids[spread(first[word], per_word)], np.bincount(text, per_word, texts).astype(int)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes and offsets of the texts with these ids; the blank before each text goes."""
        sizes = self.sizes[ids]
        data = self.letters[spread(self.starts[ids], sizes)]
        ends = np.concatenate(([0], np.cumsum(sizes)))[np.concatenate(([0], np.cumsum(counts)))]
        keep = np.ones(len(data), bool)
        filled = ends[1:] > ends[:-1]
        keep[ends[:-1][filled]] = False
        return data[keep], np.concatenate(([0], np.cumsum(np.diff(ends) - filled)))


def encoded(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id``, ``ids`` (the piece ids), ``n_pieces`` and ``decoded``, the text read back from the ids.

    ``model`` is the path of a SentencePiece model on the driver.  A null text is
    encoded as an empty one, which has no pieces.  Repeated rows stay repeated; other
    columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(load_vocabulary(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(shared.value)
        for batch in slices(batches, limit=2 << 20):
            ids, counts = codec.encode(*text_buffer(batch.column("text")))
            text, offsets = codec.decode(ids, counts)
            decoded = pa.LargeStringArray.from_buffers(
                len(counts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(text)).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), int_lists(ids, counts), pa.array(counts.astype(np.int32)), decoded],
                ["doc_id", "ids", "n_pieces", "decoded"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(run, "doc_id long, ids array<int>, n_pieces int, decoded string"))
