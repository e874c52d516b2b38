"""Find stretches of words that repeat with a period, and keep only one period of each.

A run is a stretch that no neighbour extends without breaking its smallest period.  Each
run holds a Lyndon word as long as its period, for one of the two orders of the words, and
that word is the longest one that starts there.  So two candidates per place are enough.
Suffix trees of the words and of their reversal tell how far a candidate repeats to the
right and to the left: the common extension of two places is the depth of the lowest common
ancestor of their leaves, read in constant time from the Euler tour of the tree.

Most text holds no run.  Trees are only built for stretches where every word comes again
soon enough, which every run long enough to count is part of.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.llm.common import slices

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


class SuffixTree:
    """Ukkonen's suffix tree of a sequence of numbers from 0, closed by -1."""

    def __init__(self, values: list[int]):
        s = self.values = [*values, -1]
        n = len(s)
        # The edge to node k reads s[begin[k]:end[k]]; leaves end with the sequence.
        begin, end, link, children = [0], [0], [0], [{}]
        node = edge = along = waiting = 0
        for i, value in enumerate(s):
            made = 0
            waiting += 1
            while waiting:
                if not along:
                    edge = i
                child = children[node].get(s[edge])
                if child is None:
                    children[node][s[edge]] = len(begin)
                    upper = node
                else:
                    length = end[child] - begin[child]
                    if along >= length:
                        node, edge, along = child, edge + length, along - length
                        continue
                    at = begin[child] + along
                    if s[at] == value:
                        if made:
                            link[made] = node
                        along += 1
                        break
                    upper = len(begin)
                    children[node][s[edge]] = upper
                    begin.append(begin[child])
                    end.append(at)
                    link.append(0)
                    children.append({s[at]: child, value: upper + 1})
                    begin[child] = at
                begin.append(i)
                end.append(n)
                link.append(0)
                children.append(None)
                if made:
                    link[made] = upper
                made = upper if child is not None else 0
                waiting -= 1
                if node:
                    node = link[node]
                elif along:
                    along -= 1
                    edge = i - waiting + 1
        self.begin, self.end, self.children = begin, end, children

    def tour(self, ascending: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """Suffixes in the order of an Euler tour, and the depth of the lowest node on the way to each from the last one.

        Children follow the order of their first values, or the reverse; the closing
        -1 always comes first.
        """
        begin, end, children, n = self.begin, self.end, self.children, len(self.values)
        suffixes, lowest = [], []
        low, stack = 0, [(0, 0, -1)]
        while stack:
            node, depth, turn = stack.pop()
            if turn >= 0:
                low = turn
            depth += end[node] - begin[node]
            below = children[node]
            if below is None:
                suffixes.append(n - depth)
                lowest.append(low)
                continue
            # The last one pushed is visited first.
            order = sorted(below, reverse=ascending)
            if not ascending and order[0] == -1:
                order.append(order.pop(0))
            stack.extend((below[value], depth, depth) for value in order[:-1])
            stack.append((below[order[-1]], depth, -1))
        return np.array(suffixes), np.array(lowest)


def places(suffixes: np.ndarray) -> np.ndarray:
    out = np.empty(len(suffixes), np.int64)
    out[suffixes] = np.arange(len(suffixes))
    return out


class CommonExtensions:
    """Length of the longest common start of pairs of suffixes, each in constant time."""

    def __init__(self, suffixes: np.ndarray, lowest: np.ndarray):
        self.place = places(suffixes)
        self.least = [lowest.astype(np.int32)]
        width = 1
        while 2 * width <= len(lowest):
            last = self.least[-1]
            self.least.append(np.minimum(last[:-width], last[width:]))
            width *= 2

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For places ``a`` and ``b``, which differ in every pair."""
        a, b = self.place[a], self.place[b]
        first, last = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp(last - first)[1] - 1
        out = np.empty(len(a), np.int64)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.least[k][first[at]], self.least[k][last[at] - (1 << int(k))])
        return out


def lyndon_ends(place: np.ndarray) -> np.ndarray:
    """End of the longest Lyndon word from each place: where the next smaller suffix starts."""
    rank, n = place.tolist(), len(place) - 1
    ends = [0] * n
    for i in range(n - 1, -1, -1):
        j = i + 1
        while j < n and rank[j] > rank[i]:
            j = ends[j]
        ends[i] = j
    return np.array(ends, np.int64)


def runs(values: list[int], least_length: int, least_exponent: int) -> np.ndarray:
    """Start, length and period of each run with these least values, by start and then by period.

    ``least_length`` is in values, ``least_exponent`` in periods and at least 2.
    """
    n = len(values)
    tree = SuffixTree(values)
    tour = tree.tour()
    ahead = CommonExtensions(*tour)
    back = CommonExtensions(*SuffixTree(values[::-1]).tour())
    found = []
    for suffixes in (tour[0], tree.tour(ascending=False)[0]):
        start, end = np.arange(n), lyndon_ends(places(suffixes))
        period = end - start
        short = period * least_exponent <= n
        start, end, period = start[short], end[short], period[short]
        # The closing -1 stands at n, so both trees have one place more than there are values.
        left, right = back(n - start, n - end), ahead(start, end)
        found.append(np.stack([start - left, left + period + right, period], 1))
    found = np.concatenate(found)
    return np.unique(found[found[:, 1] >= np.maximum(least_length, least_exponent * found[:, 2])], axis=0)


def recurring_stretches(values: np.ndarray, texts: np.ndarray, least_length: int,
                        least_exponent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and reach of the stretches in which runs may start.

    ``texts`` has the number of the text of each value.  But for its last period, a run of
    period q holds only values that come again within q places.  These are at least
    ``least_exponent - 1`` periods in a row, so a stretch of m such values has no period
    over m / (least_exponent - 1).  Values that come again too late for their stretch are
    taken out until none is left.  A run ends within the ``reach`` of its stretch.
    """
    n, periods = len(values), least_exponent - 1
    order = np.lexsort((values, texts))
    gap = np.full(n, n + 1)
    again = (values[order[1:]] == values[order[:-1]]) & (texts[order[1:]] == texts[order[:-1]])
    gap[order[:-1][again]] = np.diff(order)[again]
    at = np.flatnonzero(gap <= n)
    least = -(-least_length * periods // least_exponent)
    while True:
        cut = np.flatnonzero((np.diff(at) > 1) | (np.diff(texts[at]) > 0)) + 1
        first = np.concatenate(([0], cut))
        size = np.diff(np.append(first, len(at)))
        sizes = np.repeat(size, size)
        stay = (gap[at] * periods <= sizes) & (sizes >= least)
        if stay.all():
            break
        at = at[stay]
    if not len(at):
        return (np.zeros(0, int),) * 3
    return at[first], at[first] + size, at[first] + size + size // periods


def text_runs(texts: list[list[bytes]], least_length: int, least_exponent: int) -> list[np.ndarray]:
    """The runs of each text, given as its words."""
    number = defaultdict(count().__next__).__getitem__
    values = np.fromiter((number(w) for words in texts for w in words), np.int64)
    sizes = np.array([len(words) for words in texts], int)
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(texts)), sizes)
    found = [[] for _ in texts]
    if len(values):
        for start, end, reach in zip(*recurring_stretches(values, owner, least_length, least_exponent)):
            text = owner[start]
            got = runs(values[start:min(reach, ends[text])].tolist(), least_length, least_exponent)
            # What starts after the stretch belongs to the next one.
            got = got[got[:, 0] < end - start]
            got[:, 0] += start - (ends[text] - sizes[text])
            found[text].append(got)
    return [np.concatenate(f) if f else np.zeros((0, 3), np.int64) for f in found]


def once(words: list[bytes], found: np.ndarray) -> bytes:
    """The words joined by blanks, with the first period of each run only."""
    if not len(found):
        return b" ".join(words)
    start, length, period = found.T
    inside = np.zeros(len(words) + 1, int)
    np.add.at(inside, start + period, 1)
    np.add.at(inside, start + length, -1)
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(inside)[:-1] == 0)])


def without_repetitions(docs: DataFrame, least_length: int = 6, least_exponent: int = 4) -> DataFrame:
    """``doc_id``, ``runs`` and ``text`` without the repeated periods.

    Words are parted by blanks, tabs and line ends, and the text returned has one blank
    between them.  A run counts with ``least_length`` words and ``least_exponent`` (2 or more) periods.
    ``runs`` has the number of its first word, its length and its period, ordered
    by start and then by period.  Words go if any run has them after its first period.  A null
    text has no words.  Repeated rows stay repeated; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            # Bytes are split at ASCII white space only.
            texts = [(t or "").encode().split() for t in batch.column("text").to_pylist()]
            found = text_runs(texts, least_length, least_exponent)
            start, length, period = np.concatenate(found).T
            offsets = np.concatenate(([0], np.cumsum([len(f) for f in found]))).astype(np.int32)
            rows = pa.StructArray.from_arrays([pa.array(start), pa.array(length), pa.array(period)],
                                              ["start", "length", "period"])
            kept = [once(words, f).decode() for words, f in zip(texts, found)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets), rows), pa.array(kept, pa.string())],
                ["doc_id", "runs", "text"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(run, f"doc_id long, runs {RUNS}, text string"))
