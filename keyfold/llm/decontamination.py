"""Find benchmark passages in documents by latent semantic retrieval.

The benchmark's passages become TF-IDF vectors, with document frequencies from the
whole corpus.  Each block of passages gets a latent space of its own by SVD, which
spans all of them, so that a verbatim copy is as close however large the benchmark is.
Windows of every document are projected into each space and compared by cosine.
Candidates are then checked word by word: the longest common subsequence must cover
most of the passage, and the passage's rarest words, its likely answer, must occur.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.llm.common import slices, stored, text_buffer
from keyfold.llm.textbytes import NON_ALNUM, Words, words

#: Hashed terms of the corpus-wide document frequencies.
TERM_BITS = 18
WINDOW, STEP = 32, 16
#: Passages that share a latent space, and bytes of passage indexes that a task holds at once.
BLOCK, INDEX_BYTES = 128, 64 << 20


def _terms(batch: pa.RecordBatch) -> Words:
    return words(*text_buffer(batch.column("text")), separators=NON_ALNUM, fold_case=True)


def term_frequencies(docs: DataFrame) -> np.ndarray:
    """Number of documents that hold each hashed term, and the number of documents last.

    Each task sends at most 2**18 counts, and so many reach the driver in all.
    """
    size = 1 << TERM_BITS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 1, np.int64)
        for batch in slices(batches):
            found = _terms(batch)
            key = np.sort(found.text.astype(np.int64) << TERM_BITS
                          | (found.hash >> np.uint64(64 - TERM_BITS)).astype(np.int64))
            key = key[np.concatenate(([True], key[1:] != key[:-1]))] if len(key) else key
            total[:size] += np.bincount(key & (size - 1), minlength=size)
            total[size] += batch.num_rows
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(total[at])], ["term", "n"])

    counts = (docs.select(F.col("text").cast("string")).mapInArrow(run, "term int, n long")
              .groupBy("term").agg(F.sum("n").alias("n"))).toPandas()
    out = np.zeros(size + 1)
    out[counts["term"]] = counts["n"]
    return out


@dataclass
class Passages:
    """A block of the benchmark, ready for search: ``vocabulary`` holds the sorted hashes of its
    terms, ``terms`` each passage's word hashes in order, ``answers`` its rarest ones, and
    ``basis`` the weighted latent vector of each term."""

    ids: list[int]
    terms: list[np.ndarray]
    answers: list[np.ndarray]
    vocabulary: np.ndarray
    basis: np.ndarray
    latent: np.ndarray


def indexed(ids: list[int], terms: list[np.ndarray], rarity: np.ndarray) -> Passages:
    """Index one block of passages, each with a word at least."""
    vocabulary = np.unique(np.concatenate(terms))
    weights = rarity[(vocabulary >> np.uint64(64 - TERM_BITS)).astype(int)]
    rows = np.zeros((len(terms), len(vocabulary)))
    for row, passage in zip(rows, terms):
        np.add.at(row, np.searchsorted(vocabulary, passage), 1)
    rows *= weights
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    _, values, vectors = np.linalg.svd(rows, full_matrices=False)
    basis = vectors[values > 1e-9 * values[0]].T
    latent = rows @ basis
    latent /= np.linalg.norm(latent, axis=1, keepdims=True)
    answers = []
    for row in rows:
        at = np.flatnonzero(row)
        answers.append(vocabulary[at[np.argsort(-weights[at], kind="stable")[:5]]])
    weighted = np.vstack((basis * weights[:, None], np.zeros((1, basis.shape[1]))))
    return Passages(ids, terms, answers, vocabulary, weighted.astype(np.float32), latent.astype(np.float32))


def passage_blocks(benchmark: DataFrame, rarity: Broadcast) -> DataFrame:
    """``passages``, the pickled index of each block, and its ``size`` in bytes."""
    items = stored(benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
                   .where("item_id IS NOT NULL AND text IS NOT NULL").distinct(), "passages")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block() -> pa.RecordBatch:
            data = pickle.dumps(indexed(ids[:BLOCK], terms[:BLOCK], rarity.value))
            del ids[:BLOCK], terms[:BLOCK]
            return pa.RecordBatch.from_arrays([pa.array([data], pa.binary()), pa.array([len(data)])], ["passages", "size"])

        ids, terms = [], []
        for batch in slices(batches):
            found = _terms(batch)
            bounds = np.searchsorted(found.text, np.arange(batch.num_rows + 1))
            for i, item in enumerate(batch.column("item_id").to_pylist()):
                if bounds[i] < bounds[i + 1]:
                    ids.append(item)
                    terms.append(found.hash[bounds[i]:bounds[i + 1]])
            while len(ids) >= BLOCK:
                yield block()
        if ids:
            yield block()

    return stored(items.repartition(1 + items.count() // (16 * BLOCK)).mapInArrow(run, "passages binary, size long")
                  .withColumn("block", F.monotonically_increasing_id()), "passage-blocks")


def common_subsequence(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence of two short sequences."""
    row = np.zeros(len(b) + 1, np.int32)
    for x in a:
        match = row[:-1] + (b == x)
        row[1:] = np.maximum.accumulate(np.maximum(match, row[1:]))
    return int(row[-1])


@dataclass
class Windows:
    """Overlapping windows over the words of many texts: first word, end, and norm of the TF-IDF
    vector; ``square`` is the squared weight of each word."""

    start: np.ndarray
    end: np.ndarray
    norm: np.ndarray
    square: np.ndarray


def windows(found: Words, rarity: np.ndarray) -> Windows:
    square = rarity[(found.hash >> np.uint64(64 - TERM_BITS)).astype(int)] ** 2
    total = np.concatenate(([0], np.cumsum(square)))
    # Windows start anew in each text; the last one of a text may be shorter.
    first = np.searchsorted(found.text, found.text, "left") if len(found) < 2 else np.maximum.accumulate(
        np.where(np.concatenate(([True], found.text[1:] != found.text[:-1])), np.arange(len(found)), 0))
    start = np.flatnonzero((np.arange(len(found)) - first) % STEP == 0)
    end = np.minimum(start + WINDOW, np.searchsorted(found.text, found.text[start], "right"))
    return Windows(start, end, np.sqrt(total[end] - total[start]), square)


def candidates(found: Words, cut: Windows, index: Passages, least_cosine: float) -> Iterator[tuple[int, int, float]]:
    """First word of each window close to a passage, the passage, and their cosine."""
    at = np.minimum(np.searchsorted(index.vocabulary, found.hash), len(index.vocabulary) - 1)
    shared = index.vocabulary[at] == found.hash
    common = np.concatenate(([0], np.cumsum(np.where(shared, cut.square, 0))))
    # No passage can be closer to a window than the share of its weight in known terms.
    near = np.sqrt(np.maximum(common[cut.end] - common[cut.start], 0)) >= least_cosine * cut.norm
    start, end, norm = cut.start[near], cut.end[near], cut.norm[near]
    row = np.where(shared, at, -1)
    for i in range(0, len(start), 4096):
        a, b = start[i:i + 4096], end[i:i + 4096]
        latent = np.zeros((len(a), index.basis.shape[1]), np.float32)
        for k in range(WINDOW):
            # The last row of the basis is zero, for words of no passage and windows that ended.
            latent += index.basis[np.where(a + k < b, row[np.minimum(a + k, len(row) - 1)], -1)]
        cosine = latent @ index.latent.T / norm[i:i + 4096, None]
        for w, k in zip(*np.nonzero(cosine >= least_cosine)):
            yield int(a[w]), int(k), float(cosine[w, k])


def found_in(docs: DataFrame, blocks: list[bytes], rarity: Broadcast, least_cosine: float, least_common: float,
             least_answers: float) -> DataFrame:
    """The rows of ``leaks`` for some blocks of passages, in one pass over the documents."""
    shared = docs.sparkSession.sparkContext.broadcast(blocks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexes = [pickle.loads(b) for b in shared.value]
        for batch in slices(batches):
            found, best = _terms(batch), {}
            if not len(found):
                continue
            cut, bounds = windows(found, rarity.value), np.searchsorted(found.text, np.arange(batch.num_rows + 1))
            ids = batch.column("doc_id").to_pylist()
            for index in indexes:
                for at, k, cosine in candidates(found, cut, index, least_cosine):
                    text, terms = int(found.text[at]), index.terms[k]
                    reach = len(terms) + len(terms) // 4
                    region = found.hash[max(bounds[text], at - reach):min(bounds[text + 1], at + WINDOW + reach)]
                    if (index.answers[k][:, None] == region).any(1).mean() < least_answers:
                        continue
                    common = max(common_subsequence(terms, region[i:i + reach + len(terms) // 4]) for i in range(
                        0, max(1, len(region) - len(terms) + 1), max(1, len(terms) // 4))) / len(terms)
                    if common >= least_common:
                        key = ids[text], index.ids[k]
                        old = best.get(key, (0.0, 0.0))
                        best[key] = max(old[0], cosine), max(old[1], common)
            yield pa.RecordBatch.from_pylist(
                [{"doc_id": d, "item_id": i, "cosine": c, "common": s} for (d, i), (c, s) in sorted(best.items())],
                pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("cosine", pa.float64()),
                           ("common", pa.float64())]))

    rows = stored(docs.mapInArrow(run, "doc_id long, item_id long, cosine double, common double"), "leaks")
    shared.destroy()
    return rows


def leaks(docs: DataFrame, benchmark: DataFrame, least_cosine: float = 0.4,
          least_common: float = 0.75, least_answers: float = 0.6) -> DataFrame:
    """``doc_id``, ``item_id``, ``cosine`` and ``common`` for each benchmark passage that a document holds.

    ``common`` is the share of the passage's words, in order, within a stretch of the
    document of 1.5 times its length.  One row stands for a document and passage, however
    often they meet; clean documents have none.  Rows without an id or a text, and
    passages without a word, match nothing.  Columns besides the ids and texts are ignored.
    A large benchmark takes several passes over the documents, each with as many blocks of
    passages as fit a fixed size.
    """
    frequency = term_frequencies(docs)
    rarity = docs.sparkSession.sparkContext.broadcast(np.log((frequency[-1] + 1) / (frequency[:-1] + 1)) + 0.1)
    blocks = passage_blocks(benchmark, rarity)
    passes, room = [[]], INDEX_BYTES
    for row in blocks.select("block", "size").orderBy("block").collect():
        if passes[-1] and row.size > room:
            passes.append([])
            room = INDEX_BYTES
        passes[-1].append(row.block)
        room -= row.size
    texts = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
             .where("doc_id IS NOT NULL AND text IS NOT NULL"))
    found = [found_in(texts, [bytes(r.passages) for r in blocks.where(F.col("block").isin(part)).collect()], rarity,
                      least_cosine, least_common, least_answers) for part in passes]
    return (reduce(DataFrame.unionAll, found)
            .groupBy("doc_id", "item_id").agg(F.max("cosine").alias("cosine"), F.max("common").alias("common")))
