"""Score documents with a hashed maximum-entropy language model.

The probability of a word has two factors: that of its class given the words before,
and that of the word within its class.  Frequent words and the end of a text are
classes of their own; all other words fall into classes by their last letters.  The
class factor is a softmax over hashed features of the context: the previous word, the
previous two words together, and the word before the previous one alone.  It is trained
by gradient steps whose sums Spark gathers from all tasks.  The factor within a class
comes from the word counts of all training texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.llm.common import added, slices, stored, text_buffer
from keyfold.llm.textbytes import mix, sums_by_text, words

#: Classes by word ending, frequent words with a class of their own, hashed buckets of each feature.
ENDINGS, FREQUENT, BUCKETS = 16, 31, 2048
END_CLASS = FREQUENT
CLASSES = FREQUENT + 1 + ENDINGS
FEATURES = 3
#: Words whose counts every task holds; the counts of all other words are joined.
COMMON = 1 << 16
END = np.uint64(1)
_LOWER = np.arange(256, dtype=np.int64)
_LOWER[65:91] += 32


@dataclass
class Tokens:
    """All tokens of a slice of texts: word hashes with an end after each text, and each text's first token."""

    hash: np.ndarray
    ending: np.ndarray
    bounds: np.ndarray


def tokens(batch: pa.RecordBatch) -> Tokens:
    data, offsets = text_buffer(batch.column("text"))
    found = words(data, offsets, fold_case=True)
    per_text = np.bincount(found.text, minlength=batch.num_rows)
    bounds = np.concatenate(([0], np.cumsum(per_text + 1)))
    hashes, ending = np.full(bounds[-1], END), np.zeros(bounds[-1], np.int64)
    place = np.arange(len(found)) + found.text
    hashes[place] = found.hash
    last = _LOWER[data[found.end - 1]]
    before = np.where(found.end - found.start > 1, _LOWER[data[np.maximum(found.end - 2, 0)]], 0)
    ending[place] = (31 * last + before) % ENDINGS
    return Tokens(hashes, ending, bounds)


def word_counts(texts: DataFrame) -> DataFrame:
    """``hash``, ``ending`` and ``n`` of every distinct word; the end of a text counts as a word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=16 << 20):
            found = tokens(batch)
            hashes, first, n = np.unique(found.hash, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(found.ending[first]),
                                              pa.array(n)], ["hash", "ending", "n"])

    return (texts.select("text").mapInArrow(run, "hash long, ending long, n long")
            .groupBy("hash").agg(F.min("ending").alias("ending"), F.sum("n").alias("n")))


@dataclass
class Model:
    """Sorted hashes of the common words with their counts and classes, word totals of each
    class, and the softmax weights: one row for each feature bucket, and the bias last."""

    hashes: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    total: np.ndarray
    distinct: np.ndarray
    weights: np.ndarray

    def look_up(self, found: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Class of each token, and its count; -1 for words that aren't common."""
        if not len(self.hashes):
            classes, counts = FREQUENT + 1 + found.ending, np.full(len(found.hash), -1)
        else:
            at = np.minimum(np.searchsorted(self.hashes, found.hash), len(self.hashes) - 1)
            common = self.hashes[at] == found.hash
            classes = np.where(common, self.classes[at], FREQUENT + 1 + found.ending)
            counts = np.where(common, self.counts[at], -1)
        classes[found.hash == END] = END_CLASS
        return classes, counts

    def log_softmax(self, rows: np.ndarray) -> np.ndarray:
        """Log probability of every class for contexts given by their weight rows."""
        value = self.weights[-1] + sum(self.weights[r] for r in rows)
        value -= value.max(1, keepdims=True)
        return value - np.log(np.exp(value).sum(1, keepdims=True))


def contexts(found: Tokens) -> np.ndarray:
    """Weight rows of each token's features (features by tokens)."""
    one, two = np.zeros_like(found.hash), np.zeros_like(found.hash)
    one[1:], two[2:] = found.hash[:-1], found.hash[:-2]
    first = found.bounds[:-1]
    one[first] = two[first] = 0
    second = first + 1
    two[second[second < found.bounds[1:]]] = 0
    kinds = (one, one * np.uint64(3) + two, two)
    return np.stack([(mix(k + np.uint64(i + 1)) % np.uint64(BUCKETS)).astype(np.int64) + i * BUCKETS
                     for i, k in enumerate(kinds)])


def _gradient_step(texts: DataFrame, model: Model, rate: float) -> None:
    """Move the weights by the difference of observed and expected class counts over all ``texts``."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        size = FEATURES * BUCKETS
        seen, expected = np.zeros((size, CLASSES)), np.zeros((size, CLASSES))
        for batch in slices(batches, limit=1 << 20):
            found = tokens(batch)
            classes, rows = m.look_up(found)[0], contexts(found)
            for i in range(0, len(classes), 1 << 15):
                part = rows[:, i:i + (1 << 15)]
                chance = np.exp(m.log_softmax(part)).T.copy()
                for k in range(FEATURES):
                    own, low = part[k] - k * BUCKETS, k * BUCKETS
                    seen[low:low + BUCKETS] += np.bincount(
                        own * CLASSES + classes[i:i + (1 << 15)], minlength=BUCKETS * CLASSES).reshape(BUCKETS, CLASSES)
                    for c in range(CLASSES):
                        expected[low:low + BUCKETS, c] += np.bincount(own, chance[c], BUCKETS)
        at = np.flatnonzero(seen.any(1))
        both = np.hstack((seen[at], expected[at])).ravel()
        yield pa.RecordBatch.from_arrays(
            [pa.array(at.astype(np.int32)),
             pa.ListArray.from_arrays(pa.array(np.arange(0, len(both) + 1, 2 * CLASSES, dtype=np.int32)), pa.array(both))],
            ["column", "sums"])

    sums = (texts.select("text").mapInArrow(run, "column int, sums array<double>").repartition("column")
            .mapInArrow(added, "column int, sums array<double>").toPandas())
    if len(sums):
        both = np.stack(sums["sums"])
        seen, expected = both[:, :CLASSES], both[:, CLASSES:]
        # The expected counts bound the curvature, so the step fits rare and frequent features alike.
        model.weights[sums["column"]] += (rate * (seen - expected) / (np.maximum(seen, expected) + 5)).astype(np.float32)
    shared.unpersist()


def train(texts: DataFrame, counts: DataFrame, steps: int = 3, rate: float = 0.6) -> Model:
    """Fit the model on ``texts``; each of the ``steps`` sees another part of them, all together the whole."""
    common = counts.orderBy(F.desc("n"), "hash").limit(COMMON).toPandas()
    hashes = common["hash"].to_numpy(np.int64).view(np.uint64)
    classes = FREQUENT + 1 + common["ending"].to_numpy(np.int64)
    frequent = np.flatnonzero(hashes != END)[:FREQUENT]
    classes[frequent] = np.arange(len(frequent))
    classes[hashes == END] = END_CLASS
    total, distinct = np.zeros(CLASSES), np.zeros(CLASSES)
    own = [int(h) for h in hashes[np.append(frequent, np.flatnonzero(hashes == END)).astype(int)].view(np.int64)]
    for row in (counts.where(~F.col("hash").isin(own)).groupBy("ending")
                .agg(F.sum("n").alias("n"), F.count("*").alias("distinct")).collect()):
        total[FREQUENT + 1 + row.ending], distinct[FREQUENT + 1 + row.ending] = row.n, row.distinct
    alone = classes <= END_CLASS
    total[classes[alone]] = common["n"].to_numpy()[alone]
    weights = np.zeros((FEATURES * BUCKETS + 1, CLASSES), np.float32)
    weights[-1] = np.log(total + 1) - np.log((total + 1).sum())
    order = np.argsort(hashes)
    model = Model(hashes[order], common["n"].to_numpy(np.int64)[order], classes[order], total, distinct, weights)
    for step in range(steps):
        _gradient_step(texts.where(F.pmod(F.xxhash64("text"), F.lit(steps)) == step), model, rate)
    return model


def scored(docs: DataFrame, held_out: str) -> DataFrame:
    """Score every document; those where the boolean column ``held_out`` is true don't train the model.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens that the training
    texts have), ``train_tokens``, ``base_score`` (log10 probability under smoothed word
    counts) and ``score`` (log10 probability under the model).  Words are lower-cased in
    A-Z, and the end of a text is a token, so null and empty texts have one.  Repeated
    rows stay repeated and count each time; other columns are ignored.
    """
    spark = docs.sparkSession
    given = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col(held_out), F.lit(False)).alias("held_out"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    texts = given.where("NOT held_out")
    counts = stored(word_counts(texts), "word-counts")
    n, v = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    shared = spark.sparkContext.broadcast(train(texts, counts))
    floor = np.log10(n + 0.5 * (v + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        # Share of a word in its class; a class of one word leaves nothing to choose.
        room = np.log10(model.total + 0.5 * (model.distinct + 1))
        for batch in slices(batches, limit=1 << 20):
            found = tokens(batch)
            (classes, count), rows = model.look_up(found), contexts(found)
            common, shared_class = count >= 0, classes > END_CLASS
            # The end counts as unseen, not as rare, when there was no training text.
            common |= found.hash == END
            own = np.log10(np.maximum(count, 0) + 0.5)
            logs = np.concatenate([np.take_along_axis(
                model.log_softmax(rows[:, i:i + (1 << 15)]), classes[i:i + (1 << 15), None], 1)[:, 0]
                for i in range(0, len(classes), 1 << 15)]) / np.log(10)
            score = logs + np.where(shared_class, np.where(common, own, 0) - room[classes], 0)
            rare = np.flatnonzero(~common)
            text = np.searchsorted(found.bounds, rare, "right") - 1
            lists = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32)),
                pa.array(found.hash[rare].view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(np.diff(found.bounds)),
                 pa.array(sums_by_text(count > 0, found.bounds)),
                 pa.array(sums_by_text(np.where(common, own, 0.0), found.bounds) - np.diff(found.bounds) * floor),
                 pa.array(sums_by_text(score, found.bounds)), lists],
                ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score", "rare"])

    part = stored(given.mapInArrow(
        run, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double, "
             "rare array<long>").withColumn("row", F.monotonically_increasing_id()), "common-scores")
    # Counts of the remaining words come by a join; words without a count have been left out of the training.
    rare = (part.select("row", F.explode("rare").alias("hash")).join(counts, "hash", "left").groupBy("row")
            .agg(F.count("n").alias("more_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("more")))
    more = F.coalesce("more", F.lit(0.0))
    return part.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"), (F.col("base_score") + more).alias("base_score"),
        (F.col("score") + more).alias("score"))
