"""Quality rules for documents: simple counts, and the perplexity of an n-gram model.

The model has n-grams of five UTF-8 bytes, with modified Kneser-Ney smoothing.  It tells all
bytes apart, so case, punctuation and script count.  An n-gram is one number, and the
model has an entry for each different one, far fewer than there are words in a large
corpus.  Spark counts the n-grams of all documents.  Documents whose perplexity lies far outside the usual
range of their language are rejected: too high for noise, too low for repetition.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.llm.common import slices, stored, text_buffer
from keyfold.llm.textbytes import SPACE, chain, lines, mix, repeated, sums_by_text, words

ORDER, BITS = 5, 8
SYMBOLS = b"#*$%&|<>"
#: Texts shorter than this, in characters, get a wider perplexity band.
USUAL_CHARS = 1500


_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


def ngrams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The n-gram that ends at each byte; blanks stand before each text."""
    symbol = data.astype(np.uint64)
    code = symbol.copy()
    for k in range(1, ORDER):
        code[k:] |= symbol[:-k] << np.uint64(BITS * k)
    begins, ends = offsets[:-1], offsets[1:]
    for k in range(ORDER - 1):
        code[(begins + k)[begins + k < ends]] &= np.uint64((1 << BITS * (k + 1)) - 1)
    return code


def _totals(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(codes, kind="stable")
    codes = codes[order]
    first = np.flatnonzero(np.concatenate(([True], codes[1:] != codes[:-1]))) if len(codes) else np.zeros(0, int)
    return codes[first], np.add.reduceat(counts[order], first) if len(first) else counts[:0]


def ngram_counts(docs: DataFrame) -> DataFrame:
    """``code`` and ``n``: how often each n-gram occurs in all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in slices(batches, limit=2 << 20):
            found = np.sort(ngrams(*text_buffer(batch.column("text"))))
            first = np.flatnonzero(np.concatenate(([True], found[1:] != found[:-1]))) if len(found) else []
            codes, counts = _totals(np.concatenate((codes, found[first])),
                                    np.concatenate((counts, np.diff(np.append(first, len(found))).astype(np.int64))))
        yield pa.RecordBatch.from_arrays([pa.array(codes.astype(np.int64)), pa.array(counts)], ["code", "n"])

    return (docs.select(F.col("text").cast("string")).mapInArrow(run, "code long, n long")
            .groupBy("code").agg(F.sum("n").alias("n")))


@dataclass
class KneserNey:
    """For each order: sorted n-grams, their log probabilities, the contexts and their back-off weights."""

    grams: list[np.ndarray]
    logs: list[np.ndarray]
    contexts: list[np.ndarray]
    backoffs: list[np.ndarray]

    def log_probability(self, codes: np.ndarray) -> np.ndarray:
        """Natural log of the probability of each n-gram's last symbol given the ones before."""
        out, left = np.zeros(len(codes), np.float32), np.arange(len(codes))
        for order in range(ORDER, 0, -1):
            i = order - 1
            part = codes[left] & np.uint64((1 << BITS * order) - 1)
            at = np.minimum(np.searchsorted(self.grams[i], part), len(self.grams[i]) - 1)
            seen = self.grams[i][at] == part
            out[left[seen]] += self.logs[i][at[seen]]
            left, context = left[~seen], part[~seen] >> np.uint64(BITS)
            if not len(left):
                break
            at = np.minimum(np.searchsorted(self.contexts[i], context), len(self.contexts[i]) - 1)
            known = self.contexts[i][at] == context
            out[left[known]] += self.backoffs[i][at[known]]
        out[left] -= np.float32(BITS * np.log(2))
        return out


def discounts(counts: np.ndarray) -> np.ndarray:
    """Modified Kneser-Ney discounts for counts of 0, 1, 2, and 3 or more."""
    n1, n2, n3, n4 = (float((counts == k).sum()) for k in range(1, 5))
    if not (n1 and n2 and n3):
        return np.array([0, 0.5, 0.5, 0.5])
    y = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0, [0, 0.99, 1.99, 2.99])


def kneser_ney(codes: np.ndarray, counts: np.ndarray) -> KneserNey:
    """Estimate the model from the counts of all n-grams of the highest order."""
    levels = [_totals(codes.astype(np.uint64), counts)]
    for order in range(ORDER - 1, 0, -1):
        longer = levels[0][0]
        # Lower orders count the different symbols before an n-gram, not its occurrences.
        levels.insert(0, _totals(longer & np.uint64((1 << BITS * order) - 1), np.ones(len(longer), np.int64)))
    model, lower = KneserNey([], [], [], []), None
    for grams, n in levels:
        contexts, context = np.unique(grams >> np.uint64(BITS), return_inverse=True)
        total = np.bincount(context, n)
        cut = discounts(n)[np.minimum(n, 3)]
        backoff = np.bincount(context, cut) / total
        if lower is None:
            below = np.full(len(grams), 1 / (1 << BITS))
        else:
            shorter = grams & np.uint64((1 << BITS * len(model.grams)) - 1)
            below = lower[np.searchsorted(model.grams[-1], shorter)]
        lower = (n - cut) / total[context] + backoff[context] * below
        model.grams.append(grams)
        model.logs.append(np.log(lower).astype(np.float32))
        model.contexts.append(contexts)
        model.backoffs.append(np.log(np.maximum(backoff, 1e-9)).astype(np.float32))
    return model


def measures(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Counts of words, their characters, symbols, repeated lines and words in repeated five-word runs."""
    found = words(data, offsets)
    texts = len(offsets) - 1
    by_text = np.concatenate(([0], np.cumsum(np.bincount(found.text, minlength=texts)))).astype(int)
    inside = ~SPACE[data]
    salt = mix(np.arange(1, texts + 1, dtype=np.uint64))

    text, start, line = lines(data, offsets)
    first_word = np.searchsorted(found.start, np.append(start, len(data)))
    filled = first_word[1:] > first_word[:-1]
    key, owner = line[filled] ^ salt[text[filled]], text[filled]
    distinct = np.unique(key, return_index=True)[1]
    copies = np.bincount(owner, minlength=texts) - np.bincount(owner[distinct], minlength=texts)

    run = chain(found.hash, 5)
    whole = found.text[:len(run)] == found.text[4:] if len(run) else np.zeros(0, bool)
    at = np.flatnonzero(whole)
    at = at[repeated(run[at] ^ salt[found.text[at]])]
    edge = np.zeros(len(found) + 1, np.int32)
    np.add.at(edge, at, 1)
    np.add.at(edge, at + 5, -1)
    covered = np.cumsum(edge[:-1]) > 0
    return {"n_words": np.diff(by_text), "word_chars": sums_by_text(inside & ((data & 0xC0) != 0x80), offsets),
            "n_symbols": sums_by_text(_SYMBOL[data], offsets), "n_dup_lines": copies,
            "n_repeat_words": sums_by_text(covered, by_text)}


def judged(docs: DataFrame, spread: float = 1.5, least_words: int = 10, most_repeated: int = 20) -> DataFrame:
    """Measures and verdict for every document.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``log_perplexity`` (natural log, for each byte;
    null without words) and ``kept``.  The base rules fail texts of fewer than
    ``least_words`` words or with over ``most_repeated`` percent of their words in
    repeated runs.  Others are kept if their log perplexity lies within ``spread``
    interquartile ranges of the middle half of their language; texts shorter than
    1500 characters get more room.  Rows without a ``lang``
    form a group of their own, as do null and empty texts' rows, which always fail.
    Repeated rows stay repeated; other columns are ignored.
    """
    given = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                        (F.col("lang") if "lang" in docs.columns else F.lit(None)).cast("string").alias("lang"))
    counts = ngram_counts(given).toArrow()
    model = docs.sparkSession.sparkContext.broadcast(kneser_ney(counts["code"].to_numpy(), counts["n"].to_numpy()))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=2 << 20):
            data, offsets = text_buffer(batch.column("text"))
            found = measures(data, offsets)
            # Each different n-gram is looked up once.
            codes, back = np.unique(ngrams(data, offsets), return_inverse=True)
            logs = model.value.log_probability(codes)[back] if len(data) else np.zeros(0, np.float32)
            mean = -sums_by_text(logs, offsets) / np.maximum(np.diff(offsets), 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("lang"), *(pa.array(found[n].astype(np.int64)) for n in names),
                 pa.array(mean, mask=found["n_words"] == 0)], ["doc_id", "lang", *names, "log_perplexity"])

    scored = stored(given.mapInArrow(
        run, f"doc_id long, lang string, {', '.join(f'{n} long' for n in names)}, log_perplexity double")
        .withColumn("base_failed", (F.col("n_words") < least_words)
                    | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))), "quality")
    band = (scored.where("NOT base_failed").groupBy("lang")
            .agg(F.percentile_approx("log_perplexity", [0.25, 0.75], 10_000).alias("middle"))
            .select(F.col("lang").alias("of"), F.col("middle")[0].alias("low"), F.col("middle")[1].alias("high")))
    # The mean over a short text varies more, by the root of its length.
    room = (spread * F.greatest(F.col("high") - F.col("low"), F.lit(0.01))
            * F.greatest(F.lit(1.0), F.sqrt(F.lit(USUAL_CHARS) / F.greatest("word_chars", F.lit(1)))))
    inside = F.col("log_perplexity").between(F.col("low") - room, F.col("high") + room)
    return (scored.join(band, F.col("lang").eqNullSafe(F.col("of")), "left")
            .select("doc_id", *names, "base_failed", "log_perplexity",
                    (~F.col("base_failed") & F.coalesce(inside, F.lit(False))).alias("kept")))
