"""Language identification with error-correcting output codes.

Every language gets a codeword.  One binary classifier for each bit separates the
languages whose codeword has that bit from the others, by hashed letter trigrams.
A text takes the language whose codeword costs the least logistic loss over all
bits; close runners-up flag it as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.llm.common import slices, text_buffer
from keyfold.llm.textbytes import sums_by_text

UNKNOWN = "und"
BUCKETS = 1 << 16


def _letters() -> np.ndarray:
    """Symbol of each byte: 1-26 for letters in either case, 0 for other ASCII, the rest by value."""
    out = np.zeros(256, np.uint32)
    out[65:91] = out[97:123] = np.arange(1, 27)
    out[128:] = np.arange(128, 256)
    return out


LETTERS = _letters()


def trigrams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Bucket of the trigram that ends at each byte; the first ones of a text start at a word's border."""
    symbol = LETTERS[data]
    one, two = np.zeros_like(symbol), np.zeros_like(symbol)
    one[1:], two[2:] = symbol[:-1], symbol[:-2]
    begins = offsets[:-1][offsets[:-1] < offsets[1:]]
    one[begins] = two[begins] = 0
    two[np.minimum(begins + 1, max(len(two) - 1, 0))] = 0
    return (((two << 16 | one << 8 | symbol) * np.uint32(2654435761)) >> np.uint32(16)).astype(np.int64)


def trigram_counts(labelled: DataFrame) -> DataFrame:
    """``lang``, ``bucket`` and ``n``: how often each hashed trigram occurs in the texts of each language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in slices(batches):
            data, offsets = text_buffer(batch.column("text"))
            codes = trigrams(data, offsets)
            names = batch.column("lang").dictionary_encode()
            which = np.repeat(names.indices.to_numpy(), np.diff(offsets))
            for i, name in enumerate(names.dictionary.to_pylist()):
                counts = np.bincount(codes[which == i], minlength=BUCKETS)
                totals[name] = totals.get(name, 0) + counts
        for name, counts in totals.items():
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.repeat(name, len(at)), pa.array(at.astype(np.int32)),
                                              pa.array(counts[at])], ["lang", "bucket", "n"])

    return (labelled.mapInArrow(run, "lang string, bucket int, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")))


def codewords(languages: int) -> np.ndarray:
    """A codeword of +1 and -1 for each language, as far apart as a fixed number of draws finds them."""
    if languages < 2:
        return np.ones((languages, 1), np.int8)
    bits = max(7, 4 * int(np.ceil(np.log2(languages))) - 1)
    draw, best, most = np.random.default_rng(11), None, -1
    for _ in range(400):
        # Each bit splits the languages into two halves.
        half = np.arange(languages) % 2
        code = np.stack([draw.permutation(half) for _ in range(bits)], 1) * 2 - 1
        apart = (code[:, None] != code[None]).sum(2) + bits * np.eye(languages, dtype=int)
        if apart.min() > most:
            best, most = code.astype(np.int8), apart.min()
    return best


@dataclass
class Model:
    """``weights`` has a row of bucket weights for each bit of the ``codes``."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray

    def predict(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index of the best language, its share against the others (0 to 1), and the lead over the second."""
        codes = trigrams(data, offsets)
        n = np.maximum(sums_by_text(LETTERS[data] > 0, offsets), 1)
        margin = np.stack([sums_by_text(w[codes], offsets) / np.sqrt(n) for w in self.weights], 1)
        loss = np.stack([np.logaddexp(0, -margin * code).sum(1) for code in self.codes], 1)
        chance = np.exp(loss.min(1, keepdims=True) - loss)
        chance /= chance.sum(1, keepdims=True)
        best = loss.argmin(1)
        ranked = np.sort(chance, 1)
        lead = ranked[:, -1] - (ranked[:, -2] if len(self.languages) > 1 else 0)
        return best, ranked[:, -1], lead


def train(labelled: DataFrame) -> Model:
    """Fit the classifiers on all rows of ``labelled`` that have a ``text`` and a ``lang``.

    Spark counts the trigrams; the driver gets at most 65536 counts for each language.
    """
    counts = trigram_counts(labelled.select(F.col("text").cast("string"), F.col("lang").cast("string"))
                            .where("text IS NOT NULL AND lang IS NOT NULL")).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.full((len(languages), BUCKETS), 0.5)
    np.add.at(table, (np.searchsorted(languages, counts["lang"]) if languages else [], counts["bucket"]), counts["n"])
    # A trigram of word borders alone says nothing of the language.
    table[:, 0] = 0.5
    share = table / table.sum(1, keepdims=True)
    codes = codewords(len(languages))
    weights = [np.log(share[c > 0].mean(0)) - np.log(share[c <= 0].mean(0)) if (c <= 0).any() else np.zeros(BUCKETS)
               for c in codes.T]
    return Model(languages, codes, np.array(weights, np.float32))


def identified(docs: DataFrame, model: Model, least_lead: float = 0.2) -> DataFrame:
    """All columns of ``docs`` with ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``.

    A text that is null or has no letter gets ``und`` with score 0; so does every
    text when no language was learned.  Existing columns of these three names are
    replaced.  Repeated rows stay repeated.
    """
    names = ("lang_pred", "score", "ambiguous")
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)
    keep = docs.drop(*names)
    columns = [c for c in keep.columns if c != "text"]
    # The text column is named apart from the row, whose columns may have any type and name.
    given = keep.select(F.struct("*").alias("row"), F.col("text").cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in slices(batches, limit=1 << 20):
            data, offsets = text_buffer(batch.column("text"))
            lettered = _has_letter(batch.column("text"), data, offsets)
            if known.languages:
                best, score, lead = known.predict(data, offsets)
            else:
                best, score, lead = np.zeros(len(lettered), int), np.zeros(len(lettered)), np.ones(len(lettered))
                lettered[:] = False
            label = [known.languages[b] if ok else UNKNOWN for b, ok in zip(best, lettered)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(label, pa.string()), pa.array(np.where(lettered, score, 0.0)),
                 pa.array(lettered & (lead < least_lead))], ["row", *names])

    kind = given.select("row").schema["row"].dataType.simpleString()
    found = given.mapInArrow(run, f"row {kind}, lang_pred string, score double, ambiguous boolean")
    return found.select(*(F.col(f"row.`{c}`").alias(c) for c in keep.columns), *names) if columns else found.select(*names)


def _has_letter(text: pa.Array, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    ascii_letters = sums_by_text((LETTERS[data] > 0) & (data < 128), offsets) > 0
    for i in np.flatnonzero(~ascii_letters & (offsets[1:] > offsets[:-1])):
        ascii_letters[i] = any(c.isalpha() for c in text[int(i)].as_py() or "")
    return ascii_letters
