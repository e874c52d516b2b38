"""Store token ids in ORC files ordered by document, and read them back.

The integer columns are run-length encoded.  Every stripe carries row indexes and a
Bloom filter on ``doc_id``, so a read for some documents skips the other stripes,
and a full read spreads over all stripes.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyfold.llm.common import slices, stored

#: Words whose ids a worker remembers, and words given to the tokenizer at once.
REMEMBERED, AT_ONCE = 400_000, 20_000
#: A run of Latin letters and the marks that close it; the tokenizer splits between them.
PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")


class WordEncoder:
    """Ids of whole texts from a tokenizer that drops white space and splits there.

    Such a tokenizer gives a text the ids of its words, one after the other, so
    each word needs to be encoded only once while it is remembered.  Plain words are put
    together from lower-case letters and closing marks, which many words share; those go
    straight to the tokenizer's model.  The tokenizer must fold case and part letters from marks.
    """

    def __init__(self, specification: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(specification)
        self.model = self.tokenizer.model
        self.known: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {"": b""}
        # The characters that the model reads in place of each Latin one.
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.read_as = {c: as_bytes.pre_tokenize_str(chr(c))[0][0] for c in range(ord("!"), 256)}

    def _part(self, part: str) -> bytes:
        ids = self.parts.get(part)
        if ids is None:
            ids = array("I", [t.id for t in self.model.tokenize(part.translate(self.read_as))]).tobytes()
            self.parts[part] = ids
        return ids

    def _learn(self, words: list[str]) -> None:
        starts = np.cumsum([0, *(len(w) + 1 for w in words)])
        found = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        ids = np.array(found.ids, "<u4").tobytes()
        begins = np.array([a for a, _ in found.offsets])
        cuts = (4 * np.searchsorted(begins, starts)).tolist()
        self.known.update((w, ids[a:b]) for w, a, b in zip(words, cuts, cuts[1:]))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each text."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        if len(self.parts) > REMEMBERED:
            self.parts = {"": b""}
        split = [t.replace("\n", " ").split(" ") for t in texts]
        new = []
        for word in set().union(*split).difference(self.known):
            plain = PLAIN.fullmatch(word)
            if plain:
                self.known[word] = self._part(plain[1].lower()) + self._part(plain[2])
            else:
                new.append(word)
        for i in range(0, len(new), AT_ONCE):
            self._learn(new[i:i + AT_ONCE])
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


@lru_cache(maxsize=1)
def _encoder(specification: str) -> WordEncoder:
    """Kept by the worker, so that its next task finds the words of the last one."""
    return WordEncoder(specification)


def write_token_ids(docs: DataFrame, tokenizer: str, path: str, end_id: int = 2) -> None:
    """Encode every text and write ``doc_id`` and ``ids`` to ORC files in ascending ``doc_id`` order.

    ``tokenizer`` is the path, on the driver, of a tokenizer file whose pre-tokenizer
    drops white space.  ``end_id`` closes each document.  A null text has only the end id.
    """
    with open(tokenizer, encoding="utf-8") as f:
        specification = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(specification.value)
        for batch in slices(batches, limit=1 << 20):
            parts = [p + end for p in encoder.encode([t or "" for t in batch.column("text").to_pylist()])]
            offsets = np.cumsum([0, *map(len, parts)]) // 4
            ids = pa.Array.from_buffers(pa.int32(), int(offsets[-1]), [None, pa.py_buffer(b"".join(parts))])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), ids)],
                ["doc_id", "ids"])

    (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(run, "doc_id long, ids array<int>")
     .write.option("orc.bloom.filter.columns", "doc_id").option("orc.bloom.filter.fpp", 0.01)
     .option("orc.stripe.size", 32 << 20).option("orc.row.index.stride", 10_000)
     .option("compression", "zstd").orc(path))


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id`` and ``ids``; filters on ``doc_id`` skip stripes by their indexes and Bloom filters."""
    return spark.read.schema("doc_id long, ids array<int>").orc(path)


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of every stored document.

    ``start`` counts the ids of all documents before it.  Each file gets the total of
    the files before it, and each document the total of those before it in its file.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            offsets = lists.offsets.to_numpy()
            raw = memoryview(lists.values.to_numpy().astype("<i4", copy=False)).cast("B")
            sums = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("file"), batch.column("doc_id"), pa.array(np.diff(offsets).astype(np.int64)),
                 pa.array(sums, pa.int64())], ["file", "doc_id", "n_tokens", "ids_crc32"])

    rows = stored(read_token_ids(spark, path).select(F.col("_metadata.file_name").alias("file"), "doc_id", "ids")
                  .mapInArrow(run, "file string, doc_id long, n_tokens long, ids_crc32 long"), "token-index")
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("total"), F.min("doc_id").alias("first_id"))
    before = Window.orderBy(F.col("first_id").asc_nulls_first())
    files = files.select("file", (F.sum("total").over(before) - F.col("total")).alias("file_start"))
    within = (Window.partitionBy("file").orderBy(F.col("doc_id").asc_nulls_first(), "n_tokens", "ids_crc32")
              .rowsBetween(Window.unboundedPreceding, 0))
    placed = rows.withColumn("end", F.sum("n_tokens").over(within))
    return placed.join(files, "file").select(
        "doc_id", (F.col("file_start") + F.col("end") - F.col("n_tokens")).alias("start"), "n_tokens", "ids_crc32")
