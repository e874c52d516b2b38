"""Ready-made corpus jobs over a data folder; each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm import (byte_pairs, decontamination, language, maxent, pieces, pseudonyms, quality, secrets, simhash, templates,
                         token_files)
from keyfold.llm.common import read_table
from keyfold.session import run_dir


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def remainder(doc_id: Column, by: int) -> Column:
    """CRC-32 of the id as text, modulo ``by``: a fixed split into folds."""
    return F.crc32(doc_id.cast("string").cast("binary")) % by


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, perplexity and keep-or-reject verdict for every document."""
    return quality.judged(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, literally or paraphrased."""
    return decontamination.leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle=3, distance=2)
    return found.select("doc_id", simhash.hex_digits("fingerprint").alias("fingerprint"), "component_id")


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to ORC files, and report each document's place as read back."""
    path = run_dir(spark, "token-ids")
    token_files.write_token_ids(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), path)
    return token_files.token_index(spark, path)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of secrets in every document."""
    found = secrets.secret_spans(read_table(spark, data_dir, "documents"))
    counts = [_count(kind) for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(secrets.joined(F.col("known")), 256).alias("base_sha256"),
                        secrets.joined(F.col("spans")).alias("spans"))


def _count(kind: str) -> Column:
    return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out of the training."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", remainder(F.col("doc_id"), 4) == 2)
    model = language.train(docs.where("NOT held_out"))
    return language.identified(docs.select("doc_id", "held_out", "text"), model).drop("text")


def line_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the lines that an earlier document has."""
    return templates.without_recurring_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id", "text", "n_dropped")


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, and the text decoded from them."""
    return pieces.encoded(read_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text with personal data replaced by pseudonyms of the same format.

    PSEUDONYM_KEY holds the key.  Without it a random key is drawn, so that pseudonyms link
    the documents of this run only.
    """
    return pseudonyms.pseudonymised(read_table(spark, data_dir, "documents"),
                                    os.environ.get("PSEUDONYM_KEY") or os.urandom(32).hex())


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document; a fifth of the documents is held out of the training."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", remainder(F.col("doc_id"), 5) == 1)
    return maxent.scored(docs, "held_out")


def byte_pair_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's byte-pair ids, and a digest of the bytes decoded from them."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    found = byte_pairs.decoded(byte_pairs.encoded(read_table(spark, data_dir, "documents"), ranks), ranks)
    return found.mapInArrow(_digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("ids")
        offsets = lists.offsets.to_numpy()
        raw = memoryview(lists.values.to_numpy().astype("<u4", copy=False)).cast("B")
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([b - a for a, b in zip(offsets, offsets[1:])], pa.int64()),
             pa.array([hashlib.sha256(raw[4 * a:4 * b]).hexdigest() for a, b in zip(offsets, offsets[1:])], pa.string()),
             pa.array([hashlib.sha256(b.as_buffer()).hexdigest() for b in batch.column("bytes")], pa.string())],
            ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
