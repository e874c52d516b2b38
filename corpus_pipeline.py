"""Prepare the documents of a data folder for training, stage by stage.

Each stage is a function (spark, docs, data_dir) that works on what the one before
it kept.  ``run`` applies all stages to the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm import decontamination, language, pieces, simhash, templates
from keyfold.llm.common import read_table, stored
from keyfold.llm.queries import tokenizer_file


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose language is recognised; texts without a letter and ambiguous ones go."""
    found = language.identified(docs, language.train(docs))
    return found.where(f"lang_pred <> '{language.UNKNOWN}' AND NOT ambiguous").select(*docs.columns)


def without_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that an earlier document has; ``n_chars`` follows the text."""
    kept = templates.without_recurring_lines(docs)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.when(F.col("n_dropped") > 0, F.length("text").cast("long"))
                               .otherwise(F.col("n_chars")))
    return kept.select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group, once; rows without an id all stay."""
    groups = simhash.near_duplicates(docs, shingle=3, distance=2)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    return docs.where("doc_id IS NOT NULL").join(first.hint("merge"), "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionByName(
        docs.where("doc_id IS NULL")).select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    found = decontamination.leaks(docs, read_table(spark, data_dir, "benchmark"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of every document, with the text decoded from them."""
    return pieces.encoded(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("language", known_language),
    ("line deduplication", without_boilerplate),
    ("near duplicates", one_of_each_group),
    ("decontamination", without_benchmark),
    ("piece encoding", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's rows are stored for the next."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
