"""Prepare documents for training, in stages that each read what the one before wrote.

Every stage takes ``(spark, docs, folder)`` and returns a DataFrame; all but the last return
documents. ``run`` applies them in order to the folder's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termdesk.llm import decontamination, line_chunks, near_duplicates, packing, rules, tables


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are mostly boilerplate, repeat themselves or are very short."""
    return rules.keep_content(docs, tables.read(spark, folder, "labels"))


def line_deduplication(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages that earlier documents have; drop documents of which nothing is left."""
    removed = "_chunks_removed"
    cleaned = line_chunks.remove_repeated_chunks(docs, removed)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.where((F.col(removed) == 0) | F.col("text").rlike(r"\S")).drop(removed)


def near_deduplication(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.without_leaks(docs, tables.read(spark, folder, "benchmark"))


def sequence_packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the remaining documents' tokens in training sequences."""
    return packing.pack(docs, packing.vocabulary_path())


STAGES = [
    ("quality rules", quality_rules),
    ("line deduplication", line_deduplication),
    ("near-duplicate removal", near_deduplication),
    ("benchmark decontamination", benchmark_decontamination),
    ("best-fit packing", sequence_packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``folder``'s documents; each result is written before the next begins."""
    docs = tables.read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = tables.stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
