"""Find benchmark items inside documents by MinHash containment search.

Items are short and documents may be long, so the share of an item's five-word shingles that a
document holds counts, not the likeness of the two. Items are partitioned by size, and those of a
partition get MinHash sketches of one length: just so many of their smallest shingle hashes that a
document with the wanted share of an item must hold at least one of them. Documents are searched
for sketch hashes, and every find is then confirmed on the item's full set of shingles.

Words are compared without regard to case. A text of fewer than five words is one shingle. Null and
empty texts hold nothing and match nothing. Repeated rows count once. All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termdesk.llm import tables

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.75


def words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), lambda w: w != "")


def shingles(column: str, combine) -> Column:
    """``combine`` of every five neighbouring elements of an array, or of all where there are fewer.

    The array is a stored column, as an expression would be computed anew for every element.
    """
    items = F.col(column)
    starts = F.sequence(F.lit(0), F.size(items) - SHINGLE_WORDS)
    runs = F.transform(starts, lambda i: combine(*(F.get(items, i + k) for k in range(SHINGLE_WORDS))))
    few = F.when(F.size(items) > 0, F.array(combine(*(F.get(items, F.lit(k)) for k in range(SHINGLE_WORDS)))))
    return F.when(F.size(items) >= SHINGLE_WORDS, runs).otherwise(F.coalesce(few, F.slice(runs, 1, 0)))


def _hashes(text: Column) -> Column:
    return F.transform(words(text), lambda w: F.xxhash64(w))


def item_sketches(items: DataFrame, containment: float) -> DataFrame:
    """``(item_id, hash)``: the smallest hashes of each item, as many as its size partition needs."""
    hashed = items.select("item_id", _hashes(F.col("text")).alias("words"))
    sized = hashed.select("item_id", F.array_sort(F.array_distinct(shingles("words", F.xxhash64))).alias("hashes"))
    largest = F.pow(2, F.floor(F.log2(F.size("hashes"))) + 1) - 1  # of the item's size partition
    length = F.least(F.floor((1 - containment) * largest + 1e-9) + 1, F.size("hashes")).cast("int")
    return sized.select("item_id", F.explode(F.slice("hashes", F.lit(1), length)).alias("hash"))


def contained_items(docs: DataFrame, items: DataFrame, containment: float = MIN_CONTAINMENT) -> DataFrame:
    """Pairs of a document and an item it holds: ``(doc_id, item_id, n_shared, n_item, containment)``."""
    docs = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
    items = items.select("item_id", "text").where(F.col("item_id").isNotNull() & F.col("text").isNotNull()).distinct()
    found = (
        docs.select("doc_id", _hashes(F.col("text")).alias("words"))
        .select("doc_id", F.explode(shingles("words", F.xxhash64)).alias("hash"))
        .join(item_sketches(items, containment), "hash")
        .select("doc_id", "item_id")
        .distinct()
    )
    spelled = F.array_distinct(shingles("words", lambda *w: F.concat_ws(" ", *w)))
    pairs = (
        docs.join(found, "doc_id")
        .select("doc_id", "item_id", words(F.col("text")).alias("words"))
        .select("doc_id", "item_id", spelled.alias("held"))
        .join(items.select("item_id", words(F.col("text")).alias("words")).select("item_id", spelled.alias("item")), "item_id")
        .withColumn("n_shared", F.size(F.array_intersect("item", "held")))
        .withColumn("n_item", F.size("item"))
    )
    best = pairs.groupBy("doc_id", "item_id").agg(F.max("n_shared").alias("n_shared"), F.max("n_item").alias("n_item"))
    return best.withColumn("containment", F.col("n_shared") / F.col("n_item")).where(F.col("containment") >= containment)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document holds."""
    return contained_items(tables.read(spark, folder, "documents"), tables.read(spark, folder, "benchmark"))


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no item, with all their columns."""
    leaks = contained_items(docs, items).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))
