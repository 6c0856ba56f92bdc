"""Rank documents for each of many short texts by the terms that they share.

A term is a run of ASCII letters, digits and non-ASCII characters, regardless of the case of A-Z. Rare
terms weigh more; a term's further occurrences in a document add less and less, and count less in
long documents. All scores are whole numbers.

Scores are computed as products of dense matrices: documents by terms, holding each term's impact in
each document, times terms by items, holding weights. A tile has some items and only their terms, and
so few terms that no sum reaches 2**53; float64 products are then exact. Tiles are added as
64-bit integers. Every task keeps the best documents of each item, equal scores by lower ``doc_id``.

Items are taken in blocks of a bounded number of terms, each searched in all documents. Null texts
have no terms; an item without terms, or without a document of positive score, gets no rows.
Documents without a ``doc_id`` count in the statistics but are not listed. Repeated items count
once; items that share an id but not a text are ranked apart. Repeated documents are listed each.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType

from termdesk.llm import tables
from termdesk.llm.words import find_terms, text_slices

BEST = 10
# How strongly a document's length counts, in hundredths.
LENGTH_SHARE = 75
BLOCK_TERMS = 1_000_000
TILE_ITEMS, TILE_DOCUMENTS = 64, 512
EXACT = 2**53
MAX_IMPACT = 1_000_000

HELD = StructType().add("n_terms", LongType()).add("terms", ArrayType(IntegerType())).add("counts", ArrayType(IntegerType()))


@F.arrow_udf(ArrayType(LongType()))
def term_hashes(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The hashes of all terms of each text, in order."""
    for batch in texts:
        hashes, sizes = [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
        for part in text_slices(batch):
            terms = find_terms(part)
            hashes.append(terms.hash.view(np.int64))
            sizes.append(np.diff(terms.offsets))
        yield pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)), pa.int32()), pa.array(np.concatenate(hashes)))


def held_terms(text: Column, vocabulary: np.ndarray) -> Column:
    """Each text's number of terms, and the places in the sorted ``vocabulary`` of those it has, with their counts."""

    @F.arrow_udf(HELD)
    def held(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            n_terms, sizes, columns = [np.zeros(0, np.int64)], [np.zeros(1, np.int64)], [np.zeros((2, 0), np.int64)]
            for part in text_slices(batch):
                terms = find_terms(part)
                place = np.minimum(np.searchsorted(vocabulary, terms.hash), len(vocabulary) - 1)
                known = vocabulary[place] == terms.hash
                found, counts = np.unique(terms.text[known] * len(vocabulary) + place[known], return_counts=True)
                text, place = np.divmod(found, len(vocabulary))
                n_terms.append(np.diff(terms.offsets))
                sizes.append(np.bincount(text, minlength=len(part)))
                columns.append(np.stack([place, counts]))
            bounds = pa.array(np.cumsum(np.concatenate(sizes)), pa.int32())
            lists = [pa.ListArray.from_arrays(bounds, pa.array(c, pa.int32())) for c in np.concatenate(columns, 1)]
            yield pa.StructArray.from_arrays([pa.array(np.concatenate(n_terms)), *lists], HELD.names)

    return held(text)


@dataclass
class Corpus:
    """Documents that have a term, and all their terms with repeats."""

    documents: int
    terms: int

    def weight(self, holders: int) -> int:
        """Of a term that so many documents hold."""
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * holders + 1)))

    def impact(self, count: np.ndarray, n_terms: np.ndarray) -> np.ndarray:
        """Of a term that occurs ``count`` times in a document of ``n_terms``; at most ``MAX_IMPACT``."""
        length = 100 - LENGTH_SHARE + LENGTH_SHARE * n_terms * self.documents // self.terms
        return 1_000_000_000 * count // (1000 * count + 8 * length)


@dataclass
class Tile:
    """Some items, some of their terms, and the weight of each term in each item."""

    items: np.ndarray
    terms: np.ndarray
    weights: np.ndarray


def make_tiles(items: list[np.ndarray], weights: np.ndarray, width: int = TILE_ITEMS, largest: int = (EXACT - 1) // MAX_IMPACT) -> list[Tile]:
    """Tiles of up to ``width`` items, given by their terms with repeats, in which no item's weights exceed ``largest``."""
    tiles = []
    for first in range(0, len(items), width):
        own = items[first : first + width]
        terms, column = np.unique(np.concatenate(own), return_inverse=True)
        table = np.zeros((len(terms), len(own)), np.int64)
        np.add.at(table, (column, np.repeat(np.arange(len(own)), [len(t) for t in own])), 1)
        table *= weights[terms, None]
        # A term that is too heavy alone is divided into several equal to it.
        times = np.maximum(-(-table.max(1, initial=0) // largest), 1)
        share = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        terms, table, times = np.repeat(terms, times), np.repeat(table, times, 0), np.repeat(times, times)[:, None]
        table = table * (share[:, None] + 1) // times - table * share[:, None] // times
        begin = 0
        while begin < len(terms):
            end = begin + max(int(np.searchsorted(np.cumsum(table[begin:].max(1)), largest, "right")), 1)
            tiles.append(Tile(np.arange(first, first + len(own)), terms[begin:end], table[begin:end].astype(np.float64)))
            begin = end
    return tiles


class Ranking:
    """The best documents of every item so far."""

    def __init__(self, items: int, size: int):
        self.scores = np.zeros((items, size), np.int64)
        self.docs = np.zeros((items, size), np.int64)

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        """Take in ``scores`` of ``docs`` (rows) for all items (columns)."""
        hopeful = scores >= np.maximum(self.scores[:, -1], 1)
        for item in np.flatnonzero(hopeful.any(0)):
            rows = hopeful[:, item]
            all_scores = np.concatenate([self.scores[item], scores[rows, item]])
            all_docs = np.concatenate([self.docs[item], docs[rows]])
            order = np.lexsort((all_docs, -all_scores))[: self.scores.shape[1]]
            self.scores[item], self.docs[item] = all_scores[order], all_docs[order]


def score_documents(terms: np.ndarray, impacts: np.ndarray, row: np.ndarray, rows: int, tiles: list[Tile], items: int, vocabulary: int) -> np.ndarray:
    """Scores of ``rows`` documents, whose terms and impacts are listed by row, for all items."""
    scores = np.zeros((rows, items), np.int64)
    for tile in tiles:
        own, copies = np.unique(tile.terms, return_inverse=True)
        column = np.full(vocabulary, -1)
        column[own] = np.arange(len(own))
        at = column[terms]
        dense = np.zeros((rows, len(own)))
        dense[row[at >= 0], at[at >= 0]] = impacts[at >= 0]
        if len(own) < len(copies):
            dense = dense[:, copies]
        scores[:, tile.items] += (dense @ tile.weights).astype(np.int64)
    return scores


def _best_of_task(batches: Iterator[pa.RecordBatch], corpus: Corpus, tiles: list[Tile], items: int, vocabulary: int, size: int) -> Iterator[pa.RecordBatch]:
    best = Ranking(items, size)
    for batch in batches:
        for first in range(0, len(batch), TILE_DOCUMENTS):
            part = batch.slice(first, TILE_DOCUMENTS)
            docs, n_terms = (np.asarray(part.column(c)) for c in ("doc_id", "n_terms"))
            terms, counts = (np.asarray(part.column(c).flatten(), np.int64) for c in ("terms", "counts"))
            row = np.repeat(np.arange(len(part)), np.asarray(part.column("terms").value_lengths()))
            impacts = corpus.impact(counts, n_terms[row])
            best.add(score_documents(terms, impacts, row, len(part), tiles, items, vocabulary), docs)
    item, place = np.nonzero(best.scores)
    columns = [pa.array(item, pa.int32()), pa.array(best.docs[item, place]), pa.array(best.scores[item, place])]
    yield pa.RecordBatch.from_arrays(columns, ["item", "doc_id", "score"])


def _search_block(docs: DataFrame, rows: list, size: int) -> DataFrame:
    """Rank all documents for the items ``(item_id, terms)`` of one block."""
    hashes = [np.array(r["terms"], np.int64).view(np.uint64) for r in rows]
    vocabulary = np.unique(np.concatenate(hashes))
    held = docs.select("doc_id", held_terms(F.col("text"), vocabulary).alias("h")).select("doc_id", "h.*").where("n_terms > 0")
    held = tables.stored(held, "held-terms")
    total = held.agg(F.count("n_terms").alias("documents"), F.coalesce(F.sum("n_terms"), F.lit(0)).alias("terms")).first()
    corpus = Corpus(total["documents"], total["terms"])
    weights = np.zeros(len(vocabulary), np.int64)
    for r in held.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # at most one row for each term of the block
        weights[r["term"]] = corpus.weight(r["count"])
    tiles = make_tiles([np.searchsorted(vocabulary, h) for h in hashes], weights)
    best_of_task = functools.partial(_best_of_task, corpus=corpus, tiles=tiles, items=len(rows), vocabulary=len(vocabulary), size=size)
    found = held.where(F.col("doc_id").isNotNull()).mapInArrow(best_of_task, "item int, doc_id bigint, score bigint")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
    names = docs.sparkSession.createDataFrame([(i, r["item_id"]) for i, r in enumerate(rows)], "item int, item_id bigint")
    return found.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")  # one name for each item of the block


def search(docs: DataFrame, items: DataFrame, size: int = BEST, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """The ``size`` best documents of every item: ``(item_id, rank, doc_id, score)``."""
    queries = items.select("item_id", "text").distinct().select("item_id", term_hashes("text").alias("terms")).where(F.size("terms") > 0)
    queries = tables.stored(queries, "search-items")
    blocks = -(-(queries.agg(F.sum(F.size("terms"))).first()[0] or 0) // block_terms)
    found = []
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("item_id", "terms"), F.lit(blocks)) == block).collect()  # about block_terms terms
        if rows:
            found.append(_search_block(docs, rows, size))
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    return functools.reduce(DataFrame.unionByName, found)


def search_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that share most with each benchmark item."""
    return search(tables.read(spark, folder, "documents"), tables.read(spark, folder, "benchmark"))
