"""Remove passages of 50 words or more that repeat across documents.

A passage is a run of whole lines. A line goes if it lies in a passage that a document with a lower
``doc_id`` has too, or that its own text has further up, wherever the passage begins and ends.

Passages are found by their chunks. From each line on, and back from each line, the fewest lines
that hold 50 words together are a chunk. The chunks inside a passage cover all its lines, and their
bounds depend on nothing outside it, so every copy of the passage has the same ones.

Chunks are equal if their bytes are, which is told by a cryptographic digest. Each removed line
stays in a lower document, or further up in its text. Null texts stay null; rows that share a
``doc_id`` count as one document; a null ``doc_id`` never loses a chunk to another document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StringType, StructType

from termdesk.llm import tables
from termdesk.llm.words import TextSlice, count_line_words, text_slices

PASSAGE_WORDS = 50

CLEANED = StructType().add("text", StringType()).add("removed", IntegerType())


def find_chunks(part: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last byte of every chunk, in ascending order, and where each text's chunks begin."""
    lines = count_line_words(part)
    n = len(lines.start)
    line = np.arange(n)
    onward = np.searchsorted(lines.words_through, lines.words_before + PASSAGE_WORDS)
    back = np.searchsorted(lines.words_before, lines.words_through - PASSAGE_WORDS, "right") - 1
    first, last = np.concatenate([line, back]), np.concatenate([onward, line])
    inside = np.flatnonzero((first >= 0) & (last < n))
    inside = inside[lines.text[first[inside]] == lines.text[last[inside]]]
    first, last = np.divmod(np.unique(first[inside] * n + last[inside]), max(n, 1))
    return lines.start[first], lines.end[last], np.searchsorted(lines.text[first], np.arange(len(part) + 1))


def _digests(part: TextSlice, start: np.ndarray, end: np.ndarray) -> list[bytes]:
    data = memoryview(part.data.tobytes())
    return [hashlib.blake2b(data[a:b], digest_size=16).digest() for a, b in zip(start.tolist(), end.tolist())]


@F.arrow_udf(ArrayType(BinaryType()))
def chunks(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The digests of each text's chunks."""
    for batch in texts:
        digests, sizes = [], [0]
        for part in text_slices(batch):
            start, end, offsets = find_chunks(part)
            digests += _digests(part, start, end)
            sizes += np.diff(offsets).tolist()
        yield pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), pa.array(digests, pa.binary()))


def _repeats(chunks: list[tuple[bytes, int, int]], gone: set[bytes]) -> list[tuple[int, int]]:
    """Byte ranges of the chunks that are listed or stand further up, joined where they touch."""
    first_end, ranges = {}, []
    for digest, a, b in chunks:
        if digest in gone or first_end.setdefault(digest, b) <= a:
            if ranges and a <= ranges[-1][1] + 1:
                a = ranges.pop()[0]
            ranges.append((a, b))
    return ranges


def _without(data: bytes, ranges: list[tuple[int, int]]) -> str:
    """Drop byte ranges of whole lines, each with the line end after it."""
    kept, at = [], 0
    for a, b in ranges:
        kept.append(data[at:a])
        at = b + 1
    left = b"".join([*kept, data[at:]])
    return (left[:-1] if at > len(data) and left.endswith(b"\n") else left).decode()


@F.arrow_udf(CLEANED)
def _clean(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Each text without the chunks whose digests are listed, and without its own repeats."""
    for texts, drops in batches:
        cleaned, removed, row = [], [], 0
        for part in text_slices(texts):
            start, end, offsets = find_chunks(part)
            found, data = list(zip(_digests(part, start, end), start.tolist(), end.tolist())), part.data.tobytes()
            for i in range(len(part)):
                a, b = int(part.offsets[i]), int(part.offsets[i + 1])
                ranges = _repeats(found[offsets[i] : offsets[i + 1]], set(drops[row].as_py() or ()))
                cleaned.append(_without(data[a:b], [(s - a, e - a) for s, e in ranges]) if ranges else texts[row].as_py())
                removed.append(len(ranges))
                row += 1
        yield pa.StructArray.from_arrays([pa.array(cleaned, pa.string()), pa.array(removed, pa.int32())], ["text", "removed"])


def repeated_chunks(rows: DataFrame) -> DataFrame:
    """Of chunks ``(doc_id, chunk)``, those in more than one document, with the lowest ``doc_id`` that has them."""
    return rows.groupBy("chunk").agg(F.min("doc_id").alias("keeper"), F.max("doc_id").alias("high")).where("keeper < high").select("chunk", "keeper")


def remove_repeated_chunks(docs: DataFrame, removed: str = "chunks_removed") -> DataFrame:
    """All rows and columns of ``docs`` with the cleaned ``text`` and the number of places where lines went."""
    rows = tables.stored(docs.select("doc_id", F.explode(chunks("text")).alias("chunk")), "chunks")
    drops = (
        rows.join(repeated_chunks(rows), "chunk")
        .where("doc_id <> keeper")
        .groupBy(F.col("doc_id").alias("_doc"))
        .agg(F.collect_set("chunk").alias("_drops"))
    )
    found = docs.join(drops, docs["doc_id"] == drops["_doc"], "left").withColumn("_cleaned", _clean("text", "_drops"))
    columns = [F.col("_cleaned.text").alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns if c != removed]
    return found.select(*columns, F.col("_cleaned.removed").alias(removed))


def deduplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's id, cleaned text and number of places where lines were removed."""
    docs = tables.read(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_chunks(docs)
