"""Pack tokenised documents into as few fixed-length sequences as possible.

Every document becomes its token ids and one separator; only documents longer than a sequence are
cut. What matters for packing is the number of pieces of each length, a table no longer than a
sequence. On it the packing is planned for the whole corpus at once: for each length, long ones
first, the gap left in a sequence is looked up among the lengths, sums of pairs and sums of
triples that are still available, and combinations that fill it exactly are used as often as their
pieces last. What remains is packed best fit, always adding the longest piece that fits.
Each piece then finds its place from its number among the pieces of its length.

A null text counts as empty and takes up its separator. Rows are packed one by one, so repeated
rows are packed repeatedly. An empty table gives no pieces.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from termdesk.llm import tables
from termdesk.llm.numbering import number_within, with_parts
from termdesk.llm.words import TextSlice, text_slices

SEQUENCE_TOKENS = 2048
SEPARATOR = 0
VOCABULARY = "word_bpe_49k.json"

PIECES = ArrayType(StructType().add("start", LongType()).add("length", LongType()).add("ids", ArrayType(IntegerType())))
PLACE = StructType().add("sequence_id", LongType()).add("offset", LongType())


# Lower-case words of these characters are split into these parts before tokens are looked up.
PLAIN_WORD = "^[!-~À-ÖØ-öø-ÿ]+$"
PARTS = r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+"
# Texts are tokenised in slices of about this many bytes, each different word of a slice once.
SLICE_BYTES = 8 << 20


def _encoded(own: Tokenizer, texts: list[str], at_once: int = 200) -> Iterator[list[int]]:
    """Token ids of each text; the tokenizer's much larger results are held for a few texts only."""
    for a in range(0, len(texts), at_once):
        yield from (e.ids for e in own.encode_batch_fast(texts[a : a + at_once], add_special_tokens=False))


class WordTokens:
    """Token ids of single words.

    Plain words are lowered and split here, so that the tokenizer's model sees each different part
    once. This holds for byte-level tokenizers that ignore case and split plain words as ``PARTS`` does.
    All others, and those that may hold a special token ("<|..."), go through the whole tokenizer.
    """

    def __init__(self, path: str):
        self.whole = Tokenizer.from_file(path)
        self.model = Tokenizer(self.whole.model)
        self.model.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        suffix = self.whole.model.end_of_word_suffix
        self.ends_part = np.zeros(self.whole.get_vocab_size(), bool)
        self.ends_part[[i for token, i in self.whole.get_vocab().items() if token.endswith(suffix)]] = True

    def _part_ids(self, parts: list[str], at_once: int = 30) -> pa.ListArray:
        """Token ids of parts, many in one call; the last token of each tells where it ends."""
        found = _encoded(self.model, [" ".join(parts[a : a + at_once]) for a in range(0, len(parts), at_once)])
        ids = np.fromiter(chain.from_iterable(found), np.int32)
        ends = np.flatnonzero(self.ends_part[ids]) + 1
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(ids))

    def encode(self, words: pa.Array) -> pa.ListArray:
        plain = pc.and_not(pc.match_substring_regex(words, PLAIN_WORD), pc.match_substring(words, "<|"))
        spaced = pc.replace_substring_regex(pc.utf8_lower(words.filter(plain)), PARTS, r"\0 ")
        split = pc.ascii_split_whitespace(pc.ascii_rtrim_whitespace(spaced))
        parts = split.values.dictionary_encode()
        ids = self._part_ids(parts.dictionary.to_pylist())
        others = pa.array(_encoded(self.whole, words.filter(pc.invert(plain)).to_pylist()), ids.type)
        found = pa.concat_arrays([_joined(split, ids.take(parts.indices)), others])
        return found.take(pa.array(np.argsort(np.argsort(~np.asarray(plain), kind="stable"))))


@functools.cache
def word_tokens(path: str) -> WordTokens:
    """One tokenizer for all tasks of a Python process.

    It runs in the task's own thread, as the other cores have tasks of their own.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokens(path)


def _joined(groups: pa.ListArray, items: pa.ListArray) -> pa.ListArray:
    """One list for each group: those of its items, end to end."""
    return pa.ListArray.from_arrays(items.offsets.take(groups.offsets), items.values)


def text_ids(part: TextSlice, path: str) -> pa.ListArray:
    """Token ids of each text of a slice."""
    texts = pa.Array.from_buffers(pa.large_string(), len(part), [None, pa.py_buffer(part.offsets), pa.py_buffer(part.data)])
    split = pc.ascii_split_whitespace(texts)
    words = split.values.dictionary_encode()
    return _joined(split, word_tokens(path).encode(words.dictionary).take(words.indices))


def pieces(text: Column, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS) -> Column:
    """The pieces of each text: start, length and token ids."""

    @F.arrow_udf(PIECES)
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for part in text_slices(batch, SLICE_BYTES):
                found = text_ids(part, tokenizer_path)
                ends = np.asarray(found.offsets)[1:]
                ids = pa.array(np.insert(np.asarray(found.values), ends, SEPARATOR))
                tokens = np.diff(ends, prepend=0) + 1
                sizes = np.concatenate([[0], np.cumsum(-(-tokens // capacity))])
                text_of = np.repeat(np.arange(len(part)), np.diff(sizes))
                starts = (np.arange(sizes[-1]) - sizes[text_of]) * capacity
                lengths = np.minimum(tokens[text_of] - starts, capacity)
                ids = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), ids)
                fields = [pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), ids]
                yield pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.StructArray.from_arrays(fields, ["start", "length", "ids"]))
        pa.default_memory_pool().release_unused()  # the process outlives the task

    return cut(text)


@dataclass
class Plan:
    """Runs of equally used pieces, by length and then by number within the length.

    Pieces ``first``, ``first + 1``, ... of a length go to sequences ``sequence``, ``sequence + 1``,
    ...; with ``copies`` above 1, so many neighbours share a sequence, one behind the other.
    """

    length: np.ndarray
    first: np.ndarray
    copies: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray

    def place(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        begin = np.searchsorted(self.length, np.arange(self.length.max(initial=0) + 2))
        low, high = begin[length], begin[length + 1]
        while (high - low > 1).any():  # bisect every piece's runs at once
            middle = (low + high) // 2
            right = self.first[middle % len(self.first)] <= number
            low, high = np.where((high - low > 1) & right, middle, low), np.where((high - low > 1) & ~right, middle, high)
        behind = number - self.first[low]
        return self.sequence[low] + behind // self.copies[low], self.offset[low] + behind % self.copies[low] * length


def exact_fill(gap: int, left: np.ndarray) -> list[int] | None:
    """Up to three available lengths that add up to ``gap``: one, else two, else three."""
    if left[gap]:
        return [gap]
    available = np.flatnonzero(left[:gap])
    free = left > 0

    def pair(total: int, lengths: np.ndarray) -> list[int] | None:
        other = total - lengths
        fits = lengths[(other > 0) & (other <= lengths) & free[other] & ((other != lengths) | (left[lengths] > 1))]
        return [int(fits[-1]), total - int(fits[-1])] if len(fits) else None

    if found := pair(gap, available):
        return found
    for longest in available[::-1]:
        if 3 * longest < gap:
            break
        found = pair(gap - int(longest), available[available <= longest])
        if found and left[longest] > found.count(longest):
            return [int(longest), *found]
    return None


def plan_packing(counts: np.ndarray) -> Plan:
    """Pack ``counts[n]`` pieces of each length n into sequences of ``len(counts) - 1`` tokens."""
    capacity, left = len(counts) - 1, counts.astype(np.int64)
    used, runs, sequences = np.zeros_like(left), [], 0

    def use(lengths: list[int]) -> None:
        """Fill sequences with these lengths as often as their pieces last."""
        nonlocal sequences
        need = {n: lengths.count(n) for n in dict.fromkeys(lengths)}
        times, offset = min(int(left[n]) // k for n, k in need.items()), 0
        for n, k in need.items():
            runs.append((n, int(used[n]), k, sequences, offset))
            used[n] += k * times
            left[n] -= k * times
            offset += k * n
        sequences += times

    for longest in range(capacity, 0, -1):
        while left[longest]:
            left[longest] -= 1  # the piece whose gap is filled
            fill = exact_fill(capacity - longest, left) if longest < capacity else []
            left[longest] += 1
            if fill is None:
                break
            use([longest, *fill])
    while left.any():
        lengths, gap, free = [], capacity, left.copy()
        while len(fits := np.flatnonzero(free[: gap + 1])):
            n = int(fits[-1])
            k = min(gap // n, int(free[n]))
            lengths += [n] * k
            free[n] -= k
            gap -= k * n
        use(lengths)
    columns = np.array(sorted(runs), np.int64).reshape(-1, 5).T
    return Plan(*columns)


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every piece of every document with its token ids, its sequence and its offset there."""
    cut = docs.select("doc_id", F.posexplode(pieces(F.col("text"), tokenizer_path, capacity)).alias("piece", "p"))
    cut = tables.stored(with_parts(cut.select("doc_id", "piece", "p.*")), "pieces")
    counts = np.zeros(capacity + 1, np.int64)
    for r in cut.groupBy("length").count().collect():  # at most one row per length
        counts[r["length"]] = r["count"]
    plan = plan_packing(counts)

    @F.arrow_udf(PLACE)
    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        found = plan.place(np.asarray(length), np.asarray(number))
        return pa.StructArray.from_arrays([pa.array(c) for c in found], ["sequence_id", "offset"])

    placed = number_within(cut, "length", "number").withColumn("place", place("length", "number"))
    return placed.select("doc_id", "piece", "start", "length", "ids", "place.*")


@F.arrow_udf(LongType())
def ids_crc32(ids: pa.Array) -> pa.Array:
    """CRC-32 of each list of ids as little-endian 32-bit numbers."""
    return pa.array([zlib.crc32(np.asarray(own.values, "<i4")) for own in ids], pa.int64())


def vocabulary_path(tokenizer_dir: str | None = None) -> str:
    """The vocabulary file in a folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)


def pack_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents of a folder; each piece's ids are given by their CRC-32."""
    packed = pack(tables.read(spark, folder, "documents"), vocabulary_path(tokenizer_dir))
    return packed.select("doc_id", "piece", "start", "length", ids_crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
