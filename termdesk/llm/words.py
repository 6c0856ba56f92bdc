"""Words of whole texts as numpy arrays.

A word is a run of characters other than the ASCII blanks 0x20 and 0x09-0x0D. Those bytes
never occur inside a longer UTF-8 character, so the work is done on bytes, for many texts
at once and without a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5

# Texts are taken in slices of about this many bytes, which bounds the arrays below.
SLICE_BYTES = 2 << 20

_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_TERM = np.ones(256, bool)
_TERM[:128] = [chr(c).isalnum() for c in range(128)]
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


@dataclass
class TextSlice:
    """Consecutive texts: their bytes end to end; text i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Byte position, hash and text number of every word, and where each text's words begin."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    text: np.ndarray
    offsets: np.ndarray


@dataclass
class Lines:
    """Byte position and text number of every line, and the slice's words before it and up to its end."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    words_before: np.ndarray
    words_through: np.ndarray


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut an Arrow string array into slices of whole texts; null counts as an empty text."""
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(offsets, width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + slice_bytes, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        own = offsets[first : last + 1]
        yield TextSlice(data[own[0] : own[-1]], own - own[0])
        first = last


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes evenly over all bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def run_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, block: int = 1 << 18) -> np.ndarray:
    """Hash data[start:end] of ascending runs from running sums of weighted bytes."""
    out = np.zeros(len(start), np.uint64)
    first = 0
    while first < len(start):
        last = max(int(np.searchsorted(end, start[first] + block, "right")), first + 1)
        a = int(start[first])
        part = data[a : int(end[last - 1])]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[part] * _powers(_BASE, len(part)), out=sums[1:])
        s, e = start[first:last] - a, end[first:last] - a
        out[first:last] = (sums[e] - sums[s]) * _powers(_BASE_INVERSE, len(part) + 1)[s] + (e - s).astype(np.uint64)
        first = last
    return mixed(out)


def _boundaries(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of runs of true values, which also end where a text ends."""
    before, after = np.ones(len(inside), bool), np.ones(len(inside), bool)
    before[1:] = ~inside[:-1]
    after[:-1] = ~inside[1:]
    cuts = offsets[:-1][offsets[:-1] < len(inside)]
    before[cuts] = True
    after[cuts[cuts > 0] - 1] = True
    return np.flatnonzero(inside & before), np.flatnonzero(inside & after) + 1


def find_words(part: TextSlice, lower: bool = False) -> Words:
    """All words of a slice; with ``lower``, hashes ignore the case of A-Z."""
    start, end = _boundaries(~_BLANK[part.data], part.offsets)
    hashes = run_hashes(_LOWER[part.data] if lower else part.data, start, end)
    text = np.searchsorted(part.offsets, start, "right") - 1
    return Words(start, end, hashes, text, np.searchsorted(start, part.offsets))


def find_terms(part: TextSlice) -> Words:
    """All runs of ASCII letters, digits and non-ASCII characters; hashes ignore the case of A-Z."""
    start, end = _boundaries(_TERM[part.data], part.offsets)
    text = np.searchsorted(part.offsets, start, "right") - 1
    return Words(start, end, run_hashes(_LOWER[part.data], start, end), text, np.searchsorted(start, part.offsets))


def find_lines(part: TextSlice) -> Words:
    """All non-empty newline-separated lines of a slice."""
    start, end = _boundaries(part.data != 0x0A, part.offsets)
    text = np.searchsorted(part.offsets, start, "right") - 1
    return Words(start, end, run_hashes(part.data, start, end), text, np.searchsorted(start, part.offsets))


def count_line_words(part: TextSlice) -> Lines:
    """All non-empty newline-separated lines of a slice, with running word counts."""
    start, end = _boundaries(part.data != 0x0A, part.offsets)
    words, _ = _boundaries(~_BLANK[part.data], part.offsets)
    text = np.searchsorted(part.offsets, start, "right") - 1
    return Lines(start, end, text, np.searchsorted(words, start), np.searchsorted(words, end))


def shingles(words: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of every run of ``size`` words inside one text."""
    n = len(words.hash) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    first = np.flatnonzero(words.text[:n] == words.text[size - 1 :])
    out = np.zeros(len(first), np.uint64)
    for k in range(size):
        out = (out + words.hash[first + k]) * np.uint64(_BASE)
    return mixed(out), first


def equal_earlier(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item: is it equal to an earlier one of its text; how often is it in the text?"""
    keys = mixed(hashes + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, first, inverse, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    earlier = np.ones(len(keys), bool)
    earlier[first] = False
    return earlier, counts[inverse]


def per_text(values: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """Sum whole numbers by text."""
    return np.bincount(text, values, n).astype(np.int64)
