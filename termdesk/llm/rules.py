"""Quality rules: does a text consist of content or of boilerplate?

Two plain rules refuse texts that are very short or repeat themselves. For the rest, every
line of a text is labelled content or boilerplate by a linear-chain conditional random
field, so that a line is judged together with its neighbours. A text is kept if at least
half of its words stand in content lines.

The field is fitted on documents with a quality label, whose lines take the document's
label. Several of them in a row make one training sequence, so the field also learns how often
content and boilerplate change within a text. Null texts count as empty: they have no words and are refused. Blank lines are
skipped. Repeated rows are judged alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import BinaryType, DoubleType, IntegerType, LongType, StructType

from termdesk.llm import tables
from termdesk.llm.sequences import ChainModel, train, viterbi
from termdesk.llm.words import TextSlice, equal_earlier, find_lines, find_words, per_text, shingles, text_slices

MIN_WORDS = 10
MAX_REPEAT_PCT = 20
MIN_CONTENT_SHARE = 0.5
SYMBOLS = "#*$%&|<>"
# Texts are measured in slices of about this many bytes: a line has many measures, and each takes an array.
SLICE_BYTES = 512 << 10
# Documents in each training sequence.
SPLICED = 4

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
REPORT = StructType()
for _name in COUNTS:
    REPORT.add(_name, LongType())
REPORT.add("content_share", DoubleType())
LINES = StructType().add("features", BinaryType()).add("lines", IntegerType())


@dataclass
class Measures:
    """Counts by text; features and words of every line that has a word, text after text."""

    counts: dict[str, np.ndarray]
    features: np.ndarray
    line_words: np.ndarray
    offsets: np.ndarray


def _is(data: np.ndarray, characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table[data]


def _count(mask: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(mask) + 1, np.int64)
    np.cumsum(mask, out=sums[1:])
    return sums[end] - sums[start]


def measure(part: TextSlice) -> Measures:
    n, (start, end) = len(part), (part.offsets[:-1], part.offsets[1:])
    words, lines = find_words(part), find_lines(part)
    first_word = np.searchsorted(words.start, lines.start)
    n_line_words = np.searchsorted(words.start, lines.end) - first_word
    full = n_line_words > 0
    line_start, line_end, line_text = lines.start[full], lines.end[full], lines.text[full]
    first_word, n_line_words = first_word[full], n_line_words[full]
    repeated_line, _ = equal_earlier(lines.hash[full], line_text)

    windows, window_start = shingles(words)
    _, times = equal_earlier(windows, words.text[window_start])
    twice = window_start[times > 1]
    cover = np.zeros(len(words.hash) + 1, np.int64)
    np.add.at(cover, twice, 1)
    np.add.at(cover, twice + 5, -1)
    repeated = np.cumsum(cover)[:-1] > 0

    symbol = _is(part.data, SYMBOLS)
    in_word = ~_is(part.data, " \t\n\v\f\r")
    character = (part.data & 0xC0) != 0x80
    counts = {
        "n_words": per_text(np.ones(len(words.text)), words.text, n),
        "word_chars": _count(in_word & character, start, end),
        "n_symbols": _count(symbol, start, end),
        "n_dup_lines": per_text(repeated_line, line_text, n),
        "n_repeat_words": per_text(repeated, words.text, n),
    }
    chars = np.maximum(_count(in_word & character, line_start, line_end), 1)
    features = np.stack(
        [
            np.ones(len(chars)),
            np.minimum(_count(symbol, line_start, line_end) / n_line_words, 3),
            _count(_is(part.data, "ABCDEFGHIJKLMNOPQRSTUVWXYZ"), line_start, line_end) / chars,
            _count(_is(part.data, "0123456789"), line_start, line_end) / chars,
            _count(_is(part.data, "!?|/=_{}[]"), line_start, line_end) / chars,
            _count(repeated, first_word, first_word + n_line_words) / n_line_words,
            repeated_line,
            np.log1p(n_line_words) / 5,
        ],
        1,
    )
    return Measures(counts, features, n_line_words, np.searchsorted(line_text, np.arange(n + 1)))


@F.arrow_udf(LINES)
def _line_features(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in texts:
        features, lines = [], []
        for part in text_slices(batch, SLICE_BYTES):
            found = measure(part)
            for a, b in zip(found.offsets, found.offsets[1:]):
                features.append(found.features[a:b].astype("<f8").tobytes())
                lines.append(int(b - a))
        yield pa.StructArray.from_arrays([pa.array(features, pa.binary()), pa.array(lines, pa.int32())], ["features", "lines"])


def fit_line_model(docs: DataFrame, labels: DataFrame, max_rows: int = 2000, max_chars: int = 50_000, max_lines: int = 1000) -> ChainModel:
    """Fit the field on at most ``max_rows`` documents that ``labels.quality`` marks 1 or 0.

    Documents with more characters or lines than the limits are left out of the fit only.
    """
    sample = tables.labelled_sample(docs, labels, "quality", max_rows, max_chars)
    measured = sample.select("label", F.xxhash64("doc_id").alias("place"), _line_features("text").alias("x"))
    rows = sorted(measured.select("place", "label", "x.*").where(F.col("lines") <= max_lines).collect())
    width = measure(TextSlice(np.zeros(0, np.uint8), np.zeros(1, np.int64))).features.shape[1]
    features = np.frombuffer(b"".join(r["features"] for r in rows), "<f8").reshape(-1, width)
    lengths = np.array([r["lines"] for r in rows], np.int64)
    labelled = np.repeat(np.array([r["label"] for r in rows], np.int64), lengths)
    ends = np.cumsum(lengths)
    spliced = np.unique(np.concatenate([[0], ends[SPLICED - 1 :: SPLICED], ends[-1:]])).astype(np.int64)
    return train(features, labelled, spliced)


def line_report(text: Column, model: ChainModel) -> Column:
    """The counts of each text and the share of its words in content lines (1 without words)."""

    @F.arrow_udf(REPORT)
    def report(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            parts = [pa.array([], to_arrow_type(REPORT))]
            for part in text_slices(batch, SLICE_BYTES):
                found = measure(part)
                content = viterbi(model, found.features, found.offsets) == 1
                share = _count(content * found.line_words, found.offsets[:-1], found.offsets[1:])
                share = np.where(found.counts["n_words"] > 0, share / np.maximum(found.counts["n_words"], 1), 1.0)
                columns = [*(found.counts[c] for c in COUNTS), share]
                parts.append(pa.StructArray.from_arrays([pa.array(c) for c in columns], [*COUNTS, "content_share"]))
            yield pa.concat_arrays(parts)

    return report(text)


def base_failed(report: str = "report") -> Column:
    words = F.col(f"{report}.n_words")
    return (words < MIN_WORDS) | (100 * F.col(f"{report}.n_repeat_words") > MAX_REPEAT_PCT * words)


def kept(report: str = "report") -> Column:
    return ~base_failed(report) & (F.col(f"{report}.content_share") >= MIN_CONTENT_SHARE)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document: its counts, whether a plain rule refuses it, and the verdict."""
    docs = tables.read(spark, folder, "documents")
    model = fit_line_model(docs, tables.read(spark, folder, "labels"))
    judged = docs.select("doc_id", line_report(F.col("text"), model).alias("report"))
    return judged.select(
        "doc_id",
        *(F.col(f"report.{c}").alias(c) for c in COUNTS),
        base_failed().alias("base_failed"),
        kept().alias("kept"),
        F.col("report.content_share").alias("content_share"),
    )


def keep_content(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns."""
    model = fit_line_model(docs, labels)
    report = "_line_report"
    judged = docs.withColumn(report, line_report(F.col("text"), model))
    return judged.where(kept(report)).select(*(F.col(f"`{c}`") for c in docs.columns))
