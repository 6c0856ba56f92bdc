"""Find statements of licenses and rights in texts, by ordered signatures.

Texts are reduced to their words, joined by single blanks. A signature is a regular expression over
such words and runs only where its keyword occurs. Where finds overlap, one that lies wholly inside the
find of an earlier signature is dropped, so "GNU Lesser General Public License, version 3" isn't also
reported as a general public license.

Long texts are searched in blocks, each with enough text of its neighbours for any find, so the work
grows with the length of the text. Null texts count as empty and have no words and no finds. Rows are
scanned one by one, so repeated rows get equal results. All steps are column expressions.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termdesk.llm import tables
from termdesk.llm.license_rules import CUES, RULES, Rule

# Phrases whose every place is counted, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

BLOCK_CHARS = 5000
# No find is longer, as signatures bound all their repetitions.
LONGEST_FIND = 1200

FINDS = "array<struct<label:string,word:int,strength:double>>"


def plain_words(text: Column) -> Column:
    """Lower-case words of ASCII letters, digits and non-ASCII characters, each after one blank."""
    return F.rtrim(F.regexp_replace(F.concat(F.lit(" "), F.lower(text)), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))


def count_blanks(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit("")))


def _contains_any(text: Column, parts: Iterable[str]) -> Column:
    return functools.reduce(Column.__or__, (F.contains(text, F.lit(p)) for p in parts))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _places(text: Column, pattern: Column) -> Column:
    """Start and end of all leftmost, non-overlapping matches."""
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    steps = F.zip_with(found, F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)), lambda m, gap: F.struct(F.length(gap).alias("gap"), F.length(m).alias("own")))
    none = F.array().cast("array<struct<start:int,end:int>>")
    return F.aggregate(
        steps,
        F.struct(F.lit(0).alias("at"), none.alias("done")),
        lambda acc, s: F.struct(
            (acc["at"] + s["gap"] + s["own"]).alias("at"),
            F.concat(acc["done"], F.array(F.struct((acc["at"] + s["gap"]).alias("start"), (acc["at"] + s["gap"] + s["own"]).alias("end")))).alias("done"),
        ),
        lambda acc: acc["done"],
    )


def _rules(rules: list[Rule]) -> Column:
    """The signatures as one constant, each bound to whole words."""
    rows = [r._replace(pattern=f"(?<= )(?:{r.pattern})(?= )")._asdict() for r in rules]
    return F.from_json(F.lit(json.dumps(rows)), "array<struct<priority:int,label:string,keyword:string,pattern:string,strength:double>>")


def _block_finds(block: Column, begin: Column, end: Column, rules: Column) -> Column:
    """Finds that start from ``begin`` up to ``end``, without those inside an earlier signature's find."""
    own = F.filter(rules, lambda r: F.contains(block, r["keyword"]))
    each = F.transform(own, lambda r: F.transform(_places(block, r["pattern"]), lambda p: F.struct(p["start"].alias("start"), p["end"].alias("end"), r.alias("rule"))))

    def hidden(find: Column, every: Column) -> Column:
        return F.exists(every, lambda o: (o["rule"]["priority"] < find["rule"]["priority"]) & (o["start"] <= find["start"]) & (o["end"] >= find["end"]))

    return _let(F.flatten(each), lambda every: F.filter(every, lambda f: (f["start"] >= begin) & (f["start"] < end) & ~hidden(f, every)))


def license_finds(words: Column, rules: list[Rule] = RULES, cues: tuple[str, ...] = CUES) -> Column:
    """All finds in ``plain_words`` by place: label, number of the first word (from 0), and strength."""
    text, constant = F.concat(words, F.lit(" ")), _rules(rules)

    def in_block(blocks: Column, i: Column) -> Column:
        before = F.coalesce(F.right(F.get(blocks, i - 1), F.lit(LONGEST_FIND)), F.lit(""))
        after = F.coalesce(F.left(F.get(blocks, i + 1), F.lit(LONGEST_FIND)), F.lit(""))
        begin, end = F.length(before), F.length(before) + F.length(F.get(blocks, i))
        earlier = F.aggregate(F.slice(blocks, F.lit(1), i), F.lit(0), lambda n, b: n + count_blanks(b))

        def numbered(block: Column) -> Column:
            # A word's number is that of the blanks before it, less the first one.
            number = lambda f: earlier - count_blanks(before) + count_blanks(F.left(block, f["start"])) - 1
            finds = _block_finds(block, begin, end, constant)
            return F.transform(finds, lambda f: F.struct(f["rule"]["label"].alias("label"), number(f).alias("word"), f["rule"]["strength"].alias("strength")))

        return _let(F.concat(before, F.get(blocks, i), after), numbered)

    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK_CHARS}}}"), F.lit(0))
    found = _let(blocks, lambda b: F.flatten(F.transform(b, lambda _, i: in_block(b, i))))
    ordered = F.array_sort(F.transform(found, lambda f: F.struct(f["word"], f["label"], f["strength"])))
    named = F.transform(ordered, lambda f: F.struct(f["label"].alias("label"), f["word"].alias("word"), f["strength"].alias("strength")))
    return F.when(_contains_any(words, cues), named).otherwise(F.array()).cast(FINDS)


def scan(docs: DataFrame, column: str = "licenses") -> DataFrame:
    """Add the finds of ``text``, in place of a column of that name."""
    return docs.withColumn(column, license_finds(plain_words(tables.text_or_empty())))


def phrase_places(words: Column) -> Column:
    """``plain_words`` cut before every phrase of ``PHRASES``: what precedes the first, then one piece for each."""
    any_phrase = "|".join(PHRASES)
    cut = F.split(words, f" (?=(?:{any_phrase})(?![^ ]))", -1)
    return F.when(_contains_any(words, PHRASES), cut).otherwise(F.array(words))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's phrases and labels; the score is the strength of its strongest find."""
    docs = tables.read(spark, folder, "documents").select("doc_id", plain_words(tables.text_or_empty()).alias("words"))
    found = docs.select("doc_id", "words", phrase_places(F.col("words")).alias("pieces"), license_finds(F.col("words")).alias("finds"))
    n_words, n_base = count_blanks(F.col("words")), F.size("pieces") - 1
    in_words = F.concat("words", F.lit(" "))
    base = F.array_compact(F.array(*(F.when(F.contains(in_words, F.lit(f" {p} ")), F.lit(label)) for p, label in PHRASES.items())))
    return found.select(
        "doc_id",
        n_words.cast("bigint").alias("n_words"),
        n_base.cast("bigint").alias("n_base"),
        F.when(n_base > 0, count_blanks(F.get("pieces", F.lit(0)))).cast("bigint").alias("first_word"),
        F.when(n_base > 0, n_words - count_blanks(F.get("pieces", n_base)) - 1).cast("bigint").alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, F.transform("finds", lambda f: f["label"]))), ",").alias("labels"),
        F.coalesce(F.array_max(F.transform("finds", lambda f: f["strength"])), F.lit(0.0)).alias("score"),
    )
