"""Find secrets: assigned passwords and keys, access keys, hex keys and random-looking strings.

Three patterns find secrets by their form. Further tokens are judged by their characters: one
Markov model describes random strings, another ordinary words and identifiers, and a token whose
log-likelihood ratio favours the first is reported. Both models are counted from the tokens of all
documents, a third of which, held out, choose how large the ratio must be for tokens of each length.

All steps are column expressions, whose time grows with the length of a text. Spans count characters; those of one kind do not overlap.
Null texts count as empty and have no spans; without samples both models are uniform and report nothing.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termdesk.llm import spans, tables

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
BASE_KINDS = ("assign", "access", "hex")
MIN_SECRET = 6

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
WORD = r"[A-Za-z0-9+/_=-]{6,}"
_IN = r"[A-Za-z0-9+/_=-]"
_PLAIN = rf"{ASSIGN[:-2]}{{6,}})|{ACCESS}|{HEX}"
# Whole runs of those characters in which none of the three patterns begins, except letters in the case of
# an ordinary word or of a heading with no five small consonants in a row.
_WORDLIKE = rf"(?:[A-Z]?[a-z]++|[A-Z]++)(?!{_IN})"
_RUN = rf"(?<!{_IN})(?={_IN}{{6}})(?:(?!{_WORDLIKE})|(?=[A-Za-z]*?[bcdfghjklmnpqrstvwxz]{{5}}))(?!{_IN}*?(?:{_PLAIN})){_IN}{{6,}}"
# The three patterns come first and use up their text, so that tokens never overlap them.
TOKEN = f"{_PLAIN}|{_RUN}"
# Shortest length of each class of tokens. A token is reported if its pairs of characters favour the
# random model, on average, by more than its class asks; without samples only long tokens are.
LENGTHS = (6, 8, 10, 14, 20)
MIN_RATIO = 0.5
ONLY_LONG = {20: MIN_RATIO}
BLOCK = 250


def _placed_in_block(block: Column) -> Column:
    """The length of a block of matches with the stretches before them, and its kept matches, counted from its begin."""
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(acc: Column, m: Column) -> Column:
        start = acc["at"] + m["gap"]
        end = start + m["length"]
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(m["kept"], F.concat(acc["spans"], span)).otherwise(acc["spans"]).alias("spans"))

    return F.aggregate(block, begin, step)


def _placed(matches: Column) -> Column:
    """Add up the positions in blocks, as every step of a sum over an array copies what it has gathered."""
    in_blocks = lambda ms: F.transform(F.sequence(F.lit(0), F.floor((F.size(ms) - 1) / BLOCK).cast("int")), lambda k: _placed_in_block(F.slice(ms, k * BLOCK + 1, BLOCK)))
    begins = lambda blocks: F.aggregate(blocks, F.array(F.lit(0)), lambda acc, b: F.concat(acc, F.array(F.element_at(acc, -1) + b["at"])))
    moved = lambda b, by: F.transform(b["spans"], lambda s: F.struct((s["start"] + by).alias("start"), (s["end"] + by).alias("end")))
    joined = lambda blocks: F.flatten(F.zip_with(blocks, F.slice(begins(blocks), 1, F.size(blocks)), moved))
    return _once(_once(matches, in_blocks), joined)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out a single time."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def find_all(text: Column, pattern: str, kept: Callable[[Column], Column] = lambda value: F.lit(True)) -> Column:
    """All leftmost, non-overlapping matches whose value is kept: ``array<struct<start, end>>``.

    Splitting at the pattern gives the stretches between the matches, and with the matches'
    own lengths those add up to the positions.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    matches = _once(found, lambda f: F.zip_with(f, F.slice(gaps, 1, F.size(f)), lambda v, gap: F.struct(gap.alias("gap"), F.length(v).alias("length"), kept(v).alias("kept"))))
    return F.when(F.regexp_like(text, F.lit(pattern)), _placed(matches)).otherwise(F.array().cast("array<struct<start:int,end:int>>"))


def _assigned(match: Column) -> Column:
    return F.length(F.regexp_extract(match, ASSIGN, 2)) >= MIN_SECRET


def labelled_tokens(docs: DataFrame) -> DataFrame:
    """All different tokens of the documents as samples ``(token, random)``.

    Values that the three patterns find count as random, the other words as ordinary.
    """
    text = docs.select(tables.text_or_empty().alias("text"))
    secret = F.concat(
        F.regexp_extract_all("text", F.lit(ASSIGN), F.lit(2)),
        F.regexp_extract_all("text", F.lit(f"{ACCESS}|{HEX}"), F.lit(0)),
    )
    rest = F.regexp_replace("text", f"{ASSIGN}|{ACCESS}|{HEX}", " ")
    ordinary = F.regexp_extract_all(rest, F.lit(WORD), F.lit(0))
    both = text.select(F.explode(F.array(F.struct(secret.alias("tokens"), F.lit(True).alias("random")), F.struct(ordinary.alias("tokens"), F.lit(False).alias("random")))).alias("s"))
    return both.select(F.explode("s.tokens").alias("token"), "s.random").distinct()


def fit_pair_scores(samples: DataFrame, prior: float = 500.0) -> list[float]:
    """Log-likelihood ratio, random against ordinary, of each character after each other.

    The random model starts from ``prior`` evenly spread counts per character, so few samples
    suffice; the ordinary model starts from a twentieth of that.
    """
    n = len(ALPHABET)
    pairs = samples.where(F.length("token") >= 2).select(
        "random", F.explode(F.transform(F.sequence(F.lit(1), F.length("token") - 1), lambda i: F.col("token").substr(i, F.lit(2)))).alias("pair")
    )
    counts = {True: [prior / n] * (n * n), False: [prior / 20 / n] * (n * n)}
    for r in pairs.groupBy("random", "pair").count().collect():  # at most two rows per pair of characters
        a, b = (ALPHABET.find(c) for c in r["pair"])
        if a >= 0 and b >= 0:
            counts[r["random"]][a * n + b] += r["count"]
    totals = {k: [sum(v[a * n : (a + 1) * n]) for a in range(n)] for k, v in counts.items()}
    return [math.log(counts[True][i] / totals[True][i // n]) - math.log(counts[False][i] / totals[False][i // n]) for i in range(n * n)]


def mean_ratio(token: Column, scores: list[float]) -> Column:
    """Mean log-likelihood ratio over a token's neighbouring characters."""
    table, pairs = F.lit(scores), F.length(token) - 1
    codes = F.transform(F.split(token, ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)
    ratios = F.zip_with(F.slice(codes, 1, pairs), F.slice(codes, 2, pairs), lambda a, b: F.get(table, a * len(ALPHABET) + b))
    return F.aggregate(ratios, F.lit(0.0), lambda total, r: total + r) / pairs


def _length_class(token: Column) -> Column:
    return F.greatest(*(F.when(F.length(token) >= n, n) for n in LENGTHS), F.lit(0))


def fit_limits(samples: DataFrame, scores: list[float], false_alarms: float = 1e-4) -> dict[int, float]:
    """For each class of lengths, the ratio that at most this share of ordinary samples exceeds.

    The samples should be others than those that gave ``scores``. Without ordinary samples of 20
    characters or more, ``MIN_RATIO`` decides on those; shorter classes without any are never reported.
    No limit is below ``MIN_RATIO``.
    """
    ordinary = samples.where(~F.col("random") & F.col("token").rlike(f"^(?:{TOKEN})$"))
    ratios = ordinary.select(_length_class(F.col("token")).alias("length"), mean_ratio(F.col("token"), scores).alias("ratio"))
    limits = ratios.groupBy("length").agg(F.percentile_approx("ratio", 1 - false_alarms, 100_000).alias("limit"))
    return ONLY_LONG | {r["length"]: max(r["limit"], MIN_RATIO) for r in limits.collect()}  # one row per class


def looks_random(token: Column, scores: list[float], limits: dict[int, float]) -> Column:
    limit = F.coalesce(*(F.when(F.length(token) >= n, F.lit(limits.get(n, math.inf))) for n in sorted(LENGTHS, reverse=True)))
    return F.when(token.rlike(_PLAIN) | (limit == math.inf), False).otherwise(mean_ratio(token, scores) > limit)


def secrets(text: Column, scores: list[float], limits: dict[int, float]) -> Column:
    """All spans of a text, by start and then in the order assign, access, hex; ``random`` ones lie outside the others."""
    found = {
        "assign": find_all(text, ASSIGN, _assigned),
        "access": find_all(text, ACCESS),
        "hex": find_all(text, HEX),
        "random": find_all(text, TOKEN, lambda token: looks_random(token, scores, limits)),
    }
    kinds = F.array(*map(F.lit, found))

    def keyed(k: int, places: Column) -> Column:
        return F.transform(places, lambda m: F.struct(m["start"].alias("start"), F.lit(k).alias("k"), m["end"].alias("end")))

    return F.transform(F.array_sort(F.concat(*map(keyed, range(len(found)), found.values()))), lambda s: F.struct(F.get(kinds, s["k"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def scan(docs: DataFrame, scores: list[float], column: str = "secrets", limits: dict[int, float] = ONLY_LONG) -> DataFrame:
    """Add the spans of ``text`` as a column, which takes the place of one of that name."""
    return docs.withColumn(column, secrets(tables.text_or_empty(), scores, limits))


def fit(docs: DataFrame) -> tuple[list[float], dict[int, float]]:
    """Character models and limits for ``docs``: a third of all different tokens choose the limits."""
    samples = tables.stored(labelled_tokens(docs), "tokens")
    held_out = F.pmod(F.xxhash64("token"), F.lit(3)) == 0
    scores = fit_pair_scores(samples.where(~held_out))
    return scores, fit_limits(samples.where(held_out), scores)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the number of finds of each pattern and all spans."""
    docs = tables.read(spark, folder, "documents").select("doc_id", "text")
    scores, limits = fit(docs)
    found = scan(docs, scores, limits=limits)
    column = F.col("secrets")
    return found.select(
        "doc_id",
        *(spans.count_kind(column, k).alias(f"n_{k}") for k in BASE_KINDS),
        spans.digest(column, BASE_KINDS).alias("base_sha256"),
        spans.joined(column).alias("spans"),
    )
