"""Group near-duplicate documents: a Hamming join over MinHash signatures, confirmed on full sets.

A document is the set of its five-word shingles. Equal sets form one class, and only classes are
compared. A class has a signature of 60 MinHash values of 16 bits, cut into 10 chunks of six. Two
signatures that differ in at most 19 places agree, in at least one chunk, in all places but one; so
each chunk is indexed under every choice of five of its six values, and all pairs within that
distance meet in a bucket. (At a likeness of 0.75, 15 places differ on average. Pairs beyond 19 mostly
meet as well: fewer than one in a thousand never does.)

First each class is compared with that one of its buckets' lowest members that looks most like it.
Confirmed links join components. Then, in buckets that still hold several components, every member is
compared with the first ``PIVOTS`` members, then with ``PIVOTS`` times as many more, and so on to the
last one, so that no pair of different components is left out. Large groups join in the early rounds,
which spares most of their pairs. Once at most ``WHOLE_BUCKET`` members of any bucket are left, one round
compares them all: more rounds would take longer than the pairs they spare. Pairs that share several buckets are compared in one of them. The
members that are left by then get a second, longer sketch, and only pairs that it finds close are
compared by their texts: in a large group of loose copies nearly all pairs are settled by sketches.

Words differ from each other regardless of the case of A-Z. A text with fewer than five words is one
shingle; one without words, or a null, has none and is linked with nothing, its own row included.
Rows that share a ``doc_id`` should be resolved before.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, LongType, StructType

from termdesk.llm import tables
from termdesk.llm.components import connected
from termdesk.llm.numbering import number_within, with_parts
from termdesk.llm.words import SHINGLE_WORDS, TextSlice, equal_earlier, find_words, mixed, per_text, shingles, text_slices

MIN_LIKENESS_PCT = 75
CHUNKS, CHUNK_VALUES = 10, 6
VALUES = CHUNKS * CHUNK_VALUES
# A sketch holds four bits of each of 128 MinHash values, as one pair of 64-bit columns for each bit.
SKETCH_VALUES, SKETCH_BITS = 128, 4
SKETCH = [f"sketch_{bit}{half}" for bit in range(SKETCH_BITS) for half in "ab"]
# Documents in contested buckets also get a long sketch: two bits of each of 1,024 MinHash values.
LONG_VALUES, LONG_BITS = 1024, 2
LONG_WORDS = LONG_VALUES // 64
LONG_SKETCH = [f"long_{word}" for word in range(LONG_BITS * LONG_WORDS)]
# At a likeness of 0.75, 192 of those differ on average; 254 lies five deviations above that.
MAX_LONG_DISTANCE = 254
PIVOTS = 8
# Once no open bucket has more members left than this, all their pairs are compared at once.
WHOLE_BUCKET = 4096
# At a likeness of 0.75, 30 of the 128 values differ on average; 54 lies five deviations above that.
MAX_SKETCH_DISTANCE = 54

SIGNATURE = StructType().add("n_shingles", LongType()).add("set_a", LongType()).add("set_b", LongType())
for _name in SKETCH:
    SIGNATURE.add(_name, LongType())
SIGNATURE.add("values", BinaryType())
_FACTORS = np.random.default_rng(5).integers(1, 2**63, SKETCH_VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LONG_FACTORS = np.random.default_rng(11).integers(1, 2**63, LONG_VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every distinct shingle, by text."""
    words = find_words(part, lower=True)
    hashes, first = shingles(words)
    counts = np.diff(words.offsets)
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    whole = np.zeros(len(short), np.uint64)
    for k in range(SHINGLE_WORDS - 1):
        at = np.minimum(words.offsets[short] + k, max(len(words.hash) - 1, 0))
        whole = np.where(counts[short] > k, mixed(whole + words.hash[at]), whole)
    hashes, text = np.concatenate([hashes, whole]), np.concatenate([words.text[first], short])
    order = np.argsort(text, kind="stable")
    hashes, text = hashes[order], text[order]
    earlier, _ = equal_earlier(hashes, text)
    return hashes[~earlier], text[~earlier]


def least_hashes(hashes: np.ndarray, n: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """MinHash values, one column for each factor, of texts that have ``n`` of the ``hashes`` each; 0 without any."""
    low, full = np.zeros((len(n), len(factors)), np.uint64), np.flatnonzero(n)
    if len(full):
        begins = (np.cumsum(n) - n)[full]
        for k, factor in enumerate(factors):
            low[full, k] = np.minimum.reduceat(hashes * factor, begins)
    return low


def bit_planes(low: np.ndarray, bits: int) -> list[np.ndarray]:
    """The first bits of each value: one table of 64-bit words for each bit."""
    return [np.packbits((low >> np.uint64(40 + bit)).astype(np.uint8) & 1, axis=1).view("<i8") for bit in range(bits)]


@F.arrow_udf(SIGNATURE)
def signature(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Size and identity of each text's shingle set, its sketch, and 60 MinHash values of 16 bits."""
    for batch in texts:
        columns: list[list] = [[] for _ in SIGNATURE]
        for part in text_slices(batch):
            hashes, text = shingle_sets(part)
            n = np.bincount(text, minlength=len(part))
            full = np.flatnonzero(n)
            low = least_hashes(hashes, n, _FACTORS)
            sums = np.zeros((len(part), 2), np.uint64)
            if len(full):
                for k in range(2):
                    sums[full, k] = np.add.reduceat(mixed(hashes + np.uint64(k + 1)), (np.cumsum(n) - n)[full])
            planes = bit_planes(low, SKETCH_BITS)
            values = (low[:, :VALUES] >> np.uint64(20)).astype("<u2")
            for column, found in zip(columns, (n, *sums.view(np.int64).T, *np.hstack(planes).T)):
                column.append(pa.array(np.ascontiguousarray(found), pa.int64()))
            columns[-1].append(pa.array([v.tobytes() for v in values], pa.binary()))
        kinds = [pa.int64()] * (len(SIGNATURE) - 1) + [pa.binary()]
        yield pa.StructArray.from_arrays([pa.chunked_array(c, k).combine_chunks() for c, k in zip(columns, kinds)], SIGNATURE.names)


@F.arrow_udf(ArrayType(LongType()))
def long_sketch(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The words of each text's long sketch, bit after bit."""
    for batch in texts:
        words = [np.zeros((0, LONG_BITS * LONG_WORDS), np.int64)]
        for part in text_slices(batch):
            hashes, text = shingle_sets(part)
            words.append(np.hstack(bit_planes(least_hashes(hashes, np.bincount(text, minlength=len(part)), _LONG_FACTORS), LONG_BITS)))
        flat = np.concatenate(words)
        yield pa.ListArray.from_arrays(np.arange(len(flat) + 1, dtype=np.int32) * flat.shape[1], pa.array(flat.ravel()))


@F.arrow_udf(ArrayType(LongType()))
def bucket_keys(values: pa.Array) -> pa.Array:
    """One key for every chunk of a signature and every place in it that may differ."""
    rows = np.frombuffer(b"".join(values.to_pylist()), "<u2").reshape(-1, CHUNKS, CHUNK_VALUES).astype(np.uint64)
    keys = np.empty((len(rows), CHUNKS, CHUNK_VALUES), np.uint64)
    for open_place in range(CHUNK_VALUES):
        key = np.arange(CHUNKS, dtype=np.uint64) * np.uint64(CHUNK_VALUES) + np.uint64(open_place + 1)
        for place in set(range(CHUNK_VALUES)) - {open_place}:
            key = mixed(key * np.uint64(1 << 16) + rows[:, :, place] + np.uint64(1))
        keys[:, :, open_place] = key
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * VALUES, pa.array(keys.ravel().view(np.int64)))


@F.arrow_udf(BooleanType())
def alike(pairs: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Are the full shingle sets of two texts alike enough?"""
    for left, right in pairs:
        found = []
        for at in range(0, len(left), 200):
            (a, na), (b, nb) = (_keyed_sets(side[at : at + 200]) for side in (left, right))
            common = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)[1]
            shared = np.bincount(a[1][common], minlength=len(na))
            found.append((shared > 0) & (100 * shared >= MIN_LIKENESS_PCT * (na + nb - shared)))
        yield pa.array(np.concatenate([np.zeros(0, bool), *found]))


def _keyed_sets(texts: pa.Array) -> tuple[tuple[np.ndarray, np.ndarray], np.ndarray]:
    """Shingles made distinct by row, with their rows, and the size of each row's set."""
    keys, rows, begin = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    for part in text_slices(texts):
        hashes, text = shingle_sets(part)
        rows.append(text + begin)
        keys.append(mixed(hashes + rows[-1].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
        begin += len(part)
    row = np.concatenate(rows)
    return (np.concatenate(keys), row), per_text(np.ones(len(row)), row, len(texts))


def _could_link(a: str, b: str):
    """Do sizes and sketches leave room for the wanted likeness?"""
    changed = [F.col(f"{a}.{bits}").bitwiseXOR(F.col(f"{b}.{bits}")) for bits in SKETCH]
    distance = sum(F.bit_count(functools.reduce(Column.bitwiseOR, half)) for half in (changed[::2], changed[1::2]))
    sizes = F.least(f"{a}.n_shingles", f"{b}.n_shingles") * 100 >= F.greatest(f"{a}.n_shingles", f"{b}.n_shingles") * MIN_LIKENESS_PCT
    return (F.col(f"{a}.root") != F.col(f"{b}.root")) & sizes & (distance <= MAX_SKETCH_DISTANCE), distance


def _long_distance(a: str, b: str) -> Column:
    """In how many places do two long sketches differ?

    They are columns, not arrays: with arrays the code for a pair gets too long for the JVM to compile.
    """
    changed = [F.col(f"{a}.{word}").bitwiseXOR(F.col(f"{b}.{word}")) for word in LONG_SKETCH]
    return sum(F.bit_count(functools.reduce(Column.bitwiseOR, changed[word::LONG_WORDS])) for word in range(LONG_WORDS))


def _confirmed(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Those pairs ``(a, b, ...)`` whose documents are alike on their full sets."""
    texts = docs.select("doc_id", "text")
    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return tables.stored(pairs.join(left, "a").join(right, "b").where(alike("text_a", "text_b")).select(pairs.columns), "links")


def _joined(roots: DataFrame, links: DataFrame) -> DataFrame:
    """``(rep, root)`` once links join components; only the components they touch are followed."""
    moved = connected(links.select(F.col("root_a").alias("a"), F.col("root_b").alias("b")))
    members = roots.join(moved.select(F.col("node").alias("root"), F.col("root").alias("new")), "root", "left")
    single = moved.withColumnRenamed("node", "rep").join(roots, "rep", "left_anti")
    return tables.stored(members.select("rep", F.coalesce("new", "root").alias("root")).unionByName(single), "components")


def _still_open(members: DataFrame, roots: DataFrame) -> DataFrame:
    """The members, with their components' roots, of buckets that hold several components."""
    here = members.join(roots, "rep", "left").withColumn("root", F.coalesce("root", "rep"))
    several = here.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("key")
    return here.join(several, "key")


def bucket_members(classes: DataFrame) -> DataFrame:
    """``(key, rep, least)`` for every class in a bucket with several, and the bucket's least member.

    Spark judges the keys by the size of the classes, 60 times too small, and would broadcast them all.
    """
    keys = classes.select("rep", F.explode(bucket_keys("values")).alias("key"))
    shared = keys.groupBy("key").agg(F.min("rep").alias("least"), F.max("rep").alias("high")).where("least < high").select("key", "least")
    return keys.hint("merge").join(shared, "key")


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)``; a component is named by its least ``doc_id``."""
    signed = tables.stored(docs.select("doc_id", signature("text").alias("s")).select("doc_id", "s.*"), "signatures")
    same = ["n_shingles", "set_a", "set_b"]
    classes = signed.where("n_shingles > 0").groupBy(*same, *SKETCH, "values").agg(F.min("doc_id").alias("rep"))
    classes = tables.stored(classes, "classes")

    members = tables.stored(bucket_members(classes), "buckets")
    traits = classes.select("rep", "n_shingles", *SKETCH)
    possible, distance = _could_link("x", "y")

    single = traits.withColumn("root", F.col("rep"))
    met = members.where("rep <> least").select("rep", "least").distinct().alias("m")
    met = met.join(single.alias("x"), F.col("m.rep") == F.col("x.rep")).join(single.alias("y"), (F.col("m.least") == F.col("y.rep")) & possible)
    nearest = met.groupBy(F.col("x.rep").alias("a")).agg(F.min_by("y.rep", distance).alias("b"))
    roots = connected(_confirmed(nearest, docs)).withColumnRenamed("node", "rep")

    rest = tables.stored(with_parts(_still_open(members.select("rep", "key"), roots)), "open-members")
    own_keys = rest.groupBy("rep").agg(F.collect_list("key").alias("keys"))
    texts = docs.select(F.col("doc_id").alias("rep"), "text")
    sketched = texts.join(own_keys, "rep").select("rep", "keys", long_sketch("text").alias("sketch"))
    sketched = sketched.select("rep", "keys", *(F.get("sketch", F.lit(i)).alias(word) for i, word in enumerate(LONG_SKETCH))).join(traits, "rep")
    places = number_within(rest, "key", "place").drop("part", "row")
    rest = tables.stored(places.join(tables.stored(sketched, "long-sketches"), "rep"), "open-buckets")
    first_shared = F.array_min(F.array_intersect("x.keys", "y.keys")) == F.col("x.key")
    close = _long_distance("x", "y") <= MAX_LONG_DISTANCE
    covered, width = 0, PIVOTS
    while (last := rest.agg(F.max("place")).first()[0] or 0) > covered:
        if last - covered < WHOLE_BUCKET:
            width = last - covered
        pivots = rest.where(F.col("place").between(covered, covered + width - 1))
        same_bucket = (F.col("x.key") == F.col("y.key")) & (F.col("x.place") > F.col("y.place"))
        met = rest.alias("x").join(pivots.alias("y"), same_bucket & possible & close & first_shared)
        ends = [F.col(f"{side}.{c}").alias(name) for side, c, name in (("x", "rep", "a"), ("y", "rep", "b"), ("x", "root", "root_a"), ("y", "root", "root_b"))]
        found = _confirmed(met.select(*ends), docs)
        covered, width = covered + width, width * PIVOTS
        if not found.isEmpty():
            roots = _joined(roots, found)
            if covered < last:
                rest = tables.stored(_still_open(rest.drop("root"), roots), "open-buckets")

    named = classes.select(*same, "rep").join(roots, "rep", "left").select(*same, F.coalesce("root", "rep").alias("component"))
    found = signed.select("doc_id", *same).join(named, same, "left")
    component = F.coalesce("component", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, and whether the document is the one to keep."""
    return group_near_duplicates(tables.read(spark, folder, "documents"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each group, with all its columns."""
    others = group_near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))
