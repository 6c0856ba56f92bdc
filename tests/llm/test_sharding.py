"""Shards follow their weights, and a change below one node moves rows only into or out of it."""

from collections import Counter

from pyspark.sql import functions as F

from termdesk.llm.sharding import balanced_tree, shard_documents, shard_of, with_new_region
from tests.llm.rows import table, write


def test_weights_and_confined_movement(spark):
    tree = {"north": {"a": {0: 1.0, 1: 3.0}}, "south": {"b": {2: 2.0}, "c": {3: 2.0, 4: 0.0}}}
    heavier = {**tree, "south": {"b": {2: 2.0}, "c": {3: 1.0, 4: 1.0}}}
    rows = spark.range(40_000).select(shard_of(F.col("id"), tree).alias("old"), shard_of(F.col("id"), heavier).alias("new")).collect()
    share = {s: n / len(rows) for s, n in Counter(r.old for r in rows).items()}
    assert set(share) == {0, 1, 2, 3}
    assert all(abs(share[s] - w / 8) < 0.01 for s, w in {0: 1, 1: 3, 2: 2, 3: 2}.items())
    assert {(r.old, r.new) for r in rows if r.old != r.new} == {(3, 4)}


def test_a_new_region_only_takes(spark):
    tree = balanced_tree(16)
    rows = spark.range(20_000).select(shard_of(F.col("id"), tree).alias("old"), shard_of(F.col("id"), with_new_region(tree, 16)).alias("new")).collect()
    assert {r.new for r in rows if r.old != r.new} == {16}
    assert {r.old for r in rows} == set(range(16))


def test_slots_have_no_gaps(spark, tmp_path):
    write(table(spark, [(i % 300, "é" if i % 2 else None) for i in range(600)] + [(None, "x")]), tmp_path, "documents")
    rows = shard_documents(spark, str(tmp_path)).collect()
    assert len(rows) == 601
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert {r["size"] for r in rows} == {1, 2, 3}
