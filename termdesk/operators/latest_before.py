"""Match each probe event with the latest earlier build event on the same key.

This is an as-of join with a bounded look-back. A self-join would pair every two
events of a key, and one sort per key would put a key holding a large share of rows
into one task. Instead time is cut into buckets (a day by default), and:

1. Within each (key, bucket), one sort of build and probe events gives every probe the
   latest build before it in its own bucket.
2. A small summary holds each (key, bucket)'s last build. A running "last" over the
   summary, ordered by bucket, carries the latest build from earlier buckets into every
   bucket that has probes.
3. A probe without a build earlier in its own bucket takes the carried one.

Nothing is copied between buckets, so buckets can be as narrow as the data needs. The
summary has one row per (key, bucket) with builds, far fewer than events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUILD = "struct<t:timestamp_ntz,bid:string>"


def _point(c: Column) -> Column:
    """The (time, id) of a build struct; NULL stays NULL."""
    return F.when(c.isNotNull(), F.struct(c["t"].alias("t"), c["bid"].alias("bid")))


def _pick(first: Column, fallback: Column, pid: Column) -> Column:
    """``first`` unless it is the probe's own event, then ``fallback``."""
    return F.when(first["bid"] == pid, fallback).otherwise(first)


def latest_build_before_probe(
    build: DataFrame,
    probe: DataFrame,
    key: str,
    lookback_seconds: int,
    bucket_seconds: int = 86400,
) -> DataFrame:
    """For each probe row, the latest build row with ``time <= probe time`` and the same key.

    ``build`` and ``probe`` have columns (key, time, id). Build rows are ordered by
    (time, id), so among equal times the greatest id is latest. A probe never matches
    the build row with its own id; the build row before it is used instead. Returns
    (key, id, time, match_id, match_time) for probes with a match at most
    ``lookback_seconds`` earlier.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")

    def bucket(ts: Column) -> Column:
        # Seconds since a fixed local epoch: zone-free, so every bucket is equally wide.
        return F.floor((ts - epoch).cast("decimal(20,6)") / F.lit(bucket_seconds))

    def point(t: str, bid: str) -> Column:
        return F.struct(F.col(t).alias("t"), F.col(bid).alias("bid"))

    b = build.select(key, F.col("time").alias("t"), F.col("id").alias("bid")).withColumn("_bucket", bucket(F.col("t")))
    in_bucket = Window.partitionBy(key, "_bucket").orderBy("t", "bid")
    b = b.withColumn("_prev", F.lag(point("t", "bid")).over(in_bucket))
    p = probe.select(key, F.col("time").alias("t"), F.col("id").alias("pid")).withColumn("_bucket", bucket(F.col("t")))

    # 1. Latest build before each probe inside its own bucket. Builds sort before probes
    #    at the same time, since a build at the probe's time counts as earlier.
    events = b.select(
        key, "_bucket", "t", F.lit(0).alias("_kind"), F.col("bid"),
        F.struct(F.col("t").alias("t"), F.col("bid").alias("bid"), F.col("_prev").alias("prev")).alias("_b"),
        F.lit(None).cast("string").alias("pid"),
    ).unionByName(
        p.select(
            key, "_bucket", "t", F.lit(1).alias("_kind"), F.lit(None).cast("string").alias("bid"),
            F.lit(None).cast(f"struct<t:timestamp_ntz,bid:string,prev:{_BUILD}>").alias("_b"), "pid",
        )
    )
    running = (
        Window.partitionBy(key, "_bucket")
        .orderBy("t", "_kind", "bid")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    probes = events.withColumn("_own", F.last("_b", ignorenulls=True).over(running)).where(F.col("_kind") == 1)

    # 2. Per (key, bucket): its last build, and the latest build of all earlier buckets
    #    carried forward over buckets. Each carried build keeps the build before it (in
    #    its own bucket, or carried into that bucket) in case it is the probe's own event.
    summary = b.groupBy(key, "_bucket").agg(
        F.max(F.struct(F.col("t").alias("t"), F.col("bid").alias("bid"), F.col("_prev").alias("prev"))).alias("_last")
    )
    slots = (
        summary.unionByName(
            p.select(key, "_bucket").distinct().withColumn("_last", F.lit(None).cast(summary.schema["_last"].dataType))
        )
        .groupBy(key, "_bucket")
        .agg(F.max("_last").alias("_last"))
    )
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    slots = slots.withColumn("_before", F.last("_last", ignorenulls=True).over(earlier))
    info = F.when(
        F.col("_last").isNotNull(),
        F.struct(
            F.col("_last.t").alias("t"),
            F.col("_last.bid").alias("bid"),
            F.coalesce(F.col("_last.prev"), _point(F.col("_before"))).alias("prev"),
        ),
    )
    slots = slots.withColumn("_info", info).withColumn("_carry", F.last("_info", ignorenulls=True).over(earlier))
    slots = slots.select(key, "_bucket", "_carry")

    # 3. Own bucket first, then the carried build; skip the probe's own build event.
    own_prev = F.coalesce(F.col("_own.prev"), _point(F.col("_carry")))
    own = _point(F.col("_own"))
    carry = _point(F.col("_carry"))
    carry_prev = F.col("_carry.prev")
    pid = F.col("pid")
    matched = probes.join(slots, [key, "_bucket"], "left").withColumn(
        "_m",
        F.when(F.col("_own").isNotNull(), _pick(own, own_prev, pid)).otherwise(_pick(carry, carry_prev, pid)),
    )
    ok = F.col("_m.bid").isNotNull() & (F.col("_m.bid") != pid)
    in_range = (F.col("t") - F.col("_m.t")).cast("decimal(20,6)") <= F.lit(lookback_seconds)
    return matched.where(ok & in_range).select(
        key,
        F.col("pid").alias("id"),
        F.col("t").alias("time"),
        F.col("_m.bid").alias("match_id"),
        F.col("_m.t").alias("match_time"),
    )
