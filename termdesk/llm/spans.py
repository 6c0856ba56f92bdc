"""Marked places in a text: arrays of ``struct<kind, start, end>``.

``start`` and ``end`` count characters (code points) from 0; ``end`` is exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<kind:string,start:int,end:int>>"


def joined(spans: Column) -> Column:
    """``kind:start:end`` of each span in its order, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def of_kinds(spans: Column, kinds: tuple[str, ...]) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def digest(spans: Column, kinds: tuple[str, ...]) -> Column:
    """SHA-256 of the joined spans of the given kinds, to compare results without listing them."""
    return F.sha2(joined(of_kinds(spans, kinds)), 256)
