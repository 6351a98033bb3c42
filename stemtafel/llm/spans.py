"""Found spans of text: their column type and their compact text form."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, functions as F

#: Spans count code points; ``end`` is exclusive.
SPANS = "array<struct<kind: string, start: int, end: int>>"


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long")


def digest_of_kinds(spans: Column, kinds: Sequence[str]) -> Column:
    """SHA-256 of the text form of the spans of some kinds."""
    return F.sha2(spans_text(F.filter(spans, lambda x: x["kind"].isin(*kinds))), 256)
