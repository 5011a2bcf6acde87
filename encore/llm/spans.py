"""Marked stretches of text: their type, their order and a digest.

A span is (kind, start, end, learned): code points, end exclusive; ``learned``
tells what a model added from what fixed patterns found.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                                  T.StructField("end", T.IntegerType()), T.StructField("learned", T.BooleanType())]))

#: Covers what is already marked: half of a surrogate pair, which no stored text can hold.
COVER = "\ud800"


def covered(text: str, found: Iterable[tuple[int, int]]) -> str:
    """``text``, equally long, with the (start, end) stretches of ``found`` covered, in one pass over both."""
    parts, at = [], 0
    for start, end in sorted(found):
        if end > at:
            parts += text[at:start], COVER * (end - max(at, start))
            at = end
    return "".join([*parts, text[at:]]) if parts else text


def count_of(spans: Column, kind: str) -> Column:
    """How many spans of ``kind`` the fixed patterns found."""
    return F.size(F.filter(spans, lambda s: (s["kind"] == kind) & ~s["learned"])).cast("long")


def joined(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def base_digest(spans: Column) -> Column:
    """SHA-256 of the joined spans that the fixed patterns found."""
    return F.sha2(joined(F.filter(spans, lambda s: ~s["learned"])), 256)
