"""Keep one whole row per key, chosen by an explicit order.

Both operators are aggregations (``min_by`` / ``max_by`` over a struct of
the row), so Spark combines map-side before the shuffle: a key holding a
large share of all rows sends at most one row per input partition across
the network, and no key's rows ever meet in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cols(items) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence, chooser) -> DataFrame:
    row = F.struct(*[F.col(c) for c in df.columns])
    rank = F.struct(*_cols(order))
    picked = df.groupBy(*keys).agg(chooser(row, rank).alias("_row"))
    return picked.select("_row.*")


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence) -> DataFrame:
    """The row with the least ``order`` per key (nulls in ``order`` sort first)."""
    return _pick(df, keys, order, F.min_by)


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence) -> DataFrame:
    """The row with the greatest ``order`` per key (a null ``order`` field counts as least)."""
    return _pick(df, keys, order, F.max_by)
