"""Ordered per-key operations split into time buckets.

``lag`` or a running count over one key's rows in time order would put all
of a key's rows into one task, and one account may produce a large share of
all events.  These operators window over (key, bucket) instead, where the
bucket is a coarse function of the leading order column (for example the
hour of the timestamp), and stitch bucket boundaries together with a small
per-(key, bucket) table.  That table holds one row per non-empty bucket, so
its size per key is bounded by the time span, not by the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(items) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def previous_value(df: DataFrame, key: Sequence[str], bucket: str, order: Sequence, value: str,
                   out: str) -> DataFrame:
    """Add ``out``: ``value`` of the previous row of the same key in ``order``.

    ``bucket`` must not decrease along ``order``.  The first row of a key gets
    null.  Rows are not moved across more partitions than (key, bucket).
    """
    keys = list(key)
    order_cols = _cols(order)
    inner = Window.partitionBy(*keys, bucket).orderBy(*order_cols)
    marked = df.withColumn("_prev_in", F.lag(F.struct(F.col(value).alias("v"))).over(inner))
    per_bucket = (df.groupBy(*keys, bucket)
                    .agg(F.max_by(F.col(value), F.struct(*order_cols)).alias("_last")))
    across = Window.partitionBy(*keys).orderBy(bucket)
    per_bucket = per_bucket.select(*keys, bucket, F.lag("_last").over(across).alias("_prev_bucket"),
                                   F.lag(F.lit(True)).over(across).alias("_has_prev"))
    joined = marked.join(per_bucket, [*keys, bucket], "left")
    prev = F.when(F.col("_prev_in").isNotNull(), F.col("_prev_in.v")).otherwise(F.col("_prev_bucket"))
    return joined.withColumn(out, prev).withColumn(
        "_is_first", F.col("_prev_in").isNull() & F.col("_has_prev").isNull()
    ).withColumnRenamed("_is_first", f"{out}_is_first").drop("_prev_in", "_prev_bucket", "_has_prev")


def next_value(df: DataFrame, key: Sequence[str], bucket: str, order: Sequence, value: str,
               out: str) -> DataFrame:
    """Add ``out``: ``value`` of the next row of the same key in ``order`` (null for the last).

    ``bucket`` must not decrease along ``order``; the mirror of :func:`previous_value`.
    """
    keys = list(key)
    order_cols = _cols(order)
    inner = Window.partitionBy(*keys, bucket).orderBy(*order_cols)
    marked = df.withColumn("_next_in", F.lead(F.struct(F.col(value).alias("v"))).over(inner))
    per_bucket = (df.groupBy(*keys, bucket)
                    .agg(F.min_by(F.col(value), F.struct(*order_cols)).alias("_first")))
    across = Window.partitionBy(*keys).orderBy(bucket)
    per_bucket = per_bucket.select(*keys, bucket, F.lead("_first").over(across).alias("_next_bucket"))
    joined = marked.join(per_bucket, [*keys, bucket], "left")
    nxt = F.when(F.col("_next_in").isNotNull(), F.col("_next_in.v")).otherwise(F.col("_next_bucket"))
    return joined.withColumn(out, nxt).drop("_next_in", "_next_bucket")


def running_count(df: DataFrame, key: Sequence[str], bucket: str, order: Sequence, flag: str,
                  out: str) -> DataFrame:
    """Add ``out``: the number of rows with a true ``flag`` up to and including this row."""
    keys = list(key)
    inner = (Window.partitionBy(*keys, bucket).orderBy(*_cols(order))
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    counted = df.withColumn("_in", F.sum(F.col(flag).cast("long")).over(inner))
    totals = df.groupBy(*keys, bucket).agg(F.sum(F.col(flag).cast("long")).alias("_total"))
    before = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, bucket, F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_off"))
    joined = counted.join(offsets, [*keys, bucket], "left")
    return joined.withColumn(out, F.col("_off") + F.col("_in")).drop("_in", "_off")
