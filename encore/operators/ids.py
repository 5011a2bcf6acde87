"""Dense surrogate keys 1..N in a given order, without a single-task window.

A global ``row_number()`` would move every row into one partition.  Instead:

1. range-partition and sort by the order (balanced partitions, even when one
   value of the leading column is very common, because the full order key is
   nearly unique);
2. tag rows with ``monotonically_increasing_id`` -- its upper bits are the
   partition index and its lower 33 bits the row's position in the partition;
3. store the rows in the shared checkpoint folder, which pins the numbering
   and cuts the lineage, so a lost executor cannot renumber rows (the input is
   kept only for the sampling and writing jobs, then released);
4. count rows per partition (one small row per partition), turn the counts
   into offsets, and add them back with a broadcast join whose size is
   bounded by the number of partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.session import stored

_LOW_BITS = (1 << 33) - 1


def assign_dense_ids(df: DataFrame, order: Sequence[Column], id_col: str, start: Column | int = 0,
                     columns: Sequence[str] | None = None) -> DataFrame:
    """Number rows ``start + 1 .. start + N`` in ``order``; ``id_col`` goes first.

    ``start`` may be a literal or a one-value column expression such as the
    greatest id already stored (computed by the caller as a scalar).
    Rows equal in every order key get consecutive ids in arbitrary order.
    """
    keep = list(columns or df.columns)
    # The range bounds are sampled in a job of their own; keeping the input
    # for the two jobs that follow saves computing it twice.
    already_kept = df.storageLevel != StorageLevel.NONE
    source = df if already_kept else df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tagged = stored(source.repartitionByRange(*order)
                              .sortWithinPartitions(*order)
                              .withColumn("_mono", F.monotonically_increasing_id()), "numbered")
    finally:
        if not already_kept:
            source.unpersist()
    tagged = tagged.withColumn("_part", F.shiftrightunsigned("_mono", 33))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
    )
    base = start if isinstance(start, Column) else F.lit(start)
    numbered = tagged.join(F.broadcast(offsets), "_part").withColumn(
        id_col, (base + F.col("_offset") + F.col("_mono").bitwiseAND(F.lit(_LOW_BITS)) + 1).cast("long"))
    return numbered.select(id_col, *[c for c in keep if c != id_col])
