"""Exact nearest vectors by inner product, as products of matrix tiles.

The vectors are packed into blocks: query blocks and shards of all rows.  A
tile is one query block against one shard, a single matrix product whose best
scores are selected at once, so no pair of vectors ever becomes a row.  The
short lists of a query are then merged in two steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def integer_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int = 64) -> DataFrame:
    """(id, vector) with each component as floor(scale * x), a long.

    Leaves out vectors that are null or hold null or non-finite components.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    x = F.col(vector_col).cast("array<double>")
    return (vectors.filter(F.col(vector_col).isNotNull() & F.coalesce(F.forall(x, finite), F.lit(False)))
                   .select(F.col(id_col).cast("long").alias("id"),
                           F.transform(x, lambda v: F.floor(v * scale).cast("long")).alias("vector")))


def _blocks(vectors: DataFrame, rows: int, name: str) -> DataFrame:
    """Rows packed as blocks of at most ``rows`` vectors of one dimension: (dim, <name>_ids, <name>_data)."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list] = {}

        def block(dim: int) -> pa.RecordBatch:
            ids, data = zip(*waiting.pop(dim))
            return pa.RecordBatch.from_arrays(
                [pa.array([dim], pa.int32()), pa.array([np.array(ids, "<i8").tobytes()], pa.binary()),
                 pa.array([np.concatenate(data).tobytes()], pa.binary())], names=["dim", f"{name}_ids", f"{name}_data"])

        for batch in batches:
            column = batch["vector"]
            values, offsets = column.values.to_numpy().astype("<f8"), column.offsets.to_numpy()
            for i, id_ in enumerate(batch["id"].to_pylist()):
                own = values[offsets[i]:offsets[i + 1]]
                waiting.setdefault(len(own), []).append((id_, own))
                if len(waiting[len(own)]) == rows:
                    yield block(len(own))
        for dim in list(waiting):
            yield block(dim)

    return vectors.mapInArrow(packed, f"dim int, {name}_ids binary, {name}_data binary")


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to the smaller id."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        among = np.flatnonzero(scores >= least)
    else:
        among = np.arange(len(scores))
    return among[np.lexsort((ids[among], -scores[among]))[:k]]


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, query_rows: int = 512, shard_rows: int = 8192) -> DataFrame:
    """(query_id, rank, id, score) of each query's ``k`` highest inner products.

    ``vectors`` has (id, vector), integers small enough that a product sum
    stays below 2**53; ``is_query`` marks the queries by ``id``.  A row is no
    candidate for queries with its own id; ties go to the smaller id.  Vectors
    of different dimensions don't meet.  Rows with a null id can't be named,
    so they take no part.  Of repeated rows each counts.
    """
    vectors = vectors.filter(F.col("id").isNotNull())
    queries, shards = _blocks(vectors.filter(is_query), query_rows, "q"), _blocks(vectors, shard_rows, "s")
    # Every query must meet every shard; the pairs are blocks, dealt out over all tasks.
    tiles = max(1, int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    shards = shards.withColumn("tile", F.pmod(F.xxhash64("s_ids"), F.lit(tiles)))
    queries = queries.withColumn("tile", F.explode(F.expr(f"sequence(0L, {tiles - 1}L)")))
    schema = "query_id long, id long, score long"

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                dim, q_ids, q_data, s_ids, s_data = (c[row].as_py() for c in batch.columns)
                q_ids, s_ids = np.frombuffer(q_ids, "<i8"), np.frombuffer(s_ids, "<i8")
                q, s = (np.frombuffer(x, "<f8").reshape(len(i), dim) for i, x in ((q_ids, q_data), (s_ids, s_data)))
                scores = q @ s.T
                scores[q_ids[:, None] == s_ids[None, :]] = -np.inf
                out = []
                for query, own in zip(q_ids, scores):
                    best = _best(own, s_ids, k)
                    best = best[own[best] > -np.inf]
                    out.append((np.full(len(best), query), s_ids[best], own[best].astype(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)],
                                                 names=["query_id", "id", "score"])

    pairs = queries.join(shards, ["tile", "dim"]).select("dim", "q_ids", "q_data", "s_ids", "s_data")
    lists = pairs.mapInArrow(multiply, schema)
    order = [F.col("score").desc(), F.col("id")]
    # Merging first within groups of shards keeps what one task holds of a query short.
    lists = lists.withColumn("_group", F.pmod(F.col("id"), F.lit(16)))
    for keys in (["query_id", "_group"], ["query_id"]):
        lists = lists.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))) \
            .filter(F.col("rank") <= k)
    return lists.select("query_id", "rank", "id", "score")
