"""Packs documents into training sequences of a fixed length, with least slack.

Every sequence is filled as full as the lengths still available allow: the
longest piece left opens it, and a subset-sum table kept as the bits of one
integer finds the fullest combination of other pieces for the rest, which is
then removed.  Only the number of pieces of each length matters for that, so
the choice is made once on a histogram of at most ``capacity`` counts, and a
combination is taken as often as its lengths last.  Spark numbers the pieces
of each length across partitions and looks their places up.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.llm.word_encoder import encoder
from encore.session import scratch_path


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2, keep_ids: bool = False,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encoded documents, cut where longer than ``capacity``.

    A null text counts as empty, so it holds only ``end_id``.  Of a cut
    document the first piece takes the remainder and the others are full.
    Returns ``id_col``, piece, start, length, ids_crc32, and with ``keep_ids``
    the ids as little-endian unsigned 32-bit integers; ``part`` and ``slot``
    number the pieces of a length within their task, for :func:`pack`.
    """
    end = int(end_id).to_bytes(4, "little")
    id_type = docs.schema[id_col].dataType
    schema = T.StructType([T.StructField(id_col, id_type), T.StructField("piece", T.IntegerType()),
                           *(T.StructField(c, T.LongType()) for c in ("start", "length", "ids_crc32")),
                           T.StructField("part", T.IntegerType()), T.StructField("slot", T.LongType())])
    if keep_ids:
        schema = schema.add("ids", T.BinaryType())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer)
        seen = np.zeros(capacity + 1, np.int64)
        part = TaskContext.get().partitionId()
        for batch in batches:
            for lo in range(0, batch.num_rows, 2048):
                rows = batch.slice(lo, 2048)
                out: list[list] = [[] for _ in range(7)]
                for row, ids in enumerate(words.encode(rows[1])):
                    ids += end
                    total = len(ids) // 4
                    cuts = [0, *range(total % capacity or capacity, total + 1, capacity)] if total > capacity \
                        else [0, total]
                    for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        own = ids[4 * a:4 * b]
                        for column, value in zip(out, (row, piece, a, b - a, zlib.crc32(own), seen[b - a], own)):
                            column.append(value)
                        seen[b - a] += 1
                n = len(out[0])
                columns = [rows[0].take(pa.array(out[0], pa.int32())), pa.array(out[1], pa.int32()),
                           *(pa.array(c, pa.int64()) for c in out[2:5]), pa.array([part] * n, pa.int32()),
                           pa.array(out[5], pa.int64()), *([pa.array(out[6], pa.binary())] if keep_ids else [])]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(cut, schema)


def fullest(left: dict[int, int], room: int) -> dict[int, int]:
    """The combination of the lengths ``left`` (length: count, longest first) that fills ``room`` best."""
    reach, steps, goal = 1, [], 1 << room
    within = 2 * goal - 1
    for length, count in left.items():
        if length > room or not count:
            continue
        count, times = min(count, room // length), 1
        while count:
            times = min(times, count)
            steps.append((length, times, reach))
            reach |= (reach << (length * times)) & within
            count -= times
            times *= 2
        if reach & goal:
            break
    total, taken = reach.bit_length() - 1, {}
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            taken[length] = taken.get(length, 0) + times
            total -= length * times
    return taken


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go, from the number of pieces by length.

    Rows of (length, first, uses, sequence, offset): from the piece numbered
    ``first`` on, each sequence from ``sequence`` on takes the next ``uses``
    pieces of that length, side by side from ``offset``.
    """
    left = dict(sorted(((k, v) for k, v in counts.items() if v), reverse=True))
    used, rows, sequence = dict.fromkeys(left, 0), [], 0
    while left:
        longest = next(iter(left))
        left[longest] -= 1
        taken = fullest(left, capacity - longest)
        left[longest] += 1
        taken[longest] = taken.get(longest, 0) + 1
        times, offset = min(left[k] // n for k, n in taken.items()), 0
        for length, uses in taken.items():
            rows.append((length, used[length], uses, sequence, offset))
            offset += length * uses
            used[length] += uses * times
            left[length] -= uses * times
            if not left[length]:
                del left[length]
        sequence += times
    return rows


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to the rows of :func:`token_pieces`.

    The pieces are stored in the shared scratch folder first, so their numbers
    hold when an executor is lost.  Equal lengths may be placed in any order.
    """
    spark = pieces.sparkSession
    stored = scratch_path(spark, "pieces")
    pieces.write.option("compression", "zstd").parquet(stored)
    pieces = spark.read.parquet(stored)
    # One row for each length in each part, whatever the number of documents.
    counts = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("length").orderBy("part")) - F.col("_n")
    bases = counts.withColumn("_base", before).drop("_n")
    histogram = pieces.groupBy("length").count().collect()  # at most ``capacity`` rows
    plan = np.array(sorted(plan_sequences({r["length"]: r["count"] for r in histogram}, capacity)), np.int64)
    # The small table travels, so the ids of the pieces are never shuffled.
    numbered = pieces.join(F.broadcast(bases), ["length", "part"]).withColumn("_number", F.col("slot") + F.col("_base"))
    columns = [c for c in pieces.columns if c not in ("part", "slot")]
    keys = (plan[:, 0] << 48) + plan[:, 1] if len(plan) else None

    # Only two numbers of a piece go through Python; its ids stay where they are.
    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        length, number = length.to_numpy(np.int64), number.to_numpy(np.int64)
        if not len(length):
            return pd.DataFrame({"sequence_id": length, "offset": length})
        row = plan[np.searchsorted(keys, (length << 48) + number, "right") - 1]
        later, beside = np.divmod(number - row[:, 1], row[:, 2])
        return pd.DataFrame({"sequence_id": row[:, 3] + later, "offset": row[:, 4] + beside * length})

    return numbered.withColumn("_place", place("length", "_number")).select(*columns, "_place.*")


def sequences(packed: DataFrame) -> DataFrame:
    """The training sequences themselves, from packed pieces that kept their ids.

    Returns sequence_id, length and ids (little-endian unsigned 32-bit).  A
    sequence gathers at most ``capacity`` tokens.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), parts.alias("_parts")).select(
        "sequence_id", "length",
        F.aggregate("_parts", F.expr("cast('' as binary)"), lambda all_, x: F.concat(all_, x["ids"])).alias("ids"))
