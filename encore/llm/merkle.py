"""A Merkle tree over a dataset, its rows in groups, with a proof for every row.

Rows are hashed to leaves.  In each group, two neighbours at a time become the
hash of both (one alone, the hash of itself) until one node is left, and the
groups' nodes become the root of the whole dataset in the same way.

The tree is stored as records, found by digest: what lies ``SPAN`` levels below
a node.  To prove a row, a request goes down from the root.  The digits of the
row's place say which child to take; all others met on the way are kept, and
the path, read backwards, is the proof.  Requests for neighbours travel
together until their last record, so a record near the root is read once and
not once for each row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.operators.ids import assign_dense_ids
from encore.session import scratch_path

SPAN = 10
WIDTH = 1 << SPAN


def digest(*values: Column) -> Column:
    """SHA-256 over texts put together, in lowercase hex."""
    return F.sha2(F.concat(*values), 256)


def leaf(*values: Column) -> Column:
    """The digest of a row: each value as its length in bytes, a colon and its text; ``-`` for null."""
    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return digest(*map(part, values))


def _height(count: Column) -> Column:
    """Levels above ``count`` leaves: none for a single one."""
    return F.when(count > 1, F.length(F.bin(count - 1))).otherwise(0)


def _above(nodes: Column) -> Column:
    """The level above a list of neighbours."""
    pairs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / 2).cast("int"))
    return F.transform(pairs, lambda i: digest(F.get(nodes, 2 * i), F.coalesce(F.get(nodes, 2 * i + 1), F.lit(""))))


def _store(df: DataFrame, purpose: str) -> DataFrame:
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _grow(nodes: DataFrame, heights: int) -> tuple[list[DataFrame], DataFrame]:
    """The records over ``nodes`` (tree, place, height, digest), and the root of each tree (tree, digest).

    A record has the digest of its top node and the levels below it, the
    lowest first.
    """
    records = []
    for below in range(0, heights, SPAN):
        done = nodes.filter(F.col("height") <= below)
        levels = F.least(F.col("height") - below, F.lit(SPAN))
        blocks = nodes.filter(F.col("height") > below).groupBy("tree", "height", F.shiftright("place", SPAN).alias("place")) \
            .agg(F.transform(F.array_sort(F.collect_list(F.struct("place", "digest"))), lambda n: n["digest"]).alias("nodes"))
        grown = F.aggregate(F.sequence(F.lit(2), levels), F.array("nodes"), lambda all_, _: F.concat(
            all_, F.array(_above(F.element_at(all_, -1)))))
        blocks = blocks.select("tree", "place", "height",
                               F.when(levels > 1, grown).otherwise(F.array("nodes")).alias("levels"))
        blocks = _store(blocks.withColumn("digest", digest(F.concat_ws("", F.element_at("levels", -1)))), "merkle-records")
        records.append(blocks.select("digest", "levels"))
        nodes = done.unionByName(blocks.drop("levels"))
    return records, nodes.select("tree", "digest")


def _beside(levels: Column, place: Column) -> Column:
    """What stands before and after a node's way up through a record, the lowest level first."""
    def step(nodes: Column, level: Column) -> Column:
        at = F.call_function("shiftright", place, level)
        return F.struct(F.when(at % 2 == 1, F.get(nodes, at - 1)).otherwise("").alias("before"),
                        F.when(at % 2 == 0, F.coalesce(F.get(nodes, at + 1), F.lit(""))).otherwise("").alias("after"))

    return F.transform(levels, step)


def _descend(at: DataFrame, records: list[DataFrame], last: int = 0) -> DataFrame:
    """Takes requests (tree, place, height, digest, path) down through all records but the lowest ``last``."""
    for number in range(len(records) - 1, last - 1, -1):
        idle = at.filter(F.col("height") <= number * SPAN)
        found = at.filter(F.col("height") > number * SPAN).join(records[number], "digest")
        taken = found.select("tree", "place", "height", "path", "levels",
                             F.posexplode(F.element_at("levels", 1)).alias("digit", "digest"))
        at = idle.unionByName(taken.select(
            "tree", (F.col("place") * WIDTH + F.col("digit")).alias("place"), "height", "digest",
            F.concat("path", F.array(_beside(F.col("levels"), F.col("digit")))).alias("path")))
    return at


def prove(rows: DataFrame, group: str, key: str, hashed: str = "leaf") -> DataFrame:
    """Adds ``subroot``, ``root`` and ``path`` to ``rows``, which have their digest in the column ``hashed``.

    Groups come in the order of ``group`` (null first), rows of a group in the
    order of ``key`` (null first; equal keys by digest).  ``path`` holds, from
    the leaf up, what stands ``before`` and ``after`` the row's node on each
    level.  Repeated rows have leaves of their own; no rows give no rows.
    """
    spark, names = rows.sparkSession, rows.columns
    own = rows.select(F.col(group).alias("group"), F.col(key).alias("key"), F.col(hashed).alias("digest"),
                      F.struct(*names).alias("row"))
    first = [F.col("group").asc_nulls_first()]
    leaves = assign_dense_ids(own, [*first, F.col("key").asc_nulls_first(), F.col("digest")], "n")
    sizes = leaves.groupBy("group").agg(F.min("n").alias("first"), F.count(F.lit(1)).alias("size"))
    # A row for each group; stored, so that Spark broadcasts them only if they are few.
    groups = _store(assign_dense_ids(sizes, first, "tree"), "merkle-groups").select(
        F.col("group").alias("_group"), "first", (F.col("tree") - 1).alias("tree"), _height(F.col("size")).alias("height"))
    most, above = groups.agg(F.coalesce(F.max("height"), F.lit(0)), _height(F.count(F.lit(1)))).first()
    leaves = leaves.join(groups, F.col("group").eqNullSafe(F.col("_group"))).select(
        "tree", (F.col("n") - F.col("first")).alias("place"), "height", "digest", "row")

    records, subroots = _grow(leaves.drop("row"), most)
    over, root = _grow(subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("place"),
                                       F.lit(above).alias("height"), "digest"), above)
    found = root.first()  # one digest
    start = spark.range(1).select(
        F.lit(0).alias("tree"), F.col("id").alias("place"), F.lit(above).alias("height"),
        F.lit(found and found["digest"]).alias("digest"),
        F.expr("cast(array() as array<array<struct<before: string, after: string>>>)").alias("path"))
    tops = _descend(start, over).select(F.col("place").alias("tree"), "digest", "path", F.col("digest").alias("subroot"))
    tops = tops.join(groups, "tree").select("tree", F.lit(0).cast("long").alias("place"), "height", "digest", "path", "subroot")
    blocks = _descend(tops.drop("subroot"), records, last=1).join(tops.select("tree", "subroot"), "tree")
    if records:
        blocks = blocks.join(records[0], "digest", "left")  # a lone leaf has no record
    else:
        blocks = blocks.withColumn("levels", F.lit(None).cast("array<array<string>>"))

    # Neighbours share all but the last segment of their paths.
    asked = leaves.groupBy("tree", F.shiftright("place", SPAN).alias("place")).agg(
        F.collect_list(F.struct(F.col("place").bitwiseAND(F.lit(WIDTH - 1)).cast("int").alias("digit"), "row")).alias("rows"))
    answered = F.transform("rows", lambda r: F.struct(r["row"].alias("row"), F.flatten(F.reverse(F.concat(
        "path", F.array(_beside(F.coalesce("levels", F.array().cast("array<array<string>>")), r["digit"]))))).alias("path")))
    out = asked.join(blocks, ["tree", "place"]).select("subroot", F.explode(answered).alias("r"))
    return out.select("r.row.*", F.col("subroot"), F.lit(found and found["digest"]).alias("root"), F.col("r.path").alias("path"))


def siblings_digest(path: Column) -> Column:
    """The digest over all digests of a proof, from the leaf up."""
    return digest(F.concat_ws("", F.flatten(F.transform(path, lambda s: F.array(s["before"], s["after"])))))


def fold(node: Column, path: Column) -> Column:
    """The root that a leaf has by its proof."""
    return F.aggregate(path, node, lambda own, s: digest(s["before"], own, s["after"]))
