"""Finds near-duplicate documents: sets of word runs with a Jaccard similarity of at least a threshold.

Exact, without comparing all pairs:

1. Each document becomes the set of its hashed 5-word runs.  Equal sets are one
   class from here on, whatever their number.
2. Similar sets share one of their first runs in any common order, so each
   class offers only that first fifth.  Frequent runs come last in the order:
   a passage that many documents quote links nobody by itself.
3. Classes with a common run and sizes that allow the similarity form a tile.
   Members are first compared with one hub, which settles whole groups of
   copies.
4. Each set has a bitmap of hashed runs.  The bits that one bitmap has and the
   other lacks bound the overlap from above; only pairs that can still reach
   the threshold have their runs intersected.
5. Members of one tile that are still apart are compared by their bitmaps in
   blocks.  Those that may be similar form clusters, over all tiles, and a
   cluster is compared in blocks where a task has all runs.  So the runs of a
   set travel once for its cluster instead of once for each of its tiles.  Both
   steps give links that join groups, fewer than a block has members.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.llm.text_arrays import Texts, mix, shingles, slices
from encore.operators.components import connected_components
from encore.session import passing_scratch, scratch_path

#: Runs are counted in so many buckets; a run in a bucket far above the mean is frequent.
BUCKETS = 1 << 18
#: Members of a tile that one task compares with as many others.
BLOCK = 1000
#: The runs of a block's members take about so many bytes at most.
BLOCK_BYTES = 8 << 20
#: Tiles of up to so many members are joined directly: a few pairs for each member.
FEW = 16
#: Tiles carry bitmaps of up to so many bytes; the whole ones decide later.
SHORT = 512
#: A task sorts about so many of the first runs of all classes.
SORTED = 500_000


def _sets(texts: Texts, size: int, rank: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed runs, text after text, and where each text's start; in order of ``rank``, then hash."""
    doc, run = shingles(texts, size)
    order = np.lexsort((run, doc) if rank is None else (run, rank[run % np.uint64(BUCKETS)], doc))
    doc, run = doc[order], run[order]
    new = np.ones(len(run), bool)
    new[1:] = (run[1:] != run[:-1]) | (doc[1:] != doc[:-1])
    return run[new], np.searchsorted(doc[new], np.arange(len(texts.offsets)))


def _stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared scratch folder, so later steps don't compute it again."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def frequent_levels(docs: DataFrame, size: int) -> np.ndarray:
    """For each bucket of runs how far it lies above the mean: 0, or the power of two above it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for texts in slices(batch[0]):
                total += np.bincount((shingles(texts, size)[1] % np.uint64(BUCKETS)).astype(np.int64),
                                     minlength=BUCKETS)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["bucket", "n"])

    counts = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(BUCKETS, np.int64)
    found = counts.toArrow()  # at most BUCKETS rows
    total[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return np.maximum(0, np.log2(np.maximum(total, 1) / (total.mean() + 4 * total.mean() ** 0.5 + 4)) + 1).astype(np.int8)


def _signatures(docs: DataFrame, rank: np.ndarray, size: int, percent: int) -> DataFrame:
    """doc_id, n, the set's fingerprint, its first runs and its bitmap, for each document."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch[1]):
                runs, at = _sets(texts, size, rank)
                n = np.diff(at)
                sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(runs + np.uint64(k)), dtype=np.uint64)])
                        for k in (1, 2)]
                # With at least percent of n runs in common, one of the first that may differ and one more is.
                first = np.where(n > 0, n - -(-n * percent // 100) + 1, 0)
                heads = [runs[a:a + k].view(np.int64) for a, k in zip(at, first)]
                common = np.concatenate([[0], np.cumsum(rank[runs % np.uint64(BUCKETS)] > 0)])
                often = common[at[:-1] + first] - common[at[:-1]]
                # All bitmaps lie end to end, a multiple of eight bits each.
                width = np.where(n > 0, 1 << np.maximum(6, np.ceil(np.log2(n + 1)).astype(np.int64) + 2), 0)
                ends = np.cumsum(width)
                flags = np.zeros(width.sum(), bool)
                flags[np.repeat(ends - width, n) + (runs >> np.uint64(20)).astype(np.int64) % np.repeat(width, n)] = True
                packed = np.packbits(flags).tobytes()
                bits = [packed[(b - w) // 8:b // 8] for b, w in zip(ends.tolist(), width.tolist())]
                short = [_folded(np.frombuffer(b, np.uint8)[None], SHORT).tobytes() if len(b) > SHORT else b for b in bits]
                offsets = np.concatenate([[0], np.cumsum(first)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch[0].slice(texts.first, len(n)), pa.array(n),
                     *(pa.array((s[at[1:]] - s[at[:-1]]).view(np.int64)) for s in sums),
                     pa.ListArray.from_arrays(offsets, np.concatenate(heads) if heads else np.zeros(0, np.int64)),
                     pa.array((first - often).astype(np.int32)), pa.array(bits, pa.binary()), pa.array(short, pa.binary())],
                    names=["doc_id", "n", "set_a", "set_b", "first", "rare", "bits", "short"])

    return docs.select("doc_id", "text").mapInArrow(
        sign, "doc_id long, n long, set_a long, set_b long, first array<long>, rare int, bits binary, short binary")


def _folded(bits: np.ndarray, length: int) -> np.ndarray:
    """Bitmaps (rows) brought to ``length``, a power of two below their own."""
    return np.bitwise_or.reduce(bits.reshape(len(bits), bits.shape[1] // length, length), axis=1)


def _may_be_similar(tile: pa.Table, group: np.ndarray, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """Members of a tile, each with those of other groups that it may be similar to by the bitmaps.

    ``group`` may change on the way: members of one group are not compared.
    """
    ids, n, side = (tile[c].to_numpy() for c in ("doc_id", "n", "side"))
    bits, two_blocks = tile["short"].to_pylist(), side.min() != side.max()
    width = np.array([len(b) for b in bits])
    for length in np.unique(width):
        # Sets of similar sizes have bitmaps of one length or of twice the length.
        own, longer = np.flatnonzero(width == length), np.flatnonzero(width == 2 * length)
        at = np.concatenate([own, longer])
        rows = np.frombuffer(b"".join(bits[i] for i in own), np.uint64).reshape(-1, length // 8)
        more = np.frombuffer(b"".join(bits[i] for i in longer), np.uint64).reshape(-1, length // 4)
        rows = np.concatenate([rows, _folded(more, length // 8)])
        for i, x in zip(own, rows):
            may = (group[at] != group[i]) & (100 * np.minimum(n[at], n[i]) >= percent * np.maximum(n[at], n[i]))
            may[:len(own)] &= ids[own] < ids[i]
            if two_blocks:
                may &= side[at] != side[i]
            near = np.flatnonzero(may)
            if len(near):
                y = rows[near]
                both = np.minimum(n[i] - np.bitwise_count(x & ~y).sum(axis=1, dtype=np.int64),
                                  n[at[near]] - np.bitwise_count(y & ~x).sum(axis=1, dtype=np.int64))
                near = at[near[100 * both >= percent * (n[i] + n[at[near]] - both)]]
            if len(near):
                yield i, near


def _tile_links(tile: pa.Table, percent: int) -> tuple[list[int], list[int]]:
    """Links between members of a tile that join its groups: enough to connect all that are similar."""
    ids, group, n = (tile[c].to_numpy().copy() for c in ("doc_id", "group", "n"))
    runs = np.unique(np.frombuffer(b"".join(tile["runs"].to_pylist()), np.uint64), return_inverse=True)[1].reshape(-1)
    start = np.cumsum(n) - n
    own_runs, out = np.zeros(runs.max() + 1, bool), ([], [])
    for i, near in _may_be_similar(tile, group, percent):
        mine = runs[start[i]:start[i] + n[i]]
        own_runs[mine] = True
        first = np.cumsum(n[near]) - n[near]
        places = np.repeat(start[near] - first, n[near]) + np.arange(n[near].sum())
        both = np.add.reduceat(own_runs[runs[places]], first, dtype=np.int64)
        own_runs[mine] = False
        near = near[100 * both >= percent * (n[i] + n[near] - both)]
        joined, one = np.unique(group[near], return_index=True)
        out[0].extend(np.maximum(ids[near[one]], ids[i]).tolist())
        out[1].extend(np.minimum(ids[near[one]], ids[i]).tolist())
        group[np.isin(group, joined)] = group[i]
    return out


def _tile_clusters(tile: pa.Table, percent: int) -> tuple[list[int], list[int]]:
    """Links that connect every member of a tile with all members of other groups that it may be similar to."""
    ids, cluster = tile["doc_id"].to_numpy(), np.arange(len(tile))
    for i, near in _may_be_similar(tile, tile["group"].to_numpy(), percent):
        joined = np.unique(cluster[near])
        if len(joined) > 1 or joined[0] != cluster[i]:
            cluster[np.isin(cluster, joined)] = cluster[i]
    # Whoever may be similar to nobody is a cluster of its own.
    members = np.flatnonzero(cluster != np.arange(len(tile)))
    return ids[members].tolist(), ids[cluster[members]].tolist()


def _links_apart(apart: DataFrame, percent: int) -> DataFrame:
    """Links (src, dst) that join groups of ``apart`` (run, doc_id, group, n, short, runs) within the tiles."""
    own = apart.groupBy("run").agg(F.sum(8 * F.col("n")).alias("size"))
    dealt = own.agg(F.sum(F.col("size") * F.ceil(F.col("size") / BLOCK_BYTES))).first()[0] or 0
    # Rows are long here, and a task holds them several times over on their way to Python.
    return _in_blocks(apart, 8 * F.col("n"), _tile_links, percent, int(dealt) // BLOCK_BYTES + 1)


def _in_blocks(tiles: DataFrame, size: Column, find: Callable[[pa.Table, int], tuple[list[int], list[int]]],
               percent: int, tasks: int | None = None) -> DataFrame:
    """Links (src, dst) that ``find`` gives for the tiles (rows with one ``run``), large ones dealt into pairs of blocks.

    ``size`` is what a row takes, in bytes.  Spark chooses the number of ``tasks`` if it is not given.
    """
    sizes = tiles.groupBy("run").agg(F.ceil(F.greatest(
        F.count(F.lit(1)) / BLOCK, F.sum(size) / BLOCK_BYTES)).cast("int").alias("blocks"))
    side, other = F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = tiles.join(sizes, "run").withColumn("side", side).select("*", other.alias("other")).select(
        F.least("side", "other").alias("i"), F.greatest("side", "other").alias("j"), "side", *tiles.columns)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(rows: pa.Table, ends: np.ndarray) -> pa.RecordBatch:
            src, dst = [], []
            for a, b in zip(ends, ends[1:]):
                if b - a > 1:
                    x, y = find(rows.slice(a, b - a), percent)
                    src += x
                    dst += y
            return pa.RecordBatch.from_arrays([pa.array(src, pa.int64()), pa.array(dst, pa.int64())], names=["src", "dst"])

        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if rest is None else pa.concat_tables([rest, rows])
            key = [rows[c].to_numpy() for c in ("run", "i", "j")]
            new = np.any([k[1:] != k[:-1] for k in key], axis=0)
            ends = np.concatenate([[0], np.flatnonzero(new) + 1])
            yield links(rows, ends)
            rest = rows.slice(ends[-1])  # the last tile may go on in the next batch
        if rest is not None:
            yield links(rest, np.array([0, len(rest)]))

    keys = ["run", "i", "j"]
    return dealt.repartition(*([tasks] if tasks else []), *keys).sortWithinPartitions(*keys).mapInArrow(compare, "src long, dst long")


def _runs_of(docs: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """doc_id and runs (the hashed set, end to end) of the documents in ``ids``."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch[1]):
                runs, at = _sets(texts, size)
                found = [runs[a:b].tobytes() for a, b in zip(at, at[1:])]
                yield pa.RecordBatch.from_arrays([batch[0].slice(texts.first, len(found)), pa.array(found, pa.binary())],
                                                 names=["doc_id", "runs"])

    return docs.select("doc_id", "text").join(ids, "doc_id", "left_semi").mapInArrow(collect, "doc_id long, runs binary")


def _may_overlap(pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs (src, dst, n, bits, m, other) whose bitmaps allow the similarity."""

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for n, m, x, y in zip(*(batch[c].to_pylist() for c in ("n", "m", "bits", "other"))):
                x, y = np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)
                length = min(len(x), len(y))
                x, y = _folded(x[None], length)[0], _folded(y[None], length)[0]
                both = min(n - int(np.bitwise_count(x & ~y).sum()), m - int(np.bitwise_count(y & ~x).sum()))
                keep.append(100 * both >= percent * (n + m - both))
            yield batch.select(["src", "dst"]).filter(pa.array(keep, pa.bool_()))

    return pairs.select("src", "dst", "n", "m", "bits", "other").mapInArrow(bound, "src long, dst long")


def _similar(pairs: DataFrame, docs: DataFrame, classes: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (src, dst) of class ids whose sets have the similarity."""
    side = classes.select(F.col("doc_id").alias("dst"), F.col("n").alias("m"), F.col("bits").alias("other"))
    pairs = pairs.join(classes.select(F.col("doc_id").alias("src"), "n", "bits"), "src").join(side, "dst")
    pairs = _stored(_may_overlap(pairs, percent), "pairs")
    ids = _stored(pairs.select(F.explode(F.array("src", "dst")).alias("doc_id")).distinct(), "candidate-ids")
    texts = _stored(docs.select("doc_id", "text").join(ids, "doc_id"), "candidates")

    def intersect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(batch.num_rows, bool)
            for one in slices(batch["text"]):
                rows = len(one.offsets) - 1
                runs, at = _sets(one, size)
                for other in slices(batch["against"].slice(one.first, rows), 1 << 62):
                    against, to = _sets(other, size)
                for i in range(rows):
                    x, y = runs[at[i]:at[i + 1]], against[to[i]:to[i + 1]]
                    both = len(np.intersect1d(x, y, assume_unique=True))
                    keep[one.first + i] = both > 0 and 100 * both >= percent * (len(x) + len(y) - both)
            yield batch.select(["src", "dst"]).filter(pa.array(keep))

    full = pairs.join(texts.withColumnRenamed("doc_id", "src"), "src").join(
        texts.select(F.col("doc_id").alias("dst"), F.col("text").alias("against")), "dst")
    return _stored(full.select("src", "dst", "text", "against").mapInArrow(intersect, "src long, dst long"), "links")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id for every row of ``docs`` (doc_id, text).

    ``component_id`` is the least doc_id reachable over links between documents
    whose sets have a Jaccard similarity of at least ``percent`` / 100.  A text
    of fewer than ``size`` words is one run; a null, empty or blank text has no
    runs and no links.  A null doc_id can't name a component: it gets null, and
    links nobody.  Rows with one doc_id are one node: they share a component,
    and so do all rows like any of them.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    if docs.filter(F.col("doc_id").isNotNull()).groupBy("doc_id").count().filter("count > 1").isEmpty():
        return _grouped(docs, size, percent)
    rows = _stored(docs.filter(F.col("doc_id").isNotNull()).withColumn("row", F.monotonically_increasing_id()), "rows")
    found = _stored(_grouped(rows.select(F.col("row").alias("doc_id"), "text"), size, percent).withColumnRenamed("doc_id", "row")
                    .join(rows.select("row", "doc_id"), "row"), "rows-in-groups")
    # Groups of rows that share a doc_id are one; each group hangs on its least document.
    least = found.groupBy("component_id").agg(F.min("doc_id").alias("dst"))
    links = found.join(least, "component_id").select(F.col("doc_id").alias("src"), "dst").distinct()
    names = connected_components(found.select(F.col("doc_id").alias("node")), links)
    known = found.join(names, F.col("doc_id") == F.col("node")).select("doc_id", "n_shingles", F.col("component").alias("component_id"))
    return known.unionByName(_grouped(docs.filter(F.col("doc_id").isNull()), size, percent))


def _grouped(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``near_duplicates`` of documents with different ids."""
    rank = frequent_levels(docs, size)
    signed = _stored(_signatures(docs, rank, size, percent), "signatures")
    named = signed.filter(F.col("doc_id").isNotNull() & (F.col("n") > 0))
    same = named.groupBy("set_a", "set_b", "n").agg(F.min("doc_id").alias("class"))
    classes = named.join(same.withColumnRenamed("class", "doc_id"), ["doc_id", "set_a", "set_b", "n"])
    with passing_scratch(docs.sparkSession):
        groups = _linked_groups(docs, classes, size, percent)

    same = same.join(groups.withColumnRenamed("doc_id", "class"), "class", "left").select(
        "set_a", "set_b", "n", F.coalesce("group", "class").alias("_component"))
    found = signed.join(same, ["set_a", "set_b", "n"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("_component", "doc_id")).alias("component_id"))
    return found


def _linked_groups(docs: DataFrame, classes: DataFrame, size: int, percent: int) -> DataFrame:
    """(doc_id, group) for every one of the ``classes`` (rows of ``_signatures``) with a link."""
    sides = _stored(classes.select("doc_id", "n", "bits", "short"), "classes")

    # A tile: the classes that have a run among their first, by bands of sizes.  A similar set
    # lies in the same band or in a neighbouring one.
    band = F.floor(F.log(F.col("n")) / F.log(F.lit(100 / percent))) if percent < 100 else F.col("n")
    runs = classes.select("doc_id", "n", band.cast("long").alias("band"), "rare", F.posexplode("first").alias("at", "run"))
    rare, frequent = (runs.filter(c).select("run", "band", "n", "doc_id") for c in ("at < rare", "at >= rare"))
    # A rare run has a tiny share of all rows by its bucket's count, so its rows fit one task.
    # The number of tasks follows that of the runs: small as their rows are, they take far more memory than they do stored.
    offered = sides.agg(F.sum(F.col("n") - F.ceil(F.col("n") * percent / 100) + 1)).first()[0] or 0
    rare = rare.repartition(int(offered) // SORTED + 1, "run")
    rare = rare.withColumn("members", F.count(F.lit(1)).over(Window.partitionBy("run"))).filter("members > 1")
    often = frequent.groupBy("run").agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
    tiles = _stored(rare.unionByName(frequent.join(often, "run")).drop("members"), "tiles")

    hubs = tiles.groupBy("run", "band").agg(F.min("doc_id").alias("dst"))
    first = _stored(tiles.join(hubs, ["run", "band"]).select(F.col("doc_id").alias("src"), "dst")
                         .filter("src != dst").distinct(), "hub-pairs")
    links = _similar(first, docs, sides, size, percent)
    groups = _components(links)

    # What one tile holds of different groups may still be similar across them.
    apart = tiles.join(groups, "doc_id", "left").withColumn("group", F.coalesce("group", "doc_id"))
    mixed = apart.groupBy("run").agg(F.min("group").alias("a"), F.max("group").alias("b"), F.count(F.lit(1)).alias("members"))
    apart = _stored(apart.join(mixed.filter("a != b").select("run", "members"), "run"), "apart")
    x, y = apart.filter(F.col("members") <= FEW).alias("x"), apart.filter(F.col("members") <= FEW).alias("y")
    few = x.join(y, (F.col("x.run") == F.col("y.run")) & (F.col("x.doc_id") > F.col("y.doc_id"))
                 & (F.col("x.group") != F.col("y.group"))
                 & (100 * F.least("x.n", "y.n") >= percent * F.greatest("x.n", "y.n")))
    few = few.select(F.col("x.doc_id").alias("src"), F.col("y.doc_id").alias("dst")).distinct()
    more = _similar(few.join(first, ["src", "dst"], "left_anti"), docs, sides, size, percent)
    short = sides.select("doc_id", "short")
    many = apart.filter(F.col("members") > FEW).select("run", "doc_id", "group", "n").join(short, "doc_id")
    maybe = _stored(_in_blocks(many, F.length("short"), _tile_clusters, percent).distinct(), "maybe-similar")
    if not maybe.isEmpty():
        clusters = _stored(_components(maybe).withColumnRenamed("group", "run"), "clusters")
        own = apart.select("doc_id", "group", "n").distinct()
        runs = _stored(_runs_of(docs, clusters.select("doc_id"), size), "runs")
        clusters = clusters.join(own, "doc_id").join(short, "doc_id").join(runs, "doc_id")
        more = more.unionByName(_stored(_links_apart(clusters, percent), "links"))
    if not more.isEmpty():
        groups = _components(links.unionByName(more))
    return groups


def _components(links: DataFrame) -> DataFrame:
    """(doc_id, group) for every class with a link; the least class id of a group names it."""
    nodes = links.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    return connected_components(nodes, links).select(F.col("node").alias("doc_id"), F.col("component").alias("group"))


def one_of_each(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without near duplicates: of each group one row stays, the one with the least doc_id.

    Rows count one by one, so of copies that share a doc_id or have none one
    stays as well, and different texts with one doc_id are judged apart.
    """
    rows = _stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc")), "rows")
    found = near_duplicates(rows.select(F.col("row").alias("doc_id"), "doc.text"), size, percent)
    ids = rows.select("row", F.col("doc.doc_id").alias("own"))
    first = found.select(F.col("doc_id").alias("row"), "component_id").join(ids, "row").groupBy("component_id").agg(
        F.min(F.struct(F.col("own").isNull(), "own", "row"))["row"].alias("row"))
    return rows.join(first, "row", "left_semi").select("doc.*")
