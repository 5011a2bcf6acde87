"""Connected components of a graph given as DataFrames, by label propagation.

Every node starts with its own id as label.  Each round, a node takes the
least label among itself and its neighbours and passes it on to the node whose
id it had as label, then jumps to the label of its label.  The number of
rounds grows with the logarithm of a chain's length, whatever the order of its
ids.  Rounds repeat until no label changes; each round's labels are checkpointed to the
shared checkpoint folder, so lineage stays short and a lost executor
recomputes one round only.  The final label of a node is the least node id
of its component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.session import checkpoint_dir


def group_star_edges(df: DataFrame, node: str, group: str) -> DataFrame:
    """Edges linking every node of a group to the group's least node.

    Linking through one hub keeps a group of k nodes at k edges instead of
    k*(k-1)/2 pairs, and it connects the same nodes.
    """
    members = df.filter(F.col(node).isNotNull() & F.col(group).isNotNull()).select(node, group).distinct()
    hubs = members.groupBy(group).agg(F.min(node).alias("_hub"))
    return members.join(hubs, group).select(F.col(node).alias("src"), F.col("_hub").alias("dst")) \
        .filter(F.col("src") != F.col("dst"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component) for every node; ``component`` is the least node id in it.

    ``nodes`` has one column ``node``; ``edges`` has ``src`` and ``dst``.
    """
    checkpoint_dir(nodes.sparkSession)
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.distinct().checkpoint(eager=True)
    labels = nodes.select("node", F.col("node").alias("label")).distinct().checkpoint(eager=True)
    while True:
        offers = both.join(labels.withColumnRenamed("node", "dst"), "dst").groupBy("src").agg(
            F.min("label").alias("offer"))
        best = labels.join(offers, F.col("node") == F.col("src"), "left").select(
            "node", "label", F.least("label", F.coalesce("offer", "label")).alias("best"))
        # What a node learns also goes to the node it is labelled with, so whole groups merge at once.
        told = best.groupBy(F.col("label").alias("told")).agg(F.min("best").alias("offer"))
        merged = best.join(told, F.col("node") == F.col("told"), "left").select(
            "node", "label", F.least("best", F.coalesce("offer", "best")).alias("best"))
        hop = merged.select(F.col("node").alias("hop"), F.col("best").alias("jump"))
        jumped = merged.join(hop, F.col("best") == F.col("hop"), "left").select(
            "node", F.least("best", F.coalesce("jump", "best")).alias("new"), "label").checkpoint(eager=True)
        changed = not jumped.filter(F.col("new") != F.col("label")).isEmpty()
        labels = jumped.select("node", F.col("new").alias("label"))
        if not changed:
            return labels.withColumnRenamed("label", "component")
