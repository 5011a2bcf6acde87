"""Merkle roots and proofs against a tree built in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from encore.llm import merkle, queries


def h(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def tree(nodes):
    """(root, for each node what stands before and after it on the way up)"""
    paths, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        pairs = [nodes[i:i + 2] for i in range(0, len(nodes), 2)]
        for i, own in enumerate(under):
            pair, side = pairs[i // 2], i % 2
            for leaf in own:
                paths[leaf].append((pair[0] if side else "", pair[1] if not side and len(pair) == 2 else ""))
        under = [sum(under[i:i + 2], []) for i in range(0, len(under), 2)]
        nodes = [h(*p) for p in pairs]
    return nodes[0], paths


@pytest.mark.parametrize("sizes", [[1], [2], [1025], [5, 1, 2100, 1, 1024], [1] * 9])
def test_every_proof(spark, sizes):
    rows = [(i, f"g{g}" if g else None, h(str(g), str(i))) for g, size in enumerate(sizes) for i in range(size)]
    df = spark.createDataFrame(rows, "key long, kind string, leaf string").repartition(4)
    found = merkle.prove(df, "kind", "key").withColumn("folded", merkle.fold(F.col("leaf"), F.col("path"))).collect()
    groups = [tree([r[2] for r in rows if r[1] == (f"g{g}" if g else None)]) for g in range(len(sizes))]
    root, over = tree([g[0] for g in groups])
    assert len(found) == len(rows)
    for r in found:
        g = int(r.kind[1:]) if r.kind else 0
        assert (r.subroot, r.root, r.folded) == (groups[g][0], root, root)
        assert [tuple(s) for s in r.path] == groups[g][1][r.key] + over[g]


# Made-up documents for the test; some arrived with another length.
def test_changed_documents_fail(spark):
    rows = [(1, "a", "en", 3, "xyz", 3), (2, None, None, None, None, None), (3, "a", "en", 0, "", 1), (4, "ü", "de", 5, "tüxt", 5),
            (4, "ü", "de", 5, "tüxt", 5), (None, "b", "", 1, "?", None)]
    df = spark.createDataFrame([(*r, "clash") for r in rows],
                               "doc_id long, source string, lang string, n_chars long, text string, got long, root string")
    found = queries.checked_documents(df, {"n_chars": "got"}).collect()
    assert sorted((r.doc_id or 0, r.verified) for r in found) == [(0, False), (1, True), (2, True), (3, False), (4, True), (4, True)]
    assert {r.leaf for r in found if r.doc_id in (2, 4)} == {h("1:2----"), h("1:4", "2:ü", "2:de", "1:5", "5:tüxt")}
    assert queries.checked_documents(df.limit(0), {"n_chars": "got"}).count() == 0
