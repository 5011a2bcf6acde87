"""Generic operators checked against brute-force Python versions."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from encore.operators.checks import null_counts, rule_violations
from encore.operators.components import connected_components, group_star_edges
from encore.operators.dedup import keep_first, keep_last
from encore.operators.ids import assign_dense_ids
from encore.operators.sequence import next_value, previous_value, running_count


def _data(n=400, keys=7, seed=3):
    rnd = random.Random(seed)
    # One hot key holds about a third of the rows.
    return [(("hot" if rnd.random() < 0.33 else f"k{rnd.randrange(keys)}"), rnd.randrange(50),
             rnd.choice([None, "a", "b", "c"]), i) for i in range(n)]


def test_dense_ids_are_unique_dense_and_ordered(spark):
    rows = _data()
    df = spark.createDataFrame(rows, "k string, t int, v string, i int").repartition(5)
    order = [F.col("t").asc_nulls_last(), F.col("v").asc_nulls_last(), F.col("i")]
    out = assign_dense_ids(df, order, "id", start=10).collect()
    assert sorted(r.id for r in out) == list(range(11, 11 + len(rows)))
    expected = sorted(rows, key=lambda r: (r[1], (r[2] is None, r[2] or ""), r[3]))
    by_id = [(r.k, r.t, r.v, r.i) for r in sorted(out, key=lambda r: r.id)]
    assert by_id == expected


def test_dense_ids_do_not_depend_on_partitioning(spark):
    rows = _data()
    df = spark.createDataFrame(rows, "k string, t int, v string, i int")
    order = [F.col("t"), F.col("i")]
    a = {r.i: r.id for r in assign_dense_ids(df.repartition(1), order, "id").collect()}
    b = {r.i: r.id for r in assign_dense_ids(df.repartition(13), order, "id").collect()}
    assert a == b


def test_dense_ids_on_empty_input(spark):
    df = spark.createDataFrame([], "t int")
    assert assign_dense_ids(df, [F.col("t")], "id").count() == 0


def test_keep_first_and_last_match_brute_force(spark):
    rows = _data()
    df = spark.createDataFrame(rows, "k string, t int, v string, i int").repartition(4)
    first = {r.k: r.i for r in keep_first(df, ["k"], [F.col("t"), F.col("i")]).collect()}
    last = {r.k: r.i for r in keep_last(df, ["k"], [F.col("t"), F.col("i")]).collect()}
    for k in {r[0] for r in rows}:
        group = [r for r in rows if r[0] == k]
        assert first[k] == min(group, key=lambda r: (r[1], r[3]))[3]
        assert last[k] == max(group, key=lambda r: (r[1], r[3]))[3]


def test_keep_last_treats_null_order_as_oldest(spark):
    df = spark.createDataFrame([("u", None, 1), ("u", 5, 2)], "k string, t int, i int")
    assert [r.i for r in keep_last(df, ["k"], [F.col("t"), F.col("i")]).collect()] == [2]


def test_previous_value_and_running_count_match_a_global_window(spark):
    rows = _data(600)
    df = spark.createDataFrame(rows, "k string, t int, v string, i int").withColumn("b", F.floor(F.col("t") / 10))
    order = ["t", "i"]
    got = previous_value(df, ["k"], "b", order, "v", "prev")
    got = got.withColumn("flag", F.col("prev_is_first") | ~F.col("prev").eqNullSafe(F.col("v")))
    got = running_count(got, ["k"], "b", order, "flag", "runs")
    w = Window.partitionBy("k").orderBy("t", "i")
    exp = df.withColumn("prev", F.lag("v").over(w)).withColumn("first", F.row_number().over(w) == 1)
    exp = exp.withColumn("flag", F.col("first") | ~F.col("prev").eqNullSafe(F.col("v")))
    exp = exp.withColumn("runs", F.sum(F.col("flag").cast("long")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    a = sorted((r.i, r.prev, r.prev_is_first, r.runs) for r in got.collect())
    b = sorted((r.i, r.prev, r.first, r.runs) for r in exp.collect())
    assert a == b


def test_next_value_matches_lead(spark):
    rows = _data(500, seed=9)
    df = spark.createDataFrame(rows, "k string, t int, v string, i int").withColumn("b", F.floor(F.col("t") / 7))
    got = next_value(df, ["k"], "b", ["t", "i"], "i", "nxt")
    exp = df.withColumn("nxt", F.lead("i").over(Window.partitionBy("k").orderBy("t", "i")))
    assert sorted((r.i, r.nxt) for r in got.collect()) == sorted((r.i, r.nxt) for r in exp.collect())


def test_rule_violations_one_row_per_broken_rule(spark):
    df = spark.createDataFrame([(1, -1, None), (2, 5, "x"), (3, -2, "x")], "id int, a int, b string")
    out = rule_violations(df, ["id"], [("neg", F.col("a") < 0, F.col("a")), ("b_null", F.col("b").isNull(), None)],
                          value_type="double")
    assert sorted(tuple(r) for r in out.collect()) == [(1, "b_null", None), (1, "neg", -1.0), (3, "neg", -2.0)]


def test_null_counts_with_weights(spark):
    df = spark.createDataFrame([(None, 1, 3), ("a", None, 2)], "x string, y int, w int")
    out = {r.column_name: r.violations for r in null_counts(df, ["x", "y"], weight=F.col("w")).collect()}
    assert out == {"x": 3, "y": 2}


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {n: find(n) for n in nodes}
    least = {}
    for n, c in comp.items():
        least[c] = min(least.get(c, n), n)
    return {n: least[c] for n, c in comp.items()}


def test_connected_components_match_union_find(spark):
    rnd = random.Random(5)
    nodes = [f"n{i:03d}" for i in range(120)]
    # A long chain plus random edges.
    edges = [(nodes[i], nodes[i + 1]) for i in range(0, 40)] + \
            [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(30)]
    n_df = spark.createDataFrame([(n,) for n in nodes], "node string")
    e_df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in connected_components(n_df, e_df).collect()}
    assert got == _union_find(nodes, edges)


def test_group_star_edges_link_each_member_to_the_least(spark):
    df = spark.createDataFrame([("b", "g"), ("a", "g"), ("c", "g"), ("d", None)], "node string, grp string")
    assert sorted(tuple(r) for r in group_star_edges(df, "node", "grp").collect()) == [("b", "a"), ("c", "a")]


def test_sized_conf_scales_partitions_with_the_input():
    from encore.session import sized_conf
    small, mid, big = sized_conf(10 * 2**20), sized_conf(2**40), sized_conf(100 * 2**40)
    assert small["spark.sql.shuffle.partitions"] == "8"
    assert int(mid["spark.sql.shuffle.partitions"]) == 2**40 // (256 * 2**20)
    assert big["spark.sql.shuffle.partitions"] == "100000"


def test_components_of_a_long_chain_in_an_unlucky_order(spark):
    order = [0, *range(399, 0, -1)]
    edges = spark.createDataFrame(list(zip(order, order[1:])), "src long, dst long")
    found = connected_components(spark.range(400).withColumnRenamed("id", "node"), edges)
    assert {r.component for r in found.collect()} == {0}
