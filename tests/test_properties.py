"""Property tests: random inputs against plain-Python versions of the same rules."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from encore.functions import parse_int32
from encore.operators.dedup import keep_first, keep_last
from encore.operators.ids import assign_dense_ids

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

_INT_TEXT = re.compile(r"^[ \t\n\r\f\v]*([+-]?[0-9]+)[ \t\n\r\f\v]*$")


def _python_int32(text):
    if text is None:
        return None
    m = _INT_TEXT.match(text)
    if not m:
        return None
    value = int(m.group(1))
    return value if -2**31 <= value < 2**31 else None


user_ids = st.one_of(
    st.none(),
    st.integers(min_value=-2**40, max_value=2**40).map(str),
    st.text(alphabet=" \t+-0123456789.ae", max_size=12),
    st.integers(min_value=-2**31 - 2, max_value=2**31 + 2).map(lambda v: f" {v} "),
)


@SETTINGS
@given(st.lists(user_ids, min_size=1, max_size=60))
def test_parse_int32_matches_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.v for r in df.select("i", parse_int32("t").alias("v")).collect()}
    assert got == {i: _python_int32(t) for i, t in enumerate(texts)}


rows = st.lists(st.tuples(st.sampled_from(["a", "b", "hot", "hot", "hot"]), st.one_of(st.none(), st.integers(0, 5)),
                          st.integers(0, 3)), min_size=1, max_size=80)


@SETTINGS
@given(rows, st.integers(1, 7))
def test_dense_ids_follow_the_order(spark, data, parts):
    df = spark.createDataFrame([(k, t, s, i) for i, (k, t, s) in enumerate(data)], "k string, t int, s int, i int")
    order = [F.col("t").asc_nulls_last(), F.col("s"), F.col("i")]
    out = assign_dense_ids(df.repartition(parts), order, "id").collect()
    assert sorted(r.id for r in out) == list(range(1, len(data) + 1))
    expected = sorted(range(len(data)), key=lambda i: (data[i][1] is None, data[i][1] or 0, data[i][2], i))
    assert [r.i for r in sorted(out, key=lambda r: r.id)] == expected


@SETTINGS
@given(rows)
def test_first_and_last_per_key(spark, data):
    df = spark.createDataFrame([(k, t, s, i) for i, (k, t, s) in enumerate(data)], "k string, t int, s int, i int")
    order = [F.col("t"), F.col("i")]
    first = {r.k: r.i for r in keep_first(df, ["k"], order).collect()}
    last = {r.k: r.i for r in keep_last(df, ["k"], order).collect()}

    def rank(i):
        t = data[i][1]
        return (t is not None, t if t is not None else 0, i)
    for k in {d[0] for d in data}:
        members = [i for i, d in enumerate(data) if d[0] == k]
        assert first[k] == min(members, key=rank)
        assert last[k] == max(members, key=rank)


def test_facts_do_not_depend_on_input_partitioning(spark, sf001):
    from encore.plans import star
    from encore.sources.tables import read_log_feed, read_song_feed
    log, song = read_log_feed(spark, sf001), read_song_feed(spark, sf001)
    a = star.build_songplays(log, song).collect()
    b = star.build_songplays(log.repartition(7, "userId"), song.repartition(3)).collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)


def test_dimension_merges_are_idempotent(spark, sf001):
    from encore.plans import merges
    from encore.sources.tables import read_log_feed, read_song_feed, read_table
    log, song = read_log_feed(spark, sf001), read_song_feed(spark, sf001)
    pairs = [
        (merges.upsert_users, read_table(spark, sf001, "stored_users"), log),
        (merges.upsert_artists, read_table(spark, sf001, "stored_artists"), song),
        (merges.insert_ignore_songs, read_table(spark, sf001, "stored_songs"), song),
        (merges.insert_ignore_time, read_table(spark, sf001, "stored_time"), log),
    ]
    for merge, stored, feed in pairs:
        once = merge(stored, feed)
        twice = merge(once, feed)
        assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)
