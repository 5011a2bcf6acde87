"""Sinks: tab-separated round trip, JDBC append, partitioned fact writes, warehouse DDL."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F
from encore.sources.tsv import read_tsv, write_tsv
from encore.sources.warehouse import Warehouse

# Made-up values for the test: tabs, quotes, backslashes, padding and line breaks.
TRICKY = ['"Agent/1.0"', "a\tb", "back\\slash", "  padded  ", "two\nlines", "", None, 'end"quote', "\\"]


def test_tsv_reads_its_own_format(spark, scratch):
    df = spark.createDataFrame([("x y", 1)], "a string, b int")
    write_tsv(df, os.path.join(scratch, "t"))
    assert [tuple(r) for r in read_tsv(spark, os.path.join(scratch, "t"), df.schema).collect()] == [("x y", 1)]


def _derby():
    return f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true", {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def day(d, h):
    return dt.datetime(2023, 9, d, h)


def test_warehouse_publish_is_atomic_per_manifest(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.reset()
    assert set(wh.manifest()) == {"songplays", "users", "songs", "artists", "time"}
    assert all(wh.table(t).count() == 0 for t in wh.manifest())
    songs = spark.createDataFrame([("S1", "T", "A1", 2000, 1.0)], "song_id string, title string, artist_id string, "
                                  "year int, duration double")
    wh.publish(replace={"songs": songs})
    wh.publish(append={"songs": songs})
    assert wh.table("songs").count() == 2
    wh.drop_tables(["songs"])
    assert not wh.exists("songs")
    wh.create_tables()
    assert wh.table("songs").count() == 0


def test_replace_parts_rewrites_only_the_given_partitions(spark, scratch):
    wh = Warehouse(spark, scratch)
    schema = "k int, v string"
    first = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], schema).withColumn("p", F.col("k") % 2)
    wh.replace_parts("t", first, "p")
    assert sorted(wh.parts("t")) == ["0", "1"]
    update = spark.createDataFrame([(2, "B")], schema).withColumn("p", F.col("k") % 2)
    wh.replace_parts("t", update, "p")
    rows = sorted(tuple(r) for r in spark.read.schema(schema).parquet(*wh.parts("t").values()).collect())
    assert rows == [(1, "a"), (2, "B"), (3, "c")]
    assert sorted(tuple(r) for r in wh.read_parts("t", [1], schema).collect()) == [(1, "a"), (3, "c")]
    assert wh.read_parts("t", [7], schema).count() == 0


def test_the_later_of_two_overlapping_writers_fails(spark, scratch):
    first, second = Warehouse(spark, scratch), Warehouse(spark, scratch)
    songs = spark.createDataFrame([("S1", "a", "A1", 2000, 1.0)], "song_id string, title string, artist_id string, "
                                                                  "year int, duration double")
    write = second._write

    def overtaken(name, df):  # the first writer publishes while the second one still writes
        first.publish(replace={"songs": songs})
        return write(name, df)

    second._write = overtaken
    with pytest.raises(RuntimeError, match="another writer"):
        second.publish(replace={"songs": songs.limit(0)})
    assert Warehouse(spark, scratch).table("songs").count() == 1


def test_a_draft_left_by_a_stopped_writer_is_ignored(spark, scratch):
    Warehouse(spark, scratch).create_tables(["songs"])
    with open(f"{scratch}/_manifest/.stopped.draft", "w"):
        pass
    assert set(Warehouse(spark, scratch).manifest()) == {"songs"}
    Warehouse(spark, scratch).create_tables(["time"])
    assert set(Warehouse(spark, scratch).manifest()) == {"songs", "time"}
