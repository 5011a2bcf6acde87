"""Streaming jobs: two waves of arriving files with a restart give the batch answers."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from encore import schemas
from encore.plans import star
from feeds import log_feed

HOUR = 3_600_000


def _logs(spark):
    # Made-up events: a late play, an older play arriving last, an invalid user and a bad level.
    return log_feed(
        spark,
        dict(file_path="log_data/a.json", song="Intro", artist="Echo", ts=10 * HOUR + 5, level="free"),
        dict(file_path="log_data/a.json", song="Home", artist="Echo", ts=11 * HOUR, level="paid"),
        dict(file_path="log_data/a.json", page="Home", ts=12 * HOUR),
        dict(file_path="log_data/b.json", song="Intro", artist="Echo", ts=10 * HOUR + 9, userId="", level="free"),
        dict(file_path="log_data/b.json", song="Intro", artist="Echo", ts=9 * HOUR, level="free", userId="11"),
        dict(file_path="log_data/c.json", song="Home", artist="X", ts=1 * HOUR, level=None, userId="10"),
    )


def _run_in_waves(spark, scratch, logs, start):
    landing, checkpoint = os.path.join(scratch, "landing"), os.path.join(scratch, "checkpoint")
    files = sorted(r.file_path for r in logs.select("file_path").distinct().collect())
    for n, group in enumerate((files[:2], files[2:])):
        logs.filter(F.col("file_path").isin(group)).write.parquet(os.path.join(landing, f"wave{n}"))
        stream = (spark.readStream.schema(schemas.LOG_FEED).option("recursiveFileLookup", "true")
                  .option("maxFilesPerTrigger", 1).parquet(landing))
        start(stream, checkpoint).awaitTermination()


@pytest.fixture()
def zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    yield
    spark.conf.set("spark.sql.session.timeZone", old)


def _rows(df, drop=()):
    return sorted((tuple(r) for r in df.select(*[c for c in df.columns if c not in drop]).collect()), key=repr)


def test_a_table_streams_on_where_it_stopped(spark, scratch, zone):
    from encore.jobs import stream_users_latest

    logs, folder, out = _logs(spark), os.path.join(scratch, "tables"), os.path.join(scratch, "out")
    for files in (["log_data/a.json"], ["log_data/b.json", "log_data/c.json"]):
        some = logs.filter(F.col("file_path").isin(files))
        some.write.mode("append").parquet(os.path.join(folder, "log_feed.parquet"))
        got = stream_users_latest(spark, folder, output=out)
    assert _rows(got) == _rows(star.build_users(logs))
