"""Reference queries on feeds cleaned of every bad record, so loads take their loaded path.

The shared tables always break some load rule, which refuses whole feeds;
here the bad records are removed first (with the quarantine rules), so bulk
and insert loads actually store rows and can be compared with their SQL.
"""

import os
import tempfile

import pytest

from encore import jobs
from encore.plans import loads, sql
from encore.sources.tables import read_log_feed, read_song_feed, read_table

from compare import assert_same, duck

STORED = ["stored_artists", "stored_songs", "stored_users", "stored_songplays", "stored_time", "feed_lines",
          "clean_song_feed", "clean_log_feed"]


@pytest.fixture(scope="module")
def clean(spark, sf001):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    songs, _ = loads.quarantine_song_rows(read_song_feed(spark, sf001))
    logs, _ = loads.quarantine_log_rows(read_log_feed(spark, sf001))
    songs.write.parquet(os.path.join(folder, "song_feed.parquet"))
    logs.write.parquet(os.path.join(folder, "log_feed.parquet"))
    for name in STORED:
        read_table(spark, sf001, name).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_clean_feeds_pass_validation(spark, clean):
    assert jobs.validate_song_feed(spark, clean).count() == 0
    assert jobs.validate_log_feed(spark, clean).count() == 0


def test_bulk_load_of_clean_feeds_stores_every_table(spark, clean):
    out = {r.table_name: r.status for r in jobs.etl_bulk(spark, clean).collect()}
    assert set(out.values()) == {"loaded"}


@pytest.mark.parametrize("name", sql.names())
def test_matches_reference_sql_on_clean_feeds(spark, clean, name):
    assert_same(getattr(jobs, name)(spark, clean), duck(clean), sql.load(name))
