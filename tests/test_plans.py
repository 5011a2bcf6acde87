"""Physical plans: no Python in any job, pushed-down filters, pruned columns,
and no step that moves fact rows into a single partition."""

import re

import pytest

from encore import jobs
from encore.plans import star
from encore.sources.tables import read_log_feed, read_song_feed

BATCH_JOBS = [
    "build_songs", "build_artists", "build_users", "build_time", "build_songplays", "build_songplays_stored",
    "top_songs", "top_artists", "plays_by_hour", "daily_active_users", "user_level_history",
    "level_changes_by_day", "session_summary", "user_listening_summary", "match_rate_by_day", "fan_out_plays",
    "unmatched_tracks", "artist_id_frequencies", "duplicate_artist_ids", "duplicate_artist_rows",
    "user_attribute_conflicts", "orphan_facts", "artist_changes", "user_changes", "shared_titles",
    "song_id_conflicts", "artist_record_divergence", "duplicate_events", "late_arrivals", "preview_plays",
    "profile_columns", "validate_song_feed", "validate_log_feed", "check_not_null", "check_primary_key",
    "check_ranges", "check_types", "insert_ignore_songs", "insert_ignore_time", "upsert_users", "upsert_artists",
    "append_songplays", "approx_daily_listeners", "approx_top_tracks", "approx_duration_quantiles",
    "approx_column_distincts", "listening_sessions", "skipped_tracks", "weekly_retention",
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_and_no_single_partition_row_stream(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "EvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            # Only aggregated rows (one per group or per partition) may meet in one task.
            assert "HashAggregate" in lines[i + 1] or "ObjectHashAggregate" in lines[i + 1] \
                or "SortAggregate" in lines[i + 1], f"{name}: {lines[i + 1]}"


def _resolved(spark, folder):
    """The fact rows before numbering (numbering starts from a checkpoint of these)."""
    log, song = read_log_feed(spark, folder), read_song_feed(spark, folder)
    return star.fact_columns(star.resolve_plays(log, star.artist_lookup(song), star.song_lookup(song, False)))


def test_fact_scan_pushes_the_play_filter_and_prunes_columns(spark, sf001):
    plan = _plan(_resolved(spark, sf001))
    log_scans = [s for s in re.findall(r"FileScan parquet [^\n]*", plan) if "log_feed" in s]
    assert log_scans, plan
    for scan in log_scans:
        assert "EqualTo(page,NextSong)" in scan
        for unused in ("registration", "method", "auth", "itemInSession", "status"):
            assert unused not in scan.split("ReadSchema:")[-1]


def test_lookups_read_only_the_columns_they_need(spark, sf001):
    plan = _plan(_resolved(spark, sf001))
    song_scans = [s for s in re.findall(r"FileScan parquet [^\n]*", plan) if "song_feed" in s]
    assert song_scans
    for scan in song_scans:
        schema = scan.split("ReadSchema:")[-1]
        assert "artist_latitude" not in schema and "duration" not in schema and "year" not in schema
        assert "artist_location" not in schema
