"""Loads into a warehouse: all or nothing per feed, modes, reruns and resuming."""

import os

import pytest
from pyspark.sql import functions as F

from encore.plans import loads, star
from encore.sources.tables import read_log_feed
from encore.sources.warehouse import Warehouse
from feeds import log_feed, song_feed


def _songs(spark, **extra):
    return song_feed(spark,
                     dict(song_id="S1", title="Intro", artist_id="A1", artist_name="Echo", artist_location="X"),
                     dict(song_id="S2", title="Home", artist_id="A1", artist_name="Echo", artist_location="Y",
                          **extra))


def _logs(spark, **extra):
    return log_feed(spark,
                    dict(song="Intro", artist="Echo", ts=1000, level="free"),
                    dict(song="Home", artist="Echo", ts=2000, level="paid", **extra))


def _status(df):
    return {r.table_name: (r.status, r.rows) for r in df.collect()}


def test_clean_bulk_load_stores_all_five_tables(spark, scratch):
    wh = Warehouse(spark, scratch)
    out = _status(loads.etl_bulk(spark, wh, _songs(spark), _logs(spark)))
    assert out == {"songs": ("loaded", 2), "artists": ("loaded", 1), "time": ("loaded", 2),
                   "users": ("loaded", 1), "songplays": ("loaded", 2)}
    facts = wh.table("songplays").orderBy("songplay_id").collect()
    assert [(r.songplay_id, r.song_id, r.artist_id) for r in facts] == [(1, "S1", "A1"), (2, "S2", "A1")]
    assert wh.table("artists").collect()[0].location == "X"


def test_refused_song_feed_stores_nothing_and_log_feed_still_runs(spark, scratch):
    wh = Warehouse(spark, scratch)
    with pytest.raises(loads.LoadRefused) as refused:
        loads.etl_bulk(spark, wh, _songs(spark, duration=-1.0), _logs(spark))
    assert refused.value.feeds == ["song_feed"]
    out = _status(refused.value.report)
    assert out["songs"] == ("refused", 0) and out["artists"] == ("refused", 0)
    assert out["songplays"] == ("loaded", 2)
    # No songs or artists were stored, so the plays resolve to nothing.
    assert wh.table("songplays").filter(F.col("song_id").isNotNull()).count() == 0


def test_repeated_song_id_refuses_bulk_but_insert_keeps_the_first(spark, scratch):
    songs = song_feed(spark, dict(song_id="S1", title="One", artist_id="A1"),
                      dict(song_id="S1", title="Two", artist_id="A1"))
    bulk = Warehouse(spark, os.path.join(scratch, "bulk"))
    with pytest.raises(loads.LoadRefused):
        loads.song_feed_only(spark, bulk, songs, "bulk")
    assert bulk.table("songs").count() == 0
    ins = Warehouse(spark, os.path.join(scratch, "insert"))
    loads.song_feed_only(spark, ins, songs, "insert")
    assert [r.title for r in ins.table("songs").collect()] == ["One"]


def test_refused_log_feed_leaves_tables_as_they_were(spark, scratch):
    wh = Warehouse(spark, scratch)
    loads.etl_bulk(spark, wh, _songs(spark), _logs(spark))
    before = {t: sorted(map(tuple, wh.table(t).collect()), key=str) for t in ("time", "users", "songplays")}
    bad = log_feed(spark, dict(song="Intro", artist="Echo", level=None))
    with pytest.raises(loads.LoadRefused):
        loads.etl_insert(spark, wh, _songs(spark), bad)
    after = {t: sorted(map(tuple, wh.table(t).collect()), key=str) for t in ("time", "users", "songplays")}
    assert before == after


def test_insert_rerun_keeps_dimensions_and_doubles_facts(spark, scratch):
    wh = Warehouse(spark, scratch)
    songs, logs = _songs(spark), _logs(spark)
    loads.etl_insert(spark, wh, songs, logs)
    dims = {t: sorted(map(tuple, wh.table(t).collect()), key=str) for t in ("songs", "artists", "time", "users")}
    rep = loads.etl_insert(spark, wh, songs, logs)
    assert {t: sorted(map(tuple, wh.table(t).collect()), key=str) for t in dims} == dims
    ids = sorted(r.songplay_id for r in wh.table("songplays").collect())
    assert ids == [1, 2, 3, 4]
    assert {r.table_name: (r.rows_before, r.rows_after) for r in rep.collect()}["songplays"] == (2, 4)
    # Insert mode keeps the last record of an artist.
    assert wh.table("artists").collect()[0].location == "Y"


def test_later_insert_batch_wins_for_users_even_with_older_events(spark, scratch):
    wh = Warehouse(spark, scratch)
    newer = log_feed(spark, dict(ts=5000, level="paid"))
    older = log_feed(spark, dict(ts=1000, level="free"))
    loads.log_feed_only(spark, wh, newer, "insert")
    loads.log_feed_only(spark, wh, older, "insert")
    assert [r.level for r in wh.table("users").collect()] == ["free"]


def test_insert_mode_keeps_empty_strings(spark, scratch):
    wh = Warehouse(spark, scratch)
    loads.etl_insert(spark, wh, song_feed(spark, dict(song_id="S1", artist_id="A1", artist_location="")),
                     log_feed(spark, dict(location="")))
    assert wh.table("artists").collect()[0].location == ""
    assert wh.table("songplays").collect()[0].location == ""


def test_logs_loaded_later_resolve_against_stored_dimensions(spark, scratch):
    wh = Warehouse(spark, scratch)
    loads.song_feed_only(spark, wh, _songs(spark), "bulk")
    loads.log_feed_only(spark, wh, _logs(spark), "bulk")
    assert sorted(r.song_id for r in wh.table("songplays").collect()) == ["S1", "S2"]


def test_quarantine_load_keeps_going(spark, scratch):
    wh = Warehouse(spark, scratch)
    songs = song_feed(spark, dict(song_id="S1", title="Intro", artist_id="A1", artist_name="Echo"),
                      dict(song_id="S1", title="Again", artist_id="A1"),
                      dict(song_id="S3", title="Bad", artist_id="A3", duration=-5.0))
    logs = log_feed(spark, dict(song="Intro", artist="Echo"), dict(userId="", song="Intro"))
    q = loads.etl_bulk_quarantine(spark, wh, songs, logs, os.path.join(scratch, "q"))
    assert sorted((r.feed, r.line_no, r.rule) for r in q.collect()) == [
        ("log", 2, "user_id_invalid"), ("song", 2, "song_id_repeated"), ("song", 3, "duration_negative")]
    assert [r.title for r in wh.table("songs").collect()] == ["Intro"]
    assert wh.table("songplays").count() == 1
    stored = spark.read.parquet(os.path.join(scratch, "q"))
    assert "record" in stored.columns


def _first_files(spark, folder, n):
    logs = read_log_feed(spark, folder)
    files = sorted(r.file_path for r in logs.select("file_path").distinct().collect())[:n]
    return logs.filter(F.col("file_path").isin(files))


def test_resumed_file_by_file_load_equals_one_run(spark, sf001, scratch):
    logs = _first_files(spark, sf001, 6)
    stored = {t: f"{sf001}/stored_{t}.parquet" for t in loads.TABLES_ORDER}

    def run(root, stops):
        wh = Warehouse(spark, root)
        wh.adopt(stored)
        for stop in stops:
            loads.resume_log_load(spark, wh, logs, wh.table("artists"), wh.table("songs"),
                                  files_per_batch=2, stop_after=stop)
        return wh

    once = run(os.path.join(scratch, "once"), [None])
    twice = run(os.path.join(scratch, "twice"), [1, 2, None])
    for t in ("songplays", "users", "time"):
        a = sorted(map(tuple, once.table(t).collect()), key=str)
        b = sorted(map(tuple, twice.table(t).collect()), key=str)
        assert a == b, t
    progress = once.table(loads.PROGRESS).collect()
    assert len(progress) == logs.select("file_path").distinct().count()
    # Nothing is left to do on a rerun.
    n = once.table("songplays").count()
    loads.resume_log_load(spark, once, logs, once.table("artists"), once.table("songs"))
    assert once.table("songplays").count() == n


def test_file_batches_equal_one_file_at_a_time(spark, sf001, scratch):
    logs = _first_files(spark, sf001, 4)
    stored = {t: f"{sf001}/stored_{t}.parquet" for t in loads.TABLES_ORDER}
    results = []
    for size in (1, 50):
        wh = Warehouse(spark, os.path.join(scratch, str(size)))
        wh.adopt(stored)
        loads.resume_log_load(spark, wh, logs, wh.table("artists"), wh.table("songs"), files_per_batch=size)
        results.append({t: sorted(map(tuple, wh.table(t).collect()), key=str) for t in ("songplays", "users", "time")})
    assert results[0] == results[1]


def test_resumed_load_broadcasts_no_stored_table(spark, sf001, scratch, monkeypatch):
    wh = Warehouse(spark, scratch)
    wh.adopt({t: f"{sf001}/stored_{t}.parquet" for t in loads.TABLES_ORDER})
    plans, number, publish = [], loads.assign_dense_ids, wh.publish

    def seen(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())

    def numbered(df, *args, **kwargs):
        seen(df)
        return number(df, *args, **kwargs)

    def published(replace, append, meta):
        seen(replace["users"])
        seen(append["time"])
        publish(replace=replace, append=append, meta=meta)

    monkeypatch.setattr(loads, "assign_dense_ids", numbered)
    monkeypatch.setattr(wh, "publish", published)
    loads.resume_log_load(spark, wh, _first_files(spark, sf001, 2), wh.table("artists"), wh.table("songs"))
    joins = [line for plan in plans for line in plan.splitlines() if "BroadcastHashJoin" in line]
    assert len(plans) == 4 and joins
    assert all("[file_path#" in line for line in joins)  # the refused files


def test_bulk_facts_match_the_star_builder(spark, scratch):
    wh = Warehouse(spark, scratch)
    songs, logs = _songs(spark), _logs(spark)
    loads.etl_bulk(spark, wh, songs, logs)
    a = sorted(map(tuple, wh.table("songplays").collect()), key=str)
    b = sorted(map(tuple, star.build_songplays(logs, songs).collect()), key=str)
    assert a == b


def test_log_rows_are_quarantined_without_a_join(spark):
    logs = log_feed(spark, dict(ts=1), dict(ts=None), dict(ts=None, page="Home"), dict(ts=2, page=None))  # made-up events
    clean, bad = loads.quarantine_log_rows(logs)
    assert sorted((r.ts or 0, r.page or "") for r in clean.collect()) == [(0, "Home"), (1, "NextSong"), (2, "")]
    assert [(r.feed, r.rule) for r in bad.collect()] == [("log", "ts_null")]
    assert "Join" not in clean._jdf.queryExecution().toString()
