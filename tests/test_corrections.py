"""Corrections of a loaded warehouse: what they change, what they leave, and second runs."""

import unicodedata
from collections import defaultdict
from datetime import date

import duckdb
import pytest
from pyspark.sql import functions as F

from encore import jobs
from encore.plans import corrections, tracks
from encore.plans.loads import LoadRefused
from encore.sources.tables import read_log_feed, read_song_feed, table_path
from encore.sources.warehouse import Warehouse

import feeds


def stored_warehouse(spark, folder, root):
    wh = Warehouse(spark, root)
    wh.adopt({t: table_path(folder, f"stored_{t}") for t in ("songplays", "songs", "artists")})
    return wh


def content(df):
    return sorted(map(str, df.collect()))


def test_reprocessing_twice_gives_the_same_table_and_writes_only_its_days(spark, sf001, scratch):
    wh, log = stored_warehouse(spark, sf001, scratch), read_log_feed(spark, sf001)
    corrections.keep_facts_by_day(wh)
    before = wh.parts("songplays")
    first = content(corrections.reprocess_days(wh, log, date(2023, 9, 11), date(2023, 9, 24)))
    after = wh.parts("songplays")
    low, high = ((date(2023, 9, d) - date(1970, 1, 1)).days for d in (11, 24))
    assert {d for d in before if before[d] == after.get(d)} == {d for d in before if not low <= int(d) <= high}
    assert content(corrections.reprocess_days(wh, log, date(2023, 9, 11), date(2023, 9, 24))) == first


# Made-up plays for the test.
def test_reprocessed_plays_that_break_a_rule_are_quarantined(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.create_tables()
    day = 1_694_390_400_000
    log = feeds.log_feed(spark, dict(ts=day), dict(ts=day + 1, userId=""), dict(ts=day - 1), dict(ts=day + 2, level=None, userId=""),
                         dict(ts=day + 86_400_000), dict(ts=None))
    facts = corrections.reprocess_days(wh, log, date(2023, 9, 11), date(2023, 9, 11)).collect()
    assert [(r.songplay_id, r.start_time.isoformat()) for r in facts] == [(1, "2023-09-11T00:00:00")]
    left_out = wh.read_parts(corrections.QUARANTINE, wh.parts(corrections.QUARANTINE), "line_no int, rule string").collect()
    assert sorted(map(tuple, left_out)) == [(2, "user_id_invalid"), (4, "level_null"), (4, "user_id_invalid")]
    gone = corrections.reprocess_days(wh, log.limit(0), date(2023, 9, 11), date(2023, 9, 11))
    assert gone.count() == 0


def test_removing_reloaded_facts_leaves_days_without_copies(spark, sf001, scratch):
    wh = stored_warehouse(spark, sf001, scratch)
    corrections.keep_facts_by_day(wh)
    facts, before = wh.table("songplays"), wh.parts("songplays")
    own = [c for c in facts.columns if c != "songplay_id"]
    copied = {str((r.start_time.date() - date(1970, 1, 1)).days)
              for r in facts.groupBy(*own).count().filter("count > 1").collect()}
    assert copied
    cleaned = content(corrections.remove_reloaded_facts(wh))
    after = wh.parts("songplays")
    assert {d for d in before if before[d] != after[d]} == copied
    assert content(corrections.remove_reloaded_facts(wh)) == cleaned and wh.parts("songplays") == after


def test_merging_artist_ids_twice_changes_nothing(spark, sf001, scratch):
    wh, feed = stored_warehouse(spark, sf001, scratch), read_song_feed(spark, sf001, "clean_song_feed")
    corrections.keep_facts_by_day(wh)
    corrections.merge_artist_ids(wh, feed)
    once = {t: content(wh.table(t)) for t in ("artists", "songs", "songplays")}
    corrections.merge_artist_ids(wh, feed)
    assert {t: content(wh.table(t)) for t in once} == once
    # The facts can go back to a folder for each day.
    corrections.remove_reloaded_facts(wh)
    assert len(wh.parts("songplays")) > 1


def test_related_tracks_do_not_depend_on_blocks(spark, sf001):
    log = read_log_feed(spark, sf001)
    assert content(tracks.related_tracks(log, block=2)) == content(tracks.related_tracks(log))


# --- titles that differ in spelling only --------------------------------------------------------

def alike_key(text):
    """Canonical caseless form with single spaces, letter by letter."""
    folded = "".join(c.casefold() for c in unicodedata.normalize("NFD", text or ""))
    return " ".join(unicodedata.normalize("NFD", folded).split())


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_suggested_matches_equal_a_plain_search(spark, request, which):
    folder = request.getfixturevalue(which)
    songs = duckdb.connect().execute(f"""SELECT song_id, title, artist_name FROM '{table_path(folder, "song_feed")}'
        WHERE song_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY file_path, line_no) = 1""").fetchall()
    by_title, want = defaultdict(list), set()
    for song in songs:
        by_title[alike_key(song[1])].append(song)
    for t in jobs.unmatched_tracks(spark, folder).collect():
        for song_id, title, name in by_title[alike_key(t.song)] if alike_key(t.song) else ():
            same = bool(alike_key(name)) and alike_key(name) == alike_key(t.artist)
            want.add((t.song, t.artist, song_id, title, name, same, t.plays))
    found = [tuple(r) for r in jobs.suggest_track_matches(spark, folder).collect()]
    assert want and len(found) == len(want) and set(found) == want


# Made-up titles for the test.
def test_texts_that_are_alike(spark):
    pairs = [("Café Noir", "café  NOIR ", True), ("Straße", "STRASSE", True), ("Οδός", "οδόσ", True),
             ("ﬁne", "Fine", True), ("a\tb", "A b", True), ("Cafe", "Café", False), ("it's", "its", False), ("", " ", None), (None, "a", None)]
    df = spark.createDataFrame(pairs, "a string, b string, same boolean")
    assert df.filter(~(tracks.caseless_key(F.col("a")) == tracks.caseless_key(F.col("b"))).eqNullSafe(F.col("same"))).count() == 0


# --- the warehouse in a database ------------------------------------------------------------------


def test_only_tracks_of_sessions_with_several_plays_are_numbered(spark, monkeypatch):
    logs = feeds.log_feed(  # made-up plays
        spark, dict(song="A", artist="x", sessionId=1), dict(song="B", artist=None, sessionId=1),
        dict(song="C", artist="x", sessionId=2), dict(song="A", artist="x", sessionId=3))
    numbered, number = [], tracks.assign_dense_ids
    monkeypatch.setattr(tracks, "assign_dense_ids", lambda df, *rest: numbered.extend(r.song for r in df.collect()) or number(df, *rest))
    assert sorted(map(tuple, tracks.related_tracks(logs).collect())) == [("A", "x", 1, "B", None, 1), ("B", None, 1, "A", "x", 1)]
    assert sorted(numbered) == ["A", "B"]
