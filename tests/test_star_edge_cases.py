"""Edge cases of the star-schema builders on hand-built feeds."""

import datetime as dt

from pyspark.sql import functions as F

from encore.plans import star
from feeds import log_feed, song_feed

MS_2018_12_31 = 1_546_214_400_000   # 2018-12-31 00:00:00 UTC
MS_2021_01_01 = 1_609_459_200_000   # 2021-01-01 00:00:00 UTC


def facts(spark, songs, logs):
    return star.build_songplays(logs, songs).orderBy("songplay_id").collect()


def test_shared_name_and_title_multiply_fact_rows(spark):
    songs = song_feed(spark,
                      dict(song_id="S1", title="Intro", artist_id="A1", artist_name="Echo"),
                      dict(song_id="S2", title="Intro", artist_id="A2", artist_name="Echo"))
    logs = log_feed(spark, dict(song="Intro", artist="Echo"))
    out = facts(spark, songs, logs)
    assert len(out) == 4
    assert {(r.artist_id, r.song_id) for r in out} == {("A1", "S1"), ("A1", "S2"), ("A2", "S1"), ("A2", "S2")}
    assert [r.songplay_id for r in out] == [1, 2, 3, 4]


def test_title_match_with_artist_differing_in_case(spark):
    songs = song_feed(spark, dict(song_id="S1", title="Home", artist_id="A1", artist_name="Echo"))
    out = facts(spark, songs, log_feed(spark, dict(song="Home", artist="ECHO")))
    assert [(r.song_id, r.artist_id) for r in out] == [("S1", None)]


def test_titles_compare_exactly(spark):
    songs = song_feed(spark, dict(song_id="S1", title="Café", artist_id="A1", artist_name="Echo"))
    decomposed = "Cafe\u0301"
    logs = log_feed(spark, dict(song=decomposed, artist="Echo"), dict(song="Café ", artist="Echo", line_no=2))
    assert {r.song_id for r in facts(spark, songs, logs)} == {None}


def test_null_artist_matches_null_name(spark):
    songs = song_feed(spark, dict(song_id="S1", title="T", artist_id="A1", artist_name=None))
    out = facts(spark, songs, log_feed(spark, dict(song="X", artist=None)))
    assert [r.artist_id for r in out] == ["A1"]


def test_empty_artist_does_not_match_empty_name_in_bulk(spark):
    # Bulk artists store an empty name as null, which an empty play artist does not equal.
    songs = song_feed(spark, dict(song_id="S1", title="T", artist_id="A1", artist_name=""))
    out = facts(spark, songs, log_feed(spark, dict(song="X", artist="")))
    assert [r.artist_id for r in out] == [None]


def test_bulk_artist_keeps_first_record(spark):
    songs = song_feed(spark,
                      dict(song_id="S1", artist_id="A1", artist_name="N", artist_location="First"),
                      dict(song_id="S2", artist_id="A1", artist_name="N", artist_location="Second"))
    assert [r.location for r in star.build_artists(songs).collect()] == ["First"]
    assert [r.location for r in star.latest_artists(songs).collect()] == ["Second"]


def test_first_means_binary_path_order_then_line(spark):
    songs = song_feed(spark,
                      dict(song_id="S1", artist_id="A1", artist_location="b", file_path="song_data/b.json"),
                      dict(song_id="S2", artist_id="A1", artist_location="B", file_path="song_data/B.json"),
                      dict(song_id="S3", artist_id="A1", artist_location="b2", file_path="song_data/b.json", line_no=0))
    # 'B' (0x42) sorts before 'b' (0x62).
    assert [r.location for r in star.build_artists(songs).collect()] == ["B"]


def test_latest_play_wins_and_other_pages_never_count(spark):
    logs = log_feed(spark,
                    dict(level="free", ts=1000),
                    dict(level="paid", ts=2000),
                    dict(level="free", ts=3000, page="Home"))
    assert [r.level for r in star.build_users(logs).collect()] == ["paid"]


def test_same_instant_plays_greater_seq_wins(spark):
    logs = log_feed(spark, dict(level="free", ts=5000), dict(level="paid", ts=5000))
    assert [r.level for r in star.build_users(logs).collect()] == ["paid"]
    assert star.build_time(logs).count() == 1
    assert star.build_songplays(logs, song_feed(spark)).count() == 2


def test_null_ts_is_the_oldest_play(spark):
    logs = log_feed(spark, dict(level="paid", ts=1000), dict(level="free", ts=None))
    assert [r.level for r in star.build_users(logs).collect()] == ["paid"]


def test_bulk_turns_empty_strings_into_nulls(spark):
    songs = song_feed(spark, dict(song_id="S1", artist_id="A1", artist_location="", title=""))
    a = star.build_artists(songs).collect()[0]
    assert a.location is None and a.latitude is None and a.longitude is None
    assert star.build_songs(songs).collect()[0].title is None
    insert = star.latest_artists(songs).collect()[0]
    assert insert.location == "" and insert.latitude is None


def test_coordinates_keep_their_shortest_decimal_form(spark):
    songs = song_feed(spark, dict(song_id="S1", artist_id="A1", artist_latitude=40.71234, artist_longitude=-0.1))
    a = star.build_artists(songs).collect()[0]
    assert str(a.latitude).rstrip("0") == "40.71234"
    assert str(a.longitude).rstrip("0") == "-0.1"


def test_user_agent_is_stored_unchanged(spark):
    agent = '"Agent/1.0"\tx\\y'  # made up for the test: quotes, a tab and a backslash
    out = facts(spark, song_feed(spark), log_feed(spark, dict(userAgent=agent)))
    assert out[0].user_agent == agent


def test_iso_week_with_calendar_year(spark):
    logs = log_feed(spark, dict(ts=MS_2018_12_31), dict(ts=MS_2021_01_01))
    got = {(r.start_time, r.week, r.year) for r in star.build_time(logs).collect()}
    assert got == {(dt.datetime(2018, 12, 31), 1, 2018), (dt.datetime(2021, 1, 1), 53, 2021)}


def test_start_time_keeps_milliseconds_in_any_session_zone(spark):
    logs = log_feed(spark, dict(ts=MS_2018_12_31 + 123))
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Kolkata", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            t = star.build_time(logs).collect()[0]
            assert t.start_time == dt.datetime(2018, 12, 31, 0, 0, 0, 123000) and t.hour == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_user_ids_parse_as_32_bit_integers(spark):
    logs = log_feed(spark, dict(userId=" 12 "), dict(userId=""), dict(userId="1.5"), dict(userId="2147483648"),
                    dict(userId="+7"), dict(userId="-3"))
    assert sorted(r.user_id for r in star.build_users(logs).collect()) == [-3, 7, 12]


def test_facts_ids_are_dense_in_time_then_input_order(spark):
    logs = log_feed(spark, dict(ts=3000), dict(ts=1000), dict(ts=None), dict(ts=1000))
    out = star.build_songplays(logs, song_feed(spark)).orderBy("songplay_id").collect()
    assert [r.songplay_id for r in out] == [1, 2, 3, 4]
    millis = [None if r.start_time is None else r.start_time.microsecond // 1000 + r.start_time.second * 1000
              for r in out]
    assert millis == [1000, 1000, 3000, None]


def test_session_id_beyond_32_bits_is_null(spark):
    out = facts(spark, song_feed(spark), log_feed(spark, dict(sessionId=2**40)))
    assert out[0].session_id is None


def test_song_lookup_takes_first_record_per_song_id(spark):
    songs = song_feed(spark, dict(song_id="S1", title="Old"), dict(song_id="S1", title="New"))
    assert [r.title for r in star.song_lookup(songs).collect()] == ["Old"]
    assert star.build_songs(songs).count() == 2


def test_artist_rows_without_id_are_left_out(spark):
    songs = song_feed(spark, dict(song_id="S1", artist_id=None), dict(song_id="S2", artist_id=""))
    assert star.build_artists(songs).count() == 0


def test_year_outside_32_bits_is_null(spark):
    songs = song_feed(spark, dict(song_id="S1", year=2**40), dict(song_id="S2", year=0))
    assert sorted((r.year is None) for r in star.build_songs(songs).collect()) == [False, True]
    assert star.build_songs(songs).filter(F.col("year") == 0).count() == 1
