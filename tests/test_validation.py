"""Load rules, checks and audits on hand-built rows (values made up for the tests)."""

from encore.plans import audits, validation
from feeds import log_feed, song_feed


def _rules(df):
    return sorted((r.line_no, r.rule) for r in df.collect())


def test_song_rules_in_both_modes(spark):
    songs = song_feed(spark,
                      dict(song_id="S1", artist_id="A1"),
                      dict(song_id=None, artist_id="A1"),
                      dict(song_id="S3", artist_id=""),
                      dict(song_id="S4", artist_id="A1", duration=-0.5, year=-1),
                      dict(song_id="S5", artist_id="A1", year=2**40, duration=None),
                      dict(song_id="S1", artist_id="A1"),
                      dict(song_id="S6", artist_id="A1", year=None))
    assert _rules(validation.validate_song_feed(songs, "bulk")) == [
        (2, "song_id_null"), (3, "artist_id_null"), (4, "duration_negative"), (4, "year_negative"),
        (5, "year_not_int"), (6, "song_id_repeated")]
    assert _rules(validation.validate_song_feed(songs, "insert")) == [
        (2, "song_id_null"), (4, "duration_negative"), (4, "year_negative"), (5, "year_not_int")]


def test_log_rules_apply_to_plays_only(spark):
    logs = log_feed(spark,
                    dict(),
                    dict(page="Home", userId="", level=None, ts=None),
                    dict(userId=""),
                    dict(userId=" 12 ", gender="F  "),
                    dict(level=""),
                    dict(level=None),
                    dict(sessionId=None),
                    dict(sessionId=2**31),
                    dict(gender="FF"),
                    dict(ts=None),
                    dict(userId="12a"))
    assert _rules(validation.validate_log_feed(logs, "bulk")) == [
        (3, "user_id_invalid"), (5, "level_null"), (6, "level_null"), (7, "session_id_invalid"),
        (8, "session_id_invalid"), (9, "gender_too_long"), (10, "ts_null"), (11, "user_id_invalid")]
    assert (5, "level_null") not in _rules(validation.validate_log_feed(logs, "insert"))


def test_type_checks_report_the_offending_text(spark):
    logs = log_feed(spark, dict(userId=""), dict(userId=None), dict(sessionId=-(2**31) - 1), dict(gender="Ünï"))
    got = sorted((r.line_no, r.rule, r.value) for r in validation.check_types(logs).collect())
    assert got == [(1, "user_id", ""), (3, "session_id", str(-(2**31) - 1)), (4, "gender", "Ünï")]


def test_primary_key_reasons(spark):
    songs = song_feed(spark, dict(song_id="S1"), dict(song_id="S1"), dict(song_id=None), dict(song_id="s1"))
    stored = spark.createDataFrame([("S1",), ("X",)], "song_id string")
    got = sorted((r.song_id or "", r.reason, r.records) for r in validation.check_primary_key(songs, stored).collect())
    assert got == [("", "null", 1), ("S1", "repeated", 2), ("S1", "stored", 2)]


def test_ranges_accept_hour_24_and_year_0(spark):
    songs = song_feed(spark, dict(song_id="S1", year=0, duration=0.0), dict(song_id="S2", year=-5))
    out = validation.check_ranges(songs, log_feed(spark, dict()))
    assert [(r.line_no, r.rule, r.value) for r in out.collect()] == [(2, "year", -5.0)]


def test_song_id_versions_and_positions(spark):
    songs = song_feed(spark,
                      dict(song_id="S1", title="A", file_path="song_data/b.json"),
                      dict(song_id="S1", title="A", file_path="song_data/a.json"),
                      dict(song_id="S1", title="B", file_path="song_data/c.json"),
                      dict(song_id="S2", title="C"))
    r = audits.song_id_conflicts(songs).collect()
    assert [(x.song_id, x.records, x.versions, x.first_path, x.last_path) for x in r] == [
        ("S1", 3, 2, "song_data/a.json", "song_data/c.json")]


def test_divergence_treats_empty_and_null_as_different(spark):
    songs = song_feed(spark,
                      dict(song_id="S1", artist_id="A1", artist_location=""),
                      dict(song_id="S2", artist_id="A1", artist_location=None),
                      dict(song_id="S3", artist_id="A2", artist_location="X"),
                      dict(song_id="S4", artist_id="A2", artist_location="X"))
    r = audits.artist_record_divergence(songs).collect()
    assert [(x.artist_id, x.records, list(x.changed)) for x in r] == [("A1", 2, ["artist_location"])]


def test_late_arrivals_use_the_file_name_date(spark):
    day = 86_400_000
    base = 1_693_526_400_000  # 2023-09-01 00:00 UTC
    logs = log_feed(spark,
                    dict(file_path="log_data/2023/09/2023-09-03-events-00.json", ts=base),
                    dict(file_path="log_data/2023/09/2023-09-01-events-00.json", ts=base + 3),
                    dict(file_path="log_data/2023/09/notes.json", ts=base),
                    dict(file_path="log_data/2023/09/2023-09-02-events-00.json", ts=base + day + 5))
    r = audits.late_arrivals(logs).collect()
    assert [(x.line_no, x.days_late) for x in r] == [(1, 2)]


def test_duplicate_events_group_identical_rows(spark):
    logs = log_feed(spark, dict(ts=5), dict(ts=5, file_path="log_data/2023/09/2023-09-02-events-00.json"),
                    dict(ts=6))
    r = audits.duplicate_events(logs).collect()
    assert [(x.first_line, x.copies, x.ts) for x in r] == [(1, 2, 5)]


def test_user_changes_classify_against_storage(spark):
    logs = log_feed(spark, dict(userId="1", level="paid"), dict(userId="2", level="free"),
                    dict(userId="3", level="free", firstName=""))
    stored = spark.createDataFrame([(1, "Ann", "Lee", "F", "free"), (2, "Ann", "Lee", "F", "free"),
                                    (3, None, "Lee", "F", "free")],
                                   "user_id bigint, first_name string, last_name string, gender string, level string")
    got = {r.user_id: (r.change, list(r.changed)) for r in audits.user_changes(logs, stored).collect()}
    assert got == {1: ("updated", ["level"]), 2: ("unchanged", []), 3: ("updated", ["first_name"])}
