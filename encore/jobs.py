"""Runnable jobs: each reads the tables of a folder and returns its result.

Every job takes ``(spark, folder)``, where ``folder`` holds one
``<table>.parquet`` per feed or stored table, and returns a DataFrame.
Jobs that write (loads, exports, streams) take an optional output location
and otherwise write under the session's shared checkpoint folder.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from encore import schemas, streaming
from encore.plans import (
    analytics, approx, audience, audits, corrections, database, exports, loads, merges, repair, star, statements,
    tracks, validation,
)
from encore.session import scratch_path
from encore.sources import jdbc, json_lines
from encore.sources.warehouse import Warehouse
from encore.sources.tables import (
    read_log_feed, read_song_feed, read_stored, read_table, stream_log_feed, table_path,
)

log = logging.getLogger(__name__)


# --- star schema ---------------------------------------------------------------

def build_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Songs rows of a bulk load: one per song record, empty strings as null."""
    return star.build_songs(read_song_feed(spark, folder))


def build_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Artists of a bulk load: the first record of each artist id."""
    return star.build_artists(read_song_feed(spark, folder))


def build_users(spark: SparkSession, folder: str) -> DataFrame:
    """Users of a bulk load: attributes of each user's latest play."""
    return star.build_users(read_log_feed(spark, folder))


def build_time(spark: SparkSession, folder: str) -> DataFrame:
    """Time rows: one per distinct play timestamp."""
    return star.build_time(read_log_feed(spark, folder))


def build_songplays(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows resolved against the artists and songs of the song feed."""
    return star.build_songplays(read_log_feed(spark, folder), read_song_feed(spark, folder))


def build_songplays_stored(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows resolved against the stored artists and songs (a later run)."""
    return star.build_songplays_with(read_log_feed(spark, folder), read_stored(spark, folder, "artists"),
                                     read_stored(spark, folder, "songs"))


# --- analytics -----------------------------------------------------------------

def top_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Top 100 songs by plays resolved to them."""
    return analytics.top_songs(read_log_feed(spark, folder), read_song_feed(spark, folder))


def top_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Top 100 artists by plays resolved to them, with distinct listeners."""
    return analytics.top_artists(read_log_feed(spark, folder), read_song_feed(spark, folder))


def plays_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Plays and users per UTC hour of day and level."""
    return analytics.plays_by_hour(read_log_feed(spark, folder))


def daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct listeners and plays per UTC date and level."""
    return analytics.daily_active_users(read_log_feed(spark, folder))


def user_level_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's subscription level as intervals."""
    return analytics.user_level_history(read_log_feed(spark, folder))


def level_changes_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Upgrades and downgrades per day."""
    return analytics.level_changes_by_day(read_log_feed(spark, folder))


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Plays, span and distinct tracks per listening session."""
    return analytics.session_summary(read_log_feed(spark, folder))


def user_listening_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user listening totals."""
    return analytics.user_listening_summary(read_log_feed(spark, folder))


def match_rate_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily share of plays resolved to songs and artists."""
    return analytics.match_rate_by_day(read_log_feed(spark, folder), read_song_feed(spark, folder))


def fan_out_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Plays that give more than one fact row."""
    return analytics.fan_out_plays(read_log_feed(spark, folder), read_song_feed(spark, folder))


def listening_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions cut by 30 minutes of inactivity, with the app sessions they span."""
    return analytics.listening_sessions(read_log_feed(spark, folder))


def skipped_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Per track: plays with a next play of the same user, and how many were cut short."""
    return analytics.skipped_tracks(read_log_feed(spark, folder))


def weekly_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Per week: listeners and how many play again in each of the next four weeks."""
    return analytics.weekly_retention(read_log_feed(spark, folder))


def unmatched_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Tracks named in plays that no catalogue title matches."""
    return analytics.unmatched_tracks(read_log_feed(spark, folder), read_song_feed(spark, folder))


# --- audits --------------------------------------------------------------------

def artist_id_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Song records per artist id, ranked."""
    return audits.artist_id_frequencies(read_song_feed(spark, folder))


def duplicate_artist_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Artist ids on two or more song records."""
    return audits.duplicate_artist_ids(read_song_feed(spark, folder))


def duplicate_artist_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Song records of repeated artist ids, for review."""
    return audits.duplicate_artist_rows(read_song_feed(spark, folder))


def user_attribute_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Users whose plays disagree on names, gender or location."""
    return audits.user_attribute_conflicts(read_log_feed(spark, folder))


def orphan_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored facts whose dimension rows are missing."""
    return audits.orphan_facts(read_table(spark, folder, "stored_songplays"), read_table(spark, folder, "stored_users"),
                               read_table(spark, folder, "stored_songs"), read_table(spark, folder, "stored_artists"),
                               read_table(spark, folder, "stored_time"))


def artist_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Artists of the feed classified against the stored artists."""
    return audits.artist_changes(read_song_feed(spark, folder), read_table(spark, folder, "stored_artists"))


def user_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Users of the log classified against the stored users."""
    return audits.user_changes(read_log_feed(spark, folder), read_table(spark, folder, "stored_users"))


def shared_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Titles held by several songs."""
    return audits.shared_titles(read_song_feed(spark, folder))


def song_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Song ids delivered more than once."""
    return audits.song_id_conflicts(read_song_feed(spark, folder))


def artist_record_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Artists whose first and last records disagree."""
    return audits.artist_record_divergence(read_song_feed(spark, folder))


def duplicate_events(spark: SparkSession, folder: str) -> DataFrame:
    """Log events delivered more than once."""
    return audits.duplicate_events(read_log_feed(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Log events stored in a file dated after the event."""
    return audits.late_arrivals(read_log_feed(spark, folder))


def preview_plays(spark: SparkSession, folder: str) -> DataFrame:
    """The first five plays of the log."""
    return audits.preview_plays(read_log_feed(spark, folder))


def profile_columns(spark: SparkSession, folder: str, table: str = "log_feed") -> DataFrame:
    """Row count, type and non-null count of each column of a table."""
    return audits.profile_columns(read_table(spark, folder, table))


# --- validation ------------------------------------------------------------------

def validate_song_feed(spark: SparkSession, folder: str, mode: str = "bulk") -> DataFrame:
    """Song records that would make a load fail, with the broken rule."""
    return validation.validate_song_feed(read_song_feed(spark, folder), mode)


def validate_log_feed(spark: SparkSession, folder: str, mode: str = "bulk") -> DataFrame:
    """Plays that would make a load fail, with the broken rule."""
    return validation.validate_log_feed(read_log_feed(spark, folder), mode)


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls in required columns of the rows a bulk log load would write."""
    return validation.check_not_null(read_log_feed(spark, folder), read_song_feed(spark, folder))


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Song ids a strict append would reject."""
    return validation.check_primary_key(read_song_feed(spark, folder), read_table(spark, folder, "stored_songs"))


def check_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Values outside the declared ranges of songs and time."""
    return validation.check_ranges(read_song_feed(spark, folder), read_log_feed(spark, folder))


def check_types(spark: SparkSession, folder: str) -> DataFrame:
    """Play values that do not fit their column types."""
    return validation.check_types(read_log_feed(spark, folder))


# --- insert-mode merges -----------------------------------------------------------------

def insert_ignore_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Stored songs plus the first record of each new song id of the feed."""
    return merges.insert_ignore_songs(read_table(spark, folder, "stored_songs"), read_song_feed(spark, folder))


def insert_ignore_time(spark: SparkSession, folder: str) -> DataFrame:
    """Stored time rows plus those of new play timestamps."""
    return merges.insert_ignore_time(read_table(spark, folder, "stored_time"), read_log_feed(spark, folder))


def upsert_users(spark: SparkSession, folder: str) -> DataFrame:
    """Stored users overwritten by each user's latest play in the log."""
    return merges.upsert_users(read_table(spark, folder, "stored_users"), read_log_feed(spark, folder))


def upsert_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Stored artists overwritten by each artist's last record in the feed."""
    return merges.upsert_artists(read_table(spark, folder, "stored_artists"), read_song_feed(spark, folder))


def append_songplays(spark: SparkSession, folder: str) -> DataFrame:
    """Stored facts plus the log's facts under ids after the greatest stored id."""
    return merges.append_songplays(read_table(spark, folder, "stored_songplays"), read_log_feed(spark, folder),
                                   read_stored(spark, folder, "artists"), read_stored(spark, folder, "songs"))


# --- loads ------------------------------------------------------------------------------

def _warehouse(spark: SparkSession, warehouse: str | None) -> Warehouse:
    return Warehouse(spark, warehouse or scratch_path(spark, "warehouse"))


def _adopt_stored(wh: Warehouse, folder: str, names) -> None:
    wh.adopt({n: table_path(folder, f"stored_{n}") for n in names})


#: Feeds that loads of this process refused, for callers that only see the returned rows.
refusals: list[str] = []


def _reported(run) -> DataFrame:
    """Run a load; a refused feed is reported in the returned rows instead of raised."""
    try:
        return run()
    except loads.LoadRefused as refused:
        log.error("%s", refused)
        refusals.extend(refused.feeds)
        return refused.report


def etl_bulk(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Reset a warehouse and bulk-load both feeds; one row per table with status and rows."""
    wh = _warehouse(spark, warehouse)
    return _reported(lambda: loads.etl_bulk(spark, wh, read_song_feed(spark, folder), read_log_feed(spark, folder)))


def etl_insert(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Insert-mode load of both feeds onto the stored tables; rows before and after per table."""
    wh = _warehouse(spark, warehouse)
    _adopt_stored(wh, folder, loads.TABLES_ORDER)
    return _reported(lambda: loads.etl_insert(spark, wh, read_song_feed(spark, folder), read_log_feed(spark, folder)))


def load_song_feed(spark: SparkSession, folder: str, mode: str = "bulk", warehouse: str | None = None) -> DataFrame:
    """Load the song feed alone into songs and artists (bulk: empty tables; insert: stored ones)."""
    wh = _warehouse(spark, warehouse)
    if mode == "insert":
        _adopt_stored(wh, folder, ("songs", "artists"))
    return _reported(lambda: loads.song_feed_only(spark, wh, read_song_feed(spark, folder), mode))


def load_log_feed(spark: SparkSession, folder: str, mode: str = "bulk", warehouse: str | None = None) -> DataFrame:
    """Load the log feed alone into time, users and songplays, against the stored songs and artists."""
    wh = _warehouse(spark, warehouse)
    _adopt_stored(wh, folder, ("songs", "artists") if mode == "bulk" else loads.TABLES_ORDER)
    return _reported(lambda: loads.log_feed_only(spark, wh, read_log_feed(spark, folder), mode))


def etl_bulk_quarantine(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Bulk load that quarantines bad records instead of refusing a feed; returns the quarantine."""
    wh = _warehouse(spark, warehouse)
    return loads.etl_bulk_quarantine(spark, wh, read_song_feed(spark, folder), read_log_feed(spark, folder),
                                     f"{wh.root}/_quarantine")


# --- corrections -----------------------------------------------------------------------

def reprocess_days(spark: SparkSession, folder: str, first_day: str = "2023-09-11", last_day: str = "2023-09-24",
                   warehouse: str | None = None) -> DataFrame:
    """Replace the stored facts of a range of UTC dates by those of the log's plays; returns songplays."""
    wh = _warehouse(spark, warehouse)
    _adopt_stored(wh, folder, ("songplays", "artists", "songs"))
    days = (date.fromisoformat(d) for d in (first_day, last_day))
    return corrections.reprocess_days(wh, read_log_feed(spark, folder), *days)


def remove_reloaded_facts(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Remove stored facts that a repeated load stored again under new ids; returns songplays."""
    wh = _warehouse(spark, warehouse)
    _adopt_stored(wh, folder, ("songplays",))
    return corrections.remove_reloaded_facts(wh)


def merge_artist_ids(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Merge the ids of artists known under several ids in all stored tables; returns the artists with their counts."""
    wh = _warehouse(spark, warehouse)
    _adopt_stored(wh, folder, ("artists", "songs", "songplays"))
    return corrections.merge_artist_ids(wh, read_song_feed(spark, folder, "clean_song_feed"))


# --- tracks ----------------------------------------------------------------------------

def related_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """For each track the ten others most often played in the same session."""
    return tracks.related_tracks(read_log_feed(spark, folder))


def suggest_track_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue songs for played tracks that match but for case, spacing or composed characters."""
    return tracks.suggest_track_matches(read_log_feed(spark, folder), read_song_feed(spark, folder))


# --- feed files ---------------------------------------------------------------------

def _failed_scan_is_empty(spark: SparkSession, scan, schema) -> DataFrame:
    """Run a strict scan; when it fails on a bad line the job returns no rows (and logs why)."""
    try:
        return scan()
    except json_lines.MalformedFeed as failure:
        log.warning("scan failed: %s", failure)
        return spark.createDataFrame([], schema)


def scan_song_json(spark: SparkSession, folder: str) -> DataFrame:
    """Typed song records of the raw song files; no rows when a line is malformed or mistyped."""
    return _failed_scan_is_empty(
        spark, lambda: json_lines.scan_song_json(read_table(spark, folder, "feed_lines")), schemas.SONG_FEED)


def scan_log_json(spark: SparkSession, folder: str) -> DataFrame:
    """Typed log events of the raw log files; no rows when a line is malformed or mistyped."""
    return _failed_scan_is_empty(
        spark, lambda: json_lines.scan_log_json(read_table(spark, folder, "feed_lines")), schemas.LOG_FEED)


def parse_lines_quarantine(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Status of every non-blank feed line; writes good records and a quarantine of bad lines."""
    out = output or scratch_path(spark, "parsed")
    status = json_lines.write_parsed(read_table(spark, folder, "feed_lines"), out)
    return status.select("feed", "file_path", "line_no", "status")


# --- sinks and warehouse reads ---------------------------------------------------------

def read_back_table(spark: SparkSession, folder: str, table: str = "stored_songplays") -> DataFrame:
    """A stored table in full, unchanged."""
    return read_table(spark, folder, table)


def export_tsv_roundtrip(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the stored facts as tab-separated files and return the rows read back."""
    return exports.tsv_roundtrip(spark, read_table(spark, folder, "stored_songplays"),
                                 output or scratch_path(spark, "songplays-tsv"))


def write_jdbc(spark: SparkSession, folder: str, url: str | None = None, table: str = "USERS_COPY") -> DataFrame:
    """Append the stored users to a database table over JDBC and read the table back.

    Without ``url`` the target is a new in-memory database embedded in this
    process, so no server is needed.
    """
    db = jdbc.Database(spark, url)
    jdbc.append_jdbc(read_table(spark, folder, "stored_users"), db.url, table, db.properties)
    back = db.read(table, "user_id")
    return back.select(*[back[c].alias(c.lower()) for c in back.columns])


def load_database(spark: SparkSession, folder: str, url: str | None = None) -> DataFrame:
    """Insert-mode load of both feeds into a database that holds the stored tables; returns its facts with dimensions.

    Reads ``clean_song_feed`` and ``clean_log_feed``.  A refused feed raises
    ``LoadRefused`` after both ran.  Without ``url`` the database is a new one
    in the memory of this process.
    """
    db = jdbc.Database(spark, url)
    database.create_tables(db)
    database.write_tables(db, {n: read_stored(spark, folder, n) for n in loads.TABLES_ORDER}, strict=True)
    database.load_feeds(db, read_song_feed(spark, folder, "clean_song_feed"), read_log_feed(spark, folder, "clean_log_feed"),
                        "insert")
    return database.facts_with_dimensions(db)


def rebuild_database(spark: SparkSession, folder: str, url: str | None = None) -> DataFrame:
    """Reset the warehouse tables of a database, bulk-load both clean feeds and describe every column it then has."""
    db = jdbc.Database(spark, url)
    database.rebuild_tables(db)
    database.load_feeds(db, read_song_feed(spark, folder, "clean_song_feed"), read_log_feed(spark, folder, "clean_log_feed"),
                        "bulk")
    return database.describe_tables(db)


def write_songplays_by_day(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the bulk fact rows partitioned by date; one summary row per partition."""
    return exports.write_by_day(build_songplays(spark, folder), output or scratch_path(spark, "songplays-by-day"))


def etl_bulk_from_files(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Bulk load fed from the raw feed lines; no rows (and no writes) when a scan fails."""
    lines = read_table(spark, folder, "feed_lines")
    try:
        song_feed = json_lines.scan_song_json(lines)
        log_feed = json_lines.scan_log_json(lines)
    except json_lines.MalformedFeed as failure:
        log.warning("scan failed, nothing loaded: %s", failure)
        return spark.createDataFrame([], "table_name string, status string, rows bigint")
    wh = _warehouse(spark, warehouse)
    return _reported(lambda: loads.etl_bulk(spark, wh, song_feed, log_feed))


def load_feed_folders(spark: SparkSession, folder: str, songs: str = "song_data", logs: str = "log_data",
                      warehouse: str | None = None) -> DataFrame:
    """Bulk load from the raw files of two feed folders under ``folder``; returns the stored facts.

    A malformed or mistyped line fails the job before anything is written.
    """
    root = folder.rstrip("/")
    song_feed = json_lines.read_feed(spark, f"{root}/{songs}", schemas.SONG_RECORD)
    log_feed = json_lines.read_feed(spark, f"{root}/{logs}", schemas.LOG_RECORD)
    wh = _warehouse(spark, warehouse)
    _reported(lambda: loads.etl_bulk(spark, wh, song_feed, log_feed))
    return wh.table("songplays")


def repair_log_files(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Rewrite the log's files with each event once, by UTC date and in time order; returns the events read back."""
    out = output or scratch_path(spark, "repaired-log")
    repair.write_log_files(read_log_feed(spark, folder), out)
    return repair.read_log_files(spark, out)


def resume_log_load(spark: SparkSession, folder: str, warehouse: str | None = None,
                    files_per_batch: int = 64, stop_after: int | None = None) -> DataFrame:
    """File-by-file insert load of the log onto the stored tables, resumable; returns songplays."""
    wh = _warehouse(spark, warehouse)
    if not wh.exists("songplays"):
        _adopt_stored(wh, folder, loads.TABLES_ORDER)
    return loads.resume_log_load(spark, wh, read_log_feed(spark, folder), wh.table("artists"), wh.table("songs"),
                                 files_per_batch=files_per_batch, stop_after=stop_after)


def artist_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly plays, paid plays and listeners of each artist's songs, with totals per artist and month."""
    return statements.artist_statements(read_log_feed(spark, folder, "clean_log_feed"),
                                        read_song_feed(spark, folder, "clean_song_feed"))


def peak_listening(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC date: the most plays running at one moment, and when."""
    return audience.peak_listening(read_log_feed(spark, folder))


def audience_trend(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Add the log to the stored daily summaries and return each date's weekly and four-weekly audience from them.

    A ``warehouse`` that holds summaries keeps them, so it must be given only new events.
    """
    wh = _warehouse(spark, warehouse)
    audience.add_to_summaries(wh, read_log_feed(spark, folder))
    return audience.audience_trend(wh)


# --- streams ---------------------------------------------------------------------------
# Each handles the files that its checkpoint has not seen yet and ends.  ``output`` holds
# the results and the checkpoint; given again, the stream goes on from there.

def _run_stream(spark: SparkSession, folder: str, start, read, output: str | None) -> DataFrame:
    out = output or scratch_path(spark, "stream")
    start(stream_log_feed(spark, folder), f"{out}/tables", f"{out}/checkpoint").awaitTermination()
    return read(spark, f"{out}/tables")


def stream_songplays(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Stream the log into fact rows resolved against the song feed; returns all facts."""
    song_feed = read_song_feed(spark, folder)
    artists, songs = star.artist_lookup(song_feed), star.song_lookup(song_feed)
    return _run_stream(spark, folder, lambda log_stream, out, checkpoint: streaming.songplays_stream(
        log_stream, artists, songs, out, checkpoint), streaming.read_stream_songplays, output)


def stream_users_latest(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Stream the log into a users table that holds each user's latest play."""
    return _run_stream(spark, folder, streaming.users_latest_stream, streaming.read_users_latest, output)


def stream_hourly_plays(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Stream the log into plays and listeners of each UTC hour."""
    return _run_stream(spark, folder, streaming.hourly_plays_stream, streaming.read_hourly_plays, output)


def stream_log_quarantine(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Stream the log into clean rows and a quarantine of plays that break a load rule; returns the quarantine."""
    return _run_stream(spark, folder, streaming.log_quarantine_stream, streaming.read_quarantine, output)


# --- approximate summaries and alias groups ------------------------------------------------

def approx_daily_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """Exact plays and estimated distinct listeners per UTC date."""
    return approx.approx_daily_listeners(read_log_feed(spark, folder))


def approx_top_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Tracks holding at least 0.5% of all plays."""
    return approx.approx_top_tracks(read_log_feed(spark, folder))


def approx_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Percentiles of catalogue song durations."""
    return approx.approx_duration_quantiles(read_song_feed(spark, folder))


def approx_column_distincts(spark: SparkSession, folder: str, table: str = "log_feed") -> DataFrame:
    """Exact non-null and estimated distinct counts of every column of a table."""
    return approx.approx_column_distincts(read_table(spark, folder, table))


def artist_merge_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Alias groups of several artist ids, with each id's name and location."""
    return approx.artist_merge_candidates(read_song_feed(spark, folder))


def artist_alias_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Artist ids grouped by shared names and song ids, transitively."""
    return approx.artist_alias_groups(read_song_feed(spark, folder))
