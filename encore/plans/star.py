"""The star schema: rows of the five warehouse tables, built from the feeds.

Bulk-load semantics (the default load):

* ``songs``    -- every song record, five columns, no dedup;
* ``artists``  -- the first record (by input order) of each artist id;
* ``users``    -- each user's attributes from their latest play;
* ``time``     -- one row per distinct play timestamp;
* ``songplays``-- each play joined to every artist with its exact name and
  every song with its exact title (independently, two nulls matching), with
  dense ids in (start_time, seq, artist_id, song_id) order.

Strings of bulk-loaded rows have empty values turned into nulls; insert-mode
rows keep them (``keep_empty=True``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions import (
    SEQ,
    blank_to_null,
    epoch_ms_to_timestamp,
    int32,
    parse_int32,
    seq_cols,
    time_parts,
    to_coordinate,
)
from encore.operators.dedup import keep_first, keep_last
from encore.operators.ids import assign_dense_ids
from encore.operators.lookup import lookup
from encore.schemas import ARTISTS, SONGPLAYS, SONGS, TIME, USERS

NEXT_SONG = "NextSong"


def _text(c: str, keep_empty: bool):
    return F.col(c) if keep_empty else blank_to_null(c)


# --- plays -----------------------------------------------------------------

def plays(log_feed: DataFrame) -> DataFrame:
    """Log events whose page is exactly ``NextSong``."""
    return log_feed.filter(F.col("page") == NEXT_SONG)


def valid_user_plays(log_feed: DataFrame) -> DataFrame:
    """Plays whose ``userId`` is a 32-bit integer, with ``user_id`` and ``start_time``."""
    p = plays(log_feed).withColumn("user_id", parse_int32("userId"))
    return p.filter(F.col("user_id").isNotNull()).withColumn("start_time", epoch_ms_to_timestamp("ts"))


# --- dimensions --------------------------------------------------------------

def build_songs(song_feed: DataFrame, keep_empty: bool = False) -> DataFrame:
    """One songs row per song record, repeated records and ids kept."""
    return song_feed.select(
        _text("song_id", keep_empty).alias("song_id"),
        _text("title", keep_empty).alias("title"),
        _text("artist_id", keep_empty).alias("artist_id"),
        int32("year").alias("year"),
        F.col("duration"),
    )


def artist_rows(song_feed: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Artist attributes of every song record with an artist id, renamed, with seq."""
    rows = song_feed.select(
        _text("artist_id", keep_empty).alias("artist_id"),
        _text("artist_name", keep_empty).alias("name"),
        _text("artist_location", keep_empty).alias("location"),
        to_coordinate("artist_latitude").alias("latitude"),
        to_coordinate("artist_longitude").alias("longitude"),
        *SEQ,
    )
    return rows.filter(F.col("artist_id").isNotNull())


def build_artists(song_feed: DataFrame) -> DataFrame:
    """Bulk artists: the first record of each artist id by input order."""
    first = keep_first(artist_rows(song_feed), ["artist_id"], seq_cols())
    return first.select(*ARTISTS.columns)


def latest_artists(song_feed: DataFrame) -> DataFrame:
    """Insert-mode artist batch: the last record of each artist id, empty strings kept."""
    last = keep_last(artist_rows(song_feed, keep_empty=True), ["artist_id"], seq_cols())
    return last.select(*ARTISTS.columns)


def user_rows(log_feed: DataFrame, keep_empty: bool = False) -> DataFrame:
    """User attributes of every play with a valid user id, with ts and seq."""
    return valid_user_plays(log_feed).select(
        "user_id",
        _text("firstName", keep_empty).alias("first_name"),
        _text("lastName", keep_empty).alias("last_name"),
        _text("gender", keep_empty).alias("gender"),
        _text("level", keep_empty).alias("level"),
        "ts", *SEQ,
    )


def build_users(log_feed: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Each user's row from their latest play (greatest ts, then greatest seq).

    A null ts sorts as the oldest play.
    """
    latest = keep_last(user_rows(log_feed, keep_empty), ["user_id"], [F.col("ts"), *seq_cols()])
    return latest.select(*USERS.columns)


def time_rows(log_feed: DataFrame) -> DataFrame:
    """Time attributes of every play with a timestamp (repeats kept)."""
    p = plays(log_feed).filter(F.col("ts").isNotNull())
    t = p.select(epoch_ms_to_timestamp("ts").alias("start_time"))
    return t.select("start_time", *time_parts("start_time"))


def build_time(log_feed: DataFrame) -> DataFrame:
    """One time row per distinct play timestamp."""
    ts = plays(log_feed).filter(F.col("ts").isNotNull()).select("ts").distinct()
    t = ts.select(epoch_ms_to_timestamp("ts").alias("start_time"))
    return t.select("start_time", *time_parts("start_time")).select(*TIME.columns)


# --- lookups -----------------------------------------------------------------

def artist_lookup(song_feed: DataFrame) -> DataFrame:
    """(artist_id, name) of the bulk artists table.

    Only the two columns are carried through the dedup, so the scan reads
    nothing else of the catalogue.
    """
    rows = song_feed.select(blank_to_null("artist_id").alias("artist_id"),
                            blank_to_null("artist_name").alias("name"), *SEQ)
    first = keep_first(rows.filter(F.col("artist_id").isNotNull()), ["artist_id"], seq_cols())
    return first.select("artist_id", "name")


def song_lookup(song_feed: DataFrame, with_artist: bool = True) -> DataFrame:
    """(song_id, title[, artist_id]) of the first record of each non-null song id; empty as null."""
    extra = [blank_to_null("artist_id").alias("artist_id")] if with_artist else []
    songs = song_feed.filter(F.col("song_id").isNotNull()).select(
        "song_id", blank_to_null("title").alias("title"), *extra, *SEQ)
    cols = ["song_id", "title"] + (["artist_id"] if with_artist else [])
    return keep_first(songs, ["song_id"], seq_cols()).select(*cols)


# --- facts -------------------------------------------------------------------

def resolve_pairs(pairs: DataFrame, artists: DataFrame, songs: DataFrame) -> DataFrame:
    """Each distinct (artist, song) text pair with every (artist_id, song_id) it resolves to."""
    with_artist = lookup(pairs, artists, "artist", "name", ["artist_id"])
    return lookup(with_artist, songs, "song", "title", ["song_id"])


def resolve_plays(log_feed: DataFrame, artists: DataFrame, songs: DataFrame) -> DataFrame:
    """Plays joined to every artist of the same name and every song of the same title.

    ``artists`` holds (artist_id, name) and ``songs`` (song_id, title).
    A play gives max(m,1) x max(n,1) rows for m artist and n song matches.

    The lookups are joined to the distinct (artist, song) texts of the plays,
    not to the plays: the plays then meet the small pair map in one join, so
    they are shuffled at most once (and not at all when the pair map is small
    enough to broadcast), however large the catalogue.
    """
    p = plays(log_feed).select("ts", "userId", "level", "song", "artist", "sessionId",
                               "location", "userAgent", *SEQ)
    pairs = resolve_pairs(p.select("artist", "song").distinct(), artists, songs)
    pairs = pairs.withColumnsRenamed({"artist": "_pair_artist", "song": "_pair_song"})
    on = p["artist"].eqNullSafe(pairs["_pair_artist"]) & p["song"].eqNullSafe(pairs["_pair_song"])
    return p.join(pairs, on, "inner").drop("_pair_artist", "_pair_song")


def fact_columns(resolved: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Shape resolved plays into fact columns (without the id), seq kept for ordering."""
    return resolved.select(
        epoch_ms_to_timestamp("ts").alias("start_time"),
        parse_int32("userId").alias("user_id"),
        _text("level", keep_empty).alias("level"),
        "song_id", "artist_id",
        int32("sessionId").alias("session_id"),
        _text("location", keep_empty).alias("location"),
        _text("userAgent", keep_empty).alias("user_agent"),
        *SEQ,
    )


def fact_order(line_only: bool = False) -> list:
    """Id order: start_time, seq (or line alone), artist_id, song_id; nulls last."""
    seq = ["line_no"] if line_only else list(SEQ)
    return [F.col(c).asc_nulls_last() for c in ["start_time", *seq, "artist_id", "song_id"]]


def number_facts(facts: DataFrame, start=0, line_only: bool = False) -> DataFrame:
    """Dense ``songplay_id`` from ``start + 1`` in fact order; returns the table columns."""
    return assign_dense_ids(facts, fact_order(line_only), "songplay_id", start=start, columns=SONGPLAYS.columns)


def build_songplays(log_feed: DataFrame, song_feed: DataFrame) -> DataFrame:
    """Bulk fact rows resolved against the artists and songs built from the song feed."""
    resolved = resolve_plays(log_feed, artist_lookup(song_feed), song_lookup(song_feed, with_artist=False))
    return number_facts(fact_columns(resolved))


def build_songplays_with(log_feed: DataFrame, artists: DataFrame, songs: DataFrame,
                         keep_empty: bool = False, start=0) -> DataFrame:
    """Fact rows resolved against given (stored) artists and songs tables."""
    resolved = resolve_plays(log_feed, artists.select("artist_id", "name"), songs.select("song_id", "title"))
    return number_facts(fact_columns(resolved, keep_empty), start=start)


__all__ = [
    "ARTISTS", "SONGS", "TIME", "USERS", "SONGPLAYS",
    "plays", "valid_user_plays", "build_songs", "build_artists", "latest_artists", "build_users",
    "time_rows", "build_time", "artist_lookup", "song_lookup", "resolve_plays", "fact_columns",
    "number_facts", "build_songplays", "build_songplays_with",
]
