"""Insert-mode table updates: each table's conflict rule, as a DataFrame.

* songs   -- insert-ignore: stored rows win; in the batch the first record wins;
* time    -- insert-ignore on start_time;
* users   -- type-1 upsert: the batch's latest play overwrites, nulls included;
* artists -- type-1 upsert: the batch's last record overwrites, nulls included;
* songplays -- append under fresh ids after the greatest stored id.

Insert mode stores strings as they come: empty strings stay empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions import SEQ, int32, seq_cols
from encore.operators.dedup import keep_first
from encore.operators.merge import insert_ignore, upsert
from encore.plans import star
from encore.schemas import ARTISTS, SONGPLAYS, SONGS, TIME, USERS


def _typed(df: DataFrame, spec) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields])


def first_song_records(song_feed: DataFrame) -> DataFrame:
    """The first record (by input order) of each non-null song id, values as they are."""
    rows = song_feed.filter(F.col("song_id").isNotNull()).select(
        "song_id", "title", "artist_id", int32("year").alias("year"), "duration", *SEQ)
    return keep_first(rows, ["song_id"], seq_cols()).select(*SONGS.columns)


def insert_ignore_songs(stored_songs: DataFrame, song_feed: DataFrame) -> DataFrame:
    """Stored songs plus the first record of each new song id."""
    return insert_ignore(_typed(stored_songs, SONGS), first_song_records(song_feed), ["song_id"])


def insert_ignore_time(stored_time: DataFrame, log_feed: DataFrame) -> DataFrame:
    """Stored time rows plus the batch's rows for timestamps not yet stored."""
    return insert_ignore(_typed(stored_time, TIME), star.build_time(log_feed), ["start_time"])


def new_time_rows(stored_time: DataFrame, log_feed: DataFrame) -> DataFrame:
    """The batch's time rows whose timestamp is not stored (what an insert-ignore adds)."""
    return star.build_time(log_feed).join(stored_time.select("start_time"), "start_time", "left_anti")


def upsert_users(stored_users: DataFrame, log_feed: DataFrame) -> DataFrame:
    """Stored users, overwritten by each batch user's latest play (empty strings kept)."""
    batch = star.build_users(log_feed, keep_empty=True)
    return upsert(_typed(stored_users, USERS), batch, ["user_id"])


def upsert_artists(stored_artists: DataFrame, song_feed: DataFrame) -> DataFrame:
    """Stored artists, overwritten by each batch artist's last record."""
    return upsert(_typed(stored_artists, ARTISTS), star.latest_artists(song_feed), ["artist_id"])


def greatest_id(songplays: DataFrame) -> int:
    """The greatest stored ``songplay_id`` (0 when empty): one aggregated value."""
    value = songplays.agg(F.max("songplay_id")).first()[0]
    return int(value or 0)


def new_facts(log_feed: DataFrame, artists: DataFrame, songs: DataFrame, start: int) -> DataFrame:
    """Insert-mode facts of a log resolved against stored lookups, ids after ``start``."""
    return star.build_songplays_with(log_feed, artists, songs, keep_empty=True, start=start)


def append_songplays(stored_songplays: DataFrame, log_feed: DataFrame, artists: DataFrame,
                     songs: DataFrame) -> DataFrame:
    """Stored facts plus the log's facts under ids continuing after the greatest stored id."""
    stored = _typed(stored_songplays, SONGPLAYS)
    fresh = new_facts(log_feed, artists, songs, greatest_id(stored))
    return stored.unionByName(fresh)
