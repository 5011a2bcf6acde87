"""Declared schemas of the two feeds and the five warehouse tables.

Each warehouse table is described by a :class:`TableSpec`: its schema, its
primary key, the columns that must not be null, and the range checks of its
declaration.  Loads, constraint checks and DDL are all driven from these specs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Fields of one song catalogue record, as JSON.
SONG_RECORD = T.StructType([
    T.StructField("song_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("artist_id", T.StringType()),
    T.StructField("artist_name", T.StringType()),
    T.StructField("artist_location", T.StringType()),
    T.StructField("artist_latitude", T.DoubleType()),
    T.StructField("artist_longitude", T.DoubleType()),
    T.StructField("duration", T.DoubleType()),
    T.StructField("year", T.LongType()),
    T.StructField("num_songs", T.LongType()),
])

# Fields of one app event, as JSON.
LOG_RECORD = T.StructType([
    T.StructField("artist", T.StringType()),
    T.StructField("auth", T.StringType()),
    T.StructField("firstName", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("itemInSession", T.LongType()),
    T.StructField("lastName", T.StringType()),
    T.StructField("length", T.DoubleType()),
    T.StructField("level", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("page", T.StringType()),
    T.StructField("registration", T.DoubleType()),
    T.StructField("sessionId", T.LongType()),
    T.StructField("song", T.StringType()),
    T.StructField("status", T.LongType()),
    T.StructField("ts", T.LongType()),
    T.StructField("userAgent", T.StringType()),
    T.StructField("userId", T.StringType()),
])

# Position of a record in its feed: the input order ("seq") is
# (file_path in binary order, line_no).
POSITION = [T.StructField("file_path", T.StringType()), T.StructField("line_no", T.IntegerType())]

SONG_FEED = T.StructType(SONG_RECORD.fields + POSITION)
LOG_FEED = T.StructType(POSITION + LOG_RECORD.fields)

EVENT_FIELDS = [f.name for f in LOG_RECORD.fields]
SONG_FIELDS = [f.name for f in SONG_RECORD.fields]


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table: schema, key, required columns and range checks."""

    name: str
    schema: T.StructType
    key: tuple[str, ...]
    not_null: tuple[str, ...] = ()
    # column -> (low, high); None means unbounded on that side.
    ranges: dict = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


SONGPLAYS = TableSpec(
    "songplays",
    T.StructType([
        T.StructField("songplay_id", T.LongType()),
        T.StructField("start_time", T.TimestampNTZType()),
        T.StructField("user_id", T.IntegerType()),
        T.StructField("level", T.StringType()),
        T.StructField("song_id", T.StringType()),
        T.StructField("artist_id", T.StringType()),
        T.StructField("session_id", T.IntegerType()),
        T.StructField("location", T.StringType()),
        T.StructField("user_agent", T.StringType()),
    ]),
    key=("songplay_id",),
    not_null=("songplay_id", "start_time", "user_id", "level", "session_id"),
)

USERS = TableSpec(
    "users",
    T.StructType([
        T.StructField("user_id", T.IntegerType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("level", T.StringType()),
    ]),
    key=("user_id",),
    not_null=("user_id", "level"),
)

SONGS = TableSpec(
    "songs",
    T.StructType([
        T.StructField("song_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("artist_id", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("duration", T.DoubleType()),
    ]),
    key=("song_id",),
    not_null=("song_id",),
    ranges={"year": (0, None), "duration": (0, None)},
)

ARTISTS = TableSpec(
    "artists",
    T.StructType([
        T.StructField("artist_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("latitude", T.DecimalType(38, 18)),
        T.StructField("longitude", T.DecimalType(38, 18)),
    ]),
    key=("artist_id",),
    not_null=("artist_id",),
)

TIME = TableSpec(
    "time",
    T.StructType([
        T.StructField("start_time", T.TimestampNTZType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
    ]),
    key=("start_time",),
    not_null=("start_time", "hour", "day", "week", "month", "year"),
    # The declared hour range is 0 to 24, as the warehouse declares it.
    ranges={"hour": (0, 24), "day": (1, 31), "week": (1, 53), "month": (1, 12), "year": (0, None)},
)

# Table order of a reset: dimensions first, the fact last.
TABLES = {spec.name: spec for spec in (TIME, ARTISTS, SONGS, USERS, SONGPLAYS)}
SONG_FEED_TABLES = ("songs", "artists")
LOG_FEED_TABLES = ("time", "users", "songplays")
