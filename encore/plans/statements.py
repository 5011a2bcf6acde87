"""Monthly statements: what each artist's songs were played, with totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.plans import star


def artist_statements(log_feed: DataFrame, song_feed: DataFrame) -> DataFrame:
    """Plays, paid plays and listeners per UTC month for each artist's songs, each artist and all artists.

    A play belongs to a song if it names the song's title and the name of the
    song's own artist.  Titles and names can be shared, so a play can count for
    several songs, but it counts once in each row; a total can be less than the
    sum of its parts.  Totals have a null song_id, and the month's a null
    artist_id too.

    Plays are summed by text, month and user before they meet the catalogue.
    """
    artists = star.artist_lookup(song_feed).withColumnRenamed("name", "artist_name")
    songs = star.song_lookup(song_feed).join(artists, "artist_id")
    line = lambda *own: F.struct(*(F.col(c).alias(c) if c in own else F.lit(None).cast("string").alias(c)
                                   for c in ("artist_id", "song_id", "artist_name", "title")))
    # For each pair of texts the statement lines that its plays count for, each once.
    lines = songs.select(
        F.col("artist_name").alias("_name"), F.col("title").alias("_title"),
        F.explode(F.array(line("artist_id", "song_id", "artist_name", "title"), line("artist_id", "artist_name"), line()))
        .alias("line")).distinct()

    start = F.col("start_time")
    plays = star.plays(log_feed).select(
        "artist", "song", star.epoch_ms_to_timestamp("ts").alias("start_time"),
        star.parse_int32("userId").alias("user_id"), (F.col("level") == "paid").alias("paid"))
    plays = plays.groupBy("artist", "song", F.year(start).alias("year"), F.month(start).alias("month"), "user_id").agg(
        F.count(F.lit(1)).alias("plays"), F.count_if("paid").alias("paid_plays"))
    named = plays.join(lines, plays["artist"].eqNullSafe(lines["_name"]) & plays["song"].eqNullSafe(lines["_title"]))
    keys = ["year", "month", "line"]
    by_user = named.groupBy(*keys, "user_id").agg(F.sum("plays").alias("plays"), F.sum("paid_plays").alias("paid_plays"))
    return by_user.groupBy(*keys).agg(
        F.sum("plays").alias("plays"), F.sum("paid_plays").alias("paid_plays"), F.count("user_id").alias("listeners"),
    ).select("year", "month", "line.*", "plays", "paid_plays", "listeners")
