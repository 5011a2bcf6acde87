"""Tracks in relation to each other and to the catalogue."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions import seq_cols
from encore.operators.dedup import keep_first
from encore.operators.ids import assign_dense_ids
from encore.plans import analytics, star
from encore.session import stored

BLOCK = 1000


def related_tracks(log_feed: DataFrame, top: int = 10, block: int = BLOCK) -> DataFrame:
    """For each track the ``top`` others that most sessions hold together with it.

    A session's tracks are dealt to blocks of about ``block``, and each pair of
    blocks meets under a key of its own, so the pairs of a huge session spread
    over many tasks.  Pairs are counted one way round before they are ranked.
    """
    plays = star.valid_user_plays(log_feed).filter(
        F.col("ts").isNotNull() & F.col("sessionId").isNotNull() & F.col("song").isNotNull())
    # Only sessions of several plays can hold two tracks; most have one, and their texts never move.
    session = ["user_id", "sessionId"]
    several = plays.groupBy(*session).count().filter("count > 1").select(*session)
    held = plays.select(*session, "song", "artist").join(several, session, "left_semi").distinct()
    # Ids in the order of the texts, which also settles ties.
    tracks = assign_dense_ids(held.select("song", "artist").distinct(),
                              [F.col("song"), F.col("artist").asc_nulls_last()], "track")
    texts = tracks.select("track", F.col("song").alias("_song"), F.col("artist").alias("_artist"))
    numbered = stored(held.join(texts, F.col("song").eqNullSafe(F.col("_song")) & F.col("artist").eqNullSafe(F.col("_artist")))
                      .select("user_id", "sessionId", "track"), "session-tracks")
    sizes = numbered.groupBy("user_id", "sessionId").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    dealt = numbered.join(sizes, ["user_id", "sessionId"]).withColumn("own", F.pmod("track", "blocks").cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = dealt.select("user_id", "sessionId", F.col("track").alias("a"), F.col("own").alias("i"), every.alias("j"))
    right = dealt.select("user_id", "sessionId", F.col("track").alias("b"), F.col("own").alias("j"), every.alias("i"))
    pairs = left.join(right, ["user_id", "sessionId", "i", "j"]).filter(F.col("a") < F.col("b"))
    counts = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("together"))
    both = counts.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p"),
                         "together").select("p.*", "together")
    order = Window.partitionBy("a").orderBy(F.col("together").desc(), "b")
    best = both.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    named = best.join(tracks.withColumnRenamed("track", "a"), "a")
    others = tracks.select(F.col("track").alias("b"), F.col("song").alias("related_song"), F.col("artist").alias("related_artist"))
    return named.join(others, "b").select("song", "artist", "rank", "related_song", "related_artist", "together")


def caseless_key(text: F.Column) -> F.Column:
    """Equal for texts that differ only in case, white space around or between words, or composed characters.

    Unicode's canonical caseless form; null for null and blank texts.
    """
    @F.pandas_udf("string")
    def key(texts: pd.Series) -> pd.Series:
        from unicodedata import normalize

        return texts.map(lambda t: None if t is None else
                         " ".join(normalize("NFD", normalize("NFD", t).casefold()).split()) or None)

    return key(text)


def suggest_track_matches(log_feed: DataFrame, song_feed: DataFrame) -> DataFrame:
    """Catalogue songs whose title is like an unmatched track's but for case, spacing or composed characters.

    Only distinct titles get a key and meet by it; tracks and songs join afterwards.
    """
    tracks = analytics.unmatched_tracks(log_feed, song_feed).filter(F.col("song").isNotNull()).select("song", "artist", "plays")
    songs = keep_first(song_feed.filter(F.col("song_id").isNotNull()), ["song_id"], seq_cols()) \
        .select("song_id", "title", "artist_name")
    played = tracks.select("song").distinct().withColumn("key", caseless_key(F.col("song")))
    titles = songs.select("title").distinct().withColumn("key", caseless_key(F.col("title")))
    alike = played.join(titles, "key").drop("key")
    found = tracks.join(alike, "song").join(songs, "title")
    same = caseless_key(F.col("artist")) == caseless_key(F.col("artist_name"))
    return found.select("song", "artist", "song_id", "title", "artist_name",
                        F.coalesce(same, F.lit(False)).alias("same_artist"), "plays")
