"""Listening analytics over the log feed and the resolved facts.

Counting plays per song or artist never materialises the fact rows: a play
counts once for each song (artist) matched by its exact title (name), so the
plays are first aggregated by their text and only the small per-text counts
are joined to the catalogue lookups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions import SEQ, date_of, epoch_ms_to_timestamp, parse_int32
from encore.operators.sequence import next_value, previous_value, running_count
from encore.plans import star
from encore.session import checkpoint_dir

HOUR_MS = 3_600_000


def _ranked(df: DataFrame, value: str, key: str, top: int) -> DataFrame:
    """Rank 1..top by ``value`` descending, ties by ``key`` ascending (a top-k report)."""
    w = Window.orderBy(F.col(value).desc(), F.col(key).asc())
    return df.orderBy(F.col(value).desc(), F.col(key).asc()).limit(top).withColumn(
        "rank", F.row_number().over(w).cast("int"))


def top_songs(log_feed: DataFrame, song_feed: DataFrame, top: int = 100) -> DataFrame:
    """Songs ranked by plays resolved to them (a play counts once per matched song)."""
    per_title = star.plays(log_feed).groupBy("song").agg(F.count(F.lit(1)).alias("plays"))
    songs = star.song_lookup(song_feed, with_artist=False)
    joined = songs.join(per_title, songs["title"].eqNullSafe(per_title["song"]), "inner")
    counted = joined.select("song_id", "title", "plays")
    return _ranked(counted, "plays", "song_id", top).select("rank", "song_id", "title", "plays")


def top_artists(log_feed: DataFrame, song_feed: DataFrame, top: int = 100) -> DataFrame:
    """Artists ranked by plays resolved to them, with distinct listeners."""
    p = star.plays(log_feed).withColumn("user_id", parse_int32("userId"))
    per_name = p.groupBy("artist").agg(F.count(F.lit(1)).alias("plays"),
                                       F.count_distinct("user_id").alias("listeners"))
    artists = star.artist_lookup(song_feed)
    joined = artists.join(per_name, artists["name"].eqNullSafe(per_name["artist"]), "inner")
    counted = joined.select("artist_id", "name", "plays", "listeners")
    return _ranked(counted, "plays", "artist_id", top).select("rank", "artist_id", "name", "plays", "listeners")


def plays_by_hour(log_feed: DataFrame) -> DataFrame:
    """Plays and distinct non-empty user ids per UTC hour of day and level."""
    p = star.plays(log_feed).filter(F.col("ts").isNotNull())
    p = p.withColumn("hour", F.hour(epoch_ms_to_timestamp("ts")))
    return p.groupBy("hour", "level").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct(F.nullif(F.col("userId"), F.lit(""))).alias("users"))


def daily_active_users(log_feed: DataFrame) -> DataFrame:
    """Distinct listeners and plays per UTC date and level."""
    p = star.valid_user_plays(log_feed).filter(F.col("ts").isNotNull())
    return p.groupBy(date_of("start_time").alias("date"), "level").agg(
        F.count_distinct("user_id").alias("listeners"), F.count(F.lit(1)).alias("plays"))


def _level_plays(log_feed: DataFrame) -> DataFrame:
    """Valid plays with ts and level, each with the previous play's level of its user."""
    p = star.valid_user_plays(log_feed).filter(F.col("ts").isNotNull() & F.col("level").isNotNull())
    p = p.select("user_id", "level", "ts", "start_time", *SEQ, F.floor(F.col("ts") / HOUR_MS).alias("_bucket"))
    order = ["ts", *SEQ]
    with_prev = previous_value(p, ["user_id"], "_bucket", order, "level", "prev_level")
    starts = with_prev.withColumn("run_start", F.col("prev_level_is_first") |
                                  (F.col("prev_level") != F.col("level")))
    return starts


def _materialised(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder; later branches read that copy.

    The ordered per-user steps use their input twice (rows and per-bucket
    boundaries); without this, every branch would rescan the log and redo
    the windows before it.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def user_level_history(log_feed: DataFrame) -> DataFrame:
    """Each user's level as intervals: one row per maximal run of equal levels."""
    starts = _materialised(_level_plays(log_feed))
    numbered = running_count(starts, ["user_id"], "_bucket", ["ts", *SEQ], "run_start", "run_no")
    runs = _materialised(numbered.groupBy("user_id", "run_no").agg(
        F.min_by("level", F.struct("ts", *SEQ)).alias("level"),
        F.min("start_time").alias("valid_from"),
        F.count(F.lit(1)).alias("plays")))
    following = runs.select("user_id", (F.col("run_no") - 1).alias("run_no"), F.col("valid_from").alias("valid_to"))
    return runs.join(following, ["user_id", "run_no"], "left").select(
        "user_id", "level", "valid_from", "valid_to", "plays")


def level_changes_by_day(log_feed: DataFrame) -> DataFrame:
    """Upgrades, downgrades and other level changes per UTC date of the changing play."""
    changes = _level_plays(log_feed).filter(F.col("run_start") & ~F.col("prev_level_is_first"))
    up = (F.col("prev_level") == "free") & (F.col("level") == "paid")
    down = (F.col("prev_level") == "paid") & (F.col("level") == "free")
    return changes.groupBy(date_of("start_time").alias("date")).agg(
        F.count_if(up).alias("upgrades"),
        F.count_if(down).alias("downgrades"),
        F.count_if(~up & ~down).alias("other_changes"),
        F.count_distinct("user_id").alias("users"))


def session_summary(log_feed: DataFrame) -> DataFrame:
    """Plays, time span and distinct tracks of each (user, session)."""
    p = star.valid_user_plays(log_feed).filter(F.col("ts").isNotNull() & F.col("sessionId").isNotNull())
    agg = p.groupBy("user_id", F.col("sessionId").alias("session_id")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.min("start_time").alias("first_play"),
        F.max("start_time").alias("last_play"),
        ((F.max("ts") - F.min("ts")) / 1000.0).alias("span_seconds"),
        F.count_distinct("song").alias("distinct_tracks"))
    return agg


def user_listening_summary(log_feed: DataFrame) -> DataFrame:
    """Per-user plays, paid plays, distinct (song, artist) pairs, first and last play."""
    p = star.valid_user_plays(log_feed)
    return p.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_if(F.col("level") == "paid").alias("paid_plays"),
        F.count_distinct(F.struct("song", "artist")).alias("distinct_tracks"),
        F.min("start_time").alias("first_play"),
        F.max("start_time").alias("last_play"))


# --- matching quality ---------------------------------------------------------------

def pair_matches(pairs: DataFrame, song_feed: DataFrame) -> DataFrame:
    """For distinct (artist, song) texts: matching artist and song counts and consistency.

    ``consistent`` is true when some matching song belongs to some matching
    artist.  All joins are on small per-text tables, never on plays.
    """
    artists = star.artist_lookup(song_feed)
    songs = star.song_lookup(song_feed)
    per_name = artists.groupBy(F.col("name").alias("_name")).agg(F.count(F.lit(1)).alias("matching_artists"))
    per_title = songs.groupBy(F.col("title").alias("_title")).agg(F.count(F.lit(1)).alias("matching_songs"))
    linked = (artists.join(songs.select("title", F.col("artist_id").alias("_song_artist")),
                           F.col("artist_id") == F.col("_song_artist"))
                     .select(F.col("name").alias("_cname"), F.col("title").alias("_ctitle")).distinct()
                     .withColumn("consistent", F.lit(True)))
    out = pairs.join(per_name, pairs["artist"].eqNullSafe(per_name["_name"]), "left").drop("_name")
    out = out.join(per_title, out["song"].eqNullSafe(per_title["_title"]), "left").drop("_title")
    out = out.join(linked, out["artist"].eqNullSafe(linked["_cname"]) & out["song"].eqNullSafe(linked["_ctitle"]),
                   "left").drop("_cname", "_ctitle")
    return out.select(
        "artist", "song",
        F.coalesce("matching_artists", F.lit(0)).alias("matching_artists"),
        F.coalesce("matching_songs", F.lit(0)).alias("matching_songs"),
        F.coalesce("consistent", F.lit(False)).alias("consistent"))


def match_rate_by_day(log_feed: DataFrame, song_feed: DataFrame) -> DataFrame:
    """Per UTC date: plays resolved to a song, to an artist, and to a song of a matching artist."""
    p = star.plays(log_feed).filter(F.col("ts").isNotNull())
    per_day = p.groupBy(date_of(epoch_ms_to_timestamp("ts")).alias("date"), "artist", "song").agg(
        F.count(F.lit(1)).alias("n"))
    flags = pair_matches(per_day.select("artist", "song").distinct(), song_feed)
    joined = per_day.join(flags.withColumnsRenamed({"artist": "_a", "song": "_s"}),
                          per_day["artist"].eqNullSafe(F.col("_a")) & per_day["song"].eqNullSafe(F.col("_s")))
    agg = joined.groupBy("date").agg(
        F.sum("n").alias("plays"),
        F.sum(F.when(F.col("matching_songs") > 0, F.col("n")).otherwise(0)).alias("song_matched"),
        F.sum(F.when(F.col("matching_artists") > 0, F.col("n")).otherwise(0)).alias("artist_matched"),
        F.sum(F.when(F.col("consistent"), F.col("n")).otherwise(0)).alias("consistent"))
    return agg.select(
        "date", "plays", "song_matched", "artist_matched", "consistent",
        (F.col("song_matched") / F.col("plays")).alias("song_rate"),
        (F.col("artist_matched") / F.col("plays")).alias("artist_rate"),
        (F.col("consistent") / F.col("plays")).alias("consistent_rate"))


def fan_out_plays(log_feed: DataFrame, song_feed: DataFrame) -> DataFrame:
    """Plays that produce more than one fact row, with their match counts."""
    p = star.plays(log_feed).select(*SEQ, "artist", "song")
    flags = pair_matches(p.select("artist", "song").distinct(), song_feed)
    fan = flags.withColumn("fact_rows", F.greatest("matching_artists", F.lit(1)) *
                           F.greatest("matching_songs", F.lit(1))).filter(F.col("fact_rows") > 1)
    fan = fan.withColumnsRenamed({"artist": "_a", "song": "_s"})
    joined = p.join(fan, p["artist"].eqNullSafe(F.col("_a")) & p["song"].eqNullSafe(F.col("_s")))
    return joined.select(*SEQ, F.col("matching_artists").cast("long"), F.col("matching_songs").cast("long"),
                         F.col("fact_rows").cast("long"), "consistent")


def unmatched_tracks(log_feed: DataFrame, song_feed: DataFrame) -> DataFrame:
    """(song, artist) texts of plays that no catalogue title matches, most played first."""
    p = star.plays(log_feed)
    titles = star.song_lookup(song_feed, with_artist=False).select(F.col("title").alias("_title")).distinct()
    missing = p.join(titles, p["song"].eqNullSafe(titles["_title"]), "left_anti")
    return missing.groupBy("song", "artist").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct(F.nullif(F.col("userId"), F.lit(""))).alias("users")).orderBy(
        F.col("plays").desc(), "song", "artist")


# --- listening behaviour --------------------------------------------------------------

SESSION_GAP_MS = 30 * 60 * 1000


def listening_sessions(log_feed: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Sessions cut by inactivity: a user's play starts a new session after a gap longer than ``gap_ms``.

    Plays with a valid user id and a timestamp, in (ts, seq) order per user.
    One row per derived session: user_id, session_no (1, 2, ... per user),
    session_start, session_end, plays, and app_sessions (distinct app
    ``sessionId`` values inside it), to compare the app's session ids with
    actual listening.
    """
    p = star.valid_user_plays(log_feed).filter(F.col("ts").isNotNull())
    p = p.select("user_id", "ts", "start_time", "sessionId", *SEQ, F.floor(F.col("ts") / HOUR_MS).alias("_bucket"))
    order = ["ts", *SEQ]
    with_prev = previous_value(p, ["user_id"], "_bucket", order, "ts", "prev_ts")
    starts = _materialised(
        with_prev.withColumn("_new", F.col("prev_ts_is_first") | (F.col("ts") - F.col("prev_ts") > gap_ms)))
    numbered = running_count(starts, ["user_id"], "_bucket", order, "_new", "session_no")
    return numbered.groupBy("user_id", "session_no").agg(
        F.min("start_time").alias("session_start"),
        F.max("start_time").alias("session_end"),
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("sessionId").alias("app_sessions"))


def skipped_tracks(log_feed: DataFrame) -> DataFrame:
    """Per track text (song, artist): plays followed by another play of the same user, and skips.

    A play is skipped when the user's next play (by ts, then seq) starts
    before the play's ``length`` has elapsed.  Plays need a valid user id, a
    timestamp and a length; a user's last play has no successor and is not
    counted.  skip_rate = skips / plays.
    """
    p = star.valid_user_plays(log_feed).filter(F.col("ts").isNotNull())
    p = p.select("user_id", "ts", "length", "song", "artist", *SEQ, F.floor(F.col("ts") / HOUR_MS).alias("_bucket"))
    with_next = next_value(p, ["user_id"], "_bucket", ["ts", *SEQ], "ts", "next_ts")
    followed = with_next.filter(F.col("next_ts").isNotNull() & F.col("length").isNotNull())
    skipped = (F.col("next_ts") - F.col("ts")) < F.col("length") * 1000.0
    per = followed.groupBy("song", "artist").agg(F.count(F.lit(1)).alias("plays"), F.count_if(skipped).alias("skips"))
    return per.withColumn("skip_rate", F.col("skips") / F.col("plays"))


RETENTION_WEEKS = 4


def week_start(date_col):
    """Monday of the (ISO) week of a date; pure date arithmetic, no time zone."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.date_sub(d, F.pmod(F.dayofweek(d) + 5, F.lit(7)))


def weekly_retention(log_feed: DataFrame, weeks: int = RETENTION_WEEKS) -> DataFrame:
    """Per week (Monday start, UTC): listeners and how many of them play again 1..``weeks`` weeks later.

    Listening is reduced to distinct (user, week) pairs first; each pair is
    then expanded into its ``weeks`` target weeks and joined on (user, week),
    so a user meets at most ``weeks`` partners and no range join is needed.
    Columns: week_start, listeners, retained_1 .. retained_<weeks>.
    """
    p = star.valid_user_plays(log_feed).filter(F.col("ts").isNotNull())
    active = p.select("user_id", week_start(date_of("start_time")).alias("week_start")).distinct()
    targets = active.select("user_id", "week_start",
                            F.explode(F.sequence(F.lit(1), F.lit(weeks))).alias("k"))
    targets = targets.withColumn("_target", F.date_add("week_start", F.col("k") * 7))
    later = active.select("user_id", F.col("week_start").alias("_target"), F.lit(True).alias("_back"))
    back = targets.join(later, ["user_id", "_target"], "left")
    per = back.groupBy("week_start").pivot("k", list(range(1, weeks + 1))).agg(
        F.count_if(F.col("_back").isNotNull()))
    listeners = active.groupBy("week_start").agg(F.count(F.lit(1)).alias("listeners"))
    out = listeners.join(per, "week_start")
    return out.select("week_start", "listeners",
                      *[F.col(str(k)).cast("long").alias(f"retained_{k}") for k in range(1, weeks + 1)])
