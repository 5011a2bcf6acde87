"""Load validation: the records that would make a load fail, and why.

Bulk mode turns empty strings into nulls before loading, so an empty
required value fails there; insert mode keeps empty strings.  A feed loads
only when its validator returns no row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions import SEQ, epoch_ms_to_timestamp, int32, parse_int32, seq_cols, time_parts
from encore.operators.checks import null_counts, rule_violations
from encore.plans import star
from encore.plans.analytics import pair_matches

_INT32_MIN, _INT32_MAX = -(2**31), 2**31 - 1
MODES = ("bulk", "insert")


def _check_mode(mode: str) -> None:
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")


def _outside_int32(c):
    return ~F.col(c).between(_INT32_MIN, _INT32_MAX)


def mark_song_repeats(song_feed: DataFrame) -> DataFrame:
    """The song feed with ``_repeated``: a record after the first (by input order) of its song id.

    The first position of each id comes from an aggregation, so an id with many
    records costs one joined row each; records without an id stay out of the
    join.  No two records of a feed share a position.
    """
    named = song_feed.filter(F.col("song_id").isNotNull())
    first = named.groupBy("song_id").agg(F.min(F.struct(*seq_cols())).alias("_first"))
    at_first = (F.col("_first.file_path") == F.col("file_path")) & (F.col("_first.line_no") == F.col("line_no"))
    marked = named.join(first, "song_id").select(*song_feed.columns, (~at_first).alias("_repeated"))
    return marked.unionByName(song_feed.filter(F.col("song_id").isNull()).withColumn("_repeated", F.lit(False)))


def song_id_repeats(song_feed: DataFrame) -> DataFrame:
    """Records after the first (by input order) of each non-null song id."""
    return mark_song_repeats(song_feed).filter(F.col("_repeated")).drop("_repeated")


def validate_song_feed(song_feed: DataFrame, mode: str = "bulk") -> DataFrame:
    """(file_path, line_no, song_id, rule) for every song record that breaks a load rule."""
    _check_mode(mode)
    artist_missing = F.col("artist_id").isNull()
    if mode == "bulk":
        artist_missing = artist_missing | (F.col("artist_id") == "")
    rules = [
        ("song_id_null", F.col("song_id").isNull(), None),
        ("artist_id_null", artist_missing, None),
        ("duration_negative", F.col("duration") < 0, None),
        ("year_negative", F.col("year") < 0, None),
        ("year_not_int", _outside_int32("year"), None),
    ]
    found = rule_violations(song_feed, [*SEQ, "song_id"], rules)
    if mode == "bulk":
        repeats = song_id_repeats(song_feed).select(*SEQ, "song_id", F.lit("song_id_repeated").alias("rule"))
        found = found.unionByName(repeats)
    return found


def _log_rules(mode: str) -> list:
    _check_mode(mode)
    level_missing = F.col("level").isNull()
    if mode == "bulk":
        level_missing = level_missing | (F.col("level") == "")
    return [
        ("ts_null", F.col("ts").isNull(), None),
        ("user_id_invalid", parse_int32("userId").isNull(), None),
        ("level_null", level_missing, None),
        ("session_id_invalid", F.col("sessionId").isNull() | _outside_int32("sessionId"), None),
        ("gender_too_long", F.char_length(F.rtrim("gender")) > 1, None),
    ]


def validate_log_feed(log_feed: DataFrame, mode: str = "bulk", keep=(*SEQ, "userId")) -> DataFrame:
    """(file_path, line_no, userId, rule) for every play that breaks a load rule; ``keep`` names other columns to return."""
    return rule_violations(star.plays(log_feed), list(keep), _log_rules(mode))


def loadable_log_rows(log_feed: DataFrame, mode: str = "bulk") -> DataFrame:
    """The log without the plays that :func:`validate_log_feed` returns: each row is judged by itself, without a join."""
    broken = F.lit(False)
    for _, rule, _ in _log_rules(mode):
        broken = broken | F.coalesce(rule, F.lit(False))
    return log_feed.filter(~(F.coalesce(F.col("page") == star.NEXT_SONG, F.lit(False)) & broken))


def check_not_null(log_feed: DataFrame, song_feed: DataFrame) -> DataFrame:
    """Null counts of the required columns of the time, users and songplays rows of a bulk load.

    Fact rows are not materialised: each play stands for max(m,1) x max(n,1)
    fact rows, so its nulls are weighted by that fan-out.  Ids are assigned
    to every fact row, so ``songplay_id`` is never null.
    """
    p = star.plays(log_feed).select("ts", "userId", "level", "sessionId", "artist", "song")
    fan = pair_matches(p.select("artist", "song").distinct(), song_feed).select(
        F.col("artist").alias("_a"), F.col("song").alias("_s"),
        (F.greatest("matching_artists", F.lit(1)) * F.greatest("matching_songs", F.lit(1))).alias("_w"))
    weighted = p.join(fan, p["artist"].eqNullSafe(F.col("_a")) & p["song"].eqNullSafe(F.col("_s")))
    facts = weighted.select(
        F.lit(0).alias("songplay_id"),
        epoch_ms_to_timestamp("ts").alias("start_time"),
        parse_int32("userId").alias("user_id"),
        F.nullif(F.col("level"), F.lit("")).alias("level"),
        int32("sessionId").alias("session_id"),
        "_w")
    songplays = null_counts(facts, ["songplay_id", "start_time", "user_id", "level", "session_id"],
                            weight=F.col("_w")).withColumn("table_name", F.lit("songplays"))
    users = null_counts(star.build_users(log_feed), ["user_id", "level"]).withColumn("table_name", F.lit("users"))
    time = null_counts(star.build_time(log_feed), ["start_time", "hour", "day", "week", "month", "year"]) \
        .withColumn("table_name", F.lit("time"))
    return songplays.unionByName(users).unionByName(time).select("table_name", "column_name", "violations")


def check_primary_key(song_feed: DataFrame, stored_songs: DataFrame) -> DataFrame:
    """Song ids that a strict append would reject: null, repeated in the batch, or stored."""
    per_id = song_feed.groupBy("song_id").agg(F.count(F.lit(1)).alias("records"))
    nulls = per_id.filter(F.col("song_id").isNull()).select("song_id", F.lit("null").alias("reason"), "records")
    repeated = per_id.filter(F.col("song_id").isNotNull() & (F.col("records") > 1)).select(
        "song_id", F.lit("repeated").alias("reason"), "records")
    stored = per_id.join(stored_songs.select("song_id"), "song_id", "left_semi").select(
        "song_id", F.lit("stored").alias("reason"), "records")
    return nulls.unionByName(repeated).unionByName(stored)


def check_ranges(song_feed: DataFrame, log_feed: DataFrame) -> DataFrame:
    """Values outside the declared ranges of the songs and time tables."""
    songs = rule_violations(song_feed, list(SEQ), [
        ("year", F.col("year") < 0, F.col("year")),
        ("duration", F.col("duration") < 0, F.col("duration")),
    ], value_type="double")
    t = star.plays(log_feed).select(*SEQ, *time_parts(epoch_ms_to_timestamp("ts")))
    times = rule_violations(t, list(SEQ), [
        ("hour", ~F.col("hour").between(0, 24), F.col("hour")),
        ("day", ~F.col("day").between(1, 31), F.col("day")),
        ("week", ~F.col("week").between(1, 53), F.col("week")),
        ("month", ~F.col("month").between(1, 12), F.col("month")),
        ("time_year", F.col("year") < 0, F.col("year")),
    ], value_type="double")
    return songs.unionByName(times)


def check_types(log_feed: DataFrame) -> DataFrame:
    """Play values that do not fit their warehouse column types."""
    return rule_violations(star.plays(log_feed), list(SEQ), [
        ("user_id", F.col("userId").isNotNull() & parse_int32("userId").isNull(), F.col("userId")),
        ("session_id", _outside_int32("sessionId"), F.col("sessionId")),
        ("gender", F.char_length(F.rtrim("gender")) > 1, F.col("gender")),
    ], value_type="string")
