"""Data-quality audits of the feeds and the stored warehouse.

Audits answer "what would this load do?" before it runs: repeated keys,
records that disagree, late or repeated events, facts without dimensions,
and which dimension rows a batch adds or changes.  All of them are
aggregations or joins; the first/last record of a key comes from
``min_by``/``max_by`` so no key's rows are gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions import SEQ, date_of, epoch_ms_to_timestamp, seq_cols, seq_order, to_coordinate
from encore.operators.checks import repeated_keys
from encore.operators.ids import assign_dense_ids
from encore.plans import star
from encore.schemas import EVENT_FIELDS


def _changed(pairs: list[tuple[str, Column, Column]]) -> Column:
    """Names of the attributes whose two values differ (null-safe, in the given order)."""
    flagged = F.array(*[F.when(~a.eqNullSafe(b), F.lit(name)) for name, a, b in pairs])
    return F.filter(flagged, lambda x: x.isNotNull())


# --- duplicate-artist audit ---------------------------------------------------------

def artist_id_frequencies(song_feed: DataFrame) -> DataFrame:
    """Song records per artist id with a gap-free rank (most records first, ties by id)."""
    counts = song_feed.filter(F.col("artist_id").isNotNull()).groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("records"))
    ranked = assign_dense_ids(counts, [F.col("records").desc(), F.col("artist_id").asc()], "rank")
    return ranked.select("artist_id", "records", F.col("rank").cast("int").alias("rank"))


def duplicate_artist_ids(song_feed: DataFrame) -> DataFrame:
    """Artist ids found on two or more song records."""
    return repeated_keys(song_feed, "artist_id")


def duplicate_artist_rows(song_feed: DataFrame) -> DataFrame:
    """Every song record whose artist id is on two or more records, unchanged."""
    dup = duplicate_artist_ids(song_feed).select("artist_id")
    return song_feed.join(dup, "artist_id", "left_semi").select(*song_feed.columns)


# --- disagreements ------------------------------------------------------------------

def user_attribute_conflicts(log_feed: DataFrame) -> DataFrame:
    """Users whose plays report two or more distinct values of a name, gender or location."""
    p = star.valid_user_plays(log_feed)
    attrs = ["firstName", "lastName", "gender", "location"]
    stacked = p.select("user_id", "ts", *SEQ, F.explode(F.array(*[
        F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in attrs])).alias("_a"))
    stacked = stacked.select("user_id", "ts", *SEQ, "_a.attribute", "_a.value").filter(F.col("value").isNotNull())
    per = stacked.groupBy("user_id", "attribute").agg(
        F.count_distinct("value").alias("distinct_values"),
        F.max_by("value", F.struct("ts", *seq_cols())).alias("latest_value"))
    return per.filter(F.col("distinct_values") >= 2)


def song_id_conflicts(song_feed: DataFrame) -> DataFrame:
    """Song ids delivered more than once: record count, distinct versions, first and last position."""
    content = ["title", "artist_id", "artist_name", "artist_location", "artist_latitude",
               "artist_longitude", "duration", "year", "num_songs"]
    s = song_feed.filter(F.col("song_id").isNotNull())
    per = s.groupBy("song_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct(F.struct(*content)).alias("versions"),
        F.min(F.struct(*seq_cols())).alias("_first"),
        F.max(F.struct(*seq_cols())).alias("_last"))
    return per.filter(F.col("records") > 1).select(
        "song_id", "records", "versions",
        F.col("_first.file_path").alias("first_path"), F.col("_first.line_no").alias("first_line"),
        F.col("_last.file_path").alias("last_path"), F.col("_last.line_no").alias("last_line"))


def artist_record_divergence(song_feed: DataFrame) -> DataFrame:
    """Artists whose first and last song records disagree on name, location or coordinates."""
    fields = ["artist_name", "artist_location", "artist_latitude", "artist_longitude"]
    s = song_feed.filter(F.col("artist_id").isNotNull())
    per = s.groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.min_by(F.struct(*fields), F.struct(*seq_cols())).alias("_f"),
        F.max_by(F.struct(*fields), F.struct(*seq_cols())).alias("_l"))
    changed = _changed([(f, F.col(f"_f.{f}"), F.col(f"_l.{f}")) for f in fields])
    out = per.select("artist_id", "records", changed.alias("changed"),
                     F.col("_f.artist_location").alias("first_location"),
                     F.col("_l.artist_location").alias("last_location"))
    return out.filter(F.size("changed") > 0)


def duplicate_events(log_feed: DataFrame) -> DataFrame:
    """Groups of log rows with identical content at different positions."""
    per = log_feed.groupBy(*EVENT_FIELDS).agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct(*seq_cols())).alias("_first"))
    return per.filter(F.col("copies") >= 2).select(
        F.col("_first.file_path").alias("first_path"), F.col("_first.line_no").alias("first_line"),
        "copies", "ts", "userId", "sessionId", "itemInSession", "page")


def late_arrivals(log_feed: DataFrame) -> DataFrame:
    """Events stored in a file dated after the event's own UTC date."""
    name = F.regexp_extract("file_path", r"([^/]*)$", 1)
    stamp = F.regexp_extract(name, r"^([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    dated = log_feed.filter(F.col("ts").isNotNull()).select(
        *SEQ,
        date_of(epoch_ms_to_timestamp("ts")).alias("event_date"),
        F.when(stamp != "", F.try_to_date(stamp, "yyyy-MM-dd")).alias("file_date"))
    late = dated.filter(F.col("file_date").isNotNull() & (F.col("file_date") > F.col("event_date")))
    return late.withColumn("days_late", F.datediff("file_date", "event_date").cast("int"))


def orphan_facts(songplays: DataFrame, users: DataFrame, songs: DataFrame, artists: DataFrame,
                 time: DataFrame) -> DataFrame:
    """(songplay_id, missing) for stored facts whose dimension row is missing."""
    facts = songplays.select("songplay_id", "user_id", "song_id", "artist_id", "start_time")
    missing_user = facts.join(users.select("user_id"), "user_id", "left_anti")
    missing_song = facts.filter(F.col("song_id").isNotNull()).join(songs.select("song_id"), "song_id", "left_anti")
    missing_artist = facts.filter(F.col("artist_id").isNotNull()).join(
        artists.select("artist_id"), "artist_id", "left_anti")
    missing_time = facts.join(time.select("start_time"), "start_time", "left_anti")
    parts = [(missing_user, "user"), (missing_song, "song"), (missing_artist, "artist"), (missing_time, "time")]
    out = None
    for df, label in parts:
        df = df.select("songplay_id", F.lit(label).alias("missing"))
        out = df if out is None else out.unionByName(df)
    return out


# --- batch against stored state -------------------------------------------------------

def _classify(batch: DataFrame, stored: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    s = stored.select(F.col(key).alias("_k"), *[F.col(a).alias(f"_s_{a}") for a in attrs], F.lit(True).alias("_hit"))
    joined = batch.join(s, batch[key] == s["_k"], "left")
    changed = _changed([(a, F.col(a), F.col(f"_s_{a}")) for a in attrs])
    change = (F.when(F.col("_hit").isNull(), F.lit("new"))
               .when(F.size(changed) == 0, F.lit("unchanged")).otherwise(F.lit("updated")))
    empty = F.array().cast("array<string>")
    return joined.select(key, change.alias("change"),
                         F.when(F.col("_hit").isNull(), empty).otherwise(changed).alias("changed"))


def artist_changes(song_feed: DataFrame, stored_artists: DataFrame) -> DataFrame:
    """Each artist of the feed (its last record) as new, updated or unchanged against storage."""
    batch = star.latest_artists(song_feed)
    stored = stored_artists.select("artist_id", "name", "location", to_coordinate("latitude").alias("latitude"),
                                   to_coordinate("longitude").alias("longitude"))
    return _classify(batch, stored, "artist_id", ["name", "location", "latitude", "longitude"])


def user_changes(log_feed: DataFrame, stored_users: DataFrame) -> DataFrame:
    """Each user of the log (their latest play) as new, updated or unchanged against storage."""
    batch = star.build_users(log_feed, keep_empty=True)
    stored = stored_users.withColumn("user_id", F.col("user_id").cast("long"))
    out = _classify(batch.withColumn("user_id", F.col("user_id").cast("long")), stored, "user_id",
                    ["first_name", "last_name", "gender", "level"])
    return out.withColumn("user_id", F.col("user_id").cast("int"))


def shared_titles(song_feed: DataFrame) -> DataFrame:
    """Exact titles held by two or more songs, with their distinct artists."""
    songs = star.song_lookup(song_feed)
    per = songs.groupBy("title").agg(F.count(F.lit(1)).alias("songs"),
                                     F.count_distinct("artist_id").alias("artists"))
    return per.filter(F.col("songs") >= 2)


# --- inspection ---------------------------------------------------------------------

def preview_plays(log_feed: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` plays in input order, ranked 1..n (a quick look at a feed)."""
    first = star.plays(log_feed).orderBy(*seq_order()).limit(n)
    ranked = first.withColumn("rank", F.row_number().over(Window.orderBy(*seq_order())).cast("int"))
    return ranked.select("rank", *SEQ, epoch_ms_to_timestamp("ts").alias("start_time"), "userId", "level",
                         "song", "artist", "sessionId", "location", "userAgent")


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: 1-based position, Spark SQL type name, non-null count and the row count."""
    cols = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f"`{c}`")).alias(f"_c{i}")
                                                         for i, c in enumerate(cols)])
    entries = ", ".join(
        f"'{c.replace(chr(39), chr(39) * 2)}', {i + 1}, '{t}', _c{i}" for i, (c, t) in enumerate(df.dtypes))
    stacked = counts.selectExpr(
        f"stack({len(cols)}, {entries}) as (column_name, position, data_type, non_null)", "_rows")
    return stacked.select("column_name", F.col("position").cast("int"), "data_type",
                          F.col("non_null").cast("long"), F.col("_rows").cast("long").alias("rows"))
