"""Loads of the two feeds into a :class:`~encore.sources.warehouse.Warehouse`.

A feed is validated first and refused whole when any record breaks a load
rule; its tables are then published together (or, when refused, left as
they were).  The other feed still runs, and :class:`LoadRefused` is raised
afterwards naming every refused feed, with the load report attached.

Bulk mode (the default load) starts from empty tables, turns empty strings
into nulls and deduplicates in the job; insert mode applies each table's
conflict rule to the stored state and keeps empty strings.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.functions import SEQ
from encore.operators.dedup import keep_last
from encore.operators.ids import assign_dense_ids
from encore.operators.merge import upsert
from encore.plans import merges, star, validation
from encore.schemas import LOG_FEED_TABLES, SONG_FEED_TABLES, TABLES
from encore.session import checkpoint_dir, scratch_path, stored
from encore.sources.warehouse import Warehouse

LOADED, REFUSED = "loaded", "refused"


class LoadRefused(RuntimeError):
    """One or more feeds broke a load rule and were not stored."""

    def __init__(self, feeds: list[str], report: DataFrame):
        super().__init__(f"refused feeds: {', '.join(feeds)}")
        self.feeds = feeds
        self.report = report


@dataclass
class LoadOutcome:
    status: dict = field(default_factory=dict)   # table -> loaded / refused
    before: dict = field(default_factory=dict)   # table -> rows before
    refused_feeds: list = field(default_factory=list)


def _is_clean(violations: DataFrame) -> bool:
    return violations.isEmpty()


def _count_rows(wh: Warehouse, names) -> dict:
    return {n: (wh.table(n).count() if wh.exists(n) else 0) for n in names}


def report(spark: SparkSession, wh: Warehouse, outcome: LoadOutcome, names, with_before: bool = False) -> DataFrame:
    """One row per table: name, status and stored rows (and rows before, for insert loads)."""
    after = _count_rows(wh, names)
    if with_before:
        schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("status", T.StringType()),
                               T.StructField("rows_before", T.LongType()), T.StructField("rows_after", T.LongType())])
        rows = [(n, outcome.status[n], outcome.before.get(n, 0), after[n]) for n in names]
    else:
        schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("status", T.StringType()),
                               T.StructField("rows", T.LongType())])
        rows = [(n, outcome.status[n], after[n]) for n in names]
    return spark.createDataFrame(rows, schema)


# --- the two feeds -------------------------------------------------------------------

def load_song_feed(wh: Warehouse, song_feed: DataFrame, mode: str, outcome: LoadOutcome) -> None:
    """Songs and artists of the song feed, published together unless refused."""
    if _is_clean(validation.validate_song_feed(song_feed, mode)):
        if mode == "bulk":
            frames = {"songs": star.build_songs(song_feed), "artists": star.build_artists(song_feed)}
        else:
            frames = {"songs": merges.insert_ignore_songs(wh.table("songs"), song_feed),
                      "artists": merges.upsert_artists(wh.table("artists"), song_feed)}
        wh.publish(replace=frames)
        status = LOADED
    else:
        outcome.refused_feeds.append("song_feed")
        status = REFUSED
    outcome.status.update({t: status for t in SONG_FEED_TABLES})


def load_log_feed(wh: Warehouse, log_feed: DataFrame, mode: str, outcome: LoadOutcome,
                  artists: DataFrame | None = None, songs: DataFrame | None = None) -> None:
    """Time, users and songplays of the log feed, published together unless refused.

    Plays resolve against ``artists`` and ``songs`` (default: the stored tables).
    """
    if _is_clean(validation.validate_log_feed(log_feed, mode)):
        artists = artists if artists is not None else wh.table("artists")
        songs = songs if songs is not None else wh.table("songs")
        if mode == "bulk":
            facts = star.build_songplays_with(log_feed, artists, songs)
            wh.publish(replace={"time": star.build_time(log_feed), "users": star.build_users(log_feed),
                                "songplays": facts}, meta={"songplays_max_id": _max_id(facts, 0)})
        else:
            start = wh.greatest_fact_id()
            facts = merges.new_facts(log_feed, artists, songs, start)
            wh.publish(replace={"users": merges.upsert_users(wh.table("users"), log_feed)},
                       append={"time": merges.new_time_rows(wh.table("time"), log_feed), "songplays": facts},
                       meta={"songplays_max_id": _max_id(facts, start)})
        status = LOADED
    else:
        outcome.refused_feeds.append("log_feed")
        status = REFUSED
    outcome.status.update({t: status for t in LOG_FEED_TABLES})


def _max_id(facts: DataFrame, start: int) -> int:
    """Greatest id of freshly numbered facts (they are materialised, so this is cheap)."""
    value = facts.agg(F.max("songplay_id")).first()[0]
    return int(value if value is not None else start)


def _finish(outcome: LoadOutcome, rep: DataFrame, raise_on_refusal: bool) -> DataFrame:
    if outcome.refused_feeds and raise_on_refusal:
        raise LoadRefused(outcome.refused_feeds, rep)
    return rep


# --- whole jobs --------------------------------------------------------------------------

def etl_bulk(spark: SparkSession, wh: Warehouse, song_feed: DataFrame, log_feed: DataFrame,
             raise_on_refusal: bool = True) -> DataFrame:
    """Reset the warehouse, then bulk-load the song feed and the log feed."""
    wh.reset()
    outcome = LoadOutcome()
    load_song_feed(wh, song_feed, "bulk", outcome)
    load_log_feed(wh, log_feed, "bulk", outcome)
    return _finish(outcome, report(spark, wh, outcome, list(TABLES_ORDER)), raise_on_refusal)


def etl_insert(spark: SparkSession, wh: Warehouse, song_feed: DataFrame, log_feed: DataFrame,
               raise_on_refusal: bool = True) -> DataFrame:
    """Insert-mode load of both feeds onto the warehouse's current tables."""
    wh.create_tables()
    outcome = LoadOutcome(before=_count_rows(wh, TABLES_ORDER))
    load_song_feed(wh, song_feed, "insert", outcome)
    load_log_feed(wh, log_feed, "insert", outcome)
    return _finish(outcome, report(spark, wh, outcome, list(TABLES_ORDER), with_before=True), raise_on_refusal)


def song_feed_only(spark: SparkSession, wh: Warehouse, song_feed: DataFrame, mode: str,
                   raise_on_refusal: bool = True) -> DataFrame:
    """Load the song feed alone (bulk onto empty tables, insert onto the current ones)."""
    if mode == "bulk":
        wh.drop_tables(list(SONG_FEED_TABLES))
    wh.create_tables()
    outcome = LoadOutcome()
    load_song_feed(wh, song_feed, mode, outcome)
    return _finish(outcome, report(spark, wh, outcome, list(SONG_FEED_TABLES)), raise_on_refusal)


def log_feed_only(spark: SparkSession, wh: Warehouse, log_feed: DataFrame, mode: str,
                  raise_on_refusal: bool = True) -> DataFrame:
    """Load the log feed alone, resolving plays against the stored songs and artists."""
    if mode == "bulk":
        wh.drop_tables(list(LOG_FEED_TABLES))
    wh.create_tables()
    outcome = LoadOutcome()
    load_log_feed(wh, log_feed, mode, outcome)
    return _finish(outcome, report(spark, wh, outcome, list(LOG_FEED_TABLES)), raise_on_refusal)


TABLES_ORDER = ("songs", "artists", "time", "users", "songplays")


# --- keep going on bad data ---------------------------------------------------------------

def quarantine_song_rows(song_feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean records, quarantine) of the song feed under the bulk rules.

    The violations are written once (to the checkpoint folder); the clean
    records and the quarantine both read that copy.
    """
    checkpoint_dir(song_feed.sparkSession)
    bad = validation.validate_song_feed(song_feed, "bulk").checkpoint(eager=True)
    marked = validation.mark_song_repeats(song_feed)
    broken_rows = bad.filter(F.col("rule") != "song_id_repeated").select(*SEQ).distinct()
    clean = marked.filter(~F.col("_repeated")).drop("_repeated").join(broken_rows, list(SEQ), "left_anti")
    return clean.select(*song_feed.columns), bad.select(F.lit("song").alias("feed"), *SEQ, "rule")


def quarantine_log_rows(log_feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantine) of the log feed under the bulk rules; the quarantine keeps all fields of a row."""
    bad = validation.validate_log_feed(log_feed, "bulk", log_feed.columns)
    return validation.loadable_log_rows(log_feed, "bulk"), bad.withColumn("feed", F.lit("log"))


def etl_bulk_quarantine(spark: SparkSession, wh: Warehouse, song_feed: DataFrame, log_feed: DataFrame,
                        quarantine_path: str) -> DataFrame:
    """Bulk load of the clean records; bad records go to a quarantine table with their fields.

    Returns the quarantine: one row per (feed, file_path, line_no, rule).
    """
    wh.reset()
    songs_clean, songs_bad = quarantine_song_rows(song_feed)
    logs_clean, logs_bad = quarantine_log_rows(log_feed)
    songs_clean = stored(songs_clean, "clean-songs")  # two tables are built from them
    song_fields = song_feed.select(*SEQ, F.to_json(F.struct(*song_feed.columns)).alias("record"))
    key = ["feed", *SEQ, "rule"]
    with_fields = songs_bad.join(song_fields, list(SEQ)).select(*key, "record").unionByName(
        logs_bad.select(*key, F.to_json(F.struct(*log_feed.columns)).alias("record")))
    with_fields.write.mode("errorifexists").parquet(quarantine_path)
    wh.publish(replace={"songs": star.build_songs(songs_clean), "artists": star.build_artists(songs_clean)})
    facts = star.build_songplays_with(logs_clean, wh.table("artists"), wh.table("songs"))
    wh.publish(replace={"time": star.build_time(logs_clean), "users": star.build_users(logs_clean),
                        "songplays": facts}, meta={"songplays_max_id": _max_id(facts, 0)})
    return spark.read.parquet(quarantine_path).select(*key).distinct()


# --- file by file, resumable -------------------------------------------------------------

PROGRESS = "_progress"


def _batch_users(rows: DataFrame) -> DataFrame:
    """Users of a batch of files: the last file wins, then the latest play, then the last line."""
    order = [F.col("file_path"), F.col("ts"), F.col("line_no")]
    latest = keep_last(star.user_rows(rows, keep_empty=True), ["user_id"], order)
    return latest.select(*TABLES["users"].columns)


def _pending_files(wh: Warehouse, log_feed: DataFrame, files_per_batch: int) -> DataFrame:
    """file_path and ``_group`` (from 0, in binary path order) of the files without a record."""
    files = log_feed.select("file_path").distinct()
    if wh.exists(PROGRESS):
        files = files.join(wh.table(PROGRESS).select("file_path"), "file_path", "left_anti")
    numbered = assign_dense_ids(files, [F.col("file_path")], "_number")
    return stored(numbered.select("file_path", F.expr(f"(_number - 1) div {int(files_per_batch)}").alias("_group")),
                  "pending-files")


def resume_log_load(spark: SparkSession, wh: Warehouse, log_feed: DataFrame, artists: DataFrame,
                    songs: DataFrame, files_per_batch: int = 64, stop_after: int | None = None) -> DataFrame:
    """Insert-mode load of the log one file at a time, in binary file_path order, resumable.

    Each file is one batch: its time rows insert-ignored, its users upserted
    (the latest play of the file wins), its facts appended with ids after the
    greatest stored id, ordered by (start_time, line_no, artist_id, song_id).
    A file failing the insert-mode rules is skipped whole and recorded as
    refused.  Consecutive files are applied together, ``files_per_batch`` at
    a time, which gives the same tables as applying them one by one: facts
    are numbered by (file_path, start_time, line_no, artist_id, song_id), and
    for users the last file wins.  Each group's tables and the record of its
    files are published in one manifest, so a stop anywhere loses or repeats
    nothing; a rerun skips the recorded files.  ``stop_after`` ends the run
    after that many groups (to pause a backfill).

    Returns the songplays table after the run.
    """
    wh.create_tables(list(LOG_FEED_TABLES))
    checkpoint_dir(spark)
    files = _pending_files(wh, log_feed, files_per_batch)
    if stop_after is not None:
        files = files.filter(F.col("_group") < stop_after)
    # One pass over the log deals the pending rows into a folder for each group, which then reads only its own.
    staged = scratch_path(spark, "pending-log")
    log_feed.join(files, "file_path").write.partitionBy("_group").parquet(staged)
    last = files.agg(F.max("_group")).first()[0]
    for group in range(0 if last is None else last + 1):
        chosen = files.filter(F.col("_group") == group).select("file_path")
        rows = spark.read.schema(log_feed.schema).parquet(f"{staged}/_group={group}")
        refused = validation.validate_log_feed(rows, "insert").select("file_path").distinct().checkpoint(eager=True)
        # Only the refused files are few.  Stored tables grow: merge joins keep each group from sending them to the driver.
        good = rows.join(F.broadcast(refused), "file_path", "left_anti").hint("merge")
        resolved = star.resolve_plays(good, artists.select("artist_id", "name"), songs.select("song_id", "title").hint("merge"))
        start = wh.greatest_fact_id()
        facts = assign_dense_ids(star.fact_columns(resolved, keep_empty=True),
                                 [F.col(c).asc_nulls_last() for c in
                                  ("file_path", "start_time", "line_no", "artist_id", "song_id")],
                                 "songplay_id", start=start, columns=TABLES["songplays"].columns)
        users = upsert(wh.table("users"), _batch_users(good), ["user_id"])
        progress = chosen.join(refused.withColumn("status", F.lit(REFUSED)), "file_path", "left") \
            .select("file_path", F.coalesce("status", F.lit(LOADED)).alias("status"))
        wh.publish(replace={"users": users},
                   append={"time": merges.new_time_rows(wh.table("time"), good), "songplays": facts,
                           PROGRESS: progress},
                   meta={"songplays_max_id": _max_id(facts, start)})
    return wh.table("songplays")
