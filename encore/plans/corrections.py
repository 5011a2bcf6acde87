"""Corrections of a loaded warehouse: days built anew, reloaded facts removed, artist ids merged.

The facts are kept in one folder for each UTC day, so a correction writes only
the days that it changes; all tables it touches become current together.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions import SEQ, date_of
from encore.plans import approx, merges, validation
from encore.schemas import SONGPLAYS
from encore.sources.warehouse import Warehouse

QUARANTINE = "_songplays_quarantine"
DAY_MS = 86_400_000


def _day(start_time: str = "start_time") -> Column:
    """Days since 1970-01-01."""
    return F.unix_date(date_of(start_time)).alias("_day")


def _by_day(facts: DataFrame) -> DataFrame:
    """Facts dealt by day for writing; adaptive execution splits a day that is too large for one file."""
    return facts.select("*", _day()).hint("rebalance", "_day")


def keep_facts_by_day(wh: Warehouse) -> None:
    """Stores the facts in a folder for each day, unless they are already."""
    if not wh.parts("songplays"):
        wh.replace_parts("songplays", _by_day(wh.table("songplays")), "_day")


def reprocess_days(wh: Warehouse, log_feed: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Replaces the facts of the UTC dates ``first_day`` to ``last_day`` by those of the log's plays.

    Plays count by their own time, whatever file they came in, and resolve
    against the stored artists and songs.  Plays that break a load rule go to
    the quarantine table with the rule.  New ids follow the greatest id of the
    facts that stay.  Returns the songplays table.
    """
    keep_facts_by_day(wh)
    low, high = ((d - date(1970, 1, 1)).days for d in (first_day, last_day))
    rows = log_feed.filter(F.col("ts").between(low * DAY_MS, (high + 1) * DAY_MS - 1))
    broken = validation.validate_log_feed(rows, "insert")
    days = range(low, high + 1)
    # Written first: a stop before the facts are replaced is mended by the next run.
    found = broken.join(rows.select(*SEQ, "ts"), list(SEQ)).select(*broken.columns, F.floor(F.col("ts") / DAY_MS).alias("_day"))
    wh.replace_parts(QUARANTINE, found, "_day", values=days)
    bad = wh.read_parts(QUARANTINE, days, broken.schema).select(*SEQ).distinct()
    others = [d for d in wh.parts("songplays") if int(d) not in days]
    greatest = merges.greatest_id(wh.read_parts("songplays", others, SONGPLAYS.schema))
    facts = merges.new_facts(rows.join(bad, list(SEQ), "left_anti"), wh.table("artists"), wh.table("songs"), greatest)
    wh.replace_parts("songplays", _by_day(facts), "_day", values=days, meta={"songplays_max_id": None})
    return wh.table("songplays")


def remove_reloaded_facts(wh: Warehouse) -> DataFrame:
    """Of facts that are equal in everything but their id keeps the one with the least id.

    Only days that hold copies are written again.  Returns the songplays table.
    """
    keep_facts_by_day(wh)
    content = [c for c in SONGPLAYS.columns if c != "songplay_id"]

    def once(facts: DataFrame) -> DataFrame:
        return facts.groupBy(*content).agg(F.min("songplay_id").alias("songplay_id"), F.count(F.lit(1)).alias("_copies"))

    copied = once(wh.table("songplays")).filter("_copies > 1").select(_day()).distinct()
    days = [r[0] for r in copied.collect()]  # at most one value for each stored day
    if days:
        cleaned = once(wh.read_parts("songplays", days, SONGPLAYS.schema)).select(*SONGPLAYS.columns)
        wh.replace_parts("songplays", _by_day(cleaned), "_day", values=days, meta={"songplays_max_id": None})
    return wh.table("songplays")


def merge_artist_ids(wh: Warehouse, song_feed: DataFrame) -> DataFrame:
    """Gives all ids of an artist the least one, in the artists, songs and songplays tables at once.

    Ids belong together as :func:`approx.artist_alias_groups` finds in
    ``song_feed``.  Of a group's artist rows the one with the least id stays.
    Returns the artists with the ids merged into each and the songs and facts
    that now carry it.
    """
    groups = approx.artist_alias_groups(song_feed).filter(F.col("artist_id") != F.col("group_id")) \
        .select(F.col("artist_id").alias("_old"), F.col("group_id").alias("_new"))

    def renamed(table: DataFrame) -> DataFrame:
        joined = table.join(groups, F.col("artist_id") == F.col("_old"), "left")
        return joined.withColumn("artist_id", F.coalesce("_new", "artist_id")).drop("_old", "_new")

    artists = wh.table("artists")
    own = [c for c in artists.columns if c != "artist_id"]
    merged = renamed(artists.withColumn("_was", F.col("artist_id"))).groupBy("artist_id").agg(
        F.min_by(F.struct(*own), "_was").alias("row"), F.count(F.lit(1)).alias("merged_ids"))
    merged = merged.select("artist_id", "row.*", "merged_ids").checkpoint()
    wh.publish(replace={"artists": merged.drop("merged_ids"), "songs": renamed(wh.table("songs")),
                        "songplays": renamed(wh.table("songplays"))})
    counts = [wh.table(t).groupBy("artist_id").agg(F.count(F.lit(1)).alias(t)) for t in ("songs", "songplays")]
    out = merged.join(counts[0], "artist_id", "left").join(counts[1], "artist_id", "left")
    return out.select(*artists.columns, "merged_ids", *(F.coalesce(t, F.lit(0)).alias(t) for t in ("songs", "songplays")))
