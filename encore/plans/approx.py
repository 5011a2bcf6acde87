"""Approximate summaries with stated error bounds, and artist alias groups.

Sketches are Spark's own: HyperLogLog++ (``approx_count_distinct``) and the
Greenwald-Khanna quantile summary (``percentile_approx``).  Both merge
map-side, so a hot key never gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions import date_of
from encore.operators.components import connected_components, group_star_edges
from encore.plans import star

# HyperLogLog++ relative standard deviation: 0.5% keeps a 2% bound at four
# standard deviations.
LISTENER_RSD = 0.005
# 1% keeps a 5% bound at five standard deviations.
COLUMN_RSD = 0.01
# Quantile summary accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
PERCENTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)
HEAVY_SHARE = 0.005


def approx_daily_listeners(log_feed: DataFrame) -> DataFrame:
    """Per UTC date: exact plays and an estimate of distinct listeners (within 2%)."""
    p = star.valid_user_plays(log_feed).filter(F.col("ts").isNotNull())
    return p.groupBy(date_of("start_time").alias("date")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.approx_count_distinct("user_id", LISTENER_RSD).cast("double").alias("listeners"))


def approx_top_tracks(log_feed: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Tracks (song, artist) with at least ``share`` of all plays, with their play counts.

    Counts are exact (a partial aggregation per track), so every track at or
    above the share is listed and none below it.
    """
    p = star.plays(log_feed).filter(F.col("song").isNotNull())
    total = p.count()
    counts = p.groupBy("song", "artist").agg(F.count(F.lit(1)).alias("plays"))
    heavy = counts.filter(F.col("plays") >= F.lit(total * share))
    return heavy.select("song", "artist", F.col("plays").cast("double").alias("plays"))


def approx_duration_quantiles(song_feed: DataFrame) -> DataFrame:
    """Percentiles of song durations (rank error within 1%), one row per percentile."""
    d = song_feed.filter(F.col("duration").isNotNull() & ~F.isnan("duration"))
    qs = d.agg(F.percentile_approx("duration", list(PERCENTILES), QUANTILE_ACCURACY).alias("_q"))
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in PERCENTILES]).alias("p"), F.col("_q").alias("duration"))
    return qs.select(F.explode(pairs).alias("_r")).select(
        F.col("_r.p").cast("double").alias("p"), F.col("_r.duration").alias("duration"))


def approx_column_distincts(df: DataFrame) -> DataFrame:
    """Per column: exact non-null count and an estimate of distinct non-null values (within 5%).

    Each value is reduced to its 64-bit hash and stacked as (column, hash), so a
    single HyperLogLog++ aggregation grouped by column covers every column
    (one sketch per column instead of one very wide aggregation row).
    Distinct values collide in 64 bits with negligible probability.
    """
    cols = df.columns
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("position"),
                 F.when(F.col(f"`{c}`").isNotNull(), F.xxhash64(F.col(f"`{c}`"))).alias("h"))
        for i, c in enumerate(cols)]))
    stacked = df.select(pairs.alias("_p")).select("_p.*")
    per = stacked.groupBy("column_name", "position").agg(
        F.count("h").alias("non_null"), F.approx_count_distinct("h", COLUMN_RSD).cast("double").alias("distinct_estimate"))
    return per.select("column_name", "non_null", "distinct_estimate")


def artist_alias_groups(song_feed: DataFrame) -> DataFrame:
    """Artist ids linked, transitively, by a shared exact name or a shared song id."""
    s = song_feed.filter(F.col("artist_id").isNotNull())
    nodes = s.select(F.col("artist_id").alias("node")).distinct()
    edges = group_star_edges(s, "artist_id", "artist_name").unionByName(group_star_edges(s, "artist_id", "song_id"))
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("artist_id"), F.col("component").alias("group_id"), "group_size")


def artist_merge_candidates(song_feed: DataFrame) -> DataFrame:
    """Alias groups of two or more artist ids, each id with its bulk-loaded name and location.

    For review before merging ids: one row per artist_id of such a group,
    with group_id, group_size, name and location (first record per id).
    """
    groups = artist_alias_groups(song_feed).filter(F.col("group_size") >= 2)
    artists = star.build_artists(song_feed).select("artist_id", "name", "location")
    return groups.join(artists, "artist_id", "left").select(
        "group_id", "group_size", "artist_id", "name", "location")
