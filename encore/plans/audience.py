"""How many people listen: at one moment of a day, and over the last weeks.

Weekly and four-weekly figures come from one small summary per UTC date, kept
in a warehouse.  Summaries merge, so new events cost only their own dates and a
period never needs the old log again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions import date_of, epoch_ms_to_timestamp
from encore.plans import star
from encore.schemas import EVENT_FIELDS
from encore.sources.warehouse import Warehouse

_HOUR, _DAY = 3_600_000, 86_400_000
# No calendar goes further, and milliseconds still fit in 64 bits.
_LONGEST_SECONDS = 1e12

SUMMARIES = "day_summaries"
_SUMMARY = "date date, day int, plays long, lengths long, listener_sketch binary, length_sketch binary"
# 2^14 registers: a standard error of 0.8%, a sixth of the 5% that estimates may be off.
LISTENER_REGISTERS = 14
# Rank errors of about 0.2%, a fifth of what the median may be off.
LENGTH_ACCURACY = 2000


def _start_of(at: str, span: int) -> Column:
    return F.col(at) - F.pmod(F.col(at), F.lit(span))


def peak_listening(log_feed: DataFrame) -> DataFrame:
    """Per UTC date with a play that starts: the most plays running at one moment, and the first such moment.

    A play runs from its ``ts`` for its length in whole seconds; plays
    shorter than a second or without a finite length don't count, and events
    delivered again count once.

    Starts and ends are summed for each millisecond first.  Running totals are
    then taken within an hour, on top of the total of the hours before, so no
    task gets more than the milliseconds of one hour however many plays there are.
    """
    p = star.plays(log_feed).filter(F.col("ts").isNotNull() & (F.col("length") >= 1) & ~F.isnan("length")
                                    & (F.col("length") < float("inf")))
    seconds = F.floor(F.least("length", F.lit(_LONGEST_SECONDS)))
    p = p.groupBy(*EVENT_FIELDS).agg(F.lit(1)).select("ts", (F.col("ts") + seconds * 1000).alias("_end"))
    change = lambda at, running, started: F.struct(at.alias("at"), F.lit(running).alias("running"), F.lit(started).alias("started"))
    changes = p.select(F.explode(F.array(
        change(F.col("ts"), 1, 1), change(F.col("_end"), -1, 0),
        change(_start_of("ts", _DAY), 0, 0),  # what runs on past midnight can be the date's peak
    )).alias("c")).select("c.*")
    moments = changes.groupBy("at").agg(F.sum("running").alias("running"), F.sum("started").alias("started")) \
        .withColumn("hour", _start_of("at", _HOUR))
    hours = moments.groupBy("hour").agg(F.sum("running").alias("_change"))  # one row for each hour of the calendar
    earlier = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("hour", F.coalesce(F.sum("_change").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("hour").orderBy("at")
    totals = moments.withColumn("running", F.sum("running").over(within)).join(hours, "hour")
    totals = totals.withColumn("running", F.col("running") + F.col("_before"))
    best = totals.groupBy(date_of(epoch_ms_to_timestamp("at")).alias("date")).agg(
        F.max(F.struct("running", (-F.col("at")).alias("at"))).alias("_best"), F.sum("started").alias("_started"))
    return best.filter(F.col("_started") > 0).select(
        "date", F.col("_best.running").alias("peak"), epoch_ms_to_timestamp(-F.col("_best.at")).alias("peak_time"))


def summarize_days(log_feed: DataFrame) -> DataFrame:
    """One row per UTC date with plays: their number and mergeable sketches of listeners and lengths."""
    length = F.when(~F.isnan("length"), F.col("length"))
    p = star.valid_user_plays(log_feed).filter(F.col("ts").isNotNull())
    return p.groupBy(date_of("start_time").alias("date")).agg(
        F.count(F.lit(1)).alias("plays"), F.count(length).alias("lengths"),
        F.hll_sketch_agg("user_id", LISTENER_REGISTERS).alias("listener_sketch"),
        F.kll_sketch_agg_double(length, LENGTH_ACCURACY).alias("length_sketch"),
    ).select("date", F.unix_date("date").alias("day"), "plays", "lengths", "listener_sketch", "length_sketch")


def add_to_summaries(warehouse: Warehouse, log_feed: DataFrame) -> None:
    """Merges new events into the stored summaries of their dates; other dates are neither read nor written."""
    new = summarize_days(log_feed).checkpoint()  # a few kilobytes for each date
    days = [r.day for r in new.select("day").collect()]
    if not days:
        return
    both = warehouse.read_parts(SUMMARIES, days, _SUMMARY).unionByName(new)
    merged = both.groupBy("date", "day").agg(
        F.sum("plays").alias("plays"), F.sum("lengths").alias("lengths"),
        F.hll_union_agg("listener_sketch").alias("listener_sketch"),
        F.kll_merge_agg_double("length_sketch", LENGTH_ACCURACY).alias("length_sketch"))
    warehouse.replace_parts(SUMMARIES, merged, "day")


def audience_trend(warehouse: Warehouse) -> DataFrame:
    """Per date with plays: plays, listeners and median length of the 28 dates up to it, and listeners of the last 7.

    Answered from the stored summaries alone.  Listeners are estimates within
    5%; the median's rank is off by at most 1% of the plays.  The median is
    null where no play has a length.
    """
    stored = warehouse.read_parts(SUMMARIES, warehouse.parts(SUMMARIES), _SUMMARY)
    ends = stored.select(F.col("day").alias("_end"), F.col("date").alias("_date"))
    reached = stored.withColumn("_end", F.explode(F.sequence("day", F.col("day") + 27))).join(ends, "_end")
    last_week = F.when(F.col("_end") - F.col("day") < 7, F.col("listener_sketch"))
    periods = reached.groupBy("_date").agg(
        F.sum("plays").alias("plays_28"), F.sum("lengths").alias("_n"),
        F.hll_union_agg(last_week).alias("_7"), F.hll_union_agg("listener_sketch").alias("_28"),
        F.kll_merge_agg_double("length_sketch", LENGTH_ACCURACY).alias("_lengths"))
    return periods.select(
        F.col("_date").alias("date"), "plays_28", F.hll_sketch_estimate("_7").cast("double").alias("listeners_7"),
        F.hll_sketch_estimate("_28").cast("double").alias("listeners_28"),
        F.when(F.col("_n") > 0, F.kll_sketch_get_quantile_double("_lengths", F.lit(0.5))).alias("median_length_28"))
