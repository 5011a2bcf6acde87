"""Audience estimates against exact figures, and summaries that grow by their own dates only."""

import datetime
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from encore.plans import audience, star
from encore.sources.tables import read_log_feed
from encore.sources.warehouse import Warehouse


def check_bounds(log_feed, got):
    days = defaultdict(list)
    plays = star.valid_user_plays(log_feed).filter("ts is not null")
    for r in plays.select(F.to_date("start_time").alias("date"), "user_id", "length").collect():
        days[r.date].append((r.user_id, r.length))
    assert [r.date for r in got] == sorted(days)
    for r in got:
        last = lambda n: [x for i in range(n) for x in days.get(r.date - datetime.timedelta(i), [])]
        assert r.plays_28 == len(last(28))
        for n, estimate in ((7, r.listeners_7), (28, r.listeners_28)):
            exact = len({user for user, _ in last(n)})
            assert abs(estimate - exact) <= 0.05 * exact
        lengths = sorted(x for _, x in last(28) if x is not None and x == x)
        if not lengths:
            assert r.median_length_28 is None
            continue
        ranks = [i for i, x in enumerate(lengths, 1) if x == r.median_length_28]
        assert ranks and min(abs(i - len(lengths) / 2) for i in ranks) <= 1 + 0.01 * len(lengths)


@pytest.mark.parametrize("fixture", ["odd", "sf01"])
def test_new_events_update_only_their_dates(spark, request, scratch, fixture):
    log_feed = read_log_feed(spark, request.getfixturevalue(fixture))
    wh = Warehouse(spark, f"{scratch}/summaries")
    late = F.col("ts") >= 1_699_000_000_000
    resent = F.pmod(F.xxhash64("file_path", "line_no"), F.lit(3)) == 0
    audience.add_to_summaries(wh, log_feed.filter(~late | late.isNull()))
    before = wh.parts(audience.SUMMARIES)
    audience.add_to_summaries(wh, log_feed.filter(late & resent))
    audience.add_to_summaries(wh, log_feed.filter(late & ~resent))
    after = wh.parts(audience.SUMMARIES)
    assert sum(after[day] != folder for day, folder in before.items()) <= 1  # the date that the cut divides
    check_bounds(log_feed, audience.audience_trend(wh).orderBy("date").collect())


def test_no_plays(spark, sf001, scratch):
    wh = Warehouse(spark, f"{scratch}/summaries")
    audience.add_to_summaries(wh, read_log_feed(spark, sf001).limit(0))
    assert audience.audience_trend(wh).count() == 0
    assert audience.peak_listening(read_log_feed(spark, sf001).limit(0)).count() == 0
