"""Tiny hand-built feeds for edge-case tests (all values are made up for the tests)."""

from __future__ import annotations

from encore import schemas

SONG_DEFAULTS = dict(song_id=None, title=None, artist_id=None, artist_name=None, artist_location=None,
                     artist_latitude=None, artist_longitude=None, duration=200.0, year=2000, num_songs=1,
                     file_path="song_data/A/a.json", line_no=1)

LOG_DEFAULTS = dict(file_path="log_data/2023/09/2023-09-01-events-00.json", line_no=1, artist=None,
                    auth="Logged In", firstName="Ann", gender="F", itemInSession=0, lastName="Lee",
                    length=200.0, level="free", location="Town, ST", method="PUT", page="NextSong",
                    registration=1.5e12, sessionId=7, song=None, status=200, ts=1_693_526_400_000,
                    userAgent="Agent/1.0", userId="10")


def song_feed(spark, *rows):
    """A song feed; each row is a dict overriding the defaults, line numbers follow the order."""
    data = []
    for i, r in enumerate(rows):
        rec = {**SONG_DEFAULTS, "line_no": i + 1, **r}
        data.append(tuple(rec[f] for f in schemas.SONG_FEED.fieldNames()))
    return spark.createDataFrame(data, schemas.SONG_FEED)


def log_feed(spark, *rows):
    """A log feed; each row is a dict overriding the defaults, line numbers follow the order."""
    data = []
    for i, r in enumerate(rows):
        rec = {**LOG_DEFAULTS, "line_no": i + 1, **r}
        data.append(tuple(rec[f] for f in schemas.LOG_FEED.fieldNames()))
    return spark.createDataFrame(data, schemas.LOG_FEED)


def rows(df, order=None):
    """Collected rows as plain tuples, sorted (None sorts first)."""
    out = [tuple(r) for r in df.collect()]
    return sorted(out, key=lambda t: tuple((v is not None, v if v is not None else 0) if not isinstance(v, str)
                                           else (True, v) for v in t))
