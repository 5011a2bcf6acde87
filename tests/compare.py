"""Helpers to compare a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

TABLES = ["song_feed", "log_feed", "feed_lines", "stored_artists", "stored_songs", "stored_users",
          "stored_songplays", "stored_time", "clean_song_feed", "clean_log_feed"]


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.isdir(path):
            path = os.path.join(path, "*.parquet")
        elif not os.path.exists(path):
            continue
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, round(v, 6))
    if isinstance(v, decimal.Decimal):
        return (2, round(float(v), 6))
    if isinstance(v, bool):
        return (3, int(v))
    if isinstance(v, int):
        return (2, float(v))
    if isinstance(v, datetime.datetime):
        return (4, v.replace(tzinfo=None).isoformat())
    if isinstance(v, datetime.date):
        return (5, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (6, tuple(_norm(x) for x in v))
    if hasattr(v, "tolist"):
        return (6, tuple(_norm(x) for x in v.tolist()))
    return (7, str(v))


def rows_of_spark(df):
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def rows_of_duck(con, sql):
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(_norm(v) for v in row) for row in res.fetchall()]


def assert_same(df, con, sql):
    scols, srows = rows_of_spark(df)
    dcols, drows = rows_of_duck(con, sql)
    assert scols == dcols, f"columns differ: {scols} vs {dcols}"
    srows.sort()
    drows.sort()
    if srows != drows:
        extra = [r for r in srows if r not in set(drows)][:5]
        missing = [r for r in drows if r not in set(srows)][:5]
        raise AssertionError(f"{len(srows)} vs {len(drows)} rows; spark-only {extra}; sql-only {missing}")
