"""Reading the feeds and stored warehouse tables from a folder of Parquet files.

A folder holds one ``<name>.parquet`` per table: the two feeds as read from
their JSON files (``song_feed``, ``log_feed``), their raw text lines
(``feed_lines``) and the warehouse state of earlier loads (``stored_*``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of the folder in full, with its stored schema."""
    return spark.read.parquet(table_path(folder, name))


def read_song_feed(spark: SparkSession, folder: str, name: str = "song_feed") -> DataFrame:
    """The song feed with its declared schema (no inference)."""
    return spark.read.schema(schemas.SONG_FEED).parquet(table_path(folder, name))


def read_log_feed(spark: SparkSession, folder: str, name: str = "log_feed") -> DataFrame:
    """The log feed with its declared schema (no inference)."""
    return spark.read.schema(schemas.LOG_FEED).parquet(table_path(folder, name))


def stream_log_feed(spark: SparkSession, folder: str, name: str = "log_feed") -> DataFrame:
    """The log feed as a stream of the table's files, those that arrive later included."""
    # As a pattern the path may be one file or a folder of files.
    return spark.readStream.schema(schemas.LOG_FEED).option("maxBytesPerTrigger", 1 << 36).parquet(
        f"{folder.rstrip('/')}/{{{name}.parquet}}")


def read_stored(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A stored warehouse table (``songs`` -> ``stored_songs``), cast to its spec."""
    df = read_table(spark, folder, f"stored_{table}")
    spec = schemas.TABLES[table]
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in spec.schema.fields])
