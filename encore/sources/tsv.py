"""Headerless tab-separated text: the warehouse's bulk interchange format.

One line per row, fields in column order separated by one tab, null as an
empty field, timestamps as ``yyyy-MM-dd HH:mm:ss.SSS``.  Values holding
tabs, quotes or line breaks are quoted (quotes doubled), and white space is
never trimmed, so every value survives a round trip -- except that an empty
string comes back as null, as the format cannot tell them apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TSV_OPTIONS = {
    "sep": "\t",
    "header": "false",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSS",
    "dateFormat": "yyyy-MM-dd",
}


def write_tsv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as tab-separated part files under ``path``."""
    df.write.mode(mode).options(**TSV_OPTIONS).csv(path)


def read_tsv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read tab-separated files written by :func:`write_tsv` with the given schema.

    Quoted values may span lines, so each file is parsed as a whole.
    """
    return (spark.read.schema(schema).options(**TSV_OPTIONS)
            .option("multiLine", "true").option("mode", "FAILFAST").csv(path))
