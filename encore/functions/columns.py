"""Scalar column functions: time conversion, strict casts, null handling.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Input order of a feed: file path in binary order, then line number.
SEQ = ("file_path", "line_no")

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
_INT32_TEXT = r"^\s*([+-]?[0-9]+)\s*$"
_INT32_MIN, _INT32_MAX = -(2**31), 2**31 - 1


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_timestamp(c) -> Column:
    """Epoch milliseconds -> UTC wall-clock ``timestamp_ntz``, ms kept.

    Adding the milliseconds to the zoneless epoch keeps the result
    independent of the session time zone.
    """
    return F.timestamp_add("MILLISECOND", _col(c), F.expr(_EPOCH_NTZ))


def date_of(ts_ntz) -> Column:
    """Calendar date of a zoneless timestamp (time-zone independent)."""
    return F.to_date(_col(ts_ntz))


def time_parts(ts_ntz) -> list[Column]:
    """Hour, day of month, ISO week, month and calendar year of a timestamp.

    ``week`` is the ISO-8601 week while ``year`` is the calendar year, so
    2018-12-31 is week 1 of 2018.
    """
    t = _col(ts_ntz)
    return [
        F.hour(t).alias("hour"),
        F.dayofmonth(t).alias("day"),
        F.weekofyear(t).alias("week"),
        F.month(t).alias("month"),
        F.year(t).alias("year"),
    ]


def parse_int32(c) -> Column:
    """Text -> 32-bit int: optional sign, ASCII digits, surrounding white space.

    Anything else (empty text, fractions, overflow) gives null.
    """
    digits = F.regexp_extract(_col(c), _INT32_TEXT, 1)
    return F.when(digits != "", digits.try_cast(T.IntegerType()))


def int32(c) -> Column:
    """A long that fits in 32 bits as int, else null."""
    v = _col(c)
    return F.when(v.between(_INT32_MIN, _INT32_MAX), v.cast(T.IntegerType()))


def blank_to_null(c) -> Column:
    """An empty string becomes null; other values are unchanged."""
    return F.nullif(_col(c), F.lit(""))


def empty_strings_to_null(df: DataFrame, columns=None) -> DataFrame:
    """Apply :func:`blank_to_null` to every string column (or the given ones)."""
    targets = columns or [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: blank_to_null(c) for c in targets})


def to_coordinate(c) -> Column:
    """A double coordinate as ``decimal(38,18)`` holding its shortest decimal form."""
    return _col(c).try_cast(T.DecimalType(38, 18))


def seq_cols(prefix: str = "") -> list[Column]:
    """The input-order columns, for use as an ordering key of ``min_by``/``max_by``."""
    return [F.col(prefix + c) for c in SEQ]


def seq_order(prefix: str = "") -> list[Column]:
    """Ascending input order."""
    return [F.col(prefix + c).asc() for c in SEQ]


def seq_order_desc(prefix: str = "") -> list[Column]:
    """Descending input order (latest record first)."""
    return [F.col(prefix + c).desc() for c in SEQ]
