"""Column expressions shared by every plan; all are built-in Spark functions."""

from encore.functions.columns import (
    SEQ,
    blank_to_null,
    date_of,
    empty_strings_to_null,
    epoch_ms_to_timestamp,
    int32,
    parse_int32,
    seq_cols,
    seq_order,
    seq_order_desc,
    time_parts,
    to_coordinate,
)

__all__ = [
    "SEQ",
    "blank_to_null",
    "date_of",
    "empty_strings_to_null",
    "epoch_ms_to_timestamp",
    "int32",
    "parse_int32",
    "seq_cols",
    "seq_order",
    "seq_order_desc",
    "time_parts",
    "to_coordinate",
]
