"""Constraint checks as data: each check returns the rows that break it.

Parquet tables do not enforce keys, NOT NULL or CHECK constraints, so a load
validates its frames first and is refused when any check returns a row.
All rules of a check are evaluated in one pass over the data: every rule
becomes a flagged struct, and only the broken ones are exploded into rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rule_violations(df: DataFrame, keep: Sequence, rules: Sequence[tuple[str, Column, Column | None]],
                    value_type: str | None = None) -> DataFrame:
    """One row per (input row, broken rule): ``keep`` columns, ``rule`` and optionally ``value``.

    ``rules`` holds (name, broken, value); ``broken`` is true when the row
    breaks the rule (null counts as passing).
    """
    fields = []
    for name, broken, value in rules:
        parts = [F.lit(name).alias("rule"), F.coalesce(broken, F.lit(False)).alias("hit")]
        if value_type:
            parts.append((value if value is not None else F.lit(None)).cast(value_type).alias("value"))
        fields.append(F.struct(*parts))
    broken_rules = F.filter(F.array(*fields), lambda r: r["hit"])
    exploded = df.select(*keep, F.explode(broken_rules).alias("_v"))
    out = [*keep, F.col("_v.rule").alias("rule")]
    if value_type:
        out.append(F.col("_v.value").alias("value"))
    return exploded.select(*out)


def null_counts(df: DataFrame, columns: Sequence[str], weight: Column | None = None) -> DataFrame:
    """(column_name, violations): null values per column, in one aggregation.

    ``weight`` counts a row that many times (for rows standing for several).
    """
    w = weight if weight is not None else F.lit(1)
    aggs = [F.sum(F.when(F.col(c).isNull(), w).otherwise(0)).cast("long").alias(c) for c in columns]
    one_row = df.agg(*aggs)
    pairs = ", ".join(f"'{c}', coalesce(`{c}`, 0L)" for c in columns)
    return one_row.selectExpr(f"stack({len(columns)}, {pairs}) as (column_name, violations)")


def repeated_keys(df: DataFrame, key: str, count_name: str = "records") -> DataFrame:
    """Non-null key values on two or more rows, with their row count."""
    return (df.filter(F.col(key).isNotNull()).groupBy(key)
              .agg(F.count(F.lit(1)).alias(count_name)).filter(F.col(count_name) > 1))
