"""Grouped measures.

Spark plans each of these as a partial aggregate before the shuffle and a
final one after it, so a hot key is combined map-side and never reaches one
task as raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def group_sum(df: DataFrame, keys: Sequence[str], column: str, alias: str | None = None) -> DataFrame:
    """Sum of non-null values per group; null when a group has none.
    Null keys form one group."""
    return df.groupBy(*keys).agg(F.sum(column).alias(alias or f"sum_{column}"))


def group_count(df: DataFrame, keys: Sequence[str], alias: str = "row_count") -> DataFrame:
    """Number of rows per group, whatever their values."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(alias))


def group_mean(df: DataFrame, keys: Sequence[str], column: str, alias: str | None = None) -> DataFrame:
    """Mean of non-null values per group; null when a group has none."""
    return df.groupBy(*keys).agg(F.avg(column).alias(alias or f"mean_{column}"))
