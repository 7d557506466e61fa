"""Schema profile: one row per column with its type and null counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def schema_profile(df: DataFrame, table_name: str | None = None) -> DataFrame:
    """Describe every column of ``df``.

    Columns: table_name, position (1-based), column_name, data_type (Spark's
    simple type name), nullable, row_count, non_null_count, null_count.
    All counts come from one aggregate, so the table is scanned once.
    """
    fields = df.schema.fields
    counts = [F.count(F.col(f"`{f.name}`")).alias(f"c{i}") for i, f in enumerate(fields)]
    totals = df.agg(F.count(F.lit(1)).alias("row_count"), *counts)
    rows = F.array(
        *[
            F.struct(
                F.lit(table_name).cast("string").alias("table_name"),
                F.lit(i + 1).cast("int").alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.lit(f.nullable).alias("nullable"),
                F.col("row_count").alias("row_count"),
                F.col(f"c{i}").alias("non_null_count"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return (
        totals.select(F.inline(rows))
        .withColumn("null_count", F.col("row_count") - F.col("non_null_count"))
    )


def schema_profiles(tables: dict[str, DataFrame]) -> DataFrame:
    """Profile several named tables into one result."""
    return reduce(DataFrame.unionByName, [schema_profile(df, name) for name, df in tables.items()])
