"""Validation, quarantine and exact de-duplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.operators.columns import quoted
from tarmac.sources.tables import write_table


#: Rows that one task compares when repeated rows are counted.
TASK_ROWS = 500_000


def first_failed_check(checks: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first check whose failure condition holds, else null.

    ``checks`` pairs a reason with a condition that is true when the row
    fails. A null condition counts as passing.
    """
    reason = F.lit(None).cast("string")
    for name, failed in reversed(list(checks)):
        reason = F.when(F.coalesce(failed, F.lit(False)), F.lit(name)).otherwise(reason)
    return reason


def write_checked(df: DataFrame, checks: Sequence[tuple[str, Column]], path: str) -> tuple[DataFrame, DataFrame]:
    """Write clean and quarantined rows as two tables, and return them.

    ``path/clean`` has the columns of ``df``; ``path/quarantine`` has the first
    failed check as ``reason`` besides. An empty ``df`` gives two empty tables.
    """
    reason = first_failed_check(checks)
    write_table(df.where(reason.isNull()), f"{path}/clean")
    write_table(df.withColumn("reason", reason).where(F.col("reason").isNotNull()), f"{path}/quarantine")
    read = df.sparkSession.read
    return read.parquet(f"{path}/clean"), read.parquet(f"{path}/quarantine")


def exact_dedup(df: DataFrame, copies: str = "copies") -> DataFrame:
    """One row per distinct row, with the number of times it occurs.

    Nulls compare equal to nulls. Most rows are expected to occur once, so they
    are spread by their values before any are counted, over as many tasks as
    there are ``TASK_ROWS``. What a task holds doesn't grow with the table then.
    """
    columns = [quoted(c) for c in df.columns]
    tasks = max(1, -(-df.count() // TASK_ROWS))
    return df.repartition(tasks, *columns).groupBy(*columns).agg(F.count(F.lit(1)).alias(copies))
