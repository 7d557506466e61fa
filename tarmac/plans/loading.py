"""Incremental, month-by-month load of the enriched flights table.

The table is partitioned by flight_year and flight_month. Each run writes
the months it is given with dynamic partition overwrite: only those month
folders are replaced, so rerunning a month never duplicates it, late rows
reopen exactly their own month, and an interrupted run (whose files stay in
a hidden staging folder) is repaired by running it again. Rows without a
year or month land in Spark's default partition for nulls.

Rows are rebalanced on the partition columns before they are enriched (the
broadcast joins keep that layout): each month then comes from a few tasks
instead of every task, which would leave one small file per task and month,
and adaptive execution splits a month too large for one task into several
files.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.plans.enrichment import enrich_flights
from tarmac.plans.tables import airport_codes, flights
from tarmac.sources.storage import output_folder

PARTITIONS = ["flight_year", "flight_month"]

# The folder name that stands for a null partition value.
_NULL = "__HIVE_DEFAULT_PARTITION__"


def load_months(
    fact: DataFrame,
    airports: DataFrame,
    table: str,
    months: Iterable[tuple[int | None, int | None]] | None = None,
) -> list[str] | None:
    """Enrich the flights rows of ``months`` and replace those partitions of
    ``table``. ``None`` loads every month; a pair holding ``None`` selects
    rows with a null year or month. Returns the enriched column order, or
    None when no month was given."""
    stale = _loaded_months(fact.sparkSession, table)
    if months is not None:
        months = list(months)
        stale &= set(months)
        picked = None
        for year, month in months:
            cond = F.col("flight_year").eqNullSafe(F.lit(year)) & F.col("flight_month").eqNullSafe(F.lit(month))
            picked = cond if picked is None else picked | cond
        if picked is None:
            return None
        fact = fact.where(picked)
    if stale:
        stale -= {tuple(r) for r in fact.select(*PARTITIONS).distinct().collect()}
    enriched = enrich_flights(fact.hint("rebalance", *PARTITIONS), airports)
    (
        enriched.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITIONS)
        .parquet(table)
    )
    # Dynamic overwrite leaves partitions alone that get no rows, so a month
    # that has become empty is overwritten by itself.
    for year, month in stale:
        folder = "/".join(f"{name}={_NULL if v is None else v}" for name, v in zip(PARTITIONS, (year, month), strict=True))
        enriched.drop(*PARTITIONS).limit(0).write.mode("overwrite").parquet(f"{table}/{folder}")
    return enriched.columns


def _loaded_months(spark: SparkSession, table: str) -> set[tuple[int | None, int | None]]:
    """The months that ``table`` holds rows of; none if it doesn't exist yet."""
    try:
        loaded = spark.read.parquet(table)
    except AnalysisException as missing:
        if missing.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return set()
    return {tuple(r) for r in loaded.select(*[F.col(c).cast("long") for c in PARTITIONS]).distinct().collect()}


def read_loaded(spark: SparkSession, table: str, columns: list[str]) -> DataFrame:
    """The loaded table with its columns in enriched order and the
    partition columns as bigint."""
    loaded = spark.read.parquet(table)
    return loaded.select(*[F.col(c).cast("bigint").alias(c) if c in PARTITIONS else F.col(c) for c in columns])


def incremental_month_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load every month of flights into a fresh partitioned table, then
    return the table."""
    table = out_dir or output_folder(spark, "monthly_enriched")
    fact, airports = flights(spark, data_dir), airport_codes(spark, data_dir)
    columns = load_months(fact, airports, table)
    try:
        return read_loaded(spark, table, columns)
    except AnalysisException as missing:
        if missing.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    # Without any month the table has no file that could tell its columns.
    return enrich_flights(fact, airports).limit(0)
