"""Approximate distinct counts and quantiles.

HyperLogLog++ sketches and quantile summaries are merged map-side, so a
hub airport or a populous state never gathers its raw values in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.plans.tables import baby_names, flights

# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most n / QUANTILE_ACCURACY, ten
# times tighter than the 1% the quantile job promises. One summary is kept
# per group, and its size grows with the accuracy.
QUANTILE_ACCURACY = 1_000


def approx_distinct_routes_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct ordered routes per year, with the exact row count."""
    f = flights(spark, data_dir).where(F.col("flight_year").isNotNull())
    route = F.when(
        F.col("origin_airport_code").isNotNull() & F.col("destination_airport_code").isNotNull(),
        F.struct("origin_airport_code", "destination_airport_code"),
    )
    return f.groupBy("flight_year").agg(
        F.approx_count_distinct(route, DISTINCT_RSD).cast("double").alias("routes_estimate"),
        F.count(F.lit(1)).alias("rows"),
    )


def approx_distinct_names_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct names per state, with exact births."""
    b = baby_names(spark, data_dir).where(F.col("state").isNotNull())
    return b.groupBy("state").agg(
        F.approx_count_distinct("name", DISTINCT_RSD).cast("double").alias("names_estimate"),
        F.sum("count").cast("bigint").alias("births"),
    )


def group_quantiles(df: DataFrame, key: str, value: str, probabilities: tuple[float, ...] = (0.5, 0.9)) -> DataFrame:
    """Exact count and approximate quantiles of non-null ``value`` per ``key``.

    Columns: key, n, then one column per probability named p<percent>.
    Each reported value occurs in its group, and its rank is within
    n / QUANTILE_ACCURACY of the exact rank.
    """
    g = df.where(F.col(value).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, list(probabilities), QUANTILE_ACCURACY).alias("_q"),
    )
    return g.select(
        key, "n", *[F.col("_q")[i].alias(f"p{round(p * 100)}") for i, p in enumerate(probabilities)]
    )


def approx_passenger_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of passengers per row for each
    destination code, with the exact number of values."""
    return group_quantiles(flights(spark, data_dir), "destination_airport_code", "passengers")
