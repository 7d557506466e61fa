"""Validation, de-duplication, profiles and a user-function column for the
suite's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.scalars import normalized_sex
from tarmac.functions.udfs import apply_udf
from tarmac.operators.quality import exact_dedup, write_checked
from tarmac.plans.tables import AIRPORT_CODES, BABY_NAMES, FLIGHTS, airport_codes, baby_names, flights
from tarmac.sources.profile import schema_profiles
from tarmac.sources.storage import output_folder
from tarmac.sources.tables import write_table


def _blank(c: str):
    return F.col(c).isNull() | (F.trim(F.col(c)) == "")


def flight_checks() -> list:
    """Flights checks in the order they are applied; the first failure is
    the reason."""
    return [
        ("missing_code", _blank("origin_airport_code") | _blank("destination_airport_code")),
        (
            "bad_period",
            F.col("flight_year").isNull() | F.col("flight_month").isNull() | ~F.col("flight_month").between(1, 12),
        ),
        ("missing_passengers", F.col("passengers").isNull()),
        ("negative", (F.col("passengers") < 0) | (F.col("seats") < 0) | (F.col("flights") < 0)),
        ("over_capacity", F.col("passengers") > F.col("seats")),
    ]


def baby_name_checks() -> list:
    """Baby-name checks for rows the classifier cannot use; the first
    failure is the reason."""
    return [
        ("missing_sex", F.col("sex").isNull()),
        ("bad_sex", ~normalized_sex("sex").isin("F", "M")),
        ("missing_state", F.col("state").isNull()),
        ("missing_name", _blank("name")),
        ("missing_year", F.col("year").isNull()),
    ]


def flights_validation_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write clean flights rows and quarantined ones (with the first failed
    check) as two tables; return the quarantined rows."""
    f = flights(spark, data_dir)
    _, quarantine = write_checked(f, flight_checks(), out_dir or output_folder(spark, "flights_checked"))
    return quarantine


def baby_names_validation_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write usable baby_names rows and quarantined ones with their reason;
    return the quarantined rows."""
    b = baby_names(spark, data_dir)
    _, quarantine = write_checked(b, baby_name_checks(), out_dir or output_folder(spark, "baby_names_checked"))
    return quarantine


def flights_exact_dedup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one row per distinct flights row with its number of copies."""
    path = out_dir or output_folder(spark, "flights_dedup")
    write_table(exact_dedup(flights(spark, data_dir)), path)
    return spark.read.parquet(path)


def load_factor_function():
    """The per-row load factor: passengers over seats, or None when either
    is missing or no seats were offered.

    Built inside a function so that it is shipped to Python workers by
    value, without the workers importing this package.
    """

    def load_factor(passengers, seats):
        if passengers is None or seats is None or seats == 0:
            return None
        return passengers / seats

    return load_factor


def flight_load_factor_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights with a load_factor column from a per-row Python function."""
    return apply_udf(flights(spark, data_dir), load_factor_function(), "double", ["passengers", "seats"], "load_factor")


def table_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, name, type, nullability and null counts of every column
    of the three tables."""
    return schema_profiles(
        {
            FLIGHTS: flights(spark, data_dir),
            AIRPORT_CODES: airport_codes(spark, data_dir),
            BABY_NAMES: baby_names(spark, data_dir),
        }
    )


_FLIGHT_COLUMNS = [
    ("origin_airport_code", "string"), ("destination_airport_code", "string"), ("origin_city", "string"),
    ("destination_city", "string"), ("passengers", "bigint"), ("seats", "bigint"), ("flights", "bigint"),
    ("distance", "double"), ("origin_population", "bigint"), ("destination_population", "bigint"),
    ("flight_year", "bigint"), ("flight_month", "bigint"), ("__index_level_0__", "bigint"),
]
_AIRPORT_COLUMNS = [
    ("ident", "string"), ("type", "string"), ("name", "string"), ("elevation_ft", "double"),
    ("continent", "string"), ("iso_country", "string"), ("iso_region", "string"), ("municipality", "string"),
    ("gps_code", "string"), ("iata_code", "string"), ("local_code", "string"), ("coordinates", "string"),
]
_BABY_NAME_COLUMNS = [("state", "string"), ("sex", "string"), ("year", "int"), ("name", "string"), ("count", "int")]


def _profile_sql(table: str, columns: list[tuple[str, str]]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, CAST({i} AS INTEGER) AS position, '{name}' AS column_name, "
        f"'{kind}' AS data_type, true AS nullable, count(*) AS row_count, count(\"{name}\") AS non_null_count, "
        f"count(*) - count(\"{name}\") AS null_count FROM {table}"
        for i, (name, kind) in enumerate(columns, start=1)
    )


TABLE_SCHEMA_PROFILE_SQL = "\nUNION ALL\n".join(
    [
        _profile_sql("flights", _FLIGHT_COLUMNS),
        _profile_sql("airport_codes", _AIRPORT_COLUMNS),
        _profile_sql("baby_names", _BABY_NAME_COLUMNS),
    ]
)

FLIGHTS_EXACT_DEDUP_SQL = "SELECT *, count(*) AS copies FROM flights GROUP BY ALL"

FLIGHT_LOAD_FACTOR_UDF_SQL = """
SELECT *, CASE WHEN seats <> 0 THEN CAST(passengers AS DOUBLE) / CAST(seats AS DOUBLE) END AS load_factor
FROM flights
"""

FLIGHTS_VALIDATION_QUARANTINE_SQL = """
SELECT * FROM (
  SELECT *,
    CASE
      WHEN origin_airport_code IS NULL OR trim(origin_airport_code) = ''
        OR destination_airport_code IS NULL OR trim(destination_airport_code) = '' THEN 'missing_code'
      WHEN flight_year IS NULL OR flight_month IS NULL OR flight_month NOT BETWEEN 1 AND 12 THEN 'bad_period'
      WHEN passengers IS NULL THEN 'missing_passengers'
      WHEN passengers < 0 OR seats < 0 OR flights < 0 THEN 'negative'
      WHEN passengers > seats THEN 'over_capacity'
    END AS reason
  FROM flights)
WHERE reason IS NOT NULL
"""

BABY_NAMES_VALIDATION_QUARANTINE_SQL = """
SELECT * FROM (
  SELECT *,
    CASE
      WHEN sex IS NULL THEN 'missing_sex'
      WHEN upper(trim(sex)) NOT IN ('F', 'M') THEN 'bad_sex'
      WHEN state IS NULL THEN 'missing_state'
      WHEN name IS NULL OR trim(name) = '' THEN 'missing_name'
      WHEN year IS NULL THEN 'missing_year'
    END AS reason
  FROM baby_names)
WHERE reason IS NOT NULL
"""
