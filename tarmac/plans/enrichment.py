"""Adding airport details to flights, and auditing the airport key.

The airport dimension is joined once per role (origin, then destination)
with a left outer join on exact code equality. It is broadcast after its
size has been checked, so the fact table streams through both joins in one
stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.joins import enrich, enrich_roles, join_audit, join_left_on
from tarmac.plans.tables import ENRICH_DROP, ENRICH_RENAME, ROLES, airport_codes, flights
from tarmac.sources.storage import output_folder
from tarmac.sources.tables import write_table


def enrich_flights(fact: DataFrame, airports: DataFrame) -> DataFrame:
    """The 26-column enriched flights table: flights columns without the
    bookkeeping index, then seven origin and seven destination attributes."""
    return enrich_roles(fact, airports, ROLES, "iata_code", ENRICH_DROP, ENRICH_RENAME)


def join_origin_airport_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights left-joined to airport_codes on the origin code, all 25 columns."""
    return join_left_on(flights(spark, data_dir), airport_codes(spark, data_dir), "origin_airport_code", "iata_code")


def enrich_origin_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights with the seven origin airport attributes (19 columns)."""
    return enrich(
        flights(spark, data_dir), airport_codes(spark, data_dir), "origin_airport_code", "iata_code",
        "origin_", ENRICH_DROP, ENRICH_RENAME,
    )


def enrich_destination_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights with the seven destination airport attributes (19 columns)."""
    return enrich(
        flights(spark, data_dir), airport_codes(spark, data_dir), "destination_airport_code", "iata_code",
        "destination_", ENRICH_DROP, ENRICH_RENAME,
    )


def enrich_flights_with_airports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the enriched flights table and return it as written."""
    path = out_dir or output_folder(spark, "enriched_flights")
    fact = flights(spark, data_dir)
    write_table(enrich_flights(fact, airport_codes(spark, data_dir)), path)
    return spark.read.parquet(path)


def enrichment_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in and out of each role's join, unmatched, null-key and
    multiplied rows, from per-key counts rather than the joins themselves."""
    roles = {"origin_airport_code": "origin", "destination_airport_code": "destination"}
    return join_audit(flights(spark, data_dir), airport_codes(spark, data_dir), roles, "iata_code")


def unmatched_airport_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes used by flights, per role, that no airport row holds exactly,
    with the rows and passengers they carry."""
    f = flights(spark, data_dir)
    roles = F.explode(
        F.array(
            F.struct(F.lit("origin").alias("role"), F.col("origin_airport_code").alias("code")),
            F.struct(F.lit("destination").alias("role"), F.col("destination_airport_code").alias("code")),
        )
    )
    used = (
        f.select(roles.alias("r"), "passengers")
        .select("r.role", "r.code", "passengers")
        .where(F.col("code").isNotNull())
        .groupBy("role", "code")
        .agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("passengers"), F.lit(0)).alias("passengers"))
    )
    known = airport_codes(spark, data_dir).select(F.col("iata_code").alias("code")).where(F.col("code").isNotNull())
    return used.join(known, "code", "left_anti").select("role", "code", "rows", "passengers")


def duplicate_iata_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes held by two or more airport rows, with their idents (ascending)
    and types in the same order.

    Rows are counted per code first (combined map-side); only rows of codes
    that repeat are then gathered into lists.
    """
    a = airport_codes(spark, data_dir).where(F.col("iata_code").isNotNull())
    repeated = a.groupBy("iata_code").agg(F.count(F.lit(1)).alias("airport_rows")).where("airport_rows >= 2")
    rows = a.join(repeated, "iata_code", "left_semi")
    listed = rows.groupBy("iata_code").agg(F.sort_array(F.collect_list(F.struct("ident", "type"))).alias("_s"))
    return listed.join(repeated, "iata_code").select(
        "iata_code",
        "airport_rows",
        F.col("_s.ident").alias("idents"),
        F.col("_s.type").alias("types"),
    )


def unmatched_code_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unmatched codes with the airport code they most likely mean.

    For every role and non-null code that matches no iata_code exactly,
    repaired_code is the iata_code equal to the code trimmed and
    upper-cased, when exactly one airport row holds it; otherwise null.
    rows counts the flights rows carrying the code in that role.
    """
    unmatched = unmatched_airport_codes(spark, data_dir)
    held = (
        airport_codes(spark, data_dir)
        .where(F.col("iata_code").isNotNull())
        .groupBy("iata_code")
        .agg(F.count(F.lit(1)).alias("_holders"))
        .where(F.col("_holders") == 1)
        .select(F.col("iata_code").alias("repaired_code"))
    )
    candidate = unmatched.withColumn("_candidate", F.upper(F.trim(F.col("code"))))
    joined = candidate.join(held, candidate["_candidate"] == held["repaired_code"], "left")
    return joined.select("role", "code", "repaired_code", "rows")


_AIRPORT_ATTRS = [
    ("type", "airport_type"),
    ("name", "airport_name"),
    ("elevation_ft", "airport_elevation_ft"),
    ("iso_region", "airport_region"),
    ("municipality", "airport_municipality"),
    ("gps_code", "airport_gps_code"),
    ("coordinates", "airport_coordinates"),
]
_FLIGHT_COLS = (
    "f.origin_airport_code, f.destination_airport_code, f.origin_city, f.destination_city, "
    "f.passengers, f.seats, f.flights, f.distance, f.origin_population, f.destination_population, "
    "f.flight_year, f.flight_month"
)


def _attrs(alias: str, prefix: str) -> str:
    return ", ".join(f"{alias}.{src} AS {prefix}{dst}" for src, dst in _AIRPORT_ATTRS)


JOIN_ORIGIN_AIRPORT_RAW_SQL = """
SELECT f.*, a.*
FROM flights f LEFT JOIN airport_codes a ON f.origin_airport_code = a.iata_code
"""

ENRICH_ORIGIN_ROLE_SQL = f"""
SELECT {_FLIGHT_COLS}, {_attrs('o', 'origin_')}
FROM flights f LEFT JOIN airport_codes o ON f.origin_airport_code = o.iata_code
"""

ENRICH_DESTINATION_ROLE_SQL = f"""
SELECT {_FLIGHT_COLS}, {_attrs('d', 'destination_')}
FROM flights f LEFT JOIN airport_codes d ON f.destination_airport_code = d.iata_code
"""

ENRICHED_FLIGHTS_SQL = f"""
SELECT {_FLIGHT_COLS}, {_attrs('o', 'origin_')}, {_attrs('d', 'destination_')}
FROM flights f
LEFT JOIN airport_codes o ON f.origin_airport_code = o.iata_code
LEFT JOIN airport_codes d ON f.destination_airport_code = d.iata_code
"""

ENRICHMENT_JOIN_AUDIT_SQL = """
WITH m AS (SELECT iata_code, count(*) AS k FROM airport_codes WHERE iata_code IS NOT NULL GROUP BY 1),
r AS (
  SELECT 'origin' AS role, origin_airport_code AS code FROM flights
  UNION ALL
  SELECT 'destination', destination_airport_code FROM flights)
SELECT role,
       count(*) AS rows_in,
       CAST(sum(greatest(coalesce(m.k, 0), 1)) AS BIGINT) AS rows_out,
       count(*) FILTER (WHERE m.k IS NULL) AS unmatched_rows,
       count(*) FILTER (WHERE r.code IS NULL) AS null_key_rows,
       count(*) FILTER (WHERE m.k >= 2) AS multiplied_rows
FROM r LEFT JOIN m ON r.code = m.iata_code
GROUP BY role
"""

UNMATCHED_AIRPORT_CODES_SQL = """
WITH r AS (
  SELECT 'origin' AS role, origin_airport_code AS code, passengers FROM flights
  UNION ALL
  SELECT 'destination', destination_airport_code, passengers FROM flights)
SELECT role, code, count(*) AS rows, CAST(coalesce(sum(passengers), 0) AS BIGINT) AS passengers
FROM r
WHERE code IS NOT NULL AND code NOT IN (SELECT iata_code FROM airport_codes WHERE iata_code IS NOT NULL)
GROUP BY role, code
"""

DUPLICATE_IATA_CODES_SQL = """
SELECT iata_code, count(*) AS airport_rows,
       list(ident ORDER BY ident, type) AS idents,
       list(type ORDER BY ident, type) AS types
FROM airport_codes
WHERE iata_code IS NOT NULL
GROUP BY iata_code
HAVING count(*) >= 2
"""

UNMATCHED_CODE_REPAIRS_SQL = """
WITH r AS (
  SELECT 'origin' AS role, origin_airport_code AS code FROM flights
  UNION ALL
  SELECT 'destination', destination_airport_code FROM flights),
u AS (
  SELECT role, code, count(*) AS rows FROM r
  WHERE code IS NOT NULL AND code NOT IN (SELECT iata_code FROM airport_codes WHERE iata_code IS NOT NULL)
  GROUP BY 1, 2),
h AS (SELECT iata_code FROM airport_codes WHERE iata_code IS NOT NULL GROUP BY 1 HAVING count(*) = 1)
SELECT u.role, u.code, h.iata_code AS repaired_code, u.rows
FROM u LEFT JOIN h ON upper(trim(u.code)) = h.iata_code
"""
