"""Coordinates text to numbers, and checks that use the numbers.

Parsing is native Spark (split, size, trim, a regex guard and a cast), so
it runs in generated code with no Python worker; a text that does not hold
exactly two decimal numbers gives null instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.scalars import haversine_miles, latitude, longitude, split_pieces
from tarmac.operators.columns import derive_columns, keep_columns
from tarmac.operators.joins import broadcast_if_small, enrich_roles
from tarmac.operators.quality import write_checked
from tarmac.plans.tables import ENRICH_DROP, ENRICH_RENAME, ROLES, airport_codes, flights
from tarmac.sources.storage import output_folder
from tarmac.sources.tables import write_table


def add_coordinates(
    df: DataFrame,
    prefixes: Sequence[str] = ("destination_airport_", "origin_airport_"),
    order: str = "lat_lon",
) -> DataFrame:
    """Append ``<prefix>longitude`` then ``<prefix>latitude`` for each prefix,
    parsed from ``<prefix>coordinates``.

    ``order`` says which number comes first in the text: 'lat_lon' (the
    default) or 'lon_lat'.
    """
    if order not in ("lat_lon", "lon_lat"):
        raise ValueError("order must be 'lat_lon' or 'lon_lat'")
    new = {}
    for prefix in prefixes:
        text = F.col(f"{prefix}coordinates")
        first, second = latitude(text), longitude(text)
        lat, lon = (first, second) if order == "lat_lon" else (second, first)
        new[f"{prefix}longitude"] = lon
        new[f"{prefix}latitude"] = lat
    return derive_columns(df, new)


def parse_airport_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latitude and longitude of every airport row."""
    a = airport_codes(spark, data_dir)
    return a.select(
        "ident", "iata_code", "coordinates",
        latitude("coordinates").alias("latitude"), longitude("coordinates").alias("longitude"),
    )


def coordinate_parse_rejects(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write airports with parsed coordinates and those without as two tables;
    return the latter, with the reason: 'null' text, wrong number of 'pieces',
    or a piece that is no 'number'."""
    a = airport_codes(spark, data_dir)
    pieces = F.size(split_pieces("coordinates"))
    failed = latitude("coordinates").isNull() | longitude("coordinates").isNull()
    checks = [("null", F.col("coordinates").isNull()), ("pieces", pieces != 2), ("number", failed)]
    kept = keep_columns(a, ["ident", "iata_code", "coordinates"])
    _, rejected = write_checked(kept, checks, out_dir or output_folder(spark, "coordinates_checked"))
    count = F.when(F.col("coordinates").isNotNull(), pieces).cast("int")
    return rejected.select("ident", "iata_code", "coordinates", "reason", count.alias("pieces"))


def enrich_with_coordinates(fact: DataFrame, airports: DataFrame, order: str = "lat_lon") -> DataFrame:
    """The enriched flights table with numeric coordinates for both roles:
    the 26 enriched columns, then destination longitude and latitude, then
    origin longitude and latitude.

    Coordinates are parsed once per airport row, before the join, and ride
    along as two more airport attributes; the result equals
    ``add_coordinates`` applied to the enriched table.
    """
    if order not in ("lat_lon", "lon_lat"):
        raise ValueError("order must be 'lat_lon' or 'lon_lat'")
    first, second = latitude("coordinates"), longitude("coordinates")
    lat, lon = (first, second) if order == "lat_lon" else (second, first)
    located = derive_columns(airports, {"_latitude": lat, "_longitude": lon})
    rename = {**ENRICH_RENAME, "_latitude": "airport_latitude", "_longitude": "airport_longitude"}
    enriched = enrich_roles(fact, located, ROLES, "iata_code", ENRICH_DROP, rename)
    numbers = [
        f"{prefix}airport_{axis}" for prefix in ("destination_", "origin_") for axis in ("longitude", "latitude")
    ]
    return enriched.select(*[c for c in enriched.columns if c not in numbers], *numbers)


def add_airport_coordinates(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the enriched flights table with numeric coordinates for both
    roles (30 columns) and return it as written."""
    fact = flights(spark, data_dir)
    path = out_dir or output_folder(spark, "flights_with_coordinates")
    write_table(enrich_with_coordinates(fact, airport_codes(spark, data_dir)), path)
    return spark.read.parquet(path)


def route_distance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported route distances beside the great-circle distance between
    the two airports, for routes whose codes both resolve to one airport
    row with parseable coordinates."""
    routes = (
        flights(spark, data_dir)
        .where(F.col("origin_airport_code").isNotNull() & F.col("destination_airport_code").isNotNull())
        .groupBy("origin_airport_code", "destination_airport_code")
        .agg(F.min("distance").alias("min_reported"), F.max("distance").alias("max_reported"))
    )
    located = (
        airport_codes(spark, data_dir)
        .where(F.col("iata_code").isNotNull())
        .groupBy("iata_code")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.first(latitude("coordinates")).alias("lat"),
            F.first(longitude("coordinates")).alias("lon"),
        )
        .where((F.col("_rows") == 1) & F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .select("iata_code", "lat", "lon")
    )
    located = broadcast_if_small(located)
    o = located.select(F.col("iata_code").alias("origin_airport_code"), F.col("lat").alias("olat"), F.col("lon").alias("olon"))
    d = located.select(F.col("iata_code").alias("destination_airport_code"), F.col("lat").alias("dlat"), F.col("lon").alias("dlon"))
    joined = routes.join(o, "origin_airport_code").join(d, "destination_airport_code")
    gc = haversine_miles("olat", "olon", "dlat", "dlon")
    return joined.select(
        "origin_airport_code", "destination_airport_code", gc.alias("great_circle_miles"),
        "min_reported", "max_reported",
    ).withColumn(
        "relative_gap",
        F.try_divide(F.col("max_reported") - F.col("great_circle_miles"), F.col("great_circle_miles")),
    )


# SQL form of the parse of one coordinates piece, with the same decimal-number guard.
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _piece_sql(text: str, i: int) -> str:
    piece = f"trim(string_split({text}, ',')[{i}])"
    return (
        f"CASE WHEN len(string_split({text}, ',')) = 2 AND regexp_full_match({piece}, '{_NUMBER}') "
        f"THEN CAST({piece} AS DOUBLE) END"
    )


PARSE_AIRPORT_COORDINATES_SQL = f"""
SELECT ident, iata_code, coordinates, {_piece_sql('coordinates', 1)} AS latitude,
       {_piece_sql('coordinates', 2)} AS longitude
FROM airport_codes
"""

COORDINATE_PARSE_REJECTS_SQL = f"""
SELECT ident, iata_code, coordinates,
       CASE WHEN coordinates IS NULL THEN 'null'
            WHEN len(string_split(coordinates, ',')) <> 2 THEN 'pieces' ELSE 'number' END AS reason,
       CAST(len(string_split(coordinates, ',')) AS INTEGER) AS pieces
FROM airport_codes
WHERE ({_piece_sql('coordinates', 1)}) IS NULL OR ({_piece_sql('coordinates', 2)}) IS NULL
"""

ADD_AIRPORT_COORDINATES_SQL = f"""
SELECT *,
       {_piece_sql('destination_airport_coordinates', 2)} AS destination_airport_longitude,
       {_piece_sql('destination_airport_coordinates', 1)} AS destination_airport_latitude,
       {_piece_sql('origin_airport_coordinates', 2)} AS origin_airport_longitude,
       {_piece_sql('origin_airport_coordinates', 1)} AS origin_airport_latitude
FROM (
  SELECT f.origin_airport_code, f.destination_airport_code, f.origin_city, f.destination_city, f.passengers,
         f.seats, f.flights, f.distance, f.origin_population, f.destination_population, f.flight_year,
         f.flight_month,
         o.type AS origin_airport_type, o.name AS origin_airport_name, o.elevation_ft AS origin_airport_elevation_ft,
         o.iso_region AS origin_airport_region, o.municipality AS origin_airport_municipality,
         o.gps_code AS origin_airport_gps_code, o.coordinates AS origin_airport_coordinates,
         d.type AS destination_airport_type, d.name AS destination_airport_name,
         d.elevation_ft AS destination_airport_elevation_ft, d.iso_region AS destination_airport_region,
         d.municipality AS destination_airport_municipality, d.gps_code AS destination_airport_gps_code,
         d.coordinates AS destination_airport_coordinates
  FROM flights f
  LEFT JOIN airport_codes o ON f.origin_airport_code = o.iata_code
  LEFT JOIN airport_codes d ON f.destination_airport_code = d.iata_code)
"""

ROUTE_DISTANCE_CHECK_SQL = f"""
WITH r AS (
  SELECT origin_airport_code, destination_airport_code, min(distance) AS min_reported, max(distance) AS max_reported
  FROM flights
  WHERE origin_airport_code IS NOT NULL AND destination_airport_code IS NOT NULL
  GROUP BY 1, 2),
a AS (
  SELECT iata_code, any_value(lat) AS lat, any_value(lon) AS lon
  FROM (SELECT iata_code, {_piece_sql('coordinates', 1)} AS lat, {_piece_sql('coordinates', 2)} AS lon
        FROM airport_codes WHERE iata_code IS NOT NULL)
  GROUP BY 1
  HAVING count(*) = 1 AND any_value(lat) IS NOT NULL AND any_value(lon) IS NOT NULL),
g AS (
  SELECT r.*,
         2 * 3958.8 * asin(sqrt(
           pow(sin((radians(d.lat) - radians(o.lat)) / 2), 2)
           + cos(radians(o.lat)) * cos(radians(d.lat)) * pow(sin((radians(d.lon) - radians(o.lon)) / 2), 2)))
           AS great_circle_miles
  FROM r
  JOIN a o ON r.origin_airport_code = o.iata_code
  JOIN a d ON r.destination_airport_code = d.iata_code)
SELECT origin_airport_code, destination_airport_code, great_circle_miles, min_reported, max_reported,
       CASE WHEN great_circle_miles <> 0 THEN (max_reported - great_circle_miles) / great_circle_miles END
         AS relative_gap
FROM g
"""
