"""The airport table itself: one row per code, near airports and near names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.scalars import clean_code, latitude, longitude
from tarmac.operators.matching import pairs_within_edits, pairs_within_radius
from tarmac.plans.tables import airport_codes
from tarmac.sources.storage import output_folder
from tarmac.sources.tables import write_table

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def conform_airport_dimension(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write an airport table with one row per code, and the other rows with the
    reason; return the former.

    Codes are compared without outer spaces and case. Of the rows that share one,
    an open airport comes before a closed one, then the smallest ident. Rows
    without a code are rejected as ``no_code``, those not chosen as ``superseded``.
    """
    out = out_dir or output_folder(spark, "airport_dimension")
    table = airport_codes(spark, data_dir)
    coded = table.withColumn("airport_code", clean_code("iata_code"))
    closed = F.coalesce(F.col("type") == "closed", F.lit(False))
    chosen = coded.where(F.col("airport_code").isNotNull()).groupBy("airport_code").agg(F.min(F.struct(closed, "ident")).alias("best"))
    chosen = chosen.select(F.col("airport_code").alias("_code"), F.col("best.ident").alias("_ident"))
    joined = coded.join(chosen, (F.col("airport_code") == F.col("_code")) & (F.col("ident") == F.col("_ident")), "left")
    kept = joined.where(F.col("_code").isNotNull()).select(
        "airport_code", "ident", "type", "name", "elevation_ft", "iso_region", "municipality", "gps_code",
        latitude("coordinates").alias("latitude"), longitude("coordinates").alias("longitude"),
    )
    reason = F.when(F.col("airport_code").isNull(), "no_code").otherwise("superseded")
    rejected = joined.where(F.col("_code").isNull()).select(*table.columns, reason.alias("reason"))
    write_table(rejected, f"{out}/rejected")
    return spark.read.parquet(write_table(kept, f"{out}/airports"))


def airports_within_radius(spark: SparkSession, data_dir: str, radius: float = 50) -> DataFrame:
    """All pairs of airports at most ``radius`` miles apart."""
    placed = airport_codes(spark, data_dir).select(
        "ident", latitude("coordinates").alias("latitude"), longitude("coordinates").alias("longitude")
    )
    near = pairs_within_radius(placed, "ident", "latitude", "longitude", radius)
    return near.withColumnRenamed("other_ident", "nearby_ident")


def airport_name_matches(spark: SparkSession, data_dir: str, edits: int = 2) -> DataFrame:
    """All pairs of airports whose names differ by at most ``edits`` characters,
    outer spaces and the case of A to Z aside."""
    table = airport_codes(spark, data_dir)
    plain = table.select("ident", F.translate(F.trim("name"), CAPITALS, CAPITALS.lower()).alias("plain"))
    pairs = pairs_within_edits(plain, "ident", "plain", edits)
    names = table.select("ident", "name")
    others = names.withColumnsRenamed({"ident": "other_ident", "name": "other_name"})
    return pairs.join(names, "ident").join(others, "other_ident").select("ident", "other_ident", "name", "other_name", "distance")


_CODE = f"nullif(translate(trim(iata_code, ' '), '{CAPITALS.lower()}', '{CAPITALS}'), '')"
_NUMBER = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _part(at: int) -> str:
    piece = f"trim(split_part(coordinates, ',', {at}), ' ')"
    return f"CASE WHEN len(string_split(coordinates, ',')) = 2 AND regexp_matches({piece}, {_NUMBER}) THEN TRY_CAST({piece} AS DOUBLE) END"


CONFORM_AIRPORT_DIMENSION_SQL = f"""
SELECT {_CODE} AS airport_code, ident, type, name, elevation_ft, iso_region, municipality, gps_code,
       {_part(1)} AS latitude, {_part(2)} AS longitude
FROM airport_codes WHERE {_CODE} IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {_CODE} ORDER BY type = 'closed', ident) = 1
"""

AIRPORTS_WITHIN_RADIUS_SQL = f"""
WITH p AS (SELECT ident, radians({_part(1)}) AS lat, radians({_part(2)}) AS lon FROM airport_codes
           WHERE {_part(1)} BETWEEN -90 AND 90 AND {_part(2)} BETWEEN -180 AND 180),
d AS (SELECT a.ident, b.ident AS nearby_ident,
             2 * 3958.8 * asin(least(1, sqrt(sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2))) AS miles
      FROM p a JOIN p b ON a.ident < b.ident)
SELECT * FROM d WHERE miles <= 50
"""

AIRPORT_NAME_MATCHES_SQL = f"""
WITH p AS (SELECT ident, name, translate(trim(name, ' '), '{CAPITALS}', '{CAPITALS.lower()}') AS plain FROM airport_codes)
SELECT a.ident, b.ident AS other_ident, a.name, b.name AS other_name, d AS distance
FROM p a JOIN p b ON a.ident < b.ident AND abs(length(a.plain) - length(b.plain)) <= 2,
LATERAL (SELECT CAST(levenshtein(a.plain, b.plain) AS INTEGER) AS d) WHERE d <= 2
"""
