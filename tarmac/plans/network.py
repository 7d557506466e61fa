"""The airports of a year as a network: importance and connections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.graphs import importance, two_leg_paths
from tarmac.plans.tables import REPORT_YEAR, flights
from tarmac.sources.storage import checkpoint_root

ORIGIN, DESTINATION = "origin_airport_code", "destination_airport_code"


def _year_legs(spark: SparkSession, data_dir: str, year: int) -> DataFrame:
    """A year's flights rows with passengers and both codes."""
    checkpoint_root(spark)
    named = F.col(ORIGIN).isNotNull() & F.col(DESTINATION).isNotNull()
    return flights(spark, data_dir).where((F.col("flight_year") == year) & named & (F.col("passengers") > 0))


def airport_network_score(spark: SparkSession, data_dir: str, year: int = REPORT_YEAR) -> DataFrame:
    """Each airport's importance in the passenger network of a year: traffic from
    important airports counts more. Scores sum to 1."""
    links = _year_legs(spark, data_dir, year).groupBy(ORIGIN, DESTINATION).agg(F.sum("passengers").alias("weight")).checkpoint()
    scores = importance(links, ORIGIN, DESTINATION, "weight")
    inbound = links.groupBy(F.col(DESTINATION).alias("node")).agg(F.sum("weight").alias("inbound"))
    return scores.join(inbound, "node", "left").select(
        F.col("node").alias("airport_code"),
        F.coalesce("inbound", F.lit(0)).cast("bigint").alias("inbound_passengers"),
        "score",
    )


def one_stop_connections(spark: SparkSession, data_dir: str, year: int = REPORT_YEAR) -> DataFrame:
    """The shortest connection with one stop for every pair of airports without a
    direct route in a year, and the number of airports it could go over."""
    legs = _year_legs(spark, data_dir, year).where((F.col("distance") > 0) & (F.col(ORIGIN) != F.col(DESTINATION)))
    routes = legs.groupBy(ORIGIN, DESTINATION).agg(F.min("distance").alias("miles")).checkpoint()
    return two_leg_paths(routes, ORIGIN, DESTINATION, "miles").select(
        ORIGIN, DESTINATION, F.col("via").alias("via_airport_code"), F.col("total").alias("total_miles"), "options"
    )


ONE_STOP_CONNECTIONS_SQL = """
WITH r AS (
  SELECT origin_airport_code AS o, destination_airport_code AS d, min(distance) AS miles
  FROM flights WHERE flight_year = 2008 AND passengers > 0 AND distance > 0 AND origin_airport_code <> destination_airport_code
  GROUP BY 1, 2),
p AS (SELECT a.o, b.d, a.d AS via, a.miles + b.miles AS miles FROM r a JOIN r b ON a.d = b.o WHERE a.o <> b.d)
SELECT o AS origin_airport_code, d AS destination_airport_code, first(via ORDER BY miles, via) AS via_airport_code,
       min(miles) AS total_miles, count(*) AS options
FROM p WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.o = p.o AND r.d = p.d) GROUP BY 1, 2
"""
