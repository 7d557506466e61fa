"""The suite's three tables and the names used across jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.sources.tables import read_table

FLIGHTS = "flights"
AIRPORT_CODES = "airport_codes"
BABY_NAMES = "baby_names"
TRAFFIC_FILINGS = "traffic_filings"

# Default reporting year of the top-ten destination report.
REPORT_YEAR = 2008

# Columns removed when airport details are added to flights: the flights
# bookkeeping column and the airport identifiers and codes not carried over.
ENRICH_DROP = ["__index_level_0__", "ident", "local_code", "continent", "iso_country", "iata_code"]

# Airport attributes carried into the enriched table, as the name they take
# after the role prefix ('origin_' or 'destination_'); iso_region loses 'iso_'.
ENRICH_RENAME = {
    "type": "airport_type",
    "name": "airport_name",
    "elevation_ft": "airport_elevation_ft",
    "iso_region": "airport_region",
    "municipality": "airport_municipality",
    "gps_code": "airport_gps_code",
    "coordinates": "airport_coordinates",
}

# Enrichment roles in the order they are joined: flights key -> prefix.
ROLES = {"origin_airport_code": "origin_", "destination_airport_code": "destination_"}


def flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly route records, the fact table."""
    return read_table(spark, data_dir, FLIGHTS)


def airport_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport dimension keyed for flights by ``iata_code``."""
    return read_table(spark, data_dir, AIRPORT_CODES)


def baby_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly given-name counts by state and sex."""
    return read_table(spark, data_dir, BABY_NAMES)


def traffic_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly inbound passengers per airport as carriers filed them."""
    return read_table(spark, data_dir, TRAFFIC_FILINGS)
