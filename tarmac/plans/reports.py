"""Ranked traffic reports.

``top_k_report`` answers the headline question, the ten busiest
destination airports of a year, in one pass: filter, one aggregate for sum,
row count and mean, a distributed top-k, a rank over at most k rows, and a
name lookup against an airport table cut to those k codes. Ties are broken
by ascending code with the null code last, so the result is deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.scalars import daily_rate, ratio
from tarmac.operators.columns import quoted, rename_columns, select_columns
from tarmac.operators.joins import broadcast_if_small, enrich_roles
from tarmac.operators.ranking import rank_rows, top_k, top_k_per_group
from tarmac.plans.tables import ENRICH_DROP, ENRICH_RENAME, REPORT_YEAR, ROLES, airport_codes, flights


def top_k_report(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    dim_key: str = "iata_code",
    name: str = "name",
    measure: str = "passengers",
    mean_of: str = "flights",
    where: Column | None = None,
    k: int = 10,
    days: int = 365,
    partition: Sequence[str] = (),
    direction: str = "inbound",
) -> DataFrame:
    """Top ``k`` values of ``key`` by summed ``measure``, with rank and name.

    Columns: the ``partition`` columns, rank, name, iata_code,
    total_<direction>_passengers (sum of non-null values),
    total_<direction>_flights (row count, not a sum of the flights column),
    average_daily_passengers (total / days), average_<direction>_flights
    (mean of non-null ``mean_of``). A code held by two dimension rows gives
    two rows of equal rank; the null code keeps its true measures and gets
    a null name.
    """
    rows = fact if where is None else fact.where(where)
    grouped = rows.groupBy(*partition, key).agg(
        F.sum(measure).alias("_total"),
        F.count(F.lit(1)).alias("_rows"),
        F.avg(mean_of).alias("_mean"),
    )
    return rank_and_name(grouped, dim, key, dim_key, name, k, days, partition, direction)


def rank_and_name(
    grouped: DataFrame,
    dim: DataFrame,
    key: str,
    dim_key: str = "iata_code",
    name: str = "name",
    k: int = 10,
    days: int = 365,
    partition: Sequence[str] = (),
    direction: str = "inbound",
) -> DataFrame:
    """The ranking half of ``top_k_report`` on measures already grouped by
    ``partition`` and ``key`` into ``_total``, ``_rows`` and ``_mean``."""
    order = [F.col("_total").desc_nulls_last(), F.col(key).asc_nulls_last()]
    if partition:
        ranked = top_k_per_group(grouped, partition, order, k)
    else:
        ranked = rank_rows(top_k(grouped, order, k), order)
    names = dim.where(quoted(dim_key).isNotNull()).select(quoted(dim_key).alias("_name_key"), quoted(name))
    named = ranked.join(broadcast_if_small(names), ranked[key] == names["_name_key"], "left")
    return named.select(
        *partition,
        "rank",
        F.col(name).alias("name"),
        F.col(key).alias("iata_code"),
        F.col("_total").alias(f"total_{direction}_passengers"),
        F.col("_rows").alias(f"total_{direction}_flights"),
        daily_rate("_total", days).alias("average_daily_passengers"),
        F.col("_mean").alias(f"average_{direction}_flights"),
    ).orderBy(*partition, "rank", F.col("name").asc_nulls_last())


def top_destination_airports_report(spark: SparkSession, data_dir: str, year: int = REPORT_YEAR) -> DataFrame:
    """The ten destination airports with the most inbound passengers in ``year``."""
    f = flights(spark, data_dir)
    return top_k_report(
        f, airport_codes(spark, data_dir), "destination_airport_code", where=F.col("flight_year") == year
    )


# Display headers of the destination report, in column order.
DISPLAY_HEADERS = {
    "rank": "Rank (1-10)",
    "name": "Name",
    "iata_code": "IATA code",
    "total_inbound_passengers": "Total Inbound Passengers",
    "total_inbound_flights": "Total Inbound Flights",
    "average_daily_passengers": "Average Daily Passengers",
    "average_inbound_flights": "Average Inbound Flights",
}


def top_destination_airports_display(spark: SparkSession, data_dir: str, year: int = REPORT_YEAR) -> DataFrame:
    """The destination report under its display headers, sorted by rank."""
    report = top_destination_airports_report(spark, data_dir, year)
    return select_columns(rename_columns(report, DISPLAY_HEADERS), list(DISPLAY_HEADERS.values()))


def top_origin_airports_report(spark: SparkSession, data_dir: str, year: int = REPORT_YEAR) -> DataFrame:
    """The ten origin airports with the most outbound passengers in ``year``."""
    f = flights(spark, data_dir)
    return top_k_report(
        f, airport_codes(spark, data_dir), "origin_airport_code", where=F.col("flight_year") == year,
        direction="outbound",
    )


def top_destinations_each_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The destination report for every year at once, ranked within the year."""
    f = flights(spark, data_dir)
    return top_k_report(
        f, airport_codes(spark, data_dir), "destination_airport_code",
        where=F.col("flight_year").isNotNull(), partition=["flight_year"],
    )


def top_destinations_after_enrichment(spark: SparkSession, data_dir: str, year: int = REPORT_YEAR) -> DataFrame:
    """The destination report computed on the enriched table, as an aggregate
    over the joined rows does: a code held by two airport rows counts its
    flights twice."""
    airports = airport_codes(spark, data_dir)
    routes = flights(spark, data_dir).where(F.col("flight_year") == year).groupBy(*ROLES).agg(
        F.sum("passengers").alias("_total"),
        F.count(F.lit(1)).alias("_rows"),
        F.sum("flights").alias("_sum"),
        F.count("flights").alias("_known"),
    )
    enriched = enrich_roles(routes, airports, ROLES, "iata_code", ENRICH_DROP, ENRICH_RENAME)
    grouped = enriched.groupBy("destination_airport_code").agg(
        F.sum("_total").alias("_total"),
        F.sum("_rows").alias("_rows"),
        ratio(F.sum("_sum"), F.sum("_known")).alias("_mean"),
    )
    return rank_and_name(grouped, airports, "destination_airport_code")


def top_destination_detail_rows(spark: SparkSession, data_dir: str, year: int = REPORT_YEAR, k: int = 10) -> DataFrame:
    """Every ``year`` row of the ``k`` busiest destination codes, each with
    its code's passenger total."""
    from tarmac.operators.joins import top_k_detail

    f = flights(spark, data_dir).where(F.col("flight_year") == year)
    return top_k_detail(f, "destination_airport_code", "passengers", k, "total_passengers")


def busiest_routes_report(spark: SparkSession, data_dir: str, year: int = REPORT_YEAR, k: int = 10) -> DataFrame:
    """The ``k`` ordered origin-destination pairs with the most passengers in
    ``year``, with seats, row count and load factor."""
    f = flights(spark, data_dir).where(F.col("flight_year") == year)
    routes = f.groupBy("origin_airport_code", "destination_airport_code").agg(
        F.sum("passengers").alias("passengers"),
        F.sum("seats").alias("seats"),
        F.count(F.lit(1)).alias("row_count"),
    )
    order = [
        F.col("passengers").desc_nulls_last(),
        F.col("origin_airport_code").asc_nulls_last(),
        F.col("destination_airport_code").asc_nulls_last(),
    ]
    ranked = rank_rows(top_k(routes, order, k), order)
    return ranked.select(
        "rank", "origin_airport_code", "destination_airport_code", "passengers", "seats", "row_count",
        ratio("passengers", "seats").alias("load_factor"),
    ).orderBy("rank")


def top_destination_cities_report(spark: SparkSession, data_dir: str, year: int = REPORT_YEAR, k: int = 10) -> DataFrame:
    """The ``k`` destination metro areas with the most inbound passengers in
    ``year``; several airports can serve one city.

    Columns: rank, destination_city (as stored, null one group),
    total_inbound_passengers (sum of non-null passengers),
    total_inbound_flights (row count), airports (distinct non-null
    destination codes), average_daily_passengers (total / 365). Ties go to
    the ascending city, null last.
    """
    f = flights(spark, data_dir).where(F.col("flight_year") == year)
    cities = f.groupBy("destination_city").agg(
        F.sum("passengers").alias("total_inbound_passengers"),
        F.count(F.lit(1)).alias("total_inbound_flights"),
        F.countDistinct("destination_airport_code").alias("airports"),
    )
    order = [F.col("total_inbound_passengers").desc_nulls_last(), F.col("destination_city").asc_nulls_last()]
    ranked = rank_rows(top_k(cities, order, k), order)
    return ranked.select(
        "rank", "destination_city", "total_inbound_passengers", "total_inbound_flights", "airports",
        daily_rate("total_inbound_passengers").alias("average_daily_passengers"),
    ).orderBy("rank")


def _enriched_routes(fact: DataFrame, airports: DataFrame) -> DataFrame:
    """Passengers and rows per route and year, with airport details.

    The fact table is grouped before it meets the airports, so what is joined
    has a row per route and year. A code that several airports hold multiplies
    these rows just as it multiplies flights.
    """
    routes = fact.groupBy(*ROLES, "flight_year").agg(
        F.sum("passengers").alias("passengers"), F.count(F.lit(1)).alias("row_count")
    )
    return enrich_roles(routes, airports, ROLES, "iata_code", ENRICH_DROP, ENRICH_RENAME)


def destination_region_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inbound passengers and rows per destination region and year, as over
    the enriched table."""
    enriched = _enriched_routes(flights(spark, data_dir), airport_codes(spark, data_dir))
    return enriched.groupBy("destination_airport_region", "flight_year").agg(
        F.sum("passengers").alias("passengers"), F.sum("row_count").alias("row_count")
    )


def airport_type_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inbound passengers, rows and distinct airports by destination airport
    type over all years, as over the enriched table."""
    enriched = _enriched_routes(flights(spark, data_dir), airport_codes(spark, data_dir))
    return enriched.groupBy("destination_airport_type").agg(
        F.sum("passengers").alias("passengers"),
        F.sum("row_count").alias("row_count"),
        F.countDistinct("destination_airport_code").alias("airports"),
    )


def region_top_airports(spark: SparkSession, data_dir: str, year: int = REPORT_YEAR, k: int = 3) -> DataFrame:
    """The ``k`` busiest destination airports of each region in ``year``."""
    fact = flights(spark, data_dir).where(F.col("flight_year") == year)
    per_airport = (
        _enriched_routes(fact, airport_codes(spark, data_dir)).where(F.col("destination_airport_region").isNotNull())
        .groupBy("destination_airport_region", "destination_airport_code")
        .agg(F.sum("passengers").alias("passengers"))
    )
    order = [F.col("passengers").desc_nulls_last(), F.col("destination_airport_code").asc_nulls_last()]
    top = top_k_per_group(per_airport, ["destination_airport_region"], order, k)
    return top.select("destination_airport_region", "rank", "destination_airport_code", "passengers")


def _report_sql(key: str, direction: str, year_filter: str, source: str = "flights", per_year: bool = False) -> str:
    part = "flight_year, " if per_year else ""
    over = "PARTITION BY flight_year " if per_year else ""
    return f"""
WITH g AS (
  SELECT {part}{key} AS code, CAST(sum(passengers) AS BIGINT) AS total, count(*) AS n, avg(flights) AS mean
  FROM {source} WHERE {year_filter} GROUP BY ALL),
r AS (
  SELECT *, CAST(row_number() OVER ({over}ORDER BY total DESC NULLS LAST, code ASC NULLS LAST) AS INTEGER) AS rank
  FROM g)
SELECT {part}r.rank, a.name, r.code AS iata_code,
       r.total AS total_{direction}_passengers, r.n AS total_{direction}_flights,
       CAST(r.total AS DOUBLE) / 365 AS average_daily_passengers, r.mean AS average_{direction}_flights
FROM r LEFT JOIN airport_codes a ON r.code = a.iata_code
WHERE r.rank <= 10
"""


TOP_DESTINATION_AIRPORTS_REPORT_SQL = _report_sql("destination_airport_code", "inbound", "flight_year = 2008")

TOP_DESTINATION_AIRPORTS_DISPLAY_SQL = f"""
SELECT rank AS "Rank (1-10)", name AS "Name", iata_code AS "IATA code",
       total_inbound_passengers AS "Total Inbound Passengers", total_inbound_flights AS "Total Inbound Flights",
       average_daily_passengers AS "Average Daily Passengers", average_inbound_flights AS "Average Inbound Flights"
FROM ({TOP_DESTINATION_AIRPORTS_REPORT_SQL})
"""

TOP_ORIGIN_AIRPORTS_REPORT_SQL = _report_sql("origin_airport_code", "outbound", "flight_year = 2008")

TOP_DESTINATIONS_EACH_YEAR_SQL = _report_sql(
    "destination_airport_code", "inbound", "flight_year IS NOT NULL", per_year=True
)

TOP_DESTINATIONS_AFTER_ENRICHMENT_SQL = _report_sql(
    "destination_airport_code", "inbound", "flight_year = 2008",
    source="""(SELECT f.* FROM flights f
   LEFT JOIN airport_codes o ON f.origin_airport_code = o.iata_code
   LEFT JOIN airport_codes d ON f.destination_airport_code = d.iata_code)""",
)

TOP_DESTINATION_DETAIL_ROWS_SQL = """
WITH t AS (
  SELECT destination_airport_code AS code, CAST(sum(passengers) AS BIGINT) AS total_passengers
  FROM flights WHERE flight_year = 2008 GROUP BY 1
  ORDER BY total_passengers DESC NULLS LAST, code ASC NULLS LAST LIMIT 10)
SELECT f.destination_airport_code, f.origin_airport_code, f.origin_city, f.destination_city, f.passengers,
       f.seats, f.flights, f.distance, f.origin_population, f.destination_population, f.flight_year,
       f.flight_month, f.__index_level_0__, t.total_passengers
FROM flights f JOIN t ON f.destination_airport_code IS NOT DISTINCT FROM t.code
WHERE f.flight_year = 2008
"""

BUSIEST_ROUTES_REPORT_SQL = """
WITH g AS (
  SELECT origin_airport_code, destination_airport_code,
         CAST(sum(passengers) AS BIGINT) AS passengers, CAST(sum(seats) AS BIGINT) AS seats, count(*) AS row_count
  FROM flights WHERE flight_year = 2008 GROUP BY 1, 2),
r AS (
  SELECT *, CAST(row_number() OVER (ORDER BY passengers DESC NULLS LAST, origin_airport_code ASC NULLS LAST,
                                    destination_airport_code ASC NULLS LAST) AS INTEGER) AS rank
  FROM g)
SELECT rank, origin_airport_code, destination_airport_code, passengers, seats, row_count,
       CASE WHEN seats <> 0 THEN CAST(passengers AS DOUBLE) / CAST(seats AS DOUBLE) END AS load_factor
FROM r WHERE rank <= 10
"""

TOP_DESTINATION_CITIES_REPORT_SQL = """
WITH g AS (
  SELECT destination_city, CAST(sum(passengers) AS BIGINT) AS total_inbound_passengers,
         count(*) AS total_inbound_flights, count(DISTINCT destination_airport_code) AS airports
  FROM flights WHERE flight_year = 2008 GROUP BY 1),
r AS (
  SELECT *, CAST(row_number() OVER (ORDER BY total_inbound_passengers DESC NULLS LAST,
                                    destination_city ASC NULLS LAST) AS INTEGER) AS rank
  FROM g)
SELECT rank, destination_city, total_inbound_passengers, total_inbound_flights, airports,
       CAST(total_inbound_passengers AS DOUBLE) / 365 AS average_daily_passengers
FROM r WHERE rank <= 10
"""

_ENRICHED_DESTINATION = """
  (SELECT f.*, d.iso_region AS destination_airport_region, d.type AS destination_airport_type
   FROM flights f
   LEFT JOIN airport_codes o ON f.origin_airport_code = o.iata_code
   LEFT JOIN airport_codes d ON f.destination_airport_code = d.iata_code)"""

DESTINATION_REGION_TRAFFIC_SQL = f"""
SELECT destination_airport_region, flight_year, CAST(sum(passengers) AS BIGINT) AS passengers, count(*) AS row_count
FROM {_ENRICHED_DESTINATION}
GROUP BY 1, 2
"""

AIRPORT_TYPE_TRAFFIC_SQL = f"""
SELECT destination_airport_type, CAST(sum(passengers) AS BIGINT) AS passengers, count(*) AS row_count,
       count(DISTINCT destination_airport_code) AS airports
FROM {_ENRICHED_DESTINATION}
GROUP BY 1
"""

REGION_TOP_AIRPORTS_SQL = f"""
WITH g AS (
  SELECT destination_airport_region, destination_airport_code, CAST(sum(passengers) AS BIGINT) AS passengers
  FROM {_ENRICHED_DESTINATION}
  WHERE flight_year = 2008 AND destination_airport_region IS NOT NULL
  GROUP BY 1, 2),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY destination_airport_region
                                    ORDER BY passengers DESC NULLS LAST, destination_airport_code ASC NULLS LAST)
                 AS INTEGER) AS rank
  FROM g)
SELECT destination_airport_region, rank, destination_airport_code, passengers FROM r WHERE rank <= 3
"""
