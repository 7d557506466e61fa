"""Traffic measures over the flights fact table.

Each job is one grouped aggregate (partial before the shuffle, final after)
over the columns it needs; Parquet scans read only those columns, and year
filters reach the scan as pushed predicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.scalars import daily_rate, ratio
from tarmac.operators.aggregates import group_count, group_mean, group_sum
from tarmac.operators.columns import filter_contains
from tarmac.operators.ranking import global_row_number
from tarmac.plans.tables import REPORT_YEAR, flights

DEST = "destination_airport_code"


def load_flights_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flights table exactly as stored: 13 columns, every row."""
    return flights(spark, data_dir)


def flights_year_contains(spark: SparkSession, data_dir: str, text: str = str(REPORT_YEAR)) -> DataFrame:
    """Flights rows whose year, written as text, contains ``text``."""
    return filter_contains(flights(spark, data_dir), "flight_year", text)


def destination_passenger_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inbound passengers per destination code over all rows."""
    return group_sum(flights(spark, data_dir), [DEST], "passengers", "total_passengers")


def destination_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per destination code (shown as 'Total Inbound Flights' in the destination report)."""
    return group_count(flights(spark, data_dir), [DEST])


def destination_mean_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the flights column per destination code."""
    return group_mean(flights(spark, data_dir), [DEST], "flights", "mean_flights")


def destination_totals_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every destination code by total passengers, numbered 1..n, in order."""
    totals = group_sum(flights(spark, data_dir), [DEST], "passengers", "total_passengers")
    order = [F.col("total_passengers").desc_nulls_last(), F.col(DEST).asc_nulls_last()]
    numbered = global_row_number(totals, order, "position")
    return numbered.select(F.col("position").cast("int"), DEST, "total_passengers").orderBy("position")


def daily_passenger_rate(spark: SparkSession, data_dir: str, days: int = 365) -> DataFrame:
    """Average daily inbound passengers per destination code and year."""
    totals = group_sum(flights(spark, data_dir), [DEST, "flight_year"], "passengers", "total_passengers")
    return totals.withColumn("average_daily_passengers", daily_rate("total_passengers", days))


def monthly_destination_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inbound passengers, rows and flights flown per code, year and month."""
    return flights(spark, data_dir).groupBy(DEST, "flight_year", "flight_month").agg(
        F.sum("passengers").alias("passengers"),
        F.count(F.lit(1)).alias("row_count"),
        F.sum("flights").alias("flights_flown"),
    )


def route_load_factor_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seat load factor per ordered route and year, over rows that report
    both passengers and seats."""
    f = flights(spark, data_dir).where(F.col("passengers").isNotNull() & F.col("seats").isNotNull())
    g = f.groupBy("origin_airport_code", DEST, "flight_year").agg(
        F.sum("passengers").alias("passengers"), F.sum("seats").alias("seats")
    )
    return g.withColumn("load_factor", ratio("passengers", "seats"))


def passenger_miles_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue passenger miles and average trip length per year."""
    f = flights(spark, data_dir).where(
        F.col("flight_year").isNotNull() & F.col("passengers").isNotNull() & F.col("distance").isNotNull()
    )
    g = f.groupBy("flight_year").agg(
        F.sum(F.col("passengers") * F.col("distance")).alias("passenger_miles"),
        F.sum("passengers").alias("passengers"),
    )
    return g.withColumn("average_trip_miles", ratio("passenger_miles", "passengers"))


def passengers_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inbound passengers per resident of each destination city and year."""
    g = flights(spark, data_dir).groupBy("destination_city", "flight_year").agg(
        F.sum("passengers").alias("passengers"), F.max("destination_population").alias("population")
    )
    return g.withColumn("per_capita", ratio("passengers", "population"))


def origin_share_of_destination(spark: SparkSession, data_dir: str, year: int = REPORT_YEAR) -> DataFrame:
    """Each origin's share of every destination's inbound passengers in ``year``.

    The window runs over the (destination, origin) aggregate, so a hub's
    partition holds one row per origin, not its raw rows.
    """
    pairs = (
        flights(spark, data_dir)
        .where(F.col("flight_year") == year)
        .groupBy(DEST, "origin_airport_code")
        .agg(F.sum("passengers").alias("passengers"))
    )
    total = F.sum("passengers").over(Window.partitionBy(DEST))
    return pairs.withColumn("destination_total", total).withColumn(
        "share", ratio("passengers", "destination_total")
    )


def city_pair_market_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers, seats and rows per unordered city pair and year."""
    f = flights(spark, data_dir).where(
        F.col("origin_city").isNotNull() & F.col("destination_city").isNotNull() & F.col("flight_year").isNotNull()
    )
    return (
        f.withColumn("city_a", F.least("origin_city", "destination_city"))
        .withColumn("city_b", F.greatest("origin_city", "destination_city"))
        .groupBy("city_a", "city_b", "flight_year")
        .agg(
            F.sum("passengers").alias("passengers"),
            F.sum("seats").alias("seats"),
            F.count(F.lit(1)).alias("row_count"),
        )
    )


def destination_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inbound passengers per code and year beside the code's previous year.

    The previous year is read with ``lag`` over the yearly aggregate, which
    holds at most one row per year for each code.
    """
    yearly = group_sum(flights(spark, data_dir), [DEST, "flight_year"], "passengers", "passengers")
    w = Window.partitionBy(DEST).orderBy("flight_year")
    previous = F.when(
        F.lag("flight_year").over(w) == F.col("flight_year") - 1, F.lag("passengers").over(w)
    )
    out = yearly.withColumn("previous_passengers", previous)
    return out.withColumn("change", F.col("passengers") - F.col("previous_passengers")).withColumn(
        "growth", ratio("change", "previous_passengers")
    )


def busiest_month_per_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """The month with the most inbound passengers per code and year.

    Ties go to the earliest month, and a month without passenger figures
    wins only when no month has any. Picked with one ``min`` over a struct,
    so it is combined map-side like any other aggregate.
    """
    monthly = (
        flights(spark, data_dir)
        .where(F.col("flight_year").isNotNull() & F.col("flight_month").isNotNull())
        .groupBy(DEST, "flight_year", "flight_month")
        .agg(F.sum("passengers").alias("p"))
    )
    best = monthly.groupBy(DEST, "flight_year").agg(
        F.min(F.struct(F.col("p").isNull().alias("missing"), (-F.col("p")).alias("neg"), "flight_month")).alias("b")
    )
    return best.select(DEST, "flight_year", F.col("b.flight_month").alias("flight_month"), (-F.col("b.neg")).alias("passengers"))


def destination_concentration_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busiest destination's share and the Herfindahl index of destination
    shares per year. Squares are summed as exact decimals."""
    per_code = (
        flights(spark, data_dir)
        .where(F.col("flight_year").isNotNull() & F.col("passengers").isNotNull() & F.col(DEST).isNotNull())
        .groupBy("flight_year", DEST)
        .agg(F.sum("passengers").alias("p"))
    )
    p = F.col("p").cast("decimal(19,0)")
    yearly = per_code.groupBy("flight_year").agg(
        F.sum("p").alias("total_passengers"),
        F.count(F.lit(1)).alias("destinations"),
        F.min(F.struct((-F.col("p")).alias("neg"), F.col(DEST).alias("code"))).alias("top"),
        F.sum(p * p).alias("_squares"),
    )
    total = F.col("total_passengers").cast("double")
    return yearly.where(F.col("total_passengers") > 0).select(
        "flight_year",
        "total_passengers",
        "destinations",
        F.col("top.code").alias("top_code"),
        ((-F.col("top.neg")).cast("double") / total).alias("top_share"),
        (F.col("_squares").cast("double") / (total * total)).alias("herfindahl"),
    )



def airport_traffic_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inbound and outbound passengers per airport code and year.

    Each flights row counts inbound for its destination code and outbound
    for its origin code; both roles are read in one scan and combined
    map-side, so a hub's rows never meet in one task.
    Columns: airport_code, flight_year, inbound_passengers,
    outbound_passengers (sums of non-null passengers, null if none),
    inbound_rows, outbound_rows, net_passengers (inbound minus outbound,
    a missing side counting 0). Null codes are left out.
    """
    none = F.lit(None).cast("bigint")
    sides = F.explode(
        F.array(
            F.struct(
                F.col(DEST).alias("airport_code"), F.col("passengers").alias("inbound"),
                none.alias("outbound"), F.lit(1).alias("is_inbound"),
            ),
            F.struct(
                F.col("origin_airport_code").alias("airport_code"), none.alias("inbound"),
                F.col("passengers").alias("outbound"), F.lit(0).alias("is_inbound"),
            ),
        )
    )
    per_side = (
        flights(spark, data_dir)
        .select("flight_year", sides.alias("s"))
        .select("flight_year", "s.*")
        .where(F.col("airport_code").isNotNull())
    )
    g = per_side.groupBy("airport_code", "flight_year").agg(
        F.sum("inbound").alias("inbound_passengers"),
        F.sum("outbound").alias("outbound_passengers"),
        F.sum("is_inbound").cast("bigint").alias("inbound_rows"),
        F.sum(1 - F.col("is_inbound")).cast("bigint").alias("outbound_rows"),
    )
    return g.withColumn(
        "net_passengers",
        F.coalesce(F.col("inbound_passengers"), F.lit(0)) - F.coalesce(F.col("outbound_passengers"), F.lit(0)),
    )

LOAD_FLIGHTS_PARQUET_SQL = "SELECT * FROM flights"

FLIGHTS_YEAR_CONTAINS_SQL = "SELECT * FROM flights WHERE contains(CAST(flight_year AS VARCHAR), '2008')"

DESTINATION_PASSENGER_SUMS_SQL = """
SELECT destination_airport_code, CAST(sum(passengers) AS BIGINT) AS total_passengers FROM flights GROUP BY 1
"""

DESTINATION_ROW_COUNTS_SQL = "SELECT destination_airport_code, count(*) AS row_count FROM flights GROUP BY 1"

DESTINATION_MEAN_FLIGHTS_SQL = "SELECT destination_airport_code, avg(flights) AS mean_flights FROM flights GROUP BY 1"

DESTINATION_TOTALS_SORTED_SQL = """
WITH g AS (SELECT destination_airport_code, CAST(sum(passengers) AS BIGINT) AS total_passengers FROM flights GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY total_passengers DESC NULLS LAST,
                                      destination_airport_code ASC NULLS LAST) AS INTEGER) AS position,
       destination_airport_code, total_passengers
FROM g ORDER BY position
"""

DAILY_PASSENGER_RATE_SQL = """
SELECT destination_airport_code, flight_year, CAST(sum(passengers) AS BIGINT) AS total_passengers,
       CAST(sum(passengers) AS DOUBLE) / 365 AS average_daily_passengers
FROM flights GROUP BY 1, 2
"""

MONTHLY_DESTINATION_PASSENGERS_SQL = """
SELECT destination_airport_code, flight_year, flight_month, CAST(sum(passengers) AS BIGINT) AS passengers,
       count(*) AS row_count, CAST(sum(flights) AS BIGINT) AS flights_flown
FROM flights GROUP BY 1, 2, 3
"""

ROUTE_LOAD_FACTOR_BY_YEAR_SQL = """
SELECT origin_airport_code, destination_airport_code, flight_year,
       CAST(sum(passengers) AS BIGINT) AS passengers, CAST(sum(seats) AS BIGINT) AS seats,
       CASE WHEN sum(seats) <> 0 THEN CAST(sum(passengers) AS DOUBLE) / CAST(sum(seats) AS DOUBLE) END AS load_factor
FROM flights WHERE passengers IS NOT NULL AND seats IS NOT NULL GROUP BY 1, 2, 3
"""

PASSENGER_MILES_BY_YEAR_SQL = """
SELECT flight_year, sum(passengers * distance) AS passenger_miles, CAST(sum(passengers) AS BIGINT) AS passengers,
       CASE WHEN sum(passengers) <> 0 THEN sum(passengers * distance) / CAST(sum(passengers) AS DOUBLE) END
         AS average_trip_miles
FROM flights
WHERE flight_year IS NOT NULL AND passengers IS NOT NULL AND distance IS NOT NULL
GROUP BY 1
"""

PASSENGERS_PER_CAPITA_SQL = """
SELECT destination_city, flight_year, CAST(sum(passengers) AS BIGINT) AS passengers,
       max(destination_population) AS population,
       CASE WHEN max(destination_population) <> 0
            THEN CAST(sum(passengers) AS DOUBLE) / CAST(max(destination_population) AS DOUBLE) END AS per_capita
FROM flights GROUP BY 1, 2
"""

ORIGIN_SHARE_OF_DESTINATION_SQL = """
WITH g AS (
  SELECT destination_airport_code, origin_airport_code, CAST(sum(passengers) AS BIGINT) AS passengers
  FROM flights WHERE flight_year = 2008 GROUP BY 1, 2)
SELECT *, CASE WHEN destination_total <> 0 THEN CAST(passengers AS DOUBLE) / CAST(destination_total AS DOUBLE) END AS share
FROM (SELECT *, CAST(sum(passengers) OVER (PARTITION BY destination_airport_code) AS BIGINT) AS destination_total FROM g)
"""

CITY_PAIR_MARKET_TOTALS_SQL = """
SELECT least(origin_city, destination_city) AS city_a, greatest(origin_city, destination_city) AS city_b,
       flight_year, CAST(sum(passengers) AS BIGINT) AS passengers, CAST(sum(seats) AS BIGINT) AS seats,
       count(*) AS row_count
FROM flights
WHERE origin_city IS NOT NULL AND destination_city IS NOT NULL AND flight_year IS NOT NULL
GROUP BY 1, 2, 3
"""

DESTINATION_YEAR_OVER_YEAR_SQL = """
WITH g AS (SELECT destination_airport_code, flight_year, CAST(sum(passengers) AS BIGINT) AS passengers
           FROM flights GROUP BY 1, 2)
SELECT g.destination_airport_code, g.flight_year, g.passengers, p.passengers AS previous_passengers,
       g.passengers - p.passengers AS change,
       CASE WHEN p.passengers <> 0 THEN CAST(g.passengers - p.passengers AS DOUBLE) / CAST(p.passengers AS DOUBLE) END
         AS growth
FROM g LEFT JOIN g p
  ON g.destination_airport_code IS NOT DISTINCT FROM p.destination_airport_code AND p.flight_year = g.flight_year - 1
"""

BUSIEST_MONTH_PER_DESTINATION_SQL = """
WITH m AS (
  SELECT destination_airport_code, flight_year, flight_month, CAST(sum(passengers) AS BIGINT) AS passengers
  FROM flights WHERE flight_year IS NOT NULL AND flight_month IS NOT NULL GROUP BY 1, 2, 3)
SELECT destination_airport_code, flight_year, flight_month, passengers
FROM (SELECT *, row_number() OVER (PARTITION BY destination_airport_code, flight_year
                                   ORDER BY passengers DESC NULLS LAST, flight_month) AS rn FROM m)
WHERE rn = 1
"""

DESTINATION_CONCENTRATION_BY_YEAR_SQL = """
WITH c AS (
  SELECT flight_year, destination_airport_code AS code, sum(passengers) AS p
  FROM flights
  WHERE flight_year IS NOT NULL AND passengers IS NOT NULL AND destination_airport_code IS NOT NULL
  GROUP BY 1, 2),
y AS (
  SELECT flight_year, sum(p) AS total, count(*) AS destinations, sum(p * p) AS squares,
         arg_max(code, (p, -rank_code)) AS top_code, max(p) AS top_p
  FROM (SELECT *, dense_rank() OVER (ORDER BY code) AS rank_code FROM c)
  GROUP BY 1)
SELECT flight_year, CAST(total AS BIGINT) AS total_passengers, destinations, top_code,
       CAST(top_p AS DOUBLE) / CAST(total AS DOUBLE) AS top_share,
       CAST(squares AS DOUBLE) / (CAST(total AS DOUBLE) * CAST(total AS DOUBLE)) AS herfindahl
FROM y WHERE total > 0
"""

AIRPORT_TRAFFIC_BALANCE_SQL = """
WITH s AS (
  SELECT destination_airport_code AS airport_code, flight_year, passengers AS inbound,
         CAST(NULL AS BIGINT) AS outbound, 1 AS is_inbound
  FROM flights
  UNION ALL
  SELECT origin_airport_code, flight_year, NULL, passengers, 0 FROM flights)
SELECT airport_code, flight_year, CAST(sum(inbound) AS BIGINT) AS inbound_passengers,
       CAST(sum(outbound) AS BIGINT) AS outbound_passengers,
       CAST(sum(is_inbound) AS BIGINT) AS inbound_rows, CAST(sum(1 - is_inbound) AS BIGINT) AS outbound_rows,
       CAST(coalesce(sum(inbound), 0) - coalesce(sum(outbound), 0) AS BIGINT) AS net_passengers
FROM s WHERE airport_code IS NOT NULL
GROUP BY 1, 2
"""
