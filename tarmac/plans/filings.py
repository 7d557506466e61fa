"""Traffic filings: what was known when, and which months they cover."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.scalars import clean_code
from tarmac.operators.joins import join_left_using
from tarmac.plans.tables import flights, traffic_filings

CODE = "destination_airport_code"
MONTH = ["flight_year", "flight_month"]


def filings_known_at(spark: SparkSession, data_dir: str, report_date: dt.datetime | str | None = None) -> DataFrame:
    """Filed passengers of every destination and month, as known from each filing on.

    With ``report_date`` only the state of that time is returned, so a report
    can be repeated whatever was filed later. Filings of one time are summed
    before the running totals, so a group has one row per delivery there.
    """
    known = traffic_filings(spark, data_dir).groupBy(CODE, *MONTH, F.col("filed_at").alias("known_from")).agg(
        F.sum("passengers").alias("passengers"), F.count(F.lit(1)).alias("filings")
    )
    order = Window.partitionBy(CODE, *MONTH).orderBy("known_from")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    states = known.select(
        CODE,
        *MONTH,
        "known_from",
        F.lead("known_from").over(order).alias("known_until"),
        F.sum("passengers").over(so_far).alias("passengers"),
        F.sum("filings").over(so_far).alias("filings"),
    )
    if report_date is None:
        return states
    date = F.lit(str(report_date)).cast("timestamp_ntz")
    return states.where((F.col("known_from") <= date) & (F.col("known_until").isNull() | (F.col("known_until") > date)))


def filing_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each airport and month with flights, the filings about it and the time
    of the first one."""
    key = ["airport_code", *MONTH]

    def coded(table: DataFrame) -> DataFrame:
        return table.withColumn("airport_code", clean_code(CODE)).where(F.col("airport_code").isNotNull())

    flown = coded(flights(spark, data_dir)).groupBy(*key).agg(F.sum("passengers").alias("passengers"))
    filed = coded(traffic_filings(spark, data_dir)).groupBy(*key).agg(
        F.count(F.lit(1)).alias("filings"), F.min("filed_at").alias("first_filed_at")
    )
    return join_left_using(flown, filed, key).select(
        *key, "passengers", F.coalesce("filings", F.lit(0)).alias("filings"), "first_filed_at"
    )


FILINGS_KNOWN_AT_SQL = """
WITH k AS (
  SELECT destination_airport_code, flight_year, flight_month, filed_at AS known_from, sum(passengers) AS p, count(*) AS n
  FROM traffic_filings GROUP BY ALL)
SELECT destination_airport_code, flight_year, flight_month, known_from, lead(known_from) OVER w AS known_until,
       CAST(sum(p) OVER w AS BIGINT) AS passengers, CAST(sum(n) OVER w AS BIGINT) AS filings
FROM k WINDOW w AS (PARTITION BY destination_airport_code, flight_year, flight_month ORDER BY known_from)
"""

_CODE = "nullif(translate(trim(destination_airport_code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '')"

FILING_COVERAGE_SQL = f"""
WITH f AS (SELECT {_CODE} AS airport_code, flight_year, flight_month, CAST(sum(passengers) AS BIGINT) AS passengers
           FROM flights GROUP BY 1, 2, 3),
t AS (SELECT {_CODE} AS airport_code, flight_year, flight_month, count(*) AS filings, min(filed_at) AS first_filed_at
      FROM traffic_filings GROUP BY 1, 2, 3)
SELECT airport_code, flight_year, flight_month, passengers, coalesce(filings, 0) AS filings, first_filed_at
FROM f LEFT JOIN t USING (airport_code, flight_year, flight_month) WHERE airport_code IS NOT NULL
"""
