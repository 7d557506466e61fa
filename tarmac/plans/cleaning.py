"""Raw tables turned into clean ones, with the rows that can't be used set aside."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.scalars import clean_code, normalized_sex
from tarmac.operators.joins import broadcast_if_small
from tarmac.operators.quality import first_failed_check, write_checked
from tarmac.plans.airports import CONFORM_AIRPORT_DIMENSION_SQL, conform_airport_dimension
from tarmac.plans.quality import baby_name_checks, flight_checks
from tarmac.plans.tables import baby_names, flights
from tarmac.sources.storage import output_folder
from tarmac.sources.tables import write_table

ORIGIN, DESTINATION = "origin_airport_code", "destination_airport_code"
MONTH = ["flight_year", "flight_month"]

# Parts into which the rows of one name are dealt, so that a very common name
# doesn't fill one task.
NAME_PARTS = 8


def _composed():
    """Text in composed Unicode form (NFC), which Spark has no function for."""

    @F.pandas_udf("string")
    def composed(text: pd.Series) -> pd.Series:
        return text.str.normalize("NFC")

    return composed


def births_by_name(rows: DataFrame) -> DataFrame:
    """Births per state, sex, year and name, each name in its most used spelling.

    Names are never null. The spellings are chosen from totals per name, which are
    few. The rows are shuffled once, to meet their spelling, and are summed where
    they are then.
    """

    def same_name(name: Column) -> Column:
        # With a default it can't be null, so the join needn't compute it once more to check.
        return F.coalesce(F.lower(name), F.lit("")).alias("_name")

    spelling = F.trim(_composed()("name"))
    spelt = rows.groupBy("name").agg(F.sum("count").alias("births")).withColumn("name", spelling)
    spelt = spelt.groupBy(same_name(F.col("name")), "name").agg(F.sum("births").alias("births"))
    spelt = spelt.groupBy("_name").agg(F.min(F.struct(-F.col("births"), "name")).alias("best"))
    parts = F.explode(F.sequence(F.lit(0), F.lit(NAME_PARTS - 1)))
    rows = rows.select("state", normalized_sex("sex").alias("sex"), "year", same_name(spelling), "count")
    rows = rows.withColumn("_part", F.pmod(F.hash("state", "sex", "year"), F.lit(NAME_PARTS)))
    # Each task holds its share of the names, one row for each part, and needn't sort the rows to join them.
    spelt = spelt.select("_name", "best.name", parts.alias("_part")).hint("shuffle_hash")
    named = rows.join(spelt, ["_name", "_part"])
    # The name is the same in a whole group. As a minimum it lets Spark sum sorted rows, not keep all groups in memory.
    births = named.groupBy("_name", "_part", "state", "sex", "year").agg(F.min("name").alias("name"), F.sum("count").alias("births"))
    return births.select("state", "sex", "year", "name", "births")


def clean_baby_names(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write baby names with one spelling for each name and every count once, and
    unusable rows with their reason; return the former.

    Spellings that differ in Unicode form, outer spaces or case are one name. It is
    written as most births are, of equal ones by the first in code-point order.
    """
    out = out_dir or output_folder(spark, "baby_names_clean")
    kept, _ = write_checked(baby_names(spark, data_dir).distinct(), baby_name_checks(), f"{out}/checked")
    return spark.read.parquet(write_table(births_by_name(kept), f"{out}/clean"))


def route_month_mart(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write monthly traffic of each route with the details of both airports, and
    unusable flights rows with their reason; return the former.

    Repeated rows count once, and codes that differ in case or outer spaces are one.
    """
    out = out_dir or output_folder(spark, "route_month_mart")
    airports = conform_airport_dimension(spark, data_dir, f"{out}/dimension")
    rows = flights(spark, data_dir).distinct()
    columns = rows.columns
    for role, code in (("_origin", ORIGIN), ("_destination", DESTINATION)):
        known = broadcast_if_small(airports.select(F.col("airport_code").alias(role)))
        rows = rows.join(known, clean_code(code) == F.col(role), "left")
    unknown = F.col("_origin").isNull() | F.col("_destination").isNull()
    reason = first_failed_check([*flight_checks(), ("unknown_airport", unknown)])
    checked = spark.read.parquet(write_table(rows.withColumn("reason", reason), f"{out}/checked"))
    write_table(checked.where(F.col("reason").isNotNull()).select(*columns, "reason"), f"{out}/rejected")
    months = checked.where(F.col("reason").isNull()).groupBy(
        F.col("_origin").alias(ORIGIN), F.col("_destination").alias(DESTINATION), *MONTH
    ).agg(
        *[F.sum(c).alias(c) for c in ("passengers", "seats", "flights")],
        F.min(F.when(F.col("distance") > 0, F.col("distance"))).alias("distance"),
    )
    for role, code in (("origin", ORIGIN), ("destination", DESTINATION)):
        details = {"name": "name", "iso_region": "region", "latitude": "latitude", "longitude": "longitude"}
        side = airports.select(
            F.col("airport_code").alias(code), *[F.col(c).alias(f"{role}_airport_{name}") for c, name in details.items()]
        )
        months = months.join(broadcast_if_small(side), code)
    names = [c for c in months.columns if c not in (ORIGIN, DESTINATION)]
    return spark.read.parquet(write_table(months.select(ORIGIN, DESTINATION, *names), f"{out}/months"))


CLEAN_BABY_NAMES_SQL = """
WITH k AS (
  SELECT state, upper(trim(sex, ' ')) AS sex, year, trim(nfc_normalize(name), ' ') AS name, count
  FROM (SELECT DISTINCT * FROM baby_names)
  WHERE upper(trim(sex, ' ')) IN ('F', 'M') AND state IS NOT NULL AND trim(name, ' ') <> '' AND year IS NOT NULL),
s AS (SELECT lower(name) AS id, name FROM k GROUP BY 1, 2
      QUALIFY row_number() OVER (PARTITION BY lower(name) ORDER BY sum(count) DESC, name) = 1)
SELECT state, sex, year, s.name, CAST(sum(count) AS BIGINT) AS births FROM k JOIN s ON lower(k.name) = s.id GROUP BY 1, 2, 3, 4
"""

_UPPER = "translate(trim({}, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"

ROUTE_MONTH_MART_SQL = f"""
WITH a AS ({CONFORM_AIRPORT_DIMENSION_SQL}),
f AS (SELECT * FROM (SELECT DISTINCT * FROM flights)
      WHERE flight_year IS NOT NULL AND flight_month BETWEEN 1 AND 12 AND passengers >= 0
        AND coalesce(seats, 0) >= 0 AND coalesce(flights, 0) >= 0 AND passengers <= coalesce(seats, passengers))
SELECT o.airport_code AS origin_airport_code, d.airport_code AS destination_airport_code, flight_year, flight_month,
       CAST(sum(passengers) AS BIGINT) AS passengers, CAST(sum(seats) AS BIGINT) AS seats, CAST(sum(flights) AS BIGINT) AS flights,
       min(distance) FILTER (WHERE distance > 0) AS distance,
       any_value(o.name) AS origin_airport_name, any_value(o.iso_region) AS origin_airport_region,
       any_value(o.latitude) AS origin_airport_latitude, any_value(o.longitude) AS origin_airport_longitude,
       any_value(d.name) AS destination_airport_name, any_value(d.iso_region) AS destination_airport_region,
       any_value(d.latitude) AS destination_airport_latitude, any_value(d.longitude) AS destination_airport_longitude
FROM f JOIN a o ON o.airport_code = {_UPPER.format("origin_airport_code")}
       JOIN a d ON d.airport_code = {_UPPER.format("destination_airport_code")}
GROUP BY 1, 2, 3, 4
"""
