"""Expected passengers: forecasts for the coming year, and demand between cities."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.plans.tables import REPORT_YEAR, flights

CODE = "destination_airport_code"


def seasonal_forecast(history: DataFrame, group: str, year: str, month: str, value: str, years: int = 5) -> DataFrame:
    """The value of each group and month of the year after the last one.

    ``history`` has one row per group, year and month. A group's level is the mean
    of its yearly sums over the last ``years`` years of the table, later years
    weighing more (1, 2, 3, ...). It is dealt out by shares that lie halfway
    between the group's own seasons and those of all groups, since a single
    group's months vary much by chance. Groups without rows in these years are
    forecast as 0. Columns: group, month (1 to 12) and forecast.
    """
    seen = history.select(year).distinct().orderBy(F.col(year).desc()).limit(years)
    weights = {r[0]: weight for weight, r in enumerate(reversed(seen.collect()), start=1)}
    recent = history.where(F.col(year).isin(list(weights)))
    weight = F.coalesce(*[F.when(F.col(year) == y, w) for y, w in weights.items()], F.lit(0))
    amount = F.greatest(F.col(value), F.lit(0)).cast("double")

    def by_month(rows: DataFrame, *keys: str) -> DataFrame:
        sums = [F.sum(F.when(F.col(month) == m, amount).otherwise(0.0)) for m in range(1, 13)]
        level = F.sum(amount * weight) / max(1, sum(weights.values()))
        return rows.groupBy(*keys).agg(F.array(*sums).alias("_months"), level.alias("_level"))

    def share(months: str, at: Column) -> Column:
        whole = F.aggregate(months, F.lit(0.0), lambda a, x: a + x)
        return F.coalesce(F.try_divide(F.get(months, at), whole), F.lit(0.0))

    common = by_month(recent).select(F.col("_months").alias("_common"))
    groups = history.select(group).distinct().join(by_month(recent, group), group, "left").crossJoin(F.broadcast(common))
    months = groups.withColumn(month, F.explode(F.sequence(F.lit(1), F.lit(12))))
    at = F.col(month) - 1
    forecast = F.col("_level") * (share("_months", at) + share("_common", at)) / 2
    return months.select(group, F.col(month).cast("bigint").alias(month), F.coalesce(forecast, F.lit(0.0)).alias("forecast"))


def forecast_destination_passengers(spark: SparkSession, data_dir: str, year: int = 2009) -> DataFrame:
    """Forecast inbound passengers of each destination and month of ``year`` from
    earlier years, beside what that year brought."""
    rows = flights(spark, data_dir).where(F.col(CODE).isNotNull() & F.col("passengers").isNotNull())
    rows = rows.where(F.col("flight_month").between(1, 12) & (F.col("flight_year") <= year))
    monthly = rows.groupBy(CODE, "flight_year", "flight_month").agg(F.sum("passengers").alias("passengers"))
    forecast = seasonal_forecast(monthly.where(F.col("flight_year") < year), CODE, "flight_year", "flight_month", "passengers")
    actual = monthly.where(F.col("flight_year") == year).drop("flight_year")
    return forecast.join(actual, [CODE, "flight_month"], "left").select(
        CODE,
        "flight_month",
        F.coalesce("passengers", F.lit(0)).cast("bigint").alias("actual_passengers"),
        F.col("forecast").alias("forecast_passengers"),
    )


def route_demand_gap(spark: SparkSession, data_dir: str, year: int = REPORT_YEAR) -> DataFrame:
    """City pairs with the passengers that their populations and distance suggest.

    One least-squares fit over all pairs explains the logarithm of passengers by
    those of both populations and of the distance.
    """
    key = ["origin_city", "destination_city"]
    populations = ["origin_population", "destination_population"]
    rows = flights(spark, data_dir).where((F.col("flight_year") == year) & (F.col(key[0]) != F.col(key[1])))
    pairs = rows.groupBy(*key).agg(
        F.sum("passengers").alias("passengers"),
        *[F.max(c).alias(c) for c in populations],
        F.min(F.when(F.col("distance") > 0, F.col("distance"))).alias("distance"),
    )
    pairs = pairs.where(" AND ".join(f"{c} > 0" for c in ["passengers", *populations, "distance"])).persist()
    if pairs.isEmpty():
        none = F.lit(None).cast("double")
        return pairs.withColumns({"expected_passengers": none, "demand_ratio": none})
    logs = {f"_{c}": F.log(F.col(c).cast("double")) for c in ["passengers", *populations, "distance"]}
    explained = VectorAssembler(inputCols=[c for c in logs if c != "_passengers"], outputCol="_features")
    frame = explained.transform(pairs.withColumns(logs))
    fit = LinearRegression(featuresCol="_features", labelCol="_passengers", predictionCol="_fitted", solver="normal").fit(frame)
    expected = F.exp("_fitted")
    out = fit.transform(frame).select(
        *pairs.columns, expected.alias("expected_passengers"), (F.col("passengers") / expected).alias("demand_ratio")
    )
    pairs.unpersist()
    return out


ROUTE_DEMAND_PAIRS_SQL = """
SELECT origin_city, destination_city, CAST(sum(passengers) AS BIGINT) AS passengers, max(origin_population) AS origin_population,
       max(destination_population) AS destination_population, min(distance) FILTER (WHERE distance > 0) AS distance
FROM flights WHERE flight_year = 2008 AND origin_city <> destination_city GROUP BY 1, 2
HAVING sum(passengers) > 0 AND max(origin_population) > 0 AND max(destination_population) > 0 AND max(distance) > 0
"""
