"""Baby-name analytics: popularity ranks, name-sex association and label
balance for the sex classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.scalars import normalized_sex, ratio
from tarmac.operators.ranking import row_number_within, top_k_per_group
from tarmac.plans.tables import baby_names


def top_names_per_state_year(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most given names per state, normalised sex and year."""
    b = baby_names(spark, data_dir).withColumn("sex", normalized_sex("sex"))
    usable = b.where(
        F.col("state").isNotNull() & F.col("year").isNotNull() & F.col("count").isNotNull() & F.col("sex").isin("F", "M")
    )
    births = usable.groupBy("state", "sex", "year", "name").agg(F.sum("count").cast("bigint").alias("births"))
    order = [F.col("births").desc(), F.col("name").asc_nulls_last()]
    top = top_k_per_group(births, ["state", "sex", "year"], order, k)
    return top.select("state", "sex", "year", "rank", "name", "births")


def name_popularity_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Births per name and decade with the name's rank in its decade."""
    b = baby_names(spark, data_dir).where(F.col("year").isNotNull() & F.col("count").isNotNull())
    per_decade = b.groupBy(
        (F.col("year") - F.col("year") % 10).cast("int").alias("decade"), "name"
    ).agg(F.sum("count").cast("bigint").alias("births"))
    order = [F.col("births").desc(), F.col("name").asc_nulls_last()]
    ranked = row_number_within(per_decade, ["decade"], order, "rank")
    return ranked.select("decade", "name", "births", F.col("rank").cast("int"))


def distinct_names_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct names, births and rows per year."""
    b = baby_names(spark, data_dir).where(F.col("year").isNotNull())
    return b.groupBy("year").agg(
        F.countDistinct("name").alias("distinct_names"),
        F.sum("count").cast("bigint").alias("births"),
        F.count(F.lit(1)).alias("rows"),
    )


def name_sex_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Female and male births per name and the male share."""
    b = baby_names(spark, data_dir).withColumn("sex", normalized_sex("sex")).where(F.col("sex").isin("F", "M"))
    g = b.groupBy("name").agg(
        F.coalesce(F.sum(F.when(F.col("sex") == "F", F.col("count"))), F.lit(0)).cast("bigint").alias("female_births"),
        F.coalesce(F.sum(F.when(F.col("sex") == "M", F.col("count"))), F.lit(0)).cast("bigint").alias("male_births"),
    )
    return g.withColumn("male_share", ratio("male_births", F.col("female_births") + F.col("male_births")))


def kept_flag() -> F.Column:
    """True for rows the classifier trains on: sex normalises to F or M and
    name, state and year are present."""
    return (
        normalized_sex("sex").isin("F", "M")
        & F.col("name").isNotNull()
        & F.col("state").isNotNull()
        & F.col("year").isNotNull()
    )


def label_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per normalised sex value and kept flag, with the label each
    kept class receives (0.0 for the larger class, F on a tie)."""
    b = baby_names(spark, data_dir)
    g = b.groupBy(normalized_sex("sex").alias("sex"), F.coalesce(kept_flag(), F.lit(False)).alias("kept")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    # One row per (sex value, kept flag): a handful of rows.
    everything = Window.partitionBy()
    kept_f = F.sum(F.when(F.col("kept") & (F.col("sex") == "F"), F.col("rows")).otherwise(0)).over(everything)
    kept_m = F.sum(F.when(F.col("kept") & (F.col("sex") == "M"), F.col("rows")).otherwise(0)).over(everything)
    majority = F.when(kept_f >= kept_m, "F").otherwise("M")
    label = F.when(F.col("kept"), F.when(F.col("sex") == majority, 0.0).otherwise(1.0))
    return g.withColumn("label", label.cast("double"))


_USABLE = "state IS NOT NULL AND year IS NOT NULL AND count IS NOT NULL AND upper(trim(sex)) IN ('F', 'M')"

TOP_NAMES_PER_STATE_YEAR_SQL = f"""
WITH g AS (SELECT state, upper(trim(sex)) AS sex, year, name, CAST(sum(count) AS BIGINT) AS births
           FROM baby_names WHERE {_USABLE} GROUP BY 1, 2, 3, 4),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY state, sex, year ORDER BY births DESC, name) AS INTEGER) AS rank
      FROM g)
SELECT state, sex, year, rank, name, births FROM r WHERE rank <= 5
"""

NAME_POPULARITY_BY_DECADE_SQL = """
WITH g AS (SELECT CAST(year - year % 10 AS INTEGER) AS decade, name, CAST(sum(count) AS BIGINT) AS births
           FROM baby_names WHERE year IS NOT NULL AND count IS NOT NULL GROUP BY 1, 2)
SELECT decade, name, births,
       CAST(row_number() OVER (PARTITION BY decade ORDER BY births DESC, name) AS INTEGER) AS rank
FROM g
"""

DISTINCT_NAMES_PER_YEAR_SQL = """
SELECT year, count(DISTINCT name) AS distinct_names, CAST(sum(count) AS BIGINT) AS births, count(*) AS rows
FROM baby_names WHERE year IS NOT NULL GROUP BY 1
"""

NAME_SEX_SHARE_SQL = """
WITH g AS (
  SELECT name,
         CAST(coalesce(sum(count) FILTER (WHERE upper(trim(sex)) = 'F'), 0) AS BIGINT) AS female_births,
         CAST(coalesce(sum(count) FILTER (WHERE upper(trim(sex)) = 'M'), 0) AS BIGINT) AS male_births
  FROM baby_names WHERE upper(trim(sex)) IN ('F', 'M') GROUP BY 1)
SELECT *, CASE WHEN female_births + male_births <> 0
               THEN CAST(male_births AS DOUBLE) / CAST(female_births + male_births AS DOUBLE) END AS male_share
FROM g
"""

LABEL_CLASS_BALANCE_SQL = """
WITH g AS (
  SELECT upper(trim(sex)) AS sex,
         coalesce(upper(trim(sex)) IN ('F', 'M') AND name IS NOT NULL AND state IS NOT NULL AND year IS NOT NULL,
                  false) AS kept,
         count(*) AS rows
  FROM baby_names GROUP BY 1, 2),
m AS (SELECT CASE WHEN coalesce(sum(rows) FILTER (WHERE kept AND sex = 'F'), 0)
                     >= coalesce(sum(rows) FILTER (WHERE kept AND sex = 'M'), 0) THEN 'F' ELSE 'M' END AS majority
      FROM g)
SELECT sex, kept, rows, CASE WHEN kept THEN CASE WHEN sex = majority THEN 0.0 ELSE 1.0 END END::DOUBLE AS label
FROM g, m
"""
