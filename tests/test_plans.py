"""Physical plans: what reaches the scan, where the shuffles are, and that
no Python runs where native expressions suffice."""

from __future__ import annotations

import contextlib
import io
import re

from pyspark.sql import functions as F

from tarmac.operators.ranking import top_k, top_k_per_group
from tarmac.plans import names, reports
from tarmac.plans.cleaning import births_by_name, clean_baby_names
from tarmac.plans.coordinates import enrich_with_coordinates
from tarmac.plans.enrichment import enrich_flights
from tarmac.plans.tables import airport_codes, flights
from tests.conftest import data_dir


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_top_k_is_a_distributed_take_ordered(spark):
    f = flights(spark, data_dir("sf0.001")).where(F.col("flight_year") == 2008)
    grouped = f.groupBy("destination_airport_code").agg(F.sum("passengers").alias("p"))
    plan = plan_of(top_k(grouped, [F.col("p").desc_nulls_last()], 10))
    assert "TakeOrderedAndProject" in plan
    assert "EqualTo(flight_year,2008)" in plan
    assert "ReadSchema: struct<destination_airport_code:string,passengers:bigint,flight_year:bigint>" in plan


def test_building_a_report_runs_nothing_on_flights_and_scans_it_once(spark):
    folder = data_dir("sf0.001")
    # Reading a single row of this fact table fails.
    broken = flights(spark, folder).withColumn("passengers", F.raise_error(F.lit("read")).cast("long"))
    reports.top_k_report(broken, airport_codes(spark, folder), "destination_airport_code")
    df = reports.top_destination_airports_report(spark, folder)
    plan = plan_of(df)
    assert len(re.findall(r"Location: .*flights\.parquet", plan)) == 1
    assert "BroadcastHashJoin LeftOuter" in plan


def test_enrichment_broadcasts_and_never_shuffles_the_fact(spark):
    folder = data_dir("sf0.001")
    plan = plan_of(enrich_flights(flights(spark, folder), airport_codes(spark, folder)))
    assert plan.count("BroadcastHashJoin LeftOuter BuildRight") == 2
    assert "Exchange hashpartitioning" not in plan
    assert "PushedFilters: [IsNotNull(iata_code)]" in plan


def test_coordinates_run_without_python(spark):
    folder = data_dir("sf0.001")
    plan = plan_of(enrich_with_coordinates(flights(spark, folder), airport_codes(spark, folder)))
    assert "EvalPython" not in plan
    assert "PythonUDF" not in plan


def test_per_group_top_k_limits_before_the_shuffle(spark):
    b = names.baby_names(spark, data_dir("sf0.001"))
    births = b.groupBy("state", "year", "name").agg(F.sum("count").alias("births"))
    plan = plan_of(top_k_per_group(births, ["state", "year"], [F.col("births").desc(), F.col("name")], 5))
    assert "WindowGroupLimit" in plan


def test_numbering_reads_its_checkpoint_without_another_shuffle(spark):
    from tarmac.operators.ranking import global_row_number

    df = spark.range(1000).select((F.col("id") % 37).alias("v"), "id")
    plan = plan_of(global_row_number(df, [F.col("v"), F.col("id")]))
    # The range shuffle ran once, inside the checkpoint; what remains reads
    # the written rows and broadcasts one offset per range partition.
    assert "Exchange rangepartitioning" not in plan
    assert "BroadcastHashJoin" in plan


BABY_NAMES = "state string, sex string, year long, name string, count long"


def test_baby_names_are_shuffled_once_to_be_spelt_and_summed(spark):
    rows = spark.createDataFrame([("CA", "F", 2000, "Ana", 5), ("NY", "F", 2000, "ANA", 7)], BABY_NAMES)
    plan = births_by_name(rows)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning(_name" in plan and not re.search(r"Exchange hashpartitioning\([^)]*(state|year)", plan)


def test_each_name_has_its_most_used_spelling(spark, scratch):
    rows = [
        ("CA", "F", 2000, "Zoé", 5), ("CA", "f ", 2000, " ZOE\u0301", 6), ("NY", "F", 2001, "zoé", 5), ("NY", "F", 2001, "Zoé", 1),
        ("NY", "F", 2001, "Zoé", 1), ("TX", "M", 1990, "Bo", 4), ("TX", "M", 1991, "BO", 4), ("TX", "M", 1991, "bo", None),
        ("TX", "M", 1992, "Al", None), ("TX", None, 1992, "Al", 3), (None, "M", 1992, "Al", 3), ("TX", "M", 1992, " ", 3), ("TX", "M", 1992, None, 3),
    ]
    spark.createDataFrame(rows, BABY_NAMES).write.parquet(f"{scratch}/in/baby_names.parquet")
    got = clean_baby_names(spark, f"{scratch}/in", f"{scratch}/out")
    assert sorted(tuple(x) for x in got.collect()) == [
        ("CA", "F", 2000, "ZOÉ", 11), ("NY", "F", 2001, "ZOÉ", 6),
        ("TX", "M", 1990, "bo", 4), ("TX", "M", 1991, "bo", 4), ("TX", "M", 1992, "Al", None),
    ]
    assert spark.read.parquet(f"{scratch}/out/checked/quarantine").count() == 4
