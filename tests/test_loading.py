"""Incremental month loads in shuffled order, with reruns and late rows."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from tarmac.plans.enrichment import enrich_flights
from tarmac.plans.loading import incremental_month_load, load_months, read_loaded
from tarmac.plans.tables import airport_codes, flights
from tarmac.streaming import flight_jobs
from tests.conftest import as_multiset, data_dir


def test_reruns_and_any_order_give_each_row_once(spark, scratch):
    source = data_dir("odd")
    f, a = flights(spark, source), airport_codes(spark, source)
    f = f.where(F.col("flight_year").isNull() | F.col("flight_year").between(2006, 2007))
    table = os.path.join(scratch, "table")
    months = [(r.flight_year, r.flight_month) for r in f.select("flight_year", "flight_month").distinct().collect()]
    random.Random(7).shuffle(months)
    half = len(months) // 2
    load_months(f, a, table, months[:half])
    load_months(f, a, table, months[half - 3 :])
    load_months(f, a, table, months[:5])
    expected = enrich_flights(f, a)
    got = read_loaded(spark, table, expected.columns)
    assert got.columns == expected.columns
    assert as_multiset(got.collect()) == as_multiset(expected.collect())


def test_late_rows_reopen_their_month(spark, scratch):
    source = data_dir("sf0.001")
    f, a = flights(spark, source), airport_codes(spark, source)
    f = f.where(F.col("flight_year") == 2005)
    table = os.path.join(scratch, "table")
    on_time = f.where(F.col("__index_level_0__") % 10 != 0)
    load_months(on_time, a, table)
    months = [(r.flight_year, r.flight_month) for r in f.where(F.col("__index_level_0__") % 10 == 0)
              .select("flight_year", "flight_month").distinct().collect()]
    load_months(f, a, table, months)
    expected = enrich_flights(f, a)
    assert as_multiset(read_loaded(spark, table, expected.columns).collect()) == as_multiset(expected.collect())


def test_a_month_that_became_empty_loses_its_rows(spark, scratch):
    folder, table = data_dir("sf0.001"), f"{scratch}/table"
    fact, airports = flights(spark, folder), airport_codes(spark, folder)
    load_months(fact, airports, table)
    year, month = fact.select("flight_year", "flight_month").first()
    gone = (F.col("flight_year") == year) & (F.col("flight_month") == month)
    rest = fact.where(~gone)
    load_months(rest, airports, table, [(year, month)])
    loaded = spark.read.parquet(table)
    assert loaded.where(gone).count() == 0
    load_months(rest.where(F.col("flight_year") != year), airports, table)
    assert spark.read.parquet(table).where(F.col("flight_year") == year).count() == 0


def test_an_empty_flights_table_gives_empty_results(spark, scratch):
    source = data_dir("odd")
    flights(spark, source).limit(0).write.parquet(f"{scratch}/flights.parquet")
    airport_codes(spark, source).write.parquet(f"{scratch}/airport_codes.parquet")
    for job in (incremental_month_load, flight_jobs.stream_destination_totals, flight_jobs.stream_top_destinations_by_year):
        empty = job(spark, scratch)
        assert empty.count() == 0
        assert empty.dtypes == job(spark, source).dtypes
