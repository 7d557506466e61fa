"""Streaming jobs fed by Parquet files this test writes in arrival order,
stopped and restarted part-way."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tarmac.plans.enrichment import enrich_flights
from tarmac.plans.tables import airport_codes, flights
from tarmac.streaming import flight_jobs, flights_stream
from tarmac.streaming.flight_jobs import destination_totals, latest_snapshot, monthly_counts, run_totals
from tests.conftest import as_multiset, data_dir


def _feed(spark, folder, rows, parts, start=0):
    """Write ``rows`` as ``parts`` files, in __index_level_0__ order."""
    ordered = rows.withColumn("_part", (F.col("__index_level_0__") % parts).cast("int"))
    for i in range(parts):
        chunk = ordered.where(F.col("_part") == i).drop("_part")
        chunk.coalesce(1).write.parquet(os.path.join(folder, f"incoming-{start + i:03d}"))
        # Each batch arrives as its own file; move the part file up one level.
        sub = os.path.join(folder, f"incoming-{start + i:03d}")
        for name in os.listdir(sub):
            if name.endswith(".parquet"):
                os.rename(os.path.join(sub, name), os.path.join(folder, f"batch-{start + i:03d}.parquet"))


def test_totals_survive_restart_without_double_counting(spark, scratch):
    source = data_dir("odd")
    f = flights(spark, source)
    inbox, out = os.path.join(scratch, "inbox"), os.path.join(scratch, "out")
    os.makedirs(inbox)
    first = f.where(F.col("flight_year") < 2000)
    second = f.where((F.col("flight_year") >= 2000) | F.col("flight_year").isNull())
    _feed(spark, inbox, first, 3)
    run_totals(destination_totals(flights_stream(spark, inbox, "batch-*.parquet", f.schema, 1)), out)
    _feed(spark, inbox, second, 2, start=3)
    run_totals(destination_totals(flights_stream(spark, inbox, "batch-*.parquet", f.schema, 1)), out)
    got = latest_snapshot(spark, os.path.join(out, "snapshots"))
    expected = f.groupBy("destination_airport_code").agg(
        F.sum("passengers").alias("passengers"), F.count(F.lit(1)).alias("row_count")
    )
    assert as_multiset(got.collect()) == as_multiset(expected.collect())


def test_enriched_append_neither_loses_nor_repeats(spark, scratch):
    source = data_dir("sf0.001")
    f, a = flights(spark, source), airport_codes(spark, source)
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    _feed(spark, inbox, f, 2)
    target, ck = os.path.join(scratch, "data"), os.path.join(scratch, "ck")

    def run():
        stream = flights_stream(spark, inbox, "batch-*.parquet", f.schema, 1)
        q = (
            enrich_flights(stream, a).writeStream.format("parquet").option("path", target)
            .option("checkpointLocation", ck).trigger(availableNow=True).start()
        )
        q.awaitTermination()

    run()
    run()
    got = spark.read.parquet(target)
    assert as_multiset(got.collect()) == as_multiset(enrich_flights(f, a).collect())


def test_watermark_drops_rows_behind_it(spark, scratch):
    schema = "destination_airport_code string, passengers long, flight_year long, flight_month long"
    inbox, out = os.path.join(scratch, "inbox"), os.path.join(scratch, "out")
    os.makedirs(inbox)
    batches = [
        [("A", 10, 2000, 1), ("A", 5, 2000, 2)],
        [("A", 7, 2000, 9)],
        [("A", 100, 2000, 1), ("A", 3, 2000, 8)],
    ]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(scratch, f"tmp{i}"))
        for name in os.listdir(os.path.join(scratch, f"tmp{i}")):
            if name.endswith(".parquet"):
                os.rename(os.path.join(scratch, f"tmp{i}", name), os.path.join(inbox, f"b{i}.parquet"))
    stream = flights_stream(spark, inbox, "b*.parquet", spark.createDataFrame([], schema).schema, 1)
    q = (
        monthly_counts(stream, "31 days").writeStream.format("parquet").option("path", os.path.join(out, "data"))
        .option("checkpointLocation", os.path.join(out, "ck")).trigger(availableNow=True).start()
    )
    q.awaitTermination()
    got = {(r.flight_month, r.passengers) for r in spark.read.parquet(os.path.join(out, "data")).collect()}
    # January closed at 10 before the late 100 arrived, which is dropped;
    # August is within the lateness limit of September and still counts.
    assert got == {(1, 10), (2, 5), (8, 3)}


def test_open_months_are_kept_by_few_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(flight_jobs, "MONTH_TASKS", 3)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    flight_jobs.stream_monthly_watermark_counts(spark, data_dir("sf0.001"), scratch)
    kept = [name for name in os.listdir(os.path.join(scratch, "checkpoint", "state", "0")) if name.isdigit()]
    assert len(kept) == 3 and spark.conf.get("spark.sql.shuffle.partitions") == before


def test_yearly_top_destinations_resume_after_restart(spark, scratch):
    from tarmac.plans.reports import top_destinations_each_year
    from tarmac.streaming.flight_jobs import run_top_destinations

    source = data_dir("odd")
    f, a = flights(spark, source), airport_codes(spark, source)
    inbox, out = os.path.join(scratch, "inbox"), os.path.join(scratch, "out")
    os.makedirs(inbox)
    # Late rows: the later years arrive first, the earlier ones after a restart.
    _feed(spark, inbox, f.where(F.col("flight_year") >= 2000), 2)
    run_top_destinations(flights_stream(spark, inbox, "batch-*.parquet", f.schema, 1), a, out)
    _feed(spark, inbox, f.where((F.col("flight_year") < 2000) | F.col("flight_year").isNull()), 2, start=2)
    run_top_destinations(flights_stream(spark, inbox, "batch-*.parquet", f.schema, 1), a, out)
    got = latest_snapshot(spark, os.path.join(out, "snapshots"))
    expected = top_destinations_each_year(spark, source)
    assert got.columns == expected.columns
    assert as_multiset(got.collect()) == as_multiset(expected.collect())


def test_snapshots_rotate_through_a_fixed_number_of_slots(spark, scratch):
    from tarmac.streaming.flight_jobs import snapshot_writer

    path = os.path.join(scratch, "snapshots")
    write = snapshot_writer(path, keep=2)
    for batch_id in range(5):
        write(spark.createDataFrame([(batch_id, "x")], "v int, k string"), batch_id)
    # Replaying the newest batch rewrites its own slot.
    write(spark.createDataFrame([(4, "x")], "v int, k string"), 4)
    slots = sorted(name for name in os.listdir(path) if name.startswith("slot="))
    assert slots == ["slot=0", "slot=1"]
    assert [tuple(r) for r in latest_snapshot(spark, path).collect()] == [(4, "x")]
    assert sorted(r.batch_id for r in spark.read.parquet(path).collect()) == [3, 4]


@pytest.mark.parametrize("files", [1, 3])
def test_jobs_read_a_table_of_one_or_many_files(spark, scratch, files):
    import shutil

    source = data_dir("sf0.001")
    for table in ("flights", "airport_codes"):
        shutil.copy(f"{source}/{table}.parquet", f"{scratch}/{table}.parquet")
    folder = scratch
    if files > 1:
        folder = f"{scratch}/many"
        spark.read.parquet(f"{source}/flights.parquet").repartition(files).write.parquet(f"{folder}/flights.parquet")
        shutil.copy(f"{source}/airport_codes.parquet", f"{folder}/airport_codes.parquet")
    rows = spark.read.parquet(f"{source}/flights.parquet")
    totals = flight_jobs.stream_destination_totals(spark, folder, f"{scratch}/totals")
    assert totals.agg(F.sum("row_count")).first()[0] == rows.count()
    if files > 1:
        # A restart goes on with the files that are new.
        rows.limit(5).write.mode("append").parquet(f"{folder}/flights.parquet")
        totals = flight_jobs.stream_destination_totals(spark, folder, f"{scratch}/totals")
        assert totals.agg(F.sum("row_count")).first()[0] == rows.count() + 5
    assert flight_jobs.stream_enrich_to_folder(spark, folder, f"{scratch}/rich").count() >= rows.count()
    years = rows.where("flight_year IS NOT NULL").select("flight_year").distinct().count()
    top = flight_jobs.stream_top_destinations_by_year(spark, folder, f"{scratch}/top")
    assert top.select("flight_year").distinct().count() == years
    assert flight_jobs.stream_monthly_watermark_counts(spark, folder, f"{scratch}/monthly").columns[0] == "destination_airport_code"
