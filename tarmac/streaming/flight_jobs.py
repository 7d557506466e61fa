"""Streaming jobs: flights rows arrive as files in a folder.

Progress lives in a checkpoint folder, so a stopped job restarts where it
left off. Sinks are exactly-once:

* Appended rows go to a Parquet file sink, whose commit log lists only the
  files of finished micro-batches.
* Running totals are kept in Spark's state store and re-emitted whole each
  micro-batch. ``foreachBatch`` writes batch N, tagged with N, into one of
  a few rotating slots (``slot = N mod keep``) with dynamic overwrite. A
  replayed batch rewrites its own slot instead of adding a second copy,
  storage holds ``keep`` snapshots however long the stream runs, and while
  one slot is being replaced the others still hold complete snapshots.
  Readers take the snapshot with the highest batch number.

By default a job drains what is available and stops (``availableNow``);
pass another trigger to keep it running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarmac.plans.enrichment import enrich_flights
from tarmac.plans.reports import rank_and_name
from tarmac.plans.tables import FLIGHTS, airport_codes
from tarmac.sources.storage import output_folder
from tarmac.sources.tables import table_path

DEST = "destination_airport_code"

# Tasks that keep the open months. These are few rows, and each task reports to
# Spark's driver in every batch.
MONTH_TASKS = 8

# Columns of the snapshots that the running totals and rankings write.
TOTALS = f"{DEST} string, passengers long, row_count long"
TOP_DESTINATIONS = (
    "flight_year long, rank int, name string, iata_code string, total_inbound_passengers long, "
    "total_inbound_flights long, average_daily_passengers double, average_inbound_flights double"
)


def flights_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str = "*.parquet",
    schema: StructType | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Flights rows from the Parquet files that appear in ``folder``.

    The schema is given, never inferred per batch; by default it is read
    once from the footer of the files already present.
    """
    if schema is None:
        schema = spark.read.option("pathGlobFilter", file_glob).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def table_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
    schema: StructType | str | None = None,
) -> DataFrame:
    """A Parquet table of a data folder read as a stream, be it one file or a
    folder of files; the schema is the stored one unless another is given.

    Spark takes no single file as a stream's path, but it takes a pattern; one
    letter in brackets makes the table's own path one.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(schema or spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def _data_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return table_stream(spark, data_dir, FLIGHTS, max_files_per_trigger)


def snapshot_writer(path: str, keep: int = 2):
    """A ``foreachBatch`` function writing batch N, with a ``batch_id``
    column, as partition ``slot=N % keep`` of ``path``; replaying batch N
    rewrites the same slot. ``keep`` is at least 2, so a complete snapshot
    is always readable."""
    if keep < 2:
        raise ValueError("keep must be at least 2")

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .withColumn("slot", F.lit(batch_id % keep).cast("int"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("slot")
            .parquet(path)
        )

    return write


def latest_snapshot(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """The newest complete snapshot written by ``snapshot_writer``.

    With the snapshots' ``schema`` a stream that has had no rows yet gives an
    empty table."""
    reader = spark.read.schema(f"{schema}, batch_id long, slot int") if schema else spark.read
    snapshots = reader.parquet(path)
    newest = snapshots.agg(F.max("batch_id")).first()[0]
    return snapshots.where(F.col("batch_id") == newest).drop("batch_id", "slot")


def run_totals(
    totals: DataFrame,
    out_dir: str,
    trigger: dict | None = None,
    transform=None,
) -> None:
    """Run a streaming aggregate in complete mode into snapshots under
    ``out_dir/snapshots``, optionally reshaping each batch with ``transform``."""
    write = snapshot_writer(f"{out_dir}/snapshots")

    def each(batch: DataFrame, batch_id: int) -> None:
        write(transform(batch) if transform else batch, batch_id)

    query = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(each)
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    query.awaitTermination()


def destination_totals(stream: DataFrame) -> DataFrame:
    """Running inbound passengers and rows per destination code."""
    return stream.groupBy(DEST).agg(F.sum("passengers").alias("passengers"), F.count(F.lit(1)).alias("row_count"))


def stream_destination_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep running passenger totals per destination code as flights rows
    arrive; returns the latest totals table."""
    out = out_dir or output_folder(spark, "stream_destination_totals")
    run_totals(destination_totals(_data_stream(spark, data_dir)), out)
    return latest_snapshot(spark, f"{out}/snapshots", TOTALS)


def run_top_destinations(stream: DataFrame, airports: DataFrame, out_dir: str, k: int = 10, trigger: dict | None = None) -> None:
    """Keep each year's ``k`` busiest destination codes of ``stream`` as
    snapshots under ``out_dir``.

    The state holds one row per (year, code); each batch ranks that small
    table and names the codes against ``airports``.
    """
    grouped = stream.where(F.col("flight_year").isNotNull()).groupBy("flight_year", DEST).agg(
        F.sum("passengers").alias("_total"), F.count(F.lit(1)).alias("_rows"), F.avg("flights").alias("_mean")
    )

    def report(batch: DataFrame) -> DataFrame:
        return rank_and_name(batch, airports, DEST, k=k, partition=["flight_year"])

    run_totals(grouped, out_dir, trigger, transform=report)


def stream_top_destinations_by_year(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Maintain each year's ten busiest destination codes as rows arrive;
    returns the latest ranking."""
    out = out_dir or output_folder(spark, "stream_top_destinations")
    run_top_destinations(_data_stream(spark, data_dir), airport_codes(spark, data_dir), out)
    return latest_snapshot(spark, f"{out}/snapshots", TOP_DESTINATIONS)


def stream_enrich_to_folder(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Enrich arriving flights rows with airport details and append them to
    a Parquet folder; returns the folder's committed content."""
    out = out_dir or output_folder(spark, "stream_enriched")
    enriched = enrich_flights(_data_stream(spark, data_dir), airport_codes(spark, data_dir))
    query = (
        enriched.writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{out}/data")
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(f"{out}/data")


def monthly_counts(stream: DataFrame, lateness: str = "92 days") -> DataFrame:
    """Monthly passengers and rows per destination, closed by a watermark.

    A row's event time is the first day of its month. The watermark trails
    the newest month seen by ``lateness``; a month is emitted once the
    watermark passes it, and rows for months behind the watermark are
    dropped. Rows without a valid year and month (or with a year outside
    the calendar) have no event time and are left out.
    """
    month_start = F.try_make_timestamp(
        F.col("flight_year").cast("int"), F.col("flight_month").cast("int"), F.lit(1), F.lit(0), F.lit(0), F.lit(0)
    )
    valid = stream.where(F.col("flight_year").isNotNull() & F.col("flight_month").between(1, 12))
    timed = valid.withColumn("month_start", month_start).where(F.col("month_start").isNotNull())
    timed = timed.withWatermark("month_start", lateness)
    return timed.groupBy(DEST, "month_start", "flight_year", "flight_month").agg(
        F.sum("passengers").alias("passengers"), F.count(F.lit(1)).alias("row_count")
    )


def stream_monthly_watermark_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lateness: str = "92 days",
    max_files_per_trigger: int | None = 1,
) -> DataFrame:
    """Stream monthly passenger totals per destination into a folder,
    closing each month after ``lateness`` and dropping rows later than that.

    Lateness is judged between batches, so by default each file of the table
    is a batch of its own. The session's number of shuffle partitions is set
    to ``MONTH_TASKS`` while the stream starts, which keeps it from then on."""
    out = out_dir or output_folder(spark, "stream_monthly_counts")
    counts = monthly_counts(_data_stream(spark, data_dir, max_files_per_trigger), lateness)
    writer = (
        counts.writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{out}/data")
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
    )
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", MONTH_TASKS)
    try:
        query = writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    query.awaitTermination()
    return spark.read.parquet(f"{out}/data").select(DEST, "flight_year", "flight_month", "passengers", "row_count")


STREAM_DESTINATION_TOTALS_SQL = """
SELECT destination_airport_code, CAST(sum(passengers) AS BIGINT) AS passengers, count(*) AS row_count
FROM flights GROUP BY 1
"""
