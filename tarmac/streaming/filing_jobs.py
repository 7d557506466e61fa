"""Streaming jobs over traffic filings, read in order of receipt."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tarmac.functions.scalars import clean_code
from tarmac.plans.tables import TRAFFIC_FILINGS
from tarmac.sources.storage import output_folder
from tarmac.streaming.flight_jobs import table_stream

FILINGS = (
    "filing_id long, filed_at timestamp_ntz, destination_airport_code string, "
    "flight_year long, flight_month long, passengers long"
)
SILENCES = "airport_code string, last_at long, resumed_at long"

#: The watermark trails the newest filing by this much, so that filings of that
#: very time may still come in a later batch.
TRAIL_MS = 1000


def _gap_finder(silence_ms: int):
    """The state function: an airport's last filing, and the silences it ends.

    Times are milliseconds. A silence is reported when its time has passed, and
    once more with its end when a filing comes.
    """

    def find(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = []
        if state.hasTimedOut:
            (last,) = state.get
            rows.append((key[0], last, None))
            # Without a new timer the airport waits for its next filing.
            state.update((last,))
        else:
            # One delivery a day: different times are few, however many filings there are.
            times = set()
            for batch in batches:
                times.update(batch["at"].tolist())
            last = state.get[0] if state.exists else None
            for at in sorted(times):
                if last is not None and at - last > silence_ms:
                    rows.append((key[0], last, at))
                last = at if last is None else max(last, at)
            state.update((last,))
            due = last + silence_ms - TRAIL_MS
            if due > state.getCurrentWatermarkMs():
                state.setTimeoutTimestamp(due)
            else:
                rows.append((key[0], last, None))
        frame = pd.DataFrame(rows, columns=["airport_code", "last_at", "resumed_at"])
        yield frame.astype({"last_at": "int64", "resumed_at": "Int64"})

    return find


def _distinct_times(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each airport's filing times once per batch, before they are shuffled."""
    for batch in batches:
        if batch.num_rows:
            table = pa.Table.from_batches([batch]).group_by(["airport_code", "at"]).aggregate([])
            yield from table.select(["airport_code", "at"]).to_batches()


def filing_gaps(filings: DataFrame, silence_days: int = 60) -> DataFrame:
    """Silences found in a stream of filings: airport_code, last_at, resumed_at
    (milliseconds).

    An airport falls silent when more than ``silence_days`` pass without a filing.
    The passing of time is told by all filings, those without a code included. A
    silence appears once when it is noticed (resumed_at null) and once when it ends.
    """
    start = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    at = F.timestamp_diff("MILLISECOND", start, F.col("filed_at"))
    coded = filings.select(F.coalesce(clean_code("destination_airport_code"), F.lit("")).alias("airport_code"), at.alias("at"))
    times = coded.mapInArrow(_distinct_times, "airport_code string, at long")
    timed = times.withColumn("time", F.timestamp_millis("at")).withWatermark("time", f"{TRAIL_MS} milliseconds")
    found = timed.groupBy("airport_code").applyInPandasWithState(
        _gap_finder(silence_days * 86_400_000), SILENCES, "last_at long", "append", GroupStateTimeout.EventTimeTimeout
    )
    return found.where("airport_code <> ''")


def stream_filing_gaps(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    silence_days: int = 60,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Watch filings as they arrive and report every airport that stops filing,
    and when it resumes.

    Run again with the same ``out_dir`` it goes on with the files that are new.
    Files must arrive in order of ``filed_at``; those read together may overlap.
    By default all files that are there are read together.
    """
    out = out_dir or output_folder(spark, "stream_filing_gaps")
    stream = table_stream(spark, data_dir, TRAFFIC_FILINGS, max_files_per_trigger, FILINGS)
    query = (
        filing_gaps(stream, silence_days)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{out}/silences")
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    found = spark.read.schema(SILENCES).parquet(f"{out}/silences")
    merged = found.groupBy("airport_code", "last_at").agg(F.max("resumed_at").alias("resumed_at"))
    start = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")

    def time(column: str):
        return F.timestamp_add("MILLISECOND", F.col(column), start)

    return merged.select("airport_code", time("last_at").alias("last_filed_at"), time("resumed_at").alias("resumed_at"))


STREAM_FILING_GAPS_SQL = """
WITH f AS (
  SELECT DISTINCT nullif(translate(trim(destination_airport_code, ' '), 'abcdefghijklmnopqrstuvwxyz',
                                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS airport_code, filed_at
  FROM traffic_filings),
n AS (SELECT airport_code, filed_at AS last_filed_at,
             lead(filed_at) OVER (PARTITION BY airport_code ORDER BY filed_at) AS resumed_at
      FROM f WHERE airport_code IS NOT NULL)
SELECT * FROM n
WHERE coalesce(resumed_at, (SELECT max(filed_at) FROM traffic_filings)) - last_filed_at > INTERVAL 60 DAYS
"""
