"""Structured Streaming jobs over flights rows as they arrive."""

from tarmac.streaming.flight_jobs import (
    flights_stream,
    latest_snapshot,
    stream_destination_totals,
    stream_enrich_to_folder,
    stream_monthly_watermark_counts,
    stream_top_destinations_by_year,
)

__all__ = [
    "flights_stream",
    "latest_snapshot",
    "stream_destination_totals",
    "stream_enrich_to_folder",
    "stream_monthly_watermark_counts",
    "stream_top_destinations_by_year",
]
