"""Shares of a yes-or-no label by ever finer groups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def backoff_share(
    train: DataFrame, rows: DataFrame, positive: Column, levels: Sequence[Mapping[str, Column]], strength: float = 10.0
) -> DataFrame:
    """Add ``share``, the estimated share of positive training rows like each row.

    Each level names its group columns and how to derive them, from coarse to
    fine. An estimate starts as the share of all training rows (a half if there
    are none). Each level moves it towards the share in the row's own group, as if
    ``strength`` rows spoke for the estimate so far. A group without training
    rows, or with a null key, leaves it as it is, so rows never seen fall back on
    coarser groups. ``rows`` keep their columns and number.
    """
    counts = [F.count(F.when(positive, 1)).alias("_yes"), F.count(F.lit(1)).alias("_all")]
    start = train.agg(*counts).select(F.coalesce(F.try_divide("_yes", "_all"), F.lit(0.5)).alias("share"))
    out = rows.crossJoin(F.broadcast(start))
    for level in levels:
        keys = {f"_{name}": key for name, key in level.items()}
        groups = train.select(*[key.alias(name) for name, key in keys.items()], positive.alias("_positive"))
        groups = groups.groupBy(*keys).agg(F.count(F.when(F.col("_positive"), 1)).alias("_yes"), F.count(F.lit(1)).alias("_all"))
        met = out.withColumns(keys).join(groups, list(keys), "left")
        moved = (F.col("_yes") + strength * F.col("share")) / (F.col("_all") + strength)
        out = met.withColumn("share", F.coalesce(moved, "share")).drop(*keys, "_yes", "_all")
    return out
