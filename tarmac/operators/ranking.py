"""Sorting, top-k and row numbering.

Three shapes, each planned to stay distributed:

* ``top_k``: a sort followed by a limit plans as ``TakeOrderedAndProject``;
  every task keeps its own k best rows and only those are merged.
* ``top_k_per_group``: ``row_number() <= k`` over a partitioned window plans
  a partial ``WindowGroupLimit`` before the shuffle, so even a group holding
  a third of all rows ships at most k rows per task.
* ``global_row_number``: numbering every row of a table in one order. A
  window without ``partitionBy`` would move all rows into one task; instead
  rows are range-partitioned on the order, numbered in place within each
  range, and shifted by the sizes of the earlier ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.joins import broadcast_if_small
from tarmac.sources.storage import checkpoint_root


def sort_desc(df: DataFrame, column: str, tiebreak: Sequence[Column] = ()) -> DataFrame:
    """Sort the whole table descending on ``column``, nulls last."""
    return df.orderBy(F.col(column).desc_nulls_last(), *tiebreak)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``."""
    return df.orderBy(*order).limit(k)


def rank_rows(
    df: DataFrame,
    order: Sequence[Column],
    partition: Sequence[str] = (),
    name: str = "rank",
) -> DataFrame:
    """Number rows 1..n in ``order`` within each partition.

    Without a partition this runs in one task; use it on small inputs (a
    top-k result) and ``global_row_number`` on whole tables.
    """
    window = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(name, F.row_number().over(window).cast("int"))


def top_k_per_group(
    df: DataFrame,
    partition: Sequence[str],
    order: Sequence[Column],
    k: int,
    name: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group, numbered 1..k in ``order``."""
    ranked = rank_rows(df, order, partition, name)
    return ranked.where(F.col(name) <= k)


def _ranged(df: DataFrame, order: Sequence[Column], partitions: int | None) -> DataFrame:
    """Rows range-partitioned and sorted on ``order``, with the partition
    number ``_range`` and the 0-based position inside it ``_local``,
    materialized with ``checkpoint``.

    The position is read from ``monotonically_increasing_id`` right after
    the sort in the same task, whose low 33 bits count the partition's rows
    in output order. Range bounds come from sampling, so two evaluations of
    the same plan (for instance the branch that counts partition sizes and
    the branch that numbers rows) could draw different bounds. The
    checkpoint writes the numbered rows once to the session's checkpoint
    folder, so every later branch, and every retried task, reads the same
    partitions and positions.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    part = F.spark_partition_id()
    numbered = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_range", part)
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33))
    )
    return numbered.checkpoint(eager=True)


def global_row_number(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Number all rows 1..n in ``order`` without a single-task window.

    ``order`` must be a total order (end it with a unique key) for the
    numbers to be deterministic. Rows are shuffled once, into range
    partitions, and written once by ``checkpoint``; only one count per
    range partition reaches a small broadcast table of offsets.
    """
    ranged = _ranged(df, order, partitions)
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (
        ranged.join(F.broadcast(offsets), "_range")
        .withColumn(name, F.col("_offset") + F.col("_local") + 1)
        .drop("_range", "_offset", "_local")
    )


def row_number_within(
    df: DataFrame,
    partition: Sequence[str],
    order: Sequence[Column],
    name: str = "rank",
    partitions: int | None = None,
) -> DataFrame:
    """Number rows 1..n in ``order`` within each ``partition`` group, with no
    limit on group size.

    A partitioned window sorts each group in one task, so a group holding a
    third of the table would hold a third of the work. Here rows are
    range-partitioned on (group, order), which spreads a large group over
    many partitions, and numbered in place. A small table holds, per
    (partition, group), the group's rows in earlier partitions; it has at
    most one row per partition plus one per group, so even a hot group adds
    only one row per partition it spans. ``order`` must make the order total
    within a group.
    """
    full = [F.col(c).asc_nulls_last() for c in partition] + list(order)
    ranged = _ranged(df, full, partitions)
    keys = ["_range", *partition]
    pieces = ranged.groupBy(*keys).agg(F.count(F.lit(1)).alias("_size"), F.min("_local").alias("_first"))
    earlier = Window.partitionBy(*partition).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.select(
        *[F.col(c).alias(f"_g{c}") for c in keys],
        "_first",
        F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"),
    )
    cond = None
    for c in keys:
        eq = ranged[c].eqNullSafe(offsets[f"_g{c}"])
        cond = eq if cond is None else cond & eq
    joined = ranged.join(broadcast_if_small(offsets), cond, "inner")
    return joined.withColumn(name, F.col("_local") - F.col("_first") + F.col("_before") + 1).drop(
        "_range", "_local", "_first", "_before", *[f"_g{c}" for c in keys]
    )
