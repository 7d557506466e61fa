"""Connected components of a link table, without gathering links anywhere.

Every node is rewired to the smallest node it can see, in alternating steps:
larger neighbours first, then smaller ones. Links end up as stars around the
smallest id of each component. A step aggregates with a map-side minimum and
joins it back, so a node linked to a large share of all others is never held
by one task. Each pass is written with ``checkpoint`` to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.sources.storage import checkpoint_root


def _rewired(links: DataFrame, larger: bool) -> DataFrame:
    """One step over directed links (a, b): the neighbours of each ``a`` that
    are larger (or smaller) than it move to the smallest neighbour of ``a``."""
    low = F.least("a", "b")
    high = F.greatest("a", "b")
    if larger:
        both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        moved = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.least("m", "a").alias("b"))
        return moved.where("a <> b").distinct()
    down = links.select(high.alias("a"), low.alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    own = least.select("a", F.col("m").alias("b"))
    return moved.union(own).where("a <> b").distinct()


def component_ids(links: DataFrame, first: str, second: str) -> DataFrame:
    """Component of each linked node: columns ``node`` and ``component_id``.

    ``links`` names two ids a row, in either order; loops, repeats and nulls
    are ignored. ``component_id`` is the smallest id of the component. Nodes
    without links to others do not appear. An empty table gives no rows.
    """
    checkpoint_root(links.sparkSession)
    stars = (
        links.select(F.col(first).cast("long").alias("a"), F.col(second).cast("long").alias("b"))
        .where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
        .checkpoint()
    )

    def seen(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    before = seen(stars)
    while before[0]:
        stars = _rewired(_rewired(stars, True), False).checkpoint()
        now = seen(stars)
        if now == before:
            break
        before = now
    least = stars.select(F.col("b").alias("node"), F.col("b").alias("component_id")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component_id")).union(least)
