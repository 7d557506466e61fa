"""Weighted graphs as tables of links: importance scores and two-leg paths."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.joins import broadcast_if_small, fits_broadcast
from tarmac.sources.storage import checkpoint_root

#: Parts of a hub's links when the second legs are too large to broadcast.
HUB_PARTS = 16


def importance(
    links: DataFrame, source: str, target: str, weight: str, damping: float = 0.85, tolerance: float = 1e-5
) -> DataFrame:
    """Score every node by the weight it receives, counting more what comes from
    nodes with a high score.

    ``links`` has one row per (source, target) with a weight above 0. A node
    passes ``damping`` of its score on, in proportion to the weights of its links;
    the rest, and the scores of nodes without links of their own, is dealt out
    evenly. Scores sum to 1. Steps are repeated until no score can be off by more
    than the share ``tolerance`` of itself. Columns: node, score.

    A step joins the scores to the links and sums them map-side first, so a hub
    costs one row per task. Each step is cut off by ``checkpoint``. An empty table
    of links gives no rows.
    """
    checkpoint_root(links.sparkSession)
    out = links.groupBy(source).agg(F.sum(weight).alias("_out"))
    shares = links.join(out, source).select(
        F.col(source).alias("_source"), F.col(target).alias("_target"), (F.col(weight) / F.col("_out")).alias("_share")
    )
    shares = shares.checkpoint()
    ends = shares.select(F.explode(F.array("_source", "_target")).alias("node")).distinct().checkpoint()
    count = ends.count()
    if not count:
        return ends.withColumn("score", F.lit(0.0))
    small = fits_broadcast(ends)
    received, total = ends.withColumn("received", F.lit(1.0 / count)), 1.0
    while True:
        # What no link passed on comes from nodes without links, and goes to all.
        even = (1 - damping + damping * (1 - total)) / count
        scores = received.select("node", (F.lit(even) + damping * F.col("received")).alias("score"), "received")
        known = scores.select(F.col("node").alias("_source"), "score")
        passed = shares.join(F.broadcast(known) if small else known, "_source")
        passed = passed.groupBy("_target").agg(F.sum(F.col("score") * F.col("_share")).alias("_new"))
        new = F.coalesce("_new", F.lit(0.0))
        step = scores.join(F.broadcast(passed) if small else passed, F.col("node") == F.col("_target"), "left")
        step = step.select("node", new.alias("received"), F.abs(new - F.col("received")).alias("change")).checkpoint()
        moved, now = step.agg(F.sum("change"), F.sum("received")).first()
        # Later steps change the scores by a shrinking series of at most this sum.
        left = damping / (1 - damping) * damping * (moved + abs(now - total))
        received, total = step.select("node", "received"), now
        if left <= tolerance * (1 - damping) / count:
            even = (1 - damping + damping * (1 - total)) / count
            return received.select("node", (F.lit(even) + damping * F.col("received")).alias("score"))


def two_leg_paths(links: DataFrame, source: str, target: str, length: str) -> DataFrame:
    """The shortest way over one other node for each pair of nodes that no link joins.

    ``links`` has one row per (source, target); loops are ignored. Returns
    source, target, via, total (length of both legs; of equal ones the smallest
    via) and options (number of nodes it could go over).

    Ways are summed up map-side, so those over a hub stay within the tasks that
    find them. Second legs too many to broadcast are joined by parts of each hub.
    """
    links = links.where(F.col(source) != F.col(target))
    first = links.select(F.col(source).alias("_from"), F.col(target).alias("_via"), F.col(length).alias("_first"))
    second = links.select(F.col(source).alias("_via"), F.col(target).alias("_to"), F.col(length).alias("_second"))
    if fits_broadcast(second):
        legs = first.join(F.broadcast(second), "_via")
    else:
        first = first.withColumn("_part", F.pmod(F.xxhash64("_from"), F.lit(HUB_PARTS)))
        second = second.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(HUB_PARTS - 1).cast("long"))))
        legs = first.join(second, ["_via", "_part"])
    way = F.struct((F.col("_first") + F.col("_second")).alias("total"), F.col("_via").alias("via"))
    best = legs.where(F.col("_from") != F.col("_to")).groupBy("_from", "_to").agg(
        F.min(way).alias("way"), F.count(F.lit(1)).alias("options")
    )
    direct = links.select(F.col(source).alias("_from"), F.col(target).alias("_to"))
    best = best.join(broadcast_if_small(direct), ["_from", "_to"], "left_anti")
    return best.select(F.col("_from").alias(source), F.col("_to").alias(target), "way.via", "way.total", "options")
