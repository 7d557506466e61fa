"""Joins of a table with itself by nearness: on the globe, or between texts.

Both find candidates through an equality join on keys that near rows share, so
no two rows that are far apart meet, and then measure each candidate exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.scalars import EARTH_RADIUS_MILES, haversine_miles

# Longest text whose deletions are all hashed; half the letters of a longer one
# still tell it from others.
SHORT_TEXT = 12
HASH_BASE = 0x9E3779B97F4A7C15


def pairs_within_radius(points: DataFrame, key: str, latitude: str, longitude: str, miles: float) -> DataFrame:
    """Pairs of rows at most ``miles`` apart on the globe: key, other_key, miles.

    ``key`` is unique, and is the smaller one of each pair. Points are put into a
    grid of cubes around the globe, as wide as the straight line between two
    points at that distance. Near points are then in the same or touching cubes,
    at the poles and across the date line too. Rows without a position on the
    globe (null or out of range) are left out.
    """
    straight = 2 * math.sin(min(miles / (2 * EARTH_RADIUS_MILES), math.pi / 2))
    width = max(straight * 1.000001, 1e-6)
    on_globe = F.col(latitude).between(-90, 90) & F.col(longitude).between(-180, 180)
    lat, lon = F.radians(latitude), F.radians(longitude)
    place = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    cubes = [F.floor(x / width).alias(f"_{axis}") for axis, x in zip("xyz", place, strict=True)]
    placed = points.where(on_globe).select(F.col(key).alias("_key"), F.col(latitude).alias("_lat"), F.col(longitude).alias("_lon"), *cubes)
    near = F.sequence(F.lit(-1), F.lit(1))
    around = placed
    for axis in "xyz":
        around = around.withColumn("_step", F.explode(near)).withColumn(f"_{axis}", F.col(f"_{axis}") + F.col("_step"))
    around = around.drop("_step").withColumnsRenamed({"_key": "_other", "_lat": "_lat2", "_lon": "_lon2"})
    met = placed.join(around, ["_x", "_y", "_z"]).where(F.col("_key") < F.col("_other"))
    met = met.withColumn("miles", haversine_miles("_lat", "_lon", "_lat2", "_lon2")).where(F.col("miles") <= miles)
    return met.select(F.col("_key").alias(key), F.col("_other").alias(f"other_{key}"), "miles")


def _letters_and_powers(text: str) -> tuple[np.ndarray, np.ndarray]:
    """A mixed number for each character, and the weight of each place."""
    letters = np.array([ord(c) for c in text], np.uint64)
    letters = (letters + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    letters ^= letters >> np.uint64(32)
    powers = np.ones(len(letters), np.uint64)
    if len(letters) > 1:
        np.multiply.accumulate(np.full(len(letters) - 1, HASH_BASE, np.uint64), out=powers[1:])
    return letters, powers


def deletion_hashes(text: str, most: int) -> np.ndarray:
    """Hashes of what is left of ``text`` without any 0 to ``most`` characters.

    Each character counts by its place, so what follows a deleted one is moved
    back by a division; hashes of different texts may be equal by chance.
    """
    letters, powers = _letters_and_powers(text)
    sums = np.append(np.uint64(0), np.cumsum(letters * powers, dtype=np.uint64))
    back = pow(HASH_BASE, -1, 1 << 64)
    done, at, found = np.zeros(1, np.uint64), np.zeros(1, np.int64), []
    for gone in range(min(most, len(letters)) + 1):
        shift = np.uint64(pow(back, gone, 1 << 64))
        found.append(done + (sums[-1] - sums[at]) * shift + np.uint64(len(letters) - gone))
        # The next character to go is any later one.
        counts = len(letters) - at
        which = np.repeat(np.arange(len(at)), counts)
        later = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + at[which]
        done, at = done[which] + (sums[later] - sums[at[which]]) * shift, later + 1
    return np.unique(np.concatenate(found))


def letter_choice_hashes(text: str, edits: int) -> np.ndarray:
    """Hashes of what is left of ``text`` under each of several choices of letters.

    Two texts ``edits`` apart differ in at most 2 * ``edits`` letters of the
    alphabet. Each letter has a fixed number of 2 * ``edits`` + 1 bits, and so has
    each choice, which keeps the letters that share an odd number of bits with it.
    Any 2 * ``edits`` letters are all left out by some choice, as that many linear
    equations in one more unknown have a solution besides zero. So such texts
    share a hash, however long they are, and each choice keeps half the letters.
    """
    letters, powers = _letters_and_powers(text)
    choices = np.arange(1, 1 << (2 * edits + 1), dtype=np.uint64)[:, None]
    bits = letters % np.uint64(len(choices)) + np.uint64(1)
    kept = np.bitwise_count(choices & bits) % 2 == 1
    places = np.cumsum(kept, axis=1) - kept
    return np.where(kept, letters * powers[places], np.uint64(0)).sum(axis=1, dtype=np.uint64) + choices[:, 0]


def shared_hashes(text: str, edits: int) -> np.ndarray:
    """Hashes of which any two texts at most ``edits`` apart share one.

    A text just above ``SHORT_TEXT`` may be near a short one, so the longest short
    texts have the hashes of both kinds.
    """
    found = []
    if len(text) <= SHORT_TEXT:
        found.append(deletion_hashes(text, edits))
    if len(text) + edits > SHORT_TEXT:
        found.append(letter_choice_hashes(text, edits))
    return np.unique(np.concatenate(found))


def pairs_within_edits(rows: DataFrame, key: str, text: str, edits: int) -> DataFrame:
    """Pairs of rows whose texts are at most ``edits`` insertions, deletions or
    replacements of single characters apart: key, other_key, distance.

    ``key`` is unique, and is the smaller one of each pair. Texts meet by their
    ``shared_hashes`` and are measured there, so only near ones go further. Equal
    texts are compared once for all their rows. Null texts match nothing.
    """
    named = rows.where(F.col(text).isNotNull()).select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    texts = named.groupBy("_text").agg(F.min("_key").alias("_class"), F.max("_key").alias("_last"))

    @F.pandas_udf("array<long>")
    def hashes(batch: pd.Series) -> pd.Series:
        return batch.map(lambda one: shared_hashes(one, edits).view(np.int64))

    # Texts are few bytes, so Spark would leave them all to one task.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = texts.select("_text", "_class").repartition(tasks)
    hashed = spread.select("_text", "_class", F.explode(hashes("_text")).alias("_hash"))
    # There are dozens of hashes for each text, so neither side is broadcast. Both
    # sides are the same columns under the same names, so they are shuffled once.
    one, two = hashed.alias("one"), hashed.alias("two").hint("merge")
    met = one.join(two, F.col("one._hash") == F.col("two._hash")).where(F.col("one._class") < F.col("two._class"))
    met = met.select(F.col("one._text").alias("_text"), F.col("two._text").alias("_text2"))
    measured = met.withColumn("distance", F.levenshtein("_text", "_text2", edits)).where(F.col("distance") >= 0).distinct()
    equal = texts.where(F.col("_class") < F.col("_last")).select("_text", F.col("_text").alias("_text2"), F.lit(0).alias("distance"))
    links = measured.union(equal)
    second = named.select(F.col("_key").alias("_key2"), F.col("_text").alias("_text2"))
    pairs = links.join(named, "_text").join(second, "_text2")
    pairs = pairs.where((F.col("distance") > 0) | (F.col("_key") < F.col("_key2")))
    return pairs.select(F.least("_key", "_key2").alias(key), F.greatest("_key", "_key2").alias(f"other_{key}"), "distance")
