"""Hard negatives: rows of another label that score nearly as high as a positive.

Scores are inner products of integer vectors, and they are exact. The vectors
are taken modulo several small primes, so that float32 matrix products of the
residues are exact too, and each score is put together from its residues
(Chinese remainder theorem). A first search finds each anchor's positives, a
second one the negatives within the window that each positive's score opens.

Anchors are sent to blocks of candidates in portions of bounded size, and each
block returns only its best rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.joins import broadcast_if_small
from tarmac.sources.storage import checkpoint_root

#: Components multiplied at once, and the largest prime: sums of this many
#: products of residues, each up to half a prime, stay below 2 ** 24.
SLICE = 256
LARGEST_PRIME = 509

#: Candidates in a block, anchors in a block, and blocks of anchors sent at once.
CANDIDATES = 4096
ANCHORS = 1024
PORTION = 32

BLOCK = "width int, rows int, ids binary, labels binary, vectors binary, low binary, high binary"


def primes(product: int) -> list[int]:
    """The largest primes up to ``LARGEST_PRIME`` whose product passes ``product``."""
    found, total, number = [], 1, LARGEST_PRIME
    while total <= product:
        if number < 3:
            raise ValueError("scores don't fit in 64 bits")
        if all(number % d for d in range(2, int(number**0.5) + 1)):
            found.append(number)
            total *= number
        number -= 1
    return found


def exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``left @ right.T`` of int64 matrices, by residues in float32.

    Raises ``ValueError`` if scores may pass 61 bits.
    """
    most = int(np.abs(left).max(initial=0)) * int(np.abs(right).max(initial=0)) * left.shape[1]
    if most >= 1 << 61:
        raise ValueError("scores don't fit in 64 bits")
    total, step = np.zeros((len(left), len(right)), np.int64), 1
    for prime in primes(2 * most):
        residue = np.zeros(total.shape, np.int64)
        for at in range(0, left.shape[1], SLICE):
            sides = []
            for side in (left, right):
                part = side[:, at : at + SLICE] % prime
                part[part > prime // 2] -= prime
                sides.append(part.astype(np.float32))
            residue += (sides[0] @ sides[1].T).astype(np.int64)
        # The next digit, in the mixed base of the primes so far.
        total += (residue - total) % prime * pow(step, -1, prime) % prime * step
        step *= prime
    total[total > step // 2] -= step
    return total


def labelled_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """Rows (vec_id, label, vector) with each component x as floor(scale * x).

    Rows without an id or label are left out, and so are vectors that are null
    or empty, or hold null, infinite or NaN components.
    """
    wide = F.transform("embedding", lambda x: x.cast("double"))
    sound = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    named = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0)
    return vectors.where(named & sound).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("label").cast("long").alias("label"),
        F.transform(wide, lambda x: F.floor(x * scale).cast("long")).alias("vector"),
    )


def _packed(rows: DataFrame, most: int) -> DataFrame:
    """Rows (vec_id, label, vector, low, high) of one vector length each packed
    into rows of up to ``most``, ids ascending."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, labels, low, high = (batch.column(i).to_numpy() for i in (0, 1, 3, 4))
            sizes = batch.column(2).value_lengths().to_numpy()
            flat, starts = batch.column(2).flatten().to_numpy(), np.cumsum(sizes) - sizes
            order, out = np.lexsort([ids, sizes]), []
            for width in np.unique(sizes):
                own = order[sizes[order] == width]
                for i in range(0, len(own), most):
                    part = own[i : i + most]
                    table = flat[starts[part][:, None] + np.arange(width)]
                    columns = (ids[part], labels[part], table, low[part], high[part])
                    out.append({"width": int(width), "rows": len(part)} | {n: c.astype(np.int64).tobytes() for n, c in zip(("ids", "labels", "vectors", "low", "high"), columns, strict=True)})
            shape = [("width", pa.int32()), ("rows", pa.int32()), *[(n, pa.binary()) for n in ("ids", "labels", "vectors", "low", "high")]]
            yield pa.RecordBatch.from_pylist(out, pa.schema(shape))

    return rows.select("vec_id", "label", "vector", "low", "high").mapInArrow(pack, BLOCK)


def best_rows(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``k`` highest allowed scores of each row; of
    equal scores the first column counts first."""
    rows, columns = [], []
    for row in np.flatnonzero(allowed.any(axis=1)):
        open_ = np.flatnonzero(allowed[row])
        score = scores[row, open_]
        if len(open_) > k:
            near = score >= np.partition(score, len(score) - k)[len(score) - k]
            open_, score = open_[near], score[near]
        best = open_[np.argsort(-score, kind="stable")[:k]]
        rows.append(np.full(len(best), row))
        columns.append(best)
    none = [np.zeros(0, np.int64)]
    return np.concatenate(rows or none), np.concatenate(columns or none)


def _search(candidates: DataFrame, anchors: DataFrame, k: int, allowed: Callable) -> DataFrame:
    """Each anchor row's ``k`` best candidates: anchor_id, low, high, vec_id, score, rank.

    ``allowed(scores, anchor, candidate)`` tells which pairs count; both sides
    are dicts of the columns of a block.
    """

    def side(row: dict, prefix: str) -> dict:
        return {n: np.frombuffer(row[prefix + n], np.int64) for n in ("ids", "labels", "vectors", "low", "high")}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                anchor, other = side(row, "a_"), side(row, "")
                scores = exact_products(*(x["vectors"].reshape(-1, row["width"]) for x in (anchor, other)))
                open_ = allowed(scores, anchor, other) & (anchor["ids"][:, None] != other["ids"])
                at, best = best_rows(scores, open_, k)
                columns = {"anchor_id": anchor["ids"][at], "low": anchor["low"][at], "high": anchor["high"][at], "vec_id": other["ids"][best], "score": scores[at, best]}
                yield pa.RecordBatch.from_pydict(columns)

    blocks = -(-anchors.count() // ANCHORS)
    told = anchors.repartition(max(1, blocks), "vec_id", "low", "high")
    told = _packed(told, ANCHORS).withColumn("block", F.monotonically_increasing_id()).checkpoint()
    names = [row["block"] for row in told.select("block").collect()]
    found = None
    for i in range(0, max(1, len(names)), PORTION):
        part = told.where(F.col("block").isin(names[i : i + PORTION]))
        part = part.select(*[F.col(c).alias(f"a_{c}") for c in told.columns])
        met = candidates.join(F.broadcast(part), F.col("width") == F.col("a_width"))
        part = met.mapInArrow(search, "anchor_id long, low long, high long, vec_id long, score long")
        found = part if found is None else found.union(part)
    order = Window.partitionBy("anchor_id", "low", "high").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, percent: int = 80
) -> DataFrame:
    """The best negatives just below each positive of each anchor.

    Both sides hold (vec_id, label, vector) with integer components; anchors
    are rows of ``vectors``. An anchor's positives are the ``positives`` other
    rows of its label with the highest inner products. For each of them, the
    ``negatives`` rows of other labels are returned that score highest among
    those with ``percent`` to 100 per cent of the positive's score. Ties go to
    the smaller vec_id. Only vectors of the anchor's length are compared.

    Columns: anchor_id, positive_id, rank (from 1), negative_id,
    positive_score, negative_score. Anchors without positives, and positives
    without negatives in their window, give no rows. A repeated vec_id counts as
    often as it occurs as a candidate, and once as an anchor.
    """
    checkpoint_root(vectors.sparkSession)
    none = F.lit(0).cast("long")
    candidates = _packed(vectors.select("*", none.alias("low"), none.alias("high")), CANDIDATES).checkpoint()
    anchors = anchors.dropDuplicates(["vec_id"]).checkpoint()

    def same_label(scores: np.ndarray, anchor: dict, other: dict) -> np.ndarray:
        return anchor["labels"][:, None] == other["labels"]

    def in_window(scores: np.ndarray, anchor: dict, other: dict) -> np.ndarray:
        inside = (scores >= anchor["low"][:, None]) & (scores <= anchor["high"][:, None])
        return inside & (anchor["labels"][:, None] != other["labels"])

    first = _search(candidates, anchors.select("*", none.alias("low"), none.alias("high")), positives, same_label)
    first = first.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint()
    # The least whole score that is percent / 100 of the positive's, or more.
    least = F.ceil(F.col("positive_score").cast("decimal(20,0)") * percent / 100).cast("long")
    windows = first.select("anchor_id", least.alias("low"), F.col("positive_score").alias("high")).where("low <= high").distinct()
    opened = anchors.join(broadcast_if_small(windows), F.col("vec_id") == F.col("anchor_id")).drop("anchor_id")
    found = _search(candidates, opened, negatives, in_window)
    found = found.withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score", "high": "positive_score"}).drop("low")
    return first.join(found, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
