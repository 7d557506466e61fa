"""Exact top-k search by inner product over integer vectors.

Vectors are cut into segments, and each segment is summed up by its mean and
deviation. For two segments of n components,

    inner product <= n * (mean * mean' + deviation * deviation')

which is the known lower bound on their distance, solved for the inner
product. Summaries at several resolutions, coarse to fine, rule out
candidates; exact products are computed only for those that remain.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.sources.storage import checkpoint_root

#: Segments per vector at each resolution.
RESOLUTIONS = (4, 16)

#: Candidates in a block, and queries that are sent to all blocks at once
#: (at 64 components, 32 MB of query vectors).
BLOCK_ROWS = 4096
QUERY_ROWS = 65536


def integer_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """Rows (vec_id, vector) with each component x as floor(scale * x).

    Vectors that are null or empty, or hold null, infinite or NaN components,
    are left out, as are rows without an id.
    """
    wide = F.transform("embedding", lambda x: x.cast("double"))
    sound = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform(wide, lambda x: F.floor(x * scale).cast("long"))
    return vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & sound).select(
        F.col("vec_id").cast("long").alias("vec_id"), scaled.alias("vector")
    )


def segment_summaries(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each row's segments, scaled by the square root
    of the segment length, so that a product of two rows of this table bounds
    the inner product of the vectors."""
    edges = np.linspace(0, vectors.shape[1], min(segments, vectors.shape[1]) + 1).astype(int)
    length = np.diff(edges)
    total = np.add.reduceat(vectors, edges[:-1], axis=1)
    square = np.add.reduceat(vectors * vectors, edges[:-1], axis=1)
    mean = total / length
    spread = np.sqrt(np.maximum(square / length - mean * mean, 0))
    return np.hstack([mean, spread]) * np.sqrt(np.hstack([length, length]))


def block_top_k(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
    resolutions: Sequence[int] = RESOLUTIONS,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best candidates of each query in one block.

    Returns query ids, candidate ids and scores. A query's own row is no
    candidate. Equal scores prefer the smaller id. ``ids`` are ascending.
    """
    wide, other = queries.astype(np.float64), vectors.astype(np.float64)
    summaries = [(segment_summaries(wide, s), segment_summaries(other, s)) for s in resolutions]
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    coarse = summaries[0][0] @ summaries[0][1].T
    for row, query in enumerate(queries):
        bound = coarse[row]
        bound[ids == query_ids[row]] = -np.inf
        likely = np.argpartition(-bound, k)[: k + 1] if len(ids) > k + 1 else np.arange(len(ids))
        likely = likely[np.isfinite(bound[likely])]
        exact = np.sort(vectors[likely] @ query)[::-1]
        least = exact[k - 1] if len(exact) >= k else -np.inf
        # Rounding in the summaries stays far below this margin.
        slack = 1e-6 * (1 + np.abs(bound[likely]).max(initial=0))
        left = np.flatnonzero((bound >= least - slack) & np.isfinite(bound))
        for mine, theirs in summaries[1:]:
            left = left[theirs[left] @ mine[row] >= least - slack]
        score = vectors[left] @ query
        best = np.lexsort((ids[left], -score))[:k]
        found.append((np.full(len(best), query_ids[row]), ids[left[best]], score[best]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _blocks(vectors: DataFrame, rows: int, prefix: str) -> DataFrame:
    """Vectors of one length packed into rows of at most ``rows`` vectors."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, column = batch.column(0).to_numpy(), batch.column(1)
            sizes = column.value_lengths().to_numpy()
            flat, ends = column.flatten().to_numpy(), np.cumsum(sizes)
            out = []
            for width in np.unique(sizes):
                own = np.flatnonzero(sizes == width)
                own = own[np.argsort(ids[own], kind="stable")]
                for i in range(0, len(own), rows):
                    part = own[i : i + rows]
                    table = flat[(ends[part] - width)[:, None] + np.arange(width)]
                    out.append((int(width), ids[part].astype(np.int64).tobytes(), table.astype(np.int64).tobytes()))
            kinds = (pa.int32(), pa.binary(), pa.binary())
            columns = zip(*out, strict=True) if out else [[], [], []]
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, [f"{prefix}_width", f"{prefix}_ids", f"{prefix}_vectors"])

    return vectors.mapInArrow(pack, f"{prefix}_width int, {prefix}_ids binary, {prefix}_vectors binary")


def top_k_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each
    row of ``queries``.

    Both sides hold (vec_id, vector) with integer components. Only vectors of
    the query's length are compared, and never the row with the query's own
    id. Ties go to the smaller vec_id. Queries without candidates give no
    rows. Columns: query_id, rank (from 1), vec_id, score.

    Queries are sent to the blocks of candidates in portions of about
    ``QUERY_ROWS`` rows, so what is broadcast at once doesn't grow with them.
    """
    checkpoint_root(vectors.sparkSession)
    queries = queries.checkpoint()
    count = queries.count()
    portions = max(1, -(-count // QUERY_ROWS))
    candidates = _blocks(vectors, BLOCK_ROWS, "c")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                width = row["c_width"]
                sides = [np.frombuffer(row[name], np.int64) for name in ("q_ids", "q_vectors", "c_ids", "c_vectors")]
                query, vec, score = block_top_k(
                    sides[0], sides[1].reshape(-1, width), sides[2], sides[3].reshape(-1, width), k
                )
                arrays = [pa.array(x.astype(np.int64)) for x in (query, vec, score)]
                yield pa.RecordBatch.from_arrays(arrays, ["query_id", "vec_id", "score"])

    found = None
    for portion in range(portions):
        own = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(portions)) == portion)
        packed = _blocks(own.repartition(1), 1024, "q")
        met = candidates.join(F.broadcast(packed), F.col("c_width") == F.col("q_width"))
        part = met.mapInArrow(search, "query_id long, vec_id long, score long")
        found = part if found is None else found.union(part)
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
