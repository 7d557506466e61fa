"""Near-duplicate vectors by iterative quantisation.

A rotation learned from a sample turns vectors into balanced binary codes.
Codes are cut into chunks, each the key of one hash table, so vectors that
differ in few bits meet in at least one table. Every pair that meets is then
compared with the original vectors in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.components import component_ids

#: Vectors that the rotations are learned from, at most.
FIT_ROWS = 20_000

#: Hash tables, at most, before their keys get shorter, and vectors that both are judged by.
MOST_TABLES = 32
TRIAL_ROWS = 4000

#: Vectors of a table entry that are compared as one block.
BLOCK_ROWS = 1024

#: Table rows that one task compares, about.
BUNDLE_ROWS = 20_000


def quantising_rotation(
    sample: np.ndarray, bits: int, seed: int = 0, rounds: int = 30
) -> tuple[np.ndarray, np.ndarray]:
    """A projection to ``bits`` values that loses little, and the middle value
    of each: principal axes around the mean, then a rotation refined in turns
    with its codes. Each side of a middle value has half of the sample."""
    flat = sample - sample.mean(axis=0)
    values, axes = np.linalg.eigh(flat.T @ flat)
    axes = axes[:, np.argsort(-values)[: min(bits, sample.shape[1])]]
    flat = flat @ axes
    random = np.random.default_rng(seed)
    turn, _ = np.linalg.qr(random.normal(size=(flat.shape[1], flat.shape[1])))
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(flat @ turn >= 0, 1.0, -1.0).T @ flat)
        turn = (left @ right).T
    projection = axes @ turn
    return projection, np.median(sample @ projection, axis=0)


def table_keys(unit: np.ndarray, codes: list[tuple[np.ndarray, np.ndarray]], key_bits: int) -> np.ndarray:
    """The key of each row in each table: ``key_bits`` neighbouring bits of its
    codes. Without codes all rows share the key of a single table."""
    if not codes:
        return np.zeros((len(unit), 1), np.int64)
    signs = np.hstack([unit @ projection >= middle for projection, middle in codes])
    tables = signs.shape[1] // key_bits
    bits = signs[:, : tables * key_bits].reshape(len(unit), tables, key_bits)
    return bits @ (1 << np.arange(key_bits))


def _partners(unit: np.ndarray, threshold: float) -> list[np.ndarray]:
    """Vectors at a cosine of ``threshold`` from each row, once in any direction
    and once towards another row."""
    random = np.random.default_rng(0)
    found = []
    for way in (random.normal(size=unit.shape), np.roll(unit, 1, axis=0) - unit.mean(axis=0)):
        way = way - (way * unit).sum(axis=1, keepdims=True) * unit
        way /= np.maximum(np.linalg.norm(way, axis=1, keepdims=True), 1e-300)
        found.append(threshold * unit + np.sqrt(1 - threshold**2) * way)
    return found


def learned_codes(
    unit: np.ndarray, threshold: float, chunk_bits: int, recall: float
) -> tuple[list[tuple[np.ndarray, np.ndarray]], int]:
    """Codes and the bits of a key with which pairs at the threshold meet.

    Codes are added until a share of ``recall`` of such pairs agrees in a key.
    Where ``MOST_TABLES`` tables don't reach it, keys get shorter. As many
    vectors as one block holds need no codes.
    """
    if len(unit) <= BLOCK_ROWS:
        return [], 0
    width, known = unit.shape[1], []
    trial = unit[:TRIAL_ROWS]
    partners = _partners(trial, threshold)
    for key_bits in range(min(chunk_bits, width), 0, -1):
        for count in range(1, MOST_TABLES * key_bits // min(64, width) + 1):
            if count > len(known):
                known.append(quantising_rotation(unit, min(64, width), seed=count))
            keys = table_keys(trial, known[:count], key_bits)
            if all((keys == table_keys(p, known[:count], key_bits)).any(axis=1).mean() >= recall for p in partners):
                return known[:count], key_bits
    return [], 0


def _unit(column: pa.Array, width: int) -> np.ndarray:
    rows = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width).astype(np.float64)
    # Scaled first, so that squares of very large or small components are exact.
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def near_duplicates(
    vectors: DataFrame, threshold: float = 0.93, chunk_bits: int = 8, recall: float = 0.998
) -> DataFrame:
    """Link vectors of equal label whose cosine reaches ``threshold``.

    Reads vec_id, embedding and label; other columns are ignored. Returns one
    row per vector: vec_id, n_links (other vectors it is linked to),
    component_id (smallest vec_id reachable by links) and kept (whether that
    is its own). Vectors that are null, empty, all zero, or hold null or
    non-finite components link with nothing, nor do those without a label.
    Vectors of different lengths aren't compared. Repeated vec_ids each give a
    row. A row with a null vec_id links with nothing and is kept.

    Exact copies are collapsed first and counted afterwards. Keys have
    ``chunk_bits`` bits at most. There are as many codes as it takes for a share
    of ``recall`` of pairs at the threshold to meet, for each length of vectors;
    of pairs above it more do.
    """
    wide = F.transform("embedding", lambda x: x.cast("double") + F.lit(0.0))
    sound = (
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & (F.size("embedding") > 0)
        & F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(wide, lambda x: x != 0)
    )
    known = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding")
    usable = known.where(sound)
    classes = (
        usable.groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
        .withColumn("width", F.size("embedding"))
        .checkpoint()
    )
    widths = [r[0] for r in classes.select("width").distinct().orderBy("width").collect()]
    met = [_met(classes.where(F.col("width") == w), w, threshold, chunk_bits, recall) for w in widths]
    if not met:
        alone = F.col("vec_id")
        return known.select("vec_id", F.lit(0).cast("long").alias("n_links"), alone.alias("component_id"), F.lit(True).alias("kept"))
    links = met[0]
    for more in met[1:]:
        links = links.union(more)
    links = links.checkpoint()
    counts = links.where("other IS NULL").groupBy("first").agg(F.sum("found").alias("found"))
    groups = component_ids(links.where("other IS NOT NULL"), "first", "other")
    found = (
        classes.join(counts, "first", "left")
        .join(groups.withColumnRenamed("node", "first"), "first", "left")
        .select(
            "label",
            "embedding",
            (F.coalesce("found", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "first").alias("component_id"),
        )
    )
    linked = usable.join(found, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    rest = known.where(~F.coalesce(sound, F.lit(False))).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")
    )
    return linked.union(rest).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _met(classes: DataFrame, width: int, threshold: float, chunk_bits: int, recall: float) -> DataFrame:
    """Links between classes of one vector length: rows (first, other, found).

    With ``other`` null a row adds ``found`` links to ``first``; else it joins
    the two in one component, with a spanning set of links for each block.
    """
    sample = classes.orderBy(F.xxhash64("first")).limit(FIT_ROWS).select("embedding").toArrow()
    unit = _unit(sample.column(0).combine_chunks(), width)
    codes, key_bits = learned_codes(unit, threshold, chunk_bits, recall)
    tables = table_keys(unit[:1], codes, key_bits).shape[1]

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = table_keys(_unit(batch.column("embedding"), width), codes, key_bits)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(keys.tolist(), pa.list_(pa.int32()))], [*batch.schema.names, "keys"]
            )

    coded = classes.select("first", "copies", "label", "embedding").mapInArrow(
        keyed, f"first long, copies long, label {classes.schema['label'].dataType.simpleString()}, embedding {classes.schema['embedding'].dataType.simpleString()}, keys array<int>"
    )
    placed = coded.select("*", F.posexplode("keys").alias("slot", "key"))
    # A row that is alone under its key meets nothing.
    sizes = placed.groupBy("label", "slot", "key").agg(F.count("*").alias("rows"))
    # A full table entry is cut into blocks, and each pair of blocks is a task of its own.
    pairs = (
        placed.join(sizes.where("rows > 1"), ["label", "slot", "key"])
        .withColumn("blocks", F.ceil(F.col("rows") / BLOCK_ROWS).cast("int"))
        .withColumn("own", F.pmod(F.xxhash64("first"), F.col("blocks")).cast("int"))
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("own", "with"))
        .withColumn("high", F.greatest("own", "with"))
    )

    # Small entries share a task; their number follows the rows to compare.
    bundles = max(1, -(-classes.count() * tables // BUNDLE_ROWS))
    entry = ["label", "slot", "key", "low", "high"]
    bundled = pairs.withColumn("bundle", F.pmod(F.xxhash64(*entry), F.lit(bundles)))

    def compare(group: pa.Table) -> pa.Table:
        first, copies = group["first"].to_numpy(), group["copies"].to_numpy()
        unit = _unit(group["embedding"].combine_chunks(), width)
        keys = group["keys"].combine_chunks().flatten().to_numpy().reshape(len(first), -1)
        label = group["label"].combine_chunks().dictionary_encode().indices.to_numpy()
        slot, key, low, high, own = (group[name].to_numpy() for name in ("slot", "key", "low", "high", "own"))
        order = np.lexsort([high, low, key, slot, label])
        told = np.stack([label, slot, key, low, high])[:, order]
        cuts = np.flatnonzero((told[:, 1:] != told[:, :-1]).any(axis=0)) + 1
        found, links = np.zeros(len(first), np.int64), []
        for rows in np.split(order, cuts):
            if len(rows) < 2:
                continue
            near = unit[rows] @ unit[rows].T >= threshold
            np.fill_diagonal(near, False)
            if low[rows[0]] != high[rows[0]]:
                near &= own[rows, None] != own[None, rows]
            a, b = np.nonzero(near)
            # A pair counts only in the first table where its keys agree.
            at = slot[rows[0]]
            fresh = (keys[rows[a], :at] != keys[rows[b], :at]).all(axis=1)
            a, b = rows[a[fresh]], rows[b[fresh]]
            np.add.at(found, a, copies[b])
            links.append(np.stack([a, b]))
        a, b = spanning_links(len(first), np.hstack(links) if links else np.zeros((2, 0), np.int64))
        some = np.flatnonzero(found)
        return pa.table(
            {
                "first": pa.array(np.concatenate([first[some], first[a]])),
                "other": pa.concat_arrays([pa.nulls(len(some), pa.int64()), pa.array(first[b])]),
                "found": pa.array(np.concatenate([found[some], np.zeros(len(a), np.int64)])),
            }
        )

    return bundled.groupBy("bundle").applyInArrow(compare, "first long, other long, found long")


def spanning_links(nodes: int, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from each node to the smallest node of its component, where they
    differ; ``links`` has two rows of node numbers."""
    root = np.arange(nodes)
    a, b = links
    while len(a):
        least = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, root[a], least)
        np.minimum.at(root, root[b], least)
        root = root[root]
        if (root == before).all():
            break
    moved = np.flatnonzero(root != np.arange(nodes))
    return moved, root[moved]
