"""Documents whose sets of word n-grams are nearly equal.

All n-grams are put in one order, rare ones first. Two sets that reach the
threshold have two n-grams that follow each other among the first of both, which
gives the candidates; unlike sets often share one by chance, but hardly ever such
neighbours. Sets that meet are only linked to the smallest one, and only where they
begin to run alike, so candidates grow with the documents, not with their pairs.
Within each group of candidates the n-grams are cut into fragments; overlaps are
counted fragment by fragment and summed for each pair. A pair is given up as
soon as the fragments still to come can't lift it to the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.arrays import flat_bytes, mixed, packed, ranges, row_slices, small_batches, unpacked
from tarmac.llm.components import component_ids
from tarmac.operators.joins import broadcast_if_small
from tarmac.sources.storage import checkpoint_root

#: Bytes of text that are hashed at once.
SLICE_BYTES = 1 << 20

#: Candidates compared in one block.
BLOCK_ROWS = 512

#: Fragments in which overlaps are counted separately.
FRAGMENTS = 8

#: Slots in which n-grams are counted, by their first bits, and the parts in
#: which slots are summed. What is broadcast is one byte a slot, at any size.
SLOT_SHIFT = np.uint64(40)
SLOTS = 1 << 24
SLOT_PARTS = 64

#: Bytes of text whose keys share a task.
BUCKET_BYTES = 16 << 20

#: Bytes of text whose keys are gathered before they are sent on.
GATHERED_BYTES = 16 << 20

#: Documents with one first key in a batch that are sent on; those of more are
#: linked to the smallest one at once.
CROWD_ROWS = 32

#: N-grams in a block, about.
BLOCK_GRAMS = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_ODD = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-gram hashes of each row, flat, and their number.

    Words are runs of bytes other than white space, with A-Z lower-cased. A
    row with fewer than ``words`` words has its whole sequence as one n-gram.
    """
    rows = len(offsets) - 1
    solid = ~_SPACE[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = solid[edges]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(rows, np.int64)
    # Each letter at each place of a word has a value of its own, and these are summed.
    length = np.diff(np.append(starts, len(data)))
    place = np.arange(len(data)) - np.repeat(np.append(0, starts), np.append(starts[0], length))
    letter = mixed(mixed((place.astype(np.uint64) << np.uint64(8)) + _LOWER[data] + np.uint64(1)))
    word = mixed(np.add.reduceat(np.where(solid, letter, np.uint64(0)), starts))
    row = np.searchsorted(offsets, starts, side="right") - 1
    count = np.bincount(row, minlength=rows)
    first = np.cumsum(count) - count
    size = np.where(count >= words, count - words + 1, np.minimum(count, 1))
    at = ranges(first, size)
    length = np.minimum(np.repeat(count, size), words)
    gram = length.astype(np.uint64)
    for i in range(words):
        more = length > i
        gram[more] = mixed(gram[more] * _ODD + word[at[more] + i])
    owner = np.repeat(np.arange(rows), size)
    order = np.lexsort([gram, owner])
    gram, owner = gram[order], owner[order]
    new = np.ones(len(gram), bool)
    new[1:] = (gram[1:] != gram[:-1]) | (owner[1:] != owner[:-1])
    return gram[new], np.bincount(owner[new], minlength=rows)


def rare_first_keys(
    grams: np.ndarray, sizes: np.ndarray, threshold: float, common: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Keys of each set in their order, and the number of the set that each belongs to.

    All n-grams are put in one order, and a key is made of two that follow each
    other in a set. An n-gram that only this set has spoils two keys, and one that
    only the other has spoils one. Two sets that reach the threshold differ in so
    few that one of the first keys is left in both. Sets too small for that, and
    those that may be similar to such, have keys of single n-grams as well.
    ``common`` has a level for each slot of n-grams, and rare ones come first, so
    passages that many documents share give hardly any keys.
    """
    owner = np.repeat(np.arange(len(sizes)), sizes)
    order = np.argsort((owner << 8) + common[grams >> SLOT_SHIFT], kind="stable")
    gram, place = grams[order], ranges(np.zeros(len(sizes), np.int64), sizes)
    least = np.ceil(threshold * sizes - 1e-9)

    def spoilt(size: np.ndarray) -> np.ndarray:
        return np.floor(2 * (1 - threshold) * size + 1e-9)

    single = np.where(least - 2 < spoilt(least), sizes - least + 1, 0)
    double = np.where(sizes - 2 < spoilt(sizes), 0, spoilt(sizes) + 1)
    one, two = np.flatnonzero(place < single[owner]), np.flatnonzero(place < double[owner])
    keys = np.concatenate([mixed(gram[one]), mixed(mixed(gram[two]) * _ODD + gram[two + 1])])
    owner = np.concatenate([owner[one], owner[two]])
    order = np.argsort(owner, kind="stable")
    return keys[order], owner[order]


def first_met(keys: np.ndarray, before: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows to keep of those with equal keys, in the order of keys, and the smallest
    document that has the key of each.

    ``before`` is the key that a document has before this one, or 0. Documents
    in which that is equal too have met there, so one of them stands for all.
    """
    order = np.lexsort([docs, before, keys])
    key, last = keys[order], before[order]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (last[1:] != last[:-1]) | (last[1:] == 0)
    order, key = order[new], key[new]
    begins = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
    if not len(begins):
        return order, docs[order]
    return order, np.repeat(np.minimum.reduceat(docs[order], begins), np.diff(np.append(begins, len(key))))


def linked_in_block(
    grams: np.ndarray, sizes: np.ndarray, part: np.ndarray, above: int, below: int
) -> tuple[np.ndarray, np.ndarray]:
    """A spanning set of links among sets that reach the threshold.

    Two sets link when ``below * intersection >= above * union``. ``part``
    numbers the block of each set; with two blocks only pairs across them
    count. Each set that is reached is compared once with all that aren't yet.
    """
    rows = len(sizes)
    owner = np.repeat(np.arange(rows), sizes)
    fragment = (grams >> np.uint64(61)).astype(np.int64)
    order = np.lexsort([owner, fragment])
    bounds = np.searchsorted(fragment[order], np.arange(FRAGMENTS + 1))
    split = [(grams[order[a:b]], owner[order[a:b]]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    later = np.zeros((FRAGMENTS + 1, rows), np.int64)
    for f in range(FRAGMENTS - 1, -1, -1):
        later[f] = later[f + 1] + np.bincount(split[f][1], minlength=rows)
    ends = np.cumsum(sizes)
    two = part.min() != part.max()
    left, links = np.ones(rows, bool), []
    for start in range(rows):
        if not left[start]:
            continue
        left[start], todo = False, [start]
        while todo:
            one = todo.pop()
            open_ = left & (part != part[one]) if two else left.copy()
            if not open_.any():
                continue
            own = grams[ends[one] - sizes[one] : ends[one]]
            shared = np.zeros(rows, np.int64)
            for f, (gram, whose) in enumerate(split):
                mine = own[(own >> np.uint64(61)) == f]
                if len(mine):
                    at = np.minimum(np.searchsorted(mine, gram), len(mine) - 1)
                    shared += np.bincount(whose[mine[at] == gram], minlength=rows)
                most = shared + np.minimum(later[f + 1], later[f + 1][one])
                open_ &= below * most >= above * (sizes + sizes[one] - most)
                if not open_.any():
                    break
            for other in np.flatnonzero(open_):
                links.append((one, other))
                left[other] = False
                todo.append(int(other))
    a = np.array(links, np.int64).reshape(-1, 2)
    return a[:, 0], a[:, 1]


def _sets(batch: pa.RecordBatch, words: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Document ids, n-grams and set sizes of a batch (doc_id, text), in slices."""
    ids = batch.column(0).to_numpy()
    data, offsets = flat_bytes(batch.column(1))
    for a, b in row_slices(offsets, SLICE_BYTES):
        own = offsets[a : b + 1]
        yield (ids[a:b], *shingle_sets(data[own[0] : own[-1]], own - own[0], words))


def _common_levels(docs: DataFrame, words: int) -> np.ndarray:
    """How common the n-grams of each slot are, in eighths of a doubling."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.uint32)
        for batch in batches:
            for _, grams, _ in _sets(batch, words):
                np.add.at(total, (grams >> SLOT_SHIFT).astype(np.int64), np.uint32(1))
        press = zstandard.ZstdCompressor(level=1)
        for part, own in enumerate(total.reshape(SLOT_PARTS, -1)):
            if own.any():
                yield pa.RecordBatch.from_pydict({"part": [part], "told": [press.compress(own.tobytes())]}, shape)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, told in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                own = total.setdefault(part, np.zeros(SLOTS // SLOT_PARTS, np.uint64))
                own += unpacked(pa.chunked_array([[told]]), np.uint32)
        for part, own in total.items():
            level = np.minimum(np.round(8 * np.log2(own + 1.0)), 255).astype(np.uint8)
            yield pa.RecordBatch.from_pydict({"part": [part], "told": [level.tobytes()]}, shape)

    shape = pa.schema([("part", pa.int32()), ("told", pa.binary())])
    parts = docs.mapInArrow(counted, "part int, told binary").repartition(SLOT_PARTS, "part")
    levels = np.zeros((SLOT_PARTS, SLOTS // SLOT_PARTS), np.uint8)
    for row in parts.mapInArrow(summed, "part int, told binary").collect():
        levels[row["part"]] = np.frombuffer(row["told"], np.uint8)
    return levels.reshape(-1)


def near_duplicate_sets(documents: DataFrame, words: int = 5, threshold: float = 0.8) -> DataFrame:
    """Group documents whose sets of ``words``-word n-grams are similar.

    Reads doc_id and text; other columns are ignored. Two documents link when
    their sets' intersection is at least ``threshold`` of the union, and groups
    are what links connect. Returns one row per document: doc_id, n_shingles
    (size of its set) and component_id (smallest doc_id of its group). Texts
    that are null or have no words have an empty set and link with nothing.
    Repeated doc_ids each give a row, and share a group when they are alike.
    Rows with a null doc_id link with nothing, and their component_id is null.

    N-grams are compared by 64-bit hashes. ``threshold`` is taken in percent
    points, and the comparison itself is in whole numbers.
    """
    checkpoint_root(documents.sparkSession)
    above, below = round(threshold * 100), 100
    every = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    docs = every.where("doc_id IS NOT NULL")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, -(-size // BUCKET_BYTES))
    common = documents.sparkSession.sparkContext.broadcast(_common_levels(docs, words))

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each set's size and signature, and its keys packed by bucket."""
        names = ["doc_id", "n_shingles", "left", "right", "bucket", "keys", "before", "docs", "near"]
        kinds = [pa.int64()] * 4 + [pa.int32()] + [pa.binary()] * 4
        for batch in small_batches(batches, "text", GATHERED_BYTES):
            keys, before, docs = [], [], []
            for ids, grams, sizes in _sets(batch, words):
                ends = np.append(0, np.cumsum(sizes))
                sums = []
                for salt in (0, 1):
                    total = np.append(np.uint64(0), np.cumsum(mixed(mixed(grams + np.uint64(salt)))))
                    sums.append((total[ends[1:]] - total[ends[:-1]]).view(np.int64))
                rows = [pa.array(x) for x in (ids, sizes, *sums)]
                rows += [pa.nulls(len(ids), kind) for kind in kinds[4:]]
                yield pa.RecordBatch.from_arrays(rows, names)
                key, own = rare_first_keys(grams, sizes, threshold, common.value)
                last = np.zeros(len(key), np.uint32)
                last[1:] = np.where(own[1:] == own[:-1], key[:-1].astype(np.uint32) | np.uint32(1), np.uint32(0))
                keys.append(key)
                before.append(last)
                docs.append(ids[own])
            if not sum(map(len, keys)):
                continue
            key, last, doc = (np.concatenate(x) for x in (keys, before, docs))
            kept, least = first_met(key, last, doc)
            key, last, doc = key[kept], last[kept], doc[kept]
            # Of a first key with many documents here only the smallest is sent on; the others are linked to it.
            rows = np.unique(key, return_inverse=True, return_counts=True)
            crowd = (rows[2][rows[1]] > CROWD_ROWS) & (doc != least)
            pairs = np.unique(np.stack([doc, least], axis=1)[crowd], axis=0)
            key, last, doc = key[~crowd], last[~crowd], doc[~crowd]
            # In the order of documents, and with half of each key, they take
            # half the room. Keys that are equal by chance cost a comparison.
            order = np.argsort(doc, kind="stable")
            key, last, doc = key[order], last[order], doc[order]
            at = np.concatenate([key, mixed(pairs[:, 0].astype(np.uint64))])
            bucket = (((at >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)).astype(np.int64)
            none = np.zeros(len(pairs), np.uint32)
            near = np.concatenate([np.zeros(len(doc), np.int64), pairs[:, 1] - pairs[:, 0]])
            columns = {"keys": np.concatenate([key.astype(np.uint32), none]), "before": np.concatenate([last, none])}
            out = packed(bucket, columns | {"docs": np.concatenate([doc, pairs[:, 0]]), "near": near})
            rows = [pa.nulls(out.num_rows, pa.int64())] * 4 + out.columns
            yield pa.RecordBatch.from_arrays(rows, names)

    shape = "doc_id long, n_shingles long, left long, right long, bucket int, keys binary, before binary, docs binary, near binary"
    read = docs.mapInArrow(signed, shape).checkpoint()
    sets = read.where("bucket IS NULL").select("doc_id", "n_shingles", "left", "right")

    def met(group: pa.Table) -> pa.Table:
        key, last = (unpacked(group[n], np.uint32) for n in ("keys", "before"))
        doc, near = (unpacked(group[n], np.int64) for n in ("docs", "near"))
        alone = near == 0
        kept, least = first_met(key[alone], last[alone], doc[alone])
        pairs = np.stack([np.append(least, (doc + near)[~alone]), np.append(doc[alone][kept], doc[~alone])], axis=1)
        pairs = pairs[pairs[:, 0] != pairs[:, 1]]
        return pa.table({"a": pa.array(pairs[:, 0]), "b": pa.array(pairs[:, 1])})

    candidates = read.where("bucket IS NOT NULL").groupBy("bucket").applyInArrow(met, "a long, b long")
    # Equal sets are one class from here on, under their smallest document.
    same = ["n_shingles", "left", "right"]
    classes = sets.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("class"), F.count("*").alias("rows"))
    owners = sets.join(classes.where("rows > 1"), same).select("doc_id", "class").distinct().checkpoint()
    for name in ("a", "b"):
        own = owners.select(F.col("doc_id").alias(name), F.col("class").alias("_class"))
        candidates = candidates.join(own, name, "left").withColumn(name, F.coalesce("_class", name)).drop("_class")
    groups = component_ids(candidates, "a", "b")
    links = _verified(docs, groups, sets.select("doc_id", "n_shingles"), words, above, below)
    found = component_ids(links, "a", "b").withColumnRenamed("node", "class")
    known = sets.join(owners, "doc_id", "left").withColumn("class", F.coalesce("class", "doc_id"))
    grouped = known.join(found, "class", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "class").alias("component_id")
    )

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flat_bytes(batch.column(0))
            for a, b in row_slices(offsets, SLICE_BYTES):
                own = offsets[a : b + 1]
                sizes = shingle_sets(data[own[0] : own[-1]], own - own[0], words)[1]
                none = pa.nulls(b - a, pa.int64())
                yield pa.RecordBatch.from_arrays([none, pa.array(sizes), none], ["doc_id", "n_shingles", "component_id"])

    nameless = every.where("doc_id IS NULL").select("text")
    return grouped.union(nameless.mapInArrow(counted, "doc_id long, n_shingles long, component_id long"))


def _verified(docs: DataFrame, groups: DataFrame, sizes: DataFrame, words: int, above: int, below: int) -> DataFrame:
    """Links (a, b) that connect the similar documents of each candidate group."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups, blocks = batch.column(2), batch.column(3)
            at = 0
            for ids, grams, sizes in _sets(batch, words):
                ends = np.append(0, np.cumsum(sizes)).astype(np.int32)
                rows = pa.ListArray.from_arrays(pa.array(ends), pa.array(grams.view(np.int64)))
                own = [x.slice(at, len(ids)) for x in (groups, blocks)]
                at += len(ids)
                yield pa.RecordBatch.from_arrays([pa.array(ids), *own, rows], ["doc_id", "component_id", "blocks", "grams"])

    known = groups.join(sizes, groups["node"] == sizes["doc_id"]).select("node", "component_id", "n_shingles").checkpoint()
    total = known.groupBy("component_id").agg(F.count("*").alias("rows"), F.sum("n_shingles").alias("total"))
    blocks = F.ceil(F.greatest(F.col("rows") / BLOCK_ROWS, F.col("total") / BLOCK_GRAMS)).cast("int")
    members = known.join(total.select("component_id", blocks.alias("blocks")), "component_id").select("node", "component_id", "blocks")
    members = members.distinct().checkpoint()
    held = docs.join(broadcast_if_small(members), docs["doc_id"] == members["node"])
    held = held.select("doc_id", "text", "component_id", "blocks")
    # A large group is cut into blocks, and each pair of blocks is a task of its own.
    pairs = (
        held.mapInArrow(listed, "doc_id long, component_id long, blocks int, grams array<long>")
        .withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("own", "with"))
        .withColumn("high", F.greatest("own", "with"))
    )

    def compare(group: pa.Table) -> pa.Table:
        ids, own = group["doc_id"].to_numpy(), group["own"].to_numpy()
        grams = group["grams"].combine_chunks()
        sizes = grams.value_lengths().to_numpy()
        a, b = linked_in_block(grams.flatten().to_numpy().view(np.uint64), sizes, own, above, below)
        return pa.table({"a": pa.array(ids[a]), "b": pa.array(ids[b])})

    return pairs.groupBy("component_id", "low", "high").applyInArrow(compare, "a long, b long")
