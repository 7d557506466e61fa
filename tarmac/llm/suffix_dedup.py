"""Removing strings that an earlier document already has, exactly.

Every window of ``length`` bytes is assigned to the smallest hash among the
shorter strings in it, so equal windows meet in one task wherever they stand.
Neighbouring windows with the same smallest hash travel as one block of text.
Blocks with equal text are collapsed to their first document; each shard sorts
the suffixes of the others by induction and compares neighbours, which gives
the first document of every window. Where a smallest hash is so common that its
blocks are too much for one task, their windows are spread by a hash of each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.arrays import flat_bytes, mixed, packed, ranges, row_slices, small_batches, spare_name, unpacked
from tarmac.llm.suffix_array import common_prefixes, suffix_array
from tarmac.operators.joins import broadcast_if_small
from tarmac.sources.storage import checkpoint_root

#: Bytes whose hashes choose the task of a window.
ANCHOR_BYTES = 24

#: Bytes of text that are cut into blocks at once, whose blocks are sent
#: together, that share a task, and whose suffixes are sorted at once.
SLICE_BYTES = 1 << 18
BATCH_BYTES = 6 << 20
BUCKET_BYTES = 8 << 20
SHARD_BYTES = 1 << 19

#: Bytes of blocks with one anchor that are sorted together, at most; the
#: windows of more are spread over all tasks.
CROWD_BYTES = 2 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_ODD), -1, 1 << 64))


@lru_cache(maxsize=4)
def _powers(bits: int, base: np.uint64) -> np.ndarray:
    """The first ``2 ** bits`` powers of ``base``."""
    powers = np.ones(1 << bits, np.uint64)
    np.multiply.accumulate(np.full(len(powers) - 1, base), out=powers[1:])
    return powers


def _text_hashes(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
    """A hash of each string, read as a number in an odd base, that is the same
    wherever the string stands in whatever data."""
    bits = len(data).bit_length()
    letter = mixed(np.arange(1, 257, dtype=np.uint64))
    total = np.append(np.uint64(0), np.cumsum(letter[data] * _powers(bits, _ODD)[: len(data)]))
    return (total[starts + sizes] - total[starts]) * _powers(bits, _INVERSE)[starts]


def window_blocks(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Blocks of windows with one smallest hash: anchor, first byte, windows, text hash.

    A block of n windows covers n + length - 1 bytes. Windows never reach beyond
    their row; rows shorter than ``length`` have none.
    """
    if len(data) < length:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    words = np.ndarray(len(data) - 7, np.dtype("<u8"), np.ascontiguousarray(data), strides=(1,))
    least = words[: len(data) - ANCHOR_BYTES + 1].copy()
    for at in range(8, ANCHOR_BYTES, 8):
        least *= _ODD
        least += words[at : at + len(least)]
        least ^= least >> np.uint64(29)
    least = mixed(least)
    span, width = length - ANCHOR_BYTES + 1, 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if span > width:
        least = np.minimum(least[: width - span], least[span - width :])
    cut = np.ones(len(least), bool)
    np.not_equal(least[1:], least[:-1], out=cut[1:])
    # Windows that reach into the next row are blocks of their own, and dropped.
    sizes = np.diff(offsets)
    full = offsets[:-1][sizes >= length]
    beyond = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    cut[full] = True
    cut[beyond[beyond < len(least)]] = True
    starts = np.flatnonzero(cut)
    windows = np.diff(np.append(starts, len(least)))
    row = np.searchsorted(offsets, starts, side="right") - 1
    keep = starts + length <= offsets[row + 1]
    starts, windows = starts[keep], windows[keep]
    text = _text_hashes(data, starts, windows + length - 1)
    return least[starts], starts, windows, mixed(text + windows.astype(np.uint64))


def first_documents(texts: np.ndarray, sizes: np.ndarray, windows: np.ndarray, docs: np.ndarray, length: int) -> np.ndarray:
    """The smallest document that has each window, for all windows of all blocks."""
    # UTF-8 has no bytes above 247, so that one byte is enough for its text.
    kind = np.uint8 if texts.max(initial=0) < 254 else np.int16
    spaced = np.zeros(int(sizes.sum()) + len(sizes) + 1, kind)
    begins = np.cumsum(sizes + 1) - sizes - 1
    spaced[ranges(begins, sizes)] = texts.astype(kind) + kind(2)
    spaced[begins + sizes] = 1
    at = ranges(begins, windows)
    number = np.full(len(spaced), -1, np.int32)
    number[at] = np.arange(len(at))
    order = suffix_array(spaced, 258, length, number >= 0)
    order = order[number[order] >= 0].astype(np.int64)
    plain = np.zeros(len(spaced) + length + 16, np.uint8)
    plain[ranges(begins, sizes)] = texts
    fresh = np.flatnonzero(common_prefixes(plain, order, length) < length)
    owner = np.repeat(docs, windows)[number[order]]
    least = np.minimum.reduceat(owner, fresh)
    out = np.empty(len(at), np.int64)
    out[number[order]] = np.repeat(least, np.diff(np.append(fresh, len(order))))
    return out


def _same(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that sorts by the columns, first one first, and where rows of
    it differ from the one before in any but the last."""
    order = np.lexsort(columns[::-1])
    new = np.ones(len(order), bool)
    if len(order):
        new[1:] = np.logical_or.reduce([c[order][1:] != c[order][:-1] for c in columns[:-1]])
    return order, new


_PARTS = {"anchor": np.uint64, "told": np.uint64, "doc": np.int64, "at": np.int64, "windows": np.int32}
_SPAN = {"doc": np.int64, "at": np.int64, "size": np.int64}
_SPAN_SHAPE = "bucket int, doc binary, at binary, size binary"


def _bucket(values: np.ndarray, buckets: int) -> np.ndarray:
    return (((mixed(values) >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)).astype(np.int64)


def _blocks(ids: np.ndarray, data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """The blocks of some documents: anchor, text hash, doc, at, windows, place in ``data``."""
    found = []
    for a, b in row_slices(offsets, SLICE_BYTES):
        start, end = int(offsets[a]), int(offsets[b])
        # A long document is cut into parts that share length - 1 bytes.
        step = 4 * SLICE_BYTES if b == a + 1 else end - start + 1
        for at in range(start, max(start + 1, end - length + 1), step):
            own = offsets[a : b + 1] if step > end - start else np.array([at, min(end, at + step + length - 1)])
            anchor, begin, windows, told = window_blocks(data[own[0] : own[-1]], own - own[0], length)
            begin = begin + own[0]
            row = np.searchsorted(offsets, begin, side="right") - 1
            found.append((anchor, told, ids[row], begin - offsets[row], windows.astype(np.int32), begin))
    kinds = (*_PARTS.values(), np.int64)
    return tuple(np.concatenate([np.zeros(0, k), *x]) for k, x in zip(kinds, zip(*found, strict=True), strict=True)) if found else tuple(np.zeros(0, k) for k in kinds)


def _asked(ids: np.ndarray, data: np.ndarray, offsets: np.ndarray, length: int, buckets: int) -> pa.RecordBatch:
    """Where anchors stand, packed by bucket, to find those of several documents.

    Of an anchor that several of these documents have, one goes to the anchor's
    bucket, with the bytes of all their texts; all go on as found, with an anchor
    of 0, spread by document.
    """
    anchor, text, doc, at, windows, _ = _blocks(ids, data, offsets, length)
    size = windows.astype(np.int64) + length - 1
    order = np.argsort(anchor, kind="stable")
    new = np.ones(len(order), bool)
    new[1:] = anchor[order][1:] != anchor[order][:-1]
    begins = np.flatnonzero(new)
    shared = np.zeros(len(order), bool)
    if len(order):
        own = doc[order]
        several = np.minimum.reduceat(own, begins) != np.maximum.reduceat(own, begins)
        shared = np.repeat(several, np.diff(np.append(begins, len(order))))
    # Texts that are equal count once.
    every = np.zeros(len(order), np.int64)
    if shared.any():
        own = order[shared]
        own = own[np.lexsort([text[own], anchor[own]])]
        opens = np.diff(anchor[own], prepend=~anchor[own[:1]]) != 0
        fresh = opens | (np.diff(text[own], prepend=text[own[:1]]) != 0)
        every[order[shared & new]] = np.add.reduceat(np.where(fresh, size[own], 0), np.flatnonzero(opens))
    # In the order of the texts, places take little room.
    sent = np.concatenate([np.sort(order[~shared | new]), np.sort(order[shared])])
    told = anchor[sent]
    every = every[sent]
    told[len(sent) - int(shared.sum()) :] = every[len(sent) - int(shared.sum()) :] = 0
    bucket = _bucket(np.where(told == 0, doc[sent].astype(np.uint64), told), buckets)
    # Half an anchor does: those that are equal by chance are told apart later.
    told = np.where(told == 0, np.uint64(0), told | np.uint64(1)).astype(np.uint32)
    return packed(bucket, {"anchor": told, "doc": doc[sent], "at": at[sent], "size": size[sent], "every": every})


def _answered(group: pa.Table, buckets: int, crowd: int) -> pa.Table:
    """Spans of the blocks whose anchor stands in several documents, packed by document.

    Anchors whose blocks have more than ``crowd`` bytes are listed among them, as
    documents with a span of no bytes.
    """
    anchor, every = unpacked(group["anchor"], np.uint32), unpacked(group["every"], np.int64)
    doc, at, size = (unpacked(group[name], kind) for name, kind in _SPAN.items())
    order = np.argsort(anchor, kind="stable")
    new = np.ones(len(order), bool)
    new[1:] = anchor[order][1:] != anchor[order][:-1]
    begins = np.flatnonzero(new)
    if len(order):
        several = np.minimum.reduceat(doc[order], begins) != np.maximum.reduceat(doc[order], begins)
        several[0] |= anchor[order[0]] == 0
        total = np.add.reduceat(np.maximum(size, every)[order], begins)
        many = anchor[order][begins][several & (total > crowd)].astype(np.int64)
        many = many[many > 0]
        order = order[np.repeat(several, np.diff(np.append(begins, len(order))))]
        none = np.zeros(len(many), np.int64)
        doc, at, size = (np.append(x[order], y) for x, y in ((doc, many), (at, none), (size, none)))
    return _by_document(doc, at, size, buckets)


def _by_document(doc: np.ndarray, at: np.ndarray, size: np.ndarray, buckets: int) -> pa.Table:
    return pa.Table.from_batches([packed(_bucket(doc.astype(np.uint64), buckets), {"doc": doc, "at": at, "size": size})])


def _merged(group: pa.Table) -> pa.Table:
    """One row per document of a bucket, with spans that overlap or touch made one.

    Entries of no bytes each give a row without spans.
    """
    doc, at, size = (unpacked(group[name], kind) for name, kind in _SPAN.items())
    apart = np.unique(doc[size == 0])
    doc, at, size = (x[size > 0] for x in (doc, at, size))
    order = np.lexsort([at, doc])
    doc, at, size = doc[order], at[order], size[order]
    row = np.cumsum(np.diff(doc, prepend=doc[:1]) != 0)
    # Rows are moved far apart, so that one running maximum serves all.
    gap = int((at + size).max(initial=0)) + 2
    start, end = at + row * gap, np.maximum.accumulate(at + size + row * gap) if len(at) else at
    opens = np.ones(len(at), bool)
    opens[1:] = start[1:] > end[:-1]
    first = np.flatnonzero(opens)
    last = np.append(first[1:], len(at))[: len(first)] - 1
    fields = [pa.array(at[first]), pa.array(end[last] - start[first])]
    ids, count = np.unique(doc[first], return_counts=True)
    bounds = pa.array(np.append(0, np.cumsum(count)).astype(np.int32))
    spans = pa.ListArray.from_arrays(bounds, pa.StructArray.from_arrays(fields, ["at", "size"]))
    found = pa.table({"_doc": pa.array(ids), "_spans": spans})
    return pa.concat_tables([found, pa.table({"_doc": pa.array(apart), "_spans": pa.nulls(len(apart), spans.type)})])


_MERGED_SHAPE = "_doc long, _spans array<struct<at: long, size: long>>"


def _window_hashes(data: np.ndarray, place: np.ndarray, windows: np.ndarray, length: int) -> np.ndarray:
    """A hash of each window of the blocks at ``place``."""
    size = windows.astype(np.int64) + length - 1
    found = [np.zeros(0, np.uint64)]
    for a, b in row_slices(np.append(0, np.cumsum(size)), 4 * SLICE_BYTES):
        own = size[a:b]
        starts = ranges(np.cumsum(own) - own, windows[a:b])
        found.append(mixed(_text_hashes(data[ranges(place[a:b], own)], starts, length)))
    return np.concatenate(found)


def _sent(
    ids: np.ndarray, data: np.ndarray, offsets: np.ndarray, spans: list, length: int, buckets: int, crowded: np.ndarray
) -> pa.RecordBatch:
    """The blocks of some documents that lie in their spans, packed by bucket.

    Of equal blocks only those of the smallest document take their text along.
    The others, with no text, are known to be repeats. Blocks of ``crowded``
    anchors are taken apart: each window goes where its own hash leads, without text
    and with 0 as its number of windows.
    """
    inside = np.zeros(len(data) + 1, np.int8)
    for begin, own in zip(offsets.tolist(), spans, strict=False):
        for s in own:
            inside[begin + s["at"] : begin + s["at"] + s["size"]] = 1
    anchor, told, doc, at, windows, place = _blocks(ids, data, offsets, length)
    outside = np.append(np.int32(0), np.cumsum(inside == 0, dtype=np.int32))
    held = outside[place + windows + length - 1] == outside[place]
    anchor, told, doc, at, windows, place = (x[held] for x in (anchor, told, doc, at, windows, place))
    order, new = _same(anchor, told, doc)
    anchor, told, doc, at, windows, place = (x[order] for x in (anchor, told, doc, at, windows, place))
    repeat = doc != doc[new][np.cumsum(new) - 1] if len(doc) else new
    apart = ~repeat & np.isin((anchor | np.uint64(1)).astype(np.uint32), crowded)
    if apart.any():
        count = windows[apart]
        one = [np.repeat(anchor[apart], count), _window_hashes(data, place[apart], count, length), np.repeat(doc[apart], count)]
        one += [ranges(at[apart], count), np.zeros(int(count.sum()), np.int32), ranges(place[apart], count)]
        order, new = _same(*one[:3])
        one = [x[order] for x in one]
        again = one[2] != one[2][new][np.cumsum(new) - 1]
        one[4][again] = 1
        whole = (anchor, told, doc, at, windows, place, repeat)
        anchor, told, doc, at, windows, place, repeat = (np.append(x[~apart], y) for x, y in zip(whole, (*one, again), strict=True))
    order = np.argsort(place)
    anchor, told, doc, at, windows, place, repeat = (x[order] for x in (anchor, told, doc, at, windows, place, repeat))
    single = windows == 0
    bucket = _bucket(np.where(repeat, doc.astype(np.uint64), np.where(single, told, anchor)), buckets)
    order = np.argsort(bucket, kind="stable")
    size = np.where(repeat | single, 0, windows.astype(np.int64) + length - 1)[order]
    text = data[ranges(place[order], size)].tobytes()
    told = np.where(repeat, np.uint64(0), told)
    cuts = np.append(np.flatnonzero(np.diff(bucket[order], prepend=-1)), len(order))
    ends = np.append(0, np.cumsum(size))
    press = zstandard.ZstdCompressor(level=1)
    pairs = list(zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True))
    rows = packed(bucket, dict(zip(_PARTS, (anchor, told, doc, at, windows), strict=True)))
    texts = pa.array([press.compress(text[ends[a] : ends[b]]) for a, b in pairs], pa.binary())
    return pa.RecordBatch.from_arrays([*rows.columns, texts], [*rows.schema.names, "text"])


def _repeats(group: pa.Table, length: int, buckets: int) -> pa.Table:
    """Spans of one bucket's blocks that repeat an earlier document, packed by document."""
    anchor, told, doc, at, windows = (unpacked(group[name], kind) for name, kind in _PARTS.items())
    unpress = zstandard.ZstdDecompressor()
    text = np.frombuffer(b"".join(unpress.decompress(x) for x in group["text"].to_pylist()), np.uint8)
    known = told == 0
    out = [(doc[known], at[known], windows[known].astype(np.int64) + length - 1)]
    single = windows == 0
    size = np.where(known | single, 0, windows.astype(np.int64) + length - 1)
    begin = np.cumsum(size) - size
    rest = np.flatnonzero(~known)
    # Only anchors of several documents can hold repeats.
    order, new = _same(anchor[rest], doc[rest])
    rest = rest[order]
    run = np.cumsum(new) - 1
    shared = (np.minimum.reduceat(doc[rest], np.flatnonzero(new)) != np.maximum.reduceat(doc[rest], np.flatnonzero(new)))[run] if len(rest) else new
    rest = rest[shared]
    order, new = _same(anchor[rest], told[rest], doc[rest])
    rest = rest[order]
    first = doc[rest][new][np.cumsum(new) - 1] if len(rest) else doc[rest]
    copy = rest[doc[rest] != first]
    out.append((doc[copy], at[copy], np.where(single[copy], length, size[copy])))
    # Of each text the blocks of one document are left; an anchor with several texts is sorted.
    left = (doc[rest] == first) & ~single[rest]
    rest, new = rest[left], new[left]
    opens = np.diff(anchor[rest], prepend=np.uint64(0)) != 0
    if len(rest):
        opens[0] = True
        begins = np.flatnonzero(opens)
        several = np.add.reduceat(new.astype(np.int64), begins) > 1
        several = np.repeat(several, np.diff(np.append(begins, len(rest))))
        rest, opens = rest[several], opens[several]
    ends = np.cumsum(size[rest])
    while len(rest):
        # Whole anchors, as many as make a shard.
        last = int(np.searchsorted(ends, ends[0] - size[rest[0]] + SHARD_BYTES, side="right"))
        later = np.flatnonzero(opens[max(1, last) :])
        last = max(1, last) + int(later[0]) if len(later) else len(rest)
        part, rest, opens, ends = rest[:last], rest[last:], opens[last:], ends[last:]
        count = windows[part].astype(np.int64)
        least = first_documents(text[ranges(begin[part], size[part])], size[part], count, doc[part], length)
        gone = least < np.repeat(doc[part], count)
        place, owner = ranges(at[part], count), np.repeat(np.arange(len(part)), count)
        begins = gone.copy()
        begins[1:] &= ~(gone[:-1] & (owner[1:] == owner[:-1]))
        starts = np.flatnonzero(begins)
        if len(starts):
            run = np.add.reduceat(gone.astype(np.int64), starts)
            out.append((doc[part][owner[starts]], place[starts], run + length - 1))
    doc, at, size = (np.concatenate(x) for x in zip(*out, strict=True))
    return _by_document(doc, at, size, buckets)


def repeated_ranges(documents: DataFrame, length: int = 50) -> DataFrame:
    """Byte ranges covered by ``length``-byte strings that also start in a
    document with a smaller doc_id.

    Columns: _doc (the doc_id) and _spans, an array of (at, size), merged and in
    order. Documents without any do not appear. Texts travel only where a string
    of theirs was found in another document, by its hash.
    """
    checkpoint_root(documents.sparkSession)
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets, crowd = max(1, -(-total // BUCKET_BYTES)), CROWD_BYTES

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            data, offsets = flat_bytes(batch.column(1))
            for a, b in row_slices(offsets, BATCH_BYTES):
                own = offsets[a : b + 1]
                yield _asked(ids[a:b], data[own[0] : own[-1]], own - own[0], length, buckets)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            data, offsets = flat_bytes(batch.column(1))
            for a, b in row_slices(offsets, BATCH_BYTES):
                own, spans = offsets[a : b + 1], batch.column(2).slice(a, b - a).to_pylist()
                yield _sent(ids[a:b], data[own[0] : own[-1]], own - own[0], spans, length, buckets, crowded)

    asked = docs.mapInArrow(ask, "bucket int, anchor binary, doc binary, at binary, size binary, every binary")
    shared = asked.groupBy("bucket").applyInArrow(lambda group: _answered(group, buckets, crowd), _SPAN_SHAPE)
    answers = shared.groupBy("bucket").applyInArrow(_merged, _MERGED_SHAPE).checkpoint()
    # Each of these anchors has megabytes of text, so there are few.
    crowded = np.array([row["_doc"] for row in answers.where("_spans IS NULL").collect()], np.uint32)
    places = answers.where("_spans IS NOT NULL")
    held = docs.join(broadcast_if_small(places), docs["doc_id"] == places["_doc"]).select("doc_id", "text", "_spans")
    blocks = held.mapInArrow(send, "bucket int, " + ", ".join(f"{name} binary" for name in [*_PARTS, "text"]))
    found = blocks.groupBy("bucket").applyInArrow(lambda group: _repeats(group, length, buckets), _SPAN_SHAPE)
    return found.groupBy("bucket").applyInArrow(_merged, _MERGED_SHAPE)


def without_repeated_strings(documents: DataFrame, length: int = 50) -> DataFrame:
    """Documents with what is left of their bytes after ``repeated_ranges``.

    Reads doc_id and text, keeps all other columns and adds kept (binary: the
    bytes that stay, end to end), removed_bytes and removed_spans; columns of
    these names are replaced. Cuts can fall inside a character, so ``kept`` need
    not be valid UTF-8. A null text is empty. Strings are judged on the input,
    not on what is left, and never cross documents. Rows that repeat a doc_id
    are treated alike. Rows with a null doc_id keep all their bytes and count as
    no one's earlier document.
    """
    own, listed = spare_name(documents, "_doc"), spare_name(documents, "_spans")
    spans = repeated_ranges(documents, length).toDF(own, listed).checkpoint()
    plain = documents.drop("kept", "removed_bytes", "removed_spans")
    joined = plain.join(broadcast_if_small(spans), plain["doc_id"] == spans[own], "left").drop(own)
    shape = joined.withColumns({"kept": F.lit(b""), "removed_bytes": F.lit(0).cast("long"), "removed_spans": F.lit(0).cast("long")}).schema

    def rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            data, offsets = flat_bytes(batch.column("text"))
            kept, removed, count = [], [], []
            for i, spans in enumerate(batch.column(listed).to_pylist()):
                whole, parts, at = data[offsets[i] : offsets[i + 1]].tobytes(), [], 0
                for s in spans or []:
                    parts.append(whole[at : s["at"]])
                    at = s["at"] + s["size"]
                kept.append(b"".join([*parts, whole[at:]]))
                removed.append(len(whole) - len(kept[-1]))
                count.append(len(spans or []))
            columns = [*batch.columns, pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(count, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, shape.names)

    return joined.mapInArrow(rest, shape).drop(listed)
