"""Removing passages of several lines that repeat across a corpus.

Lines are hashed, and a rolling hash over neighbouring lines chooses where a
chunk ends: where it is smaller than at the lines beside it. The same lines
thus fall into the same chunks wherever they stand. Chunks with equal hashes
are compared byte by byte before the later ones are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.arrays import flat_bytes, mixed, row_slices, small_batches, spare_name
from tarmac.operators.joins import broadcast_if_small
from tarmac.sources.storage import checkpoint_root

SLICE_BYTES = 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)


def line_chunks(data: np.ndarray, offsets: np.ndarray, fewest: int = 2) -> tuple[np.ndarray, ...]:
    """Chunks of at least ``fewest`` lines: row, first byte in the row, bytes, lines, hash.

    Lines end at line breaks. A chunk reaches from its first line to the start
    of the next chunk, line break included, or to the end of the row.
    """
    rows = len(offsets) - 1
    filled = offsets[:-1][offsets[:-1] < offsets[1:]]
    breaks = np.flatnonzero(data == 10) + 1
    starts = np.union1d(filled, breaks[breaks < len(data)])
    if not len(starts):
        return tuple(np.zeros(0, np.int64) for _ in range(4)) + (np.zeros(0, np.uint64),)
    length = np.diff(np.append(starts, len(data)))
    place = np.arange(len(data)) - np.repeat(starts, length)
    powers = np.ones(int(length.max()), np.uint64)
    np.multiply.accumulate(np.full(len(powers) - 1, _ODD), out=powers[1:])
    # The break itself doesn't count, so that a text's last line equals others.
    letter = np.append(mixed(np.arange(1, 257, dtype=np.uint64)), 0)[np.where(data == 10, 256, data)]
    line = mixed(np.add.reduceat(letter.astype(np.uint64) * powers[place], starts))
    row = np.searchsorted(offsets, starts, side="right") - 1
    opens = np.ones(len(starts), bool)
    opens[1:] = row[1:] != row[:-1]
    # A chunk begins where the hash of a line and the one before it is least.
    rolled = mixed(line * _ODD + np.append(np.uint64(0), line[:-1]))
    rolled[opens] = np.uint64(2**64 - 1)
    before, after = np.append(np.uint64(0), rolled[:-1]), np.append(rolled[1:], np.uint64(2**64 - 1))
    least = (rolled < before) & (rolled < after)
    # No chunk of one line is left over at either end of a text.
    least[1:] &= ~opens[:-1]
    least &= ~np.append(opens[1:], True)
    begins = np.flatnonzero(opens | least)
    lines = np.diff(np.append(begins, len(starts)))
    order = np.arange(len(starts)) - np.repeat(begins, lines)
    steps = np.ones(int(lines.max()), np.uint64)
    np.multiply.accumulate(np.full(len(steps) - 1, _ODD), out=steps[1:])
    chunk = mixed(np.add.reduceat(line * steps[order], begins) + lines.astype(np.uint64))
    size = np.add.reduceat(length, begins)
    keep = lines >= fewest
    own = row[begins]
    return own[keep], (starts[begins] - offsets[own])[keep], size[keep], lines[keep], chunk[keep]


def without_repeated_chunks(documents: DataFrame, fewest: int = 2) -> DataFrame:
    """Documents without the chunks of lines that an earlier document has.

    Reads doc_id and text and keeps all other columns as they are. The first
    copy of a chunk stays: that of the smallest doc_id, and in it the one that
    comes first. Adds removed_lines and removed_chunks, which replace columns of
    these names. Chunks of fewer than ``fewest`` lines always stay. Null and
    empty texts stay as they are; a text that loses all its lines is empty.
    Rows that repeat a doc_id are treated alike. Rows with a null doc_id stay as
    they are and count as no one's earlier copy.
    """
    checkpoint_root(documents.sparkSession)
    docs = documents.select(F.col("doc_id").cast("long").alias("_doc"), F.col("text").alias("_text")).where("_doc IS NOT NULL")

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            data, offsets = flat_bytes(batch.column(1))
            for a, b in row_slices(offsets, SLICE_BYTES):
                own = offsets[a : b + 1]
                row, at, size, lines, told = line_chunks(data[own[0] : own[-1]], own - own[0], fewest)
                arrays = [ids[a:b][row], at, size, lines, told.view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in arrays], ["_doc", "at", "size", "lines", "told"])

    every = docs.mapInArrow(chunks, "_doc long, at long, size long, lines long, told long").distinct().checkpoint()
    span = F.struct("_doc", "at", "size", "lines")
    repeated = every.groupBy("told").agg(F.count("*").alias("rows")).where("rows > 1").select("told")
    doubtful = every.join(repeated, "told", "left_semi")
    places = doubtful.groupBy("_doc").agg(F.collect_list(F.struct("at", "size", "lines", "told")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "_text"):
            data, offsets = flat_bytes(batch.column(1))
            rows = []
            for doc, start, spans in zip(batch.column(0).to_pylist(), offsets.tolist(), batch.column(2).to_pylist()):
                for s in spans:
                    own = data[start + s["at"] : start + s["at"] + s["size"]].tobytes().removesuffix(b"\n")
                    rows.append((doc, s["at"], s["size"], s["lines"], s["told"], own))
            columns = list(zip(*rows, strict=True)) or [[]] * 6
            kinds = [pa.int64()] * 5 + [pa.binary()]
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, ["_doc", "at", "size", "lines", "told", "bytes"])

    held = docs.join(broadcast_if_small(places), "_doc").select("_doc", "_text", "spans")
    copies = held.mapInArrow(cut, "_doc long, at long, size long, lines long, told long, bytes binary")
    # Equal bytes make one group; hashes only brought them here.
    first = copies.groupBy("told", "bytes").agg(F.min(span).alias("first"), F.count("*").alias("rows"))
    kept = first.select("first._doc", "first.at").distinct()
    gone = doubtful.join(kept, ["_doc", "at"], "left_anti")
    removed = gone.groupBy("_doc").agg(F.sort_array(F.collect_list(F.struct("at", "size", "lines"))).alias("_gone"))
    doc, cuts = spare_name(documents, "_doc"), spare_name(documents, "_gone")
    removed = removed.toDF(doc, cuts)

    def rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            texts = batch.column("text").to_pylist()
            for i, spans in enumerate(batch.column(cuts).to_pylist()):
                if spans:
                    whole, parts, at = texts[i].encode(), [], 0
                    for s in spans:
                        parts.append(whole[at : s["at"]])
                        at = s["at"] + s["size"]
                    left = b"".join([*parts, whole[at:]])
                    texts[i] = (left if at < len(whole) else left.removesuffix(b"\n")).decode()
            columns = {n: batch.column(n) for n in batch.schema.names}
            columns["text"] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    total = F.coalesce(F.aggregate(cuts, F.lit(0).cast("long"), lambda s, x: s + x["lines"]), F.lit(0).cast("long"))
    plain = documents.drop("removed_lines", "removed_chunks")
    joined = plain.join(broadcast_if_small(removed), plain["doc_id"] == removed[doc], "left").drop(doc)
    joined = joined.withColumn("removed_lines", total).withColumn(
        "removed_chunks", F.greatest(F.size(F.coalesce(cuts, F.array())), F.lit(0))
    )
    return joined.mapInArrow(rest, joined.schema).drop(cuts)
