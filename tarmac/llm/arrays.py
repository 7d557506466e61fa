"""Arrow columns as flat NumPy arrays, and helpers for ragged rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A text or binary column as one byte array and its row offsets.

    Row ``i`` is ``data[offsets[i]:offsets[i + 1]]``; a null row is empty.
    """
    wide = pa.large_binary() if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else pa.large_string()
    column = column.cast(wide)
    if column.null_count:
        column = column.fill_null(b"" if wide == pa.large_binary() else "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def spare_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def row_slices(offsets: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Ranges of rows holding about ``most`` bytes each, one row at least."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1
        last = min(rows, max(first + 1, last))
        yield first, last
        first = last


def small_batches(batches: Iterator[pa.RecordBatch], column: str, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most`` bytes of ``column``, so that
    what a task holds at once doesn't depend on how long texts are."""
    for batch in batches:
        for a, b in row_slices(flat_bytes(batch.column(column))[1], most):
            yield batch.slice(a, b - a)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All integers of the ranges ``[start, start + length)``, end to end."""
    lengths = np.asarray(lengths, np.int64)
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    shift = np.repeat(np.asarray(starts, np.int64) - (ends - lengths), lengths)
    return np.arange(total, dtype=np.int64) + shift


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over the whole range."""
    x = values ^ (values >> np.uint64(31))
    x = x * np.uint64(0x7FB5D329728EA185)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def packed(bucket: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row per bucket number, with each column's values as compressed bytes.

    Rows of this kind move millions of small values between tasks at the cost
    of a few; ``unpacked`` reads them back.
    """
    order = np.argsort(bucket, kind="stable")
    told = bucket[order]
    cuts = np.flatnonzero(np.diff(told, prepend=-1)) if len(told) else np.zeros(0, np.int64)
    pairs = list(zip(cuts.tolist(), [*cuts[1:].tolist(), len(told)], strict=False))
    press = zstandard.ZstdCompressor(level=1)
    arrays = [pa.array(told[cuts].astype(np.int32))]
    for values in columns.values():
        values = values[order]
        arrays.append(pa.array([press.compress(values[a:b].tobytes()) for a, b in pairs], pa.binary()))
    return pa.RecordBatch.from_arrays(arrays, ["bucket", *columns])


def unpacked(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """All values of a column that ``packed`` wrote, end to end."""
    unpress = zstandard.ZstdDecompressor()
    return np.frombuffer(b"".join(unpress.decompress(x) for x in column.to_pylist()), kind)
