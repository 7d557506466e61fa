"""Packing tokenised documents into sequences of a fixed length.

Only the histogram of piece lengths decides how many sequences are needed. A
linear program over ways to fill a sequence covers it: multiplicative weights
raise the price of lengths that lag behind until a solution in fractions covers
every length. It is rounded down, and the other pieces are placed by best fit.
Each piece then finds its place by its number among pieces of its length.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.arrays import flat_bytes, ranges, row_slices
from tarmac.operators.joins import broadcast_if_small
from tarmac.sources.storage import checkpoint_root

#: Bytes of text whose words are looked up at once.
SLICE_BYTES = 2 << 20

#: Distinct words whose tokens a worker remembers, at most. They stay in memory
#: between tasks, those of other jobs included.
KNOWN_WORDS = 200_000

#: How strongly the solution in fractions avoids sequences beyond the fewest.
SHARPNESS = 100.0

#: Ways that stand for the solution in fractions when it is rounded, at most.
DRAWN_WAYS = 20_000

_PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")


class WordTokens:
    """Token ids of texts, the same as the tokenizer's own.

    If the tokenizer lower-cases texts, drops white space and never joins
    words, each distinct word is encoded once and remembered. Any other
    tokenizer encodes whole texts.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        steps = [x["type"] for x in (parts.get("normalizer") or {}).get("normalizers", [])]
        splits = [x["type"] for x in (parts.get("pre_tokenizer") or {}).get("pretokenizers", [])]
        self.by_word = steps == ["NFC", "Replace", "Lowercase"] and splits == ["Split", "ByteLevel"]
        # Bytes that aren't printable stand for characters from 256 on.
        shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
        hidden = iter(range(256, 512))
        self.letters = {b: b if b in shown else next(hidden) for b in range(256)}
        self._forget()

    def _forget(self) -> None:
        # Kept in Arrow, where a word takes a tenth of the memory that it takes in a dict.
        self.known = pa.array([], pa.string())
        self.runs: dict[str, bytes] = {}
        self.ids, self.starts = np.zeros(1 << 16, np.uint32), np.zeros(1 << 14, np.int64)

    def _encoded(self, word: str) -> bytes:
        """A word's ids as 32-bit numbers, which take far less memory than Python's."""
        if word.isascii() and word.isalpha():
            run, mark = word.lower(), ""
        elif plain := _PLAIN.fullmatch(word):
            run, mark = plain[1].lower(), plain[2]
        else:
            return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        ids = self.runs.get(run)
        if ids is None:
            spelt = run if run.isascii() else run.encode().decode("latin-1").translate(self.letters)
            ids = self.runs[run] = array("I", [t.id for t in self.tokenizer.model.tokenize(spelt)]).tobytes()
        return ids + self._encoded_mark(mark) if mark else ids

    def _encoded_mark(self, mark: str) -> bytes:
        if mark not in self.runs:
            self.runs[mark] = array("I", self.tokenizer.encode(mark, add_special_tokens=False).ids).tobytes()
        return self.runs[mark]

    def _remember(self, first: int, ids: np.ndarray, sizes: list[int]) -> None:
        """Store the ids of new words, end to end, which are numbered from ``first`` on."""
        begin, last = int(self.starts[first]), first + len(sizes)
        if last >= len(self.starts):
            self.starts = np.resize(self.starts, max(last + 1, 2 * len(self.starts)))
        if begin + len(ids) > len(self.ids):
            self.ids = np.resize(self.ids, max(begin + len(ids), 2 * len(self.ids)))
        self.ids[begin : begin + len(ids)] = ids
        self.starts[first + 1 : last + 1] = begin + np.cumsum(sizes, dtype=np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and their number per text."""
        texts = pc.fill_null(texts, "")
        if not self.by_word:
            rows = [e.ids for e in self.tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)]
            return np.array([i for r in rows for i in r], np.uint32), np.array([len(r) for r in rows], np.int64)
        if len(self.known) > KNOWN_WORDS:
            self._forget()
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        different = words.dictionary.cast(pa.string())
        at = pc.index_in(different, value_set=self.known)
        new = different.filter(at.is_null())
        fresh, sizes, first = bytearray(), [], len(self.known)
        for word in new.to_pylist():
            ids = self._encoded(word)
            fresh += ids
            sizes.append(len(ids) // 4)
        self._remember(first, np.frombuffer(fresh, np.uint32), sizes)
        self.known = pa.concat_arrays([self.known, new])
        at = at.fill_null(-1).to_numpy().astype(np.int64)
        at[at < 0] = np.arange(first, len(self.known))
        at = at[words.indices.to_numpy()]
        known = pa.LargeListArray.from_arrays(self.starts[: len(self.known) + 1], self.ids)
        found = known.take(pa.array(at))
        bounds = np.append(0, np.cumsum(split.value_lengths().to_numpy()))
        return found.flatten().to_numpy(), np.diff(found.offsets.to_numpy()[bounds])


_TOKENS: dict[int, WordTokens] = {}


def word_tokens(definition: str) -> WordTokens:
    """The worker's encoder for a tokenizer, which keeps its words between tasks."""
    key = zlib.crc32(definition.encode())
    if key not in _TOKENS:
        _TOKENS.clear()
        _TOKENS[key] = WordTokens(definition)
    return _TOKENS[key]


def covering_mix(counts: np.ndarray, steps: int = 400) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
    """The covering program over all ways to fill a sequence, in fractions.

    Each length has a weight, and a way is used as often as the product of its
    pieces' weights tells. Each step multiplies the weights by how far a length
    is from its count, to the power of its share of a sequence; with these powers the
    steps always converge. ``SHARPNESS`` keeps the use of more sequences than
    needed low. Returns the number of sequences, and what ``_drawn`` needs: the
    weight of each length, the summed weight of all ways to fill each room, and
    that of leaving it empty.
    """
    capacity = len(counts) - 1
    lengths = np.flatnonzero(counts)
    need, share = np.log(counts[lengths]), lengths / capacity
    # At first, pieces follow each other as if drawn from all.
    tilt = (SHARPNESS + np.log(counts[lengths] @ share)) / capacity
    weight = need - np.log(counts.sum()) + tilt * lengths
    for _ in range(steps):
        # Weights are taken relative to exp(tilt) a token, so that sums stay in range.
        while True:
            price = np.zeros(capacity + 1)
            price[lengths] = np.exp(weight - tilt * lengths)
            back, exact = price[::-1].copy(), np.zeros(capacity + 1)
            exact[0] = 1
            for size in range(int(lengths[0]), capacity + 1):
                exact[size] = back[capacity - size : capacity] @ exact[:size]
                if exact[size] > 1e100:
                    break
            else:
                break
            tilt += np.log(exact[size]) / size
        empty = np.exp(-tilt * np.arange(capacity + 1))
        rooms = np.convolve(exact, empty)[: capacity + 1]
        used = price[lengths] * np.convolve(exact, rooms)[capacity - lengths] / rooms[capacity]
        total = np.log(rooms[capacity]) + tilt * capacity
        sequences = total - SHARPNESS
        lag = need - np.log(np.maximum(used, 1e-300)) - sequences
        if np.abs(lag).max() < 1e-3:
            break
        weight += share * lag
        tilt = total / capacity
    return float(np.exp(sequences)), price, rooms, empty


def _drawn(number: int, price: np.ndarray, rooms: np.ndarray, empty: np.ndarray) -> list[list[int]]:
    """``number`` ways in the proportions of ``covering_mix``, spread evenly."""
    random, capacity = np.random.default_rng(0), len(price) - 1
    room, ways = np.full(number, capacity), [[] for _ in range(number)]
    for size in range(capacity, 0, -1):
        at = np.flatnonzero(room == size)
        if len(at):
            chance = np.cumsum(np.append(empty[size], price[1 : size + 1] * rooms[size - 1 :: -1][:size]))
            taken = np.searchsorted(chance, (np.arange(len(at)) + random.random()) / len(at) * chance[-1], side="right")
            taken = np.minimum(taken, size)
            room[at] = np.where(taken > 0, size - taken, 0)
            for i, length in zip(at.tolist(), taken.tolist(), strict=True):
                if length:
                    ways[i].append(length)
    return ways


def _best_fit(plan: list[tuple[list[int], int]], left: np.ndarray) -> list[tuple[list[int], int]]:
    """``plan`` with the pieces ``left``, longest first, each where the least room is left."""
    capacity = len(left) - 1
    groups: list[list] = [[] for _ in range(capacity + 1)]
    for way, times in plan:
        groups[capacity - sum(way)].append((way, times))
    held = np.array([bool(g) for g in groups])
    for length in np.flatnonzero(left)[::-1].tolist():
        rest = int(left[length])
        while rest:
            room = length + int(held[length:].argmax())
            way, times = groups[room].pop() if held[room] else ([], rest)
            room = capacity - sum(way)
            # A sequence that still has room for one more has the least room.
            pieces = min(room // length, rest)
            used = min(times, rest // pieces)
            if way and used < times:
                groups[room].append((way, times - used))
            held[room] = bool(groups[room])
            room -= pieces * length
            groups[room].append((way + [length] * pieces, used))
            held[room] = True
            rest -= pieces * used
    return [x for group in groups for x in group]


def fill_plan(counts: np.ndarray, steps: int = 400) -> list[tuple[list[int], int]]:
    """Ways to fill a sequence, each as its lengths and how often it is used.

    ``counts[n]`` is the number of pieces of length n, up to the capacity
    ``len(counts) - 1``. The ways use up all pieces exactly. The solution in
    fractions is rounded down and best fit places the rest. Best fit alone is
    taken only where it needs fewer sequences.
    """
    plain = _best_fit([], counts)
    if not counts[:-1].any():
        return plain
    # Pieces as long as a sequence fill it alone.
    sequences, *mix = covering_mix(np.append(counts[:-1], 0), steps)
    times = max(1, -(-int(sequences) // DRAWN_WAYS))
    left, plan = counts.tolist(), Counter()
    for way in _drawn(int(sequences) // times, *mix):
        held = []
        for length in way:
            if left[length] >= times:
                left[length] -= times
                held.append(length)
        if held:
            plan[tuple(sorted(held, reverse=True))] += times
    solved = _best_fit([(list(way), n) for way, n in plan.items()], np.array(left))
    return min(solved, plain, key=lambda plan: sum(n for _, n in plan))


def _slots(plan: list[tuple[list[int], int]]) -> dict[str, np.ndarray]:
    """Places by length: pieces ``first`` to ``first + times`` of a length go to
    consecutive sequences from ``sequence`` on, all at ``offset``."""
    rows, used, sequence = [], {}, 0
    for way, times in plan:
        offset = 0
        for length in way:
            rows.append((length, used.get(length, 0), sequence, offset))
            used[length] = used.get(length, 0) + times
            offset += length
        sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return dict(zip(("length", "first", "sequence", "offset"), table.T, strict=True))


def packed_pieces(
    documents: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0, keep_ids: bool = True
) -> DataFrame:
    """Tokenise documents and give each piece a place in a sequence.

    Reads doc_id and text; other columns are ignored, and a null text is empty.
    A document with a null doc_id is packed like any other.
    A document's ids are the tokenizer's without special tokens, then
    ``end_id``. Only documents longer than ``capacity`` are cut, into pieces of
    that length and a rest. Columns: doc_id, piece (from 0), start, length,
    ids_crc32 (of the ids as little-endian unsigned 32-bit numbers), ids (if
    ``keep_ids``), sequence_id and offset. Pieces of a sequence follow each
    other from offset 0 without gaps. Repeated rows are packed each.

    The tokenizer's file is read once, by the driver. Only the number of pieces
    of each length is gathered there; pieces are numbered where they lie.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(definition.value)
        part = TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1)
            for a, b in row_slices(flat_bytes(texts)[1], SLICE_BYTES):
                flat, sizes = tokens.encode(texts.slice(a, b - a))
                flat = np.insert(flat, np.cumsum(sizes), end_id).astype("<u4", copy=False)
                sizes = sizes + 1
                pieces = -(-sizes // capacity)
                row = np.repeat(np.arange(b - a), pieces)
                number = ranges(np.zeros(b - a, np.int64), pieces)
                start = number * capacity
                length = np.minimum(sizes[row] - start, capacity)
                ends = np.cumsum(length)
                raw = memoryview(flat).cast("B")
                crc = [zlib.crc32(raw[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), length.tolist(), strict=True)]
                # Each piece's number among those of its length in this partition.
                order = np.argsort(length, kind="stable")
                count = np.bincount(length, minlength=capacity + 1)
                place = np.empty(len(length), np.int64)
                place[order] = ranges(seen, count)
                seen += count
                columns = {
                    "doc_id": ids.slice(a, b - a).take(pa.array(row)),
                    "piece": pa.array(number.astype(np.int32)),
                    "start": pa.array(start),
                    "length": pa.array(length),
                    "ids_crc32": pa.array(crc, pa.int64()),
                    "_part": pa.array(np.full(len(row), part, np.int32)),
                    "_place": pa.array(place),
                }
                if keep_ids:
                    bounds = pa.array(np.append(0, ends).astype(np.int32))
                    columns["ids"] = pa.ListArray.from_arrays(bounds, pa.array(flat.view(np.int32)))
                yield pa.RecordBatch.from_pydict(columns)

    shape = "doc_id long, piece int, start long, length long, ids_crc32 long, _part int, _place long"
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    pieces = docs.mapInArrow(cut, shape + ", ids array<int>" * keep_ids).checkpoint()
    sizes = pieces.groupBy("_part", "length").agg(F.count("*").alias("_rows"))
    counts = np.zeros(capacity + 1, np.int64)
    for row in sizes.groupBy("length").agg(F.sum("_rows").alias("rows")).collect():
        counts[row["length"]] = row["rows"]
    slots = _slots(fill_plan(counts))
    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("_part", "length", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    numbered = pieces.join(broadcast_if_small(before), ["_part", "length"]).withColumn("_rank", F.col("_place") + F.col("_before"))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Lengths and numbers in one order, so that one search finds a piece's place.
        most = int(counts.max(initial=0)) + 1
        keys = slots["length"] * most + slots["first"]
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("_rank").to_numpy()
            at = np.searchsorted(keys, length * most + rank, side="right") - 1
            sequence = slots["sequence"][at] + rank - slots["first"][at]
            columns = {n: batch.column(n) for n in names}
            columns |= {"sequence_id": pa.array(sequence), "offset": pa.array(slots["offset"][at])}
            yield pa.RecordBatch.from_pydict(columns)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids]
    shape = "doc_id long, piece int, start long, length long, ids_crc32 long, " + "ids array<int>, " * keep_ids
    return numbered.select(*names, "_rank").mapInArrow(placed, shape + "sequence_id long, offset long")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer's file in ``folder``, by default the one that the environment
    variable TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
