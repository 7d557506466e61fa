"""Phrases whose words occur together far more often than apart.

Counting is dynamic: the corpus is cut into shards that are scanned in turn,
round and round. Single words are counted from the first shard on. A longer
phrase is counted as soon as both phrases that it has without its last and
without its first word have reached the least count, and then for one full
round. So phrases of all lengths are counted side by side, and a phrase that
can't be frequent hardly costs anything.

These scans count hashes of phrases. When a hash reached the least count is kept
in a table of fixed size, which is broadcast to every scan. A hash has two slots
there and counts as frequent from the later of their times on. So every frequent
phrase is found, and a few rare ones by chance, whose slots others share. A last
scan counts those found by their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.arrays import flat_bytes, mixed, row_slices
from tarmac.operators.ranking import top_k_per_group
from tarmac.sources.storage import output_folder

#: Parts of the corpus that are scanned in turn.
SHARDS = 3

#: Slots of the table of frequent phrases (one byte each), as a power of two.
SLOT_BITS = 25

#: Bytes of text that are encoded and counted together.
SLICE_BYTES = 8 << 20

NEVER = 255

ENCODED = "shard int, lang string, words array<binary>, hashes binary, ids binary, size long"
ENCODED_ARROW = pa.schema(
    [("shard", pa.int32()), ("lang", pa.string()), ("words", pa.list_(pa.binary()))]
    + [("hashes", pa.binary()), ("ids", pa.binary()), ("size", pa.int64())]
)
COUNTED = "hash long, longest boolean, last int, n long"

#: Rows that a scan returns at once.
BATCH_ROWS = 1 << 17

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?", *range(10, 14)]] = True
_GAP = _BREAK.copy()
_GAP[[32, 9]] = True


def _sums(flags: np.ndarray) -> np.ndarray:
    """How many flags are set before each place, in half the room of usual sums."""
    sums = np.zeros(len(flags) + 1, np.int32)
    np.cumsum(flags, dtype=np.int32, out=sums[1:])
    return sums


def encoded_words(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Different words of some texts, each word's number among them, and
    whether it opens a piece (a stretch without punctuation or line breaks)."""
    solid = ~_GAP[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = solid[edges]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return pa.array([], pa.large_binary()), np.zeros(0, np.int32), np.zeros(0, bool)
    letters = _sums(solid)
    ends = np.append(letters[starts], letters[-1])
    buffers = [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(_LOWER[data[solid]])]
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).dictionary_encode()
    # A break before a word, or the start of its text, opens a piece.
    del letters
    breaks = _sums(_BREAK[data])[starts]
    text = np.searchsorted(offsets, starts, side="right")
    opens = np.ones(len(starts), bool)
    opens[1:] = (breaks[1:] != breaks[:-1]) | (text[1:] != text[:-1])
    return words.dictionary, words.indices.to_numpy().astype(np.int32), opens


def _encode(documents: DataFrame) -> DataFrame:
    """Texts as rows (shard, lang, words, hashes, ids, size) of about ``SLICE_BYTES``
    or less.

    ``ids`` holds ``size`` word numbers, inverted where a word opens a piece;
    ``hashes`` are those of the words in their language.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list] = {}
        size = 0

        def out(lang: str) -> pa.RecordBatch:
            data, offsets = flat_bytes(pa.concat_arrays(held.pop(lang)))
            words, ids, opens = encoded_words(data, offsets)
            shard = xxhash.xxh64_intdigest(lang.encode() + data[:4096].tobytes()) % SHARDS
            ids = np.where(opens, ~ids, ids).astype(np.int32)
            seed, words = xxhash.xxh64_intdigest(lang.encode()), words.to_pylist()
            hashes = np.array([xxhash.xxh64_intdigest(w, seed) for w in words], np.uint64)
            row = {"shard": shard, "lang": lang, "words": words, "hashes": hashes.tobytes()}
            return pa.RecordBatch.from_pylist([row | {"ids": ids.tobytes(), "size": len(ids)}], ENCODED_ARROW)

        for batch in batches:
            texts = batch.column(1).cast(pa.large_string()).fill_null("")
            for a, b in row_slices(flat_bytes(texts)[1], SLICE_BYTES // 4):
                langs, part = batch.column(0).slice(a, b - a).dictionary_encode(), texts.slice(a, b - a)
                for number, lang in enumerate(langs.dictionary.to_pylist()):
                    held.setdefault(lang, []).append(part.filter(pc.equal(langs.indices, number)))
                size += len(flat_bytes(part)[0])
                if size >= SLICE_BYTES:
                    yield from map(out, list(held))
                    size = 0
        yield from map(out, list(held))

    known = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    return known.mapInArrow(encode, ENCODED)


def _since(hashes: np.ndarray, reached: np.ndarray) -> np.ndarray:
    """The step in which each hash became frequent, by its two slots."""
    bits = len(reached).bit_length() - 1
    first = reached[(hashes >> np.uint64(64 - bits)).astype(np.int64)]
    return np.maximum(first, reached[(hashes << np.uint64(bits) >> np.uint64(64 - bits)).astype(np.int64)])


def _phrases(row: dict, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """All stretches of 1 to ``longest`` words of an encoded row, by length: their
    hashes, and whether each lies within one piece."""
    ids, opens = row["ids"], row["opens"]
    word = np.frombuffer(row["hashes"], np.uint64)[ids]
    phrase, inside = word, np.ones(len(ids), bool)
    for length in range(1, min(longest, len(ids)) + 1):
        if length > 1:
            phrase = mixed(phrase[:-1] * np.uint64(0x9E3779B97F4A7C15) + word[length - 1 :])
            inside = inside[:-1] & ~opens[length - 1 :]
        yield length, phrase, inside


def active_phrases(
    found: Iterator[tuple[int, np.ndarray, np.ndarray]], reached: np.ndarray, step: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The phrases to count in this step, by length: hashes, and the step that ends
    each one's round. ``reached`` holds for each slot the step in which it became
    frequent."""
    before = np.zeros(0, np.uint8)
    for length, phrase, inside in found:
        if length == 1:
            last = np.full(len(phrase), SHARDS - 1, np.int32)
            open_ = last >= step
        else:
            # A phrase without its last word and without its first: neighbours here.
            since = np.maximum(before[:-1], before[1:])
            last = since.astype(np.int32) + SHARDS
            open_ = inside & (since < step) & (last >= step)
        yield length, phrase[open_], last[open_]
        before = _since(phrase, reached)


def _different(ids: np.ndarray, at: np.ndarray, length: int, words: int) -> tuple[np.ndarray, np.ndarray]:
    """One place in ``ids`` of each different phrase that starts at ``at``, and its count."""
    key = ids[at].astype(np.int64)
    for i in range(1, length):
        if i > 1:
            key = np.unique(key, return_inverse=True)[1]
        key = key * words + ids[at + i]
    _, first, count = np.unique(key, return_index=True, return_counts=True)
    return at[first], count


def _encoded_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = {n: batch.column(n)[i].as_py() for n in batch.schema.names if n != "words"}
            if "words" in batch.schema.names:
                # These stay in Arrow, as there are very many.
                row["words"] = batch.column("words")[i].values
            ids = np.frombuffer(row["ids"], np.int32)
            yield row | {"ids": np.where(ids < 0, ~ids, ids), "opens": ids < 0}


def _scan(texts: DataFrame, reached: np.ndarray, step: int, longest: int) -> DataFrame:
    """Counts of the phrases that are active in this step, by hash."""
    table = texts.sparkSession.sparkContext.broadcast(zstandard.compress(reached.tobytes()))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        since = np.frombuffer(zstandard.decompress(table.value), np.uint8)
        for row in _encoded_rows(batches):
            for length, phrase, last in active_phrases(_phrases(row, longest), since, step):
                phrase, first, count = np.unique(phrase, return_index=True, return_counts=True)
                final = pa.array(np.full(len(phrase), length == longest))
                columns = [pa.array(phrase.view(np.int64)), final, pa.array(last[first]), pa.array(count)]
                whole = pa.RecordBatch.from_arrays(columns, ["hash", "longest", "last", "n"])
                yield from (whole.slice(a, BATCH_ROWS) for a in range(0, len(phrase), BATCH_ROWS))

    return texts.select("hashes", "ids").mapInArrow(scan, COUNTED)


def _by_words(texts: DataFrame, reached: np.ndarray, longest: int) -> DataFrame:
    """Counts (lang, phrase, length, n) of all phrases whose hash is frequent."""
    table = texts.sparkSession.sparkContext.broadcast(zstandard.compress(reached.tobytes()))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        since = np.frombuffer(zstandard.decompress(table.value), np.uint8)
        for row in _encoded_rows(batches):
            ids, known = row["ids"], row["words"].cast(pa.string())
            for length, phrase, inside in _phrases(row, longest):
                at = np.flatnonzero(inside & (_since(phrase, since) != NEVER))
                first, count = _different(ids, at, length, len(known))
                for a in range(0, len(first), BATCH_ROWS):
                    own = first[a : a + BATCH_ROWS]
                    parts = [known.take(pa.array(ids[own + i])) for i in range(length)]
                    columns = [
                        pa.array([row["lang"]] * len(own), pa.string()),
                        pc.binary_join_element_wise(*parts, " ") if length > 1 else parts[0],
                        pa.array(np.full(len(own), length, np.int32)),
                        pa.array(count[a : a + BATCH_ROWS]),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "length", "n"])

    found = texts.select("lang", "words", "hashes", "ids").mapInArrow(scan, "lang string, phrase string, length int, n long")
    return found.groupBy("lang", "phrase", "length").agg(F.sum("n").alias("n"))


def phrase_counts(documents: DataFrame, least: int = 30, longest: int = 4) -> tuple[DataFrame, DataFrame]:
    """Words and phrases of up to ``longest`` words that occur ``least`` times or
    more in their language (lang, phrase, length, n), and the number of words of
    each language (lang, n).

    Reads lang and text; other columns are ignored. A-Z are lower-cased. Texts
    are cut at ``. , ; : ! ?`` and line breaks into pieces, and those at blanks
    and tabs into words. The words of a phrase, joined by blanks here, lie within
    one piece, and overlapping phrases all count. Null texts have no words, a
    null lang counts as ``und``, and repeated rows count each time.
    """
    spark = documents.sparkSession
    folder = output_folder(spark, "phrases")
    _encode(documents).write.partitionBy("shard").parquet(f"{folder}/words")
    texts = spark.read.schema(ENCODED).parquet(f"{folder}/words")
    reached = np.full(1 << SLOT_BITS, NEVER, np.uint8)
    counts, step, newest = spark.createDataFrame([], COUNTED), 0, 0
    while step <= newest + SHARDS:
        new = _scan(texts.where(F.col("shard") == step % SHARDS), reached, step, longest)
        total = counts.union(new).groupBy("hash", "longest", "last").agg(F.sum("n").alias("n"))
        # After its round a phrase is either frequent, and its slots say so, or rare.
        total.where((F.col("n") >= least) | (F.col("last") > step)).write.parquet(f"{folder}/step-{step}")
        counts = spark.read.schema(COUNTED).parquet(f"{folder}/step-{step}")
        # Two numbers for each slot of the table come back, at most.
        places = [F.shiftrightunsigned(h, 64 - SLOT_BITS) for h in (F.col("hash"), F.shiftleft("hash", SLOT_BITS))]
        slot = F.explode(F.array(*places)).alias("slot")
        found = counts.where(F.col("n") >= least).select(slot, "longest").distinct().toArrow()
        slots, final = (found.column(i).to_numpy() for i in (0, 1))
        fresh = reached[slots] == NEVER
        if fresh.any():
            reached = reached.copy()
            reached[slots[fresh]] = step
            # Nothing longer waits for the longest phrases.
            newest = newest if final[fresh].all() else step
        counts = counts.where(F.col("last") > step)
        step += 1
    path = f"{folder}/phrases"
    _by_words(texts, reached, longest).where(F.col("n") >= least).write.parquet(path)
    return spark.read.parquet(path), texts.groupBy("lang").agg(F.sum("size").alias("n"))


def collocations(
    documents: DataFrame, least: int = 30, longest: int = 4, covered: int = 80, best: int = 2000
) -> DataFrame:
    """The ``best`` phrases of each language by how firmly they hold together.

    A phrase that occurs a times is cut in two at every place. With l and r
    occurrences of its parts, a cut scores ``floor(2000000 * a / (l + r))``, and
    the lowest score counts (of equal ones, that with the shortest first part).
    Phrases that lie within a longer one which occurs ``covered`` per cent as
    often are left out. See ``phrase_counts`` for what a phrase is.

    Columns: lang, rank, phrase, a, l, r, n (words of the language), score.
    """
    frequent, sizes = phrase_counts(documents, least, longest)
    frequent = frequent.withColumnRenamed("n", "a")
    candidates = frequent.where("length > 1").withColumn("w", F.split("phrase", " "))

    def part(start, size):
        return F.array_join(F.slice("w", start, size), " ")

    cut = F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k")
    cuts = candidates.select("lang", "phrase", "a", "length", "w", cut)
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, F.col("length") - F.col("k")).alias("rest"))
    for name, count in (("first", "l"), ("rest", "r")):
        side = frequent.select(F.col("lang"), F.col("phrase").alias(name), F.col("a").alias(count))
        cuts = cuts.join(side, ["lang", name])
    score = F.expr("(CAST(a AS DECIMAL(20, 0)) * 2000000) DIV (CAST(l AS DECIMAL(20, 0)) + r)")
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    inner = candidates.where("length > 2").select(
        "lang", "a", "w", "length", F.explode(F.sequence(F.lit(2), F.col("length") - 1)).alias("size")
    )
    inner = inner.select("lang", "a", "w", "size", F.explode(F.sequence(F.lit(1), F.col("length") - F.col("size") + 1)).alias("at"))
    inner = inner.select("lang", "a", part(F.col("at"), F.col("size")).alias("phrase"))
    longer = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    wide = "CAST({} AS DECIMAL(20, 0)) * {}"
    within = F.expr(f"{wide.format('longer', 100)} >= {wide.format('a', covered)}")
    kept = scored.join(longer, ["lang", "phrase"], "left").where(F.col("longer").isNull() | ~within)

    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase").asc()]
    top = top_k_per_group(kept, ["lang"], order, best)
    return top.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
