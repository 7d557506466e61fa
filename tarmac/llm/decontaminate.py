"""Benchmark passages in training documents.

Every run of ``words`` consecutive words of a benchmark item is a window. An
occurrence of a window of n words covers one aligned block of half that length
in its document, at least: word numbers that are a multiple of ``n / 2``,
rounded up. So only the aligned blocks of documents are looked up in a hash set
of the benchmark's blocks. Each block found is then extended to the windows it
can belong to, and these are compared word by word.

All steps are DataFrame functions. The hash set is broadcast while it is within
the size bound of ``broadcast_if_small``; a larger one is joined by a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.joins import broadcast_if_small
from tarmac.sources.storage import checkpoint_root

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Everything but digits, letters a to z and characters beyond ASCII.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Places in a text where a word starts.
WORD_STARTS = r"(?<=[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F])(?=[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F])"

#: Rows that share a doc_id but not a text are told apart by these.
KEY = ["doc_id", "print"]


def text_words(text: str) -> Column:
    """Words of a text with A-Z lower-cased; null has none."""
    # lower() is faster, but changes letters beyond ASCII too.
    ascii_only = F.octet_length(text) == F.length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, CAPITALS, CAPITALS.lower()))
    return F.filter(F.split(F.coalesce(lowered, F.lit("")), SEPARATORS), lambda w: w != "")


def _block(width: int) -> int:
    """Words in an aligned block: every window of ``width`` words holds one."""
    return (width + 1) // 2


def _blocks(words: str, width: int, step: int) -> Column:
    """Blocks of a word array, ``step`` words apart, each with the words of all
    windows of ``width`` words in which it is the first aligned one."""
    size = _block(width)

    def block(at: Column) -> Column:
        return F.struct(
            F.lit(width).alias("width"),
            at.cast("int").alias("at"),
            F.xxhash64(F.lit(width), *[F.get(words, at + i) for i in range(size)]).alias("hash"),
            F.array(*[F.get(words, at + i) for i in range(1 - size, width)]).alias("near"),
        )

    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - size, F.lit(0)), F.lit(step))
    return F.when(F.size(words) >= width, F.transform(starts, block)).otherwise(F.array().cast(_BLOCKS))


_BLOCKS = "array<struct<width:int,at:int,hash:bigint,near:array<string>>>"


def benchmark_windows(benchmark: DataFrame, words: int) -> DataFrame:
    """Windows of all items: item_id (as text), width and window (its words).

    An item of fewer words is one window; one without words has none.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), text_words("text").alias("w"))
    items = items.withColumn("width", F.least(F.size("w"), F.lit(words))).where("width > 0")
    starts = F.sequence(F.lit(1), F.size("w") - F.col("width") + 1)
    return items.select("item_id", "width", F.explode(F.transform(starts, lambda i: F.slice("w", i, F.col("width")))).alias("window"))


def window_hits(documents: DataFrame, benchmark: DataFrame, words: int = 10) -> DataFrame:
    """Occurrences of benchmark windows in documents.

    One row per document and occurrence: doc_id, print, n_words, start (word
    number from 0), width and window; and for each document one row more, in
    which start is null. Rows equal in doc_id and text count once.
    """
    checkpoint_root(documents.sparkSession)
    windows = benchmark_windows(benchmark, words).select("width", "window").distinct().checkpoint()
    widths = sorted(row["width"] for row in windows.select("width").distinct().collect())
    inside = None
    for width in widths:
        size = _block(width)
        parts = [F.xxhash64(F.lit(width), *[F.get("window", F.lit(i + j)) for i in range(size)]) for j in range(size)]
        own = windows.where(F.col("width") == width).select(F.explode(F.array(*parts)).alias("_hash"))
        inside = own if inside is None else inside.union(own)

    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("print"), text_words("text").alias("w"))
    own = F.array(F.struct(F.lit(0).alias("width"), F.lit(-1).alias("at"), F.col("print").alias("hash"), F.array().cast("array<string>").alias("near")))
    blocks = [_blocks("w", width, _block(width)) for width in widths]
    spread = docs.select("doc_id", "print", F.size("w").alias("n_words"), F.inline(F.concat(own.cast(_BLOCKS), *blocks)))
    if inside is None:
        return spread.select(*KEY, "n_words", F.lit(None).cast("int").alias("start"), "width", F.col("near").alias("window")).distinct().checkpoint()

    found = spread.join(broadcast_if_small(inside.distinct().checkpoint()), F.col("hash") == F.col("_hash"), "left")
    found = found.where((F.col("at") < 0) | F.col("_hash").isNotNull()).drop("_hash", "hash")
    # A block is the first aligned one of windows that start up to a block before its end.
    size = ((F.col("width") + 1) / 2).cast("int")
    back = F.explode(F.when(F.col("at") < 0, F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), size - 1)))
    around = found.select("*", back.alias("back")).select(
        *KEY,
        "n_words",
        "width",
        F.when(F.col("at") >= 0, F.col("at") - F.col("back")).alias("start"),
        F.when(F.col("at") >= 0, F.slice("near", size - F.col("back"), F.col("width"))).alias("window"),
    )
    whole = F.col("start").isNull() | ((F.col("start") >= 0) & (F.col("start") + F.col("width") <= F.col("n_words")))
    known = windows.select(F.col("window").alias("_window"))
    met = around.where(whole).join(broadcast_if_small(known), F.col("window") == F.col("_window"), "left")
    met = met.where(F.col("start").isNull() | F.col("_window").isNotNull())
    return met.select(*KEY, "n_words", "start", "width", "window").distinct().checkpoint()


def contamination(documents: DataFrame, benchmark: DataFrame, words: int = 10) -> DataFrame:
    """What each document has in common with a benchmark.

    Reads doc_id and text, and item_id and text of the benchmark; other columns
    are ignored. Words are runs of digits, letters and characters beyond ASCII,
    with A-Z lower-cased. Returns doc_id, print (hash of the text), n_words,
    n_hit (words inside an occurrence of a window), spans (runs of such words:
    first, and the one behind the last) and item_ids (as text, sorted; those
    with an occurring window).

    Null texts have no words. Rows with equal doc_id and text give one row,
    rows with a null doc_id one for each text. Items that share an item_id count
    as one; an item without one is searched for, but not listed.
    """
    hits = window_hits(documents, benchmark, words)
    same = [F.col(name) for name in KEY]
    found = hits.where(F.col("start").isNotNull())

    order = Window.partitionBy(*same).orderBy("start", "end")
    spans = found.select(*KEY, "start", (F.col("start") + F.col("width")).alias("end")).distinct()
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn("new", (before.isNull() | (F.col("start") > before)).cast("int"))
    spans = spans.withColumn("run", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    spans = spans.groupBy(*KEY, "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    spans = spans.groupBy(*KEY).agg(
        F.sum(F.col("end") - F.col("start")).alias("n_hit"), F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )

    owners = benchmark_windows(benchmark, words).select("item_id", F.col("window").alias("_window")).distinct()
    items = found.select(*KEY, "window").distinct().join(owners, F.col("window") == F.col("_window"))
    items = items.select(*KEY, "item_id").distinct().groupBy(*KEY).agg(F.sort_array(F.collect_list("item_id")).alias("item_ids"))

    def beside(left: DataFrame, right: DataFrame) -> DataFrame:
        right = right.withColumnsRenamed({name: f"_{name}" for name in KEY})
        same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("print") == F.col("_print"))
        return left.join(right, same, "left").drop("_doc_id", "_print")

    every = beside(beside(hits.where("start IS NULL").select(*KEY, "n_words"), spans), items)
    return every.select(
        *KEY,
        F.col("n_words").cast("long").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>")).alias("spans"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )


def without_benchmark(
    documents: DataFrame, benchmark: DataFrame, words: int = 10, whole_documents: bool = False
) -> DataFrame:
    """Documents without the words that benchmark windows cover, or with
    ``whole_documents`` without the documents that hold any.

    A word that goes takes the separators up to the next word with it. All
    columns and all other rows stay as they are, null texts and repeated rows
    included.
    """
    found = contamination(documents, benchmark, words).where("n_hit > 0")
    found = found.select(F.col("doc_id").alias("_doc_id"), F.col("print").alias("_print"), F.col("spans").alias("_spans")).checkpoint()
    same = F.col("doc_id").cast("long").eqNullSafe(F.col("_doc_id")) & (F.xxhash64("text") == F.col("_print"))
    if whole_documents:
        return documents.join(broadcast_if_small(found), same, "left_anti")
    # A separator in front makes the first piece hold no word, whatever the text starts with.
    pieces = F.split(F.concat(F.lit(" "), F.col("text")), WORD_STARTS)
    kept = F.filter(pieces, lambda _, i: ~F.exists("_spans", lambda s: (i > s["start"]) & (i <= s["end"])))
    rest = F.substring(F.array_join(kept, ""), F.lit(2), F.length("text"))
    met = documents.join(broadcast_if_small(found), same, "left")
    columns = [F.when(F.col("_spans").isNull(), F.col("text")).otherwise(rest).alias("text") if c == "text" else F.col(f"`{c}`") for c in documents.columns]
    return met.select(*columns)
