"""From raw documents to packed training sequences, in five stages.

Each stage takes a session, the documents that the stage before it left and
the data folder. All but the last return documents with the columns they came
with. ``run`` writes what each stage returns to the shared checkpoint folder
and reads it again for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import toxicity
from tarmac.llm.line_dedup import without_repeated_chunks
from tarmac.llm.packing import packed_pieces, tokenizer_path
from tarmac.llm.shingle_join import near_duplicate_sets
from tarmac.llm.suffix_dedup import without_repeated_strings
from tarmac.operators.joins import broadcast_if_small
from tarmac.sources.storage import output_folder
from tarmac.sources.tables import read_table

#: Shortest repeated passage that is removed, in bytes: fifty short words.
PASSAGE_BYTES = 200

#: A whole character of several bytes in UTF-8, or else a single byte that is part of none.
CHARACTER_OR_REST = r"([\xC2-\xDF][\x80-\xBF]|[\xE0-\xEF][\x80-\xBF]{2}|[\xF0-\xF4][\x80-\xBF]{3})|[\x80-\xFF]"


def _rewritten(changed: DataFrame, columns: list[str], before: DataFrame) -> DataFrame:
    """``changed`` with the columns of ``before`` and n_chars brought up to date."""
    if "n_chars" in columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(before.schema["n_chars"].dataType))
    return changed.select(*columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity is below one half."""
    model = toxicity.fit(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.toxicity_scores(docs, model).where("toxicity < 0.5").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of several lines that an earlier one has;
    those that lose all their text go."""
    left = without_repeated_chunks(docs).where("removed_chunks = 0 OR text <> ''")
    return _rewritten(left, docs.columns, docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that of the smallest doc_id, of each group whose sets of
    5-word n-grams overlap by 0.8 or more."""
    groups = near_duplicate_sets(docs, words=5, threshold=0.8)
    gone = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("_gone")).distinct().checkpoint()
    return docs.join(broadcast_if_small(gone), F.col("doc_id") == F.col("_gone"), "left_anti").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of ``PASSAGE_BYTES`` bytes or more that an
    earlier one has; those that lose all their text go. Where a cut falls
    inside a character, what is left of it goes too."""
    left = without_repeated_strings(docs, length=PASSAGE_BYTES)
    # Read as one letter a byte, so that bytes can be matched.
    whole_characters = F.regexp_replace(F.decode("kept", "ISO-8859-1"), CHARACTER_OR_REST, "$1")
    rest = F.decode(F.encode(whole_characters, "ISO-8859-1"), "UTF-8")
    whole = F.when(F.col("removed_bytes") == 0, F.col("text")).otherwise(rest)
    left = left.withColumn("text", whole).where("removed_bytes = 0 OR text <> ''")
    return _rewritten(left, docs.columns, docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents with their ids, placed in sequences of 2048 tokens."""
    return packed_pieces(docs, tokenizer_path("word_bpe_49k.json"), capacity=2048, end_id=0, keep_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        folder = output_folder(spark, f"corpus-{number}")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
