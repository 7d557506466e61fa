"""The operators applied to the tables of a data folder.

Each job takes a session and the folder, reads whole tables and returns a
DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import language_id, toxicity
from tarmac.llm.decontaminate import contamination
from tarmac.llm.embedding_dedup import near_duplicates
from tarmac.llm.exact_search import integer_vectors, top_k_products
from tarmac.llm.hard_negatives import hard_negatives, labelled_vectors
from tarmac.llm.line_dedup import without_repeated_chunks
from tarmac.llm.packing import packed_pieces, tokenizer_path
from tarmac.llm.phrases import collocations
from tarmac.llm.piece_codec import encoded
from tarmac.llm.shingle_join import near_duplicate_sets
from tarmac.llm.suffix_dedup import without_repeated_strings
from tarmac.sources.tables import read_table


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate vectors of equal label: links and component per vector."""
    return near_duplicates(read_table(spark, data_dir, "embeddings"))


def embedding_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest inner products for every fiftieth vector."""
    vectors = integer_vectors(read_table(spark, data_dir, "embeddings"))
    return top_k_products(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def shingle_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their 3-word n-grams."""
    return near_duplicate_sets(read_table(spark, data_dir, "documents"), words=3, threshold=0.9)


def repeated_string_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 50-byte strings that a
    document with a smaller doc_id has."""
    left = without_repeated_strings(read_table(spark, data_dir, "documents").select("doc_id", "text"), length=50)
    return left.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.col("removed_bytes").alias("n_removed"),
        F.col("removed_spans").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as pieces of sequences of at most 2048 tokens."""
    tokenizer = tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    return packed_pieces(read_table(spark, data_dir, "documents"), tokenizer, capacity=2048, end_id=0, keep_ids=False)


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without passages of several lines that an earlier one has."""
    left = without_repeated_chunks(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return left.select("doc_id", "text", "removed_lines", "removed_chunks")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, data_dir, "documents").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    model = toxicity.fit(docs, read_table(spark, data_dir, "labels").where(~held_out))
    scored = toxicity.toxicity_scores(docs, model)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = read_table(spark, data_dir, "documents").select(F.col("doc_id").cast("long").alias("doc_id"), "text", "lang")
    languages, weights = language_id.fit(docs.where(~held_out))
    found = language_id.document_languages(docs.select("doc_id", "text"), languages, weights)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The SentencePiece ids of every document, checked against the original library."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    rows = encoded(docs, tokenizer_path("piece_bpe_32k.model", tokenizer_dir))
    return rows.select("doc_id", F.size("ids").alias("n_ids"), "ids", "parity")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in runs of ten words, or whole shorter
    items, of the benchmark."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = contamination(documents, read_table(spark, data_dir, "benchmark"), words=10)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def language_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 firmest phrases of two to four words in each language."""
    return collocations(read_table(spark, data_dir, "documents"), least=30, longest=4, covered=80, best=2000)


def embedding_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector. One label in seven is moved on
    by one, so that some rows of one group carry different labels."""
    table = read_table(spark, data_dir, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = labelled_vectors(table.withColumn("label", moved))
    return hard_negatives(vectors, vectors.where(F.col("vec_id") % 100 == 0), positives=5, negatives=5, percent=80)
