"""Corpus jobs over a folder of tables: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostermill.llm import (
    cap_filters, chunk_reuse, language, nearest, seed_extend, shingle_join, source_audit, templates, token_counts,
    whitening,
)
from rostermill.llm.shared import read_table


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    return token_counts.count_tokens(read_table(spark, tables_dir, "documents"))


def document_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return chunk_reuse.encoding_digests(read_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled three quarters that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    models = language.fit_languages(docs.filter(~language.held_out()))
    found = language.identify(docs, models)
    return found.select("doc_id", language.held_out().alias("held_out"), "lang_pred", "score", "cross_entropy",
                        "rejected")


def vector_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate links and components of the embeddings."""
    return cap_filters.near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return shingle_join.near_duplicate_documents(read_table(spark, tables_dir, "documents"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words, removed words and a digest of what is left of every document without repeated passages."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return seed_extend.remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that repeat a benchmark item, also with other numbers and names."""
    return templates.contaminated_documents(read_table(spark, tables_dir, "documents"),
                                            read_table(spark, tables_dir, "benchmark"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first four whitened components of every embedding."""
    return whitening.whiten_vectors(read_table(spark, tables_dir, "embeddings"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest.nearest_vectors(vectors, vectors.filter("vec_id % 20 = 0"))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which."""
    return source_audit.source_divergence(read_table(spark, tables_dir, "documents"))
