"""Corpus jobs over a folder of tables: each takes ``(spark, tables_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.llm.clusters import cluster_vectors
from shopflow.llm.languages import held_out_languages
from shopflow.llm.lattice import Vocabulary
from shopflow.llm.leaks import find_items
from shopflow.llm.licenses import scan_licenses
from shopflow.llm.near_copies import near_copy_groups
from shopflow.llm.nearest import nearest_embeddings
from shopflow.llm.phrases import mine_phrases
from shopflow.llm.pieces import encode_pieces
from shopflow.llm.quality import score_quality
from shopflow.llm.repeats import repeat_digest
from shopflow.llm.scoring import held_out_scores
from shopflow.llm.vector_copies import vector_groups
from shopflow.sources.tables import read_table


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without 50-byte strings of earlier documents, as sizes and a digest."""
    return repeat_digest(read_table(spark, tables_dir, "documents"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to nine tenths."""
    return near_copy_groups(read_table(spark, tables_dir, "documents"), n=3, percent=90)


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for each document, learned from the labelled ones."""
    return score_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding."""
    return nearest_embeddings(read_table(spark, tables_dir, "embeddings"))


def piece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document as ids of the piece vocabulary, by its two best segmentations, with their scores."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return encode_pieces(docs, Vocabulary()).select("row.doc_id", "ids", "score", "next_ids", "next_score", "restored")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, with a third of them held out from learning."""
    return held_out_languages(read_table(spark, tables_dir, "documents"), Vocabulary())


def text_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probabilities of each document, with a seventh of them held out from learning."""
    return held_out_scores(read_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items and the documents that hold them."""
    return find_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def license_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named or quoted in each document."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))


def common_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return mine_phrases(read_table(spark, tables_dir, "documents"))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of nearly equal embeddings within a label."""
    return vector_groups(read_table(spark, tables_dir, "embeddings"))


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings in 40 clusters."""
    return cluster_vectors(read_table(spark, tables_dir, "embeddings"))
