"""A training corpus from raw documents: known language, no near copies, repeats or test items, as piece ids.

Each stage takes ``(spark, docs, tables_dir)`` and returns what it keeps; ``run`` applies all of them and stores
each result below the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.languages import fit_languages, identify_languages
from shopflow.llm.lattice import Vocabulary
from shopflow.llm.leaks import without_items
from shopflow.llm.near_copies import near_copy_groups
from shopflow.llm.pieces import encode_pieces
from shopflow.llm.repeats import cut_repeats
from shopflow.llm.slabs import id_list, stored
from shopflow.sources.tables import read_table

LEAST_CERTAIN = 0.5  # posterior probability that a document's language needs
REPEAT_BYTES = 200  # a passage this long may stand in one document only; about 35 words


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language is recognised; those without letters or with an unclear language go."""
    model = fit_languages(docs, Vocabulary())
    found = identify_languages(docs.select(F.struct("*").alias("doc"), "doc_id", "text"), model)
    return found.where(F.col("score") >= LEAST_CERTAIN).select("row.doc.*")


def one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document of smallest id of each group of near copies. Documents without an id stay."""
    groups = stored(near_copy_groups(docs).where("doc_id IS NOT NULL"), "groups")
    ids = groups.groupBy("doc_id").agg(F.min("component_id").alias("least"), F.count("*").alias("rows"))
    others = docs.join(id_list(ids.where("doc_id != least OR rows > 1").select("doc_id")), "doc_id", "left_anti")
    repeated = docs.join(id_list(ids.where("doc_id = least AND rows > 1").select("doc_id")), "doc_id", "left_semi")
    return others.select(docs.columns).unionByName(repeated.select(docs.columns).dropDuplicates(["doc_id", "text"]))


def without_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of earlier ones; those of which nothing is left go."""
    left = cut_repeats(docs, REPEAT_BYTES, whole_characters=True).where("n_removed = 0 OR n_removed < n_bytes")
    text = F.col("kept").cast("string")
    changed = {"text": text, "n_chars": F.char_length(text)}
    return left.select(*[changed.get(c, F.col(f"row.`{c}`")).cast(docs.schema[c].dataType).alias(c) for c in docs.columns])


def without_test_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return without_items(docs, read_table(spark, tables_dir, "benchmark"))


def as_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as ids of the piece vocabulary."""
    return encode_pieces(docs.select("doc_id", "text"), Vocabulary()).select("row.doc_id", "ids", "score", "restored")


STAGES = [
    ("language identification", known_language),
    ("near copies", one_of_near_copies),
    ("repeated passages", without_repeats),
    ("benchmark decontamination", without_test_items),
    ("piece encoding", as_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table of documents."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "corpus")
    return docs
