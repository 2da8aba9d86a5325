"""Language identification with piece probabilities, summed over all segmentations of each word.

Each language has a probability for every piece of a fixed public vocabulary. The probability of a word is
the sum over all its segmentations, by the forward algorithm, so it does not depend on how a tokenizer
would split it. A document's score is the product over its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.hashing import words
from shopflow.llm.lattice import Vocabulary, cut_long, distinct_units, lattices
from shopflow.llm.slabs import Slab, over_slabs

_BETWEEN = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])  # words are runs of letters
UNKNOWN = "und"


class LanguageModel:
    """Languages, and the probability of each piece (rows) in each of them (columns)."""

    def __init__(self, vocabulary: Vocabulary, languages: list[str], chances: np.ndarray):
        self.vocabulary, self.languages, self.chances = vocabulary, languages, chances


def fit_languages(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn from all ``docs`` with a language: pieces are counted by their expected uses over all
    segmentations with equally likely pieces, then smoothed. The result has one number per piece and language."""
    known = docs.where(F.col(lang).isNotNull()).select(
        F.lower(text).alias("text"), F.lit(0).alias("doc_id"), F.col(lang).alias("lang")
    )
    flat = np.full(vocabulary.size, 1 / vocabulary.size)

    def count(slab: Slab) -> Iterator[pa.RecordBatch]:
        names, of_doc = np.unique(np.array(slab.rows.field("lang").to_pylist(), object), return_inverse=True)
        starts, sizes, number, units = _units(slab)
        of_unit = of_doc[np.searchsorted(slab.ends, units, "right")]
        weights = np.bincount(number * len(names) + of_unit, minlength=len(starts) * len(names)).reshape(-1, len(names))
        uses = sum(
            (x.expected(flat, weights[part]) for part, x in lattices(vocabulary, slab.data, starts, sizes)),
            np.zeros((len(names), vocabulary.size)),
        )
        name, piece = np.nonzero(uses)
        yield pa.record_batch([pa.array(names[name], pa.string()), pa.array(piece), pa.array(uses[name, piece])], ["lang", "piece", "uses"])

    counted = over_slabs(known, count, "lang string, piece long, uses double").groupBy("lang", "piece").agg(F.sum("uses").alias("uses"))
    rows = counted.toPandas()
    languages = sorted(rows["lang"].unique())
    chances = np.full((vocabulary.size, len(languages)), 0.01)
    chances[rows["piece"], np.searchsorted(languages, rows["lang"])] += rows["uses"]
    return LanguageModel(vocabulary, languages, chances / chances.sum(axis=0))


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``row`` (all other columns as a struct), ``lang_pred`` and ``score``, the posterior probability of that
    language if all are equally frequent. A text that is null or has no letter is ``und`` with score 0, and
    so is any text if no language was learned. Ties go to the first language in alphabetical order."""
    readable = docs.withColumn(text, F.when(F.col(f"`{text}`").rlike(r"\p{L}"), F.lower(f"`{text}`")))
    kind = docs.drop(text).schema.simpleString()

    def score(slab: Slab) -> Iterator[pa.RecordBatch]:
        starts, sizes, number, units = _units(slab)
        logs = np.zeros((len(starts), len(model.languages)))
        for part, x in lattices(model.vocabulary, slab.data, starts, sizes):
            logs[part][x.order] = np.log(x.whole(x.likelihoods(model.chances)))
        sums = np.zeros((len(slab.sizes), len(model.languages)))
        doc = np.searchsorted(slab.ends, units, "right")
        for k in range(len(model.languages)):
            sums[:, k] = np.bincount(doc, logs[number, k], len(sums))
        known = (slab.sizes > 0) & bool(model.languages)
        best = sums.argmax(axis=1) if model.languages else np.zeros(len(sums), int)
        odds = np.exp(sums - sums.max(axis=1, initial=-np.inf, keepdims=True)).sum(axis=1)
        names = np.array([*model.languages, UNKNOWN], object)[np.where(known, best, len(model.languages))]
        yield pa.record_batch(
            [slab.rows, pa.array(names, pa.string()), pa.array(np.where(known, 1 / np.maximum(odds, 1), 0.0))],
            ["row", "lang_pred", "score"],
        )

    return over_slabs(readable, score, f"row {kind}, lang_pred string, score double", text, key)


def _units(slab: Slab) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start and size of each distinct word, then for each word its number among these and its start."""
    starts, stops, _ = words(slab.data, slab.ends, _BETWEEN)
    starts, stops = cut_long(slab.data, starts, stops)
    _, example, number = distinct_units(slab.data, starts, stops)
    return starts[example], (stops - starts)[example], number, starts


def held_out_languages(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Predictions for all documents by a model that has not seen a fixed third of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    docs = docs.select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = fit_languages(docs.where("NOT held_out"), vocabulary)
    return identify_languages(docs.select("doc_id", "text", "held_out"), model).select(
        "row.doc_id", "row.held_out", "lang_pred", "score"
    )
