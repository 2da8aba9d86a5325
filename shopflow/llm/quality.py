"""A quality score for texts: pooled word vectors and a small neural network.

Word vectors come from random indexing. Every token owns a fixed sparse random vector, and its word vector is
the sum of the random vectors of its neighbours over the whole corpus. A document is the mean and the spread of
its word vectors and of their products with the next word's. A network with one hidden layer turns that into a
probability, and a temperature fitted on examples kept apart calibrates it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.hashing import WHITE, words
from shopflow.llm.slabs import Slab, over_slabs, stored, summed_over

TOKENS, WIDTH, FILLED = 1 << 13, 32, 4  # hashed tokens, length of their vectors, entries in a random vector
TRAIN_ROWS = 20_000  # labelled documents that the network learns from, at most
_random = np.random.default_rng(7)
_PLACES = _random.integers(0, WIDTH, (FILLED, TOKENS))
_SIGNS = _random.choice([-1.0, 1.0], (FILLED, TOKENS))
_LETTERS = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])


def _tokens(slab: Slab) -> tuple[np.ndarray, np.ndarray]:
    """Runs of letters and runs of other signs, as hashed tokens in text order, and the document of each."""
    word, _, codes = words(slab.data, slab.ends, ~_LETTERS)
    sign, _, signs = words(slab.data, slab.ends, _LETTERS | WHITE)
    starts = np.concatenate([word, sign])
    order = np.argsort(starts, kind="stable")
    token = (np.concatenate([codes, signs]) % np.uint64(TOKENS)).astype(np.int64)[order]
    return token, np.searchsorted(slab.ends, starts[order], "right")


def fit_word_vectors(docs: DataFrame, text: str = "text", key: str = "doc_id") -> np.ndarray:
    """Vectors of unit length for all hashed tokens, from all neighbours in all ``docs``."""

    def count(slab: Slab) -> np.ndarray:
        token, doc = _tokens(slab)
        near = np.flatnonzero(doc[1:] == doc[:-1])
        out = np.zeros(TOKENS * WIDTH)
        for a, b in ((token[near], token[near + 1]), (token[near + 1], token[near])):
            for place, sign in zip(_PLACES, _SIGNS):
                out += np.bincount(a * WIDTH + place[b], sign[b], len(out))
        return out

    sums = summed_over(docs.select(key, text), count, TOKENS * WIDTH, text, key).reshape(TOKENS, WIDTH)
    return (sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pooled_vectors(docs: DataFrame, vectors: np.ndarray, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``row`` (all other columns) and ``features`` of each document; zeros if it has no token."""

    def pool(slab: Slab) -> Iterator[pa.RecordBatch]:
        token, doc = _tokens(slab)
        counts = np.maximum(np.bincount(doc, minlength=len(slab.sizes)), 1)
        edges = np.searchsorted(doc, np.arange(len(slab.sizes)))
        full = np.flatnonzero(np.bincount(doc, minlength=len(slab.sizes)))
        out = np.zeros((len(slab.sizes), 3 * WIDTH))
        for k in range(WIDTH):
            value = vectors[token, k].astype(float)
            following = value * np.where(np.append(doc[1:], -1) == doc, np.append(value[1:], 0), 0)
            for i, x in enumerate((value, value**2, following)):
                out[full, i * WIDTH + k] = np.add.reduceat(x, edges[full]) if len(full) else 0
        out /= counts[:, None]
        yield pa.record_batch([slab.rows, pa.array(list(out), pa.list_(pa.float64()))], ["row", "features"])

    kind = docs.drop(text).schema.simpleString()
    return over_slabs(docs, pool, f"row {kind}, features array<double>", text, key)


class Network:
    """Two layers on standardised features, and a temperature for the log-odds."""

    def __init__(self, x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 60, rate: float = 0.01):
        self.temperature, random = 1.0, np.random.default_rng(11)
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-6
        self.layers = [random.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden), np.zeros(hidden), np.zeros(1)]
        apart = np.arange(len(x)) % 5 == 0 if len(x) >= 50 else np.zeros(len(x), bool)
        learn = np.flatnonzero(~apart)
        moments, step = [(np.zeros_like(w), np.zeros_like(w)) for w in self.layers], 0
        for _ in range(epochs):
            for rows in np.array_split(random.permutation(learn), -(-len(learn) // 256)):
                step += 1
                for w, g, (m, v) in zip(self.layers, self._slopes(x[rows], y[rows]), moments):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g**2 - v)
                    w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        if apart.any():
            odds, sign = self.log_odds(x[apart]), 1 - 2 * y[apart]
            choices = np.geomspace(0.3, 10, 60)
            self.temperature = choices[np.argmin([np.logaddexp(0, sign * odds / t).mean() for t in choices])]

    def _slopes(self, x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        inner, bias, outer, _ = self.layers
        x = (x - self.mean) / self.scale
        held = np.maximum(x @ inner + bias, 0)
        error = (1 / (1 + np.exp(-(held @ outer + self.layers[3]))) - y) / len(y)
        back = np.outer(error, outer) * (held > 0)
        return [x.T @ back + 1e-4 * inner, back.sum(axis=0), held.T @ error, error.sum(keepdims=True)]

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        inner, bias, outer, last = self.layers
        return (np.maximum((x - self.mean) / self.scale @ inner + bias, 0) @ outer + last) / self.temperature


def training_rows(pooled: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """``features`` and ``quality`` of the first ``most`` labelled documents, in the order of a hash of their id.

    The labels are picked by ids alone, and ``most`` bounds their number. So features travel only for picked documents,
    however many there are.
    """
    order = [F.xxhash64("doc_id"), "doc_id", "quality"]
    usable = labels.where("quality IN (0, 1)").select("doc_id", "quality").join(pooled.select("doc_id"), "doc_id", "left_semi")
    picked = usable.orderBy(*order).limit(most)
    return pooled.join(F.broadcast(picked), "doc_id").orderBy(*order).select("features", "quality").limit(most)


def score_quality(docs: DataFrame, labels: DataFrame, train_rows: int = TRAIN_ROWS) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document of ``docs`` (``doc_id, text``).

    ``labels`` gives ``doc_id, quality`` (1: good). A fixed fifth of all ids is held out; of the other labelled
    documents at most ``train_rows``, picked by a hash of their id, train the network. Without any, or with one
    kind of label only, the score is the share of label 1 (0.5 if there is none).
    """
    docs = docs.select("doc_id", "text")
    pooled = stored(pooled_vectors(docs, fit_word_vectors(docs)), "pooled")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    pooled = pooled.select("row.doc_id", "features").withColumn("held_out", held_out)
    rows = training_rows(pooled.where("NOT held_out"), labels, train_rows).toPandas()
    y = rows["quality"].to_numpy(float)
    network = Network(np.stack(rows["features"]), y) if len(set(y)) == 2 else None
    share = float(y.mean()) if len(y) else 0.5

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.asarray(batch.column("features").flatten()).reshape(len(batch), -1)
            value = 1 / (1 + np.exp(-network.log_odds(x))) if network else np.full(len(batch), share)
            yield pa.record_batch(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(value), pa.array((value >= 0.3).astype(np.int32))],
                ["doc_id", "held_out", "score", "predicted"],
            )

    return pooled.mapInArrow(score, "doc_id long, held_out boolean, score double, predicted int")
