"""Exact search for the largest inner products, with vectors in buckets of similar length.

The longest vectors are compared with every query first; its k-th best score there is a bound. For each other
bucket the bound, divided by the lengths of the query and of the bucket's longest vector, is a local cosine
threshold. Above 1 the bucket is skipped. If it is high, candidates are dropped by their leading coordinates
(the rest can add no more than the product of the remaining lengths); otherwise by length alone. What is left
is multiplied out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET = 4096  # vectors in a bucket
QUERIES = 1024  # queries in a block
LEADING = 16  # coordinates of a query that the first check uses
STEEP = 0.6  # local cosine from which that check pays


def _pack(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Blocks of ``size`` vectors as rows ``ids, data, longest``."""
    held = [b for b in batches if len(b)]
    table = pa.Table.from_batches(held) if held else None
    for at in range(0, len(table) if table else 0, size):
        part = table.slice(at, size).combine_chunks()
        ids, lists = np.asarray(part["vec_id"]), part["vector"].to_pylist()
        data = np.zeros((len(ids), max(map(len, lists))), np.int64)
        for row, x in zip(data, lists):
            row[: len(x)] = x
        yield pa.record_batch(
            [pa.array([ids.tobytes()]), pa.array([data.tobytes()]), pa.array([float(np.sqrt((data.astype(float) ** 2).sum(axis=1).max()))])],
            ["ids", "data", "longest"],
        )


def _read(ids: bytes, data: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids, np.int64)
    values = np.frombuffer(data, np.int64).reshape(len(ids), -1)
    return ids, np.pad(values, ((0, 0), (0, max(0, width - values.shape[1]))))


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products; in floating point, which is faster, where no sum can be rounded."""
    if float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1] < 2**53:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    return a @ b.T


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Columns of the ``k`` highest scores, ties by id."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        above, equal = np.flatnonzero(scores > least), np.flatnonzero(scores == least)
        need = k - len(above)
        equal = equal[np.argpartition(ids[equal], need - 1)[:need]] if need < len(equal) else equal
        return np.concatenate([above, equal])
    return np.arange(len(scores))


def largest_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query the ``k`` vectors with the largest inner products.

    Both frames hold ``vec_id`` and ``vector`` (an array of longs; shorter ones are filled up with 0). A query's
    own id is no candidate. Ties go to the smaller id. An id that occurs twice among the queries is one query.
    """
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    sized = vectors.select("vec_id", "vector", length.alias("length"))
    first = sized.orderBy(F.desc("length"), "vec_id").limit(BUCKET).toPandas()
    width = max([1, *map(len, first["vector"])])
    top_ids = first["vec_id"].to_numpy(np.int64)
    top = np.array([[*x, *[0] * (width - len(x))] for x in first["vector"]], np.int64).reshape(len(top_ids), width)
    spark = vectors.sparkSession
    n = -(-vectors.count() // BUCKET) or 1
    schema = "ids binary, data binary, longest double"
    buckets = sized.repartitionByRange(n, F.desc("length"), "vec_id").select("vec_id", "vector").mapInArrow(lambda b: _pack(b, BUCKET), schema)

    def bounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _pack(batches, QUERIES):
            ids, data = _read(batch["ids"][0].as_py(), batch["data"][0].as_py(), width)
            scores = _products(data[:, :width], top)
            scores[ids[:, None] == top_ids] = np.iinfo(np.int64).min
            least = np.partition(scores, -k, axis=1)[:, -k] if len(top_ids) > k else np.full(len(ids), np.iinfo(np.int64).min)
            yield batch.append_column("bounds", pa.array([least.tobytes()]))

    blocks = queries.dropDuplicates(["vec_id"]).select("vec_id", "vector").mapInArrow(bounded, schema + ", bounds binary")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield _search(row, k)

    # Every block of the query set meets every bucket.
    spread = blocks.withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(n - 1)))).select(
        "slot", F.col("ids").alias("query_ids"), F.col("data").alias("query_data"), "bounds"
    )
    numbered = buckets.withColumn("slot", F.pmod(F.spark_partition_id(), F.lit(n)))
    found = numbered.join(spread, "slot").select("ids", "data", "longest", "query_ids", "query_data", "bounds").mapInArrow(
        search, "query_id long, vec_id long, score long"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _search(row: dict, k: int) -> pa.RecordBatch:
    width = max(len(row["data"]) // len(row["ids"]), len(row["query_data"]) // len(row["query_ids"]))
    ids, data = _read(row["ids"], row["data"], width)
    query_ids, queries = _read(row["query_ids"], row["query_data"], width)
    bounds = np.frombuffer(row["bounds"], np.int64)
    lengths = np.sqrt((data.astype(float) ** 2).sum(axis=1)) * (1 + 1e-12)
    sizes = np.sqrt((queries.astype(float) ** 2).sum(axis=1)) * (1 + 1e-12)
    reach = sizes * row["longest"] * (1 + 1e-12)
    cosine = np.where(bounds > 0, bounds / np.maximum(reach, 1e-300), -1)
    out = []
    steep = (cosine > STEEP) & (cosine <= 1)
    flat = np.flatnonzero(cosine <= STEEP)
    scores = _products(queries[flat], data)
    for i, score in zip(flat, scores):
        kept = np.flatnonzero((sizes[i] * lengths >= bounds[i]) & (score >= bounds[i]) & (ids != query_ids[i]))
        out.append((i, kept, score[kept]))
    for i in np.flatnonzero(steep):
        lead = np.argsort(-np.abs(queries[i]))[:LEADING]
        part = data[:, lead].astype(float)
        rest = np.sqrt(np.maximum(lengths**2 - (part**2).sum(axis=1), 0)) * np.sqrt(max(sizes[i] ** 2 - (queries[i, lead].astype(float) ** 2).sum(), 0))
        kept = np.flatnonzero((part @ queries[i, lead] + rest * (1 + 1e-9) + 1e-6 >= bounds[i]) & (ids != query_ids[i]))
        out.append((i, kept, _products(queries[i : i + 1], data[kept])[0]))
    chosen = [(query_ids[i], ids[kept], score, _best(score, ids[kept], k)) for i, kept, score in out]
    columns = [np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*((np.full(len(b), q), v[b], s[b]) for q, v, s, b in chosen))]
    return pa.record_batch([pa.array(c) for c in columns or [np.zeros(0, np.int64)] * 3], ["query_id", "vec_id", "score"])


def nearest_embeddings(embeddings: DataFrame, every: int = 20, k: int = 20) -> DataFrame:
    """The ``k`` best matches of every vector whose id is divisible by ``every``, by the inner product of
    components rounded down to 64ths. Vectors that are null or hold a null or non-finite component are left out."""
    value = F.col("embedding")
    whole = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform(value, lambda x: F.floor(x.cast("double") * 64))
    vectors = embeddings.where(value.isNotNull() & F.col("vec_id").isNotNull() & F.coalesce(whole, F.lit(False))).select("vec_id", scaled.alias("vector"))
    return largest_products(vectors, vectors.where(F.col("vec_id") % every == 0), k)
