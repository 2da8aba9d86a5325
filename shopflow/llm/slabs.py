"""Documents packed into slabs, and the exchange of keys between slabs.

A slab is one row holding a few megabytes of whole documents, written once to a table that is bucketed
by slab. Work over all bytes or words of a corpus then runs as numpy kernels over slabs. Where a kernel
must know what other slabs hold, it sends its distinct keys, packed by key range, through one shuffle
and gets one answer per key back. Keys repeated within a slab travel once, so a passage that a third of
all documents share costs a row per slab, not per document; and no text is shuffled, since the bucketed
table already lies where the answers go.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.session import checkpoint_root

SLAB_BYTES = 4 << 20  # text in a slab, unless one document is longer
FEW_IDS = 2_000_000  # about 32 MB on each executor
PARCELS = "part int, slab long, body binary"
DIGIT_BITS = 20  # leading bits of a key that no two parts share; allows a million parts
PART_BYTES = 32 << 20  # text whose keys meet in one part of the key range


def scratch(spark: SparkSession, name: str) -> str:
    """A new path below the shared checkpoint folder; Spark creates it when it writes there."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read again, which cuts its lineage."""
    path = scratch(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_list(ids: DataFrame) -> DataFrame:
    """``ids`` (one long column) to filter documents by: sent to all executors if they are few enough, so that
    no text moves, else joined by a shuffle."""
    ids = stored(ids, "ids")
    return F.broadcast(ids) if ids.count() <= FEW_IDS else ids


class Slabs:
    """Documents as rows ``slab, data, sizes, ids, rows``: joined text bytes, bytes per document, its id
    (null ids count as larger than any other) and its remaining columns as a struct."""

    def __init__(self, docs: DataFrame, text: str = "text", key: str = "doc_id"):
        spark = docs.sparkSession
        shaped = _shaped(docs, text, key)
        kind = shaped.schema["row"].dataType.simpleString()
        packed = shaped.mapInArrow(
            _pack, f"slab long, n_bytes long, data binary, sizes array<long>, ids array<long>, rows array<{kind}>"
        )
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        table = f"slabs_{uuid.uuid4().hex}"
        packed.write.bucketBy(self.buckets, "slab").option("path", scratch(spark, "slabs")).saveAsTable(table)
        self.table, self.row_type = spark.table(table), kind
        total = self.table.agg(F.sum("n_bytes")).first()[0] or 0
        self.parts = max(self.buckets, -(-total // PART_BYTES))

    def send(self, kernel: Callable, answers: DataFrame | None = None) -> DataFrame:
        """Rows ``part, slab, body`` that ``kernel(slab)`` or ``kernel(slab, answers)`` yields per slab."""
        return self.run(kernel, PARCELS, ["slab", "data", "sizes", "ids"], answers)

    def run(self, kernel: Callable, schema: str, columns: list[str], answers: DataFrame | None = None) -> DataFrame:
        """``kernel`` over each slab, with its answers (``step, part, body``) where there are any."""
        table = self.table.select(*columns)
        if answers is None:
            return table.mapInArrow(lambda batches: _each(batches, kernel), schema)
        return (
            table.groupBy("slab").cogroup(answers.groupBy("slab"))
            .applyInArrow(lambda slabs, replies: _joined(slabs, replies, kernel), schema)
        )


def _shaped(docs: DataFrame, text: str, key: str) -> DataFrame:
    return docs.select(
        F.coalesce(F.col(f"`{text}`").cast("binary"), F.lit(b"")).alias("data"),
        F.coalesce(F.col(f"`{key}`").cast("long"), F.lit(2**63 - 1)).alias("id"),
        F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text]).alias("row"),
    )


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    slab = (TaskContext.get().partitionId() << 32)
    for batch in batches:
        data, ids, rows = batch.columns
        sizes = np.diff(_offsets(data))
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // SLAB_BYTES, prepend=0))
        for start, end in zip([0, *cuts], [*cuts, len(data)]):
            if start == end:
                continue
            part = slice(start, end)
            many = pa.array([0, end - start], pa.int32())
            yield pa.record_batch(
                [
                    pa.array([slab]), pa.array([int(sizes[part].sum())]),
                    pa.array([b"".join(data[part].to_pylist())], data.type),
                    pa.ListArray.from_arrays(many, pa.array(sizes[part].astype(np.int64))),
                    pa.ListArray.from_arrays(many, pa.concat_arrays([ids[part]])),
                    pa.ListArray.from_arrays(many, pa.concat_arrays([rows[part]])),
                ],
                ["slab", "n_bytes", "data", "sizes", "ids", "rows"],
            )
            slab += 1


def _offsets(data: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_binary(data.type) else np.int32
    return np.frombuffer(data.buffers()[1], kind)[data.offset : data.offset + len(data) + 1].astype(np.int64)


class Slab:
    """One slab as numpy arrays: ``data`` bytes, ``ends`` of the documents in them, and their ``ids``."""

    def __init__(self, row: dict):
        self.slab = row["slab"].as_py()
        self.data = np.frombuffer(row["data"].as_buffer(), np.uint8)
        self.sizes = np.asarray(row["sizes"].values)
        self.ends = np.cumsum(self.sizes)
        self.ids = np.asarray(row["ids"].values) if "ids" in row else None
        self.rows = row["rows"].values if "rows" in row else None


def _each(batches: Iterator[pa.RecordBatch], kernel: Callable) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(len(batch)):
            yield from kernel(Slab({name: batch.column(name)[i] for name in batch.schema.names}))


def _joined(slabs: pa.Table, replies: pa.Table, kernel: Callable) -> pa.Table:
    found = {(r["step"], r["part"]): r["body"] for r in replies.drop(["slab"]).to_pylist()}
    slab = Slab({name: slabs.column(name)[0] for name in slabs.column_names})
    return pa.Table.from_batches(list(kernel(slab, found)))


def parcels(slab: int, parts: int, keys: np.ndarray, *columns: np.ndarray, pack: Callable | None = None) -> pa.RecordBatch:
    """Rows ``part, slab, body``: sorted 64-bit ``keys`` split by range, with a column of values each.
    ``pack`` makes the body, by default ``pack_columns``."""
    pack = pack or pack_columns
    edges = part_edges(keys, parts)
    filled = np.flatnonzero(np.diff(edges))
    bodies = [pack(*(x[edges[p] : edges[p + 1]] for x in (keys, *columns))) for p in filled]
    return pa.record_batch(
        [pa.array(filled, pa.int32()), pa.array(np.full(len(filled), slab)), pa.array(bodies, pa.binary())],
        ["part", "slab", "body"],
    )


def part_edges(keys: np.ndarray, parts: int) -> np.ndarray:
    """Where each part begins in sorted ``keys``, and their number at the end. Keys that agree in their first
    ``DIGIT_BITS`` bits are in one part."""
    firsts = np.array([(p << DIGIT_BITS) // parts << (64 - DIGIT_BITS) for p in range(parts)], np.uint64)
    return np.append(np.searchsorted(keys, firsts), len(keys))


def pack_columns(keys: np.ndarray, *columns: np.ndarray) -> bytes:
    """Sorted keys as steps and all columns by byte significance, so that small values compress well."""
    steps = np.diff(keys, prepend=np.uint64(0))
    return b"".join(
        np.ascontiguousarray(x.view(np.uint8).reshape(len(x), -1).T).tobytes()
        for x in (steps, *map(np.ascontiguousarray, columns))
    )


def unpack_columns(body: bytes, *kinds: type) -> list[np.ndarray]:
    """What ``pack_columns`` packed: keys, then a column of each of ``kinds``."""
    widths = [8, *(np.dtype(k).itemsize for k in kinds)]
    n, at, out = len(body) // sum(widths), 0, []
    raw = np.frombuffer(body, np.uint8)
    for width, kind in zip(widths, (np.uint64, *kinds)):
        part = np.ascontiguousarray(raw[at : at + n * width].reshape(width, n).T)
        out.append(part.reshape(-1).view(kind))
        at += n * width
    return [np.cumsum(out[0], dtype=np.uint64), *out[1:]]


def answered(sent: DataFrame, resolve: Callable, step: int, *kinds: type) -> DataFrame:
    """One reply per parcel. ``resolve(keys, columns, sources)`` sees all keys of a part and returns an
    array with one value for each; ``sources`` tells which parcel a key came from."""

    def meet(table: pa.Table) -> pa.Table:
        slabs = table.column("slab").to_pylist()
        columns = [unpack_columns(b.as_py(), *kinds) for b in table.column("body")]
        sizes = [len(c[0]) for c in columns]
        keys, *rest = (np.concatenate(c) for c in zip(*columns))
        values = resolve(keys, rest, np.repeat(np.arange(len(sizes)), sizes))
        bodies = [v.tobytes() for v in np.split(values, np.cumsum(sizes)[:-1])]
        return pa.table({
            "slab": pa.array(slabs, pa.int64()), "step": pa.array([step] * len(slabs), pa.int32()),
            "part": table.column("part").combine_chunks(), "body": pa.array(bodies, pa.binary()),
        })

    return sent.groupBy("part").applyInArrow(meet, "slab long, step int, part int, body binary")


def reply(found: dict, step: int, parts: int, kind: type) -> np.ndarray:
    """The answers of one step in the order of the slab's sorted keys."""
    bodies = [found[step, p] for p in range(parts) if (step, p) in found]
    return np.frombuffer(b"".join(bodies), kind)


def over_slabs(docs: DataFrame, kernel: Callable, schema: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``kernel(slab)`` over documents packed into slabs as they are read, without storing them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _each(_pack(batches), kernel)

    return _shaped(docs, text, key).mapInArrow(run, schema)


def summed_over(docs: DataFrame, kernel: Callable, size: int, text: str = "text", key: str = "doc_id") -> np.ndarray:
    """The sum of the arrays of fixed ``size`` that ``kernel(slab)`` returns, added up within tasks first."""
    chunk = 1 << 16

    def add_slabs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for packed in _pack(batches):
            total += kernel(Slab({name: packed.column(name)[0] for name in packed.schema.names}))
        parts = [total[at : at + chunk].astype(np.float32).tobytes() for at in range(0, size, chunk)] if total.any() else []
        yield pa.record_batch([pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary())], ["chunk", "sums"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(b.as_py(), np.float32).astype(float) for b in table.column("sums"))
        return pa.table({"chunk": table.column("chunk")[:1], "sums": pa.array([total.tobytes()], pa.binary())})

    schema = "chunk int, sums binary"
    out = np.zeros(size)
    for row in _shaped(docs, text, key).mapInArrow(add_slabs, schema).groupBy("chunk").applyInArrow(add, schema).collect():
        part = np.frombuffer(row["sums"])
        out[row["chunk"] * chunk : row["chunk"] * chunk + len(part)] = part
    return out
