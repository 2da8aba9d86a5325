"""Nearly equal embeddings of the same label, and the groups that they form.

Exact copies are counted once, with their number. The remaining vectors are cut into tiles of a few thousand
neighbours in a rough spatial order. Two tiles of a label meet in one task unless the boxes around their unit
vectors are too far apart. There, vectors are rounded to 8 bits a component and multiplied as matrices. The length
of what rounding took off a vector bounds the error of its products, so most pairs are decided by the rounded
product; only those within the bound of the threshold are multiplied in double precision. A task returns a count
for each vector and one link to its local group, never the pairs themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.components import components
from shopflow.llm.slabs import stored

TILE = 4096  # vectors in a tile
_STRIP = 512  # rows of a tile multiplied at a time
_ORDERED = 8  # leading components that decide the spatial order


def vector_groups(
    embeddings: DataFrame, threshold: float = 0.98, value: str = "embedding", key: str = "vec_id", label: str = "label", tile: int = TILE
) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``embeddings``.

    Two rows link if their labels are equal and the cosine of their vectors is at least ``threshold``.
    ``n_links`` counts the rows linked to this one, ``component_id`` is the smallest id reachable by links, and the
    row that has it is ``kept``. Rows with a null label, and vectors that are null, zero or hold a null or
    non-finite component, link with nothing; nor do vectors of different lengths. Repeated rows are rows of their
    own, so a row and its copy link. A null id counts as larger than any other. ``tile`` bounds the vectors that a
    task compares with each other at a time, and changes no result.
    """
    rows = embeddings.select(F.col(f"`{key}`").cast("long").alias("vec_id"), F.col(f"`{label}`").alias("label"), F.col(f"`{value}`").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("label").isNotNull() & F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False)))
    distinct = usable.groupBy("label", "vector").agg(F.count("*").alias("copies"), F.min("vec_id").alias("least"))
    placed = distinct.withColumn("length", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)))
    placed = placed.select("label", "vector", "copies", "least", F.size("vector").alias("width"), _place().alias("place"))
    ordered = placed.repartitionByRange("label", "width", "place", F.xxhash64("vector")).sortWithinPartitions("label", "width", "place")
    nodes = stored(ordered.withColumn("node", F.monotonically_increasing_id()), "vectors")

    schema = "tile long, label string, width int, low array<double>, high array<double>, nodes binary, copies binary, vectors binary"
    tiles = stored(
        nodes.select(F.col("label").cast("string").alias("label"), "node", "copies", F.col("vector").cast("array<double>").alias("vector"))
        .mapInArrow(_tiles(tile), schema),
        "tiles",
    )
    sent = _pairs(tiles, threshold).join(tiles.select("tile", "nodes", "copies", "vectors"), "tile")
    found = stored(sent.groupBy("a", "b").applyInArrow(_meet(threshold), "node long, links long, root long"), "vector-links")

    groups = components(found.where("node != root").select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = nodes.join(counts, "node", "left").join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = known.groupBy("root").agg(F.min("least").alias("component_id"))
    known = known.join(least, "root").select("label", "vector", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    joined = rows.join(known, ["label", "vector"], "left")
    component = F.when(F.col("n_links").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return joined.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def _place() -> F.Column:
    """Interleaved steps of the leading components: near vectors mostly get near numbers. Only speed depends on it."""
    unit = [F.coalesce(F.try_element_at("vector", F.lit(i + 1)).cast("double"), F.lit(0.0)) * F.sqrt(F.size("vector")) / F.col("length") for i in range(_ORDERED)]
    coarse = [(x > 0).cast("int") for x in unit]
    fine = [(F.abs(x) > 0.67).cast("int") for x in unit]
    out = F.lit(0)
    for bit in (*coarse, *fine):
        out = out * 2 + bit
    return out


def _tiles(most: int) -> Callable:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = TaskContext.get().partitionId() << 32
        for batch in batches:
            labels, nodes, copies, vectors = batch.columns
            sizes = np.asarray(vectors.value_lengths())
            codes = np.asarray(labels.dictionary_encode().indices)
            cuts = np.flatnonzero((np.diff(codes) != 0) | (np.diff(sizes) != 0)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(batch)]):
                for at in range(start, end, most):
                    part = slice(at, min(end, at + most))
                    values = np.asarray(vectors[part].flatten()).reshape(part.stop - at, -1)
                    unit = _units(values)
                    yield pa.record_batch(
                        [
                            pa.array([tile]), labels[at : at + 1], pa.array([values.shape[1]], pa.int32()),
                            pa.array([unit.min(axis=0)]), pa.array([unit.max(axis=0)]),
                            *(pa.array([np.asarray(x).tobytes()], pa.binary()) for x in (nodes[part], copies[part], values)),
                        ],
                        ["tile", "label", "width", "low", "high", "nodes", "copies", "vectors"],
                    )
                    tile += 1

    return cut


def _units(values: np.ndarray) -> np.ndarray:
    values = values / np.abs(values).max(axis=1, keepdims=True)  # so that no square overflows
    return values / np.sqrt((values**2).sum(axis=1, keepdims=True))


def _pairs(tiles: DataFrame, threshold: float) -> DataFrame:
    """``tile, a, b``: for each pair of tiles that may hold linked vectors, the pair under either tile."""
    boxes = tiles.select("tile", "label", "width", "low", "high")
    a, b = (boxes.select("label", "width", *[F.col(c).alias(c + side) for c in ("tile", "low", "high")]) for side in "ab")
    gaps = F.zip_with(
        F.zip_with("lowa", "highb", lambda x, y: x - y), F.zip_with("lowb", "higha", lambda x, y: x - y),
        lambda x, y: F.greatest(x, y, F.lit(0.0)),
    )
    apart = F.aggregate(gaps, F.lit(0.0), lambda total, x: total + x * x)
    near = a.join(b, ["label", "width"]).where((F.col("tilea") <= F.col("tileb")) & (apart <= 2 - 2 * threshold + 1e-9))
    pairs = near.select(F.col("tilea").alias("a"), F.col("tileb").alias("b"))
    return pairs.select(F.explode(F.array_distinct(F.array("a", "b"))).alias("tile"), "a", "b")


class _Rounded:
    """Unit vectors of a tile in whole steps from -127 to 127, and the length of each rounding error."""

    def __init__(self, row: dict):
        self.nodes, self.copies = (np.frombuffer(row[c], np.int64) for c in ("nodes", "copies"))
        self.values = np.frombuffer(row["vectors"]).reshape(len(self.nodes), -1)
        unit = _units(self.values)
        self.step = np.abs(unit).max(axis=1) / 127
        self.whole = np.rint(unit / self.step[:, None]).astype(np.int8)
        self.error = np.sqrt(((unit - self.whole * self.step[:, None]) ** 2).sum(axis=1)) * (1 + 1e-9) + 1e-12
        self.values = self.values / np.abs(self.values).max(axis=1, keepdims=True)
        self.length = np.sqrt((self.values**2).sum(axis=1))


def _meet(threshold: float) -> Callable:
    """Links between two tiles, or within one: ``node, links, root`` for each vector that has any."""

    def meet(table: pa.Table) -> pa.Table:
        sides = [_Rounded(row) for row in sorted(table.to_pylist(), key=lambda row: row["tile"])]
        a, b, same = sides[0], sides[-1], len(sides) == 1
        # Sums of whole products up to 2**24 are exact in single precision.
        kind = np.float32 if a.whole.shape[1] * 127**2 < 2**24 else np.float64
        turned, first = b.whole.T.astype(kind), 0 if same else len(a.nodes)
        root = np.arange(first + len(b.nodes))
        links = np.zeros(len(root), np.int64)
        for at in range(0, len(a.nodes), _STRIP):
            part = slice(at, at + _STRIP)
            product = (a.whole[part].astype(kind) @ turned) * a.step[part, None] * b.step
            bound = a.error[part, None] + (1 + a.error[part, None]) * b.error
            x, y = np.nonzero(product + bound >= threshold)
            close = np.flatnonzero(product[x, y] - bound[x, y] < threshold + 1e-9)
            linked = np.ones(len(x), bool)
            for some in np.array_split(close, len(close) // 65536 + 1):
                i, j = x[some] + at, y[some]
                linked[some] = np.einsum("ij,ij->i", a.values[i], b.values[j]) / (a.length[i] * b.length[j]) >= threshold
            if same:
                linked &= x + at != y
            x, y = x[linked] + at, y[linked]
            links[: len(a.nodes)] += np.bincount(x, b.copies[y], len(a.nodes)).astype(np.int64)
            if not same:
                links[first:] += np.bincount(y, a.copies[x], len(b.nodes)).astype(np.int64)
            _join(root, x, y + first)
        nodes = a.nodes if same else np.concatenate([a.nodes, b.nodes])
        held = links > 0
        return pa.table({"node": nodes[held], "links": links[held], "root": nodes[root[held]]})

    return meet


def _join(root: np.ndarray, x: np.ndarray, y: np.ndarray) -> None:
    """Unites the groups of each ``x`` and ``y``; ``root`` holds the least member of each one's group."""
    while len(x):
        high, low = np.maximum(root[x], root[y]), np.minimum(root[x], root[y])
        differ = high != low
        x, y = x[differ], y[differ]
        root[high[differ]] = low[differ]
        while not np.array_equal(root[root], root):
            root[:] = root[root]
