"""Search for test items inside documents.

Each item keeps the least-hashed of its word shingles (its MinHash sketch). Items are partitioned by size,
since a short item allows few missing shingles and a long one many: a partition's sketch is just long enough
that an item with the wanted share of its shingles in a document meets at least one there. All shingles of a
document are looked up among the sketches. Items found so are verified by their exact shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.hashing import words
from shopflow.llm.near_copies import ShingleSets
from shopflow.llm.slabs import Slab, over_slabs

BLOCK = 50_000  # items searched for at a time; bounds what each task holds


class Items:
    """Shingle sets of test items, and a sketch entry for each item and sketched shingle."""

    def __init__(self, ids: np.ndarray, lists: list[np.ndarray], percent: int, lengths: list[int]):
        self.lengths = lengths  # words in a shingle: fewer for items that are shorter
        kept = [i for i, x in enumerate(lists) if len(x)]
        self.ids, lists = ids[kept], [lists[i] for i in kept]
        self.sizes = np.array([len(x) for x in lists], np.int64)
        self.needed = -(-self.sizes * percent // 100)
        sketches = [x[: size - need + 1] for x, size, need in zip(lists, self.sizes, self.needed)]
        self.keys, self.owners = _index(sketches)
        self.shingles, self.holders = _index(lists)


def _index(lists: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    keys = np.concatenate([np.zeros(0, np.uint64), *lists])
    owners = np.repeat(np.arange(len(lists)), [len(x) for x in lists]) if lists else np.zeros(0, np.int64)
    order = np.argsort(keys, kind="stable")
    return keys[order], owners[order]


def _hits(values: np.ndarray, keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every value and every entry of the index with that key: the value's position and the owner."""
    filled = np.zeros(1 << 16, bool)
    filled[keys >> np.uint64(48)] = True
    maybe = np.flatnonzero(filled[values >> np.uint64(48)])
    low, high = np.searchsorted(keys, values[maybe], "left"), np.searchsorted(keys, values[maybe], "right")
    sizes = high - low
    return np.repeat(maybe, sizes), owners[np.repeat(low - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]


def find_items(
    docs: DataFrame, items: DataFrame, n: int = 5, percent: int = 80, text: str = "text", key: str = "doc_id", item_key: str = "item_id"
) -> DataFrame:
    """``doc_id, item_id, containment`` where a document holds at least ``percent`` % of an item's distinct
    ``n``-word shingles. An item with fewer words is held where all of them follow one another. Items without
    words are never found. Items are read in blocks of bounded size, each searched in all documents."""
    out = docs.sparkSession.createDataFrame([], _FOUND)
    for block in _blocks(items, text, item_key):
        out = out.unionByName(_search(docs, _sets(block, n, percent), text, key))
    return out


def _blocks(items: DataFrame, text: str, item_key: str) -> Iterator[list]:
    rows = items.select(F.col(f"`{item_key}`").alias("item_id"), F.col(f"`{text}`").alias("text")).toLocalIterator()
    while block := list(islice(rows, BLOCK)):
        yield block


_FOUND = "doc_id long, item_id long, containment double"


def _sets(rows: list, n: int, percent: int) -> Items:
    texts = [(r["text"] or "").encode() for r in rows]
    slab = Slab.__new__(Slab)
    slab.data, slab.sizes = np.frombuffer(b"".join(texts), np.uint8), np.array([len(t) for t in texts])
    slab.ends, slab.ids = np.cumsum(slab.sizes), np.array([r["item_id"] for r in rows], object)
    starts, _, _ = words(slab.data, slab.ends)
    counts = np.diff(np.searchsorted(starts, slab.ends), prepend=0)
    lists, short = ShingleSets(slab, n).lists, np.unique(counts[(counts > 0) & (counts < n)]).tolist()
    for length in short:
        whole = ShingleSets(slab, length).lists
        lists = [a if count != length else b for a, b, count in zip(lists, whole, counts)]
    return Items(slab.ids, lists, percent, [*short, n])


def without_items(docs: DataFrame, items: DataFrame, n: int = 5, percent: int = 80, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The documents that hold no item, as they were; see ``find_items`` for when they do."""
    whole = docs.select(F.struct("*").alias("doc"), F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    schema, columns = whole.schema, docs.columns
    for block in _blocks(items, text, "item_id"):
        found = _sets(block, n, percent)

        def keep(slab: Slab, found: Items = found) -> Iterator[pa.RecordBatch]:
            clean = np.ones(len(slab.sizes), bool)
            clean[_held(slab, found)[0]] = False
            rows = slab.rows.filter(pa.array(clean))
            yield pa.record_batch([rows.field("doc"), rows.field("key"), rows.field("doc").field(columns.index(text))], ["doc", "key", "text"])

        whole = over_slabs(whole, keep, schema, "text", "key")
    return whole.select("doc.*")


def _held(slab: Slab, items: Items) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Documents and the items that they hold, by position, with the number of common shingles."""
    sets, n_items = [ShingleSets(slab, length) for length in items.lengths], max(1, len(items.ids))
    doc_of = np.concatenate([np.repeat(np.arange(len(s.sizes)), s.sizes) for s in sets])
    hashes = np.concatenate([s.hashes for s in sets])
    at, item = _hits(hashes, items.keys, items.owners)
    likely = np.unique(doc_of[at] * n_items + item)
    chosen = np.isin(doc_of, np.unique(likely // n_items))
    at, item = _hits(hashes[chosen], items.shingles, items.holders)
    pairs, common = np.unique(doc_of[chosen][at] * n_items + item, return_counts=True)
    doc, item = np.divmod(pairs, n_items)
    held = np.isin(pairs, likely) & (common >= items.needed[item])
    return doc[held], item[held], common[held]


def _search(docs: DataFrame, items: Items, text: str, key: str) -> DataFrame:
    def search(slab: Slab) -> Iterator[pa.RecordBatch]:
        doc, item, common = _held(slab, items)
        ids = slab.ids[doc]
        yield pa.record_batch(
            [pa.array(ids, mask=ids == 2**63 - 1), pa.array(items.ids[item], pa.int64()), pa.array(common / items.sizes[item], pa.float64())],
            ["doc_id", "item_id", "containment"],
        )

    return over_slabs(docs.select(key, text), search, _FOUND, text, key)
