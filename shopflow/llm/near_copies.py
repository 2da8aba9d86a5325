"""Groups of documents whose sets of word n-grams are nearly the same: an exact Jaccard similarity join.

Two sets with a similarity of ``percent`` / 100 differ in a bounded number of n-grams, so if the n-grams
are dealt into one class more than that, the two agree on a whole class. A document is therefore indexed
under token combinations: each class of its prefix gives one key made of all its n-grams in that class (a
single one, where the class holds no more). Similarities are computed exactly, and only between documents that
share a key.

A passage that many unlike documents share fills some classes alone and would make candidates of all of them.
Keys made of common n-grams alone are therefore left out, but only for sets that agree with every similar set on
another key too, so that no link is lost.

No pairs are listed within a group. Equal sets are one node. The sets of a key form a star around one of them.
They are compared with their centres; only those that stay apart from one are compared with the rest of its star.

Most candidates are unlike. Each set therefore has a sketch, about a bit for each n-gram, that tells how much two sets
differ at least. N-grams travel only for sets that may be similar to another by their sketches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from shopflow.llm.components import components
from shopflow.llm.hashing import grouped, mixed, words
from shopflow.llm.slabs import PART_BYTES, Slab, id_list, over_slabs, pack_columns, parcels, stored, unpack_columns

NO_ID = 2**63 - 1  # stands for a null id
MEMBERS = 4000  # members of a star in one block; a task compares two blocks
TOKENS = 4_000_000  # n-grams of all members in one block
OFTEN = 8  # n-grams that one of so many sets holds are compared by a matrix product
COMMON = 32  # sets that hold a common n-gram, at least
MOST_COMMON = 500_000  # common n-grams at most, 4 MB for each task; of more, the least common ones count as rare
SEEN = 4  # sets of one slab that must hold an n-gram for it to be counted there
CELLS = 1 << 22  # numbers that a comparison holds at a time


def near_copy_groups(docs: DataFrame, n: int = 5, percent: int = 80, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``doc_id, n_shingles, component_id`` per document: size of its set, least id reachable by links.

    A set holds the distinct ``n``-word shingles (bytes between white space, A-Z as a-z), or the whole
    sequence if there are fewer words. Sets link if 100 * intersection >= ``percent`` * union. Documents
    without words link with nothing and form their own group; a null id never names a group that has
    another. Repeated rows are returned as often as they occur.
    """
    docs = docs.select(F.col(f"`{key}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    spark = docs.sparkSession
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // PART_BYTES))

    common = spark.sparkContext.broadcast(common_ngrams(docs, n))

    def index(slab: Slab) -> Iterator[pa.RecordBatch]:
        sets = ShingleSets(slab, n)
        keys, nodes, heads, sizes = _distinct(*sets.keys(percent, common.value))
        least = nodes[heads]
        yield _as(parcels(slab.slab, parts, keys[heads], least, (sizes > 1).astype(np.int8), pack=_pack_index))
        centre = np.repeat(least, sizes)
        a, b, count = _pairs(nodes[nodes != centre], centre[nodes != centre])
        yield _as(None, node=a, centre=b, shared=count)
        yield _as(None, doc_id=sets.ids, node=sets.nodes, size=sets.sizes, keys=sets.n_keys, sketch=sets.sketches())

    found = stored(over_slabs(docs, index, _SCHEMA), "shingle-index")
    nodes = found.where("size is not null").select("doc_id", "node", "size", "keys")
    links = found.where("body is not null").select("part", "body").groupBy("part").applyInArrow(_meet, "node long, centre long, shared long")
    links = found.where("centre is not null").select("node", "centre", "shared").unionByName(links)
    links = stored(links.groupBy("node", "centre").agg(F.sum("shared").alias("shared")), "candidates")
    known = found.where("size > 0").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("size").alias("size"), F.first("sketch").alias("sketch")
    )
    similar = _similar(docs, links.where("node != centre"), known, n, percent)
    groups = components(similar)
    labelled = nodes.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = labelled.where("size > 0").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    own = F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return labelled.join(least, "root", "left").select(
        F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), F.col("size").alias("n_shingles"),
        F.nullif(own, F.lit(NO_ID)).alias("component_id"),
    )


def common_ngrams(docs: DataFrame, n: int) -> np.ndarray:
    """Sorted hashes of n-grams that many different sets hold, ``MOST_COMMON`` at most."""

    def often(slab: Slab) -> Iterator[pa.RecordBatch]:
        sets = ShingleSets(slab, n)
        ngrams, _, heads, sizes = _distinct(sets.hashes, np.repeat(sets.nodes, sets.sizes))
        seen = sizes >= SEEN
        yield pa.record_batch([pa.array(ngrams[heads[seen]].view(np.int64)), pa.array(sizes[seen])], ["ngram", "sets"])

    counts = over_slabs(docs, often, "ngram long, sets long").groupBy("ngram").agg(F.sum("sets").alias("sets"))
    counts = stored(counts.where(F.col("sets") >= COMMON).withColumn("level", F.floor(F.log2("sets"))), "common-ngrams")
    least, total = 64, 0
    for level, ngrams in sorted(counts.groupBy("level").count().collect(), reverse=True):
        total += ngrams
        if total > MOST_COMMON:
            break
        least = level
    found = counts.where(F.col("level") >= least).select("ngram").toArrow().column("ngram")
    return np.sort(np.asarray(found).astype(np.int64).view(np.uint64))


def _similar(docs: DataFrame, stars: DataFrame, known: DataFrame, n: int, percent: int) -> DataFrame:
    """Links ``a, b`` that connect whatever similar enough sets connect.

    ``stars`` has ``node, centre, shared``: sets that share an index key are all linked to the same centre. ``known``
    has ``node, doc_id, size, sketch``, one document for each set.
    """
    members = stars.select("node").unionByName(stars.select(F.col("centre").alias("node"))).distinct()
    known = stored(known.join(members, "node"), "sketches")
    sketches = known.select("node", "size", "sketch")

    # Most sets are similar to the centre that they share most keys with; the others are compared with all their centres.
    near = stored(_maybe_linked(stars, sketches, percent), "near-centres")
    held = _sets(docs, known, near.select("node").unionByName(near.select(F.col("centre").alias("node"))), n)
    best = near.groupBy("node").agg(F.max_by("centre", F.struct("shared", "centre")).alias("centre"))
    links = _linked(best, held, percent)
    links = links.unionByName(_linked(_open(near, links), held, percent))
    # Who is still apart from a centre may be similar to another set of its star.
    partners = stored(_in_blocks(stars, _open(stars, links), sketches).applyInArrow(
        lambda table: _maybe_similar(table, percent), "centre long, node long, left_over boolean"
    ).distinct(), "partners")
    others, left_over = (partners.where(F.col("left_over") == left).select("centre", "node") for left in (False, True))
    held = _sets(docs, known, partners.select("node"), n)
    return links.unionByName(_in_blocks(others, left_over, held).applyInArrow(lambda table: _compare(table, percent), "a long, b long"))


def _sets(docs: DataFrame, known: DataFrame, nodes: DataFrame, n: int) -> DataFrame:
    """``node, tokens, size`` of the sets ``nodes``, from the documents that ``known`` names for them."""

    def sets(slab: Slab) -> Iterator[pa.RecordBatch]:
        found = ShingleSets(slab, n)
        offsets = pa.array(np.append(found.begins, len(found.hashes)), pa.int32())
        tokens = pa.ListArray.from_arrays(offsets, pa.array(found.hashes.view(np.int64)))
        yield pa.record_batch([pa.array(found.nodes), tokens], ["node", "tokens"])

    ids = id_list(known.join(nodes.distinct(), "node").select(F.col("doc_id").alias("wanted")).distinct())
    wanted = docs.join(ids, F.coalesce("doc_id", F.lit(NO_ID)) == F.col("wanted"), "left_semi")
    tokens = over_slabs(wanted, sets, "node long, tokens array<long>").groupBy("node").agg(F.first("tokens").alias("tokens"))
    return stored(tokens.withColumn("size", F.size("tokens").cast("long")), "candidate-sets")


def _in_blocks(stars: DataFrame, left_over: DataFrame, sets: DataFrame) -> GroupedData:
    """Groups in which each set left over (``node, centre``) meets each other set of its star once.

    ``sets`` has ``node, size`` and what else a group needs to know of a set. Large stars are cut into blocks.
    """
    left_over = stored(left_over, "left-over")
    members = stars.select("node", "centre").unionByName(left_over.select("node", "centre")).distinct()
    spread = left_over.select("centre").distinct().join(members, "centre").join(sets.select("node", "size"), "node")
    blocks = F.ceil(F.greatest(F.count("*") / MEMBERS, F.sum("size") / TOKENS))
    blocks = spread.groupBy("centre").agg(blocks.alias("blocks"), F.count("*").alias("members")).where("members > 1").drop("members")
    blocks = stored(blocks, "stars")
    own, every = F.pmod(F.hash("node").cast("long"), "blocks"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    against = stars.join(blocks, "centre").select("centre", own.alias("column"), every.alias("row"), "node", F.lit(False).alias("left_over"))
    rest = left_over.join(blocks, "centre").select("centre", every.alias("column"), own.alias("row"), "node", F.lit(True).alias("left_over"))
    return against.unionByName(rest).join(sets, "node").groupBy("centre", "column", "row")


def _maybe_linked(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Those ``pairs`` (``node, centre, shared``) that may be similar enough by their sketches."""
    centres = sketches.select(F.col("node").alias("centre"), F.col("size").alias("centre_size"), F.col("sketch").alias("centre_sketch"))

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = Sketches(batch.column("sketch")), Sketches(batch.column("centre_sketch"))
            widths, apart = np.minimum(a.widths, b.widths), np.zeros(len(batch), np.int64)
            for width in np.unique(widths):
                rows = np.flatnonzero(widths == width)
                apart[rows] = np.bitwise_count(a.folded(rows, width) ^ b.folded(rows, width)).sum(axis=1)
            kept = _may_link(apart, np.asarray(batch.column("size")), np.asarray(batch.column("centre_size")), percent)
            yield batch.select(["node", "centre", "shared"]).filter(pa.array(kept))

    return pairs.join(sketches, "node").join(centres, "centre").mapInArrow(near, "node long, centre long, shared long")


def _may_link(apart: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of sizes ``a`` and ``b`` can be similar enough if at least ``apart`` n-grams are in only one of them."""
    return np.maximum(apart, np.abs(a - b)) * (100 + percent) <= (100 - percent) * (a + b)


def _maybe_similar(table: pa.Table, percent: int) -> pa.Table:
    """A block's sets left over and other sets that may be similar to one of the other kind, by their sketches."""
    nodes, left, sizes = (np.asarray(table.column(c)) for c in ("node", "left_over", "size"))
    sketches, found = Sketches(table.column("sketch").combine_chunks()), np.zeros(len(nodes), bool)
    for width in np.unique(sketches.widths):
        same, wider = sketches.widths == width, sketches.widths > width
        for own, others in ((left & same, ~left & (same | wider)), (left & wider, ~left & same)):
            own, others = np.flatnonzero(own), np.flatnonzero(others)
            theirs = sketches.folded(others, width)
            step = max(1, CELLS // max(1, theirs.size))
            for at in range(0, len(own) if len(others) else 0, step):
                part = own[at : at + step]
                apart = np.bitwise_count(sketches.folded(part, width)[:, None] ^ theirs).sum(axis=2, dtype=np.int64)
                near = _may_link(apart, sizes[part][:, None], sizes[others], percent) & (nodes[part][:, None] != nodes[others])
                found[part] |= near.any(axis=1)
                found[others] |= near.any(axis=0)
    return table.select(["centre", "node", "left_over"]).filter(pa.array(found))


def _linked(pairs: DataFrame, held: DataFrame, percent: int) -> DataFrame:
    """Those ``pairs`` of node and centre that are similar enough, as links ``a, b``."""
    centres = held.select(F.col("node").alias("centre"), F.col("tokens").alias("centre_tokens"))
    common = F.size(F.array_intersect("tokens", "centre_tokens"))
    union = F.size("tokens") + F.size("centre_tokens") - common
    near = pairs.join(held, "node").join(centres, "centre").where(common * 100 >= union * percent)
    return stored(near.select(F.col("node").alias("a"), F.col("centre").alias("b")), "similar")


def _open(stars: DataFrame, links: DataFrame) -> DataFrame:
    """``node, centre`` of the stars that ``links`` do not connect."""
    groups = stored(components(links), "groups")
    of = lambda name: groups.select(F.col("node").alias(name), F.col("root").alias(f"{name}_root"))
    joined = stars.join(of("node"), "node", "left").join(of("centre"), "centre", "left")
    apart = F.coalesce("node_root", "node") != F.coalesce("centre_root", "centre")
    return joined.where(apart).select("node", "centre")


def _compare(table: pa.Table, percent: int) -> pa.Table:
    """Links between a block's sets left over and its other sets, without those between sets already connected.

    Intersections are counted by a matrix product for n-grams that many of the other sets hold, and by their
    lists of holders for the rest.
    """
    nodes, left = np.asarray(table.column("node")), np.asarray(table.column("left_over"))
    if left.all() or not left.any():
        return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
    lists = table.column("tokens").combine_chunks()
    sizes = np.asarray(pc.list_value_length(lists)).astype(np.int64)
    number = np.unique(np.asarray(lists.flatten()), return_inverse=True)[1]
    owner, begins = np.repeat(np.arange(len(nodes)), sizes), np.cumsum(sizes) - sizes
    others, rows = np.flatnonzero(~left), np.flatnonzero(left)
    entries = np.flatnonzero(~left[owner])
    entries = entries[np.argsort(number[entries], kind="stable")]
    edges = np.searchsorted(number[entries], np.arange(number.max(initial=0) + 2))
    holders, held = np.searchsorted(others, owner[entries]), np.diff(edges)
    often = held * OFTEN >= max(1, len(others))
    column, width = np.cumsum(often) - 1, int(often.sum())
    kind = np.float32 if sizes.max(initial=0) < 1 << 24 else np.float64  # counts must be exact
    matrix = np.zeros((width, len(others)), kind)
    common_entries = often[number[entries]]
    matrix[column[number[entries][common_entries]], holders[common_entries]] = 1
    held = np.where(often, 0, held)
    cost = np.maximum(np.bincount(owner, held[number], len(nodes))[rows], max(width, len(others)))
    group, links = np.unique(nodes, return_inverse=True)[1], []
    for part in np.split(rows, np.flatnonzero(np.diff(np.cumsum(cost) // CELLS)) + 1):
        tokens = number[_ranges(begins[part], sizes[part])]
        row = np.repeat(np.arange(len(part)), sizes[part])
        own = np.zeros((len(part), width), kind)
        own[row[often[tokens]], column[tokens[often[tokens]]]] = 1
        cells = np.repeat(row, held[tokens]) * len(others) + holders[_ranges(edges[tokens], held[tokens])]
        common = own @ matrix + np.bincount(cells, minlength=len(part) * len(others)).reshape(len(part), -1)
        linked = 100 * common >= percent * (sizes[part][:, None] + sizes[others] - common)
        linked &= group[part][:, None] != group[others]
        for i in np.flatnonzero(linked.any(axis=1)):
            u, found = part[i], others[linked[i]]
            joined, first = np.unique(group[found], return_index=True)
            new = joined != group[u]
            links += [(nodes[u], nodes[v]) for v in found[first[new]]]
            group[np.isin(group, joined)] = group[u]
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})


def _ranges(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each of ``begins`` on, as many as ``sizes`` says."""
    return np.repeat(begins - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


_SCHEMA = "part int, slab long, body binary, doc_id long, node long, size long, keys long, sketch binary, centre long, shared long"


def _as(rows: pa.RecordBatch | None, **columns: np.ndarray | pa.Array | None) -> pa.RecordBatch:
    """A batch of ``_SCHEMA`` with nulls in the columns that are not given."""
    given = {k: v if isinstance(v, pa.Array) else pa.array(v) for k, v in columns.items() if v is not None}
    if rows is not None:
        given = dict(zip(rows.schema.names, rows.columns))
    size = len(next(iter(given.values())))
    kinds = {"part": pa.int32(), "body": pa.binary(), "sketch": pa.binary()}
    names = [c.split()[0] for c in _SCHEMA.split(", ")]
    return pa.record_batch([given[c] if c in given else pa.nulls(size, kinds.get(c, pa.int64())) for c in names], names)


def _pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs and how often each occurs."""
    order, heads = grouped(mixed(a.view(np.uint64)) + b.view(np.uint64))
    return a[order[heads]], b[order[heads]], np.diff(np.append(heads, len(a)))


def _distinct(keys: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sorted distinct pairs of key and node, where each key begins, and how many nodes it has."""
    order = np.lexsort((nodes, keys))
    keys, nodes = keys[order], nodes[order]
    new = np.concatenate([[True], (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1])])[: len(keys)]
    keys, nodes = keys[new], nodes[new]
    heads = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    return keys, nodes, heads, np.diff(np.append(heads, len(keys)))


def _pack_index(keys: np.ndarray, nodes: np.ndarray, before: np.ndarray) -> bytes:
    """Each node once, and its place in that list for each key: a document has many keys."""
    listed, place = np.unique(nodes, return_inverse=True)
    return np.int64(len(listed)).tobytes() + listed.tobytes() + pack_columns(keys, place.astype(np.uint32), before)


def _unpack_index(body: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What ``_pack_index`` packed."""
    end = 8 + 8 * int(np.frombuffer(body, np.int64, 1)[0])
    keys, place, before = unpack_columns(body[end:], np.uint32, np.int8)
    return keys, np.frombuffer(body[8:end], np.int64)[place], before


def _meet(table: pa.Table) -> pa.Table:
    """Links each node of a key to the key's least node, with the number of keys that make the link."""
    columns = [_unpack_index(b.as_py()) for b in table.column("body")]
    keys, nodes, before = (np.concatenate(c) for c in zip(*columns))
    shared = np.unique(keys[before > 0])
    keys, nodes, heads, sizes = _distinct(keys, nodes)
    common = np.repeat((sizes > 1) | np.isin(keys[heads], shared), sizes)
    a, b, count = _pairs(nodes[common], np.repeat(nodes[heads], sizes)[common])
    return pa.table({"node": a, "centre": b, "shared": count})


def size_classes(percent: int, size: int) -> list[int]:
    """Least sizes of the classes, such that linked sets lie in the same class or in neighbouring ones."""
    out = [1]
    while out[-1] <= size:
        out.append(out[-1] * 100 // percent + 1)
    return [*out, out[-1] * 100 // percent + 1]


def differences(percent: int, bound: int) -> int:
    """The most n-grams that only one of two linked sets holds, the smaller set having under ``bound``."""
    small = bound - 1
    return (100 - percent) * (small + small * 100 // percent) // (100 + percent)


class ShingleSets:
    """Sets of shingle hashes of a slab's documents, each sorted, in one array."""

    def __init__(self, slab: Slab, n: int):
        starts, _, codes = words(slab.data, slab.ends)
        edges = np.searchsorted(starts, np.append(0, slab.ends))
        shingles = np.zeros(max(0, len(codes) - n + 1), np.uint64)
        for i in range(n):
            shingles = mixed(shingles + codes[i : i + len(shingles)])
        lists = []
        for at, end in zip(edges[:-1], edges[1:]):
            part = np.sort(shingles[at : end - n + 1]) if end - at >= n else _whole(codes[at:end])
            lists.append(part[np.concatenate([[True], part[1:] != part[:-1]])[: len(part)]])
        self.lists, self.ids, self.n_keys = lists, slab.ids, np.ones(len(lists), np.int64)
        self.sizes = np.array([len(x) for x in lists], np.int64)
        self.hashes = np.concatenate([np.zeros(0, np.uint64), *lists])
        self.begins = np.cumsum(self.sizes) - self.sizes
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(self.hashes), dtype=np.uint64)])
        total = sums[self.begins + self.sizes] - sums[self.begins]
        self.nodes = (mixed(total + self.sizes.astype(np.uint64)) >> np.uint64(1)).view(np.int64)

    def sketches(self) -> pa.Array:
        """For each set, bits that tell whether an odd number of its n-grams falls on them: as many bits as n-grams or
        more, a power of two of 64-bit words. Sketches differ in no more bits than their sets do in n-grams."""
        widths = np.int64(1) << np.ceil(np.log2(np.maximum(self.sizes, 64) / 64)).astype(np.int64)
        ends = np.cumsum(widths)
        bits = (self.hashes & np.repeat(widths * 64 - 1, self.sizes).view(np.uint64)).astype(np.int64)
        counts = np.bincount(bits + np.repeat((ends - widths) * 64, self.sizes), minlength=int(widths.sum()) * 64)
        data = np.packbits((counts & 1).astype(np.uint8), bitorder="little")
        offsets = (np.append(0, ends) * 8).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(widths), [None, pa.py_buffer(offsets), pa.py_buffer(data)])

    def keys(self, percent: int, common: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Index keys and the node of each; ``n_keys`` then tells how many a document has.

        A set with ``f`` filled classes agrees with each similar set on ``f - most`` of them at least. If
        fewer of its classes hold only n-grams of ``common`` (sorted), it agrees on one of the others, and
        these are left out.
        """
        keys, nodes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        spread = mixed(self.hashes + np.uint64(1))
        common = np.append(np.zeros(0, np.uint64) if common is None else common, np.uint64(2**64 - 1))
        rare = common[np.searchsorted(common, self.hashes)] != self.hashes
        bounds = size_classes(percent, int(self.sizes.max(initial=0)))
        level = np.where(self.sizes > 0, np.searchsorted(bounds, self.sizes, "right") - 1, -9)
        for i in range(len(bounds) - 1):  # sets of size class i are compared with those of i and i + 1
            docs = np.flatnonzero((level == i) | (level == i + 1))
            if not len(docs):
                continue
            most = differences(percent, bounds[i + 1])
            classes = most + 1 + (most + 15) // 16
            sizes = self.sizes[docs]
            rows = np.repeat(self.begins[docs] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            doc = np.repeat(np.arange(len(docs)), sizes)
            cell = doc * classes + (self.hashes[rows] % np.uint64(classes)).astype(np.int64)
            sums = np.full(len(docs) * classes, i, np.uint64)
            np.add.at(sums, cell, spread[rows])
            filled = np.bincount(cell, minlength=len(sums)) > 0
            # Two sets that differ in every filled class have few of these: they are indexed by single n-grams.
            n_filled = filled.reshape(-1, classes).sum(axis=1)
            sparse = (n_filled <= most)[doc]
            known = filled & (np.bincount(cell[rare[rows]], minlength=len(sums)) == 0)
            spared = n_filled - most > known.reshape(-1, classes).sum(axis=1)
            filled &= ~(known & np.repeat(spared, classes))
            keys += [mixed(sums[filled]), mixed(spread[rows[sparse]] + np.uint64(i))]
            nodes += [np.repeat(self.nodes[docs], classes)[filled], self.nodes[docs][doc[sparse]]]
            self.n_keys[docs] += np.bincount(np.flatnonzero(filled) // classes, minlength=len(docs))
        return np.concatenate(keys), np.concatenate(nodes)


class Sketches:
    """The sketches of a column as rows of 64-bit words; ``widths`` tells how many each has."""

    def __init__(self, column: pa.Array):
        self.widths = np.asarray(pc.binary_length(column)).astype(np.int64) // 8
        self.begins = np.cumsum(self.widths) - self.widths
        self.words = np.frombuffer(b"".join(column.to_pylist()), np.uint64)

    def folded(self, rows: np.ndarray, width: int) -> np.ndarray:
        """The sketches of ``rows`` as if they had been made with ``width`` words, which is no more than they have."""
        out = np.zeros((len(rows), width), np.uint64)
        for own in np.unique(self.widths[rows]):
            at = np.flatnonzero(self.widths[rows] == own)
            words = self.words[self.begins[rows[at]][:, None] + np.arange(own)]
            out[at] = np.bitwise_xor.reduce(words.reshape(len(at), own // width, width), axis=1)
        return out


def _whole(codes: np.ndarray) -> np.ndarray:
    """The hash of a sequence too short for one shingle, if it has words."""
    out = np.full(min(1, len(codes)), len(codes), np.uint64)
    for i in range(len(codes)):
        out = mixed(out * np.uint64(7) + codes[i : i + 1])
    return out
