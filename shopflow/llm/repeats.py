"""Removal of passages that already stand in an earlier document.

The windows of ``window`` bytes that begin at each byte are put in order by a radix sort from the most
significant digit, no deeper than the window. Groups of equal windows are exactly the repeated passages.

1. The first digit of a window is the least-hashed of the short grams inside it. Neighbouring windows
   mostly share that gram, so a run of them is one entry, with the hash of the text that it covers.
   Equal windows share the digit. An entry leaves the sort if its digit stands in no other text, and is
   settled if an earlier document holds the same text.
2. Only windows whose digit also stands in a differing text are compared in full.

Each pass is one exchange of distinct keys between slabs (see ``slabs``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.hashing import WindowHashes, grouped, mixed, sliding_min
from shopflow.llm.slabs import DIGIT_BITS, Slab, Slabs, answered, parcels, reply, stored

_BLOCK = 1 << 19  # window starts hashed at a time
_DIGIT_BITS = np.uint64(DIGIT_BITS)  # bits of an entry's key that come from its digit, so that equal digits meet
EARLIER, BRANCHES = 1, 2


def cut_repeats(
    docs: DataFrame, window: int = 50, text: str = "text", key: str = "doc_id", whole_characters: bool = False, parts: int | None = None
) -> DataFrame:
    """Each document without the bytes of ``window``-byte strings that also begin in a document of smaller id.

    Returns ``row`` (the other columns as a struct), ``n_bytes``, ``n_removed``, ``n_spans`` (maximal
    removed runs) and ``kept`` (the remaining UTF-8 bytes). Strings are judged on the input and do not
    cross documents. A null text is empty. Documents with equal ids do not remove from each other; those
    with a null id count as last. With ``whole_characters`` a character stays unless all its bytes go. Keys meet in
    ``parts`` ranges, by default as many as the text needs; their number changes no result.
    """
    slabs = Slabs(docs, text, key)
    parts = parts or slabs.parts

    def first(slab: Slab) -> Iterator[pa.RecordBatch]:
        entries = _Entries(slab, window)
        yield parcels(slab.slab, parts, entries.keys, entries.digits, entries.least)

    def second(slab: Slab, found: dict) -> Iterator[pa.RecordBatch]:
        _, keys, least, _ = _open_windows(_Entries(slab, window), reply(found, 1, parts, np.uint8))
        yield parcels(slab.slab, parts, keys, least)

    def last(slab: Slab, found: dict) -> Iterator[pa.RecordBatch]:
        yield _cut(slab, found, parts, window, whole_characters)

    branches = stored(answered(slabs.send(first), _settle, 1, np.uint32, np.int64), "repeat-digits")
    windows = answered(slabs.send(second, branches), _earlier, 2, np.int64)
    return slabs.run(
        last,
        f"row {slabs.row_type}, n_bytes long, n_removed long, n_spans long, kept binary",
        ["slab", "data", "sizes", "ids", "rows"],
        branches.unionByName(windows),
    )


def repeat_digest(docs: DataFrame, parts: int | None = None) -> DataFrame:
    """Sizes and a digest per document of what ``cut_repeats`` leaves."""
    return cut_repeats(docs.select("doc_id", "text"), parts=parts).select(
        "row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


class _Entries:
    """Runs of windows with the same first digit, and the distinct entries among them."""

    def __init__(self, slab: Slab, window: int):
        self.slab, self.window = slab, window
        pieces = [self._block(at) for at in range(0, max(0, len(slab.data) - window + 1), _BLOCK)]
        none = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)]
        self.starts, self.stops, digit, texts = (np.concatenate(x) for x in zip(none, *pieces))
        self.ids = slab.ids[np.searchsorted(slab.ends, self.starts, "right")]
        keys = (digit >> (np.uint64(64) - _DIGIT_BITS) << (np.uint64(64) - _DIGIT_BITS)) | (texts >> _DIGIT_BITS)
        order, heads = grouped(keys)
        self.entry = np.empty(len(keys), np.int64)  # of each run
        self.entry[order] = np.repeat(np.arange(len(heads)), np.diff(np.append(heads, len(keys))))
        self.keys, self.digits = keys[order[heads]], digit[order[heads]].astype(np.uint32)
        self.least = np.minimum.reduceat(self.ids[order], heads) if len(keys) else self.ids

    def _block(self, at: int) -> tuple[np.ndarray, ...]:
        slab, window = self.slab, self.window
        gram = max(1, window * 2 // 5)
        hashes = WindowHashes(slab.data[at : at + _BLOCK + window - 1])
        whole, grams = hashes.of(window), mixed(hashes.of(gram))
        digit = sliding_min(grams, window - gram + 1)
        n = len(whole)
        ends = slab.ends - at
        inside = np.concatenate([ends, ends - window + 1])
        inside = inside[(inside > 0) & (inside < n)]
        cuts = np.unique(np.concatenate([[0], np.flatnonzero(digit[1:] != digit[:-1]) + 1, inside, [n]]))
        # Two windows, the first and the last of a run, must cover its text: longer runs are split.
        long = np.flatnonzero(np.diff(cuts) > window)
        if len(long):
            more = [np.arange(cuts[i] + window, cuts[i + 1], window) for i in long]
            cuts = np.unique(np.concatenate([cuts, *more]))
        starts, stops = cuts[:-1], cuts[1:]
        doc = np.searchsorted(ends, starts, "right")
        fits = starts + window <= ends[doc]
        starts, stops = starts[fits], stops[fits]
        texts = mixed(whole[starts] * np.uint64(3) + mixed(whole[stops - 1]) + (stops - starts).astype(np.uint64))
        return starts + at, stops + at, mixed(digit[starts]), texts


def _settle(keys: np.ndarray, columns: list[np.ndarray], _: np.ndarray) -> np.ndarray:
    """For each entry: does an earlier document hold its text, and do other texts share its digit?"""
    digits, ids = columns
    order, heads = grouped(keys)
    sizes = np.diff(np.append(heads, len(keys)))
    out = np.empty(len(keys), np.uint8)
    earlier = ids[order] > np.repeat(np.minimum.reduceat(ids[order], heads), sizes)
    high = keys[order[heads]] >> (np.uint64(64) - _DIGIT_BITS) << np.uint64(32)
    _, group, members = np.unique(high | digits[order[heads]], return_inverse=True, return_counts=True)
    out[order] = earlier * EARLIER + np.repeat(members[group] > 1, sizes) * BRANCHES
    return out


def _earlier(keys: np.ndarray, columns: list[np.ndarray], _: np.ndarray) -> np.ndarray:
    """For each window: does it begin in a document of smaller id?"""
    order, heads = grouped(keys)
    ids, out = columns[0][order], np.empty(len(keys), np.uint8)
    out[order] = ids > np.repeat(np.minimum.reduceat(ids, heads), np.diff(np.append(heads, len(keys))))
    return out


def _open_windows(entries: _Entries, answers: np.ndarray) -> tuple[np.ndarray, ...]:
    """Windows that the first pass leaves open: whether each run is settled as repeated, then the distinct
    keys, least ids, and for each open window its start, key number and id."""
    value = answers[entries.entry] if len(entries.entry) else np.zeros(0, np.uint8)
    repeated = (value & EARLIER > 0) | (entries.ids > entries.least[entries.entry])
    rest = np.flatnonzero(~repeated & (value & BRANCHES > 0))
    sizes = entries.stops[rest] - entries.starts[rest]
    starts = np.repeat(entries.starts[rest] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    hashes = np.empty(len(starts), np.uint64)
    data, window = entries.slab.data, entries.window
    for at in range(0, len(data), _BLOCK):
        low, high = np.searchsorted(starts, [at, at + _BLOCK])
        if low < high:
            hashes[low:high] = WindowHashes(data[at : at + _BLOCK + window - 1]).of(window)[starts[low:high] - at]
    hashes, ids = mixed(hashes), np.repeat(entries.ids[rest], sizes)
    order, heads = grouped(hashes)
    number = np.empty(len(hashes), np.int64)
    number[order] = np.repeat(np.arange(len(heads)), np.diff(np.append(heads, len(hashes))))
    least = np.minimum.reduceat(ids[order], heads) if len(ids) else ids
    return repeated, hashes[order[heads]], least, (starts, number, ids)


def _cut(slab: Slab, found: dict, parts: int, window: int, whole_characters: bool) -> pa.RecordBatch:
    entries = _Entries(slab, window)
    repeated, _, least, (starts, number, ids) = _open_windows(entries, reply(found, 1, parts, np.uint8))
    if len(starts):
        starts = starts[(reply(found, 2, parts, np.uint8)[number] > 0) | (ids > least[number])]
    size = len(slab.data)
    covers = np.bincount(entries.starts[repeated], minlength=size + 1)
    covers -= np.bincount(entries.stops[repeated] + window - 1, minlength=size + 1)
    covers += np.bincount(starts, minlength=size + 1)
    covers -= np.bincount(starts + window, minlength=size + 1)
    gone = np.cumsum(covers[:-1]) > 0
    if whole_characters:
        heads = np.flatnonzero((slab.data & 0xC0) != 0x80)
        gone = np.repeat(np.logical_and.reduceat(gone, heads), np.diff(np.append(heads, size))) if size else gone
    begins = slab.ends - slab.sizes
    removed = np.concatenate([[0], np.cumsum(gone)])
    firsts = gone.copy()
    firsts[1:] &= ~gone[:-1]
    inner = begins[begins < size]
    firsts[inner] = gone[inner]
    spans = np.concatenate([[0], np.cumsum(firsts)])
    kept = slab.data[~gone]
    n_removed = removed[slab.ends] - removed[begins]
    offsets = np.concatenate([[0], np.cumsum(slab.sizes - n_removed)]).astype(np.int32)
    return pa.record_batch(
        [
            slab.rows, pa.array(slab.sizes), pa.array(n_removed), pa.array(spans[slab.ends] - spans[begins]),
            pa.BinaryArray.from_buffers(pa.binary(), len(slab.sizes), [None, pa.py_buffer(offsets), pa.py_buffer(kept)]),
        ],
        ["row", "n_bytes", "n_removed", "n_spans", "kept"],
    )
