"""Encoding of texts as ids of a SentencePiece vocabulary, by the best of all segmentations, and decoding."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shopflow.llm.lattice import UNIT_BYTES, Lattice, Vocabulary, best_segmentations, distinct_units, lattices
from shopflow.llm.slabs import Slab, over_slabs


def encode_pieces(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Each document as the vocabulary ids of its best segmentation.

    Returns ``row`` (the other columns as a struct), ``ids``, ``score`` (the sum over the pieces),
    ``next_ids`` and ``next_score`` (the second best segmentation; null if there is one only) and ``restored``: do the
    ids decode to exactly the text? Text is encoded as it is, after one added space. Segmentation works on
    units that no piece crosses: line breaks, and words with all spaces before them. A null or empty text has no ids.
    """
    kind = docs.drop(text).schema.simpleString()

    def kernel(slab: Slab) -> Iterator[pa.RecordBatch]:
        yield _encode(slab, vocabulary)

    return over_slabs(docs, kernel, f"row {kind}, ids array<int>, score double, next_ids array<int>, next_score double, restored boolean", text, key)


def _encode(slab: Slab, vocabulary: Vocabulary) -> pa.RecordBatch:
    full = np.flatnonzero(slab.sizes)
    data = np.insert(slab.data, (slab.ends - slab.sizes)[full], ord(" "))
    sizes = slab.sizes + (slab.sizes > 0)
    ends = np.cumsum(sizes)
    first = (data == 32) | (data == 10)
    first[1:] &= (data[1:] != 32) | (data[:-1] != 32)
    first[1:] |= data[:-1] == 10
    first[(ends - sizes)[full]] = True
    starts = np.flatnonzero(first)
    stops = np.append(starts[1:], len(data))[: len(starts)]
    _, example, number = distinct_units(data, starts, stops)
    long = (stops - starts)[example] > UNIT_BYTES
    order = np.argsort(long, kind="stable")
    number = np.argsort(order)[number]
    example, longer = np.split(example[order], [len(long) - long.sum()])
    ids, counts, scores, gaps = [np.zeros(0, np.int32)], [], [], []
    for _, lattice in lattices(vocabulary, data, starts[example], (stops - starts)[example]):
        pieces, used, best, other = lattice.best(vocabulary.scores)
        back = np.argsort(lattice.order)
        at = (np.cumsum(used) - used)[back]
        ids.append(pieces[_ragged(at, used[back])])
        counts.append(used[back])
        scores.append(best[back])
        gaps.append((best - other)[back])
    for unit in longer:
        (best, path), *others = best_segmentations(data[starts[unit] : stops[unit]].tobytes(), vocabulary, 2)
        ids.append(np.array(path, np.int32))
        counts.append([len(path)])
        scores.append([best])
        gaps.append([best - others[0][0] if others else np.inf])
    pieces = np.concatenate(ids)
    used, best, gap = (np.concatenate([np.zeros(0, k), *x]) for k, x in ((np.int64, counts), (float, scores), (float, gaps)))
    at = np.cumsum(used) - used
    out = pieces[_ragged(at[number], used[number])]
    edges = np.searchsorted(starts, np.append(0, ends))
    per_unit = np.append(0, np.cumsum(used[number]))
    total, least = np.zeros(len(sizes)), np.full(len(sizes), np.inf)
    total[full] = np.add.reduceat(best[number], edges[full]) if len(full) else 0
    least[full] = np.minimum.reduceat(gap[number], edges[full]) if len(full) else 0
    offsets = per_unit[edges].astype(np.int32)
    units, second = np.concatenate([example, longer]), {}

    def next_ids(doc: int) -> np.ndarray | None:
        """The second best segmentation of a document differs from the best in the unit where that costs least."""
        if not np.isfinite(least[doc]):
            return None
        at = edges[doc] + np.argmin(gap[number[edges[doc] : edges[doc + 1]]])
        unit = number[at]
        if unit not in second:
            text = data[starts[units[unit]] : stops[units[unit]]].tobytes()
            second[unit] = np.array(best_segmentations(text, vocabulary, 2)[1][1], np.int32)
        return np.concatenate([out[offsets[doc] : per_unit[at]], second[unit], out[per_unit[at + 1] : offsets[doc + 1]]])

    restored, lengths = decoded(out, vocabulary)
    whole = len(restored) == len(data)
    right = np.append(0, np.cumsum(restored != data)) if whole else np.arange(len(data) + 1)
    return pa.record_batch(
        [
            slab.rows, pa.ListArray.from_arrays(pa.array(offsets), pa.array(out)), pa.array(total),
            pa.array([next_ids(doc) for doc in range(len(sizes))], pa.list_(pa.int32())), pa.array(total - least, mask=~np.isfinite(least)), pa.array(right[ends] == right[ends - sizes]),
        ],
        ["row", "ids", "score", "next_ids", "next_score", "restored"],
    )


def _ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions of the ranges that begin at ``starts``, one after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def decoded(ids: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all pieces, and how many each has."""
    table = [vocabulary.pieces.get(i, b"") for i in range(vocabulary.size)]
    sizes = np.array([len(p) for p in table])
    joined = np.frombuffer(b"".join(table), np.uint8)
    return joined[_ragged((np.cumsum(sizes) - sizes)[ids], sizes[ids])], sizes[ids]


def decode(ids: list[int], vocabulary: Vocabulary) -> str:
    """The text that ``encode_pieces`` had encoded."""
    return decoded(np.array(ids, np.int64), vocabulary)[0].tobytes().decode()[1:]
