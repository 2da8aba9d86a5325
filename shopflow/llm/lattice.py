"""Segmentations of many short units of text into pieces of a fixed vocabulary, as array operations.

The lattice of a unit has a node at each byte offset and an edge for each vocabulary piece that matches
there. Any single byte is a piece, so every unit has a segmentation. All units advance together, byte by
byte. Spaces stand for themselves; the vocabulary's space marker is translated when it is read.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator

import numpy as np

from shopflow.llm.hashing import BYTE_CODES, WindowHashes, grouped, mixed, span_hashes

UNIT_BYTES = 32  # longest unit in a lattice of many, and longest piece
_TOGETHER = 1 << 18  # bytes of units in one lattice


class Vocabulary:
    """Pieces of a SentencePiece model file: bytes, score and id, with byte pieces for all else."""

    def __init__(self, path: str | None = None):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
        ids = range(model.get_piece_size())
        self.size = len(ids)
        self.single = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        known = {
            model.id_to_piece(i).replace("▁", " ").encode(): i
            for i in ids
            if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
        }
        known = {piece: i for piece, i in known.items() if len(piece) <= UNIT_BYTES}
        self.pieces = {i: piece for piece, i in known.items()} | {int(i): bytes([b]) for b, i in enumerate(self.single)}
        self.scores = np.array([model.get_score(i) for i in ids], np.float64)
        # Byte pieces are a last resort. Runs of spaces have no score in the model; each costs as much as one space.
        ranked = self.scores > -1e8
        ranked[self.single] = False
        self.scores = np.where(ranked, self.scores, 2 * self.scores.min(where=ranked, initial=-1))
        if b" " in known:
            self.scores[[i for piece, i in known.items() if not piece.strip(b" ")]] = self.scores[known[b" "]]
        self.tables = {}
        for length in sorted({len(p) for p in known}):
            same = [p for p in known if len(p) == length]
            codes = WindowHashes(np.frombuffer(b"".join(same), np.uint8)).of(length)[::length]
            order = np.argsort(codes)
            filled = np.zeros(1 << 16, bool)
            filled[codes >> np.uint64(48)] = True
            self.tables[length] = codes[order], np.array([known[p] for p in same], np.int32)[order], filled

    def edges(self, data: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """For each piece length, the piece that begins at each byte, or -1."""
        hashes = WindowHashes(data)
        for length, (codes, ids, filled) in self.tables.items():
            if length > len(data):
                break
            found = hashes.of(length)
            out = np.full(len(data), -1, np.int32)
            maybe = np.flatnonzero(filled[found >> np.uint64(48)])
            at = np.minimum(np.searchsorted(codes, found[maybe]), len(codes) - 1)
            match = codes[at] == found[maybe]
            out[maybe[match]] = ids[at[match]]
            if length == 1:
                out = np.where(out < 0, self.single[data], out)
            if (out >= 0).any():
                yield length, out
        if 1 not in self.tables:
            yield 1, self.single[data]


class Lattice:
    """Units of at most ``UNIT_BYTES`` bytes, longest first; ``order`` tells which unit each row is."""

    def __init__(self, vocabulary: Vocabulary, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray):
        self.order = np.argsort(-sizes, kind="stable")
        self.sizes = sizes[self.order]
        self.longest = int(self.sizes[0]) if len(sizes) else 0
        flat = np.repeat(starts[self.order] - np.cumsum(self.sizes) + self.sizes, self.sizes) + np.arange(self.sizes.sum())
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.edges = dict(vocabulary.edges(data[flat]))
        self.active = np.searchsorted(-self.sizes, -np.arange(self.longest + 1), "right")  # rows as long as that

    def into(self, end: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Edges that end at offset ``end``: their length, rows and pieces."""
        for length, ids in self.edges.items():
            if length <= end:
                piece = ids[self.begins[: self.active[end]] + end - length]
                rows = np.flatnonzero(piece >= 0)
                if len(rows):
                    yield length, rows, piece[rows]

    def likelihoods(self, chances: np.ndarray) -> np.ndarray:
        """Probability of each prefix of each unit, summed over all segmentations; ``chances`` holds one
        row per piece and one column per model."""
        out = np.zeros((self.longest + 1, len(self.sizes), chances.shape[1]))
        out[0] = 1
        for end in range(1, self.longest + 1):
            for length, rows, piece in self.into(end):
                out[end, rows] += out[end - length, rows] * chances[piece]
        return out

    def whole(self, forward: np.ndarray) -> np.ndarray:
        return forward[self.sizes, np.arange(len(self.sizes))]

    def expected(self, chances: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Expected uses of each piece over all segmentations, for each column of unit ``weights``."""
        forward = self.likelihoods(chances[:, None])[:, :, 0]
        backward = np.zeros_like(forward)
        every = np.arange(len(self.sizes))
        backward[self.sizes, every] = 1 / forward[self.sizes, every]
        out = np.zeros((weights.shape[1], len(chances)))
        weights = weights[self.order]
        for end in range(self.longest, 0, -1):
            for length, rows, piece in self.into(end):
                onward = chances[piece] * backward[end, rows]
                backward[end - length, rows] += onward
                used = onward * forward[end - length, rows]
                for k in range(len(out)):
                    out[k] += np.bincount(piece, used * weights[rows, k], len(chances))
        return out

    def best(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The two best segmentations by A* from the end of each unit, whose exact heuristic is the forward
        Viterbi score: pieces of the best (row by row), their number, its score, and the next best score.

        With an exact heuristic the search never leaves the best path until that is complete. The best of
        the edges passed on the way then heads the queue, and its value is the second best score.
        """
        every = np.arange(len(self.sizes))
        forward = np.full((self.longest + 1, len(every)), -np.inf)
        taken = np.zeros((self.longest + 1, len(every)), np.int8)
        pieces = np.zeros((self.longest + 1, len(every)), np.int32)
        second = np.full_like(forward, -np.inf)  # the best other edge into each node
        forward[0] = 0
        for end in range(1, self.longest + 1):
            for length, rows, piece in self.into(end):
                value, old = forward[end - length, rows] + scores[piece], forward[end, rows]
                better = value > old
                second[end, rows] = np.maximum(second[end, rows], np.where(better, old, value))
                rows, piece = rows[better], piece[better]
                forward[end, rows], taken[end, rows], pieces[end, rows] = value[better], length, piece
        at, total = self.sizes.copy(), forward[self.sizes, every]
        queue, tail = np.full(len(every), -np.inf), np.zeros(len(every))
        steps = []
        while (at > 0).any():
            rows = np.flatnonzero(at > 0)
            node = at[rows]
            queue[rows] = np.maximum(queue[rows], second[node, rows] + tail[rows])
            piece = pieces[node, rows]
            steps.append((rows, piece))
            tail[rows] += scores[piece]
            at[rows] -= taken[node, rows]
        if not steps:
            return np.zeros(0, np.int32), np.zeros(0, np.int64), total, queue
        rows, piece = (np.concatenate(x[::-1]) for x in zip(*steps))
        order = np.argsort(rows, kind="stable")
        return piece[order], np.bincount(rows, minlength=len(every)), total, queue


def best_segmentations(unit: bytes, vocabulary: Vocabulary, n: int) -> list[tuple[float, list[int]]]:
    """The ``n`` best segmentations of one unit of any length with their scores, best first.

    A* runs from the end of the unit to its start. What remains of a partial path is valued by the
    forward Viterbi score of its node, which is exact, so paths are completed in the order of their scores.
    Of the paths that reach a node, only the first ``n`` can be among the best, so longer units take longer in proportion.
    """
    data = np.frombuffer(unit, np.uint8)
    into = [[] for _ in range(len(data) + 1)]
    for length, ids in vocabulary.edges(data):
        at = np.flatnonzero(ids >= 0)
        for begin, piece, score in zip(at.tolist(), ids[at].tolist(), vocabulary.scores[ids[at]].tolist()):
            into[begin + length].append((begin, piece, score))
    forward = [0.0]
    for edges in into[1:]:
        forward.append(max(forward[begin] + score for begin, _, score in edges))
    # Of equal paths the newest goes on, by its shortest piece, as in a lattice of many units.
    queue, passed, pushed, out = [(-forward[-1], 0, len(data), 0.0, None)], [0] * len(into), 0, []
    while queue and len(out) < n:
        value, _, at, tail, path = heapq.heappop(queue)
        if passed[at] == n:
            continue
        passed[at] += 1
        if not at:
            pieces = []
            while path:
                piece, path = path
                pieces.append(piece)
            out.append((-value, pieces))
            continue
        for begin, piece, score in reversed(into[at]):
            pushed += 1
            heapq.heappush(queue, (-(tail + score + forward[begin]), -pushed, begin, tail + score, (piece, path)))
    return out


def lattices(vocabulary: Vocabulary, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[slice, Lattice]]:
    """Lattices over consecutive units, none much larger than ``_TOGETHER`` bytes."""
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // _TOGETHER, prepend=0))
    for a, b in zip([0, *cuts], [*cuts, len(sizes)]):
        if a < b:
            yield slice(a, b), Lattice(vocabulary, data, starts[a:b], sizes[a:b])


def cut_long(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Units with those over ``UNIT_BYTES`` cut, between characters where the text is UTF-8."""
    step = UNIT_BYTES - 3
    long = np.flatnonzero(stops - starts > UNIT_BYTES)
    if not len(long):
        return starts, stops
    cuts = np.concatenate([np.arange(a + step, b, step) for a, b in zip(starts[long], stops[long])])
    for _ in range(3):
        cuts = np.where((data[np.minimum(cuts, len(data) - 1)] & 0xC0) == 0x80, cuts + 1, cuts)
    ends = np.sort(stops)
    cuts = cuts[~np.isin(cuts, ends) & (cuts < ends[np.minimum(np.searchsorted(ends, cuts - 3, "right"), len(ends) - 1)])]
    return np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([stops, cuts]))


def distinct_units(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash of each distinct unit, a unit that has it, and which of them each unit is."""
    sizes = stops - starts
    if not len(starts):
        return np.zeros(0, np.uint64), starts, starts
    codes = span_hashes(BYTE_CODES[data], starts, stops)
    order, heads = grouped(mixed(codes + sizes.astype(np.uint64)))
    number = np.empty(len(codes), np.int64)
    number[order] = np.repeat(np.arange(len(heads)), np.diff(np.append(heads, len(codes))))
    return codes[order[heads]], order[heads], number
