"""64-bit hashes of all windows and words of a text, as numpy array operations."""

from __future__ import annotations

import numpy as np

_random = np.random.default_rng(20240229)
BYTE_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FACTORS = _random.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values in which every bit depends on all."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return x ^ (x >> np.uint64(32))


class WindowHashes:
    """Hashes of the windows of any length that begin at each byte, built by doubling."""

    def __init__(self, data: np.ndarray):
        self.levels = [BYTE_CODES[data]]

    def of(self, length: int) -> np.ndarray:
        """One hash for each start at which a window of ``length`` bytes fits."""
        while len(self.levels) < length.bit_length():
            last = self.levels[-1]
            self.levels.append(_joined(last, last, 1 << (len(self.levels) - 1), len(self.levels)))
        out, size = None, 0
        for k in reversed(range(length.bit_length())):
            if length >> k & 1:
                out = self.levels[k] if out is None else _joined(out, self.levels[k], size, k + 32)
                size += 1 << k
        return out


def _joined(left: np.ndarray, right: np.ndarray, size: int, salt: int) -> np.ndarray:
    n = max(0, len(right) - size)
    out = left[:n] * _FACTORS[salt % 64]
    out += right[size : size + n]
    out ^= out >> np.uint64(31)
    return out


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    out, size = values, 1
    while size < width:
        step = min(size, width - size)
        out = np.minimum(out[: len(out) - step], out[step:])
        size += step
    return out


WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True  # tab, line feed, vertical tab, form feed, carriage return, space
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_BLOCK = 1 << 16


def _powers(base: int) -> np.ndarray:
    out = np.full(_BLOCK, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE), _powers(_INVERSE)


def words(data: np.ndarray, ends: np.ndarray, separator: np.ndarray = WHITE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of each word; ``separator`` marks the bytes between words, and no word crosses
    the end of a document. Letters A-Z count as a-z."""
    gap = separator[data]
    first = ~gap
    first[1:] &= gap[:-1]
    begins = ends[:-1][(ends[:-1] < len(data)) & (ends[:-1] > 0)]
    first[begins] = ~gap[begins]
    last = ~gap
    last[:-1] &= gap[1:]
    last[begins - 1] = ~gap[begins - 1]
    starts, stops = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, stops, span_hashes(BYTE_CODES[LOWER[data]], starts, stops)


def span_hashes(codes: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hashes of the spans: differences of prefix sums of codes times powers, scaled back to position 0."""
    n = len(codes)
    blocks = -(-n // _BLOCK)
    jump, back = pow(_BASE, _BLOCK, 2**64), pow(_INVERSE, _BLOCK, 2**64)
    steps = np.array([pow(jump, i, 2**64) for i in range(blocks)] or [1], np.uint64)
    backs = np.array([pow(back, i, 2**64) for i in range(blocks)] or [1], np.uint64)
    sums = np.zeros(n + 1, np.uint64)
    for i in range(blocks):
        part = slice(i * _BLOCK, min(n, (i + 1) * _BLOCK))
        np.multiply(codes[part], _UP[: part.stop - part.start] * steps[i], out=sums[part.start + 1 : part.stop + 1])
    np.cumsum(sums, out=sums)
    scale = _DOWN[starts % _BLOCK] * backs[starts // _BLOCK]
    return mixed((sums[stops] - sums[starts]) * scale + (stops - starts).astype(np.uint64))


def grouped(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts ``keys``, and where each run of equal keys begins in it."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    return order, np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]])[: len(keys)])
