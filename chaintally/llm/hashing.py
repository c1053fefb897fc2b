"""Vectorised hashes of words, word runs and character runs inside tasks.

Words are maximal runs of bytes other than the six ASCII white-space
characters, with A-Z lower-cased. A word's hash is a polynomial in its bytes
modulo 2^64, taken from running sums over a whole batch of texts and then
mixed, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2^64
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_CHUNK = 1 << 20

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(which: str, n: int) -> np.ndarray:
    """The first ``n`` powers of the base, or of its inverse."""
    have = _powers[which]
    if len(have) < n:
        size = max(n, _CHUNK + (_CHUNK >> 2))
        steps = np.full(size, _BASE if which == "up" else _INVERSE, np.uint64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if size <= 8 * _CHUNK:
            _powers[which] = have
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of ``values[start:end]`` for every pair of positions; equal runs agree."""
    n = len(values)
    sums = np.empty(n + 1, np.uint64)
    sums[0] = 0
    terms = values.astype(np.uint64)
    terms += np.uint64(1)
    terms *= _power("up", n)
    np.cumsum(terms, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power("down", n + 1)[starts])


def batches(texts: list[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts as bytes, about a million at a time, with the first one's position."""
    first, size, part = 0, 0, []
    for i, text in enumerate(texts):
        raw = (text or "").encode("utf-8", "surrogatepass")
        if part and size + len(raw) > _CHUNK:
            yield first, part
            first, size, part = i, 0, []
        part.append(raw)
        size += len(raw) + 1
    if part:
        yield first, part


class Words:
    """The words of a batch of texts: ``hash``, ``doc`` (position in the batch), ``start`` and ``end`` in ``buffer``."""

    def __init__(self, raws: list[bytes]):
        lower = [r.lower() for r in raws]
        self.buffer = np.frombuffer(b"\n".join(lower) + b"\n", np.uint8)
        self.count = len(raws)
        lengths = np.fromiter(map(len, lower), np.int64, len(lower))
        self.text_end = np.cumsum(lengths + 1) - 1
        self.text_start = self.text_end - lengths
        space = _SPACE[self.buffer]
        edge = np.flatnonzero(space[1:] != space[:-1]) + 1
        if not space[0]:
            edge = np.concatenate(([0], edge))
        self.start, self.end = edge[0::2], edge[1::2]
        self.doc = np.searchsorted(self.text_end, self.start)
        self.hash = run_hashes(self.buffer, self.start, self.end)

    @property
    def per_text(self) -> np.ndarray:
        return np.bincount(self.doc, minlength=self.count)


def counted(values: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in order, and how often each occurs (or the sum of its weights)."""
    if not len(values):
        return values, np.zeros(0, np.int64)
    if weights is None:
        ordered = np.sort(values)
        first = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
        return ordered[first], np.diff(np.append(first, len(ordered)))
    order = np.argsort(values)
    ordered = values[order]
    first = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
    return ordered[first], np.add.reduceat(weights[order], first)


def positions(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Where each value stands in ``ordered``, or -1."""
    if not len(ordered):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    return np.where(ordered[at] == values, at, -1)
