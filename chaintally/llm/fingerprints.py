"""Text fingerprints from closed syncmers.

A run of `RUN` characters is an anchor if its smallest inner run of `INNER` characters,
by hash, stands at either edge. Whether a run is an anchor follows from its own
characters alone, so an edit changes only the anchors that it touches, and two texts
can be matched by the anchors that they share in the same order.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from chaintally.llm.hashing import run_hashes

INNER = 5
INNER_RUNS = 8  # 2 in so many runs are anchors, on average: short texts need them this dense
RUN = INNER + INNER_RUNS - 1
_WIDTH = 8  # hexadecimal digits of an anchor


def anchors(text: str) -> np.ndarray:
    """Hashes of the distinct anchors of a text, in the order of their first places.

    A text without an anchor, as all short ones are, has its own hash as the only
    one; an empty text has none.
    """
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    n = len(points)
    if not n:
        return np.zeros(0, np.uint32)
    at = np.zeros(0, np.int64)
    if n >= RUN:
        start = np.arange(n - INNER + 1)
        inner = run_hashes(points, start, start + INNER)
        least, width = inner, 1
        while width < INNER_RUNS:
            step = min(width, INNER_RUNS - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        at = np.flatnonzero((inner[:len(least)] == least) | (inner[INNER_RUNS - 1:] == least))
    found = run_hashes(points, at, at + RUN) if len(at) else run_hashes(points, np.array([0]), np.array([n]))
    found = (found >> np.uint64(32)).astype(np.uint32)
    return found[np.sort(np.unique(found, return_index=True)[1])]


def fingerprint_of(text: str | None) -> str:
    """The anchors of a text as hexadecimal digits; null is an empty text."""
    return anchors(text or "").astype(">u4").tobytes().hex()


@F.pandas_udf(StringType())
def fingerprint(text: pd.Series) -> pd.Series:
    return text.map(fingerprint_of)


def shared_in_order(a: str, b: str) -> float:
    """Twice the anchors that two fingerprints share in the same order, by all their anchors."""
    if a == b:
        return 1.0
    place = {b[i:i + _WIDTH]: i for i in range(0, len(b), _WIDTH)}
    ends: list[int] = []  # ends[n]: the earliest place where a chain of n + 1 can end
    for i in range(0, len(a), _WIDTH):
        at = place.get(a[i:i + _WIDTH])
        if at is None:
            continue
        if not ends or at > ends[-1]:
            ends.append(at)
        else:
            ends[bisect_left(ends, at)] = at
    return 2 * _WIDTH * len(ends) / (len(a) + len(b))


@F.pandas_udf(DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """How alike two fingerprints are, from 0 to 1; null is an empty one."""
    return pd.Series([shared_in_order(x or "", y or "") for x, y in zip(a, b)], dtype=float)
