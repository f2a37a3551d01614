"""Hashes of words and word windows, computed over whole batches of UTF-8 text.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return.  Texts are handled in runs of about a megabyte, so memory stays flat however
many texts a batch holds; one text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every input bit moves every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
#: The same codes for A-Z as for a-z.
FOLDED_CODES = BYTE_CODES.copy()
FOLDED_CODES[65:91] = BYTE_CODES[97:123]
IS_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def _power(base: np.uint64, n: int) -> np.ndarray:
    have = _powers.get(int(base))
    if have is None or len(have) < n:
        size = max(n, 1 << 20)
        have = np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, base, np.uint64)]), dtype=np.uint64)
        if size <= 1 << 24:
            _powers[int(base)] = have
    return have[:n]


@dataclass
class Run:
    """Consecutive texts: their bytes and where each begins and ends."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def text(self, i: int) -> bytes:
        return self.data[self.bounds[i]:self.bounds[i + 1]].tobytes()

    def __len__(self) -> int:
        return len(self.bounds) - 1


def text_runs(column: pa.Array, size: int = 1 << 20) -> Iterator[Run]:
    """Cut a column of texts (null counts as empty) into runs of about ``size`` bytes."""
    texts = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, starts, data = texts.buffers()
    bounds = np.frombuffer(starts, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = int(np.searchsorted(bounds, bounds[at] + size, "right")) - 1
        to = min(max(to, at + 1), len(texts))
        yield Run(at, whole[bounds[at]:bounds[to]], bounds[at:to + 1] - bounds[at])
        at = to


def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum ``values`` between consecutive bounds."""
    sums = np.concatenate([[0], np.cumsum(values)])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def words(run: Run, codes: np.ndarray = BYTE_CODES) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word; returns the hashes in text order and each text's bounds in them."""
    n = len(run.data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(run) + 1, np.int64)
    inside = np.zeros(n + 1, bool)
    inside[:n] = ~IS_SPACE[run.data]
    edge = np.zeros(n + 1, bool)
    edge[run.bounds] = True
    before = np.concatenate([[False], inside[:-1]])
    start = np.flatnonzero(inside & (~before | edge))
    end = np.flatnonzero(before & (~inside | edge))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(codes[run.data] * _power(_BASE, n), dtype=np.uint64)])
    hashed = mix((sums[end] - sums[start]) * _power(_BASE_INVERSE, n)[start] + (end - start).astype(np.uint64))
    return hashed, np.searchsorted(start, run.bounds)


def windows(hashed: np.ndarray, bounds: np.ndarray, size: int, whole_if_short: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hash every window of ``size`` words; returns the first word of each and the hashes.

    With ``whole_if_short`` a text of fewer words gives its whole sequence as one window.
    """
    n = len(hashed)
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(n)
    keep = left >= size
    if whole_if_short:
        first = bounds[:-1][np.diff(bounds) > 0]
        keep[first] = True
    at, out = np.flatnonzero(keep), None
    left = left[at]
    padded = np.concatenate([hashed, np.zeros(size, np.uint64)])
    for j in range(size):
        part = np.where(left > j, padded[at + j], np.uint64(0))
        out = part if out is None else mix(out * _BASE + part)
    return at, mix(out) if out is not None else np.zeros(0, np.uint64)
