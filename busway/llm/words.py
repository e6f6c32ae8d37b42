"""Words and word windows of many texts as 64-bit hashes, computed with vector operations.

Words are runs of bytes other than ASCII white space, which in UTF-8 are the same as runs of
other characters.  A hash is a sum of random byte values times powers of an odd number, so that
prefix sums give the hash of any word, and again of any window of words, in one subtraction.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

SLICE_BYTES = 1 << 20
_RANDOM = np.random.default_rng(20240229)
_BYTE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[65:91] = _BYTE[97:123]
_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base^0 ... base^(n-1) modulo 2^64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, SLICE_BYTES + 2), base, np.uint64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if n <= 4 * SLICE_BYTES:
            _powers[base] = have
    return have[:n]


def mix(h: np.ndarray, salt: int = 0) -> np.ndarray:
    """Spread every bit of a 64-bit hash over all others."""
    h = h + np.uint64(salt * 0xD6E8FEB86659FD93 & (1 << 64) - 1)
    h = (h ^ h >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ h >> np.uint64(32)) * np.uint64(0xCA9B0C7EBA1DA115)
    return h ^ h >> np.uint64(32)


def hashes(texts: list[bytes], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the number of words before each text (one more entry than texts)."""
    data = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
    blank = _BLANK[data]
    edge = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    starts, ends = edge[::2], edge[1::2]
    total = np.cumsum((_BYTE_LOWER if lower else _BYTE)[data] * _power(_BASE, len(data)))
    h = (total[ends - 1] - total[starts - 1]) * _power(_INVERSE, len(data))[starts]
    offsets = np.cumsum([1, *(len(t) + 1 for t in texts)])
    return mix(h), np.searchsorted(starts, offsets)


def windows(h: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words, wherever it starts; texts are not told apart."""
    if len(h) < size:
        return np.zeros(0, np.uint64)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(h * _power(_BASE, len(h)))])
    n = len(h) - size + 1
    return mix((total[size:] - total[:-size]) * _power(_INVERSE, n), size)


def slices(texts: Iterable[str | None], limit: int = SLICE_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Texts as UTF-8 in lists of about ``limit`` bytes, each with the index of its first text."""
    some, size, first = [], 0, 0
    for k, t in enumerate(texts):
        some.append((t or "").encode())
        size += len(some[-1])
        if size >= limit:
            yield first, some
            some, size, first = [], 0, k + 1
    if some:
        yield first, some
