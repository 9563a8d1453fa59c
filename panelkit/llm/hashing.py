"""Hashes of words and byte windows of one text, computed on whole arrays."""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.default_rng(20240611)
_BYTE = _RANDOM.integers(0, 2**63, 256, dtype=np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def _powers(base: int, n: int) -> np.ndarray:
    p = np.full(n, base, np.uint64)
    p[0] = 1
    return np.multiply.accumulate(p)


_POWERS: dict[int, np.ndarray] = {b: _powers(b, 1 << 16) for b in (_BASE, _INVERSE)}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n-1), modulo 2**64."""
    if len(_POWERS[base]) < n:
        _POWERS[base] = _powers(base, 2 * n)
    return _POWERS[base][:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread differences in any bit over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def running_sums(data: np.ndarray) -> np.ndarray:
    """Prefix sums from which `range_hash` gets the hash of any range of `data` (bytes)."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * powers(_BASE, len(data) + 1)[:-1], out=sums[1:])
    return sums


def range_hash(sums: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges from `begin` up to `end`; equal bytes and lengths give equal hashes."""
    return mixed((sums[end] - sums[begin]) * powers(_INVERSE, len(sums))[begin] + (end - begin).astype(np.uint64))


def word_hashes(text: str) -> np.ndarray:
    """A hash of each word, in order, with A-Z read as a-z."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass").lower(), np.uint8)  # bytes.lower() changes A-Z only
    edge = np.diff(_IS_SPACE[data].view(np.int8), prepend=np.int8(1), append=np.int8(1))
    return range_hash(running_sums(data), np.flatnonzero(edge == -1), np.flatnonzero(edge == 1))


def shingle_set(text: str, width: int) -> np.ndarray:
    """The distinct hashes of `width` neighbouring words, sorted; all words as one if there are fewer."""
    w = word_hashes(text)
    if not len(w):
        return w
    n = max(1, len(w) - width + 1)
    h = np.full(n, min(width, len(w)), np.uint64)
    for k in range(min(width, len(w))):
        h = h * np.uint64(_BASE) + w[k:k + n]
    return np.unique(mixed(h))
