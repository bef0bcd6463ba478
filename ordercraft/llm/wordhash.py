"""Vectorized hashes of the words in UTF-8 text.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed
and carriage return.  Hashes are 64 bits wide and the same in every process.
"""

from __future__ import annotations

import numpy as np

_U = np.uint64
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.RandomState(7).randint(0, 2**63, 256, dtype=np.int64).astype(_U) * _U(2) + _U(1)
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[65:91] = _BYTE_CODES[97:123]
_powers = (np.ones(1, _U), np.ones(1, _U))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, one to one."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    global _powers
    if len(_powers[0]) < n:
        size = 1 << max(n - 1, 1).bit_length()
        steps = [np.full(size, b, _U) for b in (_BASE, pow(_BASE, -1, 2**64))]
        for s in steps:
            s[0] = 1
        _powers = tuple(np.multiply.accumulate(s) for s in steps)
    return _powers


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of every word."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~_IS_SPACE[data]
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                lower: bool = False) -> np.ndarray:
    """A hash per word; ``lower`` takes A-Z as a-z."""
    if not len(starts):
        return np.zeros(0, _U)
    power, inverse = _power_tables(len(data))
    sums = np.zeros(len(data) + 1, _U)
    np.cumsum((_LOWER_CODES if lower else _BYTE_CODES)[data] * power[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(_U))


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash for every run of ``width`` consecutive words."""
    count = len(words) - width + 1
    if count <= 0:
        return np.zeros(0, _U)
    total = np.zeros(count, _U)
    for i in range(width):
        total = total * _U(_BASE) + words[i:i + count]
    return mix(total)
