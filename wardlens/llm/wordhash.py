"""Vectorised 64-bit hashes of the words of a text (numpy, used inside Spark tasks)."""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.default_rng(20240229)
_BYTE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]  # A-Z hash like a-z
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BLOCK = 1 << 20

_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n - 1 of the base and of its inverse modulo 2^64."""
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, min(2 * len(_powers), _BLOCK), 4096)
        _powers, _inverses = (np.multiply.accumulate(np.concatenate(([np.uint64(1)], np.full(size - 1, x)))) for x in (_BASE, _INVERSE))
    return _powers[:n], _inverses[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Bijective scrambling of 64-bit values."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _block_hashes(data: np.ndarray) -> np.ndarray:
    space = _SPACE[data]
    edges = np.flatnonzero(np.diff(np.concatenate(([True], space, [True])).view(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    powers, inverses = _tables(len(data) + 1)
    sums = np.concatenate(([np.uint64(0)], np.add.accumulate(_BYTE[data] * powers[:-1])))
    return mix((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))


def word_hashes(text: str) -> np.ndarray:
    """Hash of every word, in order; words are divided by ASCII white space and A-Z count as a-z.

    Long texts go through in blocks that end at white space, so memory follows the block size.
    """
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
    if len(data) <= _BLOCK:
        return _block_hashes(data)
    parts, at = [], 0
    while at < len(data):
        end = min(at + _BLOCK, len(data))
        while end < len(data) and not _SPACE[data[end]]:
            gap = np.flatnonzero(_SPACE[data[end:end + _BLOCK]])
            end = end + int(gap[0]) if len(gap) else min(end + _BLOCK, len(data))
        parts.append(_block_hashes(data[at:end]))
        at = end
    return np.concatenate(parts)
