"""Hashes of words, shingles and byte strings, computed with numpy over Arrow buffers.

A byte string ``t[i:j]`` hashes to ``sum(code[t[k]] * B**(k - i))`` modulo 2**64,
with a random 64-bit code for each byte.  Running sums give the hash of any
substring in constant time, so a whole batch of texts is hashed without a loop
over words or positions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK = 1 << 19  # bytes hashed at a time, so the running sums stay in the processor's cache

_random = np.random.default_rng(20_240_229)
_CODE = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_WORD_BASE = np.uint64(0xD6E8FEB86659FD93)
_powers: dict[str, np.ndarray] = {}

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``B**0 .. B**(n-1)`` and their inverses modulo 2**64."""
    if not _powers or len(_powers["up"]) < n:
        size = max(n, BLOCK + 1)
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            factors = np.full(size, base, dtype=np.uint64)
            factors[0] = 1
            _powers[name] = np.cumprod(factors, dtype=np.uint64)
    return _powers["up"][:n], _powers["down"][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every input bit over the result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def running_sums(data: np.ndarray) -> np.ndarray:
    """Sums from which ``(sums[j] - sums[i]) * B**-i`` is the hash of ``data[i:j]``."""
    up, _ = powers(len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_CODE[data] * up, out=sums[1:])
    return sums


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    return (np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)), at


def row_groups(at: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Ranges of rows that together hold at most ``limit`` bytes; a longer row comes alone."""
    first = 0
    while first < len(at) - 1:
        last = int(np.searchsorted(at, at[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(at) - 1)
        yield first, last
        first = last


def word_hashes(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of the rows ``data[at[i]:at[i + 1]]``, with A-Z lower-cased.

    Returns the hashes in text order and, per row, the offset of its first word
    (one more entry than rows).
    """
    base = int(at[0])
    data = data[base : int(at[-1])]
    at = at - base
    solid = ~_SPACE[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    ends = solid.copy()
    ends[:-1] &= ~solid[1:]
    edges = at[(at > 0) & (at < len(data))]
    begins[edges] |= solid[edges]
    ends[edges - 1] |= solid[edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes = np.empty(len(start), dtype=np.uint64)
    k = 0
    while k < len(start):
        low = start[k]
        stop = max(int(np.searchsorted(end, low + BLOCK, side="right")), k + 1)
        sums = running_sums(_LOWER[data[low : end[stop - 1]]])
        a, b = start[k:stop] - low, end[k:stop] - low
        hashes[k:stop] = (sums[b] - sums[a]) * powers(len(sums))[1][a]
        k = stop
    return hashes, np.searchsorted(start, at)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash every run of ``size`` words; fewer words count as one run, no words as none."""
    size = min(size, len(words))
    if not size:
        return words
    runs = len(words) - size + 1
    total = np.full(runs, size, dtype=np.uint64)
    for k in range(size):
        total = total * _WORD_BASE + words[k : k + runs]
    return mixed(total)
