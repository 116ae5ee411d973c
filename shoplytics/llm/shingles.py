"""Hashed word shingles of whole texts, computed for many texts at once.

Words are runs of bytes other than ASCII white space, with A to Z lower-cased.
A text's set holds the hashes of its distinct runs of ``SHINGLE_WORDS`` words; a
shorter text is one shingle; a text without words has none.  Two different
shingles share a 64-bit hash with a chance of about one in 10**19.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

SHINGLE_WORDS = 5
CHUNK_BYTES = 1 << 18   # texts hashed together; a longer text is hashed alone

_rng = np.random.default_rng(20240304)
BYTE_VALUES = _rng.integers(0, 1 << 63, 256, np.uint64)
BYTE_VALUES[ord("A"):ord("Z") + 1] = BYTE_VALUES[ord("a"):ord("z") + 1]
SPACES = np.isin(np.arange(256), [32, *range(9, 14)])
BASE = 0x9E3779B97F4A7C15                       # any odd number will do
UNBASE = pow(BASE, -1, 1 << 64)
WORD_FACTORS = _rng.integers(0, 1 << 63, SHINGLE_WORDS, np.uint64) | np.uint64(1)


@lru_cache(maxsize=8)
def _power_table(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out)


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64, from a table kept for texts up to twice as long."""
    return _power_table(base, max(1 << 16, 1 << n.bit_length()))[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def chunks(texts: Iterable[str | None]) -> Iterator[list[bytes]]:
    held, size = [], 0
    for text in texts:
        data = (text or "").encode("utf-8", "replace")
        if held and size + len(data) > CHUNK_BYTES:
            yield held
            held, size = [], 0
        held.append(data)
        size += len(data)
    if held:
        yield held


def shingle_sets(texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    """The sorted shingle hashes of each text, in order."""
    for chunk in chunks(texts):
        data = np.frombuffer(b"\n" + b"\n".join(chunk) + b"\n", np.uint8)
        edges = np.cumsum([1, *(len(text) + 1 for text in chunk)])
        space = SPACES[data]
        starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
        ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[data] * powers(BASE, len(data)))])
        hashed = mixed((sums[ends] - sums[starts]) * powers(UNBASE, len(data))[starts])
        runs = np.zeros(len(hashed), np.uint64)
        for i, factor in enumerate(WORD_FACTORS):
            runs[:len(hashed) - i] += hashed[i:] * factor
        runs = mixed(runs)
        first = np.searchsorted(starts, edges)
        for a, b in zip(first.tolist(), first[1:].tolist()):
            if b - a >= SHINGLE_WORDS:
                yield np.unique(runs[a:b - SHINGLE_WORDS + 1])
            elif b > a:
                yield mixed((hashed[a:b] * WORD_FACTORS[:b - a]).sum(keepdims=True) + np.uint64(b - a))
            else:
                yield np.empty(0, np.uint64)
