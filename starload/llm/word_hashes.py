"""Hashes of all words of many texts at once, straight from their bytes."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


_BYTES = mixed(mixed(np.arange(1, 257, dtype="u8") * np.uint64(BASE)))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, "u8")
    out[:1] = 1
    return np.cumprod(out)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of all texts in a row, and the number of words in each text.

    Words are what ``bytes.split()`` gives.  Each hash is a difference of one
    running sum over the bytes, so the work does not depend on word lengths.
    """
    data = np.frombuffer(b" ".join([*texts, b""]), "u1")
    blank = np.concatenate([[True], _SPACE[data]])
    starts = np.flatnonzero(blank[:-1] & ~blank[1:])
    ends = np.flatnonzero(~blank[:-1] & blank[1:])
    sums = np.zeros(len(data) + 1, "u8")
    np.cumsum(_BYTES[data] * powers(BASE, len(data)), out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * powers(INVERSE, len(data))[starts])
    text_ends = np.cumsum(np.fromiter(map(len, texts), "i8", len(texts)) + 1)
    return hashes, np.diff(np.searchsorted(starts, text_ends), prepend=0)
