"""Words of whole texts, hashed in bulk.

A word is a run of characters other than space and the control characters
9 to 13. ASCII letters are lower-cased. Equal words have equal 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

WORD = r"[^\x20\x09-\x0D]+"
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: What parts words of letters and digits: every ASCII character but those.
MARKS = np.array([k < 128 and not chr(k).isalnum() for k in range(256)])
BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xD6E8FEB86659FD93)


@lru_cache(1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def run(x: int) -> np.ndarray:
        a = np.full(size, x, np.uint64)
        a[0] = 1
        return np.cumprod(a)

    return run(BASE), run(pow(BASE, -1, 2**64))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * MIX
    return (x ^ (x >> np.uint64(32))) * MIX


def in_slices(texts: list, limit: int = 1 << 20) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts as UTF-8, about `limit` bytes at a time, with the place of the first."""
    first, part, size = 0, [], 0
    for k, text in enumerate(texts):
        part.append(text.encode() if isinstance(text, str) else b"")
        size += len(part[-1])
        if size >= limit:
            yield first, part
            first, part, size = k + 1, [], 0
    if part:
        yield first, part


def bounded_words(texts: list[bytes], apart: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts in lower case as one run of bytes, where each word starts and ends there, and where each text's words begin.

    `apart` tells for each byte in lower case whether it parts words. The last array has one more entry, which ends the last text.
    """
    data = LOWER[np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)]
    gap = np.concatenate(([True], apart[data]))
    turns = np.flatnonzero(gap[1:] != gap[:-1])
    starts, ends = turns[::2], turns[1::2]
    return data, starts, ends, np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in texts)]))


def hashes_of(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word."""
    powers, inverse = _powers(1 << max(21, len(data).bit_length()))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * powers[: len(data)], out=total[1:])
    return mixed((total[ends] - total[starts]) * inverse[starts])


def hashed_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin (one more entry ends the last)."""
    data, starts, ends, begins = bounded_words(texts)
    return hashes_of(data, starts, ends), begins


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of `size` words; all words as one run if there are fewer."""
    n = len(hashes)
    if n == 0:
        return hashes
    width = min(size, n)
    out = np.full(n - width + 1, width, np.uint64)
    for k in range(width):
        out = mixed(out + hashes[k : n - width + 1 + k])
    return out
