"""Words and word shingles of whole texts as 64-bit hashes, in numpy.

A word is a maximal run of anything but the ASCII white space characters; A-Z
count as a-z unless asked otherwise. Texts are hashed in segments, so memory stays a small multiple of
the text however long it is.
"""

from __future__ import annotations

import re

import numpy as np

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SEGMENT = 1 << 20
_SPACE = re.compile(rb"[\x20\x09-\x0d]")
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_random = np.random.default_rng(20240607)
_CODE = _random.integers(1, 2**63, 256, dtype=np.uint64)
_CASED_CODE = _CODE.copy()
_CODE[65:91] = _CODE[97:123]
_ODD = _random.integers(1, 2**62, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power_tables(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(n, _SEGMENT + 4096), base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers


def _segments(data: bytes):
    start = 0
    while start < len(data):
        cut = _SPACE.search(data, start + _SEGMENT)
        end = cut.end() if cut else len(data)
        yield data[start:end]
        start = end


def word_hashes(text: str | None, fold_case: bool = True) -> np.ndarray:
    """One 64-bit hash per word, in text order; empty for a null or blank text. Without fold_case, A-Z differ from a-z."""
    if not text:
        return np.empty(0, np.uint64)
    found, code = [], _CODE if fold_case else _CASED_CODE
    for part in _segments(text.encode("utf-8", "surrogatepass")):
        codes = np.frombuffer(part, np.uint8)
        edges = np.flatnonzero(np.diff(~_IS_SPACE[codes], prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        powers, inverse = _power_tables(len(codes) + 1)
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(code[codes] * powers[: len(codes)], out=sums[1:])
        found.append(mix((sums[ends] - sums[starts]) * inverse[starts]))
    return found[0] if len(found) == 1 else np.concatenate(found)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of `size` words; fewer words make one run of all of them."""
    size = min(size, len(words))
    if not size:
        return words
    n = len(words) - size + 1
    total = np.full(n, size, np.uint64)
    for i in range(size):
        total += words[i : i + n] * _ODD[i]
    return mix(total)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes."""
    return np.unique(shingle_hashes(word_hashes(text), size))
