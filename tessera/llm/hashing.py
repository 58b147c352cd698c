"""Vectorised 64-bit hashes of words and word shingles.

Texts are handled as UTF-8 bytes.  A word is a run of bytes other than space
and the control characters 9 to 13; no byte of a multi-byte character is among
these, so words never split characters.
"""

from __future__ import annotations

from functools import cache

import numpy as np

SEGMENT = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_ODD = np.random.default_rng(20).integers(0, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

IS_WORD = np.ones(256, dtype=bool)
IS_WORD[[9, 10, 11, 12, 13, 32]] = False


@cache
def _byte_values(lower: bool) -> np.ndarray:
    values = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
    if lower:
        values[65:91] = values[97:123]
    return values


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(size, base & _MASK, dtype=np.uint64)
        steps[0] = 1
        both.append(np.multiply.accumulate(steps))
    return both[0], both[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words in an array of bytes."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.take(IS_WORD, data, out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[0::2], edges[1::2]


def word_hashes(text: bytes, lower: bool = False) -> np.ndarray:
    """A 64-bit hash for each word of a text, in order; ``lower`` folds A-Z to a-z.

    Long texts are hashed piece by piece, cut between words, so that memory
    beyond the text itself stays near one segment.
    """
    data = np.frombuffer(text, dtype=np.uint8)
    if len(data) <= SEGMENT:
        return _segment_hashes(data, lower)
    parts, at = [], 0
    while at < len(data):
        end = min(at + SEGMENT, len(data))
        while end < len(data):
            gaps = np.flatnonzero(~IS_WORD[data[max(at, end - SEGMENT):end]])
            if len(gaps):
                end = max(at, end - SEGMENT) + int(gaps[-1]) + 1
                break
            end = min(end + SEGMENT, len(data))
        parts.append(_segment_hashes(data[at:end], lower))
        at = end
    return np.concatenate(parts)


def _segment_hashes(data: np.ndarray, lower: bool) -> np.ndarray:
    starts, ends = word_bounds(data)
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    size = SEGMENT if len(data) <= SEGMENT else 1 << int(len(data) - 1).bit_length()
    powers, inverses = _powers(size)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(np.take(_byte_values(lower), data) * powers[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words; a shorter text gives one hash of all its words."""
    if not len(words):
        return words
    size = min(size, len(words))
    total = words[: len(words) - size + 1] * _ODD[0]
    for k in range(1, size):
        total = total + words[k : len(words) - size + 1 + k] * _ODD[k]
    return mix(total)


def distinct(hashes: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    hashes = np.sort(hashes)
    keep = np.ones(len(hashes), dtype=bool)
    np.not_equal(hashes[1:], hashes[:-1], out=keep[1:])
    return hashes[keep]


def shingle_set(text: bytes | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the word shingles of a UTF-8 text, with A-Z lower-cased."""
    return distinct(windows(word_hashes(text or b"", lower=True), size))
