"""Hashing the words of a text, and runs of consecutive words, as numpy arrays.

Word classes are given as a set of bytes. That is exact for UTF-8 whenever a class treats all
non-ASCII characters alike, as the two classes here do. ASCII capitals are folded to lower
case. Equal words get equal 64-bit hashes in every process.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np

#: Words are runs of anything but ASCII white space.
NOT_SPACE = np.array([not (b == 0x20 or 0x09 <= b <= 0x0D) for b in range(256)])
#: Words are runs of ASCII letters, digits and all non-ASCII characters.
ALPHANUMERIC = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])

_SPAN = 1 << 17  # bytes hashed at a time; bounds the working memory for very long texts
_RANDOM = np.random.default_rng(20_240_229)
_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_CODES[65:91] = _CODES[97:123]
_BASE = 0x9E3779B97F4A7C15


def _powers(base: int) -> np.ndarray:
    factors = np.full(_SPAN + 1, base % 2**64, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


_POWERS, _INVERSES = _powers(_BASE), _powers(pow(_BASE, -1, 2**64))
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_spans(data: bytes, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets where each word starts and ends."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = word_bytes[np.frombuffer(data, np.uint8)]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def span_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit hash per span of a UTF-8 text; spans are in order and don't overlap.

    A hash is the difference of a running polynomial sum at the two ends of a span, shifted
    back to its start. Spans beyond a fixed length are hashed by blake2b instead.
    """
    hashes = np.empty(len(starts), np.uint64)
    raw = np.frombuffer(data, np.uint8)
    i = 0
    while i < len(starts):
        base = starts[i]
        j = int(np.searchsorted(ends, base + _SPAN, "right"))
        if j == i:
            hashes[i] = int.from_bytes(blake2b(data[base : ends[i]].lower(), digest_size=8).digest(), "little")
            i += 1
            continue
        piece = _CODES[raw[base : ends[j - 1]]]
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(piece * _POWERS[: len(piece)], out=sums[1:])
        first, last = starts[i:j] - base, ends[i:j] - base
        hashes[i:j] = (sums[last] - sums[first]) * _INVERSES[first]
        i = j
    return mix(hashes)


def word_hashes(data: bytes, word_bytes: np.ndarray) -> np.ndarray:
    """One 64-bit hash per word of a UTF-8 text, in order."""
    return span_hashes(data, *word_spans(data, word_bytes))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """One hash per run of ``length`` consecutive words; empty if there are fewer words."""
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.full(n, length, np.uint64)
    for k in range(length):
        total = total * _STEP + words[k : k + n]
    return mix(total)


def shingle_set(words: np.ndarray, length: int) -> np.ndarray:
    """Sorted distinct run hashes; a shorter text is one run, a text without words has none."""
    return np.unique(run_hashes(words, min(length, len(words)))) if len(words) else np.empty(0, np.uint64)
