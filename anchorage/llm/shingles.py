"""Word shingles as 64-bit hashes, computed on whole Arrow batches of UTF-8 text."""

from __future__ import annotations

import numpy as np
import xxhash

_MIX = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(text: bytes | None) -> np.ndarray:
    """One hash for each word: A-Z lower-cased, split at ASCII white space."""
    words = (text or b"").lower().split()
    return np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, words)), np.uint64)


def shingle_set(text: bytes | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words.

    A text with fewer words has one shingle, its whole sequence; a text without
    words has none.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    size = min(size, len(words))
    mixed = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        mixed = (mixed ^ words[k:len(words) - size + 1 + k]) * _MIX
        mixed ^= mixed >> np.uint64(29)
    mixed.sort()
    return mixed[np.concatenate(([True], mixed[1:] != mixed[:-1]))]
