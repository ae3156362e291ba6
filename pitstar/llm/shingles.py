"""64-bit hashes of words and of runs of words, vectorised per text."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of unsigned 64-bit numbers."""
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return (x ^ (x >> np.uint64(29))) * _STEP


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` word hashes; order matters."""
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(length):
        out = mixed(out + words[k : k + n])
    return out


def shingle_set(text: str | None, length: int) -> np.ndarray:
    """Sorted distinct hashes of a text's runs of ``length`` words (A-Z in lower case).

    A text with fewer words is one shingle; one without words has none.
    """
    words = word_hashes((text or "").encode("utf-8", "replace").lower().split())
    if 0 < len(words) < length:
        return run_hashes(words, len(words)) ^ np.uint64(len(words))
    return np.unique(run_hashes(words, length))
