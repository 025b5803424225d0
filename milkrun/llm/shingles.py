"""Word shingles of texts as sorted 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

_FACTOR, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xFF51AFD7ED558CCD)


class WordHashes(dict):
    """Hashes of words met before. It starts anew when full, which only costs time."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 150_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


_HASHES = WordHashes()


def shingle_hashes(text: bytes, size: int) -> np.ndarray:
    """The distinct shingles of ``size`` words of a UTF-8 text, A-Z in lower case, in ascending order.

    Words are split at ASCII white space. A text with fewer words is one shingle; one without words has none.
    """
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))
    size = min(size, len(words))
    total = hashes[:len(words) - size + 1].copy()
    for i in range(1, size):
        total = total * _FACTOR + hashes[i:len(words) - size + 1 + i]
    total = (total ^ (total >> np.uint64(32))) * _MIX
    return np.unique(total ^ (total >> np.uint64(29)))
