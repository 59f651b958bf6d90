"""Words of a text as 64-bit hashes, and hashes of runs of words.

Texts are handled as UTF-8 bytes: ``bytes.lower`` changes A-Z only and
``bytes.split`` splits at the six ASCII white-space characters only, so results
do not depend on a Unicode version or a locale.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

_FACTOR = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def hashed(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a fixed permutation of all 64-bit values)."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def run_hashes(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` consecutive words, in text order."""
    count = len(word_hashes) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.full(count, length, np.uint64)
    factor = 1
    for offset in range(length):
        factor = factor * _FACTOR & _MASK
        total += word_hashes[offset:offset + count] * np.uint64(factor)
    return mixed(total)


def shingles(text: bytes | None, length: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of ``length`` lower-cased words.

    A text of fewer words gives one hash of all its words; a text without words,
    or none at all, gives none.
    """
    words = (text or b"").lower().split()
    return np.unique(run_hashes(hashed(words), min(length, len(words)))) if words \
        else np.empty(0, np.uint64)
