"""Word hashes and shingles of texts, for use inside tasks.

Words are lower-cased and separated by white space. Their 64-bit hashes are remembered between
texts, up to ``REMEMBERED`` words per Python worker, since most words of a corpus recur.
"""

from __future__ import annotations

import numpy as np
import xxhash

REMEMBERED = 250_000
_MIX = np.uint64(0x9E3779B97F4A7C15)


class _Hashes(dict):
    def __missing__(self, word: str) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word.encode("utf-8", "replace"))
        return value


_HASHES = _Hashes()


def word_hashes(text: str | None) -> np.ndarray:
    """One unsigned 64-bit hash for each word of ``text``; none for a null or blank text."""
    words = (text or "").lower().split()
    if len(_HASHES) > REMEMBERED:
        _HASHES.clear()
    return np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Values whose bits all depend on all bits of the input (a bijection on 64 bits)."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words; a shorter text is one run of all its words."""
    size = min(size, len(words))
    if not size:
        return words
    n = len(words) - size + 1
    out = words[:n].copy()
    for k in range(1, size):
        out *= _MIX
        out += words[k:k + n]
    return mixed(out)
