"""Hashes of word shingles for whole Arrow columns of texts."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

#: Words in a shingle.
SHINGLE_WORDS = 5
_PRIME = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_hashes(texts: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """All shingles of each text, repeats included, and the text each belongs to.

    Words are split at ASCII white space and A-Z is lower-cased. A text of fewer
    words than ``size`` is one shingle; a text without words has none.
    """
    words = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    coded = pc.dictionary_encode(words.flatten())
    distinct = coded.dictionary.to_numpy(zero_copy_only=False).astype(object)
    hashes = pd.util.hash_array(distinct, categorize=False) if len(distinct) else np.zeros(0, np.uint64)
    hashes[distinct == ""] = 0
    codes = coded.indices.to_numpy(zero_copy_only=False)
    owner = np.repeat(np.arange(len(texts)), np.diff(words.offsets.to_numpy()))
    word = hashes[codes]
    real = word != 0  # white space at either end of a text leaves empty words
    word, owner = word[real], owner[real]
    count = np.bincount(owner, minlength=len(texts))
    first = np.cumsum(count) - count
    total = word.copy()
    for k in range(1, size):  # beyond a short text's end, nothing is added
        inside = np.zeros(len(word), bool)
        inside[:-k] = owner[:-k] == owner[k:]
        total *= _PRIME
        total[:-k] += np.where(inside[:-k], word[k:], np.uint64(0))
    place = np.arange(len(word)) - first[owner]
    starts = place <= np.maximum(count[owner] - size, 0)
    return mix(total[starts]), owner[starts]
