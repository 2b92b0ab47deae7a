"""Splitting whole columns of texts into words, and hashing words, in Arrow and numpy.

A word is a run of bytes other than ASCII white space (0x20, 0x09 to 0x0D).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def split_words(texts: pa.Array, lower: bool = True) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words of ``texts`` in order, dictionary-encoded, and the number of words of each text.

    ``lower`` lower-cases A-Z only.  A null text has no words.
    """
    texts = texts.fill_null("")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    flat, offsets = lists.flatten(), lists.offsets.to_numpy()
    real = pc.not_equal(flat, "")  # white space at either end leaves an empty piece there
    before = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])
    counts = np.diff(before[offsets - offsets[0]])
    return flat.filter(real).dictionary_encode(), counts


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    values = words.cast(pa.binary()).to_pylist()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits (a bijection)."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))
