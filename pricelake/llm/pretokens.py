"""Cutting whole columns of texts into pieces that byte-level BPE encodes independently.

Byte-level BPE first splits a text by a pattern, then merges bytes within each
match.  The cuts made here are a subset of that pattern's: before a space
between two visible characters, and between an ASCII letter or digit and
punctuation.  So a piece is one or more whole matches, its ids do not depend
on its neighbours, and a piece that occurs a million times is encoded once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_bytes = np.arange(256)
VISIBLE = (_bytes > 0x20) & (_bytes < 0x7F)
# First bytes of characters of which none is white space; two-byte ones up to 0xDF.
LEADS = ((_bytes >= 0xC3) & (_bytes <= 0xE0)) | (_bytes >= 0xE4)
SHORT_LEADS = (_bytes >= 0xC3) & (_bytes < 0xE0)
ALNUM = np.array([chr(b).isalnum() and b < 128 for b in range(256)])
PUNCTUATION = VISIBLE & ~ALNUM & (_bytes != ord("'"))


def cut_pieces(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The pieces of all texts in order, dictionary-encoded as bytes, and their number in each text.

    A null text has no pieces.
    """
    texts = texts.fill_null("").cast(pa.binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int32)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    cut = np.zeros(len(data) + 1, bool)
    if len(data) > 2:
        before, after = data[1:-1], data[2:]
        cut[2:-1] = ALNUM[before] & PUNCTUATION[after]
        ends_visible = VISIBLE[before] | SHORT_LEADS[data[:-2]]
        space = np.flatnonzero((after[:-1] == 0x20) & ends_visible[:-1] & (VISIBLE | LEADS)[data[3:]])
        cut[space + 2] = True
    cut[offsets] = True
    places = np.flatnonzero(cut)
    if not len(data):
        places = places[:0]
    pieces = pa.Array.from_buffers(pa.binary(), max(0, len(places) - 1), [None, pa.py_buffer(places.astype(np.int32)), pa.py_buffer(data)])
    return pieces.dictionary_encode(), np.diff(np.searchsorted(places, offsets))
