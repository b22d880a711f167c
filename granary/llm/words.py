"""Split whole texts into words, a batch at a time and without a Python object per word."""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# What a byte is: between words, between pieces of text, or part of a word.
GAP, BREAK, INSIDE = 0, 1, 2

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_PLAIN = np.array([chr(b).isalnum() and b < 128 for b in range(256)])


class Words(NamedTuple):
    """The words of several texts in order."""

    row: np.ndarray  # text that holds the word
    piece: np.ndarray  # number of BREAK bytes before the word, over all texts
    code: np.ndarray  # place of the word in ``distinct``
    distinct: pa.Array

    def checksums(self) -> np.ndarray:
        """CRC-32 of each distinct word's UTF-8 bytes."""
        raw = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(zlib.crc32, raw), np.uint32, len(raw))


def byte_kinds(gaps: bytes, breaks: bytes = b"") -> np.ndarray:
    """A table for ``split_words``: every byte is part of a word but for those listed, all of them ASCII."""
    kinds = np.full(256, INSIDE, np.uint8)
    kinds[list(gaps)] = GAP
    kinds[list(breaks)] = BREAK
    return kinds


def split_words(texts: pa.Array, kinds: np.ndarray, lower: bool = True, apart: bytes = b"") -> Words:
    """Longest runs of ``INSIDE`` bytes; a run never goes on from one text to the next.

    With ``lower``, A-Z are read as a-z. A byte of ``apart`` begins a new word
    where it follows an ASCII letter or digit.
    """
    texts = texts.cast(pa.large_binary())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
    ends = ends - ends[0]
    kind = kinds[data]
    inside = kind == INSIDE
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    heads = ends[:-1][ends[:-1] < len(data)]
    starts[heads] = inside[heads]
    for byte in apart:
        starts[1:] |= (data[1:] == byte) & _PLAIN[data[:-1]]
    at = np.flatnonzero(starts)
    letters = _LOWER[data[inside]] if lower else data[inside]
    offsets = np.append(np.flatnonzero(starts[inside]), len(letters)).astype(np.int32)
    words = pa.Array.from_buffers(pa.string(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    words = words.dictionary_encode()
    row = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(at, ends)))
    return Words(row, np.cumsum(kind == BREAK)[at], words.indices.to_numpy().astype(np.int64), words.dictionary)
