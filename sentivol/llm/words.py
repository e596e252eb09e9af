"""Vectorised hashing of the words of a text.

Texts arrive as UTF-8 bytes.  Each word gets a 64-bit hash that depends on its
bytes alone, so counts, sets and matches of words from different tasks agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _MULTIPLIER)


@lru_cache(maxsize=4)
def _power_table(size: int) -> np.ndarray:
    table = np.full(size, _MULTIPLIER, np.uint64)
    table[0] = 1
    return np.cumprod(table, dtype=np.uint64)


def _powers(size: int) -> np.ndarray:
    return _power_table(1 << max(8, int(size).bit_length()))


def byte_table(word_bytes) -> np.ndarray:
    """Lookup table of the byte values that belong to words."""
    table = np.zeros(256, bool)
    table[list(word_bytes)] = True
    return table


#: Everything but ASCII white space.
NOT_BLANK = byte_table(b for b in range(256) if b not in b" \t\n\v\f\r")
#: ASCII letters and digits, and every byte of a character beyond ASCII.
ALPHANUMERIC = byte_table(b for b in range(256) if b > 127 or chr(b).isalnum())


def word_spans(text: bytes, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and end byte of every maximal run of ``word_bytes`` in ``text``."""
    inside = np.zeros(len(text) + 2, bool)
    inside[1:-1] = word_bytes[np.frombuffer(text, np.uint8)]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def span_hashes(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes of every span; spans may not be empty."""
    lengths = ends - starts
    if not len(lengths):
        return np.empty(0, np.uint64)
    first = np.cumsum(lengths) - lengths
    offsets = np.arange(lengths.sum()) - np.repeat(first, lengths)
    values = _BYTE_VALUES[np.frombuffer(text, np.uint8)[np.repeat(starts, lengths) + offsets]]
    terms = values * _powers(lengths.max())[offsets]
    return mix(np.add.reduceat(terms, first) + lengths.astype(np.uint64))


def word_hashes(text: bytes, word_bytes: np.ndarray) -> np.ndarray:
    """Hash of every word of ``text``, in order."""
    return span_hashes(text, *word_spans(text, word_bytes))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` consecutive words; a shorter text is one run."""
    size = min(size, len(words))
    if not size:
        return words
    runs = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        runs = runs * _MIX_1 + words[k:k + len(runs)]
    return mix(runs + np.uint64(size))


#: Bytes that are hashed at a time, whatever the length of a text.
CHUNK_BYTES = 2_000_000


def batch_word_spans(texts: pa.Array, word_bytes: np.ndarray
                     ) -> Iterator[tuple[np.ndarray, bytes, np.ndarray, np.ndarray]]:
    """Words of a batch of binary texts: the row of each, a chunk of text, and first and end byte in it.

    A chunk holds about ``CHUNK_BYTES``, so one very long text takes no more memory than many
    short ones.  It ends with a text or, within a longer one, between words, at places that depend on that text
    alone.  Null texts have no words.
    """
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    if not len(texts) or not data:
        return
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)
    at, size = int(offsets[0]), CHUNK_BYTES
    while at < offsets[-1]:
        end = int(offsets[np.searchsorted(offsets, at + size, "right") - 1])
        if end <= at:    # within a long text
            gaps = np.flatnonzero(~word_bytes[data[at:at + size]])
            if not len(gaps):
                size *= 2
                continue
            end = at + int(gaps[-1]) + 1
        inside = np.concatenate(([False], word_bytes[data[at:end]], [False]))
        first, last = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        borders = offsets[np.searchsorted(offsets, at, "right"):np.searchsorted(offsets, end, "left")] - at
        first[borders] = inside[1:-1][borders]
        last[borders - 1] = inside[1:-1][borders - 1]
        starts = np.flatnonzero(first)
        yield (np.searchsorted(offsets, at + starts, "right") - 1, data[at:end].tobytes(), starts, np.flatnonzero(last) + 1)
        at, size = end, CHUNK_BYTES


def batch_words(texts: pa.Array, word_bytes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row and hash of every word of a batch of binary texts, in order and in chunks, with A-Z lower-cased."""
    for rows, text, starts, ends in batch_word_spans(texts, word_bytes):
        yield rows, span_hashes(text.lower(), starts, ends)
