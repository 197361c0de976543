"""Words and word-window hashes of whole columns of text, computed on their UTF-8 bytes.

A task handles a batch of texts as one byte buffer: words are found with a
table of word bytes, hashed eight bytes at a time, and combined into hashes of
``k`` consecutive words.  No Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Bytes that are not ASCII white space (space, tab, line breaks).
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

# Letters and digits in lower case, and every byte of a non-ASCII character.
LOWER_ALNUM = np.zeros(256, bool)
LOWER_ALNUM[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_A, _B, _C = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))
# _KEEP[n] keeps the first n bytes of a little-endian 8-byte load.
_KEEP = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class Words(NamedTuple):
    """``start``, ``end``: byte positions of each word in ``data``; ``first``: per
    text its first word's number, with the total at the end; ``hash``: per word."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hash: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def mix(h: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values; one to one."""
    h = (h ^ (h >> np.uint64(32))) * _B
    return h ^ (h >> np.uint64(29))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts together, and each text's start with the end of the last.

    A null counts as an empty text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def split_words(column: pa.Array, word_byte: np.ndarray = NOT_SPACE, lower: bool = False) -> Words:
    """Every word of every text: runs of bytes for which ``word_byte`` is true."""
    data, at = text_bytes(column)
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 1, bool)
    np.take(word_byte, data, out=inside[:-1])
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    cut = at[(at > 0) & (at < len(data))]
    start = np.flatnonzero(inside & ~before)
    end = np.flatnonzero(before & ~inside)
    if len(cut):
        # A word never runs from one text into the next.
        joined = cut[inside[cut] & before[cut]]
        if len(joined):
            start = np.sort(np.concatenate([start, joined]))
            end = np.sort(np.concatenate([end, joined]))
            keep = np.concatenate([[True], start[1:] != start[:-1]])
            start, end = start[keep], end[np.concatenate([[True], end[1:] != end[:-1]])]
    return Words(data, start, end, np.searchsorted(start, at), hash_spans(data, start, end))


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``data[start:end]``; distinct for distinct spans of up to 7 bytes."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    loads = np.ndarray((len(data) + 1,), "<u8", padded, 0, (1,))
    left = end - start
    value = loads[start] & _KEEP[np.minimum(left, 8)]
    out = mix((value + np.uint64(1)) * _A + left.astype(np.uint64) * _C)
    longer = np.flatnonzero(left > 8)
    at = start[longer] + 8
    while len(longer):
        rest = end[longer] - at
        out[longer] = mix((out[longer] ^ (loads[at] & _KEEP[np.minimum(rest, 8)])) * _A + _C)
        more = rest > 8
        longer, at = longer[more], at[more] + 8
    return out


def window_hashes(word_hash: np.ndarray, k: int) -> np.ndarray:
    """A hash of each ``k`` consecutive entries, built by doubling."""
    n = len(word_hash) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    block, size, power = word_hash, 1, np.array([_A])  # an array, as those wrap around silently
    out, done = np.zeros(n, np.uint64), 0
    while True:
        if k & size:
            out = out * power + block[done : done + n]
            done += size
        if done == k:
            return mix(out)
        block = block[:-size] * power + block[size:]
        power = power * power
        size *= 2


def window_starts(first: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The word numbers at which a window of ``k`` words fits its text, and the text of each."""
    fits = np.maximum(np.diff(first) - k + 1, 0)
    text = np.repeat(np.arange(len(fits)), fits)
    return np.arange(len(text)) + np.repeat(first[:-1] - (np.cumsum(fits) - fits), fits), text


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in pieces of about ``most_bytes`` of text; a longer text comes alone."""
    for batch in batches:
        at = text_bytes(batch.column(column))[1]
        begin = 0
        while begin < batch.num_rows:
            stop = max(begin + 1, int(np.searchsorted(at, at[begin] + most_bytes, "right")) - 1)
            yield batch.slice(begin, stop - begin)
            begin = stop
