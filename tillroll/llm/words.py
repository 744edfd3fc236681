"""Words of whole texts as 64-bit hashes, taken straight from Arrow's text buffers.

A word is a run of characters other than space and tab to carriage return, with
A-Z lower-cased.  Hashing works on all bytes of a batch at once, so a corpus is cut
into words without making a Python string of any of them.  Two different words
share a hash with a chance of about n * n / 2**65 among n words.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa

BLOCK = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_JOIN = np.uint64(0x94D049BB133111EB)

SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True

_VALUES = np.random.default_rng(20240229).integers(0, 2**64, 256, np.uint64)
_VALUES[65:91] = _VALUES[97:123]  # A-Z as a-z


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text begins, with the end last.  Null is empty."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data or b"", np.uint8), offsets


def mixed(values: np.ndarray) -> np.ndarray:
    """The same 64-bit values spread evenly, so that any of their bits can pick a bucket."""
    values = (values ^ (values >> np.uint64(31))) * _MIX
    values = (values ^ (values >> np.uint64(27))) * _JOIN
    return values ^ (values >> np.uint64(31))


@cache
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64."""
    steps = np.full((2, length + 1), [[_BASE], [pow(_BASE, -1, 2**64)]], np.uint64)
    steps[:, 0] = 1
    return tuple(np.cumprod(steps, axis=1, dtype=np.uint64))


def _block_end(data: np.ndarray, at: int, last: int) -> int:
    """Just behind a blank about ``BLOCK`` bytes on, or behind a longer word, or the end."""
    size = BLOCK
    while at + size < last:
        blanks = np.flatnonzero(SPACE[data[at : at + size]])
        if len(blanks):
            return at + int(blanks[-1]) + 1
        size *= 2
    return last


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts in order, and where each text's words begin, with the end last."""
    hashes, begins = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    at, last = int(offsets[0]), int(offsets[-1])
    while at < last:
        end = _block_end(data, at, last)
        part = data[at:end]
        # first[i]: a text begins at i, so no word goes on from the byte before.
        first = np.zeros(len(part) + 1, bool)
        inside = offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, end, "right")]
        first[inside - at] = True
        first[0] = first[-1] = True
        word = ~SPACE[part]
        begin = word & first[:-1]
        begin[1:] |= word[1:] & ~word[:-1]
        stop = word & first[1:]
        stop[:-1] |= word[:-1] & ~word[1:]
        begin, stop = np.flatnonzero(begin), np.flatnonzero(stop) + 1
        up, down = _powers(max(BLOCK, 1 << (len(part) - 1).bit_length()))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_VALUES[part] * up[: len(part)], out=sums[1:])
        hashes.append(mixed((sums[stop] - sums[begin]) * down[begin]))
        begins.append(begin + at)
        at = end
    return np.concatenate(hashes), np.searchsorted(np.concatenate(begins), offsets)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` neighbouring words; of fewer words, one hash of them all."""
    size = min(size, len(words))
    if not size:
        return words
    joined = words[: len(words) - size + 1].copy()
    for i in range(1, size):
        joined *= _JOIN
        joined += words[i : len(words) - size + 1 + i]
    return mixed(joined)


def by_rows(column: pa.Array, rows: int = 500) -> list[pa.Array]:
    """The column in pieces, so that arrays as long as its bytes stay small."""
    return [column.slice(at, rows) for at in range(0, len(column), rows)]
