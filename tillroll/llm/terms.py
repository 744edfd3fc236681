"""Terms of whole texts as sorted pointers into Arrow's text buffers.

A term is a run of letters (or letters and digits) with A-Z lower-cased; every character
beyond ASCII counts as a letter.  Terms are never made into Python strings one by one: a
pointer to the start of each is enough to sort them, and equal terms then lie side by side.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm.words import text_buffer

LETTERS = np.zeros(256, bool)
LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
LETTERS_AND_DIGITS = LETTERS.copy()
LETTERS_AND_DIGITS[48:58] = True

_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] += 32

#: Bytes compared at a time.
SLICE = 8


class Terms(NamedTuple):
    """All terms of some texts in order: folded bytes, where each term begins and ends in them, and the row of its text."""

    data: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    row: np.ndarray


def find_terms(column: pa.Array, letters: np.ndarray) -> Terms:
    """Terms made of the bytes marked in ``letters``.  Null texts have none."""
    data, offsets = text_buffer(column)
    data, offsets = _FOLDED[data[offsets[0] : offsets[-1]]], offsets - offsets[0]
    edge = np.zeros(len(data) + 1, bool)  # no term goes on over the edge between two texts
    edge[offsets] = True
    inside = letters[data]
    begin, end = inside & edge[:-1], inside & edge[1:]
    begin[1:] |= inside[1:] & ~inside[:-1]
    end[:-1] |= inside[:-1] & ~inside[1:]
    begin, end = np.flatnonzero(begin), np.flatnonzero(end) + 1
    return Terms(data, begin, end, np.repeat(np.arange(len(column)), np.diff(np.searchsorted(begin, offsets))))


def sort_terms(terms: Terms) -> tuple[np.ndarray, np.ndarray]:
    """The order of the terms by their bytes, and which of them, in that order, differ from the one before.

    This is a multikey quicksort with slices of eight bytes for characters: only runs of equal slices are
    sorted again, by the next one.  Equal terms keep the order of the texts.
    """
    data = np.lib.stride_tricks.sliding_window_view(np.concatenate([terms.data, np.zeros(SLICE, np.uint8)]), SLICE)
    size = terms.end - terms.begin
    order, fresh = np.arange(len(size)), np.zeros(len(size), bool)
    at, run, depth = order.copy(), np.zeros(len(size), np.int64), 0
    while len(at):
        part = order[at]
        left = size[part] - depth
        blank = (8 * (SLICE - np.clip(left, 1, SLICE))).astype(np.uint64)
        keys = data[np.minimum(terms.begin[part] + depth, len(terms.data))].view(">u8").ravel().astype(np.uint64) >> blank << blank
        keys[left <= 0] = 0  # no term holds a zero byte, so shorter ones come first
        inner = np.lexsort((keys, run)) if depth else np.argsort(keys, kind="stable")
        part, keys = part[inner], keys[inner]
        order[at] = part
        new = np.ones(len(at), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (run[1:] != run[:-1])
        fresh[at] |= new
        starts = np.flatnonzero(new)
        lengths = np.diff(starts, append=len(at))
        depth += SLICE
        going_on = (lengths > 1) & np.logical_or.reduceat(size[part] > depth, starts)
        keep = np.repeat(going_on, lengths)
        at, run = at[keep], np.repeat(np.arange(len(starts)), lengths)[keep]
    return order, fresh


def term_texts(terms: Terms, which: np.ndarray) -> pa.Array:
    """The terms at the given places as strings."""
    begin, size = terms.begin[which], (terms.end - terms.begin)[which]
    offsets = np.concatenate([[0], np.cumsum(size)])
    data = terms.data[np.repeat(begin - offsets[:-1], size) + np.arange(offsets[-1])]
    return pa.LargeStringArray.from_buffers(len(which), pa.py_buffer(offsets), pa.py_buffer(data)).cast(pa.string())


def text_chunks(batches: Iterable[pa.RecordBatch], text: str = "text", most: int = 1 << 24) -> Iterator[pa.Table]:
    """The rows in tables of up to ``most`` bytes of text each; only a longer text stands alone.

    Each row counts 256 bytes more, so that a table also has a bounded number of rows, however short their texts.
    """
    held, size = [], 0
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 256)
        at = 0
        while at < len(ends):
            before = int(ends[at - 1]) if at else 0
            stop = max(int(np.searchsorted(ends, before + most - size, "right")), at + (not held))
            if stop > at:
                held.append(batch.slice(at, stop - at))
                size += int(ends[stop - 1]) - before
            if stop < len(ends):
                yield pa.Table.from_batches(held).combine_chunks()
                held, size = [], 0
            at = stop
    if held:
        yield pa.Table.from_batches(held).combine_chunks()
