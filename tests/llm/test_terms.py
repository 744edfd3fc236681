"""Terms as sorted pointers, against Python's own regular expressions and sorting."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tillroll.llm.terms import LETTERS, LETTERS_AND_DIGITS, find_terms, sort_terms, term_texts, text_chunks

PATTERNS = [(LETTERS, r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"), (LETTERS_AND_DIGITS, r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")]
LOWER = {i: i + 32 for i in range(65, 91)}


def plain_terms(text: str | None, pattern: str) -> list[str]:
    return re.findall(pattern, (text or "").translate(LOWER))


@pytest.mark.parametrize(("letters", "pattern"), PATTERNS)
@given(st.lists(st.none() | st.text(st.sampled_from("abAB é中1-\x00 \n"), max_size=40)))
def test_terms_are_found_and_sorted(letters, pattern, texts):
    terms = find_terms(pa.array(texts, pa.string()), letters)
    expected = [(row, t) for row, text in enumerate(texts) for t in plain_terms(text, pattern)]
    assert list(zip(terms.row.tolist(), term_texts(terms, np.arange(len(terms.row))).to_pylist())) == expected
    order, fresh = sort_terms(terms)
    found = term_texts(terms, order).to_pylist()
    assert list(zip(found, terms.row[order].tolist())) == sorted(((t, row) for row, t in expected), key=lambda x: (x[0].encode(), x[1]))
    starts = np.flatnonzero(fresh)
    assert dict(zip([found[i] for i in starts], np.diff(starts, append=len(found)).tolist())) == Counter(found)


def test_long_equal_terms_are_told_apart_at_their_ends():
    texts = ["x" * 50_000 + "a", "x" * 50_000, "x" * 50_000 + "a"]
    order, fresh = sort_terms(find_terms(pa.array(texts), LETTERS))
    assert order.tolist() == [1, 0, 2]
    assert fresh.tolist() == [True, True, False]


def test_chunks_keep_every_row_and_their_bounds():
    texts = ["a" * size for size in (10, 5000, 0, 3, 900, 900, 900)] + [None] * 20
    batches = [pa.record_batch({"text": pa.array(texts[i : i + 6], pa.string())}) for i in range(0, len(texts), 6)]
    chunks = list(text_chunks(batches, most=2000))
    assert [t for c in chunks for t in c["text"].to_pylist()] == texts
    assert all(len(c) == 1 or sum(256 + len(t or "") for t in c["text"].to_pylist()) <= 2000 for c in chunks)
    assert list(text_chunks([])) == []
