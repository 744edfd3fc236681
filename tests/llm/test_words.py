"""Word hashes agree with splitting each text by a regular expression."""

import re

import numpy as np
import pyarrow as pa

from tillroll.llm import words


def test_same_words_same_hashes(monkeypatch):
    monkeypatch.setattr(words, "BLOCK", 16)
    texts = ["The cat the CAT", None, "", "  ", "é x\x0bthe\x1fcat cat", "the", "cat", "a" * 100 + " cat " + "b" * 50, "x\n\nthe\r"]
    data, offsets = words.text_buffer(pa.array(texts))
    hashes, begins = words.word_hashes(data, offsets)
    known = {}
    for i, text in enumerate(texts):
        cut = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c < "\x80" else c for c in text or ""))
        own = hashes[begins[i] : begins[i + 1]].tolist()
        assert len(own) == len(cut)
        for word, h in zip(cut, own):
            assert known.setdefault(word, h) == h
    assert len(set(known.values())) == len(known)


def test_slices_of_a_column_and_no_rows():
    column = pa.array(["one two", "three", "four five"])
    whole, _ = words.word_hashes(*words.text_buffer(column))
    part, begins = words.word_hashes(*words.text_buffer(column.slice(1, 1)))
    assert part.tolist() == whole[2:3].tolist() and begins.tolist() == [0, 1]
    assert len(words.word_hashes(*words.text_buffer(column.slice(0, 0)))[0]) == 0


def test_shingles():
    w = np.arange(1, 7, dtype=np.uint64)
    assert len(words.shingle_hashes(w, 3)) == 4 and len(words.shingle_hashes(w[:2], 3)) == 1
    assert len(words.shingle_hashes(w[:0], 3)) == 0
    assert words.shingle_hashes(w, 3)[1] == words.shingle_hashes(w[1:4], 3)[0]
