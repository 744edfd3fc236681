"""Packed token sequences against the tokenizer's own library and the least possible number of sequences."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tillroll.llm.best_fit import pack
from tillroll.llm.token_sequences import document_sequences, packed_sequences


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@settings(deadline=None)
@given(st.lists(st.integers(1, 50)), st.integers(50, 60))
def test_bins_hold_every_document_without_gaps(lengths, capacity):
    bins, offsets, fills = pack(lengths, capacity)
    held = defaultdict(list)
    for length, number, offset in zip(lengths, bins.tolist(), offsets.tolist()):
        held[number].append((offset, length))
    assert sorted(held) == list(range(len(fills)))
    for number, documents in held.items():
        documents.sort()
        assert [o for o, _ in documents] == [0, *np.cumsum([n for _, n in documents])[:-1].tolist()]
        assert sum(n for _, n in documents) == fills[number] <= capacity


def test_swaps_reach_the_least_number_of_bins():
    lengths = np.random.default_rng(3).integers(1, 400, 2000)
    assert len(pack(lengths, 1000)[2]) == -(-lengths.sum() // 1000)
    # Longest first leaves three bins: 5+4, 3+3+3 and 2.  Trading 4 for 3 makes room for the last.
    assert len(pack([5, 4, 3, 3, 2, 3], 10)[2]) == 2


def check(spark, tokenizer, documents, result, length=2048) -> int:
    """All ids in place, and the number of sequences used; documents are (id, text)."""
    plain = Tokenizer.from_file(tokenizer)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in result.collect():
        assert len(r["ids"]) == r["length"] <= length
        pieces[r["doc_id"]].append((r["piece"], r["start"], r["ids"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for doc_id, text in documents:
        own, ids = sorted(pieces.pop(doc_id)), plain.encode(text or "", add_special_tokens=False).ids + [0]
        assert [i for _, _, part in own for i in part] == ids
        assert len(own) == -(-len(ids) // length)
        assert all(len(part) == length for _, _, part in own[1:])
        assert [s for _, s, _ in own] == [0, *np.cumsum([len(part) for _, _, part in own])[:-1].tolist()]
    assert not pieces
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [0, *np.cumsum([n for _, n in parts])[:-1].tolist()]
        assert sum(n for _, n in parts) <= length
    return len(sequences)


def test_odd_texts(spark, tokenizer):
    texts = ["", None, " ", "a  b\n\n", "<|endoftext|> and on", " " * 30_000 + "x", "é中 ok" * 3000, "it's 12'll", "ab " * 9000]
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(3)
    check(spark, tokenizer, list(enumerate(texts)), packed_sequences(documents, tokenizer))
    assert packed_sequences(documents.limit(0), tokenizer).count() == 0


def test_repeated_rows_and_null_ids_are_packed_each(spark, tokenizer):
    documents = spark.createDataFrame([(1, "same"), (1, "same"), (None, "same")], "doc_id long, text string")
    rows = packed_sequences(documents, tokenizer).collect()
    assert len(rows) == 3
    assert len({(r["sequence_id"], r["offset"]) for r in rows}) == 3


def test_corpus_fills_its_sequences(spark, data_dir, tokenizer):
    folder = str(data_dir / "sf0.01")
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    rows = documents.collect()
    spread = packed_sequences(documents.repartition(8), tokenizer)
    used = check(spark, tokenizer, rows, spread)
    ids = sum(r["length"] for r in document_sequences(spark, folder).collect())
    assert used <= -(-ids // 2048) + 1
