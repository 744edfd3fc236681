"""The backoff model against a plain version that keeps every count in dictionaries."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm.language_model import RELIABLE, RESERVE, good_turing, score_texts
from tillroll.llm.packing import pack, unpack

SCHEMA = "doc_id long, text string, place int, score string"


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c < "\x80" else c for c in text or "")) + [None]


class Plain:
    def __init__(self, texts):
        self.words, self.pairs, self.before = Counter(), Counter(), Counter()
        for text in map(tokens, texts):
            self.words.update(text)
            self.pairs.update(zip([0, *text], text))
            self.before.update([0, *text[:-1]])
        self.total = sum(self.words.values())
        self.left = {id(c): good_turing(np.array([sum(v == r for v in c.values()) for r in range(RELIABLE + 2)]))
                     for c in (self.words, self.pairs)}

    def _less(self, counts, key):
        c = counts[key]
        return c - RESERVE if c > RELIABLE else self.left[id(counts)][c]

    def single(self, word):
        if word in self.words:
            return self._less(self.words, word) / self.total
        return 1 - sum(self._less(self.words, w) for w in self.words) / self.total if self.total else 1.0

    def chance(self, before, word):
        if (before, word) in self.pairs:
            return self._less(self.pairs, (before, word)) / self.before[before]
        if before not in self.before:
            return self.single(word)
        after = [w for b, w in self.pairs if b == before]
        left = 1 - sum(self._less(self.pairs, (before, w)) for w in after) / self.before[before]
        return self.single(word) * left / (1 - sum(map(self.single, after)))

    def scores(self, text):
        text = tokens(text)
        base = sum(math.log10((self.words[w] + 0.1) / (self.total + 0.1 * (len(self.words) + 1))) for w in text)
        return len(text), sum(w in self.words for w in text), self.total, base, sum(
            math.log10(self.chance(b, w)) for b, w in zip([0, *text[:-1]], text))


def run(spark, texts, **more):
    rows = spark.createDataFrame([(i, t, 1, "x") for i, t in texts], SCHEMA).repartition(3)
    return score_texts(rows, F.col("doc_id") % 5 == 0, **more).collect()


@pytest.mark.parametrize("chunk_bytes", [1 << 20, 300])
def test_equals_the_plain_model(spark, chunk_bytes):
    draw = np.random.default_rng(4)
    vocabulary = [f"w{i}" for i in range(80)] + ["Été", "The"]
    texts = [(i, " ".join(draw.choice(vocabulary, int(draw.integers(0, 40)), p=None if i % 3 else np.arange(82) / 3321)))
             for i in range(90)]
    texts += [(90, None), (91, " \n"), (92, "new words only here"), (95, "new words w1 only"), (100, "w1 " * 5000), (101, "w2 w3")]
    model = Plain([t for i, t in texts if i % 5])
    got = {r["doc_id"]: r for r in run(spark, texts, chunk_bytes=chunk_bytes)}
    assert len(got) == len(texts)
    for i, text in texts:
        want, row = model.scores(text), got[i]
        assert row["held_out"] == (i % 5 == 0)
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == want[:3]
        assert row["base_score"] == pytest.approx(want[3], rel=1e-9) and row["score"] == pytest.approx(want[4], rel=1e-7)


def test_chances_add_up_to_one():
    model = Plain(["a b a c", "a b b", "c a b", "d", None])
    for before in [0, "a", "b", "c", "d"]:
        assert sum(model.chance(before, w) for w in [*model.words, "unseen"]) == pytest.approx(1)


def test_repeated_no_and_only_held_out_rows(spark):
    assert run(spark, []) == []
    first, second = run(spark, [(1, "a b"), (1, "a b")])
    assert first["n_known"] == 3 and first["train_tokens"] == 6 and first["score"] == pytest.approx(second["score"])
    (alone,) = run(spark, [(5, "a b")])
    assert (alone["n_known"], alone["train_tokens"]) == (0, 0) and math.isfinite(alone["score"])


def test_packing():
    for values in (np.arange(5, dtype=np.uint64) * 7, np.array([3, 1], np.uint64), np.empty(0, np.uint64), np.array([0.5, -1]),
                   np.array([2**63, 2**64 - 1], np.uint64), np.array([7], np.uint32)):
        back = unpack(pack(values))
        assert back.dtype == values.dtype and back.tolist() == values.tolist()
