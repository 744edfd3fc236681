"""Encoded texts against the SentencePiece library, and back to the same texts."""

import heapq
import os
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

from tillroll.llm.pieces import Pieces, decoded, encode_texts, encode_words, read_pieces

SCHEMA = "doc_id long, text string, ids int, word string"
MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class PlainEncoder:
    """Encodes a single word without tables, by the same rules as ``encode_words``."""

    def __init__(self, pieces: Pieces) -> None:
        self.pieces = pieces
        self.known = {t: i for i, t in enumerate(pieces.text) if t}

    def encode(self, word: str) -> list[int]:
        parts = self._merged(word) if self.pieces.merges else self._cheapest(word)
        return [i for p in parts for i in ([self.known[p]] if p in self.known else [self.pieces.bytes_from + b for b in p.encode()])]

    def _merged(self, word: str) -> list[str]:
        size = len(word)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))  # next and previous begin of a part
        queue: list[tuple[float, int, int, int]] = []

        def offer(a: int) -> None:
            if a >= 0 and after[a] < size:
                middle = after[a]
                if (i := self.known.get(word[a : after[middle]])) is not None:
                    heapq.heappush(queue, (-self.pieces.score[i], a, middle, after[middle]))

        for a in range(size - 1):
            offer(a)
        while queue:
            _, a, middle, end = heapq.heappop(queue)
            if after[a] != middle or after[middle] != end:
                continue
            after[a], after[middle] = end, -1
            if end < size:
                before[end] = a
            offer(a)
            offer(before[a])
        parts, a = [], 0
        while a < size:
            parts.append(word[a : after[a]])
            a = after[a]
        return parts

    def _cheapest(self, word: str) -> list[str]:
        longest = max(map(len, self.known))
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            options = [(best[a][0] - self.pieces.score[i], a) for a in range(max(0, end - longest), end)
                       if (i := self.known.get(word[a:end])) is not None]
            if word[end - 1] not in self.known:
                options.append((best[end - 1][0] + 1e12, end - 1))
            best.append(min(options))
        parts, end = [], len(word)
        while end:
            parts.append(word[best[end][1] : end])
            end = best[end][1]
        return parts[::-1]


@pytest.fixture(scope="module")
def pieces():
    return read_pieces(MODEL)


def made_up(seed, n):
    draw = random.Random(seed)
    syllables = "the ing tion er on an re é eau ü sch ión ñ 12 7 . , - ( ) _ ' \" / the they there import self return".split()
    seps = [" ", " ", " ", " ", "  ", "    ", "\n", "\n\n", "\t", " "]
    return ["".join("".join(draw.choices(syllables, k=draw.randint(1, 4))) + draw.choice(seps) for _ in range(draw.randint(1, 120)))
            for _ in range(n)]


def test_same_ids_as_the_library_and_back(spark, pieces):
    texts = [None, "", " ", "a", "  x", "x  ", "中文 😀 \x00 é", "word " * 30_000, "ab" * 50_000, "=" * 70 + " " * 70 + "x", *made_up(1, 150)]
    rows = spark.createDataFrame([(i, t, 1, "") for i, t in enumerate(texts)], SCHEMA)
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    for more in ({}, {"most_common": 20}):
        got = encode_texts(rows, pieces, **more).select("doc_id", "ids", decoded(F.col("ids"), pieces).alias("text")).collect()
        assert len(got) == len(texts)
        for row in got:
            text = texts[row["doc_id"]] or ""
            assert row["text"] == text
            assert row["ids"] == library.encode(text)


def test_long_words_go_through_the_tables(spark, pieces):
    draw = random.Random(2)
    words = ["".join(draw.choices(["the", "ing", "tion", "a", "é", "中"], k=n)) for n in (1, 20, 61, 100, 3000, *range(70, 110))]
    got = {r["word"]: r["ids"] for r in encode_words(spark.createDataFrame([(w,) for w in words], "word string"), pieces).collect()}
    plain = PlainEncoder(pieces)
    assert got == {w: plain.encode(w) for w in words}


def test_rare_words_of_texts_go_through_the_tables(spark, pieces, capsys):
    rows = spark.createDataFrame([(i, t, 1, "") for i, t in enumerate(made_up(3, 5))], SCHEMA)
    encode_texts(rows, pieces, most_common=1).explain()
    assert "[piece#" in capsys.readouterr().out  # the join of substrings and pieces


def test_best_path_of_a_unigram_model(spark):
    text = ["", *[chr(97 + i) for i in range(3)], "ab", "bc", "abc", "ca"] + [""] * 256
    pieces = Pieces(text, [0, -3.0, -3.1, -3.2, -4.0, -3.5, -7.4, -9.0] + [0] * 256, 8, merges=False)
    draw = random.Random(1)
    words = sorted({"".join(draw.choices("abcd", k=draw.randint(1, 9))) for _ in range(200)})
    got = {r["word"]: r["ids"] for r in encode_words(spark.createDataFrame([(w,) for w in words], "word string"), pieces).collect()}
    plain = PlainEncoder(pieces)

    def score(ids):
        return sum(pieces.score[i] if i < 8 else -1e12 for i in ids)

    def best(word):
        if not word:
            return 0.0
        return max([pieces.score[i] + best(word[len(t):]) for i, t in enumerate(text) if t and word.startswith(t)]
                   or [-1e12 + best(word[1:])])

    assert set(got) == set(words)
    for word in words:
        assert score(got[word]) == pytest.approx(best(word)) == pytest.approx(score(plain.encode(word)))
        assert "".join(text[i] if i < 8 else chr(i - 8) for i in got[word]) == word


def test_no_rows(spark, pieces):
    assert encode_texts(spark.createDataFrame([], SCHEMA), pieces).collect() == []
