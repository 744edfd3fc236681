"""Encode whole texts into SentencePiece ids, and decode them.

Texts are cut into words that no piece reaches across.  Each different word is
encoded once, as a lattice in tables: its substrings up to the longest piece are
exploded and joined to the piece table, which leaves the edges of the lattice.
They are grouped again and folded: for a unigram model to the best path by the sum
of scores (Viterbi), for a byte-pair model to the path that its merges take.

Groups of texts ask for the words they hold, and the ids go back to them.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.sampling import bounded_sample

BLANK = "▁"
#: Digits, signs and control characters: ASCII but for letters and blanks, and the blocks of punctuation and symbols.
SIGNS = r"\x00-\x09\x0b-\x1f!-@\[-`{-\u00bf\u2000-\u2bff\u3000-\u303f"
#: Letters stand apart from signs; blanks go with what is behind them; a line end stands alone.
WORD = re.compile(rf" *[^ \n{SIGNS}]+| *[{SIGNS}]+| +|\n")
#: Characters of a word in which the pieces of one row of its lattice begin.
WINDOW = 64
#: So few words are faster folded one by one than all at once: what is left of a table are its longest words.
FEW = 24


class Pieces(NamedTuple):
    """The piece table: text (with plain blanks) and score by id, and the ids of the 256 bytes."""

    text: list[str]
    score: list[float]
    bytes_from: int
    merges: bool


def read_pieces(path: str, merges: bool = True) -> Pieces:
    """Read a SentencePiece model file with byte fallback; ``merges`` tells a byte-pair from a unigram model."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    text = ["" if model.is_control(i) or model.is_unknown(i) or model.is_byte(i) else model.id_to_piece(i).replace(BLANK, " ") for i in ids]
    if any(t and WORD.fullmatch(t) is None for t in text):
        raise ValueError("the model has pieces that reach over several words")
    return Pieces(text, [model.get_score(i) for i in ids], next(i for i in ids if model.is_byte(i)), merges)


def _edges(words: DataFrame, pieces: Pieces) -> DataFrame:
    """(share, number, begin, id): every place where a piece of two or more characters fits a word (share, number, word)."""
    table = words.sparkSession.createDataFrame([(t, i) for i, t in enumerate(pieces.text) if len(t) > 1], "piece string, id int")
    longest, size = max(map(len, pieces.text)), F.length("word")
    # Windows keep the rows of long words short.
    spans = words.where(size > 1).select("share", "number", "word", F.explode(F.sequence(F.lit(0), size - 2, F.lit(WINDOW))).alias("at"))
    spans = spans.select("share", "number", "at", F.substring("word", F.col("at") + 1, F.lit(WINDOW + longest - 1)).alias("window"))
    size = F.length("window")
    spans = spans.select("*", F.explode(F.sequence(F.lit(0), F.least(size - 2, F.lit(WINDOW - 1)))).alias("begin"))
    spans = spans.select("*", F.explode(F.sequence(F.lit(2), F.least(size - F.col("begin"), F.lit(longest)))).alias("length"))
    spans = spans.select("share", "number", (F.col("at") + F.col("begin")).alias("begin"), F.expr("substring(window, begin + 1, length)").alias("part"))
    # Joined by a hash of the text, which is faster, and then compared.  The piece table has a fixed size.
    table = F.broadcast(table.withColumn("hash", F.xxhash64("piece")))
    return spans.withColumn("hash", F.xxhash64("part")).join(table, "hash").where("part = piece").select("share", "number", "begin", "id")


class _Paths:
    """Finds the paths through the lattices of many words at once.

    The words stand behind each other with one place between them.  Each step takes one edge of every word.
    """

    def __init__(self, pieces: Pieces) -> None:
        self.merges, self.bytes_from = pieces.merges, pieces.bytes_from
        self.size = np.array([len(t) for t in pieces.text])
        self.cost = -np.array(pieces.score, float)
        self.single = np.full(0x110000, -1, np.int32)
        for i, t in enumerate(pieces.text):
            if len(t) == 1:
                self.single[ord(t)] = i

    def ids(self, words: list[str], number: np.ndarray, begin: np.ndarray, piece: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each word, and all ids."""
        chars = np.frombuffer("".join([w + "\0" for w in words]).encode("utf-32-le"), np.uint32)
        bounds = np.cumsum([0, *(len(w) + 1 for w in words)])
        fold = self._merged if self.merges else self._cheapest
        cut, ids = fold(self.single[chars], bounds, number, bounds[number] + begin, piece)
        cut[bounds[1:] - 1] = False
        at = np.flatnonzero(cut)
        ids, sizes = ids[at], np.ones(len(at), int)
        unknown = ids < 0
        spelt = [chr(c).encode() for c in chars[at[unknown]]]
        sizes[unknown] = [len(s) for s in spelt]
        ids, unknown = np.repeat(ids, sizes), np.repeat(unknown, sizes)
        ids[unknown] = np.frombuffer(b"".join(spelt), np.uint8).astype(np.int32) + self.bytes_from
        return np.diff(np.concatenate([[0], np.cumsum(sizes)])[np.searchsorted(at, bounds)]), ids

    def _merged(self, ids: np.ndarray, bounds: np.ndarray, number: np.ndarray, begin: np.ndarray, piece: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cuts left by byte-pair merges, the best possible one first, of equal ones the leftmost.

        The edges are taken in that order.  Only a merge beside the part made last can come before edges already passed.
        """
        order = np.lexsort((begin, self.cost[piece], number))
        begin, piece = begin[order], piece[order]
        end = begin + self.size[piece]
        cut, after, before = np.ones(len(ids), bool), np.arange(1, len(ids) + 2), np.arange(-1, len(ids))
        longest = self.size.max()
        edge = np.full((len(ids), longest + 1), len(order), np.int32)  # by begin and length; 0 is no length
        edge[begin, end - begin] = np.arange(len(order))
        now, last = np.searchsorted(number[order], np.arange(len(bounds) - 1)), np.searchsorted(number[order], np.arange(len(bounds) - 1), "right")
        following = now + 1
        while True:
            going = now < last
            if not going.all():
                now, following, last = now[going], following[going], last[going]
            if len(now) < FEW:
                break
            a, b = begin[now], end[now]
            middle = after[a]
            fits = np.flatnonzero(cut[a] & (after[middle] == b))
            a, b = a[fits], b[fits]
            cut[middle[fits]] = False
            after[a], before[b], ids[a] = b, a, piece[now[fits]]
            left, right = b - before[a], after[b] - a
            beside = np.minimum(edge[before[a], np.where(left > longest, 0, left)], edge[a, np.where(right > longest, 0, right)])
            now = following.copy()
            now[fits] = np.minimum(beside, following[fits])
            following += now == following
        parts = [memoryview(p) for p in (begin, end, piece, cut, after, before, ids, edge)]
        for bounds_of_edges in zip(now.tolist(), following.tolist(), last.tolist()):
            self._merge_on(*bounds_of_edges, int(longest), *parts)
        return cut, ids

    @staticmethod
    def _merge_on(now: int, following: int, last: int, longest: int, begin: memoryview, end: memoryview, piece: memoryview,
                  cut: memoryview, after: memoryview, before: memoryview, ids: memoryview, edge: memoryview) -> None:
        """Goes on with the merges of one word in the same way."""
        while now < last:
            a, b = begin[now], end[now]
            middle, taken = after[a], now
            now = following
            if cut[a] and after[middle] == b:
                cut[middle] = False
                after[a], before[b], ids[a] = b, a, piece[taken]
                left, right = b - before[a], after[b] - a
                now = min(now, edge[before[a], 0 if left > longest else left], edge[a, 0 if right > longest else right])
            following += now == following

    @staticmethod
    def _steps(number: np.ndarray, *order: np.ndarray) -> Iterator[np.ndarray]:
        """The first edges of all words, then the second ones, and so on."""
        edges = np.lexsort((*order[::-1], number))
        number = number[edges]
        place = np.arange(len(edges)) - np.searchsorted(number, number)
        return iter(np.split(edges[np.argsort(place, kind="stable")], np.cumsum(np.bincount(place))[:-1]))

    def _cheapest(self, ids: np.ndarray, bounds: np.ndarray, number: np.ndarray, begin: np.ndarray, piece: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cuts of the path with the lowest sum of costs (Viterbi), from the best paths to all earlier places."""
        chars = np.delete(np.arange(len(ids)), bounds[1:] - 1)
        number = np.concatenate([number, np.searchsorted(bounds, chars, "right") - 1])
        begin, piece = np.concatenate([begin, chars]), np.concatenate([piece, ids[chars]])
        cost, end = np.where(piece < 0, 1e12, self.cost[piece]), begin + np.where(piece < 0, 1, self.size[piece])
        best, last = np.full(len(ids), np.inf), np.zeros(len(ids), int)
        best[bounds[:-1]] = 0
        for step in self._steps(number, end, begin, cost):
            new = best[begin[step]] + cost[step]
            step = step[new < best[end[step]]]
            best[end[step]], last[end[step]] = best[begin[step]] + cost[step], step
        cut, at, start = np.zeros(len(ids), bool), bounds[1:] - 1, bounds[:-1]
        while len(at):
            at, start = at[at > start], start[at > start]
            edge = last[at]
            at = begin[edge]
            cut[at], ids[at] = True, piece[edge]
        return cut, ids


def _dealt(rows: DataFrame, key: str, keys: int) -> DataFrame:
    """Rows of a key together.  Many keys get a task each, so that tasks don't grow with the table."""
    usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(keys, key) if keys > usual else rows.repartition(key)


def _answers(asked: DataFrame, pieces: Pieces, shares: int) -> DataFrame:
    """(asker, words, ids) for rows (share, question): an asker's number and its words, joined by ``BLANK``, which no word holds.

    All questions for one word have the same share, so each different word is encoded once.
    """
    asked = _dealt(asked, "share", shares)
    words = asked.select("share", F.explode(F.expr(f"slice(split(question, '{BLANK}'), 2, 2147483647)")).alias("word")).distinct()
    words = words.withColumn("number", F.row_number().over(Window.partitionBy("share").orderBy("word")) - 1)
    edges = _edges(words, pieces)

    def answer(questions: pa.Table, edges: pa.Table) -> pa.Table:
        asked = [q.split(BLANK) for q in questions.column("question").to_pylist()]
        words = sorted({w for q in asked for w in q[1:]})
        sizes, ids = _Paths(pieces).ids(words, *(edges.column(c).to_numpy() for c in ("number", "begin", "id")))
        ends, place = np.cumsum(sizes), {w: i for i, w in enumerate(words)}
        out = []
        for _, *own in asked:
            at = np.array([place[w] for w in own])
            size = sizes[at]
            taken = np.repeat(ends[at] - np.cumsum(size), size) + np.arange(size.sum())
            out.append(zstandard.compress(np.concatenate([size, ids[taken]]).astype(np.int32).tobytes(), 1))
        return pa.table({"asker": pa.array([int(q[0]) for q in asked], pa.int32()), "words": [BLANK.join(q[1:]) for q in asked],
                         "ids": pa.array(out, pa.binary())})

    return asked.select(F.col("share").alias("asked"), "question").groupBy("asked").cogroup(edges.groupBy("share")).applyInArrow(answer, "asker int, words string, ids binary")


def _told(words: str, ids: bytes) -> Iterator[tuple[str, bytes]]:
    """The words of an answer, each with the bytes of its ids."""
    own, numbers = words.split(BLANK), zstandard.decompress(ids)
    ends = (np.cumsum(np.frombuffer(numbers, np.int32, len(own)), dtype=int) + len(own)) * 4
    return zip(own, map(numbers.__getitem__, map(slice, [len(own) * 4, *ends[:-1].tolist()], ends.tolist())))


def encode_words(words: DataFrame, pieces: Pieces, shares: int = 32) -> DataFrame:
    """(word, ids) for a table of distinct, non-empty words of any length."""
    asked = words.groupBy(F.expr(f"cast(crc32(word) % {shares} as int)").alias("share")).agg(
        F.concat_ws(BLANK, F.lit("0"), F.collect_list("word")).alias("question"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, ids in zip(batch.column("words").to_pylist(), batch.column("ids").to_pylist()):
                told = dict(_told(words, ids))
                yield pa.record_batch({"word": pa.array(told), "ids": pa.array([np.frombuffer(i, np.int32) for i in told.values()], pa.list_(pa.int32()))})

    return _answers(asked, pieces, shares).mapInArrow(rows, "word string, ids array<int>")


def _cut(text: str | None) -> list[str]:
    """Words of a text, with the blank that the model puts in front."""
    return WORD.findall(" " + text.replace(BLANK, " ")) if text else []


def encode_texts(documents: DataFrame, pieces: Pieces, id_col: str = "doc_id", text_col: str = "text",
                 most_sampled: int = 5000, most_common: int = 50_000, group_bytes: int = 16_000_000) -> DataFrame:
    """(id, ids) for each document, the same ids as the model's own encoder gives; empty for null and empty texts.

    Repeated rows stay repeated; other columns are ignored.  The ``most_common`` words of ``most_sampled`` documents
    are encoded first and sent to all tasks.  The texts are dealt to groups of about ``group_bytes``; a group asks once
    for each other word it holds.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    @F.arrow_udf("array<string>")
    def words(column: pa.Array) -> pa.Array:
        return pa.array([sorted(set(_cut(t.as_py()))) for t in column], pa.list_(pa.string()))

    sampled = bounded_sample(texts, "id", most_sampled).select(F.explode(words("text")).alias("word"))
    common = sampled.groupBy("word").count().orderBy(F.desc("count"), "word").limit(most_common).select("word")
    known = {r["word"]: np.array(r["ids"], np.int32).tobytes() for r in encode_words(common, pieces).toLocalIterator()}
    shared = documents.sparkSession.sparkContext.broadcast(known)
    groups = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // group_bytes + 1
    shares = 2 * groups

    @F.arrow_udf("binary")
    def packed(column: pa.Array) -> pa.Array:
        return pa.array([zstandard.compress((t.as_py() or "").encode(), 1) for t in column], pa.binary())

    # A text's group depends on the row alone, so it is the same whenever the texts are read.
    dealt = texts.select(F.expr(f"cast(pmod(xxhash64(id, text), {groups}) as int)").alias("asker"), "id", packed("text").alias("text"))
    dealt = _dealt(dealt, "asker", groups)

    def ask(group: pa.Table) -> pa.Table:
        own: set[str] = set()
        for text in group.column("text"):
            own.update(_cut(zstandard.decompress(text.as_py()).decode()))
        asker, questions = str(group.column("asker")[0]), {}
        for word in sorted(own - shared.value.keys()):
            questions.setdefault(zlib.crc32(word.encode()) % shares, [asker]).append(word)
        return pa.table({"share": pa.array(questions, pa.int32()), "question": pa.array(map(BLANK.join, questions.values()), pa.string())})

    def encode(group: pa.Table, answers: pa.Table) -> pa.Table:
        told = dict(shared.value)
        for words, ids in zip(answers.column("words"), answers.column("ids")):
            told.update(_told(words.as_py(), ids.as_py()))
        parts = []
        for part in group.select(["id", "text"]).to_batches(500):
            out = [b"".join(map(told.__getitem__, _cut(zstandard.decompress(t.as_py()).decode()))) for t in part.column("text")]
            ends = np.cumsum([0, *(len(o) // 4 for o in out)])
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(out), np.int32)))
            parts.append(pa.record_batch({id_col: part.column("id"), "ids": ids}))
        return pa.Table.from_batches(parts, pa.schema({id_col: group.schema.field("id").type, "ids": pa.list_(pa.int32())}))

    answers = _answers(dealt.groupBy("asker").applyInArrow(ask, "share int, question string"), pieces, shares)
    return dealt.groupBy("asker").cogroup(answers.groupBy("asker")).applyInArrow(
        encode, f"`{id_col}` {documents.schema[id_col].dataType.simpleString()}, ids array<int>")


def _decoder(pieces: Pieces) -> Callable[[pa.Scalar], str | None]:
    table = [t.encode() for t in pieces.text]
    table[pieces.bytes_from : pieces.bytes_from + 256] = [bytes([b]) for b in range(256)]

    def text(ids: pa.Scalar) -> str | None:
        if not ids.is_valid:
            return None
        return b"".join([table[i] for i in ids.values.to_numpy(zero_copy_only=False).tolist()]).decode("utf-8", "replace").removeprefix(" ")

    return text


def decoded(ids: Column, pieces: Pieces) -> Column:
    """The text of an array of ids; control ids are left out, bytes that are no UTF-8 become replacement marks."""
    decode = _decoder(pieces)

    @F.arrow_udf("string")
    def text(column: pa.Array) -> pa.Array:
        return pa.array(map(decode, column), pa.string())

    return text(ids)


def document_pieces(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Ids of every document, their number, and the number of characters that decoding them gives back."""
    pieces = read_pieces(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return with_decoded_length(encode_texts(spark.read.parquet(f"{folder}/documents.parquet"), pieces), pieces)


def with_decoded_length(encoded: DataFrame, pieces: Pieces) -> DataFrame:
    """Adds the number of ids and of the characters they decode to."""
    decode = _decoder(pieces)

    @F.arrow_udf("int")
    def characters(column: pa.Array) -> pa.Array:
        return pa.array((None if (text := decode(ids)) is None else len(text) for ids in column), pa.int32())

    return encoded.select("*", F.size("ids").alias("n_ids"), characters("ids").alias("decoded_chars"))
