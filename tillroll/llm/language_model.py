"""Katz backoff language model: learn from a corpus, score every text of it.

A word after its predecessor has the discounted share of that pair among all pairs
that begin alike, if the pair was seen; otherwise the model backs off to the
word alone, weighted so that all chances after a predecessor add up to one.  The
same rule leads from single words to unknown ones.  Discounts follow Good-Turing.

Counting word pairs means moving nearly as many pairs as the corpus has words.  So
texts are gathered into chunks of some megabytes.  A chunk sends its distinct pairs
as packed arrays of 64-bit fingerprints, one for each part of the count table, and
gets the totals back in the same order.  Every step moves data in proportion to the
corpus, and no task holds more than a chunk or a part of the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.packing import pack, unpack
from tillroll.llm.words import mixed, text_buffer, word_hashes
from tillroll.session import stored

BEGIN, END = mixed(np.array([1, 2], np.uint64))
_PAIR = np.uint64(0xD6E8FEB86659FD93)
#: Counts above this are taken as they are, but for ``RESERVE``: no word is ever certain.
RELIABLE = 5
RESERVE = 0.01


class Discounts(NamedTuple):
    """What is left of counts 1 to ``RELIABLE``, for single words and for pairs, and the size of the corpus."""

    words: np.ndarray
    pairs: np.ndarray
    tokens: int
    distinct: int
    texts: int
    unknown: float


def good_turing(times: np.ndarray) -> np.ndarray:
    """Discounted counts 0 to ``RELIABLE`` from ``times``, where times[r] things were seen r times.

    Where the estimate makes no sense, as for small or odd corpora, half a count is taken off instead.
    """
    counts = np.arange(RELIABLE + 1, dtype=float)
    out = np.maximum(counts - 0.5, 0)
    if times[1]:
        common = (RELIABLE + 1) * times[RELIABLE + 1] / times[1]
        for r in range(1, RELIABLE + 1):
            if times[r] and common < 1:
                left = ((r + 1) * times[r + 1] / times[r] - r * common) / (1 - common)
                if out[r - 1] < left < r:
                    out[r] = left
    return out


def _discounted(counts: np.ndarray, table: np.ndarray) -> np.ndarray:
    return np.where(counts > RELIABLE, counts - RESERVE, table[np.minimum(counts, RELIABLE)])


def _chunks(documents: DataFrame, held_out: Column, id_col: str, text_col: str, chunk_bytes: int) -> DataFrame:
    """Texts gathered in the order they are read: one row for about ``chunk_bytes`` of them."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 16
        held: list[tuple] = []
        size = 0

        def full() -> pa.RecordBatch:
            ids, marks, ends, texts = (np.concatenate(x) for x in zip(*held))
            return pa.RecordBatch.from_pydict({
                "chunk": [number], "ids": [ids], "held_out": [marks.tolist()], "sizes": [ends],
                "texts": [zstandard.compress(texts.tobytes(), 3)]}, schema)

        schema = pa.schema([("chunk", pa.int64()), ("ids", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_())),
                            ("sizes", pa.list_(pa.int64())), ("texts", pa.binary())])
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                data, offsets = text_buffer(part.column(2))
                held.append((part.column(0).to_numpy(zero_copy_only=False), part.column(1).to_numpy(zero_copy_only=False),
                             np.diff(offsets), data[offsets[0] : offsets[-1]].copy()))
                size += len(held[-1][3])
                if size >= chunk_bytes:
                    yield full()
                    number, held, size = number + 1, [], 0
        if held:
            yield full()

    return documents.select(F.col(id_col).cast("long"), held_out, F.col(text_col)).mapInArrow(
        gather, "chunk long, ids array<long>, held_out array<boolean>, sizes array<long>, texts binary")


class _Tokens:
    """All tokens of a chunk: words and one end per text, each with its predecessor."""

    def __init__(self, sizes: np.ndarray, texts: bytes) -> None:
        data = np.frombuffer(zstandard.decompress(texts), np.uint8) if len(texts) else np.empty(0, np.uint8)
        words, begins = word_hashes(data, np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64))
        self.lengths = np.diff(begins) + 1
        ends = np.cumsum(self.lengths) - 1
        self.text = np.repeat(np.arange(len(sizes)), self.lengths)
        self.token = np.full(int(self.lengths.sum()), END)
        inner = np.ones(len(self.token), bool)
        inner[ends] = False
        self.token[inner] = words
        self.before = np.concatenate([[BEGIN], self.token[:-1]]).astype(np.uint64)
        self.before[ends[:-1] + 1] = BEGIN
        self.pair = mixed(self.before * _PAIR + self.token)


def _parts(keys: np.ndarray, parts: int) -> np.ndarray:
    """Where each part of the table begins among sorted keys, with the end last."""
    edges = np.arange(1, parts, dtype=np.uint64) * np.uint64(2**64 // parts) if parts > 1 else np.empty(0, np.uint64)
    return np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]])


def _counts(chunks: DataFrame, parts: int) -> DataFrame:
    """(level, part, chunk, keys, counts): distinct words (0) and pairs (1) with their counts in training texts."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                tokens = _Tokens(np.asarray(row.sizes), row.texts)
                learn = ~np.asarray(row.held_out, bool)[tokens.text]
                for level, keys in enumerate((tokens.token, tokens.pair)):
                    keys, place = np.unique(keys, return_inverse=True)
                    counts = np.bincount(place[learn], minlength=len(keys)).astype(np.uint32)
                    cut = _parts(keys, parts)
                    yield pd.DataFrame([(level, p, row.chunk, pack(keys[a:b]), pack(counts[a:b]))
                                        for p, (a, b) in enumerate(zip(cut[:-1], cut[1:])) if a < b],
                                       columns=["level", "part", "chunk", "keys", "counts"])

    return chunks.mapInPandas(count, "level int, part int, chunk long, keys binary, counts binary")


def _totals(counts: DataFrame) -> DataFrame:
    """Totals for each piece in its order, marked once per key for the chunk that is to sum it up.

    The row with a null chunk has how many keys were seen 0, 1, 2 ... times, then all keys and their total.
    """

    def add(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("chunk")
        keys, counts = [unpack(k) for k in frame["keys"]], [unpack(c) for c in frame["counts"]]
        ends = np.cumsum([len(k) for k in keys])[:-1]
        _, first, place = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        total = np.bincount(place, np.concatenate(counts)).astype(np.int64)
        own = np.zeros(len(place), bool)
        own[first] = True
        back = np.split(total[place] * 2 + own, ends)
        seen = total[total > 0]
        times = [*np.bincount(np.minimum(seen, RELIABLE + 2), minlength=RELIABLE + 3)[: RELIABLE + 2].tolist(), len(seen), int(seen.sum())]
        return pd.DataFrame({"level": key[0], "part": key[1], "chunk": [*frame["chunk"], None],
                             "totals": [*map(pack, back), None], "times": [*[None] * len(back), times]}).astype({"chunk": "Int64"})

    return counts.groupBy("level", "part").applyInPandas(add, "level int, part int, chunk long, totals binary, times array<long>")


def _discounts(totals: DataFrame, texts: int) -> Discounts:
    rows = totals.where("chunk is null").groupBy("level").agg(
        F.array(*(F.sum(F.col("times")[i]) for i in range(RELIABLE + 4))).alias("times")).collect()
    times = {r["level"]: np.array(r["times"]) for r in rows}
    words, pairs = (times.get(level, np.zeros(RELIABLE + 4, int)) for level in (0, 1))
    tables = [good_turing(t) for t in (words, pairs)]
    # What the discounts took from known words is left for unknown ones.
    taken = sum((r - tables[0][r]) * words[r] for r in range(1, RELIABLE + 1)) + RESERVE * (words[-2] - words[1:-2].sum() + words[RELIABLE + 1])
    return Discounts(*tables, int(words[-1]), int(words[-2]), texts, taken / words[-1] if words[-1] else 1.0)


_SCORED = ("part int, texts array<struct<place:long,id:long,held_out:boolean,n_tokens:long,n_known:long,base_score:double,score:double>>, "
           "before binary, taken binary, lower binary, place binary, waits binary")


def _scored(chunks: DataFrame, totals: DataFrame, known: Discounts, parts: int) -> DataFrame:
    """Scores of the texts but for backoff weights, and what each chunk adds to those weights or waits for."""

    def score(chunk: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        row = next(chunk.itertuples())
        tokens = _Tokens(np.asarray(row.sizes), row.texts)
        total, place, own = [], [], None
        for level, keys in enumerate((tokens.token, tokens.pair)):
            mine = answers[answers["level"] == level].sort_values("part")
            found = np.concatenate([unpack(t) for t in mine["totals"]])
            total.append(found >> 1)
            own = found % 2 == 1
            place.append(np.unique(keys, return_index=True, return_inverse=True)[1:])
        word = place[0][1]
        count = total[0][word]
        single = np.where(total[0] > 0, _discounted(total[0], known.words) / max(1, known.tokens), known.unknown)[word]
        base = np.log10((count + 0.1) / (known.tokens + 0.1 * (known.distinct + 1)))
        # A text's first word follows the begin, any other one the token before it.
        begins = tokens.before == BEGIN
        history = np.where(begins, known.texts, np.concatenate([[0], count[:-1]]))
        first, pair = place[1]
        seen = total[1] > 0
        share = _discounted(total[1], known.pairs) / np.maximum(1, history[first])
        chance = np.where(seen[pair], share[pair], single)

        def by_text(values: np.ndarray) -> np.ndarray:
            return np.bincount(tokens.text, values, len(tokens.lengths))

        n = len(tokens.lengths)
        places = (int(row.chunk) << 24) + np.arange(n)
        held = np.asarray(row.held_out, bool)
        texts = list(zip(places.tolist(), np.asarray(row.ids).tolist(), held.tolist(), tokens.lengths.tolist(),
                         by_text(count > 0).astype(int).tolist(), by_text(base).tolist(), by_text(np.log10(chance)).tolist()))
        names = ("place", "id", "held_out", "n_tokens", "n_known", "base_score", "score")
        out = [(-1, [dict(zip(names, t)) for t in texts[at : at + 1000]], *[None] * 5) for at in range(0, n, 1000)]
        mine = first[own & seen]
        before, at = np.unique(tokens.before[mine], return_inverse=True)
        taken, lower = np.bincount(at, share[own & seen], len(before)), np.bincount(at, single[mine], len(before))
        waits = np.flatnonzero(~seen[pair] & (history > 0))
        waits = waits[np.argsort(tokens.before[waits], kind="stable")]
        wanted, waiting = tokens.before[waits], places[tokens.text[waits]]
        sums, asks = _parts(before, parts), _parts(wanted, parts)
        for part in range(parts):
            mine, theirs = slice(sums[part], sums[part + 1]), slice(asks[part], asks[part + 1])
            if len(before[mine]) or len(wanted[theirs]):
                out.append((part, None, *map(pack, (before[mine], taken[mine], lower[mine], waiting[theirs], wanted[theirs]))))
        return pd.DataFrame(out, columns=["part", "texts", "before", "taken", "lower", "place", "waits"])

    return chunks.groupBy("chunk").cogroup(totals.where("chunk is not null").groupBy("chunk")).applyInPandas(score, _SCORED)


def _backoff(scored: DataFrame) -> DataFrame:
    """(place, added): for each waiting text the logarithms of its backoff weights."""

    def weigh(frame: pd.DataFrame) -> pd.DataFrame:
        before, taken, lower = (np.concatenate([unpack(x) for x in frame[c]]) for c in ("before", "taken", "lower"))
        before, at = np.unique(before, return_inverse=True)
        left, rest = (1 - np.bincount(at, x, len(before)) for x in (taken, lower))
        weight = np.log10(np.maximum(left, 1e-12) / np.maximum(rest, 1e-12))
        place, waits = (np.concatenate([unpack(x) for x in frame[c]]) for c in ("place", "waits"))
        place, at = np.unique(place, return_inverse=True)
        return pd.DataFrame({"place": place, "added": np.bincount(at, weight[np.searchsorted(before, waits)], len(place))})

    return scored.where("part >= 0").groupBy("part").applyInPandas(weigh, "place long, added double").groupBy("place").agg(
        F.sum("added").alias("added"))


def score_texts(documents: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text",
                chunk_bytes: int = 16 << 20) -> DataFrame:
    """One row per document: id, held_out, tokens, known tokens, training tokens, and log10 chances of the text.

    Tokens are words (runs without blanks, A-Z lower-cased) and one end per text; null is empty.  The
    model learns from texts where ``held_out`` is false and scores all.  ``base_score`` takes words alone with
    a tenth added to each count, ``score`` is the backoff model's.  Repeated rows each count and are each
    scored; other columns are ignored.  Ids must be whole numbers.
    """
    chunks = _chunks(documents, held_out, id_col, text_col, chunk_bytes).transform(stored)
    size = chunks.agg(F.count("*"), F.sum(F.size(F.filter("held_out", lambda h: ~h)))).first()
    parts = max(1, size[0])
    totals = _totals(_counts(chunks, parts)).transform(stored)
    known = _discounts(totals, size[1] or 0)
    # Not kept: its two uses share what was shuffled, and a copy would cost half the size of the corpus.
    scored = _scored(chunks, totals, known, parts)
    texts = scored.where("part < 0").select(F.inline("texts")).join(_backoff(scored), "place", "left")
    return texts.select(F.col("id").alias(id_col), "held_out", "n_tokens", "n_known", F.lit(known.tokens).cast("long").alias("train_tokens"),
                        "base_score", (F.col("score") + F.coalesce("added", F.lit(0.0))).alias("score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; a tenth of them, by a checksum of the id, is held out from learning."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return score_texts(documents, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0)
