"""Language of whole texts by a small convolutional network over bytes.

A text is cut into windows of fixed length.  Filters of several widths slide over
each window; the strongest response of every filter feeds a softmax over the
languages.  Windows vote with their log-probabilities, weighted by how many letters
they hold.  Training runs in numpy on labelled texts; prediction reads each filter's
response from tables of byte pairs, for many windows at once.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.sampling import bounded_sample
from tillroll.llm.words import SPACE, by_rows, text_buffer

WINDOW = 256
WIDTHS = (2, 3, 4)
UNKNOWN = "und"

#: Symbols: 0 blank, 1-26 letters in either case, 27 other ASCII, then one for each byte of other characters.
SYMBOL = np.full(256, 27, np.int64)
SYMBOL[SPACE] = 0
SYMBOL[65:91] = SYMBOL[97:123] = np.arange(1, 27)
SYMBOL[128:] = np.arange(28, 156)
SYMBOL[0x80:0x9F] = SYMBOL[0xA0:0xBF]  # capital accented letters of Latin-1 as small ones
SYMBOLS = 156


class LanguageModel(NamedTuple):
    """``filters[i]``: (width, symbol, filter); ``weights``: (all filters, language)."""

    languages: tuple[str, ...]
    filters: tuple[np.ndarray, ...]
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray


def windows(text: np.ndarray) -> np.ndarray:
    """The symbols of a text as rows of ``WINDOW``, the last one filled up with blanks."""
    rows = -(-len(text) // WINDOW)
    out = np.zeros(rows * WINDOW, np.uint8)
    out[: len(text)] = SYMBOL[text]
    return out.reshape(rows, WINDOW)


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=1, keepdims=True))


def _responses(rows: np.ndarray, table: np.ndarray) -> np.ndarray:
    """(window, position, filter) of one width."""
    width, end = len(table), rows.shape[1] - len(table) + 1
    return sum(table[j][rows[:, j : j + end]] for j in range(width))


def fit_language(rows: np.ndarray, languages: list[str], each: int = 16, epochs: int = 12, batch: int = 64,
                 rate: float = 0.01, seed: int = 11) -> LanguageModel:
    """Train on windows and their languages by Adam; rare languages weigh as much as common ones."""
    names, label = np.unique(np.array(languages, object).astype(str), return_inverse=True)
    draw = np.random.default_rng(seed)
    params = [*(draw.normal(0, 0.3, (w, SYMBOLS, each)).astype(np.float32) for w in WIDTHS), np.zeros(each * len(WIDTHS), np.float32),
              draw.normal(0, 0.1, (each * len(WIDTHS), len(names))).astype(np.float32), np.zeros(len(names), np.float32)]
    first, second, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    share = np.bincount(label, minlength=len(names)) / max(1, len(label))
    for _ in range(epochs if len(names) > 1 else 0):
        order = draw.permutation(len(rows))
        for at in range(0, len(rows), batch):
            own = order[at : at + batch]
            some, want = rows[own].astype(np.int64), label[own]
            tables, (bias, weights, offset) = params[: len(WIDTHS)], params[len(WIDTHS) :]
            places, tops = [], []
            for table in tables:
                found = _responses(some, table)
                places.append(found.argmax(axis=1))
                tops.append(np.take_along_axis(found, places[-1][:, None], 1)[:, 0])
            pooled = np.concatenate(tops, axis=1) + bias
            hidden = np.maximum(pooled, 0)
            error = np.exp(_log_softmax(hidden @ weights + offset))
            error[np.arange(len(own)), want] -= 1
            error *= (1 / (share[want] * len(names) * len(own)))[:, None]
            back = (error @ weights.T) * (pooled > 0)
            slopes = []
            for i, (table, place) in enumerate(zip(tables, places)):
                slope, mine = np.zeros_like(table), back[:, i * each : (i + 1) * each]
                for j in range(len(table)):
                    symbol = np.take_along_axis(some, place + j, 1)
                    np.add.at(slope[j], (symbol, np.arange(each)[None]), mine)
                slopes.append(slope)
            slopes += [back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]
            step += 1
            for p, m, v, g in zip(params, first, second, slopes):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= (rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    return LanguageModel(tuple(names.tolist()), tuple(params[: len(WIDTHS)]), *params[len(WIDTHS) :])


class _Reader:
    """Log-probabilities of windows, with the filters laid out by pairs of symbols."""

    def __init__(self, model: LanguageModel) -> None:
        self.model = model
        self.pairs = []
        for table in model.filters:
            steps = [(j, (table[j][:, None] + table[j + 1][None]).reshape(-1, table.shape[2])) for j in range(0, len(table) - 1, 2)]
            self.pairs.append((steps, [(len(table) - 1, table[-1])] if len(table) % 2 else []))

    def log_chances(self, rows: np.ndarray, at_once: int = 256) -> np.ndarray:
        out = [np.empty((0, len(self.model.languages)), np.float32)]
        for at in range(0, len(rows), at_once):
            some = rows[at : at + at_once].astype(np.int32)
            pair = some[:, :-1] * SYMBOLS + some[:, 1:]
            tops = []
            for (steps, single), table in zip(self.pairs, self.model.filters):
                end = WINDOW - len(table) + 1
                found = None
                for j, values in steps:
                    part = np.take(values, pair[:, j : j + end], axis=0)
                    found = part if found is None else np.add(found, part, out=found)
                for j, values in single:
                    found += np.take(values, some[:, j : j + end], axis=0)
                tops.append(found.max(axis=1))
            hidden = np.maximum(np.concatenate(tops, axis=1) + self.model.bias, 0)
            out.append(_log_softmax(hidden @ self.model.weights + self.model.offset))
        return np.concatenate(out)


def predict_language(text: Column, model: LanguageModel) -> Column:
    """Struct of language and its probability; ``und`` and 0 for null and for texts without any letter."""
    readers: list[_Reader] = []  # filled in the task: the tables are larger than the model

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        if not readers:
            readers.append(_Reader(model))
        found, scores = [], []
        for part in by_rows(texts, 200):
            data, offsets = text_buffer(part)
            rows = [windows(data[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
            chances = readers[0].log_chances(np.concatenate(rows)) if model.languages else np.empty((0, 0))
            at = 0
            for i, own in enumerate(rows):
                chance, at = chances[at : at + len(own)], at + len(own)
                letters = ((own > 0) & (own != 27)).sum(axis=1)
                plain = ((own > 0) & (own < 27)).any()
                if not model.languages or not plain and not any(map(str.isalpha, part[i].as_py() or "")):
                    found.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                votes = np.exp(_log_softmax((letters @ chance / letters.sum())[None].astype(np.float64)))[0]
                found.append(model.languages[int(votes.argmax())])
                scores.append(float(votes.max()))
        return pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return predict(text)


def train_language(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                   most: int = 3000, each: int = 3) -> LanguageModel:
    """Fit on ``each`` windows of ``most`` texts at most; rows without a language don't count."""
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    some = bounded_sample(rows.where("lang is not null").select("id"), "id", most).distinct()

    @F.arrow_udf("array<binary>")
    def cut(texts: pa.Array) -> pa.Array:
        out = []
        for part in by_rows(texts):
            data, offsets = text_buffer(part)
            for a, b in zip(offsets[:-1], offsets[1:]):
                own = windows(data[a:b])
                own = own[(own > 0).sum(axis=1) > WINDOW // 8]
                out.append([own[i].tobytes() for i in np.unique(np.linspace(0, len(own) - 1, each).astype(int))] if len(own) else [])
        return pa.array(out, pa.list_(pa.binary()))

    found = rows.where("lang is not null").join(F.broadcast(some), "id").select("id", "lang", F.posexplode(cut("text"))).orderBy(
        "id", "lang", "pos", "col").toPandas()
    if not len(found):
        return fit_language(np.empty((0, WINDOW), np.uint8), [])
    return fit_language(np.stack([np.frombuffer(w, np.uint8) for w in found["col"]]), found["lang"].tolist())


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones; the rest is held out."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = train_language(documents.where(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), predict_language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
