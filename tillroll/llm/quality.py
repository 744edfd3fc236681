"""Grade whole texts by ordinal regression on hashed words.

Ratings are ordered grades (harmful, poor, good).  One set of weights gives a
text a score, and ordered thresholds on that score give the chance of each grade
or better (a cumulative-link model).  So the model tells the expected grade and the
probability of reaching a grade, and one rating scale serves several cut-offs.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.sampling import bounded_sample
from tillroll.llm.words import SPACE, by_rows, mixed, text_buffer, word_hashes

BUCKETS = 1 << 18
#: Kinds of characters whose share tells shouting, symbols and tables from prose.
_SHARES = np.zeros((2, 256), bool)
_SHARES[0, 65:91] = True
_SHARES[1] = [b < 128 and not chr(b).isalnum() and not SPACE[b] for b in range(256)]


class QualityModel(NamedTuple):
    """``weights`` by feature bucket; ``thresholds[k]`` separates grade k from k + 1."""

    weights: np.ndarray
    thresholds: np.ndarray


def features(column: pa.Array) -> list[np.ndarray]:
    """For each text the buckets of its distinct words and of a few measures of its form."""
    out = []
    for part in by_rows(column):
        data, offsets = text_buffer(part)
        words, begins = word_hashes(data, offsets)
        for i in range(len(part)):
            own, text = words[begins[i] : begins[i + 1]], data[offsets[i] : offsets[i + 1]]
            distinct = np.unique(own)
            form = [10 * len(distinct) // max(1, len(own)), len(own).bit_length(),
                    *(20 * np.count_nonzero(of[text]) // max(1, len(text)) for of in _SHARES)]
            form = mixed(np.array([100 * k + v + 1 for k, v in enumerate(form)], np.uint64))
            out.append(np.unique(np.concatenate([distinct, form]) % np.uint64(BUCKETS)).astype(np.int64))
    return out


def _telling(owner: np.ndarray, feature: np.ndarray, grades: np.ndarray, least_z: float) -> np.ndarray:
    """Buckets that go with some grade more often or seldom than chance explains."""
    n, z = len(grades), np.zeros(BUCKETS)
    there = np.bincount(feature, minlength=BUCKETS)
    for grade in np.unique(grades):
        share = (grades == grade).mean()
        with_it = np.bincount(feature[grades[owner] == grade], minlength=BUCKETS)
        spread = np.sqrt(there * share * (1 - share) * (1 - there / n)) + 1e-9
        z = np.maximum(z, np.abs(with_it - there * share) / spread)
    return (there >= max(5, n // 400)) & (z >= least_z)


def fit_quality(texts: list[np.ndarray], grades: np.ndarray, levels: int = 3, least_z: float = 6.0, penalty: float = 0.3,
                rounds: int = 200, rate: float = 0.1) -> QualityModel:
    """Weights and thresholds for ``levels`` grades from 0 by maximum likelihood with a ridge penalty.

    No feature may raise a text's score: a text is good unless something speaks against it, however short
    it is and whatever it is about.  Without two different grades there is nothing to learn: every text then
    reaches the highest grade.
    """
    if len(np.unique(grades)) < 2:
        return QualityModel(np.zeros(BUCKETS), np.full(levels - 1, -30.0))
    n = len(texts)
    owner, feature = np.repeat(np.arange(n), [len(t) for t in texts]), np.concatenate(texts)
    kept = _telling(owner, feature, grades, least_z)[feature]
    owner, (used, feature) = owner[kept], np.unique(feature[kept], return_inverse=True)
    place = np.arange(n)
    weights, cuts = np.zeros(len(used)), np.linspace(-1, 1, levels - 1)
    mean, square = np.zeros(len(used) + levels - 1), np.zeros(len(used) + levels - 1)
    for step in range(1, rounds + 1):
        score = np.bincount(owner, weights[feature], n)
        below = 1 / (1 + np.exp(np.clip(score[:, None] - cuts, -30, 30)))
        upto = np.column_stack([np.zeros(n), below, np.ones(n)])
        slope = np.column_stack([np.zeros(n), below * (1 - below), np.zeros(n)])
        chance = np.maximum(upto[place, grades + 1] - upto[place, grades], 1e-9)
        high, low = slope[place, grades + 1] / chance, slope[place, grades] / chance
        by_weight = np.bincount(feature, (high - low)[owner], len(used)) + penalty * weights
        by_cut = [low[grades == k + 1].sum() - high[grades == k].sum() for k in range(levels - 1)]
        gradient = np.concatenate([by_weight, by_cut]) / n
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        move = rate * (1 - step / rounds) * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        weights = np.minimum(weights - move[: len(used)], 0)
        cuts = np.sort(cuts - move[len(used) :])
    spread = np.zeros(BUCKETS)
    spread[used] = weights
    return QualityModel(spread, cuts)


def train_quality(documents: DataFrame, ratings: DataFrame, levels: int = 3, id_col: str = "doc_id",
                  text_col: str = "text", most: int = 8000) -> QualityModel:
    """Fit on the texts of ``most`` ratings (id, grade from 0) at most; ratings without a grade don't count."""
    some = bounded_sample(ratings.where("grade is not null").select(F.col(id_col).alias("id"), "grade"), "id", most)
    rated = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(some), "id")

    @F.arrow_udf("array<int>")
    def buckets(texts: pa.Array) -> pa.Array:
        return pa.array([f.tolist() for f in features(texts)], pa.list_(pa.int32()))

    rows = rated.select("id", F.col("grade").cast("int"), buckets("text").alias("found")).orderBy("id", "grade").toPandas()
    return fit_quality([np.asarray(f, np.int64) for f in rows["found"]], rows["grade"].to_numpy(np.int64), levels)


def quality_score(text: Column, model: QualityModel) -> Column:
    """The text's score on the scale of the model's thresholds."""
    weights = model.weights.astype(np.float32)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([float(weights[f].sum()) for f in features(texts)], pa.float64())

    return score(text)


def chance_above(score: Column, model: QualityModel, grade: int) -> Column:
    """Probability of a higher grade than ``grade``."""
    return 1 / (1 + F.exp(F.lit(float(model.thresholds[grade])) - score))


def grade_documents(documents: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text",
                    least: float = 0.4) -> DataFrame:
    """One row per document: id, expected grade, probability of the highest grade, and whether that is ``least`` or more.

    Null texts are graded like empty ones.  Repeated rows are each graded; other columns are ignored.
    """
    scored = documents.select(F.col(id_col), quality_score(F.col(text_col), model).alias("score"))
    above = [chance_above(F.col("score"), model, k) for k in range(len(model.thresholds))]
    return scored.select(id_col, sum(above[1:], above[0]).alias("expected_grade"), above[-1].alias("p_highest"),
                         (above[-1] >= least).alias("keep"))


def keep_good(documents: DataFrame, model: QualityModel, text_col: str = "text", least: float = 0.4) -> DataFrame:
    """The documents, with all their columns, that reach the highest grade with probability ``least`` or more."""
    return documents.where(chance_above(quality_score(F.col(text_col), model), model, -1) >= least)


def graded_labels(labels: DataFrame) -> DataFrame:
    """Grade 0 for toxic text, 1 for other text of low quality, 2 for good text; null if that can't be told."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when((F.col("quality") == 1) & (F.col("toxic") == 0), 2)
    return labels.select("doc_id", grade.alias("grade"))


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Grade every document of the corpus with a model of its labelled part."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return grade_documents(documents, train_quality(documents, graded_labels(spark.read.parquet(f"{folder}/labels.parquet"))))
