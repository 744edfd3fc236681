"""Grades of made-up texts that the model has not seen."""

import random

import numpy as np
import pytest

from tillroll.llm.quality import fit_quality, grade_documents, graded_labels, keep_good, train_quality

SCHEMA = "doc_id long, text string, score int, grade string"


def made_up(n, seed):
    """Prose with insults, repeated shouting, and prose."""
    draw = random.Random(seed)
    words = ["".join(draw.choices("abcdefgh", k=4)) for _ in range(300)]
    rows = []
    for i in range(n):
        grade = draw.choice([0, 1, 2, 2])
        text = draw.choices(words, k=draw.randint(20, 200))
        if grade == 1:
            text = [w.upper() + "!!" for w in text[:10]] * 5
        elif grade == 0:
            text[3] = draw.choice(["idiot", "scum"])
        rows.append((i, " ".join(text), grade))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    rows = made_up(900, 1)
    documents = spark.createDataFrame([(i, t, 0, "x") for i, t, _ in rows], SCHEMA)
    ratings = spark.createDataFrame([(i, g) for i, _, g in rows] + [(0, None), (10**6, 1)], "doc_id long, grade int")
    return train_quality(documents, ratings)


def test_held_out_grades(spark, model):
    rows = made_up(400, 2)
    documents = spark.createDataFrame([(i, t, 0, "x") for i, t, _ in rows], SCHEMA)
    got = {r["doc_id"]: r for r in grade_documents(documents, model).collect()}
    assert np.mean([got[i]["keep"] == (g == 2) for i, _, g in rows]) > 0.97
    assert np.mean([round(got[i]["expected_grade"]) == g for i, _, g in rows]) > 0.9
    assert (np.diff(model.thresholds) >= 0).all()
    kept = keep_good(documents, model)
    assert kept.columns == documents.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, r in got.items() if r["keep"]}


def test_odd_texts_and_labels(spark, model):
    odd = spark.createDataFrame([(1, None, 0, ""), (2, "", 0, ""), (3, "x" * 10**6, 0, ""), (3, "word " * 10**5, 0, "")], SCHEMA)
    rows = grade_documents(odd, model).collect()
    assert len(rows) == 4 and all(0 <= r["expected_grade"] <= 2 for r in rows)
    assert grade_documents(odd.limit(0), model).collect() == []
    labels = spark.createDataFrame([(1, 0, 0), (2, 0, 1), (3, 1, 0), (4, None, 0), (5, 1, None)], "doc_id long, quality int, toxic int")
    assert [r["grade"] for r in graded_labels(labels).orderBy("doc_id").collect()] == [1, 0, 2, None, None]


def test_nothing_to_learn(spark):
    model = fit_quality([], np.empty(0, np.int64))
    rows = spark.createDataFrame([(1, "a b", 0, "")], SCHEMA)
    assert grade_documents(rows, model).first()["keep"]
    assert train_quality(rows, spark.createDataFrame([], "doc_id long, grade int")).thresholds.tolist() == [-30, -30]
