"""Held-out accuracy on made-up languages, and texts that have none."""

import random

import pytest

from tillroll.llm.language import predict_language, train_language

SCHEMA = "doc_id long, text string, lang string, score int"
SYLLABLES = {"aa": "the ing tion er on an re", "bb": "une le eau què ré tion en", "cc": "der sch ung ein lich ü en"}


def made_up(n, seed):
    draw = random.Random(seed)
    rows = []
    for i in range(n):
        lang = draw.choice(list(SYLLABLES))
        words = ["".join(draw.choices(SYLLABLES[lang].split(), k=draw.randint(1, 3))) for _ in range(draw.randint(15, 300))]
        text = " ".join(words)
        rows.append((i, text.upper() if i % 5 == 0 else text, lang, 1))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    rows = made_up(400, 1) + [(1000, None, "aa", 1), (1001, "eau " * 50, None, 1), (1002, "", "bb", 1)]
    return train_language(spark.createDataFrame(rows, SCHEMA))


def predicted(spark, rows, model):
    found = spark.createDataFrame(rows, SCHEMA).select("doc_id", predict_language("text", model).alias("found")).collect()
    return {r["doc_id"]: (r["found"]["lang"], r["found"]["score"]) for r in found}


def test_held_out_texts(spark, model):
    rows = made_up(300, 2)
    got = predicted(spark, rows, model)
    assert sum(got[i][0] == lang for i, _, lang, _ in rows) / len(rows) > 0.97
    assert all(0 <= s <= 1 for _, s in got.values())


def test_odd_texts(spark, model):
    texts = [None, "", " \n", "123 !? 456", "—…", "中文", "é", "sch" * 300_000]
    got = predicted(spark, [(i, t, "aa", 1) for i, t in enumerate(texts)], model)
    assert [got[i][0] for i in range(5)] == ["und"] * 5
    assert got[5][0] != "und" and got[6][0] != "und" and got[7][0] == "cc"
    assert predicted(spark, [], model) == {}


def test_nothing_and_one_language_to_learn(spark):
    none = train_language(spark.createDataFrame([], SCHEMA))
    assert predicted(spark, [(1, "abc", None, 1)], none) == {1: ("und", 0.0)}
    one = train_language(spark.createDataFrame([(1, "some words " * 9, "xx", 1)], SCHEMA))
    assert predicted(spark, [(1, "abc", None, 1)], one) == {1: ("xx", 1.0)}
