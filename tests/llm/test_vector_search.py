"""The threshold algorithm against scoring every pair."""

import math

import numpy as np
from pyspark.sql import functions as F

from tillroll.llm.vector_search import top_inner_products

SCHEMA = "vec_id long, embedding array<float>, score string, id int"


def brute(rows, asked, k):
    def usable(v):
        return v is not None and all(x is not None and math.isfinite(x) for x in v)

    ints = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v in rows if usable(v)}
    out = []
    for q in asked:
        if q in ints:
            scores = sorted((-sum(a * b for a, b in zip(ints[q], v)), i) for i, v in ints.items() if i != q)
            out += [(q, r, i, -s) for r, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


def run(spark, rows, divisor=7, **more):
    df = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], SCHEMA)
    return sorted(map(tuple, top_inner_products(df, df.where(F.col("vec_id") % divisor == 0), **more).collect()))


def test_equals_scoring_every_pair(spark):
    draw = np.random.default_rng(1)
    rows = [(i, v.tolist()) for i, v in enumerate(draw.normal(0, 0.2, (500, 12)))]
    rows += [(500 + i, v.tolist()) for i, v in enumerate(np.round(draw.normal(0, 1, (300, 12))))]  # many ties
    want = brute(rows, range(0, 800, 7), 5)
    assert run(spark, rows) == want
    assert run(spark, rows, block_rows=90, query_rows=25) == want


def test_odd_vectors(spark):
    inf, nan = float("inf"), float("nan")
    rows = [(0, [1.0, 2.0]), (7, None), (14, [1.0, None]), (21, [nan, 1.0]), (28, [inf, 0.0]), (35, [0.0, 0.0]), (36, [1.0, 2.0]),
            (37, [1.0, 2.0]), (38, [-1.0, 5.0]), (42, [])]
    got = run(spark, rows)
    assert got == brute(rows, (0, 35, 42), 5)
    assert len([r for r in got if r[0] == 0]) == 5


def test_single_repeated_and_no_rows(spark):
    assert run(spark, [(0, [1.0])]) == [] == run(spark, [])
    assert run(spark, [(0, [1.0]), (0, [1.0]), (3, [2.0]), (3, [2.0])]) == [(0, 1, 3, 256 * 512)]
