"""The custom operators against plain single-window versions on random rows with many ties."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll import jobs
from tillroll.operators.ranking import dense_rank_global, ntile_global, row_number_global, top_levels
from tillroll.operators.sequences import with_previous
from tillroll.session import dealt

SEQ_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("invoice_id", T.LongType()),
    T.StructField("invoice_date", T.TimestampNTZType()),
    T.StructField("amount", T.LongType()),
])


def _invoices(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    start = dt.datetime(2024, 1, 1)
    rows = []
    for invoice_id in range(1, 400):
        # One very active customer, a few ordinary ones, repeated timestamps and midnights.
        customer = 1 if rng.random() < 0.5 else rng.randint(2, 6)
        day = rng.randint(0, 40)
        moment = start + dt.timedelta(days=day, hours=rng.choice([0, 0, 0, 9, 23]))
        rows.append((customer, invoice_id, moment, rng.randint(-5, 5)))
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_previous_row_equals_plain_lag(spark, seed):
    df = spark.createDataFrame(_invoices(seed), SEQ_SCHEMA)
    got = with_previous(df, ["customer_id"], ["invoice_date", "invoice_id"], ["invoice_date", "amount"],
                        F.to_date("invoice_date"))
    w = Window.partitionBy("customer_id").orderBy("invoice_date", "invoice_id")
    want = (df.withColumn("previous_invoice_date", F.lag("invoice_date").over(w))
            .withColumn("previous_amount", F.lag("amount").over(w)))
    cols = ["customer_id", "invoice_id", "invoice_date", "amount", "previous_invoice_date", "previous_amount"]
    assert sorted(got.select(cols).collect()) == sorted(want.select(cols).collect())


@pytest.mark.parametrize("descending", [True, False])
@pytest.mark.parametrize("seed", [4, 5])
def test_global_dense_rank_equals_plain_window(spark, seed, descending):
    rng = random.Random(seed)
    values = [(i, rng.choice([None, *range(rng.randint(1, 200))])) for i in range(1500)]
    df = spark.createDataFrame(values, "id long, score long")
    got = dense_rank_global(df, "score", "r", descending=descending, partitions=8)
    order = F.col("score").desc() if descending else F.col("score").asc()
    want = df.withColumn("r", F.when(F.col("score").isNotNull(),
                                     F.dense_rank().over(Window.orderBy(F.col("score").isNull(), order))))
    assert sorted(got.select("id", "score", "r").collect()) == sorted(want.select("id", "score", "r").collect())


@pytest.mark.parametrize("tiles", [5, 7])
@pytest.mark.parametrize("seed", [6, 7])
def test_global_row_number_and_ntile_equal_plain_windows(spark, seed, tiles):
    rng = random.Random(seed)
    # A third of the rows share one score, as with buyers who bought once.
    values = [(i, 1 if rng.random() < 0.34 else rng.randint(0, 50)) for i in range(1, rng.randint(900, 1300))]
    df = spark.createDataFrame(values, "id long, score long")
    order = [F.col("score").desc(), F.col("id").asc()]
    got = ntile_global(row_number_global(df, order, "pos", partitions=6), order, tiles, "tile")
    w = Window.orderBy(*order)
    want = df.withColumn("pos", F.row_number().over(w)).withColumn("tile", F.ntile(tiles).over(w))
    cols = ["id", "score", "pos", "tile"]
    assert sorted(got.select(cols).collect()) == sorted(want.select(cols).collect())


@pytest.mark.parametrize("descending", [True, False])
@pytest.mark.parametrize("grouped", [True, False])
def test_top_levels_equal_plain_window(spark, grouped, descending):
    rng = random.Random(8)
    # A third of the rows share the best value, as when many buyers tie for the fewest invoices.
    best = 100 if descending else 0
    rows = [(i, rng.randint(1, 4), best if rng.random() < 0.34 else rng.choice([None, *range(1, 60)]))
            for i in range(1, 1500)]
    df = spark.createDataFrame(rows, "id long, grp long, score long")
    groups = ["grp"] if grouped else []
    got = top_levels(df, groups, "score", 3, "level", descending=descending)
    order = F.col("score").desc() if descending else F.col("score").asc()
    want = (df.withColumn("level", F.dense_rank().over(Window.partitionBy(*groups).orderBy(order)))
            .filter(F.col("level") <= 3))
    cols = ["id", "grp", "score", "level"]
    assert sorted(got.select(cols).collect()) == sorted(want.select(cols).collect())


def test_global_positions_of_many_rows_are_each_taken_once(spark):
    n = 1_000_000
    df = spark.range(0, n, 1, 7).select("id", F.pmod(F.xxhash64("id"), F.lit(1000)).alias("value"))
    got = row_number_global(df, [F.col("value"), F.col("id")], "r", partitions=50)
    assert tuple(got.agg(F.count("*"), F.count_distinct("r"), F.min("r"), F.max("r")).first()) == (n, n, 1, n)
    ranked = dense_rank_global(df.withColumn("value", F.xxhash64("id")), "value", "r", descending=True, partitions=50)
    assert tuple(ranked.agg(F.count_distinct("r"), F.min("r"), F.max("r")).first()) == (n, 1, n)


def test_rfm_scores_equal_plain_ntile(spark, data_dir):
    root = str(data_dir / "sf0.1")
    got = jobs.customer_rfm_segments(spark, root).select("customer_id", "recency_days", "frequency", "monetary", "recency_score",
                                                         "frequency_score", "monetary_score")

    def tile(*order):
        return F.ntile(5).over(Window.orderBy(*order, "customer_id"))

    plain = got.select("customer_id", tile(F.desc("recency_days")).alias("r"), tile("frequency").alias("f"), tile("monetary").alias("m"))
    wrong = got.join(plain, "customer_id").where("r <> recency_score or f <> frequency_score or m <> monetary_score")
    assert got.count() > 10_000 and wrong.count() == 0


def _join_inputs(df):
    """What the joins of the optimized plan that read buyers take in besides them, as plan text."""
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("name", ["dormant_buyers", "cohort_retention", "new_vs_returning_revenue", "mean_lines_per_invoice"])
def test_invoices_are_reduced_before_they_meet_buyers(spark, data_dir, name):
    plan = _join_inputs(getattr(jobs, name)(spark, str(data_dir / "sf0.001"))).splitlines()
    depth = [len(line) - len(line.lstrip(" :+-")) for line in plan]
    for i, line in enumerate(plan):
        if "parquet" not in line or "first_name" in line or "recorded_at" not in line and "invoice_date" not in line:
            continue
        above = []
        for j in range(i, -1, -1):
            if not above or depth[j] < above[-1][0]:
                above.append((depth[j], plan[j]))
        kinds = [text for _, text in above if "Join" in text or "Aggregate" in text]
        assert not kinds or "Aggregate" in kinds[0] or "invoice_id" in kinds[0]


def test_tasks_stay_small_when_a_table_grows(spark):
    rows = spark.range(20_000).withColumn("key", F.col("id") % 5000)
    sizes = dealt(rows, 20_000, "key", rows_per_task=500).groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) == 40 and max(r["count"] for r in sizes) < 1000
