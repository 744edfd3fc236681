"""Running totals and as-of look-backs against plain loops, on random rows with one very busy key."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from tests.builders import money, table
from tillroll.operators.timelines import latest_before, running_totals
from tillroll.plans.activity import trailing_spend

START = dt.datetime(2024, 3, 30)


def moment(choose: random.Random) -> dt.datetime:
    return START + dt.timedelta(minutes=choose.randrange(3000))


def test_latest_before_matches_a_plain_loop(spark):
    choose = random.Random(1)
    keys = [1] * 5 + [2, 3, None]
    marks = {(choose.choice(keys), moment(choose)): i for i in range(600)}
    rows = [(i, choose.choice(keys), choose.choice([moment(choose)] * 9 + [None])) for i in range(900)]
    rows += rows[:20]
    found = latest_before(spark.createDataFrame(rows, "id long, key long, at timestamp_ntz"),
                          spark.createDataFrame([(k, t, i) for (k, t), i in marks.items()], "key long, at timestamp_ntz, mark long"), "key", "at", "found")
    expected = []
    for i, key, at in rows:
        before = [(t, m) for (k, t), m in marks.items() if None not in (key, at) and k == key and t < at]
        expected.append((i, *max(before, default=(None, None))))
    answered = found.select("id", "found.at", "found.mark").collect()
    assert Counter(map(tuple, answered)) == Counter(expected)


def test_running_totals_match_a_plain_loop(spark):
    choose = random.Random(2)
    rows = {(choose.choice([1, 1, 1, 2]), moment(choose)): choose.randrange(9) for _ in range(500)}
    table = spark.createDataFrame([(k, t, v) for (k, t), v in rows.items()], "key long, at timestamp_ntz, value long")
    found = {(r["key"], r["at"]): r["value"] for r in running_totals(table, ["key"], "at", ["value"], F.to_date("at")).collect()}
    assert found == {(k, t): sum(v for (k2, t2), v in rows.items() if k2 == k and t2 <= t) for k, t in rows}


def test_trailing_spend_of_busy_and_other_customers_without_joining_invoices(spark):
    choose = random.Random(3)
    rows = [{"invoice_id": i, "customer_id": choose.choice([1, 1, 1, 2, 3]), "invoice_date": START + dt.timedelta(hours=choose.randrange(200)),
             "total": money(f"{choose.randrange(9)}.50"), "recorded_at": START} for i in range(300)]
    found = trailing_spend(table(spark, "invoice", rows), days=2, busy_from=100)
    expected = []
    for r in rows:
        period = [o["total"] for o in rows if o["customer_id"] == r["customer_id"]
                  and r["invoice_date"] - dt.timedelta(days=2) <= o["invoice_date"] <= r["invoice_date"]]
        expected.append((r["invoice_id"], r["customer_id"], r["invoice_date"], sum(period), len(period)))
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    # Only the few busy customers are joined, so all invoices travel once.
    assert "SortMergeJoin" not in found._jdf.queryExecution().sparkPlan().toString()
