"""Stored summaries: months refreshed in place, and buyer sketches within their error."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from tests.builders import money, table, ts
from tests.compare import duckdb_rows
from tillroll import jobs
from tillroll.plans import summaries

REACH_SQL = """
WITH months AS (SELECT DISTINCT strftime(invoice_date, '%Y-%m') AS month FROM invoice),
periods AS (SELECT a.month AS first_month, b.month AS last_month FROM months a JOIN months b ON a.month <= b.month),
bought AS (SELECT DISTINCT strftime(invoice_date, '%Y-%m') AS month, billing_country, customer_id FROM invoice)
SELECT first_month, last_month, billing_country, GROUPING(billing_country) = 1 AS all_countries, COUNT(DISTINCT customer_id)
FROM periods JOIN bought ON month BETWEEN first_month AND last_month
GROUP BY GROUPING SETS ((first_month, last_month, billing_country), (first_month, last_month))
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reach_of_every_period_is_within_five_percent(spark, data_dir, folder):
    found = {tuple(r)[:4]: r["approx_buyers"] for r in jobs.buyer_reach(spark, str(data_dir / folder)).collect()}
    exact = {r[:4]: r[4] for r in duckdb_rows(data_dir / folder, REACH_SQL)}
    assert found.keys() == exact.keys()
    assert max(abs(found[k] / n - 1) for k, n in exact.items()) <= 0.05


def test_reach_of_chosen_days_and_countries(spark, scratch_dir):
    rows = [{"invoice_id": i, "customer_id": c, "invoice_date": ts(day), "billing_country": country}
            for i, (c, day, country) in enumerate([(1, "2024-01-01 23:00", "A"), (1, "2024-01-02", "B"), (2, "2024-01-02", None), (3, "2024-01-03", "A")])]
    summaries.store_reach(table(spark, "invoice", rows), f"{scratch_dir}/reach")
    stored = spark.read.parquet(f"{scratch_dir}/reach")

    def reach(first, last, *more):
        return summaries.reach(stored, dt.date(2024, 1, first), dt.date(2024, 1, last), *more).first()[0]

    assert [round(reach(*q), 3) for q in ((1, 2), (1, 3), (1, 3, ["A", "B"]), (4, 9))] == [2, 3, 2, 0]


def test_refresh_rewrites_only_touched_months(spark, scratch_dir):
    path = f"{scratch_dir}/monthly"

    def invoices(*rows):
        return table(spark, "invoice", [{"invoice_id": i, "invoice_date": ts(day), "total": money(total)} for i, day, total in rows])

    def files():
        return {str(f.relative_to(path)): f.stat().st_mtime_ns for f in Path(path).glob("month=*/*.parquet")}

    old, late = [(1, "2023-12-31 23:59", "1.00"), (2, "2024-01-01", "2.00"), (3, "2024-02-29", "4.00")], [(4, "2024-01-31 23:59", "8.00"), (5, "2024-03-01", "16.00")]
    summaries.store_monthly_sales(invoices(*old), path)
    before = files()
    result = summaries.refresh_monthly_sales(invoices(*old, *late), invoices(*late), path).orderBy("month").collect()
    assert [(r["month"], int(r["total_spendings"]), r["number_of_invoices"], int(r["previous_spendings"]), r["previous_invoices"], r["refreshed"]) for r in result] == [
        ("2023-12", 1, 1, 1, 1, False), ("2024-01", 10, 2, 2, 1, True), ("2024-02", 4, 1, 4, 1, False), ("2024-03", 16, 1, 0, 0, True)]
    after = files()
    assert {f for f in before if after.get(f) == before[f]} == {f for f in before if "2024-01" not in f}
    again = summaries.refresh_monthly_sales(invoices(*old, *late), invoices(), path)
    assert not any(r["refreshed"] for r in again.collect())
    assert files() == after
