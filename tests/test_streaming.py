"""Streaming ingest and running aggregates on small landed files, with stops, restarts and repeats."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal


from tests.builders import table
from tillroll.streaming import aggregates


def _invoice(i: int, customer: int, day: str, recorded: str, total: str) -> dict:
    return {"invoice_id": i, "customer_id": customer, "invoice_date": dt.datetime.fromisoformat(day),
            "billing_city": None, "billing_country": "USA", "total": Decimal(total),
            "recorded_at": dt.datetime.fromisoformat(recorded)}


def _land(spark, rows, name: str, folder: str) -> None:
    table(spark, name, rows).coalesce(1).write.mode("append").parquet(folder)


def test_running_customer_totals_take_late_rows(spark, scratch_dir):
    landing, result, ckpt = (str(scratch_dir / d) for d in ("landing", "result", "ckpt"))
    _land(spark, [_invoice(1, 10, "2024-03-01", "2024-03-01 00:05:00", "1.50")], "invoice", landing)
    aggregates.customer_totals(spark, landing, result, ckpt)
    _land(spark, [_invoice(2, 10, "2023-12-24", "2024-03-02 00:00:00", "2.25")], "invoice", landing)
    aggregates.customer_totals(spark, landing, result, ckpt)
    aggregates.customer_totals(spark, landing, result, ckpt)
    [row] = aggregates.current_result(spark, result).collect()
    assert row["first_invoice"] == dt.datetime(2023, 12, 24)
    assert row["last_invoice"] == dt.datetime(2024, 3, 1)
    assert row["number_of_invoices"] == 2
    assert row["total_spent"] == Decimal("3.75")


def test_running_monthly_revenue_counts_each_row_once(spark, scratch_dir):
    landing, result, ckpt = (str(scratch_dir / d) for d in ("landing", "result", "ckpt"))
    rows = [_invoice(i, 10, "2024-0%d-05" % (1 + i % 2), "2024-02-06 00:00:0%d" % i, "1.00") for i in range(6)]
    _land(spark, rows[:3], "invoice", landing)
    aggregates.monthly_revenue(spark, landing, result, ckpt)
    _land(spark, rows[3:], "invoice", landing)
    aggregates.monthly_revenue(spark, landing, result, ckpt)
    got = {r["month"]: (r["total_spendings"], r["number_of_invoices"])
           for r in aggregates.current_result(spark, result).collect()}
    assert got == {"2024-01": (Decimal("3.00"), 3), "2024-02": (Decimal("3.00"), 3)}
    saved = aggregates.save_current_result(spark, result, str(scratch_dir / "current"))
    assert {r["month"]: (r["total_spendings"], r["number_of_invoices"]) for r in saved.collect()} == got


def test_reading_the_running_result_takes_one_finished_batch(spark, scratch_dir):
    landing, result, ckpt = (str(scratch_dir / d) for d in ("landing", "result", "ckpt"))
    for i in range(1, 5):
        _land(spark, [_invoice(i, i % 2, "2024-03-01", "2024-03-01 00:05:00", "1.00")], "invoice", landing)
        aggregates.customer_totals(spark, landing, result, ckpt)
    # What an interrupted later batch left behind does not count.
    (scratch_dir / "result" / "batch=99" / "attempt=x").mkdir(parents=True)
    now = aggregates.current_result(spark, result)
    assert {r["customer_id"]: r["number_of_invoices"] for r in now.collect()} == {0: 2, 1: 2}
    assert len({f.rsplit("/", 1)[0] for f in now.inputFiles()}) == 1
