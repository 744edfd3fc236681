"""Report analyses saved as CSV: the file holds the returned rows, in the returned order."""

from __future__ import annotations

import csv

import pytest

from tillroll import jobs
from tillroll.sources.csv_export import as_text

REPORTS = ["country_order_value", "country_yoy_growth", "customer_lifetime", "duration_histogram",
           "duration_sales_correlation", "genre_revenue_share", "genre_unit_share", "least_frequent_customer",
           "monthly_sales_share", "monthly_sales_trend", "monthly_top_customers", "most_active_customers",
           "purchase_cadence", "purchase_gaps", "spending_declines", "title_keyword_sales", "title_length_sales",
           "top_albums", "top_average_invoice", "weekday_invoice_share"]


# These have a row for every buyer or purchase and are saved as a folder of files.
GROWING = {"customer_lifetime", "most_active_customers", "purchase_cadence", "purchase_gaps"}


@pytest.mark.parametrize("name", REPORTS)
def test_saved_file_matches_returned_rows(spark, data_dir, scratch_dir, name):
    path = scratch_dir / f"{name}.csv"
    result = getattr(jobs, name)(spark, str(data_dir / "sf0.001"), csv_path=str(path))
    assert path.is_dir() == (name in GROWING)
    rows = []
    for part in sorted(path.glob("part-*")) if path.is_dir() else [path]:
        with part.open(encoding="utf-8", newline="") as f:
            header, *own = csv.reader(f)
        assert header == result.columns
        rows += own
    expected = [["" if v is None else v for v in r] for r in as_text(result).collect()]
    assert rows == expected
