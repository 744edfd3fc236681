"""Approximate summaries against exact answers from DuckDB, within their stated error bounds."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from tests.compare import duckdb_rows
from tillroll import jobs

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_buyers_per_month_within_five_percent(spark, data_dir, folder):
    root = data_dir / folder
    exact = dict(duckdb_rows(root, "SELECT strftime(invoice_date, '%Y-%m'), COUNT(DISTINCT customer_id) "
                                   "FROM invoice GROUP BY 1"))
    got = {r["month"]: r["approx_buyers"] for r in jobs.approx_distinct_buyers_per_month(spark, str(root)).collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n, month


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_tracks_per_genre_within_five_percent(spark, data_dir, folder):
    root = data_dir / folder
    exact = dict(duckdb_rows(root, "SELECT t.genre_id, COUNT(DISTINCT il.track_id) FROM invoice_line il "
                                   "JOIN track t ON t.track_id = il.track_id GROUP BY 1"))
    got = {r["genre_id"]: r["approx_tracks"] for r in jobs.approx_distinct_tracks_per_genre(spark, str(root)).collect()}
    assert set(got) == set(exact)
    for genre, n in exact.items():
        assert abs(got[genre] - n) <= 0.05 * n, genre


@pytest.mark.parametrize("folder", FOLDERS)
def test_invoice_total_quantiles_within_rank_bound(spark, data_dir, folder):
    root = data_dir / folder
    totals = defaultdict(list)
    for country, total in duckdb_rows(root, "SELECT billing_country, total FROM invoice "
                                            "WHERE billing_country IS NOT NULL"):
        totals[country].append(total)
    rows = jobs.approx_invoice_total_quantiles(spark, str(root)).collect()
    assert {r["billing_country"] for r in rows} == set(totals)
    for r in rows:
        values = sorted(totals[r["billing_country"]])
        n = len(values)
        assert r["number_of_invoices"] == n
        slack = max(1, math.ceil(0.01 * n))
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = r[col]
            assert v in values
            # Ranks (1-based) the returned value occupies among the sorted totals.
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            target = q * n
            assert lo - slack <= target <= hi + slack, (r["billing_country"], col)


@pytest.mark.parametrize("folder", FOLDERS)
def test_frequent_tracks_complete_and_close(spark, data_dir, folder):
    root = data_dir / folder
    counts = dict(duckdb_rows(root, "SELECT track_id, COUNT(*) FROM invoice_line GROUP BY 1"))
    total = sum(counts.values())
    got = {r["track_id"]: r["approx_share"] for r in jobs.approx_frequent_tracks(spark, str(root)).collect()}
    for track, n in counts.items():
        share = n / total
        if share >= 0.01:
            assert track in got
        if share < 0.01 - 0.001:
            assert track not in got
        if track in got:
            assert abs(got[track] - share) <= 0.001
    assert got, "the hit track should be frequent"
