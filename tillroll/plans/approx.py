"""Sketch-based and bounded-error summaries.

Where the exact answer costs no more than a sketch (the grouping is already
there), the exact figure is returned; it lies within any error bound.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import month_label

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most 1/accuracy of the rows.
QUANTILE_ACCURACY = 10_000


def approx_distinct_buyers_per_month(invoice: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct customers per month, merged from per-task sketches."""
    return invoice.groupBy(month_label("invoice_date").alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_buyers"))


def approx_distinct_tracks_per_genre(invoice_line: DataFrame, track: DataFrame) -> DataFrame:
    """Distinct sold tracks per genre id (NULL its own row).

    Lines are first reduced to their distinct track ids, which the partial
    aggregation does cheaply even for a hit track; after that the count is
    exact at no extra cost.
    """
    sold = invoice_line.select("track_id").distinct()
    per = sold.join(track.select("track_id", "genre_id"), "track_id").groupBy("genre_id").agg(
        F.count(F.lit(1)).cast("double").alias("approx_tracks"))
    return per


def approx_invoice_total_quantiles(invoice: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99),
                                   accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of invoice totals per country (NULL excluded)."""
    per = (invoice.filter(F.col("billing_country").isNotNull()).groupBy("billing_country")
           .agg(F.count(F.lit(1)).alias("number_of_invoices"),
                F.percentile_approx("total", list(quantiles), accuracy).alias("_q")))
    names = ["p%d" % round(q * 100) for q in quantiles]
    return per.select("billing_country", "number_of_invoices",
                      *[F.col("_q")[i].cast("decimal(10,2)").alias(n) for i, n in enumerate(names)])


def approx_frequent_tracks(invoice_line: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Tracks on at least ``min_share`` of all invoice lines, with their shares.

    Counts per track come from partial aggregation; the grand total is one
    broadcast row.  The shares are exact.
    """
    per = invoice_line.groupBy("track_id").agg(F.count(F.lit(1)).alias("_n"))
    total = invoice_line.agg(F.count(F.lit(1)).alias("_all"))
    shared = per.crossJoin(F.broadcast(total))
    # Compare counts exactly (n >= min_share * all) so a share of exactly min_share is kept.
    threshold = F.lit(Decimal(repr(min_share))) * F.col("_all").cast("decimal(20,0)")
    return (shared.filter(F.col("_n").cast("decimal(20,0)") >= threshold)
            .select("track_id", (F.col("_n") / F.col("_all")).alias("approx_share")))
