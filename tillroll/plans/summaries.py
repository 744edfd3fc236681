"""Stored summaries: monthly sales kept up to date month by month, and buyer sketches that answer any period."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import month_label
from tillroll.session import stored

MONTHLY_SCHEMA = "total_spendings decimal(20,2), number_of_invoices long, month string"


def _monthly(invoice: DataFrame) -> DataFrame:
    return invoice.groupBy(month_label("invoice_date").alias("month")).agg(
        F.sum("total").cast("decimal(20,2)").alias("total_spendings"), F.count("*").alias("number_of_invoices"))


def store_monthly_sales(invoice: DataFrame, path: str) -> None:
    """Write revenue and invoice count per month to a new table with one folder for each month."""
    _monthly(invoice).repartition("month").write.partitionBy("month").parquet(path)


def read_monthly_sales(spark: SparkSession, path: str) -> DataFrame:
    """(month, total_spendings, number_of_invoices) as stored."""
    return spark.read.schema(MONTHLY_SCHEMA).parquet(path).select("month", "total_spendings", "number_of_invoices")


def refresh_monthly_sales(invoice: DataFrame, arrived: DataFrame, path: str) -> DataFrame:
    """Recompute the months of the stored table that ``arrived`` invoices fall in, and report every month's change.

    ``invoice`` holds all invoices, the new ones included; only those of the months in question are read.  Folders of
    other months are left as they are.  Nothing is added to what is stored, so a repeated refresh changes nothing.
    """
    before = read_monthly_sales(invoice.sparkSession, path).transform(stored)
    # One row per calendar month, however many invoices arrive.
    touched = [r[0] for r in arrived.select(F.trunc(F.to_date("invoice_date"), "MM")).distinct().collect()]
    if touched:
        ends = [(month + dt.timedelta(days=32)).replace(day=1) for month in touched]
        dated = [(F.col("invoice_date") >= F.lit(a).cast("timestamp_ntz")) & (F.col("invoice_date") < F.lit(b).cast("timestamp_ntz"))
                 for a, b in zip(touched, ends)]
        _monthly(invoice.where(reduce(lambda a, b: a | b, dated))).repartition("month").write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path)
    earlier = before.toDF("month", "previous_spendings", "previous_invoices")
    return read_monthly_sales(invoice.sparkSession, path).join(earlier, "month", "left").select(
        "month", "total_spendings", "number_of_invoices", F.coalesce("previous_spendings", F.lit(0).cast("decimal(20,2)")).alias("previous_spendings"),
        F.coalesce("previous_invoices", F.lit(0)).alias("previous_invoices"), F.col("month").isin([f"{m:%Y-%m}" for m in touched]).alias("refreshed"))


def store_reach(invoice: DataFrame, path: str, precision: int = 14) -> None:
    """Write a sketch of the buyers of every day and billing country.  With 2**14 registers its error is about 0.8 %."""
    invoice.groupBy(F.to_date("invoice_date").alias("day"), "billing_country").agg(
        F.hll_sketch_agg("customer_id", precision).alias("buyers")).write.parquet(path)


def reach(summary: DataFrame, first_day: dt.date, last_day: dt.date, countries: Sequence[str] | None = None) -> DataFrame:
    """Approximate number of distinct buyers in a range of days, in some countries or all, from the stored sketches."""
    rows = summary.where(F.col("day").between(first_day, last_day))
    if countries is not None:
        rows = rows.where(F.col("billing_country").isin(list(countries)))
    return rows.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("buyers")).cast("double"), F.lit(0.0)).alias("approx_buyers"))


def reach_by_period(summary: DataFrame) -> DataFrame:
    """Approximate distinct buyers of every run of months, by billing country and over all of them.

    The sketches of a country's months are merged once for each first month, adding one month after the other, so
    the work depends on the number of months and countries only.
    """
    monthly = summary.groupBy(month_label("day").alias("month"), "billing_country").agg(F.hll_union_agg("buyers").alias("buyers")).transform(stored)
    overall = monthly.groupBy("month").agg(F.hll_union_agg("buyers").alias("buyers")).withColumns(
        {"billing_country": F.lit(None).cast("string"), "all_countries": F.lit(True)})
    series = monthly.withColumn("all_countries", F.lit(False)).unionByName(overall).groupBy("billing_country", "all_countries").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "buyers"))).alias("by_month"))
    months = monthly.agg(F.array_sort(F.collect_set("month")).alias("months"))  # one row
    start = F.struct(F.lit(None).cast("binary").alias("sketch"), F.lit([]).cast("array<struct<last_month string, approx_buyers double>>").alias("found"))

    def add(so_far, month):
        new = F.col("by_month")[month]
        sketch = F.when(so_far["sketch"].isNull(), new).when(new.isNull(), so_far["sketch"]).otherwise(F.hll_union(so_far["sketch"], new))
        estimate = F.struct(month.alias("last_month"), F.hll_sketch_estimate(sketch).cast("double").alias("approx_buyers"))
        return F.struct(sketch.alias("sketch"), F.when(sketch.isNull(), so_far["found"]).otherwise(F.concat(so_far["found"], F.array(estimate))).alias("found"))

    periods = series.crossJoin(F.broadcast(months)).withColumn("first_month", F.explode("months"))
    later = F.filter("months", lambda m: m >= F.col("first_month"))
    return periods.select("first_month", "billing_country", "all_countries", F.inline(F.aggregate(later, start, add, lambda s: s["found"]))).select(
        "first_month", "last_month", "billing_country", "all_countries", "approx_buyers")
