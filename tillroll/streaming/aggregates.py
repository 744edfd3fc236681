"""Running aggregates over the invoice and invoice-line streams.

Each aggregate is a stateful streaming ``groupBy`` with no watermark: a row
that arrives months after its invoice date still updates its group, and the
state holds one row per group (months, days and countries, tracks, or
customers).  Every micro-batch writes the whole result to a folder of its own,
and the current result is the newest complete folder, so reading it costs as
much as there are groups, however many batches came before.  A replayed batch
writes the same result again, so a restart never counts a row twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import line_revenue, month_label
from tillroll.streaming.ingest import read_stream


def _writer(result_dir: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        # Each attempt gets its own folder; attempts of one batch hold equal rows.
        batch.write.mode("errorifexists").parquet(f"{result_dir}/batch={batch_id}/attempt={uuid.uuid4().hex}")
    return write


def run_aggregate(stream: DataFrame, keys: Sequence[Column], aggs: Sequence[Column], result_dir: str,
                  checkpoint_dir: str) -> None:
    """Update the running aggregate with every row now available, then stop."""
    query = (stream.groupBy(*keys).agg(*aggs)
             .writeStream.outputMode("complete")
             .foreachBatch(_writer(result_dir))
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def _newest(spark: SparkSession, result_dir: str) -> str:
    """The folder of the last batch that was written to its end."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(result_dir).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    batches = {int(s.getPath().getName().partition("=")[2]): s.getPath() for s in fs.listStatus(path(result_dir))
               if s.getPath().getName().startswith("batch=")}
    for _, batch in sorted(batches.items(), reverse=True):
        for attempt in fs.listStatus(batch):
            if fs.exists(path(attempt.getPath(), "_SUCCESS")):
                return attempt.getPath().toString()
    raise FileNotFoundError(f"no finished result below {result_dir}")


def current_result(spark: SparkSession, result_dir: str) -> DataFrame:
    """One row per group, as of the last finished batch."""
    return spark.read.parquet(_newest(spark, result_dir))


def save_current_result(spark: SparkSession, result_dir: str, table_path: str) -> DataFrame:
    """Write the current result as a Parquet table at ``table_path`` (which must not exist) and return it."""
    current_result(spark, result_dir).write.mode("errorifexists").parquet(table_path)
    return spark.read.parquet(table_path)


def monthly_revenue(spark: SparkSession, source_dir: str, result_dir: str, checkpoint_dir: str,
                    max_files_per_trigger: int | None = None) -> None:
    """Running revenue and invoice count per month of ``invoice_date``."""
    stream = read_stream(spark, source_dir, "invoice", max_files_per_trigger)
    run_aggregate(stream, [month_label("invoice_date").alias("month")],
                  [F.sum("total").alias("total_spendings"), F.count(F.lit(1)).alias("number_of_invoices")],
                  result_dir, checkpoint_dir)


def daily_country_revenue(spark: SparkSession, source_dir: str, result_dir: str, checkpoint_dir: str,
                          max_files_per_trigger: int | None = None) -> None:
    """Running revenue and invoice count per calendar day and billing country."""
    stream = read_stream(spark, source_dir, "invoice", max_files_per_trigger)
    run_aggregate(stream, [F.to_date("invoice_date").alias("invoice_day"), F.col("billing_country")],
                  [F.sum("total").alias("revenue"), F.count(F.lit(1)).alias("number_of_invoices")],
                  result_dir, checkpoint_dir)


def track_units(spark: SparkSession, source_dir: str, result_dir: str, checkpoint_dir: str,
                max_files_per_trigger: int | None = None) -> None:
    """Running lines, units and revenue per track id from the line stream."""
    stream = read_stream(spark, source_dir, "invoice_line", max_files_per_trigger)
    run_aggregate(stream, [F.col("track_id")],
                  [F.count(F.lit(1)).alias("number_of_lines"), F.sum("quantity").cast("bigint").alias("units_sold"),
                   F.sum(line_revenue()).cast("decimal(38,2)").alias("line_revenue")],
                  result_dir, checkpoint_dir)


def customer_totals(spark: SparkSession, source_dir: str, result_dir: str, checkpoint_dir: str,
                    max_files_per_trigger: int | None = None) -> None:
    """Running first and last purchase, invoice count and spend per customer id.

    A late row with an earlier ``invoice_date`` moves ``first_invoice`` back,
    since the state keeps the minimum over every row seen.
    """
    stream = read_stream(spark, source_dir, "invoice", max_files_per_trigger)
    run_aggregate(stream, [F.col("customer_id")],
                  [F.min("invoice_date").alias("first_invoice"), F.max("invoice_date").alias("last_invoice"),
                   F.count(F.lit(1)).alias("number_of_invoices"), F.sum("total").alias("total_spent")],
                  result_dir, checkpoint_dir)


def new_run_dir(root: str, name: str) -> str:
    """A fresh folder name under ``root`` for one run of a job."""
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


__all__ = ["monthly_revenue", "daily_country_revenue", "track_units", "customer_totals", "current_result",
           "save_current_result", "run_aggregate", "new_run_dir"]
