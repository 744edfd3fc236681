"""What buyers do over time: clicks that lead to purchases, spend in a moving period, buyers active at once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.timelines import latest_before, running_totals


def purchase_click_attribution(events: DataFrame, window: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """Every purchase with the same user's latest earlier click, if that is no more than ``window`` before it.

    Of clicks at one moment the lowest id is credited.  Purchases without user or time have no click.
    """
    clicks = events.where("event_type = 'click'").groupBy("user_id", "ts").agg(F.min("event_id").alias("click_id"))
    purchases = events.where("event_type = 'purchase'").select("event_id", "user_id", "ts", "value")
    credited = latest_before(purchases, clicks, "user_id", "ts", "click")
    recent = F.col("ts") - F.col("click.ts") <= F.lit(window)
    return credited.select("event_id", "user_id", "ts", "value", F.when(recent, F.col("click.click_id")).alias("click_id"),
                           F.when(recent, F.col("click.ts")).alias("click_ts"))


def trailing_spend(invoice: DataFrame, days: int = 90, busy_from: int = 100_000) -> DataFrame:
    """For every invoice, what its customer spent in the ``days`` up to it, both ends included.

    Each invoice counts up at its moment and down just after its period, so one running total along the customer's
    timeline tells what is in the period, and no task has to hold a period's invoices.  Timelines of customers with
    ``busy_from`` invoices or more are cut by day; a day begins with the total of the days before.
    """
    key, time = "customer_id", "invoice_date"
    known = invoice.where(F.col(key).isNotNull() & F.col(time).isNotNull()).select("invoice_id", key, time, "total")
    busy = known.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= busy_from).select(key, F.lit(True).alias("_busy"))
    came = known.join(F.broadcast(busy), key, "left").withColumn("_n", F.lit(1))
    gone = came.withColumns({time: F.col(time) + F.lit(dt.timedelta(days=days, microseconds=1)), "total": -F.col("total"), "_n": F.lit(-1)})
    line = came.unionAll(gone).withColumn("_day", F.when(F.col("_busy"), F.to_date(time)))
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    handed_on = line.where("_busy").groupBy(key, "_day").agg(F.sum("total").alias("total"), F.sum("_n").alias("_n")).select(
        key, "_day", F.sum("total").over(earlier).alias("total"), F.sum("_n").over(earlier).alias("_n")).where("_n is not null")
    # Totals of the days before have no time of their own, so they come first; invoices of one moment get the same totals.
    upto = Window.partitionBy(key, "_day").orderBy(F.asc_nulls_first(time)).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    totals = line.select("invoice_id", key, time, "total", "_n", "_day").unionByName(handed_on, allowMissingColumns=True).select(
        "invoice_id", key, time, F.sum("total").over(upto).cast("decimal(20,2)").alias("trailing_spend"),
        F.sum("_n").over(upto).alias("trailing_invoices"), "_n")
    return totals.where((F.col("_n") == 1) & F.col(time).isNotNull()).drop("_n")


def active_buyers_per_day(invoice: DataFrame, buyer: DataFrame) -> DataFrame:
    """Buyers between their first and last purchase on each calendar day, and whether it is a day with the most.

    Each buyer counts up on the first day and down after the last, so the number active is a running total over days.
    """
    spans = invoice.groupBy("customer_id").agg(F.to_date(F.min("invoice_date")).alias("first"), F.to_date(F.max("invoice_date")).alias("last"))
    spans = spans.join(buyer.select("customer_id").distinct(), "customer_id")
    ends = spans.select(F.inline(F.array(F.struct(F.col("first").alias("day"), F.lit(1).alias("first"), F.lit(0).alias("last")),
                                         F.struct(F.col("last").alias("day"), F.lit(0).alias("first"), F.lit(1).alias("last")))))
    ends = ends.groupBy("day").agg(F.sum("first").alias("first_purchases"), F.sum("last").alias("last_purchases"))
    calendar = ends.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null").select(
        F.explode(F.sequence("first", "last")).alias("day"))
    days = calendar.join(ends, "day", "left").fillna(0).withColumn("came", F.col("first_purchases")).withColumn("went", F.col("last_purchases"))
    totals = running_totals(days, [], "day", ["came", "went"], F.trunc("day", "MM"))
    active = totals.select("day", (F.col("came") - F.col("went") + F.col("last_purchases")).alias("active_buyers"), "first_purchases", "last_purchases")
    most = active.agg(F.max("active_buyers").alias("most"))  # one row
    return active.crossJoin(F.broadcast(most)).withColumn("is_peak", F.col("active_buyers") == F.col("most")).drop("most")
