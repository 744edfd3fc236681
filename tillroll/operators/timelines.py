"""Running totals and look-backs along the timeline of a key, with busy keys split across tasks.

A window partitioned by buyer puts a buyer's whole history into one task.  The operators
here cut every timeline into buckets of one day or hour.  Each bucket is worked through on its own,
and what earlier buckets hand on comes from a table with one row per key and bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def hour_number(time: str | Column) -> Column:
    """Hours since 1970 on the clock of a timestamp without zone."""
    return F.unix_date(F.to_date(time)).cast("bigint") * 24 + F.hour(time)


def running_totals(rows: DataFrame, keys: Sequence[str], time: str, values: Sequence[str], bucket: Column) -> DataFrame:
    """Replace each of ``values`` by its total over the key's rows up to and including this one.

    ``time`` must be unique within a key, and ``bucket`` must not decrease along it.
    """
    staged = rows.withColumn("_bucket", bucket)
    inside = Window.partitionBy(*keys, "_bucket").orderBy(time).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = staged.groupBy(*keys, "_bucket").agg(*(F.sum(v).alias(v) for v in values)).select(
        *keys, "_bucket", *(F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias("_before_" + v) for v in values))
    totals = staged.withColumns({v: F.sum(v).over(inside) for v in values}).join(before, [*keys, "_bucket"])
    return totals.withColumns({v: F.col(v) + F.col("_before_" + v) for v in values}).select(*rows.columns)


def latest_before(rows: DataFrame, marks: DataFrame, key: str, time: str, found: str) -> DataFrame:
    """Add ``found``: all columns of the latest row of ``marks`` with the same key and an earlier time, or NULL.

    This is an as-of join by one merged timeline: marks are carried forward to the rows behind them.  ``marks`` has
    one row at most per key and time.  Rows whose key or time is NULL find nothing.
    """
    mark = F.struct(F.col(time), *(c for c in marks.columns if c != time))
    row = F.struct(*rows.columns)
    usable = F.col(key).isNotNull() & F.col(time).isNotNull()
    asking = rows.where(usable).select(key, time, F.lit(1).alias("_kind"), row.alias("_row"))
    given = marks.where(usable).select(key, time, F.lit(2).alias("_kind"), mark.alias("_mark"))
    # Of one moment, a row comes before a mark, so it finds earlier marks only.
    line = asking.unionByName(given, allowMissingColumns=True).withColumn("_hour", hour_number(time))
    hours = line.groupBy(key, "_hour").agg(F.max("_mark").alias("_mark"))
    earlier = Window.partitionBy(key).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    handed_on = hours.select(key, "_hour", F.lit(0).alias("_kind"), F.last("_mark", ignorenulls=True).over(earlier).alias("_mark"))
    merged = line.unionByName(handed_on.where("_mark is not null"), allowMissingColumns=True)
    # What earlier hours hand on has no time of its own, so it comes first.
    order = Window.partitionBy(key, "_hour").orderBy(F.asc_nulls_first(time), "_kind").rowsBetween(Window.unboundedPreceding, 0)
    answered = merged.withColumn(found, F.last("_mark", ignorenulls=True).over(order)).where("_kind = 1").select("_row.*", found)
    return answered.unionByName(rows.where(~usable), allowMissingColumns=True)
