"""The previous row of an ordered sequence, with hot keys split across tasks.

A window partitioned by buyer puts all invoices of one buyer into one task;
a buyer holding a third of all invoices would then run alone.  The operator
here partitions by the key *and* a coarse bucket of the ordering column (a
calendar day, say), takes the previous row inside each bucket, and fills the
first row of a bucket from the last row of the key's nearest earlier bucket,
found on a table with one row per key and bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str], carry: Sequence[str],
                  bucket: Column, prefix: str = "previous_") -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry``: its value on the row just before.

    ``order`` must be a total order within each key (end it with a unique
    column) and ``bucket`` must not decrease along it.  The first row of each
    key gets NULLs.
    """
    part = [*keys, "_bucket"]
    staged = df.withColumn("_bucket", bucket)
    inner = Window.partitionBy(*part).orderBy(*order)
    staged = staged.withColumn("_pos", F.row_number().over(inner))
    for c in carry:
        staged = staged.withColumn("_lag_" + c, F.lag(c).over(inner))
    last = staged.groupBy(*part).agg(
        F.max_by(F.struct(*carry), F.struct(*order)).alias("_last"))
    prior = (last.withColumn("_prior", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_bucket")))
             .select(*part, "_prior"))
    joined = staged.join(prior, part, "left")
    for c in carry:
        joined = joined.withColumn(prefix + c, F.when(F.col("_pos") == 1, F.col("_prior")[c])
                                   .otherwise(F.col("_lag_" + c)))
    return joined.drop("_bucket", "_pos", "_prior", *["_lag_" + c for c in carry])
