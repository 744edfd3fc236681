"""Ranking operators: top levels with ties, deterministic top k, global dense rank."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import stored


def top_levels(df: DataFrame, partition_by: Sequence[str], value: str, top_n: int, rank_col: str, *,
               descending: bool = True) -> DataFrame:
    """Rows whose ``value`` is among the ``top_n`` best distinct values of their group; ties are kept.

    ``rank_col`` is the dense rank of the row's value within ``partition_by``.
    Only the distinct values of each group are ranked, and the filter right
    after the rank lets Spark plan a ``WindowGroupLimit`` that keeps a few
    values per group in each task before the shuffle.  The rows are then
    joined to that small table of kept levels, so a level shared by a third
    of all rows is spread over as many tasks as the rows themselves instead
    of passing through the one task that ranks its group.
    """
    keys = ["_key%d" % i for i in range(len(partition_by))]
    levels = df.select(*[F.col(c).alias(k) for c, k in zip(partition_by, keys)], F.col(value).alias("_level"))
    window = Window.partitionBy(*keys).orderBy(F.col("_level").desc() if descending else F.col("_level").asc())
    kept = (levels.distinct().withColumn("_rank", F.dense_rank().over(window))
            .filter(F.col("_rank") <= top_n)
            .withColumn(rank_col, F.col("_rank").cast("bigint")).drop("_rank"))
    cond = [df[c].eqNullSafe(kept[k]) for c, k in zip(partition_by, keys)]
    cond.append(df[value].eqNullSafe(kept["_level"]))
    return df.join(kept, cond).drop(*keys, "_level")


def top_k(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """First ``k`` rows of a total order (callers end ``order_by`` with a unique key).

    Planned as ``TakeOrderedAndProject``: each task keeps its own top k and
    only those reach the final merge.
    """
    return df.orderBy(*order_by).limit(k)


def dense_rank_global(df: DataFrame, value: str, rank_col: str, *, descending: bool,
                      partitions: int | None = None) -> DataFrame:
    """Add the dense rank of ``value`` over all rows, without a single-partition window.

    A plain ``dense_rank().over(Window.orderBy(...))`` moves every row into one
    task.  Here the rows are stored once, and the rank of a value is its
    position among the distinct values (:func:`row_number_global`), joined
    back to the rows.  Rows with a NULL value get a NULL rank.
    """
    rows = stored(df)
    values = rows.select(F.col(value).alias("_v")).where(F.col("_v").isNotNull()).distinct()
    order = F.col("_v").desc() if descending else F.col("_v").asc()
    ranked = row_number_global(values, [order], rank_col, partitions=partitions)
    return rows.join(ranked, rows[value] == ranked["_v"], "left").drop("_v")


def row_number_global(df: DataFrame, order_by: Sequence[Column], rank_col: str, *,
                      partitions: int | None = None, total_col: str | None = None) -> DataFrame:
    """Add the 1-based position of each row in a total order, without a one-task window.

    ``order_by`` must be a total order (end it with a unique column).  The
    rows are range-partitioned on the whole order, so a value shared by a
    third of all rows is still spread over many tasks, and numbered within
    their partition.  That result is stored before it is used: range bounds are
    sampled, and a second run could draw others.  Each partition's offset is the
    number of rows in earlier partitions, from a table of one row per partition.
    With ``total_col`` the number of all rows is added too, from the same table.
    ``partitions`` defaults to the session's ``spark.sql.shuffle.partitions``.
    """
    if partitions is None:
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    mask = (1 << 33) - 1
    ranged = stored(df.repartitionByRange(partitions, *order_by).sortWithinPartitions(*order_by)
                    # The id holds the partition index above bit 33 and the position below it.
                    .withColumn("_id", F.monotonically_increasing_id())
                    .withColumn("_part", F.shiftright(F.col("_id"), 33))
                    .withColumn("_local", F.col("_id").bitwiseAND(F.lit(mask)) + 1))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"),
                           F.sum("_n").over(Window.partitionBy()).cast("bigint").alias("_total"))
    out = (ranged.join(F.broadcast(offsets), "_part")
           .withColumn(rank_col, (F.col("_offset") + F.col("_local")).cast("bigint")))
    if total_col:
        out = out.withColumnRenamed("_total", total_col)
    return out.drop("_id", "_part", "_local", "_offset", "_total")


def ntile_global(df: DataFrame, order_by: Sequence[Column], tiles: int, tile_col: str, *,
                 partitions: int | None = None) -> DataFrame:
    """Add the ``tiles``-quantile group (1 to ``tiles``) of each row in a total order, as NTILE does.

    With ``n`` rows the first ``n % tiles`` groups hold one row more than the
    others.  Positions and ``n`` come from :func:`row_number_global`.
    """
    numbered = row_number_global(df, order_by, "_pos", partitions=partitions, total_col="_rows")
    q = (F.col("_rows") / tiles).cast("bigint")
    r = F.col("_rows") % tiles
    big = r * (q + 1)
    tile = F.when(F.col("_pos") <= big, ((F.col("_pos") - 1) / (q + 1)).cast("bigint") + 1).otherwise(
        r + ((F.col("_pos") - big - 1) / q).cast("bigint") + 1)
    return numbered.withColumn(tile_col, tile.cast("int")).drop("_pos", "_rows")
