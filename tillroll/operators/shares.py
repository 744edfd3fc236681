"""Shares of a total."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numeric import percent


def with_share(grouped: DataFrame, value: str, total: DataFrame, total_col: str, out: str,
               places: int, scale: int) -> DataFrame:
    """Add ``out`` = 100 * ``value`` / the one value of ``total``, rounded.

    ``total`` is a global aggregate, so it has exactly one row and is safe to
    broadcast whatever the size of the data.
    """
    return (grouped.crossJoin(F.broadcast(total))
            .withColumn(out, percent(F.col(value), F.col(total_col), places, scale=scale))
            .drop(total_col))


def share_of_grouped_total(grouped: DataFrame, value: str, out: str, places: int, scale: int) -> DataFrame:
    """Share of each group in the sum over all groups (no second pass over the input)."""
    total = grouped.agg(F.sum(value).alias("_grand_total"))
    return with_share(grouped, value, total, "_grand_total", out, places, scale)
