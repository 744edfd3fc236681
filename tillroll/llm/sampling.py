"""Bounded, repeatable samples of rows to fit small models on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """All rows if there are at most ``most``, else about 0.9 times as many, chosen by a hash of ``key``.

    The choice depends on the keys alone, so the same rows come back whatever the partitioning.
    """
    there = rows.count()
    if there <= most:
        return rows
    share = int(0.9 * most / there * (1 << 40))
    return rows.where(F.pmod(F.xxhash64(key), F.lit(1 << 40)) < share).limit(most)
