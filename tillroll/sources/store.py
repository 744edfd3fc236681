"""Load the store tables from Parquet with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.schemas import ALL_SCHEMAS, TABLE_SCHEMAS


class SchemaMismatch(ValueError):
    """A table lacks a declared column."""


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of table ``name`` and cast them to their types.

    A missing column raises :class:`SchemaMismatch` while the plan is built.
    A value that will not cast fails the job when it runs (ANSI casts).
    Casts to the type a column already has are removed by the optimizer, so
    column pruning and filter pushdown still reach the Parquet scan.
    """
    schema = ALL_SCHEMAS[name]
    present = {c.lower() for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise SchemaMismatch(f"table {name} lacks columns {missing}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table from ``<root>/<name>.parquet``."""
    return conform(spark.read.parquet(table_path(root, name)), name)


@dataclass(frozen=True)
class Store:
    """The six store tables as lazy DataFrames."""

    buyer: DataFrame
    invoice: DataFrame
    invoice_line: DataFrame
    track: DataFrame
    album: DataFrame
    genre: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "Store":
        return cls(**{name: read_table(spark, root, name) for name in TABLE_SCHEMAS})

    @classmethod
    def from_frames(cls, **frames: DataFrame) -> "Store":
        return cls(**{name: conform(frames[name], name) for name in TABLE_SCHEMAS})
