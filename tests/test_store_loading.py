"""Loading the store tables: declared columns and types are enforced, nothing is repaired."""

from __future__ import annotations

import pytest

from tillroll import jobs
from tillroll.sources.schemas import TABLE_NAMES
from tillroll.sources.store import SchemaMismatch, read_table


def _copy_tables(spark, src, dst, replace: dict):
    for name in TABLE_NAMES:
        df = replace.get(name) or spark.read.parquet(f"{src}/{name}.parquet")
        df.write.parquet(f"{dst}/{name}.parquet")


def test_missing_column_fails_the_job(spark, data_dir, scratch_dir):
    src = data_dir / "sf0.001"
    invoice = spark.read.parquet(f"{src}/invoice.parquet").drop("recorded_at")
    _copy_tables(spark, src, scratch_dir, {"invoice": invoice})
    with pytest.raises(SchemaMismatch):
        jobs.load_store_tables(spark, str(scratch_dir))


def test_value_that_will_not_cast_fails_the_job(spark, data_dir, scratch_dir):
    src = data_dir / "sf0.001"
    genre = spark.createDataFrame([("1", "Rock"), ("not a number", "Jazz")], "genre_id string, name string")
    _copy_tables(spark, src, scratch_dir, {"genre": genre})
    with pytest.raises(Exception, match="CAST|cast"):
        read_table(spark, str(scratch_dir), "genre").collect()


def test_report_counts_rows_without_dropping(spark, data_dir):
    root = str(data_dir / "odd")
    report = {r["table_name"]: r for r in jobs.load_store_tables(spark, root).collect()}
    assert set(report) == set(TABLE_NAMES)
    for name in TABLE_NAMES:
        assert report[name]["rows_read"] == spark.read.parquet(f"{root}/{name}.parquet").count()
