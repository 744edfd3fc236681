"""CSV export: one file, one header, every field quoted, values kept as text exactly."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import types as T

from tillroll.sources.csv_export import export_csv, read_csv

SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("amount", T.DecimalType(10, 2)),
    T.StructField("at", T.TimestampNTZType()),
    T.StructField("gap", T.DayTimeIntervalType(0, 3)),
])

ROWS = [
    (1, "  padded ", Decimal("1.50"), dt.datetime(2024, 1, 2, 3, 4, 5), dt.timedelta(days=2, hours=3)),
    (2, 'say "hi", twice', Decimal("0.00"), dt.datetime(2024, 1, 2), dt.timedelta(0)),
    (3, None, None, None, None),
    (4, "Zoë, naïve", Decimal("-2.05"), dt.datetime(2024, 1, 2, 0, 0, 0, 250000), dt.timedelta(seconds=1.5)),
]


def test_single_file_keeps_text_order_and_one_header(spark, scratch_dir):
    df = spark.createDataFrame(ROWS, SCHEMA).repartition(3).orderBy("id")
    path = str(scratch_dir / "out.csv")
    export_csv(spark, df, path, single_file=True)
    lines = (scratch_dir / "out.csv").read_text(encoding="utf-8").splitlines()
    assert lines == [
        '"id","name","amount","at","gap"',
        '"1","  padded ","1.50","2024-01-02 03:04:05","{""days"":2,""hours"":3}"',
        '"2","say ""hi"", twice","0.00","2024-01-02 00:00:00","{}"',
        '"3","","","",""',
        '"4","Zoë, naïve","-2.05","2024-01-02 00:00:00.25","{""seconds"":1.5}"',
    ]
    back = read_csv(spark, path).collect()
    # NULL and empty text both print as "", so a NULL reads back as empty or NULL.
    names = [r["name"] for r in back]
    assert names[0] == "  padded " and names[1] == 'say "hi", twice' and names[3] == "Zoë, naïve"
    assert names[2] in ("", None)
    assert not [p for p in scratch_dir.iterdir() if p.name != "out.csv" and not p.name.startswith(".")]


def test_folder_of_parts_each_with_header(spark, scratch_dir):
    df = spark.createDataFrame(ROWS, SCHEMA).repartition(2)
    path = str(scratch_dir / "parts")
    export_csv(spark, df, path, single_file=False)
    assert sorted(r["id"] for r in read_csv(spark, path).collect()) == ["1", "2", "3", "4"]
