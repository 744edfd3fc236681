"""Build small store tables from Python rows for exact test cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tillroll.sources.schemas import TABLE_SCHEMAS


def table(spark, name: str, rows: list[dict]):
    schema = TABLE_SCHEMAS[name]
    data = [tuple(_coerce(r.get(f.name)) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def _coerce(v):
    if isinstance(v, float):
        return Decimal(str(v))
    return v


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def money(text: str) -> Decimal:
    return Decimal(text)
