"""Compare a Spark result with rows from DuckDB, ignoring row order."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb

from tillroll.sources.schemas import ALL_SCHEMAS

SQL_DIR = Path(__file__).resolve().parents[1] / "tillroll" / "plans" / "sql"


def duckdb_rows(root: Path, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in ALL_SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con.execute(sql).fetchall()


def normalise(value):
    if isinstance(value, Decimal):
        return ("dec", value.normalize() if value != 0 else Decimal(0))
    if isinstance(value, dt.timedelta):
        return ("us", value // dt.timedelta(microseconds=1))
    if isinstance(value, float):
        return ("f", round(value, 9))
    if isinstance(value, int) and not isinstance(value, bool):
        return ("dec", Decimal(value).normalize() if value != 0 else Decimal(0))
    return value


def as_multiset(rows) -> Counter:
    return Counter(tuple(normalise(v) for v in row) for row in rows)


def assert_same_rows(actual, expected) -> None:
    a, e = as_multiset(actual), as_multiset(expected)
    missing, extra = e - a, a - e
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} unexpected, e.g. {list(extra)[:3]}")
