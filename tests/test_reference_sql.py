"""Each analysis against SQL that states its result in the plain join-then-window shape."""

from __future__ import annotations

import pytest

from tests.compare import SQL_DIR, assert_same_rows, duckdb_rows
from tillroll import jobs

CASES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, data_dir, name, folder):
    root = data_dir / folder
    actual = getattr(jobs, name)(spark, str(root)).collect()
    expected = duckdb_rows(root, (SQL_DIR / f"{name}.sql").read_text())
    assert actual, "empty result"
    assert_same_rows(actual, expected)
