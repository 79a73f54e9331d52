"""Result comparison helpers: run SQL on DuckDB over a table folder, compare row multisets."""

from __future__ import annotations

import math
import os

import pytest


def data_root() -> str:
    """The folder with the test tables, from ``TEST_DATA_DIR``."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    import duckdb
    con = duckdb.connect()
    for name in os.listdir(data_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{name}')")
    return con.execute(sql).fetchall()


def _sort_key(row):
    exact = tuple((v is None, str(type(v)), v if v is not None else 0)
                  for v in row if not isinstance(v, float))
    approx = tuple((v is None or math.isnan(v), round(v, 4) if v is not None and not math.isnan(v) else 0.0)
                   for v in row if isinstance(v, float) or v is None)
    return exact + approx


def assert_rows_close(actual, expected, rel: float = 1e-6, abs_tol: float = 1e-9):
    """Compare two row lists as multisets, doubles within a tolerance (NaN equals NULL)."""
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = sorted((tuple(r) for r in actual), key=_sort_key)
    e = sorted((tuple(r) for r in expected), key=_sort_key)
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_), (ra, re_)
        for x, y in zip(ra, re_):
            xf = isinstance(x, float) and not math.isnan(x)
            yf = isinstance(y, float) and not math.isnan(y)
            if isinstance(x, float) or isinstance(y, float):
                if not xf or not yf:
                    assert not xf and not yf and (x is None or math.isnan(x)) and (y is None or math.isnan(y)), (ra, re_)
                else:
                    assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol), (ra, re_)
            else:
                assert x == y, (ra, re_)
