"""Quantiles, level counts and cross-tabulation on built rows, odd rows included."""

from __future__ import annotations

import numpy as np
import pytest

from dugout.operators import profile


def test_sketch_quantiles_keep_their_rank_bound(spark):
    rng = np.random.default_rng(8)
    values = np.concatenate([rng.integers(0, 30, 5000), np.full(2500, 7)])  # one value holds a third
    df = spark.createDataFrame([(int(v), None if i % 50 == 0 else int(v)) for i, v in enumerate(values)],
                               "a int, b int")
    probs = [0.01, 0.25, 0.5, 0.75, 0.99]
    rows = profile.approx_quantiles(df, ["a", "b"], probs, rel_error=0.001).collect()
    for r in rows:
        col = values if r["column_name"] == "a" else np.array(
            [v for i, v in enumerate(values) if i % 50 != 0])
        n, p, v = len(col), r["probability"], r["value"]
        assert r["n"] == n and v in set(col.tolist())
        assert (col < v).sum() <= p * n + 0.001 * n
        assert (col <= v).sum() >= p * n - 0.001 * n


def test_exact_quantiles_interpolate_like_numpy(spark):
    rng = np.random.default_rng(9)
    values = rng.normal(size=301).round(2)
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,), (float("nan"),)], "x double")
    row = profile.describe(df, ["x"]).collect()[0]
    assert row["n"] == 301
    for key, p in [("q25", 0.25), ("q50", 0.5), ("q75", 0.75)]:
        assert row[key] == pytest.approx(np.quantile(values, p))
    assert row["std"] == pytest.approx(values.std(ddof=1))


def test_contingency_includes_empty_cells(spark):
    rows = [("a", "x"), ("a", "x"), ("b", "y"), (None, "x"), ("b", None)]
    df = spark.createDataFrame(rows, "u string, v string")
    got = {(r["x"], r["y"]): r["n"] for r in profile.contingency(df, "u", "v").collect()}
    assert got == {("a", "x"): 2, ("a", "y"): 0, ("b", "x"): 0, ("b", "y"): 1}


def test_label_encode_orders_numbers_by_value(spark):
    df = spark.createDataFrame([(1, 10), (2, 9), (3, None), (4, 100), (5, 9)], "k long, v int")
    got = {r["k"]: r["code"] for r in profile.label_encode(df, "v").collect()}
    assert got == {1: 1, 2: 0, 3: None, 4: 2, 5: 0}
