"""Regression statistics and 2-D screens against numpy written from their definitions."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from dugout.operators import ranking


@pytest.fixture(scope="module")
def frame(spark):
    rng = np.random.default_rng(5)
    n = 400
    pdf = pd.DataFrame({
        "a": rng.normal(0, 1, n), "b": rng.uniform(0, 10, n).round(1),
        "c": rng.integers(0, 3, n), "d": rng.choice(["x", "y"], n),
    })
    pdf["y"] = (pdf.a + (pdf.c == 1) + rng.normal(0, 1, n) > 0.5).astype(float)
    pdf.loc[::37, "a"] = np.nan  # a few missing values
    return pdf, spark.createDataFrame(pdf.astype({"c": "int64"}))


def test_logit_matches_newton_and_separation_gives_null(spark, frame):
    pdf, df = frame
    got = {r["predictor"]: r for r in ranking.univariate_logit(df, ["a", "b"], "y").collect()}
    for p in ["a", "b"]:
        sub = pdf[[p, "y"]].dropna()
        x = np.c_[np.ones(len(sub)), sub[p].to_numpy()]
        y = sub.y.to_numpy()
        beta = np.zeros(2)
        for _ in range(50):
            prob = 1 / (1 + np.exp(-x @ beta))
            h = x.T @ (x * (prob * (1 - prob))[:, None])
            beta = beta + np.linalg.solve(h, x.T @ (y - prob))
        se = math.sqrt(np.linalg.inv(h)[1, 1])
        assert got[p]["slope"] == pytest.approx(beta[1], rel=1e-6)
        assert got[p]["z_value"] == pytest.approx(beta[1] / se, rel=1e-6)
    separated = spark.createDataFrame([(float(i), float(i > 10)) for i in range(20)], "x double, y double")
    row = ranking.univariate_logit(separated, ["x"], "y").collect()[0]
    assert row["slope"] is None and row["p_value"] is None


def _right_bins(x):
    lo, hi = x.min(), x.max()
    edges = [i * ((hi - lo) / 10) + lo for i in range(10)] + [hi]
    return np.array([sum(e < v for e in edges[1:10]) for v in x])
