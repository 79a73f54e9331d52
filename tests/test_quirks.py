"""Hand-worked cases for the defined quirks of binning, screening and association."""

from __future__ import annotations

import numpy as np
import pytest

from dugout.operators import profile, ranking


def test_left_closed_bins_count_edges_like_histogram_edges(spark):
    values = [round(i * 0.01, 2) for i in range(11)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "k long, x double")
    got = {r["k"]: r["bin"] for r in profile.bins_left(df, "x").collect()}
    lo, hi = min(values), max(values)
    edges = [i * ((hi - lo) / 10) + lo for i in range(10)] + [hi]
    for i, v in enumerate(values):
        assert got[i] == sum(e <= v for e in edges)
    assert got[10] == 11


def test_right_closed_bins_and_reported_edges(spark):
    values = [0.0, 0.05, 0.1, 0.55, 1.0, None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "k long, x double")
    rows = {r["k"]: r for r in profile.bins_right(df, "x").collect()}
    edges = [i * 0.1 for i in range(10)] + [1.0]
    for i, v in enumerate(values):
        if v is None:
            assert rows[i]["bin"] is None and rows[i]["lower"] is None
            continue
        b = sum(e < v for e in edges[1:10])
        assert rows[i]["bin"] == b
        assert rows[i]["upper"] == pytest.approx(edges[b + 1])
    assert rows[0]["lower"] == pytest.approx(-0.001)


def test_role_threshold_is_more_than_five_levels(spark):
    rows = [(i % 1, i % 2, i % 5, i % 6, None) for i in range(30)]
    df = spark.createDataFrame(rows, "a int, b int, c int, d int, e double")
    roles = profile.roles_of(df, ["a", "b", "c", "d", "e"])
    # 1, 2 and 5 levels are categorical, 6 levels continuous; an all-NULL column is categorical
    assert [roles[c]["role"] for c in "abcde"] == ["categorical"] * 3 + ["continuous", "categorical"]
    assert roles["d"]["n_distinct"] == 6 and roles["e"]["n_distinct"] == 0
    assert roles["b"]["is_binary"] and not roles["c"]["is_binary"]
    text = profile.roles_of(df.selectExpr("cast(d as string) as d"), ["d"])
    assert text["d"]["role"] == "categorical"


def test_dmr_weights_slip_after_an_empty_bin(spark):
    # values fill bins 1, 2 and 11 only; an outlier leaves middle bins empty
    rows = [(0.0, 1.0), (0.5, 3.0), (10.0, 8.0), (0.2, 2.0)]
    df = spark.createDataFrame(rows, "x double, y double")
    # x has 4 levels, so it is categorical with k - 1 = 3 intervals: edges 0, 3.33, 6.67, 10
    got = ranking.dmr_scores(df, ["x"], "y").collect()[0]
    mu = np.mean([r[1] for r in rows])
    bins = {1: [1.0, 3.0, 2.0], 4: [8.0]}
    counts = {1: 3, 4: 1}
    occupied = sorted(bins)
    unweighted = sum((np.mean(bins[b]) - mu) ** 2 for b in occupied) / occupied[-1]
    weighted = sum(counts.get(j + 1, 0) / 4 * (np.mean(bins[b]) - mu) ** 2 for j, b in enumerate(occupied))
    assert got["dmr_unweighted"] == pytest.approx(unweighted)
    assert got["dmr_weighted"] == pytest.approx(weighted)
