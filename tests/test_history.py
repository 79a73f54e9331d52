"""Ordered-history sums against a direct computation, on hand-built rows.

The rows include a hot entity holding most rows, NULL measures, rows sharing
a time stamp and a single-row entity; results must not depend on how many
chunks the order key is cut into.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from dugout.operators import history
from dugout.operators.history import previous_values, time_range_sums, trailing_sums


def _rows(seed: int = 7):
    rng = random.Random(seed)
    rows = []
    for i in range(400):
        entity = 1 if i % 3 else rng.choice([2, 3])  # entity 1 is hot
        value = None if i % 17 == 0 else rng.randint(0, 9)
        rows.append((entity, i * 10 + rng.randint(0, 5), value))
    rows.append((9, 5, 4))  # a one-row entity
    return rows


@pytest.mark.parametrize("n_chunks", [1, 4, 64])
def test_trailing_sums_match_direct_sums(spark, n_chunks):
    rows = _rows()
    df = spark.createDataFrame(rows, "e long, o long, v long")
    out = trailing_sums(df, ["e"], ["o"], {"v": F.col("v")}, {"r": 3, "c": None}, n_chunks=n_chunks)
    got = {(r["e"], r["o"]): (r["r__v"], r["r__rows"], r["c__v"], r["c__rows"]) for r in out.collect()}
    by_entity = {}
    for e, o, v in sorted(rows):
        by_entity.setdefault(e, []).append((o, v))
    for e, items in by_entity.items():
        for i, (o, v) in enumerate(items):
            prev3 = [x for _, x in items[max(0, i - 3):i]]
            prev = [x for _, x in items[:i]]
            s3 = sum(x for x in prev3 if x is not None) if any(x is not None for x in prev3) else None
            sa = sum(x for x in prev if x is not None) if any(x is not None for x in prev) else None
            assert got[(e, o)] == (s3, min(i, 3), sa, i)


def test_previous_values_is_a_lag(spark):
    rows = _rows(3)
    df = spark.createDataFrame(rows, "e long, o long, v long")
    got = {(r["e"], r["o"]): r["prev_v"] for r in previous_values(df, ["e"], ["o"], ["v"], n_chunks=8).collect()}
    by_entity = {}
    for e, o, v in sorted(rows):
        by_entity.setdefault(e, []).append((o, v))
    for e, items in by_entity.items():
        for i, (o, v) in enumerate(items):
            assert got[(e, o)] == (items[i - 1][1] if i else None)


def test_time_range_sums_include_both_ends_and_ties(spark):
    base = dt.datetime(2010, 4, 1, 19, 5)
    rows = [
        (1, 1, base, 3), (1, 2, base + dt.timedelta(days=100), 5),  # exactly 100 days apart
        (1, 3, base + dt.timedelta(days=100, hours=-1), 7),          # an hour earlier
        (1, 4, base + dt.timedelta(days=100), 11),                   # same instant as game 2
        (1, 5, base + dt.timedelta(days=201), 13), (2, 6, base, 17),
    ]
    df = spark.createDataFrame(rows, "e long, k long, t timestamp_ntz, v long")
    lower = F.col("t") - F.make_dt_interval(F.lit(100))
    for n_chunks in (1, 3):
        out = {r["k"]: r["v"] for r in time_range_sums(df, ["e"], ["k"], "t", lower, {"v": F.col("v")},
                                                     n_chunks=n_chunks).collect()}
        for e, k, t, _ in rows:
            expected = sum(v for e2, _, t2, v in rows if e2 == e and t - dt.timedelta(days=100) <= t2 <= t)
            assert out[k] == expected


@pytest.mark.parametrize("window_rows", [100, 1000])
def test_short_and_long_entities_agree_with_chunks(spark, monkeypatch, window_rows):
    """Whether an entity fits a window or is cut into ranges, its sums are the same."""
    monkeypatch.setattr(history, "WINDOW_ROWS", window_rows)
    df = spark.createDataFrame(_rows(), "e long, o long, v long")
    rows = lambda d: sorted(d.select(*sorted(d.columns)).collect(), key=str)
    frames = {"r": 3, "c": None}
    assert rows(trailing_sums(df, ["e"], ["o"], {"v": F.col("v")}, frames)) == rows(trailing_sums(df, ["e"], ["o"], {"v": F.col("v")}, frames, n_chunks=4))
    assert rows(previous_values(df, ["e"], ["o"], ["v"], offset=2)) == rows(previous_values(df, ["e"], ["o"], ["v"], offset=2, n_chunks=4))
    ranges = [rows(time_range_sums(df, ["e"], ["e", "o"], "o", F.col("o") - 35, {"v": F.col("v")}, n_chunks=n)) for n in (None, 4)]
    assert ranges[0] == ranges[1]


def test_short_entities_move_each_row_once(spark):
    """One exchange by entity gives all frames."""
    df = spark.createDataFrame(_rows(), "e long, o long, v long")
    out = trailing_sums(df, ["e"], ["o"], {"v": F.col("v")}, {"a": 3, "b": 20, "c": None})
    assert out._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
