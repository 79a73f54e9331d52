"""Hard negatives against all scores of all rows."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from dugout.llm import hard_negatives


def by_all_scores(rows, k=5, least_percent=80):
    out = []
    for anchor, label, vector in rows:
        if anchor % 10:
            continue
        scored = sorted((-float(np.dot(vector, v)), i, own) for i, own, v in rows if i != anchor and len(v) == len(vector))
        for top, positive, _ in [s for s in scored if s[2] == label][:k]:
            fits = [s for s in scored if s[2] != label and 100 * -s[0] <= 100 * -top and 100 * -s[0] >= least_percent * -top]
            out += [(anchor, positive, rank + 1, i, -top, -s) for rank, (s, i, _) in enumerate(fits[:k])]
    return sorted(out)


def vectors(n: int, seed: int):
    """Clusters of many lengths, copies, zeros and shorter vectors; components are whole numbers."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, 8)) * 20
    rows = []
    for i in range(n):
        vector = np.floor(centres[rng.integers(6)] * rng.choice([0.2, 1, 3]) + rng.normal(size=8) * 3)
        vector = vector * 0 if i % 97 == 0 else rows[-1][2] if i % 5 == 0 and i % 10 else vector[:3] if i % 31 == 0 else vector
        rows.append((i, "abc"[int(rng.integers(3))], [float(x) for x in vector]))
    return rows


def test_same_as_all_scores(spark, monkeypatch):
    rows = vectors(900, 4)
    odd = [(2000, None, [1.0] * 8), (2010, "a", None), (2020, "a", [math.nan] * 8), (2030, "b", [1.0] * 7 + [None]), (2040, "b", [math.inf] * 8)]
    table = spark.createDataFrame([(*r, 1.0) for r in rows + odd], "vec_id long, label string, embedding array<double>, score double").repartition(3)
    expected = by_all_scores(rows)
    assert len(expected) > 200
    got = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == expected
    # Several blocks and buckets find the same.
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 250)
    monkeypatch.setattr(hard_negatives, "BUCKET_ROWS", 40)
    assert sorted(map(tuple, hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).collect())) == expected


def test_pruning_keeps_every_row_that_reaches_the_cosine():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(3000, 6)) + 4 * np.eye(6)[rng.integers(6, size=3000)]
    bucket = hard_negatives.Bucket(np.arange(3000), np.zeros(3000), points, np.linalg.norm(points, axis=1))
    anchors = bucket.unit[:200]
    least = rng.uniform(0.3, 1, 200)
    found = bucket.candidates(anchors, least)
    assert sum(f is not None for f in found) > 50
    for anchor, cosine, rows in zip(anchors, least, found):
        if rows is not None:
            assert set(np.flatnonzero(bucket.unit @ anchor >= cosine)) <= set(rows)


def test_no_anchors_and_no_rows(spark):
    table = spark.createDataFrame([(1, "a", [1.0]), (2, "b", [1.0])], "vec_id long, label string, embedding array<double>")
    assert hard_negatives.hard_negatives(table, F.lit(False)).collect() == []
    assert hard_negatives.hard_negatives(table.limit(0), F.lit(True)).collect() == []
    assert hard_negatives.hard_negatives(table, F.lit(True)).collect() == []
