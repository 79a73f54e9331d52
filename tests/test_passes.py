"""Statistics of many columns at once, added up per partition, equal those of each column alone."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from dugout.functions.bins import equal_width_edges, left_closed_bin, right_closed_bin
from dugout.operators import  ranking


def _holed(spark):
    """Rows made up for the test, with missing values in ``a`` and ``b`` and a constant ``c`` far from 0."""
    rng = np.random.default_rng(5)
    rows = [(None if i % 7 == 0 else float(a), None if i % 5 == 0 else float(a + b) + 1e6, 0.1 + 1e5, float(b), int(a + rng.normal() > 0))
            for i, (a, b) in enumerate(rng.normal(size=(500, 2)))]
    return spark.createDataFrame(rows, "a double, b double, c double, d double, y int").repartition(3)


def test_bins_of_all_columns_count_edges_exactly(spark):
    """Values on edges fall into the bins of the row-level expressions."""
    edges = equal_width_edges(0.1, 0.7, 10)
    rows = [(x, i % 3) for i, x in enumerate([*edges, *np.nextafter(edges[1:], 0).tolist(), 0.1, 0.7, 0.35])]
    df = spark.createDataFrame(rows, "x double, y int").repartition(2)
    lo, hi = F.lit(0.1), F.lit(0.7)
    for side, cuts, expression in (("right", edges, left_closed_bin), ("left", edges[1:-1], right_closed_bin)):
        expected = {r["bin"]: (r["n"], r["mean"]) for r in df.groupBy(expression(F.col("x"), lo, hi, 10).alias("bin")).agg(
            F.count("*").alias("n"), F.avg("y").alias("mean")).collect()}
        got = {r["bin"]: (r["n"], r["mean"]) for r in ranking.bin_means(df, {"x": cuts}, F.col("y").cast("double"), side).collect()}
        assert got == expected
