"""Formatting helpers, ordered previews and named views."""

from __future__ import annotations

from pyspark.sql import functions as F

from dugout.functions.columns import pair_label, round_half_even, scientific
from dugout.operators.frames import preview, query_view


def test_report_formatting(spark):
    df = spark.createDataFrame([(0.12345, 0.000012345678, "mean radius", "K/9")], "x double, p double, a string, b string")
    row = df.select(round_half_even(F.col("x"), 4).alias("r"), scientific(F.col("p")).alias("s"),
                    pair_label(F.col("a"), F.col("b")).alias("l")).collect()[0]
    assert row["r"] == 0.1234 and row["s"] == "1.234568e-05" and row["l"] == "meanradiusvsK/9"


def test_preview_and_view(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(50)], "k long, g long")
    assert [r["k"] for r in preview(df, ["k"], offset=10, n=5).collect()] == [10, 11, 12, 13, 14]
    out = query_view(spark, df, "numbers", "SELECT g, count(*) AS n FROM numbers GROUP BY g ORDER BY g").collect()
    assert [(r["g"], r["n"]) for r in out] == [(0, 17), (1, 17), (2, 16)]
