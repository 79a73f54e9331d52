"""Small DataFrame conveniences used when inspecting results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def preview(df: DataFrame, keys: list[str], offset: int = 0, n: int = 20) -> DataFrame:
    """``n`` rows from position ``offset`` in a stable order by ``keys``.

    Without an order a preview would return arbitrary rows; the sort keeps it
    repeatable.  Spark plans ``orderBy`` + ``limit`` as a top-k, so only
    ``offset + n`` rows per partition are kept.
    """
    return df.orderBy(*keys).offset(offset).limit(n)


def query_view(spark: SparkSession, df: DataFrame, name: str, sql: str) -> DataFrame:
    """Register ``df`` as the temporary view ``name`` and run ``sql`` against it."""
    df.createOrReplaceTempView(name)
    return spark.sql(sql)
