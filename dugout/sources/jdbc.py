"""Parallel reads from a relational database over JDBC.

A table, or the result of a SQL query, is split into ``num_partitions`` reads
by ranges of a numeric key.  Spark's range splitting gives every row exactly
one partition: the first range is open below (it also takes NULL keys), the
last is open above, and inner borders are half-open.  The key bounds are
taken from the database with one small aggregate query when not given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _source(table: str | None, query: str | None) -> str:
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table or query")
    return table if table is not None else f"({query}) dugout_src"


def key_bounds(spark: SparkSession, url: str, key: str, table: str | None = None,
               query: str | None = None, properties: dict[str, str] | None = None,
               quote: str = '"') -> tuple[int, int] | None:
    """Minimum and maximum of ``key`` computed inside the database.

    The key is quoted with ``quote`` (standard SQL double quotes by default)
    so that lower-case column names keep their case.
    """
    k = f"{quote}{key}{quote}"
    bounds_sql = f"SELECT MIN({k}) AS lo, MAX({k}) AS hi FROM {_source(table, query)}"
    opts = dict(properties or {})
    row = (spark.read.format("jdbc").options(**opts)
           .option("url", url).option("query", bounds_sql).load().collect()[0])
    if row[0] is None:
        return None
    return int(row[0]), int(row[1])


def read_jdbc(spark: SparkSession, url: str, key: str, table: str | None = None,
              query: str | None = None, num_partitions: int = 8,
              bounds: tuple[int, int] | None = None,
              properties: dict[str, str] | None = None,
              fetch_size: int = 10_000, quote: str = '"') -> DataFrame:
    """Load a whole table, or the result of ``query``, in parallel key ranges.

    Timestamps without time zone are read back as such.
    """
    opts = {"preferTimestampNTZ": "true", **dict(properties or {})}
    if bounds is None:
        bounds = key_bounds(spark, url, key, table=table, query=query, properties=opts, quote=quote)
    reader = (spark.read.format("jdbc").options(**opts)
              .option("url", url)
              .option("dbtable", _source(table, query))
              .option("fetchsize", str(fetch_size)))
    if bounds is None:
        return reader.load()
    lo, hi = bounds
    return (reader.option("partitionColumn", f"{quote}{key}{quote}")
            .option("lowerBound", str(lo))
            .option("upperBound", str(hi + 1))
            .option("numPartitions", str(max(1, num_partitions)))
            .load())


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite",
               properties: dict[str, str] | None = None, batch_size: int = 10_000) -> None:
    (df.write.format("jdbc").options(**dict(properties or {}))
     .option("url", url).option("dbtable", table)
     .option("batchsize", str(batch_size)).mode(mode).save())
