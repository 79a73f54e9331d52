"""Result tables stored as Parquet folders.

Two write policies mirror how the feature jobs materialise results:
``overwrite_table`` replaces a table with a fresh result, and
``write_table_if_absent`` creates it only when no complete copy exists, so a
rerun leaves an existing table untouched.  A folder counts as complete when
Spark's commit marker ``_SUCCESS`` is present; a folder left by a failed run
is rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path, jvm


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path, _ = _fs_path(spark, path)
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory())


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a completely written table."""
    fs, hadoop_path, jvm = _fs_path(spark, path)
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(hadoop_path, "_SUCCESS")))


def overwrite_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_table_if_absent(df: DataFrame, path: str,
                          partition_by: list[str] | None = None) -> bool:
    """Write ``df`` to ``path`` unless a complete table is already there.

    Returns True when the table was written by this call.
    """
    if table_exists(df.sparkSession, path):
        return False
    overwrite_table(df, path, partition_by)
    return True
