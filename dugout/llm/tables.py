"""Intermediate tables in the shared checkpoint folder, removed once they are no longer read."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.session import checkpoint_root


class Scratch:
    """Tables of one job.  Writing one cuts its lineage, so a lost executor costs no recomputation."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = f"{checkpoint_root(spark)}/tables/{uuid.uuid4().hex}"
        self.made: set[str] = set()

    def path(self, name: str) -> str:
        """A new folder of this job for ``name``."""
        self.made.add(name)
        return f"{self.root}/{name}"

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as table ``name`` and return it as read back."""
        path = self.path(name)
        df.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def release(self) -> None:
        """Let Spark remove the shuffle files of finished steps, which it does once the JVM has collected their plans."""
        self.spark._jvm.System.gc()

    def drop(self, *names: str) -> None:
        """Remove tables that this job wrote."""
        for name in names:
            self.made.remove(name)
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def lowest_lots(ids: DataFrame, rows: int, most: int) -> DataFrame:
    """The ``most`` rows of ``ids`` (one column, ``rows`` rows) whose ids have the smallest hashes.

    Only hashes below a bound that about twice as many rows stay under are sorted, so one
    task orders a few times ``most`` ids however large the table is.
    """
    lot = F.xxhash64(ids.columns[0])
    share = (2 * most + 100) / max(rows, 1)
    below = ids.filter(lot < int(-2**63 + share * 2**64)) if share < 1 else ids
    return below.orderBy(lot, ids.columns[0]).limit(most)
