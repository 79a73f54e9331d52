"""Headerless delimited text files read under given column names and types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_headerless_csv(spark: SparkSession, path: str, schema: StructType | str,
                        sep: str = ",") -> DataFrame:
    """Read a CSV file without a header line using an explicit schema.

    No inference pass is made (it would scan the data twice and can guess
    types differently per file).  Empty fields read as NULL and blank lines
    produce no row.
    """
    return (spark.read.schema(schema)
            .option("header", "false")
            .option("sep", sep)
            .option("mode", "PERMISSIVE")
            .option("nullValue", "")
            .option("emptyValue", None)
            .csv(path))
