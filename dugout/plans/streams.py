"""Runnable streaming jobs over a folder of game tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dugout.session import results_root
from dugout.sources.sinks import is_folder
from dugout.sources.tables import table_path
from dugout.streaming.batting import lifetime_average_stream


def streaming_batting_average(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Career batting averages maintained by a stream over the batter lines.

    Progress is kept next to the results, so a rerun continues where the
    previous run stopped and only new files are added.
    """
    base = f"{results_root(spark, data_dir, root)}/streaming_batting_average"
    path = table_path(data_dir, "batter_counts")
    if is_folder(spark, path):
        source, pattern = path, None
    else:
        source, pattern = data_dir, path.rsplit("/", 1)[-1]
    return lifetime_average_stream(spark, source, f"{base}/averages", f"{base}/_progress",
                                   file_filter=pattern)
