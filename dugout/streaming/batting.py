"""Career batting averages kept current while batter lines arrive as a stream.

The stream is a folder (or file pattern) of Parquet batter lines read in
file order.  A streaming aggregation keeps per-batter sums of hits and
at-bats in Spark's state store; every micro-batch writes the batters it
changed to ``<output>/batch_id=<n>``, replacing that folder if the batch is
replayed after a failure, so a restart from the checkpoint never counts a
line twice.  The current table is the latest row of each batter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dugout.functions.columns import ratio


def _write_batch(output: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}"))
    return write


def start_lifetime_average(spark: SparkSession, source: str, output: str, checkpoint: str,
                           schema: StructType | None = None, files_per_batch: int | None = None,
                           available_now: bool = True, file_filter: str | None = None):
    """Start the streaming aggregation; returns the running ``StreamingQuery``.

    ``source`` is a folder; ``file_filter`` (a file-name pattern) limits it
    to matching files.  With ``available_now`` the query consumes everything
    present and stops.
    """
    reader = spark.readStream
    batch_reader = spark.read
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
        batch_reader = batch_reader.option("pathGlobFilter", file_filter)
    if schema is None:
        schema = batch_reader.parquet(source).schema
    reader = reader.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    lines = reader.parquet(source)
    sums = lines.groupBy("batter").agg(F.sum(F.col("Hit").cast("long")).alias("hits"),
                                       F.sum(F.col("atBat").cast("long")).alias("at_bats"))
    writer = (sums.writeStream.outputMode("update").foreachBatch(_write_batch(output))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_averages(spark: SparkSession, output: str) -> DataFrame:
    """The latest sums of every batter written so far, with the batting average."""
    written = spark.read.parquet(output)
    latest = written.groupBy("batter").agg(
        F.max_by(F.struct("hits", "at_bats"), "batch_id").alias("_s"))
    return latest.select("batter", F.col("_s.hits").alias("hits"), F.col("_s.at_bats").alias("at_bats"),
                         ratio(F.col("_s.hits"), F.col("_s.at_bats")).alias("batting_average"))


def lifetime_average_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                            files_per_batch: int | None = None, file_filter: str | None = None) -> DataFrame:
    """Consume everything available in ``source`` and return the current averages."""
    query = start_lifetime_average(spark, source, output, checkpoint, files_per_batch=files_per_batch,
                                   file_filter=file_filter)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return current_averages(spark, output)
