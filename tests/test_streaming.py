"""The streaming career average equals the batch one, across batches and a restart."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from dugout.operators.baseball import lifetime_batting_average
from dugout.streaming.batting import current_averages, start_lifetime_average


def test_stream_restart_counts_every_line_once(spark, tmp_path):
    source = str(tmp_path / "lines")
    os.makedirs(source)
    # made-up batter lines for the test, with a repeated line and a late line for an old batter
    rows = [(1, 10, 3, 1), (1, 10, 3, 1), (2, 10, 4, 2), (3, 11, 0, 0), (4, 99999, 2, 1), (5, 10, 5, 0)]
    frame = spark.createDataFrame(rows, "game_id long, batter long, atBat int, Hit int")
    for i in range(3):
        frame.filter(F.col("game_id") % 3 == i).coalesce(1).write.mode("append").parquet(source)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    start_lifetime_average(spark, source, out, ckpt, schema=frame.schema, files_per_batch=1).awaitTermination()
    # more lines arrive after a stop; the restart picks up only the new file
    spark.createDataFrame([(6, 10, 2, 2)], frame.schema).coalesce(1).write.mode("append").parquet(source)
    start_lifetime_average(spark, source, out, ckpt, schema=frame.schema, files_per_batch=1).awaitTermination()
    got = {r["batter"]: (r["hits"], r["at_bats"]) for r in current_averages(spark, out).collect()}
    everything = spark.read.parquet(source)
    expected = {r["batter"]: (r["hits"], r["at_bats"]) for r in lifetime_batting_average(everything).collect()}
    assert got == expected
    assert got[10] == (1 + 1 + 2 + 0 + 2, 3 + 3 + 4 + 5 + 2)
