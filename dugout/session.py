"""Session construction and shared locations (checkpoints, result tables)."""

from __future__ import annotations

import hashlib
import os
import re

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "dugout",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs rely on.

    Adaptive execution stays on so that joins against small derived tables
    become broadcasts only when their measured size allows it, and skewed
    shuffle partitions are split at run time.  The web UI is off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    This is the folder the cluster names in ``spark.checkpoint.dir``, or the
    one set by ``SparkContext.setCheckpointDir``.  When there is neither, a
    folder inside the warehouse is used.  That is refused on a cluster whose
    warehouse is a local path, since each machine would write to its own disk.
    """
    context = spark.sparkContext
    value = spark.conf.get(CHECKPOINT_CONF, None) or context.getCheckpointDir()
    if not value:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        one_machine = context.master == "local" or context.master.startswith("local[")
        if not one_machine and re.match(r"(file:|/)", warehouse):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that all executors share; "
                               f"the warehouse {warehouse} is a local path")
        value = warehouse.rstrip("/") + "/_checkpoints"
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(value)
    return value.rstrip("/")


def results_root(spark: SparkSession, data_dir: str, root: str | None = None) -> str:
    """Folder for the result tables derived from the tables in ``data_dir``.

    Result tables of different inputs must not overwrite or shadow each other,
    so each input folder gets its own sub-folder of the warehouse (or of
    ``root`` when given), named by a digest of the input path.
    """
    base = root or spark.conf.get("spark.sql.warehouse.dir")
    digest = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]
    return f"{base.rstrip('/')}/dugout_{digest}"
