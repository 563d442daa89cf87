"""Session conventions used by every job.

* Times are UTC: exports are parsed into UTC instants and calendar keys are
  UTC days and months, so the session time zone is pinned to UTC.
* Jobs that write tables or cut lineage use the cluster's shared checkpoint
  folder (``spark.checkpoint.dir``).  Only a local session may leave it unset;
  it gets a private folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC (idempotent)."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, registering a local one if unset."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="storeloom-checkpoints-")
    sc.setCheckpointDir(local)
    return local


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared checkpoint folder for one run of a job."""
    root = checkpoint_root(spark)
    return os.path.join(root, "storeloom", f"{name}-{uuid.uuid4().hex[:12]}")


def reliable_checkpoint(spark: SparkSession, df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where one intermediate result feeds several written tables, so it is
    computed once and survives the loss of the executors that computed it.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint(eager=True)
