"""Keyed tables maintained by streaming micro-batches.

A micro-batch writes the rows it changes into its own folder
``<table>/batch=<id>``, replacing that folder if the batch is replayed after
a restart, so a replay never adds rows twice.  The table's current content
is, per key, the row of the highest batch; rows flagged ``_deleted`` remove
their key.  Reading the current content is one aggregate over the batch
folders (combined map-side), with no window and no driver-side merge.

Every few batches the current content is written as a snapshot
(``<table>_snapshots/upto=<id>``); reads then start from the newest complete
snapshot and only the batch folders after it, so read cost stays bounded as
batches accumulate.  Nothing is ever deleted: old folders can be expired by
the storage's own retention.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.common import best_row, union_all, unpack_best

BATCH = "batch"
DELETED = "_deleted"
SNAPSHOT_PREFIX = "upto="


def batch_path(root: str, batch_id: int) -> str:
    return os.path.join(root, f"{BATCH}={batch_id}")


def snapshot_root(root: str) -> str:
    return root.rstrip("/") + "_snapshots"


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by=None) -> None:
    """Store the rows a micro-batch changed; a replay of the same batch overwrites them.

    ``partition_by`` lays the batch out by further columns (such as the order
    month) so later reads can prune to the partitions they need.
    """
    if DELETED not in df.columns:
        df = df.withColumn(DELETED, F.lit(False))
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(batch_path(root, batch_id))


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def _snapshots(spark: SparkSession, root: str) -> list[int]:
    """Batch ids of the complete snapshots (those with a commit marker), ascending."""
    fs, jpath = _fs(spark, snapshot_root(root))
    if not fs.exists(jpath):
        return []
    ids = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if name.startswith(SNAPSHOT_PREFIX) and fs.exists(
                spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            ids.append(int(name[len(SNAPSHOT_PREFIX):]))
    return sorted(ids)


def _latest(df: DataFrame, keys) -> DataFrame:
    keys = list(keys)
    columns = [c for c in df.columns if c not in keys and c != BATCH] + [BATCH]
    latest = df.groupBy(*keys).agg(best_row([(BATCH, True)], columns).alias("_best"))
    return unpack_best(latest, keys, columns)


def current(spark: SparkSession, root: str, keys, before: int | None = None,
            upto: int | None = None) -> DataFrame:
    """Latest row per key, deletions dropped.

    ``before`` and ``upto`` limit the batches read (``< before``, ``<= upto``),
    so a replayed micro-batch sees exactly what it saw the first time.
    """
    limit = upto if upto is not None else (before - 1 if before is not None else None)
    snaps = [s for s in _snapshots(spark, root) if limit is None or s <= limit]
    changes = spark.read.parquet(root)
    if limit is not None:
        changes = changes.filter(F.col(BATCH) <= limit)
    if snaps:
        base = spark.read.parquet(os.path.join(snapshot_root(root), f"{SNAPSHOT_PREFIX}{snaps[-1]}"))
        changes = changes.filter(F.col(BATCH) > snaps[-1])
        changes = union_all([base.select(*changes.columns), changes])
    return _latest(changes, keys).filter(~F.col(DELETED)).drop(DELETED, BATCH)


def compact(spark: SparkSession, root: str, keys, upto: int) -> None:
    """Write the content as of batch ``upto`` as a snapshot (rewritten in full if replayed)."""
    spark.read.parquet(root)  # fails early if the table has no batch yet
    state = current(spark, root, keys, upto=upto)
    snap = state.withColumn(DELETED, F.lit(False)).withColumn(BATCH, F.lit(upto))
    snap.write.mode("overwrite").parquet(os.path.join(snapshot_root(root), f"{SNAPSHOT_PREFIX}{upto}"))


def write_and_compact(spark: SparkSession, df: DataFrame, root: str, keys, batch_id: int,
                      every: int | None) -> None:
    """:func:`write_batch`, then a snapshot every ``every`` batches."""
    write_batch(df, root, batch_id)
    if every and (batch_id + 1) % every == 0:
        compact(spark, root, keys, batch_id)
