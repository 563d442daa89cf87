"""Streaming versions of the cleaning, dedup, widening and daily-mart jobs.

Each job reads an export as an unbounded file stream, keeps its progress in
a checkpoint folder and writes to a table folder, so stopping it anywhere
and starting it again from the same folders neither loses nor repeats rows.
Rows are never dropped for lateness: no watermark discards data, because
the results must equal the batch jobs over the whole input.

* ``ingest_storefront``: stateless cleaning, appended by the exactly-once
  file sink.
* ``dedup_marketplace``: the kept row per order id is streaming aggregation
  state (a ``min`` over the dedup order), so a later-arriving earlier
  purchase replaces the kept one.
* ``widen_settlement``: per (batch, order, SKU) sums held as aggregation
  state; each micro-batch upserts the changed wide rows.
* ``daily_sales``: each channel's micro-batch updates that channel's lines,
  then recomputes the mart rows of the days it touched.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import MARKETPLACE, SOCIAL, STOREFRONT
from ..operators import channels, facts, marts
from ..operators.catalog import platform_skus, sku_crosswalk
from ..operators.common import best_row, fits_broadcast, union_all, unpack_best
from ..operators.settlement import LEDGER_KEYS, WIDE_AMOUNTS, ledger_amount_columns, settlement_net
from ..functions import MONEY, day_key, month_key
from ..sources.exports import SCHEMAS
from . import versioned


# Micro-batches between snapshots of an upserted table.
COMPACT_EVERY = 20


def read_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """An export as a file stream with its declared schema.

    ``path`` is a folder that receives export files, or a pattern of files and folders.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _skus(spark: SparkSession, catalog: DataFrame, platform: str) -> DataFrame:
    return platform_skus(sku_crosswalk(catalog), platform, fits_broadcast(catalog))


def _run(writer, checkpoint: str, available_now: bool = True):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def ingest_storefront(spark: SparkSession, stream: DataFrame, catalog: DataFrame, table: str,
                      checkpoint: str, available_now: bool = True):
    """Append cleaned storefront lines to ``table`` (Parquet file sink, exactly once)."""
    clean = channels.clean_storefront(stream, _skus(spark, catalog, STOREFRONT)).select(
        *channels.STOREFRONT_COLUMNS)
    writer = clean.writeStream.format("parquet").option("path", table).outputMode("append")
    return _run(writer, checkpoint, available_now)


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """Rows committed by the file sink (its metadata log hides uncommitted files)."""
    return spark.read.parquet(table)


def _marketplace_best(stream: DataFrame) -> DataFrame:
    typed = channels.marketplace_typed(stream)
    cols = list(channels.MARKETPLACE_TIE_COLUMNS)
    best = typed.groupBy("order_id").agg(best_row(channels.marketplace_order_rule(), cols).alias("_best"))
    return best


def dedup_marketplace(spark: SparkSession, stream: DataFrame, catalog: DataFrame, table: str,
                      checkpoint: str, available_now: bool = True, compact_every: int | None = COMPACT_EVERY):
    """Keep one cleaned row per order id in ``table``, replaced when an earlier purchase arrives."""
    skus = _skus(spark, catalog, MARKETPLACE)
    cols = list(channels.MARKETPLACE_TIE_COLUMNS)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        kept = unpack_best(batch, ["order_id"], cols)
        versioned.write_and_compact(spark, channels.conform_marketplace(kept, skus), table, ["order_id"],
                                    batch_id, compact_every)

    writer = _marketplace_best(stream).writeStream.outputMode("update").foreachBatch(upsert)
    return _run(writer, checkpoint, available_now)


def read_marketplace(spark: SparkSession, table: str) -> DataFrame:
    return versioned.current(spark, table, ["order_id"]).select(*channels.MARKETPLACE_COLUMNS)


def widen_settlement(spark: SparkSession, stream: DataFrame, table: str, checkpoint: str,
                     available_now: bool = True, compact_every: int | None = COMPACT_EVERY):
    """Keep the widened ledger in ``table``: running sums per (batch, order, SKU) upserted each micro-batch."""
    routed = stream.select(*LEDGER_KEYS, *ledger_amount_columns())
    sums = routed.groupBy(*LEDGER_KEYS).agg(*[F.sum(c).alias(c) for c in WIDE_AMOUNTS])

    def upsert(batch: DataFrame, batch_id: int) -> None:
        wide = batch.select(*LEDGER_KEYS, *[F.coalesce(F.col(c), F.lit(0)).cast(MONEY).alias(c) for c in WIDE_AMOUNTS])
        versioned.write_and_compact(spark, wide.withColumn("net_revenue", settlement_net()), table,
                                    list(LEDGER_KEYS), batch_id, compact_every)

    writer = sums.writeStream.outputMode("update").foreachBatch(upsert)
    return _run(writer, checkpoint, available_now)


def read_settlement(spark: SparkSession, table: str) -> DataFrame:
    return versioned.current(spark, table, list(LEDGER_KEYS)).select(
        *LEDGER_KEYS, *WIDE_AMOUNTS, "net_revenue")


# daily sales mart

MART_KEYS = ["order_date", "platform"]


def _lines_dir(root: str, platform: str) -> str:
    return os.path.join(root, "lines", platform)


def _mart_dir(root: str) -> str:
    return os.path.join(root, "mart")


def _recompute_days(spark: SparkSession, root: str, platform: str, lines: DataFrame,
                    touched: DataFrame, batch_id: int) -> None:
    """Rebuild the mart rows of ``platform`` for the touched days; emptied days get a deletion."""
    days = touched.select("order_date").distinct()
    dated = lines.filter(F.col("order_date_utc").isNotNull()).withColumn("order_date", day_key("order_date_utc"))
    fresh = marts.daily_sales_summary(dated.join(days, "order_date", "left_semi").drop("order_date"))
    present = fresh.select("order_date").withColumn("_present", F.lit(True))
    gone = days.join(present, "order_date", "left_anti").select(
        "order_date", F.lit(platform).alias("platform"), F.lit(True).alias(versioned.DELETED))
    rows = union_all([fresh.withColumn(versioned.DELETED, F.lit(False)), gone.select(
        *[F.col(c) if c in gone.columns else F.lit(None).cast(fresh.schema[c].dataType).alias(c)
          for c in fresh.columns], versioned.DELETED)])
    versioned.write_batch(rows, os.path.join(_mart_dir(root), f"channel={platform}"), batch_id)


def _append_lines_job(spark: SparkSession, stream: DataFrame, root: str, platform: str, clean, checkpoint: str,
                      available_now: bool):
    """Stream of an append-only channel: store its order lines by month, then refresh the touched days.

    Lines are stored partitioned by batch and UTC order month; the refresh
    reads only the months holding the batch's days (dynamic partition
    pruning on the month), not the whole history.
    """
    lines_root = _lines_dir(root, platform)

    def process(batch: DataFrame, batch_id: int) -> None:
        lines = clean(batch).withColumn("order_month", month_key("order_date_utc"))
        # about one file a month, and more for a month too large for one task
        versioned.write_batch(lines.hint("rebalance", "order_month"), lines_root, batch_id,
                              partition_by=["order_month"])
        touched = spark.read.parquet(versioned.batch_path(lines_root, batch_id)).filter(
            F.col("order_date_utc").isNotNull()).select(day_key("order_date_utc").alias("order_date")).distinct()
        months = touched.select(F.substring("order_date", 1, 7).alias("order_month")).distinct()
        stored = spark.read.parquet(lines_root).filter(F.col(versioned.BATCH) <= batch_id)
        recent = stored.join(months, "order_month", "left_semi")
        _recompute_days(spark, root, platform, recent.drop(versioned.BATCH, versioned.DELETED, "order_month"),
                        touched, batch_id)

    return _run(stream.writeStream.foreachBatch(process), checkpoint, available_now)


def daily_sales(spark: SparkSession, streams: dict[str, DataFrame], catalog: DataFrame, root: str,
                available_now: bool = True) -> list:
    """Keep the daily sales mart under ``root`` current from the three order streams.

    ``streams`` maps ``storefront_orders``, ``marketplace_orders`` and
    ``social_orders`` to file streams.  Each channel owns its platform's
    mart rows, so the three queries never write the same key.
    """
    queries = []
    ckpt = os.path.join(root, "_checkpoints")
    sf_skus = _skus(spark, catalog, STOREFRONT)
    so_skus = _skus(spark, catalog, SOCIAL)
    mp_skus = _skus(spark, catalog, MARKETPLACE)
    queries.append(_append_lines_job(
        spark, streams["storefront_orders"], root, STOREFRONT,
        lambda b: facts.storefront_order_lines(channels.clean_storefront(b, sf_skus)),
        os.path.join(ckpt, "storefront"), available_now))
    queries.append(_append_lines_job(
        spark, streams["social_orders"], root, SOCIAL,
        lambda b: facts.social_order_lines(channels.clean_social(b, so_skus)),
        os.path.join(ckpt, "social"), available_now))

    cols = list(channels.MARKETPLACE_TIE_COLUMNS)
    kept_root = _lines_dir(root, MARKETPLACE)

    def process_marketplace(batch: DataFrame, batch_id: int) -> None:
        kept = facts.marketplace_order_lines(
            channels.conform_marketplace(unpack_best(batch, ["order_id"], cols), mp_skus))
        versioned.write_and_compact(spark, kept, kept_root, ["order_id"], batch_id, COMPACT_EVERY)
        written = spark.read.parquet(versioned.batch_path(kept_root, batch_id))
        ids = written.select("order_id")
        previous = versioned.current(spark, kept_root, ["order_id"], before=batch_id).join(
            ids, "order_id", "left_semi")
        touched = union_all([written.select("order_date_utc"), previous.select("order_date_utc")]).filter(
            F.col("order_date_utc").isNotNull()).select(day_key("order_date_utc").alias("order_date"))
        latest = versioned.current(spark, kept_root, ["order_id"], upto=batch_id)
        _recompute_days(spark, root, MARKETPLACE, latest, touched, batch_id)

    writer = _marketplace_best(streams["marketplace_orders"]).writeStream.outputMode("update").foreachBatch(
        process_marketplace)
    queries.append(_run(writer, os.path.join(ckpt, "marketplace"), available_now))
    return queries


def read_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """The daily sales mart's current rows."""
    cols = ["order_date", "platform", "order_count", "unique_orders", "gmv", "total_discounts", "total_revenue",
            "avg_order_value", "units_sold", "order_month"]
    return versioned.current(spark, _mart_dir(root), MART_KEYS).select(*cols)
