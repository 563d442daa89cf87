"""Streaming jobs: any split into files and micro-batches, and restarts, give the batch result."""

import os

import pytest
from pyspark.sql import functions as F

from compare import diff, rows_of_spark
from conftest import data_dir
from storeloom.plans import jobs
from storeloom.plans.model import Model
from storeloom.sources.exports import read_export
from storeloom.streaming import jobs as streaming

FOLDER = "odd"


def split_into_files(spark, name, target, parts, seed):
    """Write an export as ``parts`` files in a shuffled row order (arrival order is arbitrary)."""
    df = read_export(spark, data_dir(FOLDER), name).orderBy(F.rand(seed))
    df.repartition(parts).write.mode("overwrite").parquet(target)
    return sorted(f for f in os.listdir(target) if f.endswith(".parquet"))


def stage(spark, source, files, inbox):
    """Move the given files into the stream's input folder (a new arrival)."""
    os.makedirs(inbox, exist_ok=True)
    for f in files:
        os.link(os.path.join(source, f), os.path.join(inbox, f))


def assert_same(a, b):
    only_a, only_b = diff(rows_of_spark(a), rows_of_spark(b))
    assert not only_a and not only_b, (only_a, only_b)


@pytest.mark.parametrize("name, run, read, expected", [
    ("storefront_orders",
     lambda spark, stream, cat, table, ckpt: streaming.ingest_storefront(spark, stream, cat, table, ckpt),
     streaming.read_ingested, jobs.clean_storefront),
    ("marketplace_orders",
     lambda spark, stream, cat, table, ckpt: streaming.dedup_marketplace(spark, stream, cat, table, ckpt),
     streaming.read_marketplace, jobs.clean_marketplace),
    ("settlement_ledger",
     lambda spark, stream, cat, table, ckpt: streaming.widen_settlement(spark, stream, table, ckpt),
     streaming.read_settlement, jobs.settlement_wide),
])
def test_stream_restart_equals_batch(spark, scratch, name, run, read, expected):
    source = os.path.join(scratch, "source")
    files = split_into_files(spark, name, source, 6, seed=7)
    inbox, table, ckpt = (os.path.join(scratch, p) for p in ("inbox", "table", "checkpoint"))
    catalog = Model(spark, data_dir(FOLDER)).raw("product_catalog")
    # first run sees half of the files in two micro-batches, then stops
    stage(spark, source, files[:3], inbox)
    run(spark, streaming.read_stream(spark, inbox, name, max_files_per_trigger=2), catalog, table, ckpt)
    # a restart from the saved progress picks up the rest, including rows older than any seen before
    stage(spark, source, files[3:], inbox)
    run(spark, streaming.read_stream(spark, inbox, name, max_files_per_trigger=2), catalog, table, ckpt)
    # a third run with nothing new changes nothing
    run(spark, streaming.read_stream(spark, inbox, name, max_files_per_trigger=2), catalog, table, ckpt)
    assert_same(read(spark, table), expected(spark, data_dir(FOLDER)))


def test_daily_stream_restart_equals_batch(spark, scratch):
    names = ("storefront_orders", "marketplace_orders", "social_orders")
    root = os.path.join(scratch, "mart")
    catalog = Model(spark, data_dir(FOLDER)).raw("product_catalog")
    sources = {n: os.path.join(scratch, "source", n) for n in names}
    files = {n: split_into_files(spark, n, sources[n], 4, seed=11) for n in names}
    inboxes = {n: os.path.join(scratch, "inbox", n) for n in names}
    for half in (slice(0, 2), slice(2, 4)):
        for n in names:
            stage(spark, sources[n], files[n][half], inboxes[n])
        streams = {n: streaming.read_stream(spark, inboxes[n], n, max_files_per_trigger=1) for n in names}
        streaming.daily_sales(spark, streams, catalog, root)
    assert_same(streaming.read_daily_sales(spark, root), jobs.daily_sales_summary(spark, data_dir(FOLDER)))


def test_snapshots_keep_reads_exact(spark, scratch):
    """With a snapshot every other micro-batch, the upserted tables still equal the batch jobs."""
    for name, run, read, expected in (
        ("marketplace_orders",
         lambda stream, cat, table, ckpt: streaming.dedup_marketplace(spark, stream, cat, table, ckpt, compact_every=2),
         streaming.read_marketplace, jobs.clean_marketplace),
        ("settlement_ledger",
         lambda stream, cat, table, ckpt: streaming.widen_settlement(spark, stream, table, ckpt, compact_every=2),
         streaming.read_settlement, jobs.settlement_wide),
    ):
        root = os.path.join(scratch, name)
        source, inbox = os.path.join(root, "source"), os.path.join(root, "inbox")
        files = split_into_files(spark, name, source, 5, seed=3)
        stage(spark, source, files, inbox)
        catalog = Model(spark, data_dir(FOLDER)).raw("product_catalog")
        run(streaming.read_stream(spark, inbox, name, max_files_per_trigger=1), catalog,
            os.path.join(root, "table"), os.path.join(root, "ckpt"))
        assert os.path.isdir(os.path.join(root, "table_snapshots"))
        assert_same(read(spark, os.path.join(root, "table")), expected(spark, data_dir(FOLDER)))


@pytest.mark.parametrize("job", [jobs.storefront_stream_ingest, jobs.daily_sales_stream])
def test_running_a_stream_job_again_reads_nothing_twice(spark, job):
    first, again = (rows_of_spark(job(spark, data_dir("sf0.001"))) for _ in range(2))
    assert first and not any(diff(first, again))


@pytest.mark.parametrize("job, expected", [
    (jobs.daily_sales_stream, jobs.daily_sales_summary),
    (jobs.marketplace_stream_dedup, jobs.clean_marketplace),
    (jobs.settlement_stream_upsert, jobs.settlement_wide),
    (jobs.storefront_stream_ingest, jobs.clean_storefront),
])
def test_stream_jobs_read_exports_that_are_folders_of_files(spark, scratch, job, expected):
    for name in ("storefront_orders", "marketplace_orders", "social_orders", "settlement_ledger", "product_catalog"):
        read_export(spark, data_dir("sf0.001"), name).repartition(3).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    assert_same(job(spark, scratch), expected(spark, data_dir("sf0.001")))
