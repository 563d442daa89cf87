"""Incremental merges equal a full rebuild for any split of the exports into batches."""

import re

from pyspark.sql import functions as F

from compare import diff, rows_of_spark
from conftest import data_dir
from storeloom.plans import incremental, jobs
from storeloom.sources.exports import read_export
from storeloom.sources.published import SLICE, Tables

NAMES = ("storefront_orders", "marketplace_orders", "social_orders")


def batches(spark, base, n):
    """Split each export into ``n`` batches by a hash of every column (an arbitrary split)."""
    out = [dict() for _ in range(n)]
    for name in NAMES:
        df = read_export(spark, base, name)
        bucket = F.pmod(F.xxhash64(*df.columns), F.lit(n))
        for i in range(n):
            out[i][name] = df.filter(bucket == i)
    return out


def files(tables, table):
    """Stored files of each slice."""
    found = {}
    for file in tables.read(table).inputFiles():
        found.setdefault(re.search(rf"{SLICE}=(\d+)", file)[1], set()).add(file)
    return found


def test_order_items_merge_equals_rebuild(spark, scratch):
    base, tables = data_dir("odd"), Tables(spark, scratch)
    catalog = read_export(spark, base, "product_catalog")
    parts = batches(spark, base, 3)
    items = incremental.load_orders(tables, parts[0], "0", catalog)
    for name in (1, 2, 2):  # a batch that is merged again adds nothing
        items = incremental.merge_orders(tables, parts[name], str(name), catalog)
    a, b = diff(rows_of_spark(items), rows_of_spark(jobs.fact_order_items(spark, base)))
    assert not a and not b, (a, b)

    before = files(tables, "order_items")
    one = {n: df.limit(1) if n == "social_orders" else df.limit(0) for n, df in parts[0].items()}
    incremental.merge_orders(tables, one, "one", catalog)
    after = files(tables, "order_items")
    assert sum(before[s] != after[s] for s in before) == 1 and set(before) == set(after)


def test_orders_of_more_rows_than_a_slice_merge_like_others(spark, scratch, monkeypatch):
    monkeypatch.setattr(incremental, "_slices", lambda rows: 4)
    monkeypatch.setattr(incremental, "ROWS_A_SLICE", 1)  # every order with a second row counts as large
    base, tables = data_dir("odd"), Tables(spark, scratch)
    catalog = read_export(spark, base, "product_catalog")
    parts = batches(spark, base, 2)
    incremental.load_orders(tables, parts[0], "0", catalog)
    items = incremental.merge_orders(tables, parts[1], "1", catalog)
    assert incremental._large(items) and not any(diff(rows_of_spark(items), rows_of_spark(jobs.fact_order_items(spark, base))))


def test_merged_order_items_are_shuffled_once(spark, scratch):
    """Numbering lines and writing them by slice both use the slices that the rows were dealt out by."""
    base, tables, written = data_dir("sf0.001"), Tables(spark, scratch), {}
    tables.publish_slices = lambda table, df, *how: (written.update({table: df}), Tables.publish_slices(tables, table, df, *how))
    catalog = read_export(spark, base, "product_catalog")
    incremental.load_orders(tables, batches(spark, base, 1)[0], "0", catalog)
    for table in ("order_items", "marketplace_kept"):
        plan = written[table]._jdf.queryExecution().executedPlan().toString().split("Union")[0]  # below are lookups of products
        assert SLICE in written[table].columns and len(re.findall(r"(?<!Broadcast)Exchange (?!SinglePartition)", plan)) == 1, plan


def test_customer_upsert_equals_rebuild(spark, scratch):
    base, tables = data_dir("odd"), Tables(spark, scratch)
    catalog = read_export(spark, base, "product_catalog")
    parts = [p["storefront_orders"] for p in batches(spark, base, 3)]
    customers = incremental.load_customers(tables, parts[0], catalog)
    for part in parts[1:]:
        customers = incremental.upsert_customers(tables, part, catalog)
    a, b = diff(rows_of_spark(customers), rows_of_spark(jobs.dim_customers(spark, base)))
    assert not a and not b, (a, b)
