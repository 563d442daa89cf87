"""Incremental maintenance of the order-item fact and the customer dimension.

A batch of exports is merged into tables built from earlier batches so the
result equals a full rebuild.  That holds because every merge rule is a
choice of the best row under a total order (associative and idempotent) or
an append:

* storefront lines are appended;
* a marketplace order id keeps its earliest purchase, chosen among the kept
  row and the batch's rows;
* a social order id is replaced by its newest export row;
* a customer keeps the attributes of its earliest line.

The tables lie in slices by hash of their key.  A merge reads and rewrites only slices that the
batch has keys in, so a small batch costs little however long the history is.  Rows are dealt out by slice once, then
deduplicated or numbered and written where they lie; only order ids with very many rows are spread over tasks first.
Appended lines carry the name of their batch, and merging a batch again, as after a stop, replaces them.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import MARKETPLACE, SOCIAL, STOREFRONT
from ..operators import channels, facts
from ..operators.catalog import platform_skus, sku_crosswalk
from ..operators.common import fits_broadcast, keep_first, union_all
from ..session import work_dir
from ..sources.published import SLICE, Tables, in_slices, slice_of

ORDER_STATE = ("storefront_lines", "marketplace_kept", "social_kept")
CUSTOMER_STATE_COLUMNS = ("customer_email", "order_date_utc", "order_id", "billing_zip", "billing_name",
                          "billing_city", "state")

ROWS_A_SLICE = 1_000_000  # one task sorts a slice
FEWEST_SLICES = 8
BINS = 65_536


def _slices(rows: int) -> int:
    return max(FEWEST_SLICES, ceil(rows / ROWS_A_SLICE))


def _skus(catalog: DataFrame):
    small = fits_broadcast(catalog)
    xw = sku_crosswalk(catalog)
    return {p: platform_skus(xw, p, small) for p in (STOREFRONT, MARKETPLACE, SOCIAL)}


def _clean_batch(batch: dict[str, DataFrame], skus, name: str) -> dict[str, DataFrame]:
    """The batch's cleaned rows, one table for each of :data:`ORDER_STATE`, written as they are read more than once.

    Marketplace orders still hold every row of an order id.
    """
    spark = batch["storefront_orders"].sparkSession
    staging = work_dir(spark, "merge")
    cleaned = {
        "storefront_lines": channels.clean_storefront(batch["storefront_orders"], skus[STOREFRONT]).withColumn("batch", F.lit(name)),
        "marketplace_kept": channels.marketplace_typed(batch["marketplace_orders"]),
        "social_kept": channels.clean_social(batch["social_orders"], skus[SOCIAL]),
    }
    for table, df in cleaned.items():
        df.write.parquet(f"{staging}/{table}")
    return {table: spark.read.schema(df.schema).parquet(f"{staging}/{table}") for table, df in cleaned.items()}


def _large(df: DataFrame) -> list[int]:
    """Bins, by hash of the order id, of all ids that have more rows than a slice should; most often none."""
    rows = df.groupBy(slice_of("order_id", BINS).alias("bin")).count()
    return [r["bin"] for r in rows.filter(F.col("count") > ROWS_A_SLICE).collect()]


def _kept(marketplace: DataFrame, slices: int) -> DataFrame:
    """The kept row of every marketplace order id, by slice."""
    if _large(marketplace):
        marketplace = channels.dedup_marketplace(marketplace)  # combines the rows of an id before any task gets them all
    return keep_first(in_slices(marketplace, "order_id", slices), ["order_id", SLICE], channels.marketplace_order_rule(),
                      list(channels.MARKETPLACE_TIE_COLUMNS))


def _items(state: dict[str, DataFrame], skus, slices: int) -> DataFrame:
    """Numbered order items of all orders in ``state``, by slice unless some orders are too large for one task."""
    orders = facts.fact_orders(
        state["storefront_lines"], channels.conform_marketplace(state["marketplace_kept"], skus[MARKETPLACE]), state["social_kept"])
    large = _large(orders)
    if not large:
        return facts.order_items_within(in_slices(orders, "order_id", slices), SLICE)
    spread = slice_of("order_id", BINS).isin(large)
    return union_all([facts.order_items_within(in_slices(orders.filter(~spread), "order_id", slices), SLICE).drop(SLICE),
                      facts.fact_order_items(orders.filter(spread))])


def _touched(tables: Tables, table: str, keys: list[DataFrame], key: str) -> list[int]:
    """Slices of ``table`` in which the batch has keys; at most as many as there are slices."""
    found = union_all([df.select(slice_of(key, tables.slices(table)).alias(SLICE)).distinct() for df in keys]).distinct()
    return [r[SLICE] for r in found.collect()]


def load_orders(tables: Tables, batch: dict[str, DataFrame], name: str, catalog: DataFrame) -> DataFrame:
    """Build the order state and the order-item table from a first batch; the order items."""
    skus = _skus(catalog)
    new = _clean_batch(batch, skus, name)
    slices = _slices(sum(df.count() for df in new.values()))
    for table, df in (new | {"marketplace_kept": _kept(new["marketplace_kept"], slices)}).items():
        tables.publish_slices(table, df, "order_id", slices)
    state = {table: tables.read(table).drop(SLICE) for table in ORDER_STATE}
    tables.publish_slices("order_items", _items(state, skus, slices), "order_id", slices)
    return tables.read("order_items").drop(SLICE)


def merge_orders(tables: Tables, batch: dict[str, DataFrame], name: str, catalog: DataFrame) -> DataFrame:
    """Merge a batch called ``name`` into the tables of :func:`load_orders`; the order items."""
    skus = _skus(catalog)
    new = _clean_batch(batch, skus, name)
    touched = _touched(tables, "order_items", list(new.values()), "order_id")
    old = {table: tables.read(table).filter(F.col(SLICE).isin(touched)).drop(SLICE) for table in ORDER_STATE}
    merged = {
        "storefront_lines": union_all([old["storefront_lines"].filter(F.col("batch") != name), new["storefront_lines"]]),
        "marketplace_kept": _kept(union_all([old["marketplace_kept"], new["marketplace_kept"]]), tables.slices("marketplace_kept")),
        "social_kept": union_all([
            old["social_kept"].join(new["social_kept"].select("order_id"), "order_id", "left_anti"), new["social_kept"]]),
    }
    for table, df in merged.items():
        tables.replace_slices(table, df, "order_id")
    state = {table: tables.read(table).filter(F.col(SLICE).isin(touched)).drop(SLICE) for table in ORDER_STATE}
    tables.replace_slices("order_items", _items(state, skus, tables.slices("order_items")), "order_id")
    return tables.read("order_items").drop(SLICE)


def customer_state(storefront_clean: DataFrame) -> DataFrame:
    """Each known customer's earliest line with the columns that order it."""
    rule = facts.customer_order_rule()
    return keep_first(facts.known_customers(storefront_clean), ["customer_email"], rule,
                      list(CUSTOMER_STATE_COLUMNS[1:]))


def customer_dimension(state: DataFrame) -> DataFrame:
    """The customer dimension's columns from a customer state table."""
    return state.select("customer_email", F.col("billing_name").alias("customer_name"),
                        F.col("billing_city").alias("city"), "state", F.col("billing_zip").alias("zip_code"))


def load_customers(tables: Tables, storefront_batch: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build the customer state from a first batch of storefront export rows; the customer dimension."""
    state = customer_state(channels.clean_storefront(storefront_batch, _skus(catalog)[STOREFRONT]))
    tables.publish_slices("customers", state, "customer_email", _slices(storefront_batch.count()))
    return customer_dimension(tables.read("customers"))


def upsert_customers(tables: Tables, storefront_batch: DataFrame, catalog: DataFrame) -> DataFrame:
    """Upsert a batch by email: new emails are inserted, a customer changes only for an earlier line."""
    new = customer_state(channels.clean_storefront(storefront_batch, _skus(catalog)[STOREFRONT]))
    touched = _touched(tables, "customers", [new], "customer_email")
    old = tables.read("customers").filter(F.col(SLICE).isin(touched))
    both = union_all([old.select(*CUSTOMER_STATE_COLUMNS), new.select(*CUSTOMER_STATE_COLUMNS)])
    tables.replace_slices("customers", keep_first(
        both, ["customer_email"], facts.customer_order_rule(), list(CUSTOMER_STATE_COLUMNS[1:])), "customer_email")
    return customer_dimension(tables.read("customers"))
