"""Layered refresh: raw landing, silver star schema, gold marts, all published by name.

Every layer replaces its tables in full and only once all of them are written, so running a layer
again, or restarting after a failure, leaves the same tables as one clean run.  Each
layer returns a DataFrame of the row counts of the tables it wrote, read
back from storage.  The later layers read the tables the earlier ones wrote,
which also cuts the lineage between layers.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import marts, reports
from ..operators.common import union_all
from ..operators.facts import stack_facts
from ..sources.exports import RAW_EXPORTS, read_export
from ..sources.published import Tables
from .model import Model

SILVER_TABLES = ("dim_products", "dim_customers", "fact_orders", "fact_financials")
GOLD_TABLES = ("daily_sales_summary", "product_performance", "channel_analysis", "customer_cohort")

# Exports stored by hash of the order id, with its column; facts built from them are stored alike.  Dating the ledger,
# counting a day's orders and comparing two versions of a table then need no shuffle.
BY_ORDER = {"storefront_orders": "order_name", "marketplace_orders": "order_id", "settlement_ledger": "order_id", "social_orders": "order_id"}
ROWS_A_BUCKET = 2_000_000  # ledger lines; a task compares one bucket of both versions in memory
FEWEST_BUCKETS = 8


def _counts(tables: Tables, names, layer: str | None = None) -> DataFrame:
    """Row counts of tables as written, read back from storage."""
    return reports.table_row_counts({n: tables.read(n) for n in names}, layer)


def exports(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The five channel exports with declared schemas."""
    return {name: read_export(spark, source_dir, name) for name in RAW_EXPORTS}


def bucket_count(raw: dict[str, DataFrame]) -> int:
    """Number of buckets for tables stored by order id."""
    return max(FEWEST_BUCKETS, ceil(raw["settlement_ledger"].count() / ROWS_A_BUCKET))


def by_order(raw: dict[str, DataFrame], buckets: int) -> dict[str, DataFrame]:
    """The exports with each order's rows in one task, so that a bucket is written as one file."""
    return {name: df.repartition(buckets, BY_ORDER[name]) if name in BY_ORDER else df for name, df in raw.items()}


def raw_landing(raw: dict[str, DataFrame], tables: Tables, buckets: int | None = None) -> DataFrame:
    """Publish the five channel exports unchanged, every row kept.

    With ``buckets``, ``raw`` lies by order already and is written without a shuffle.
    """
    if buckets is None:
        buckets = bucket_count(raw)
        raw = by_order(raw, buckets)
    tables.publish(raw, {name: (buckets, column) for name, column in BY_ORDER.items()})
    return _counts(tables, RAW_EXPORTS)


def with_delivery(raw: dict[str, DataFrame], delivered: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The exports followed by a delivery of further rows for each."""
    return {name: df.unionByName(delivered[name]) for name, df in raw.items()}


def silver_build(raw: dict[str, DataFrame], catalog: DataFrame, tables: Tables, checks: Tables | None = None,
                 buckets: int | None = None) -> DataFrame:
    """Publish the product and customer dimensions, then the two facts; report rows written.

    With ``checks`` the per-platform validation report over the written facts is published there.
    ``buckets`` is the number of buckets by order id in which ``raw`` is stored; the facts are then stored in as many.
    """
    # Cleaning works row by row or within an order, so each table cleans what it reads: cheaper than storing cleaned channels.
    m = Model(catalog.sparkSession, None, product_catalog=catalog, **raw)
    tables.publish({name: getattr(m, name) for name in SILVER_TABLES[:2]})
    tables.publish({name: getattr(m, name) for name in SILVER_TABLES[2:]},
                   {name: (buckets, "order_id") for name in SILVER_TABLES[2:]} if buckets else None)
    if checks is not None:
        checks.publish({"silver_validation_report": reports.silver_validation_report(
            stack_facts(tables.read("fact_orders"), tables.read("fact_financials")))})
    return _counts(tables, SILVER_TABLES)


def gold_build(tables: Tables, checks: Tables | None = None) -> DataFrame:
    """Aggregate the published star schema into the four marts; report rows written.

    The marts read only the silver tables, so rebuilding gold alone gives
    identical marts.  With ``checks`` the gold reports (monthly
    GMV, top products, channel margins, early retention) are published there.
    """
    orders, fin, products = (tables.read(name) for name in ("fact_orders", "fact_financials", "dim_products"))
    gold = tables.publish({
        "daily_sales_summary": marts.daily_sales_summary(orders),
        "product_performance": marts.product_performance(orders, products),
        "channel_analysis": marts.channel_analysis(fin),
        "customer_cohort": marts.customer_cohort(orders),
    })
    if checks is not None:
        checks.publish({
            "monthly_gmv": reports.monthly_gmv(gold["daily_sales_summary"]),
            "top_products_by_name": reports.top_products_by_name(gold["product_performance"]),
            "channel_margin_summary": reports.channel_margin_summary(gold["channel_analysis"]),
            "early_retention": reports.early_retention(gold["customer_cohort"]),
        })
    return _counts(tables, GOLD_TABLES)


def refresh(raw: dict[str, DataFrame], catalog: DataFrame, tables: Tables, checks: Tables | None = None,
            buckets: int | None = None) -> DataFrame:
    """Raw landing, then silver, then gold; an exception in a layer stops the later ones.

    ``buckets`` is for :func:`raw_landing`.  Returns one row per table written: (layer, table_name, row_count).
    """
    if buckets is None:
        buckets = bucket_count(raw)
        raw = by_order(raw, buckets)
    raw_landing(raw, tables, buckets)
    silver_build({name: tables.read(name) for name in RAW_EXPORTS}, catalog, tables, checks, buckets)
    gold_build(tables, checks)
    return union_all([_counts(tables, names, layer) for layer, names in LAYERS.items()])


LAYERS = {"raw": RAW_EXPORTS, "silver": SILVER_TABLES, "gold": GOLD_TABLES}


def changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of ``after`` that are not in ``before`` and the reverse: the table's columns, ``change`` and ``copies``.

    Repeated rows are paired one to one, so a row that stands three times before and once after is removed twice.
    """
    names, numbers = [f"`{c}`" for c in before.columns], [str(i) for i in range(len(before.columns))]
    # Under new names Spark sees that both versions lie in the same buckets, where they do, and shuffles neither.
    side = lambda df, more: df.select(*names).toDF(*numbers).withColumn("_more", F.lit(more))
    moved = side(before, -1).union(side(after, 1)).groupBy(*numbers).agg(F.sum("_more").alias("_more")).filter("_more != 0")
    return moved.select(*[F.col(n).alias(c) for n, c in zip(numbers, before.columns)],
                        F.when(F.col("_more") > 0, "added").otherwise("removed").alias("change"), F.abs("_more").alias("copies"))


def change_report(before: Tables, after: Tables, log: Tables) -> DataFrame:
    """Publish in ``log`` which rows of every table changed; one row per table with the numbers."""
    names = [name for layer in LAYERS.values() for name in layer]
    moved = log.publish({name: changes(before.read(name), after.read(name)) for name in names})
    def counted(layer, name):
        side = lambda change: F.coalesce(F.sum(F.when(F.col("change") == change, F.col("copies"))), F.lit(0)).alias(f"rows_{change}")
        return moved[name].agg(side("added"), side("removed")).crossJoin(  # one row each
            before.read(name).agg(F.count("*").alias("rows_before"))).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "rows_before",
            (F.col("rows_before") + F.col("rows_added") - F.col("rows_removed")).alias("rows_after"),
            (F.col("rows_before") - F.col("rows_removed")).alias("rows_kept"), "rows_added", "rows_removed")
    return union_all([counted(layer, name) for layer, names in LAYERS.items() for name in names])
