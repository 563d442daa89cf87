"""Reporting marts built from the star schema.

All marts aggregate the facts directly; no mart is rolled up from another
mart's rounded or distinct-count values unless the report asks for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import REFUND_STATUSES, STOREFRONT
from ..functions import MONEY, day_key, mean_half_up, money_sum, month_index, month_key, percent
from .common import bounded_broadcast
from .facts import known_customers


def daily_sales_summary(orders: DataFrame) -> DataFrame:
    """Dated order lines by UTC day and platform.

    ``order_count`` counts lines and ``avg_order_value`` is the mean gross
    sales per line; ``unique_orders`` is the exact distinct order count.
    """
    dated = orders.filter(F.col("order_date_utc").isNotNull()).withColumn(
        "order_date", day_key("order_date_utc"))
    out = dated.groupBy("order_date", "platform").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.count_distinct("order_id").alias("unique_orders"),
        money_sum("gross_sales").alias("gmv"),
        money_sum("discount_amount").alias("total_discounts"),
        money_sum("total").alias("total_revenue"),
        mean_half_up("gross_sales").alias("avg_order_value"),
        F.sum("quantity").cast("bigint").alias("units_sold"),
    )
    return out.withColumn("order_month", F.substring("order_date", 1, 7))


def _is_refund():
    return F.col("order_status").isin(list(REFUND_STATUSES))


def product_month_groups(orders: DataFrame) -> DataFrame:
    """Mapped order lines with their UTC month (NULL for undated lines)."""
    return orders.filter(F.col("product_id").isNotNull()).withColumn(
        "order_month", month_key("order_date_utc"))


def product_performance(orders: DataFrame, products: DataFrame, products_small: bool | None = None) -> DataFrame:
    """Mapped lines by product, platform and month with catalog attributes and refunds.

    Refunded lines are counted in the same aggregation (one scan, one
    shuffle).  As in the source mart, the undated group never receives
    refunds; :func:`product_refund_rate_null_safe` counts them.
    """
    agg = product_month_groups(orders).groupBy("product_id", "platform", "order_month").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("quantity").cast("bigint").alias("units_sold"),
        money_sum("gross_sales").alias("gmv"),
        mean_half_up("gross_sales").alias("avg_selling_price"),
        F.count_if(_is_refund()).alias("_refunds"),
    )
    refunds = F.when(F.col("order_month").isNull(), F.lit(0)).otherwise(F.col("_refunds")).cast("bigint")
    attrs = bounded_broadcast(
        products.select("product_id", "product_name", "category", "base_price_usd"), products_small)
    return agg.withColumn("refund_count", refunds).join(attrs, "product_id", "left").select(
        "product_id", "platform", "order_month", "order_count", "units_sold", "gmv",
        "avg_selling_price", "product_name", "category",
        F.col("base_price_usd").cast(MONEY).alias("base_price_usd"),
        "refund_count", percent("refund_count", "order_count").alias("refund_rate"),
    )


def product_refund_rate_null_safe(orders: DataFrame) -> DataFrame:
    """Refund counts and rates per product, platform and month, undated group included."""
    agg = product_month_groups(orders).groupBy("product_id", "platform", "order_month").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.count_if(_is_refund()).cast("bigint").alias("refund_count"),
    )
    return agg.withColumn("refund_rate", percent("refund_count", "order_count"))


def channel_analysis(financials: DataFrame) -> DataFrame:
    """Dated financial rows by platform and month: sums, total fees, fee ratio and margin."""
    dated = financials.filter(F.col("order_date_utc").isNotNull()).withColumn(
        "order_month", month_key("order_date_utc"))
    agg = dated.groupBy("platform", "order_month").agg(
        F.count(F.lit(1)).alias("order_count"),
        money_sum("gross_revenue").alias("gross_revenue"),
        money_sum("platform_fee").alias("platform_fees"),
        money_sum("fulfillment_fee").alias("fulfillment_fees"),
        money_sum("affiliate_commission").alias("affiliate_costs"),
        money_sum("net_revenue").alias("net_revenue"),
    )
    fees = (F.col("platform_fees") + F.col("fulfillment_fees") + F.col("affiliate_costs")).cast(MONEY)
    return agg.withColumn("total_fees", fees).withColumn(
        "fee_ratio_pct", percent(F.abs(F.col("total_fees")), "gross_revenue")).withColumn(
        "net_margin_pct", percent("net_revenue", "gross_revenue"))


def customer_months(orders: DataFrame) -> DataFrame:
    """Known, dated storefront lines reduced to one row per (customer, month).

    The reduction is an aggregate combined before the shuffle, so customers
    with very many lines (wholesale accounts) cost no more than others in
    the later per-customer steps, which see at most one row per month.
    """
    lines = known_customers(orders.filter(
        (F.col("platform") == STOREFRONT) & F.col("order_date_utc").isNotNull()))
    return lines.groupBy("customer_email", month_index("order_date_utc").alias("month_idx")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("gross_sales").alias("gross"),
    )


def _month_label(idx):
    return F.format_string("%04d-%02d", (idx / 12).cast("int"), (idx % 12 + 1).cast("int"))


def customer_cohort(orders: DataFrame) -> DataFrame:
    """Acquisition cohorts of storefront customers by whole months since first purchase.

    Each (customer, month) row is unique after :func:`customer_months`, so
    active customers per cell are a plain count; the cohort size is the
    offset-0 cell, which every customer of the cohort reaches.
    """
    cm = customer_months(orders)
    first = F.min("month_idx").over(Window.partitionBy("customer_email"))
    cells = cm.withColumn("cohort_idx", first).groupBy("cohort_idx", "month_idx").agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.sum("lines").cast("bigint").alias("order_count"),
        F.sum("gross").cast(MONEY).alias("cohort_revenue"),
    )
    size = F.max(F.when(F.col("month_idx") == F.col("cohort_idx"), F.col("active_customers"))).over(
        Window.partitionBy("cohort_idx"))
    return cells.select(
        _month_label(F.col("cohort_idx")).alias("cohort_month"),
        (F.col("month_idx") - F.col("cohort_idx")).cast("int").alias("months_since_first"),
        "active_customers", "order_count", "cohort_revenue",
        size.cast("bigint").alias("cohort_size"),
    ).withColumn("retention_rate_pct", percent("active_customers", "cohort_size"))


def customer_first_purchase(orders: DataFrame) -> DataFrame:
    """Per known storefront customer: first purchase, cohort month, orders and lifetime gross."""
    lines = known_customers(orders.filter(
        (F.col("platform") == STOREFRONT) & F.col("order_date_utc").isNotNull()))
    agg = lines.groupBy("customer_email").agg(
        F.min(F.struct("order_date_utc", "order_id")).alias("_first"),
        F.count_distinct("order_id").alias("order_count"),
        F.count(F.lit(1)).alias("line_count"),
        money_sum("gross_sales").alias("lifetime_gross"),
    )
    return agg.select(
        "customer_email", F.col("_first.order_date_utc").alias("first_order_utc"),
        F.col("_first.order_id").alias("first_order_id"),
        month_key("_first.order_date_utc").alias("cohort_month"),
        "order_count", "line_count", "lifetime_gross",
    )
