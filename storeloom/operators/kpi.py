"""Business KPIs and dashboard datasets computed from the star schema.

KPIs that combine the order and financial facts stack the two facts into
one tagged relation and aggregate once, instead of joining two aggregates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import PROCESSING_FEE_FIXED, PROCESSING_FEE_RATE, REFUND_STATUSES, SOCIAL, STOREFRONT
from ..functions import MONEY, day_key, money_sum, month_index, month_key, percent, quarter_key, ratio_half_up, week_start
from .common import bounded_broadcast, union_all
from .facts import known_customers

REPORTING_START = dt.datetime(2025, 1, 1)
REPORTING_END = dt.datetime(2026, 1, 1)


def _dated(df: DataFrame) -> DataFrame:
    return df.filter(F.col("order_date_utc").isNotNull())


def _is_refund():
    return F.col("order_status").isin(list(REFUND_STATUSES))


def _is_order():
    return F.col("order_row") == 1


def _fees():
    return F.col("platform_fee") + F.col("fulfillment_fee") + F.col("affiliate_commission")


def executive_summary(combined: DataFrame) -> DataFrame:
    """One row: GMV, distinct (platform, order) count, true AOV and net revenue.

    ``combined`` is the tagged relation of both facts
    (:func:`storeloom.operators.facts.combined_facts` or ``stack_facts``).
    """
    agg = combined.agg(
        money_sum(F.when(_is_order(), F.col("gross_sales"))).alias("gmv"),
        F.count_distinct(F.when(_is_order(), F.col("platform")), F.col("order_id")).alias("orders"),
        F.sum(F.when(_is_order(), F.col("total"))).alias("_total"),
        money_sum(F.when(F.col("fin_row") == 1, F.col("net_revenue"))).alias("net_revenue"),
    )
    return agg.select("gmv", "orders", ratio_half_up("_total", "orders").cast(MONEY).alias("aov"), "net_revenue")


def category_revenue(orders: DataFrame, products: DataFrame, products_small: bool | None = None,
                     platform: str | None = None) -> DataFrame:
    """GMV, units and lines by catalog category and platform (mapped lines only).

    ``platform`` restricts the page to one channel, as the dashboard's filter does.
    """
    cats = bounded_broadcast(products.select("product_id", "category"), products_small)
    if platform is not None:
        orders = orders.filter(F.col("platform") == platform)
    # summed by product first, so that a best-seller meets the catalog as one row a channel
    sums = orders.filter(F.col("product_id").isNotNull()).groupBy("product_id", "platform").agg(
        money_sum("gross_sales").alias("gmv"), F.sum("quantity").alias("units"), F.count(F.lit(1)).alias("lines"))
    return sums.join(cats, "product_id", "left").groupBy("category", "platform").agg(
        money_sum("gmv").alias("gmv"), F.sum("units").cast("bigint").alias("units"), F.sum("lines").alias("lines"))


def reporting_window(orders: DataFrame, start: dt.datetime = REPORTING_START,
                     end: dt.datetime = REPORTING_END) -> DataFrame:
    """Order lines with ``start <= order time < end`` (UTC); undated lines excluded."""
    ts = F.col("order_date_utc")
    return orders.filter((ts >= F.lit(start).cast("timestamp_ntz")) & (ts < F.lit(end).cast("timestamp_ntz")))


def gmv_by_grain(orders: DataFrame) -> DataFrame:
    """GMV and lines by day, by month and by platform in one aggregation.

    Each line is expanded into its three grain keys before the partial
    aggregate, like grouping sets; undated lines only have a platform key.
    """
    keys = F.array(
        F.struct(F.lit("day").alias("grain"), day_key("order_date_utc").alias("grain_value")),
        F.struct(F.lit("month").alias("grain"), month_key("order_date_utc").alias("grain_value")),
        F.struct(F.lit("platform").alias("grain"), F.col("platform").alias("grain_value")),
    )
    expanded = orders.select(F.explode(keys).alias("k"), "gross_sales").select("k.grain", "k.grain_value", "gross_sales")
    return expanded.filter(F.col("grain_value").isNotNull()).groupBy("grain", "grain_value").agg(
        money_sum("gross_sales").alias("gmv"), F.count(F.lit(1)).alias("lines"))


NET_REVENUE_GRAINS = {"month": ("order_month", month_key), "day": ("order_date", day_key)}


def net_revenue_kpi(combined: DataFrame, adjustments: DataFrame, grain: str = "month") -> DataFrame:
    """KPI net revenue per platform and month or day (NULL period for undated rows).

    ``combined`` is the tagged relation of both facts; ``adjustments`` is the
    per-order result of :func:`storeloom.operators.adjustments.apply_adjustments`,
    whose refunds land in their social order's period.
    """
    z = F.lit(None).cast(MONEY)
    name, key = NET_REVENUE_GRAINS[grain]
    month = key("order_date_utc").alias(name)
    is_order = _is_order()
    parts = [
        combined.select("platform", month, F.when(is_order, F.col("gross_sales")).alias("gmv"),
                        F.when(F.col("fin_row") == 1, _fees()).alias("fees"),
                        F.when(is_order & _is_refund(), F.col("gross_sales")).alias("refunds"), z.alias("adj")),
        adjustments.select(F.lit(SOCIAL).alias("platform"), month, z.alias("gmv"), z.alias("fees"),
                           z.alias("refunds"), F.col("refund_total").alias("adj")),
    ]
    agg = union_all(parts).groupBy("platform", name).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast(MONEY).alias(c) for c in ("gmv", "fees", "refunds", "adj")])
    adj = (-F.col("adj")).cast(MONEY)
    return agg.select(
        "platform", name, "gmv", "fees", "refunds", adj.alias("adjustment_refunds"),
        (F.col("gmv") + F.col("fees") - F.col("refunds") - adj).cast(MONEY).alias("net_revenue"))


def monthly_platform_gmv(orders: DataFrame) -> DataFrame:
    """GMV per platform and calendar month (dated lines), with a month index."""
    return _dated(orders).groupBy("platform", month_index("order_date_utc").alias("month_idx")).agg(
        money_sum("gross_sales").alias("gmv"), month_key(F.min("order_date_utc")).alias("order_month"))


def mom_growth(orders: DataFrame) -> DataFrame:
    """Month-over-month GMV growth per platform against the previous calendar month.

    The window runs over the small monthly aggregate; a range frame of
    exactly one month back leaves gap months unbridged.
    """
    monthly = monthly_platform_gmv(orders)
    w = Window.partitionBy("platform").orderBy("month_idx").rangeBetween(-1, -1)
    prev = F.max("gmv").over(w)
    return monthly.select(
        "platform", "order_month", "gmv", prev.cast(MONEY).alias("prev_gmv"),
    ).withColumn("mom_growth_pct", percent(F.col("gmv") - F.col("prev_gmv"), "prev_gmv"))


def true_aov(orders: DataFrame) -> DataFrame:
    """Average order value per platform and month: revenue / distinct orders."""
    agg = _dated(orders).groupBy("platform", month_key("order_date_utc").alias("order_month")).agg(
        F.count_distinct("order_id").alias("orders"), money_sum("total").alias("revenue"))
    return agg.withColumn("aov", ratio_half_up("revenue", "orders").cast(MONEY))


def discount_rate_kpi(orders: DataFrame) -> DataFrame:
    """Discounts as a share of GMV, and the share of orders given a discount, per platform and month.

    Dated lines are first reduced to one row per order (its gross, its
    discounts, whether any line was discounted), combined map-side, so the
    monthly totals and both order counts come from one small second
    aggregation instead of two distinct counts over lines.
    """
    per_order = _dated(orders).groupBy(
        "platform", month_key("order_date_utc").alias("order_month"), "order_id").agg(
        F.sum("gross_sales").alias("gross"), F.sum("discount_amount").alias("disc"),
        F.max(F.col("discount_amount") > 0).alias("discounted"))
    agg = per_order.groupBy("platform", "order_month").agg(
        money_sum("gross").alias("gmv"), money_sum("disc").alias("discounts"),
        F.count(F.lit(1)).alias("orders"), F.count_if("discounted").alias("discounted_orders"))
    return agg.select(
        "platform", "order_month", "gmv", "discounts", percent("discounts", "gmv").alias("discount_rate_pct"),
        "orders", "discounted_orders", percent("discounted_orders", "orders").alias("discounted_order_share_pct"))


def sales_by_state(orders: DataFrame) -> DataFrame:
    """Lines, orders, units and GMV per platform, UTC month and state (billing or shipping), dated lines."""
    return _dated(orders).groupBy(
        "platform", month_key("order_date_utc").alias("order_month"), "state").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("order_id").alias("orders"),
        F.sum("quantity").cast("bigint").alias("units"), money_sum("gross_sales").alias("gmv"))


PERIODS = {"month": ("order_month", month_key), "quarter": ("order_quarter", quarter_key)}


def top_skus_by_period(orders: DataFrame, products: DataFrame, k: int = 10,
                       products_small: bool | None = None, period: str = "month") -> DataFrame:
    """Top ``k`` products by revenue across channels in each month or quarter, ties by product id.

    The rank filter lets Spark keep only the top ``k`` per period in each
    task before the shuffle (a partial window group limit).
    """
    name, key = PERIODS[period]
    per = _dated(orders).filter(F.col("product_id").isNotNull()).groupBy(
        key("order_date_utc").alias(name), "product_id").agg(
        money_sum("gross_sales").alias("revenue"), F.sum("quantity").cast("bigint").alias("units"))
    w = Window.partitionBy(name).orderBy(F.col("revenue").desc_nulls_last(), F.col("product_id"))
    ranked = per.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    names = bounded_broadcast(products.select("product_id", "product_name"), products_small)
    return ranked.join(names, "product_id", "left").select(
        name, "rank", "product_id", "product_name", "revenue", "units")


def _social_refund_orders(adjustments_raw: DataFrame) -> DataFrame:
    return adjustments_raw.filter(F.col("adjustment_type") == "Refund").select(
        F.lit(SOCIAL).alias("platform"), F.col("related_order_id").alias("order_id"))


def _refund_rate_by(orders: DataFrame, adjustments_raw: DataFrame, grain) -> DataFrame:
    """Share of orders refunded or cancelled per ``grain`` (platform plus one more column).

    An order counts in each group it has a line in; it is refunded there when
    one of those lines has a refund status, or when the (social) order has a
    refund adjustment.  Lines are first reduced to one row per (platform,
    group, order), combined map-side, so even an order holding a large share
    of all lines reaches the join as a few rows (one per group value); the
    adjustment side is reduced to distinct order ids, so the join never
    multiplies rows.
    """
    name, value = grain
    lines = orders.select("platform", "order_id", value.alias(name), _is_refund().alias("refund"))
    per_order = lines.groupBy("platform", name, "order_id").agg(F.max("refund").alias("refund"))
    adj = _social_refund_orders(adjustments_raw).distinct().withColumn("adj_refund", F.lit(True))
    flagged = per_order.join(adj, ["platform", "order_id"], "left")
    refunded = F.col("refund") | F.coalesce(F.col("adj_refund"), F.lit(False))
    out = flagged.groupBy("platform", name).agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(refunded).alias("refunded_orders"))
    return out.withColumn("refund_rate_pct", percent("refunded_orders", "orders"))


def refund_rate_by_product(orders: DataFrame, adjustments_raw: DataFrame) -> DataFrame:
    """Share of orders refunded or cancelled per platform and product (mapped lines)."""
    mapped = orders.filter(F.col("product_id").isNotNull())
    return _refund_rate_by(mapped, adjustments_raw, ("product_id", F.col("product_id")))


def refund_rate_by_month(orders: DataFrame, adjustments_raw: DataFrame) -> DataFrame:
    """Share of orders refunded or cancelled per platform and UTC order month (NULL for undated lines)."""
    return _refund_rate_by(orders, adjustments_raw, ("order_month", month_key("order_date_utc")))


def refund_rate_kpi(orders: DataFrame, adjustments_raw: DataFrame) -> DataFrame:
    """Share of orders refunded or cancelled per platform, social refund adjustments included.

    Order lines and refund adjustments are stacked and grouped by (platform,
    order id), so adjustments for unknown orders drop out without a join.
    """
    lines = orders.select("platform", "order_id", F.lit(True).alias("in_fact"), _is_refund().alias("refund"))
    adj = _social_refund_orders(adjustments_raw).select(
        "platform", "order_id", F.lit(False).alias("in_fact"), F.lit(True).alias("refund"))
    per_order = union_all([lines, adj]).groupBy("platform", "order_id").agg(
        F.max("in_fact").alias("in_fact"), F.max("refund").alias("refund"))
    out = per_order.filter("in_fact").groupBy("platform").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if("refund").alias("refunded_orders"))
    return out.withColumn("refund_rate_pct", percent("refunded_orders", "orders"))


def fee_ratio_kpi(combined: DataFrame) -> DataFrame:
    """All channel fees as a percentage of GMV per platform and month (dated rows)."""
    agg = _dated(combined).groupBy("platform", month_key("order_date_utc").alias("order_month")).agg(
        money_sum(F.when(_is_order(), F.col("gross_sales"))).alias("gmv"),
        F.abs(F.coalesce(F.sum(F.when(F.col("fin_row") == 1, _fees())), F.lit(0))).cast(MONEY).alias("fees"),
        F.count_if(_is_order()).alias("_order_rows"))
    ratio = F.when(F.col("_order_rows") > 0, percent("fees", "gmv"))
    return agg.select("platform", "order_month", "gmv", "fees", ratio.alias("fee_ratio_pct"))


def channel_mix(orders: DataFrame) -> DataFrame:
    """Each platform's share of the month's GMV (window over the small monthly aggregate)."""
    monthly = monthly_platform_gmv(orders)
    month_gmv = F.sum("gmv").over(Window.partitionBy("month_idx")).cast(MONEY)
    return monthly.select("order_month", "platform", "gmv", month_gmv.alias("month_gmv")).withColumn(
        "share_pct", percent("gmv", "month_gmv"))


def repeat_purchase_rate(orders: DataFrame) -> DataFrame:
    """Share of storefront customers with two or more distinct orders in each quarter."""
    lines = known_customers(_dated(orders.filter(F.col("platform") == STOREFRONT)))
    per_customer = lines.groupBy(quarter_key("order_date_utc").alias("quarter"), "customer_email").agg(
        F.count_distinct("order_id").alias("orders"))
    out = per_customer.groupBy("quarter").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("orders") >= 2).alias("repeat_customers"))
    return out.withColumn("repeat_rate_pct", percent("repeat_customers", "customers"))


def creator_roi(social: DataFrame) -> DataFrame:
    """Creator-driven social GMV per dollar of commission, by normalised handle and month."""
    creator = F.lower(F.regexp_replace(F.col("affiliate_creator"), r"^\s+|\s+$", ""))
    rows = social.withColumn("creator", creator).filter(F.col("creator").isNotNull() & (F.col("creator") != ""))
    agg = rows.groupBy("creator", month_key("order_date_utc").alias("order_month")).agg(
        F.count(F.lit(1)).alias("orders"),
        money_sum("gross_sales").alias("creator_gmv"),
        F.abs(F.sum("affiliate_commission")).cast(MONEY).alias("commission"))
    return agg.withColumn("roi", ratio_half_up("creator_gmv", "commission").cast("double"))


def creator_monthly_leaderboard(social: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` creators per UTC month by creator-driven social GMV, with the month's social orders and GMV.

    Creators are normalised handles as in :func:`creator_roi`; the month's
    social GMV counts every dated social order, organic ones included.  Ties
    go to the smaller handle.  One aggregation over the grouping sets
    (month, creator) and (month) gives both the per-creator sums and the month
    totals (``grouping_id`` tells a total from the organic, NULL-creator
    group), combined map-side.  Each month's total
    row is ranked ahead of its creators, so the rank filter keeps the total
    and the top ``k`` creators per month in each task before the shuffle; the
    total is then read back by a window over at most ``k + 1`` rows, so no
    task ever holds all creators of a month.
    """
    creator = F.lower(F.regexp_replace(F.col("affiliate_creator"), r"^\s+|\s+$", ""))
    dated = social.filter(F.col("order_date_utc").isNotNull()).withColumn("order_month", month_key("order_date_utc"))
    rows = dated.select("order_month", F.when(creator != "", creator).alias("creator"), "gross_sales")
    sums = rows.groupingSets([["order_month", "creator"], ["order_month"]], "order_month", "creator").agg(
        F.grouping_id().alias("_level"), F.count(F.lit(1)).alias("orders"),
        money_sum("gross_sales").alias("creator_gmv"))
    total = F.col("_level") == 1
    kept = sums.filter(total | ((F.col("_level") == 0) & F.col("creator").isNotNull()))
    w = Window.partitionBy("order_month").orderBy(
        F.col("_level").desc(), F.col("creator_gmv").desc_nulls_last(), F.col("creator"))
    top = kept.withColumn("_pos", F.row_number().over(w)).filter(F.col("_pos") <= k + 1)
    month = Window.partitionBy("order_month")
    with_totals = top.select(
        "order_month", "_level", "_pos", "creator", "orders", "creator_gmv",
        F.max(F.when(total, F.col("orders"))).over(month).alias("social_orders"),
        F.max(F.when(total, F.col("creator_gmv"))).over(month).cast(MONEY).alias("social_gmv"))
    return with_totals.filter(F.col("_level") == 0).select(
        "order_month", (F.col("_pos") - 1).cast("int").alias("rank"), "creator", "orders", "creator_gmv",
        "social_orders", "social_gmv", percent("creator_gmv", "social_gmv").alias("share_pct"))


def period_over_period(orders: DataFrame) -> DataFrame:
    """Weekly GMV per platform against the previous week and the same week a year earlier."""
    weekly = _dated(orders).groupBy("platform", week_start("order_date_utc").alias("week_start")).agg(
        money_sum("gross_sales").alias("gmv"))
    week_idx = F.datediff(F.col("week_start"), F.lit(dt.date(1970, 1, 5))) / 7
    base = Window.partitionBy("platform").orderBy("_w")
    out = weekly.withColumn("_w", week_idx.cast("int")).select(
        "platform", "week_start", "gmv",
        F.max("gmv").over(base.rangeBetween(-1, -1)).cast(MONEY).alias("prev_week_gmv"),
        F.max("gmv").over(base.rangeBetween(-52, -52)).cast(MONEY).alias("prev_year_gmv"))
    return out.withColumn("wow_pct", percent(F.col("gmv") - F.col("prev_week_gmv"), "prev_week_gmv")).withColumn(
        "yoy_pct", percent(F.col("gmv") - F.col("prev_year_gmv"), "prev_year_gmv"))


def unique_orders_approx(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day and platform: exact line count and a HyperLogLog++ distinct-order estimate."""
    return _dated(orders).groupBy(day_key("order_date_utc").alias("order_date"), "platform").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.approx_count_distinct("order_id", rsd).cast("bigint").alias("approx_unique_orders"))


def order_value_quantiles_approx(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile order value per platform.

    Order values are exact sums per (platform, order); the quantiles use
    Spark's mergeable quantile sketch (rank error about 1/accuracy), whose
    results are always actual order values.
    """
    per_order = orders.groupBy("platform", "order_id").agg(F.sum("total").alias("value")).filter(
        F.col("value").isNotNull())
    q = F.percentile_approx("value", [0.5, 0.9], accuracy)
    return per_order.groupBy("platform").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q")).select(
        "platform", "orders", F.col("_q")[0].cast(MONEY).alias("p50"), F.col("_q")[1].cast(MONEY).alias("p90"))


def storefront_processing_fee(storefront: DataFrame) -> DataFrame:
    """Estimated payment processing fee (2.9% + 30 cents) once per paid storefront order."""
    agg = storefront.filter(F.col("order_status") == "paid").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), money_sum("total").alias("order_total"))
    fee = (-F.round(F.col("order_total") * F.lit(PROCESSING_FEE_RATE) + F.lit(PROCESSING_FEE_FIXED), 2)).cast(MONEY)
    return agg.withColumn("processing_fee", fee).withColumn(
        "net_after_fee", (F.col("order_total") + F.col("processing_fee")).cast(MONEY))
