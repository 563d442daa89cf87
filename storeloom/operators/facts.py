"""Star schema: the order-line fact, the financial fact and the customer dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import MARKETPLACE, SOCIAL, SOCIAL_STATUS, STOREFRONT, UNKNOWN, BASE_CURRENCY
from ..functions import MONEY
from .catalog import map_sku
from .common import keep_first, union_all
from .numbering import running, spread

FACT_ORDER_COLUMNS = (
    "order_id", "platform", "order_date_utc", "product_id", "product_name", "quantity",
    "unit_price", "gross_sales", "discount_amount", "shipping", "tax", "total", "order_status",
    "customer_email", "state", "currency",
)

FACT_FINANCIAL_COLUMNS = (
    "order_id", "platform", "order_date_utc", "product_id", "gross_revenue", "platform_fee",
    "fulfillment_fee", "affiliate_commission", "net_revenue",
)

ORDER_ITEM_COLUMNS = ("order_id", "platform", "line_number") + FACT_ORDER_COLUMNS[2:]

DIM_CUSTOMER_COLUMNS = ("customer_email", "customer_name", "city", "state", "zip_code")

def _zero():
    return F.lit(0).cast(MONEY)


def storefront_order_lines(storefront: DataFrame) -> DataFrame:
    """Cleaned storefront lines in the order-fact schema."""
    return storefront.select(
        "order_id", F.lit(STOREFRONT).alias("platform"), "order_date_utc", "product_id",
        "product_name", "quantity", "unit_price", "gross_sales", "discount_amount", "shipping",
        "tax", "total", "order_status", "customer_email", "state",
        F.lit(BASE_CURRENCY).alias("currency"),
    )


def marketplace_order_lines(marketplace: DataFrame) -> DataFrame:
    """Deduplicated marketplace orders in the order-fact schema (total = price + shipping + tax)."""
    return marketplace.select(
        "order_id", F.lit(MARKETPLACE).alias("platform"), "order_date_utc", "product_id",
        "product_name", "quantity", "unit_price",
        F.col("item_price").alias("gross_sales"), _zero().alias("discount_amount"),
        F.col("shipping_price").alias("shipping"), F.col("item_tax").alias("tax"),
        (F.col("item_price") + F.col("shipping_price") + F.col("item_tax")).cast(MONEY).alias("total"),
        "order_status", F.lit(UNKNOWN).alias("customer_email"), "state",
        F.lit(BASE_CURRENCY).alias("currency"),
    )


def social_order_lines(social: DataFrame) -> DataFrame:
    """Cleaned social orders in the order-fact schema (total = seller payout)."""
    return social.select(
        "order_id", F.lit(SOCIAL).alias("platform"), "order_date_utc", "product_id",
        "product_name", "quantity",
        F.try_divide(F.col("gross_sales").cast("double"),
                     F.nullif(F.col("quantity"), F.lit(0))).alias("unit_price"),
        "gross_sales", F.col("seller_discount").alias("discount_amount"),
        _zero().alias("shipping"), _zero().alias("tax"),
        F.col("settlement_amount").alias("total"),
        F.lit(SOCIAL_STATUS).alias("order_status"), F.lit(UNKNOWN).alias("customer_email"),
        F.lit(UNKNOWN).alias("state"), F.lit(BASE_CURRENCY).alias("currency"),
    )


def fact_orders(storefront: DataFrame, marketplace: DataFrame, social: DataFrame) -> DataFrame:
    """Every channel's cleaned lines in one schema; a union, so no shuffle of its own."""
    return union_all([
        storefront_order_lines(storefront),
        marketplace_order_lines(marketplace),
        social_order_lines(social),
    ])


def marketplace_order_dates(marketplace_typed: DataFrame) -> DataFrame:
    """The kept order time of every marketplace order id.

    The dedup rule orders by time first (NULL last), so the kept row's time
    is the id's earliest time: a hash aggregate on one column instead of the
    full dedup, exact by construction.
    """
    return marketplace_typed.groupBy("order_id").agg(F.min("order_date_utc").alias("order_date_utc"))


def marketplace_financial_rows(wide: DataFrame, marketplace_dates: DataFrame, marketplace_skus: DataFrame) -> DataFrame:
    """Widened ledger rows in the financial-fact schema, dated with the kept order time.

    ``marketplace_dates`` is unique per id, so the join keeps the row count;
    ids without an order stay undated.
    """
    dates = marketplace_dates.select("order_id", "order_date_utc")
    return map_sku(wide, marketplace_skus, "sku").join(dates, "order_id", "left").select(
        "order_id", F.lit(MARKETPLACE).alias("platform"), "order_date_utc", "product_id",
        F.col("item_revenue").alias("gross_revenue"), F.col("referral_fee").alias("platform_fee"),
        F.col("fba_fee").alias("fulfillment_fee"), _zero().alias("affiliate_commission"),
        "net_revenue",
    )


def fact_financials(storefront: DataFrame, wide: DataFrame, marketplace_dates: DataFrame,
                    social: DataFrame, marketplace_skus: DataFrame) -> DataFrame:
    """Revenue, fees and net revenue per storefront line, settled marketplace item and social order."""
    sf = storefront.select(
        "order_id", F.lit(STOREFRONT).alias("platform"), "order_date_utc", "product_id",
        F.col("gross_sales").alias("gross_revenue"), _zero().alias("platform_fee"),
        _zero().alias("fulfillment_fee"), _zero().alias("affiliate_commission"),
        F.col("gross_sales").alias("net_revenue"),
    )
    mp = marketplace_financial_rows(wide, marketplace_dates, marketplace_skus)
    so = social.select(
        "order_id", F.lit(SOCIAL).alias("platform"), "order_date_utc", "product_id",
        F.col("net_sales").alias("gross_revenue"),
        (F.col("transaction_fee") + F.col("referral_fee")).cast(MONEY).alias("platform_fee"),
        _zero().alias("fulfillment_fee"), "affiliate_commission",
        F.col("settlement_amount").alias("net_revenue"),
    )
    return union_all([sf, mp, so])


def customer_order_rule():
    """A customer's earliest line: order time (NULL last), order id, then ZIP (NULL last)."""
    return [("order_date_utc", False), ("order_id", False), ("billing_zip", False)]


def known_customers(storefront: DataFrame) -> DataFrame:
    """Cleaned storefront lines with a known email."""
    return storefront.filter(F.col("customer_email") != UNKNOWN)


def dim_customers(storefront: DataFrame) -> DataFrame:
    """One row per exact email, attributes from the customer's earliest line.

    Chosen with an aggregate rather than a window, so the few wholesale
    accounts holding many orders are combined map-side, not sorted in one task.
    """
    kept = keep_first(
        known_customers(storefront), ["customer_email"], customer_order_rule(),
        ["order_date_utc", "order_id", "billing_zip", "billing_name", "billing_city", "state"])
    return kept.select(
        "customer_email", F.col("billing_name").alias("customer_name"),
        F.col("billing_city").alias("city"), "state", F.col("billing_zip").alias("zip_code"))


LINE_ORDER_FIRST = ("product_id", "product_name", "quantity", "gross_sales", "total")


def line_sort_columns() -> list[str]:
    """Order of lines within an order: product, name, quantity, gross, total, then the rest."""
    rest = [c for c in FACT_ORDER_COLUMNS if c not in LINE_ORDER_FIRST and c not in ("platform", "order_id")]
    return list(LINE_ORDER_FIRST) + rest


def _line_order() -> list:
    return [F.col(c).asc_nulls_last() for c in line_sort_columns()]


def fact_order_items(orders: DataFrame, partitions: int | None = None) -> DataFrame:
    """``fact_orders`` plus a line number making (platform, order id, line) a key.

    Lines are numbered within their order by product, name, quantity, gross
    sales and total, then the remaining columns, NULLs last; identical lines
    get consecutive numbers.  An order that holds a large share of all lines is spread over many tasks.
    """
    order, lines = ("platform", "order_id"), _line_order()
    numbered = running(spread(orders, order, lines, partitions), order, lines, {"line_number": ("sum", "1")})
    return numbered.withColumn("line_number", F.col("line_number").cast("int")).select(*ORDER_ITEM_COLUMNS)


def order_items_within(orders: DataFrame, part: str) -> DataFrame:
    """:func:`fact_order_items` for orders that lie whole in the parts that column ``part`` names; the column is kept.

    Rows already dealt out by ``part`` aren't shuffled again, but all lines of an order are numbered in one task.
    """
    lines = Window.partitionBy(part, "platform", "order_id").orderBy(*_line_order())
    return orders.withColumn("line_number", F.row_number().over(lines)).select(*ORDER_ITEM_COLUMNS, part)


COMBINED_COLUMNS = (
    "platform", "order_id", "order_date_utc", "product_id", "order_row", "fin_row", "gross_sales", "total",
    "order_status", "gross_revenue", "platform_fee", "fulfillment_fee", "affiliate_commission", "net_revenue",
)


def _money_null():
    return F.lit(None).cast(MONEY)


def stack_facts(orders: DataFrame, financials: DataFrame) -> DataFrame:
    """Both facts in one tagged relation (``order_row`` / ``fin_row`` flags), one row per fact row.

    Reports and KPIs that need measures of both facts aggregate this once
    instead of joining two aggregates.
    """
    o = orders.select(
        "platform", "order_id", "order_date_utc", "product_id", F.lit(1).alias("order_row"), F.lit(0).alias("fin_row"),
        "gross_sales", "total", "order_status", *[_money_null().alias(c) for c in COMBINED_COLUMNS[9:]])
    f = financials.select(
        "platform", "order_id", "order_date_utc", "product_id", F.lit(0).alias("order_row"), F.lit(1).alias("fin_row"),
        _money_null().alias("gross_sales"), _money_null().alias("total"), F.lit(None).cast("string").alias("order_status"),
        *COMBINED_COLUMNS[9:])
    return union_all([o, f])


def combined_facts(storefront: DataFrame, marketplace: DataFrame, wide: DataFrame, marketplace_dates: DataFrame,
                   social: DataFrame, marketplace_skus: DataFrame) -> DataFrame:
    """The same relation as :func:`stack_facts`, reading each export once.

    A storefront line and a social order each give exactly one row of both
    facts with the same keys, so one row carries both measure sets; only the
    marketplace has separate order rows (deduplicated orders) and financial
    rows (the widened ledger).
    """
    sf = storefront.select(
        F.lit(STOREFRONT).alias("platform"), "order_id", "order_date_utc", "product_id", F.lit(1).alias("order_row"),
        F.lit(1).alias("fin_row"), "gross_sales", "total", "order_status", F.col("gross_sales").alias("gross_revenue"),
        _zero().alias("platform_fee"), _zero().alias("fulfillment_fee"), _zero().alias("affiliate_commission"),
        F.col("gross_sales").alias("net_revenue"))
    so = social.select(
        F.lit(SOCIAL).alias("platform"), "order_id", "order_date_utc", "product_id", F.lit(1).alias("order_row"),
        F.lit(1).alias("fin_row"), "gross_sales", F.col("settlement_amount").alias("total"),
        F.lit(SOCIAL_STATUS).alias("order_status"), F.col("net_sales").alias("gross_revenue"),
        (F.col("transaction_fee") + F.col("referral_fee")).cast(MONEY).alias("platform_fee"),
        _zero().alias("fulfillment_fee"), "affiliate_commission", F.col("settlement_amount").alias("net_revenue"))
    mo = marketplace_order_lines(marketplace).select(
        "platform", "order_id", "order_date_utc", "product_id", F.lit(1).alias("order_row"), F.lit(0).alias("fin_row"),
        "gross_sales", "total", "order_status", *[_money_null().alias(c) for c in COMBINED_COLUMNS[9:]])
    mf = marketplace_financial_rows(wide, marketplace_dates, marketplace_skus).select(
        "platform", "order_id", "order_date_utc", "product_id", F.lit(0).alias("order_row"), F.lit(1).alias("fin_row"),
        _money_null().alias("gross_sales"), _money_null().alias("total"), F.lit(None).cast("string").alias("order_status"),
        *COMBINED_COLUMNS[9:])
    return union_all([sf, so, mo, mf])
