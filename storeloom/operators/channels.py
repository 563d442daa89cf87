"""Channel cleaners: one export in, cleaned typed lines out.

Each cleaner is a pure ``DataFrame -> DataFrame`` function over the raw
export and the platform's slice of the SKU crosswalk.  Raw columns not in
the cleaned schema can be carried along with ``extra`` (used by audits
that report raw values, such as unmapped SKUs).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import BASE_CURRENCY, CAD_TO_USD, FIXED_RATE_CURRENCY, UNKNOWN, VOIDED_STATUS
from ..functions import money, parse_iso_utc, parse_mdy_midnight
from .catalog import map_sku
from .common import default_blank, exclude_status, keep_first

STOREFRONT_COLUMNS = (
    "order_id", "order_date_utc", "product_id", "customer_email", "order_status", "quantity",
    "product_name", "unit_price", "gross_sales", "discount_amount", "shipping", "tax", "total",
    "state", "billing_name", "billing_city", "billing_zip",
)

MARKETPLACE_COLUMNS = (
    "order_id", "order_date_utc", "order_status", "fulfillment_channel", "sku", "product_id",
    "product_name", "quantity", "unit_price", "item_price", "item_tax", "shipping_price", "state",
)

SOCIAL_MONEY = (
    "gross_sales", "seller_discount", "net_sales", "transaction_fee", "referral_fee",
    "affiliate_commission", "settlement_amount",
)

SOCIAL_COLUMNS = (
    "order_id", "order_date_utc", "product_id", "product_name", "quantity", "currency",
    "original_currency", "gross_sales", "seller_discount", "net_sales", "transaction_fee",
    "referral_fee", "affiliate_creator", "affiliate_commission", "settlement_amount",
)


def storefront_lines(raw: DataFrame) -> DataFrame:
    """Storefront lines that are reported: status present and not voided."""
    return exclude_status(raw, "financial_status", [VOIDED_STATUS])


def clean_storefront(raw: DataFrame, skus: DataFrame, extra=(), observation=None) -> DataFrame:
    """Drop voided and status-less lines, read payment time as UTC, map SKUs, default emails.

    Repeated export lines stay; emails keep their case and spaces, only NULL
    or empty ones become ``'unknown'``.  With a ``pyspark.sql.Observation``,
    the job also reports ``rows`` and ``removed`` (voided or status-less
    lines) as it runs, without a separate pass.
    """
    if observation is not None:
        status = F.col("financial_status")
        raw = raw.observe(observation, F.count(F.lit(1)).alias("rows"),
                          F.count_if(status.isNull() | (status == VOIDED_STATUS)).alias("removed"))
    kept = storefront_lines(raw)
    mapped = map_sku(kept, skus, "lineitem_sku")
    return mapped.select(
        F.col("order_name").alias("order_id"),
        parse_iso_utc("paid_at").alias("order_date_utc"),
        "product_id",
        default_blank("email", UNKNOWN).alias("customer_email"),
        F.col("financial_status").alias("order_status"),
        F.col("lineitem_quantity").alias("quantity"),
        F.col("lineitem_name").alias("product_name"),
        F.col("lineitem_price").alias("unit_price"),
        money("subtotal").alias("gross_sales"),
        money("discount_amount").alias("discount_amount"),
        money("shipping").alias("shipping"),
        money("taxes").alias("tax"),
        money("total").alias("total"),
        F.col("billing_province").alias("state"),
        "billing_name", "billing_city", "billing_zip",
        *extra,
    )


def marketplace_typed(raw: DataFrame) -> DataFrame:
    """Marketplace rows with the UTC order time parsed, every status kept."""
    return raw.withColumn("order_date_utc", parse_iso_utc("purchase_date"))


def marketplace_order_rule(latest: bool = False):
    """Ordering that picks the kept row among rows sharing an order id.

    Earliest (or latest) order time first with NULL times last; the kept
    columns (:data:`MARKETPLACE_TIE_COLUMNS`, smallest SKU, then item price,
    then the other columns in export order) break any remaining tie.
    """
    return [("unix_micros(cast(order_date_utc as timestamp))", latest)]


MARKETPLACE_TIE_COLUMNS = (
    "sku", "item_price", "purchase_date", "order_status", "fulfillment_channel", "asin",
    "product_name", "quantity", "currency", "item_tax", "shipping_price", "ship_city",
    "ship_state", "ship_postal_code", "ship_country", "order_date_utc",
)


def dedup_marketplace(typed: DataFrame, latest: bool = False, extra_aggs=()) -> DataFrame:
    """One row per marketplace order id under :func:`marketplace_order_rule`."""
    return keep_first(typed, ["order_id"], marketplace_order_rule(latest), list(MARKETPLACE_TIE_COLUMNS),
                      extra_aggs)


def marketplace_dedup_latest(raw: DataFrame) -> DataFrame:
    """Alternative dedup keeping the latest purchase per order id, with the id's row count."""
    kept = dedup_marketplace(marketplace_typed(raw), latest=True,
                             extra_aggs=[F.count(F.lit(1)).alias("duplicate_rows")])
    return kept.select("order_id", "order_date_utc", "order_status", "sku", "quantity",
                       money("item_price").alias("item_price"), "duplicate_rows")


def clean_marketplace(raw: DataFrame, skus: DataFrame, observation=None) -> DataFrame:
    """Deduplicate to one row per order id (earliest purchase), UTC time, product id.

    With a ``pyspark.sql.Observation``, the job reports ``rows`` (export
    rows), ``kept`` (order ids) and ``removed`` (duplicate rows dropped).
    """
    if observation is None:
        return conform_marketplace(dedup_marketplace(marketplace_typed(raw)), skus)
    kept = dedup_marketplace(marketplace_typed(raw), extra_aggs=[F.count(F.lit(1)).alias("_rows")])
    kept = kept.observe(observation, F.sum("_rows").alias("rows"), F.count(F.lit(1)).alias("kept"),
                        (F.sum("_rows") - F.count(F.lit(1))).alias("removed"))
    return conform_marketplace(kept.drop("_rows"), skus)


def conform_marketplace(kept: DataFrame, skus: DataFrame) -> DataFrame:
    """Map SKUs and shape deduplicated marketplace rows into the cleaned schema."""
    mapped = map_sku(kept, skus, "sku")
    return mapped.select(
        "order_id", "order_date_utc", "order_status", "fulfillment_channel", "sku", "product_id",
        "product_name", "quantity",
        F.try_divide(F.col("item_price"), F.nullif(F.col("quantity"), F.lit(0))).alias("unit_price"),
        money("item_price").alias("item_price"),
        money("item_tax").alias("item_tax"),
        money("shipping_price").alias("shipping_price"),
        F.col("ship_state").alias("state"),
    )


def fixed_rate(currency) -> Column:
    """USD per unit of ``currency`` at the fixed rates: 1 for USD, the CAD rate for CAD, else NULL."""
    currency = F.col(currency) if isinstance(currency, str) else currency
    return (F.when(currency == BASE_CURRENCY, F.lit(Decimal("1")))
             .when(currency == FIXED_RATE_CURRENCY, F.lit(CAD_TO_USD)))


def fixed_rate_usd(amount, currency, rate: Column | None = None) -> Column:
    """An amount in USD at the fixed rate, rounded half-up to cents (NULL for other currencies)."""
    rate = fixed_rate(currency) if rate is None else rate
    return F.round(money(amount) * rate, 2).cast("decimal(18,2)")


def clean_social(raw: DataFrame, skus: DataFrame, extra=(), observation=None) -> DataFrame:
    """Parse the strict month/day/year date, convert amounts to USD, map SKUs.

    With a ``pyspark.sql.Observation``, the job reports ``date_failures``,
    ``cad_rows`` and ``unmapped_skus`` as it runs.
    """
    mapped = map_sku(raw, skus, "sku_id").withColumn("_rate", fixed_rate("currency"))
    if observation is not None:
        mapped = mapped.observe(
            observation,
            F.count_if(parse_mdy_midnight("order_date").isNull()).alias("date_failures"),
            F.count_if(F.col("currency") == FIXED_RATE_CURRENCY).alias("cad_rows"),
            F.count_if(F.col("product_id").isNull()).alias("unmapped_skus"))
    return mapped.select(
        "order_id",
        parse_mdy_midnight("order_date").alias("order_date_utc"),
        "product_id", "product_name", "quantity",
        F.lit(BASE_CURRENCY).alias("currency"),
        F.col("currency").alias("original_currency"),
        *[fixed_rate_usd(c, None, F.col("_rate")).alias(c) for c in SOCIAL_MONEY[:5]],
        "affiliate_creator",
        *[fixed_rate_usd(c, None, F.col("_rate")).alias(c) for c in SOCIAL_MONEY[5:]],
        *extra,
    )
