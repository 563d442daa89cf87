"""What is left of sales after fees and refunds, and fees charged beyond their agreed rates."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import MARKETPLACE, SOCIAL, STOREFRONT
from ..functions import MONEY, money, money_sum
from .adjustments import adjustments_per_order
from .catalog import map_sku
from .common import union_all
from .kpi import storefront_processing_fee

# Agreed fees: the marketplace's share of the principal and its price for fulfilling one unit ...
MARKETPLACE_REFERRAL_RATE = Decimal("0.15")
FULFILLMENT_PER_UNIT = Decimal("6.50")
# ... and, of the social shop, the share of net sales for each fee and the column it is charged in.
SOCIAL_RATES = (
    ("transaction", "transaction_fee", Decimal("0.02")),
    ("referral", "referral_fee", Decimal("0.05")),
    ("creator", "affiliate_commission", Decimal("0.20")),
)
TOLERANCE = Decimal("0.01")


def _sum(*columns: str) -> Column:
    """The columns added up, NULL amounts as 0."""
    return sum((F.coalesce(F.col(c), F.lit(0)) for c in columns[1:]), F.coalesce(F.col(columns[0]), F.lit(0)))


def _storefront_earnings(lines: DataFrame) -> DataFrame:
    """Storefront revenue and refunds per product, with each order's payment fee divided among its paid lines.

    Lines are summed per order and product before they meet the order's fee, so an order
    with very many lines is one row a product in the join.
    """
    paid = F.col("order_status") == "paid"
    revenue = _sum("gross_sales", "shipping") - _sum("discount_amount")
    sold = lines.groupBy("order_id", "product_id").agg(
        F.sum(revenue).alias("revenue"), F.sum(F.when(F.col("order_status") == "refunded", revenue)).alias("refunds"),
        F.count_if(paid).alias("paid_lines"), F.sum(F.when(paid, F.col("total"))).alias("paid_total"))
    fees = storefront_processing_fee(lines).select("order_id", "lines", "order_total", "processing_fee")
    part = F.when(F.coalesce("order_total", F.lit(0)) == 0, F.col("paid_lines") / F.col("lines")).otherwise(
        F.coalesce("paid_total", F.lit(0)).cast("double") / F.col("order_total").cast("double"))
    return sold.join(fees, "order_id", "left").select(
        F.lit(STOREFRONT).alias("platform"), "product_id", "revenue",
        (F.col("processing_fee").cast("double") * part).alias("fees"), "refunds")


def product_earnings(storefront: DataFrame, wide: DataFrame, marketplace_skus: DataFrame, social: DataFrame,
                     adjustments_raw: DataFrame) -> DataFrame:
    """Revenue, fees, refunds and what remains of them per platform and product, undated sales included.

    Fees are negative.  Storefront fees are the estimated payment fees, marketplace fees those of the
    widened ledger ``wide``, and social fees include creators' commissions; social refunds are the order's adjustments.
    """
    settled = map_sku(wide, marketplace_skus, "sku").select(
        F.lit(MARKETPLACE).alias("platform"), "product_id", _sum("item_revenue", "shipping_revenue").alias("revenue"),
        _sum("referral_fee", "fba_fee").cast("double").alias("fees"), F.lit(0).cast(MONEY).alias("refunds"))
    adjusted = social.join(adjustments_per_order(adjustments_raw), "order_id", "left").select(
        F.lit(SOCIAL).alias("platform"), "product_id", _sum("net_sales").alias("revenue"),
        _sum("transaction_fee", "referral_fee", "affiliate_commission").cast("double").alias("fees"),
        (-_sum("refund_total", "correction_total")).alias("refunds"))
    zero = F.lit(0).cast(MONEY)
    sums = union_all([_storefront_earnings(storefront), settled, adjusted]).groupBy("platform", "product_id").agg(
        money_sum("revenue").alias("revenue"), F.coalesce(F.sum("fees"), F.lit(0.0)).alias("fees"),
        F.coalesce(money_sum("refunds"), zero).alias("refunds"))
    revenue = F.col("revenue").cast("double")
    return sums.withColumn("earnings", (F.col("revenue") - F.col("refunds")).cast("double") + F.col("fees")).withColumn(
        "earnings_pct", F.try_divide(100 * F.col("earnings"), revenue))


def fee_overcharges(ledger: DataFrame, marketplace_raw: DataFrame, social: DataFrame) -> DataFrame:
    """Orders on which a fee exceeds its agreed rate by more than a cent, one row per order and fee.

    Marketplace fees are checked over all payouts of an order id; the price for fulfilment against the units of all
    purchases under that id, and not at all when the order export lacks it.  Missing amounts aren't checked.
    """
    def fee(name: str, charged: Column, allowed: Column) -> Column:
        return F.struct(F.lit(name).alias("fee"), charged.cast(MONEY).alias("charged"), F.round(allowed, 2).cast(MONEY).alias("allowed"))

    def paid(description: str) -> Column:
        amounts = F.sum(F.when(F.col("amount_description") == description, money("amount")))
        return F.coalesce(amounts, F.lit(0)).cast(MONEY)

    settled = ledger.groupBy("order_id").agg(
        paid("Principal").alias("principal"), paid("Commission").alias("commission"),
        paid("FBAPerUnitFulfillmentFee").alias("fulfillment"))
    units = marketplace_raw.groupBy("order_id").agg(F.sum("quantity").alias("units"))
    marketplace = settled.join(units, "order_id", "left").select(
        F.lit(MARKETPLACE).alias("platform"), "order_id", F.explode(F.array(
            fee("referral", -F.col("commission"), F.col("principal") * F.lit(MARKETPLACE_REFERRAL_RATE)),
            fee("fulfillment", -F.col("fulfillment"), F.col("units") * F.lit(FULFILLMENT_PER_UNIT)))).alias("f"))
    shop = social.select(F.lit(SOCIAL).alias("platform"), "order_id", F.explode(F.array(*[
        fee(name, -F.col(column), F.col("net_sales") * F.lit(rate)) for name, column, rate in SOCIAL_RATES])).alias("f"))
    return marketplace.union(shop).select("platform", "order_id", "f.*").withColumn(
        "excess", (F.col("charged") - F.col("allowed")).cast(MONEY)).filter(F.col("excess") > F.lit(TOLERANCE))
