"""Social adjustments and dated currency conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import BASE_CURRENCY
from ..functions import MONEY, money, parse_mdy
from .channels import fixed_rate_usd
from .common import bounded_broadcast, fits_broadcast

ADJUSTMENT_COLUMNS = (
    "order_id", "order_date_utc", "settlement_amount", "adjustment_count", "refund_total",
    "correction_total", "refunded", "adjusted_settlement",
)


def adjustments_per_order(adjustments_raw: DataFrame) -> DataFrame:
    """Distinct adjustments (verbatim repeats once) summed per related order, in USD."""
    distinct = adjustments_raw.dropDuplicates()
    amount = fixed_rate_usd("adjustment_amount", "currency")
    kind = F.col("adjustment_type")
    return distinct.groupBy(F.col("related_order_id").alias("order_id")).agg(
        F.count(F.lit(1)).alias("adjustment_count"),
        F.coalesce(F.sum(F.when(kind == "Refund", amount)), F.lit(0)).cast(MONEY).alias("refund_total"),
        F.coalesce(F.sum(F.when(kind == "Correction", amount)), F.lit(0)).cast(MONEY).alias("correction_total"),
        F.max(kind == "Refund").alias("refunded"),
    )


def apply_adjustments(social: DataFrame, adjustments_raw: DataFrame) -> DataFrame:
    """Each cleaned social order with its refunds and corrections in USD.

    Adjustments are aggregated per order first, so the join is one-to-one
    and never multiplies order rows; adjustments of unknown orders drop out.
    """
    per_order = adjustments_per_order(adjustments_raw)
    joined = social.select("order_id", "order_date_utc", "settlement_amount").join(per_order, "order_id", "left")
    refund = F.coalesce(F.col("refund_total"), F.lit(0)).cast(MONEY)
    correction = F.coalesce(F.col("correction_total"), F.lit(0)).cast(MONEY)
    return joined.select(
        "order_id", "order_date_utc", "settlement_amount",
        F.coalesce(F.col("adjustment_count"), F.lit(0)).cast("bigint").alias("adjustment_count"),
        refund.alias("refund_total"), correction.alias("correction_total"),
        F.coalesce(F.col("refunded"), F.lit(False)).alias("refunded"),
        (F.col("settlement_amount") + refund + correction).cast(MONEY).alias("adjusted_settlement"),
    )


def settlement_journal(orders: DataFrame, adjustments_raw: DataFrame) -> DataFrame:
    """Payouts of social orders and their adjustments as dated entries, in each row's own currency."""
    payouts = orders.select(
        F.col("order_id").alias("entry_id"), F.lit("Order").alias("entry_type"), "order_id",
        parse_mdy("order_date").alias("entry_date"), money("settlement_amount").alias("amount"), "currency")
    return payouts.union(adjustments_raw.select(
        "adjustment_id", "adjustment_type", "related_order_id", parse_mdy("adjustment_date"),
        money("adjustment_amount"), "currency"))


def rate_calendar(fx_rates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Daily validity of each published rate, and each currency's latest rate.

    A rate holds from its publication day until the day before the next one;
    expanding that to one row per (currency, day) turns the as-of lookup into
    an equality join.  The calendar's size depends only on the rate table's
    span, never on the number of orders.  Days after the last publication
    use the second table, the currency's latest rate.
    """
    rates = fx_rates.dropDuplicates(["currency_code", "rate_date"])
    w = Window.partitionBy("currency_code").orderBy("rate_date")
    nxt = F.lead("rate_date").over(w)
    spans = rates.select("currency_code", "rate_date", "usd_per_unit", nxt.alias("_next"))
    calendar = spans.filter(F.col("_next").isNotNull()).select(
        "currency_code", "rate_date", "usd_per_unit",
        F.explode(F.sequence(F.col("rate_date"), F.date_sub(F.col("_next"), 1))).alias("day"))
    latest = spans.filter(F.col("_next").isNull()).select(
        "currency_code", F.col("rate_date").alias("last_rate_date"), F.col("usd_per_unit").alias("last_rate"))
    return calendar, latest


def convert_currency_dated(social_raw: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Social orders converted to USD at the rate in force on each order's date."""
    calendar, latest = rate_calendar(fx_rates)
    # The calendar's size follows the span of the rate table; it is checked, not assumed.
    small = fits_broadcast(calendar)
    orders = social_raw.withColumn("order_date", parse_mdy("order_date")).filter(F.col("order_date").isNotNull())
    cal = bounded_broadcast(calendar.select(
        F.col("currency_code").alias("_c1"), F.col("day").alias("_day"),
        F.col("rate_date").alias("_cal_date"), F.col("usd_per_unit").alias("_cal_rate")), small)
    last = bounded_broadcast(latest.select(
        F.col("currency_code").alias("_c2"), "last_rate_date", "last_rate"))
    joined = (orders
              .join(cal, (F.col("currency") == F.col("_c1")) & (F.col("order_date") == F.col("_day")), "left")
              .join(last, F.col("currency") == F.col("_c2"), "left"))
    after_last = F.col("order_date") >= F.col("last_rate_date")
    is_base = F.col("currency") == BASE_CURRENCY
    rate_date = F.when(is_base, F.lit(None).cast("date")).when(after_last, F.col("last_rate_date")).otherwise(F.col("_cal_date"))
    rate = F.when(is_base, F.lit(1.0)).when(after_last, F.col("last_rate")).otherwise(F.col("_cal_rate"))
    out = joined.select("order_id", "order_date", "currency", rate_date.alias("rate_date"), rate.alias("rate"),
                        "gross_sales", "net_sales", "settlement_amount")

    def conv(c):
        return F.round(money(c) * F.col("rate").cast("decimal(18,8)"), 2).cast(MONEY)

    return out.select("order_id", "order_date", "currency", "rate_date", "rate",
                      conv("gross_sales").alias("gross_usd"), conv("net_sales").alias("net_usd"),
                      conv("settlement_amount").alias("settlement_usd"))
