"""Marketplace settlement ledger: widening, orphans and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import LEDGER_COLUMNS, LEDGER_NET_COLUMNS, SHIPPED_STATUS
from ..functions import MONEY, money

LEDGER_KEYS = ("settlement_id", "order_id", "sku")
WIDE_AMOUNTS = tuple(c for _, c in LEDGER_COLUMNS) + ("other_amount",)
SETTLEMENT_WIDE_COLUMNS = LEDGER_KEYS + WIDE_AMOUNTS + ("net_revenue",)


def ledger_amount_columns(desc_col: str = "amount_description", amount_col: str = "amount"):
    """Per-row amounts routed to their wide column; unknown descriptions go to ``other_amount``.

    The attribute list is fixed, so no discovery job runs and a new fee type
    can never silently change net revenue.
    """
    desc, amount = F.col(desc_col), money(amount_col)
    known = [d for d, _ in LEDGER_COLUMNS]
    cols = [F.when(desc == d, amount).alias(c) for d, c in LEDGER_COLUMNS]
    other = F.when(desc.isNull() | ~desc.isin(known), amount).alias("other_amount")
    return cols + [other]


def settlement_net(cols=LEDGER_NET_COLUMNS):
    net = F.col(cols[0])
    for c in cols[1:]:
        net = net + F.col(c)
    return net.cast(MONEY)


def settlement_wide(ledger: DataFrame) -> DataFrame:
    """One row per (batch, order, SKU) with one summed column per amount description.

    A pivot written as conditional sums: one aggregation, partially combined
    before the shuffle.  Absent descriptions give 0; net revenue adds item,
    shipping, referral and fulfilment amounts (tax and other amounts excluded).
    """
    routed = ledger.select(*LEDGER_KEYS, *ledger_amount_columns())
    wide = routed.groupBy(*LEDGER_KEYS).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast(MONEY).alias(c) for c in WIDE_AMOUNTS])
    return wide.withColumn("net_revenue", settlement_net())


def settlement_orphans(ledger: DataFrame, marketplace_raw: DataFrame) -> DataFrame:
    """Ledger order ids absent from the order export, with their rows, batches and amounts.

    The ledger is summed per order id before the lookup (partial sums and the
    distinct batches combine map-side), so an id holding a large share of the
    ledger reaches the lookup as one row, against one row per known id.  The
    lookup is a left join keeping unmatched ids: an anti join would be moved
    below the aggregate by the optimizer, putting raw ledger rows back into
    the join.
    """
    per_order = ledger.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("ledger_rows"),
        F.count_distinct("settlement_id").alias("batches"),
        F.sum(money("amount")).cast(MONEY).alias("total_amount"),
        F.coalesce(F.sum(F.when(F.col("amount_description") == "Principal", money("amount"))),
                   F.lit(0)).cast(MONEY).alias("principal"),
    )
    known = marketplace_raw.select("order_id").distinct().withColumn("_known", F.lit(True))
    return per_order.join(known, "order_id", "left").filter(F.col("_known").isNull()).drop("_known")


def settlement_reconciliation(clean_marketplace: DataFrame, ledger: DataFrame) -> DataFrame:
    """Expected item price of each shipped order against the principal settled for its id."""
    per_order = ledger.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("ledger_rows"),
        F.sum(F.when(F.col("amount_description") == "Principal", money("amount"))).alias("_principal"),
    )
    shipped = clean_marketplace.filter(F.col("order_status") == SHIPPED_STATUS).select(
        "order_id", F.col("item_price").alias("expected_principal"))
    joined = shipped.join(per_order, "order_id", "left")
    settled = F.coalesce(F.col("_principal"), F.lit(0)).cast(MONEY)
    rows = F.coalesce(F.col("ledger_rows"), F.lit(0)).cast("bigint")
    diff = (settled - F.col("expected_principal")).cast(MONEY)
    return joined.select(
        "order_id", "expected_principal", settled.alias("settled_principal"), rows.alias("ledger_rows"),
        diff.alias("difference"),
        F.when(rows == 0, "missing").when(diff == 0, "matched").otherwise("mismatch").alias("status"),
    )
