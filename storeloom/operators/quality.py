"""Rule-based data-quality checks over the raw exports, and the social quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import STOREFRONT_STATUSES
from .catalog import SKU_COLUMNS
from .common import union_all
from .reports import social_checks

QUARANTINE_CHECKS = ("bad_date", "unknown_currency", "unmapped_sku", "negative_amount")


def _rules(df: DataFrame, table: str, rules: dict) -> DataFrame:
    """Evaluate several count rules over one table in a single aggregation, one row per rule."""
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[expr.alias(name) for name, expr in rules.items()])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.col(name).cast("bigint").alias("violations")) for name in rules]))
    return agg.select(F.col("_rows").alias("rows_checked"), stacked.alias("r")).select(
        "r.rule", F.lit(table).alias("table_name"), "rows_checked", "r.violations")


def _copies(df: DataFrame) -> DataFrame:
    """``df`` grouped on every column with the number of copies ``_c`` of each distinct row.

    Copies combine map-side, so a group of copies holding many rows costs no
    more than one row downstream; every rule on the table is then a
    weighted sum over these groups, in one pass over the table.
    """
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))


def _weighted_rules(groups: DataFrame, table: str, rules: dict) -> DataFrame:
    """Rules as weighted counts over :func:`_copies` groups: each maps to a condition on a row."""
    def weighted(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("_c"))), F.lit(0))

    # groups already summed per key carry their number of distinct rows in ``_g``
    distinct_rows = F.sum("_g") if "_g" in groups.columns else F.count(F.lit(1))
    exprs = {name: (F.sum("_c") - distinct_rows) if cond is None else weighted(cond)
             for name, cond in rules.items()}
    agg = groups.agg(F.sum("_c").alias("_rows"), *[e.alias(n) for n, e in exprs.items()])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.col(name).cast("bigint").alias("violations")) for name in rules]))
    return agg.select(F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint").alias("rows_checked"),
                      stacked.alias("r")).select("r.rule", F.lit(table).alias("table_name"), "rows_checked",
                                                 F.coalesce(F.col("r.violations"), F.lit(0)).alias("violations"))


def _with_reference(groups: DataFrame, col: str, known: DataFrame) -> DataFrame:
    """Copy groups summed per ``col`` value, flagged when the value occurs in ``known``.

    Each value keeps its row count ``_c`` and its number of distinct rows
    ``_g``.  The sums combine map-side, so a value held by a large share of
    the rows reaches the join as one row, and ``known`` is reduced to
    distinct values: both join sides hold one row per value.
    """
    per_value = groups.groupBy(col).agg(F.sum("_c").alias("_c"), F.count(F.lit(1)).alias("_g"))
    return per_value.join(known.distinct().withColumn("_known", F.lit(True)), col, "left")


def data_quality_rules(catalog: DataFrame, storefront: DataFrame, marketplace: DataFrame, ledger: DataFrame,
                       social: DataFrame, adjustments: DataFrame, social_skus: DataFrame) -> DataFrame:
    """Violation counts of a fixed list of null, uniqueness, domain and reference rules.

    Each table is read once: its rows are grouped into distinct rows with
    copy counts, and all of the table's rules are weighted sums over those
    groups (``None`` marks the repeated-rows rule: rows minus groups).
    """
    status = F.col("financial_status")
    sf = _weighted_rules(_copies(storefront), "storefront_orders", {
        "email_missing": F.col("email").isNull() | (F.col("email") == ""),
        "status_invalid": status.isNull() | ~status.isin(list(STOREFRONT_STATUSES)),
        "line_repeated": None,
    })
    known_orders = marketplace.select("order_id")
    led = _weighted_rules(_with_reference(_copies(ledger), "order_id", known_orders), "settlement_ledger", {
        "ledger_row_repeated": None,
        "ledger_order_unknown": F.col("_known").isNull(),
    })
    known_social = social.select(F.col("order_id").alias("related_order_id"))
    adj = _weighted_rules(_with_reference(_copies(adjustments), "related_order_id", known_social),
                          "social_adjustments", {
        "adjustment_order_unknown": F.col("_known").isNull(),
        "adjustment_repeated": None,
    })
    so = _rules(social_checks(social, social_skus), "social_orders", {
        "date_unreadable": F.count_if("bad_date"),
        "sku_unmapped": F.count_if("unmapped_sku"),
        "currency_unknown": F.count_if("unknown_currency"),
    })
    mp = _rules(marketplace, "marketplace_orders", {
        "order_id_reused": F.count(F.lit(1)) - F.count_distinct("order_id"),
    })
    stacked = catalog.select(F.explode(F.array(*[
        F.struct(F.lit(p).alias("platform"), F.col(c).alias("sku")) for p, c in SKU_COLUMNS])).alias("s"))
    sku_groups = stacked.groupBy("s.platform", "s.sku").agg(F.count(F.lit(1)).alias("_c"))
    first_platform = SKU_COLUMNS[0][0]
    cat = sku_groups.agg(
        F.sum(F.when(F.col("platform") == first_platform, F.col("_c"))).alias("rows_checked"),
        F.coalesce(F.sum(F.when(F.col("sku").isNotNull(), F.col("_c") - 1)), F.lit(0)).alias("violations"),
    ).select(F.lit("catalog_sku_repeated").alias("rule"), F.lit("product_catalog").alias("table_name"),
             F.coalesce(F.col("rows_checked"), F.lit(0)).cast("bigint").alias("rows_checked"),
             F.col("violations").cast("bigint").alias("violations"))
    return union_all([sf, mp, led, so, adj, cat])


def social_quarantine(social: DataFrame, social_skus: DataFrame) -> DataFrame:
    """Social orders failing at least one check, with the failed check names in order."""
    checks = social_checks(social, social_skus)
    reasons = F.concat_ws(",", *[F.when(F.col(c), F.lit(c)) for c in QUARANTINE_CHECKS])
    return checks.withColumn("reasons", reasons).filter(F.col("reasons") != "").select(
        "order_id", "order_date", "sku_id", "currency", "gross_sales", "reasons")


def social_passing(social: DataFrame, social_skus: DataFrame) -> DataFrame:
    """Social orders passing every check, in their raw columns, for the cleaning step."""
    checks = social_checks(social, social_skus)
    failed = F.lit(False)
    for c in QUARANTINE_CHECKS:
        failed = failed | F.col(c)
    return checks.filter(~failed).select(*social.columns)
