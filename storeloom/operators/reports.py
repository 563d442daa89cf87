"""Audits and reports over the exports, the star schema and the marts.

These are the checks printed after each layer is built, returned as
DataFrames.  Counts over several tables are computed as one aggregate per
table and stacked, never by collecting rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import MARKETPLACE, SOCIAL, STOREFRONT, VOIDED_STATUS
from ..functions import mean_half_up, money, money_sum, parse_mdy, to_double
from .common import union_all

COHORT_OFFSETS = range(13)


def table_row_counts(tables: dict[str, DataFrame], layer: str | None = None) -> DataFrame:
    """One row per table with its row count: one aggregate per table, stacked."""
    parts = []
    for name, df in tables.items():
        cols = [F.lit(name).alias("table_name"), F.col("row_count")]
        if layer is not None:
            cols.insert(0, F.lit(layer).alias("layer"))
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(*cols))
    return union_all(parts)


def rows_removed(storefront_raw: DataFrame, marketplace_raw: DataFrame) -> DataFrame:
    """Rows before and after the voided-line filter and the marketplace id dedup.

    The storefront count after cleaning is the count of lines the status
    filter keeps (the SKU lookup never changes row counts), so each step is
    a single pass over its export.
    """
    kept = F.col("financial_status").isNotNull() & (F.col("financial_status") != VOIDED_STATUS)
    voided = storefront_raw.agg(
        F.count(F.lit(1)).alias("rows_before"), F.count_if(kept).alias("rows_after")).select(
        F.lit("voided").alias("step"), "rows_before", "rows_after")
    dup = marketplace_raw.agg(
        F.count(F.lit(1)).alias("rows_before"), F.count_distinct("order_id").alias("rows_after")).select(
        F.lit("duplicate").alias("step"), "rows_before", "rows_after")
    return union_all([voided, dup]).withColumn("rows_removed", F.col("rows_before") - F.col("rows_after"))


def social_checks(raw: DataFrame, social_skus: DataFrame) -> DataFrame:
    """Social orders with one boolean column per validation check."""
    lookup = social_skus.select(F.col("sku").alias("_sku"), F.lit(True).alias("_mapped"))
    joined = raw.join(lookup, F.col("sku_id") == F.col("_sku"), "left")
    return joined.withColumns({
        "bad_date": parse_mdy("order_date").isNull(),
        "is_cad": F.coalesce(F.col("currency") == "CAD", F.lit(False)),
        "unknown_currency": F.col("currency").isNull() | ~F.col("currency").isin("USD", "CAD"),
        "unmapped_sku": F.col("_mapped").isNull(),
        "negative_amount": F.coalesce((F.col("gross_sales") < 0) | (F.col("net_sales") < 0), F.lit(False)),
    })


def social_feed_audit(raw: DataFrame, social_skus: DataFrame) -> DataFrame:
    """One row of data-quality counts over the social feed."""
    return social_checks(raw, social_skus).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if("bad_date").alias("date_failures"),
        F.count_if("is_cad").alias("cad_rows"),
        F.count_if("unknown_currency").alias("unconverted_rows"),
        F.count_if("unmapped_sku").alias("unmapped_skus"),
    )


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, filled values and distinct values of every column of every table.

    Values are counted by column and content first, so one pass serves all
    columns and a very common value is combined before the shuffle.  A row
    that counts for nothing keeps the columns of an empty table.
    """
    parts = []
    for name, df in tables.items():
        cell = lambda column, value: F.struct(F.lit(column).alias("column_name"), value.cast("string").alias("value"))
        rows = df.select(F.explode(F.array(*[cell(c, F.col(f"`{c}`")) for c in df.columns])).alias("c"), F.lit(1).alias("n"))
        none = df.sparkSession.range(1).select(
            F.explode(F.array(*[cell(c, F.lit(None)) for c in df.columns])).alias("c"), F.lit(0).alias("n"))
        parts.append(rows.union(none).select(F.lit(name).alias("table_name"), "c.column_name", "c.value", "n"))
    values = union_all(parts).groupBy("table_name", "column_name", "value").agg(F.sum("n").alias("n"))
    return values.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("filled_count"),
        F.count("value").alias("distinct_count"))


def cleaning_report(raw: dict[str, DataFrame], cleaned: dict[str, DataFrame]) -> DataFrame:
    """Per platform: rows read, removed and kept by cleaning, and what the kept rows lack or had converted.

    Both arguments map a platform to a table.  The cleaned storefront lines
    carry ``email_defaulted``.  A platform with an empty export has a row of zeros.
    """
    none = F.lit(False)
    currency = F.col("original_currency")
    counted = {  # defaulted emails, converted rows and rows without a rate, where a platform has them
        STOREFRONT: (F.col("email_defaulted"), none, none),
        MARKETPLACE: (none, none, none),
        SOCIAL: (none, currency == "CAD", currency.isNull() | ~currency.isin("USD", "CAD")),
    }
    parts = []
    for platform, (defaulted, converted, unconverted) in counted.items():
        kept = cleaned[platform].agg(
            F.count(F.lit(1)).alias("rows_kept"),
            F.count_if(F.col("order_date_utc").isNull()).alias("undated_rows"),
            F.count_if(F.col("product_id").isNull()).alias("unmapped_rows"),
            F.count_if(defaulted).alias("defaulted_emails"),
            F.count_if(converted).alias("converted_rows"),
            F.count_if(unconverted).alias("unconverted_rows"))
        read = raw[platform].agg(F.count(F.lit(1)).alias("rows_read"))
        parts.append(read.crossJoin(kept).select(  # one row each
            F.lit(platform).alias("platform"), "rows_read", (F.col("rows_read") - F.col("rows_kept")).alias("rows_removed"),
            "rows_kept", "undated_rows", "unmapped_rows", "defaulted_emails", "converted_rows", "unconverted_rows"))
    return union_all(parts)


def _by_fact(combined: DataFrame, measures: dict) -> DataFrame:
    """Per platform measures of both facts from the tagged relation, one row per (fact, platform) with rows.

    ``measures`` maps an output column to a function of the fact flag column
    giving the aggregate for that fact.
    """
    facts = (("fact_orders", "order_row"), ("fact_financials", "fin_row"))
    agg = combined.groupBy("platform").agg(
        *[fn(F.col(flag) == 1).alias(f"{flag}__{name}") for _, flag in facts for name, fn in measures.items()])
    entries = F.explode(F.array(*[
        F.struct(F.lit(table).alias("table_name"),
                 *[F.col(f"{flag}__{name}").alias(name) for name in measures]) for table, flag in facts]))
    first = next(iter(measures))
    return agg.select("platform", entries.alias("e")).select("e.table_name", "platform", *[
        f"e.{name}" for name in measures]).filter(F.col(first) > 0)


def rows_by_platform(combined: DataFrame) -> DataFrame:
    """Row counts of both facts by platform (from :func:`storeloom.operators.facts.stack_facts` or
    :func:`~storeloom.operators.facts.combined_facts`)."""
    return _by_fact(combined, {"row_count": lambda is_fact: F.count_if(is_fact)})


def null_product_count(combined: DataFrame) -> DataFrame:
    """Fact rows whose SKU mapped to no product, by fact and platform."""
    return _by_fact(combined, {
        "total_rows": lambda is_fact: F.count_if(is_fact),
        "null_product_rows": lambda is_fact: F.count_if(is_fact & F.col("product_id").isNull()),
    })


def platform_order_summary(orders: DataFrame) -> DataFrame:
    """Lines, GMV and mean line value per platform over the whole order fact."""
    return orders.groupBy("platform").agg(
        F.count(F.lit(1)).alias("order_lines"),
        money_sum("gross_sales").alias("gmv"),
        mean_half_up("gross_sales").alias("avg_line_value"),
    )


def date_range_by_platform(orders: DataFrame) -> DataFrame:
    """First and last order time per platform and the number of undated lines."""
    return orders.groupBy("platform").agg(
        F.min("order_date_utc").alias("first_order_utc"),
        F.max("order_date_utc").alias("last_order_utc"),
        F.count_if(F.col("order_date_utc").isNull()).alias("undated_rows"),
    )


def platform_financial_summary(financials: DataFrame) -> DataFrame:
    """Totals of the financial fact per platform, undated rows included."""
    return financials.groupBy("platform").agg(
        F.count(F.lit(1)).alias("row_count"),
        money_sum("gross_revenue").alias("gross_revenue"),
        money_sum("platform_fee").alias("platform_fees"),
        money_sum("fulfillment_fee").alias("fulfillment_fees"),
        money_sum("affiliate_commission").alias("affiliate_costs"),
        money_sum("net_revenue").alias("net_revenue"),
    )


def silver_validation_report(combined: DataFrame) -> DataFrame:
    """Per platform checks over both facts in one aggregation of the tagged relation."""
    is_order, is_fin = F.col("order_row") == 1, F.col("fin_row") == 1
    no_product = F.col("product_id").isNull()
    return combined.groupBy("platform").agg(
        F.count_if(is_order).alias("order_rows"),
        F.count_if(is_fin).alias("financial_rows"),
        F.count_if(is_order & no_product).alias("orders_without_product"),
        F.count_if(is_fin & no_product).alias("financials_without_product"),
        F.min(F.when(is_order, F.col("order_date_utc"))).alias("first_order_utc"),
        F.max(F.when(is_order, F.col("order_date_utc"))).alias("last_order_utc"),
        money_sum(F.when(is_order, F.col("gross_sales"))).alias("gmv"),
        money_sum(F.when(is_fin, F.col("net_revenue"))).alias("net_revenue"),
    )


def unmapped_lines(storefront: DataFrame, marketplace: DataFrame, social: DataFrame) -> DataFrame:
    """Order lines whose channel SKU mapped to no product.

    ``storefront`` and ``social`` are cleaned lines carrying their raw SKU as
    ``raw_sku``; marketplace lines carry it as ``sku``.
    """
    rest = ("product_id", "product_name", "quantity")
    parts = [
        storefront.select(F.lit(STOREFRONT).alias("platform"), "raw_sku", *rest, "gross_sales"),
        marketplace.select(F.lit(MARKETPLACE).alias("platform"), F.col("sku").alias("raw_sku"), *rest,
                           F.col("item_price").alias("gross_sales")),
        social.select(F.lit(SOCIAL).alias("platform"), "raw_sku", *rest, "gross_sales"),
    ]
    return union_all(parts).filter(F.col("product_id").isNull()).drop("product_id")


def unmapped_skus(lines: DataFrame) -> DataFrame:
    """Raw channel SKUs among :func:`unmapped_lines`, with their lines, units and sales."""
    return lines.groupBy("platform", "raw_sku").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").cast("bigint").alias("units"),
        money_sum("gross_sales").alias("gross_sales"),
    )


def monthly_gmv(daily: DataFrame) -> DataFrame:
    """GMV by month and platform, rolled up from the daily mart (sums are additive)."""
    return daily.groupBy("order_month", "platform").agg(money_sum("gmv").alias("gmv"))


def top_products_by_name(performance: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` product names with the largest GMV over the product mart, ties by name."""
    totals = performance.groupBy("product_name").agg(
        money_sum("gmv").alias("total_gmv"), F.sum("units_sold").cast("bigint").alias("total_units"))
    top = totals.orderBy(F.col("total_gmv").desc_nulls_last(), F.col("product_name").asc_nulls_last()).limit(k)
    w = Window.orderBy(F.col("total_gmv").desc_nulls_last(), F.col("product_name").asc_nulls_last())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "product_name", "total_gmv", "total_units")


def channel_margin_summary(channel: DataFrame) -> DataFrame:
    """Per platform totals and the unweighted mean of the monthly (rounded) ratios."""
    return channel.groupBy("platform").agg(
        money_sum("gross_revenue").alias("total_gross"),
        money_sum("net_revenue").alias("total_net"),
        to_double(mean_half_up(money("fee_ratio_pct"))).alias("avg_fee_ratio_pct"),
        to_double(mean_half_up(money("net_margin_pct"))).alias("avg_net_margin_pct"),
    )


def early_retention(cohort: DataFrame, max_offset: int = 3) -> DataFrame:
    """Cohort cells at offsets 0 to ``max_offset``."""
    return cohort.filter(F.col("months_since_first").between(0, max_offset))


def retention_matrix(cohort: DataFrame, offsets=COHORT_OFFSETS) -> DataFrame:
    """One row per cohort month with retention at each offset as columns ``m0``..``m12``.

    Written as conditional aggregates over a fixed offset list, so the
    columns never depend on the data and no discovery job runs.
    """
    return cohort.groupBy("cohort_month").agg(
        F.max("cohort_size").alias("cohort_size"),
        *[F.max(F.when(F.col("months_since_first") == i, F.col("retention_rate_pct"))).alias(f"m{i}")
          for i in offsets],
    )

