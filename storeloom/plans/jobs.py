"""Named jobs: each takes a session and a folder of exports and returns a DataFrame.

A folder holds one Parquet file per export (``storefront_orders.parquet``
and so on).  Reports are lazy: nothing runs until the caller acts on the
result, a single plan Catalyst can optimise end to end.  Jobs named for a table publish it in the folder's
database and return it as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..config import MARKETPLACE, SOCIAL, STOREFRONT
from ..operators import (
    adjustments, catalog, channels, cube, customers, earnings, facts, kpi, marts, planning, quality, reports, settlement)
from ..session import checkpoint_root, use_utc
from ..sources.deliveries import RAW_TABLES, SHEETS, delivered_exports
from ..sources.exports import export_path, read_export
from ..sources.published import Tables, database_of
from . import layers
from .model import Model


def _published(spark: SparkSession, base_dir: str, tables: dict[str, DataFrame], part: str = "") -> list[DataFrame]:
    """Publish ``tables`` under their names and read them back."""
    return list(Tables(spark, base_dir, part).publish(tables).values())


def _cleaned(spark: SparkSession, base_dir: str, name: str, columns, clean) -> DataFrame:
    """Publish what ``clean(observation)`` gives as ``name``, and the counts it made on the way as ``name_counts``."""
    counts = Observation(name)
    cleaned = _published(spark, base_dir, {name: clean(counts).select(*columns)})[0]
    found = {k: v or 0 for k, v in counts.get.items()}  # sums over no rows are null
    _published(spark, base_dir, {f"{name}_counts": spark.createDataFrame([found], ", ".join(f"{k} long" for k in found))})
    return cleaned


def clean_storefront(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned storefront lines; counts the voided and status-less lines removed."""
    m = Model(spark, base_dir)
    return _cleaned(spark, base_dir, "clean_storefront", channels.STOREFRONT_COLUMNS, lambda counts: channels.clean_storefront(
        m.raw("storefront_orders"), m.skus(STOREFRONT), observation=counts))


def clean_marketplace(spark: SparkSession, base_dir: str) -> DataFrame:
    """Marketplace orders deduplicated to the earliest purchase per order id; counts the rows removed."""
    m = Model(spark, base_dir)
    return _cleaned(spark, base_dir, "clean_marketplace", channels.MARKETPLACE_COLUMNS, lambda counts: channels.clean_marketplace(
        m.raw("marketplace_orders"), m.skus(MARKETPLACE), observation=counts))


def clean_social(spark: SparkSession, base_dir: str) -> DataFrame:
    """Social-shop orders with strict dates, USD amounts and product ids; counts what could not be read or mapped."""
    m = Model(spark, base_dir)
    return _cleaned(spark, base_dir, "clean_social", channels.SOCIAL_COLUMNS, lambda counts: channels.clean_social(
        m.raw("social_orders"), m.skus(SOCIAL), observation=counts))


def settlement_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    """The payout ledger widened to one row per batch, order and SKU."""
    return Model(spark, base_dir).settlement_wide.select(*settlement.SETTLEMENT_WIDE_COLUMNS)


def sku_crosswalk(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per channel SKU pointing at its catalog product."""
    return catalog.sku_crosswalk(Model(spark, base_dir).raw("product_catalog"))


def dim_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The product dimension."""
    return _published(spark, base_dir, {"dim_products": Model(spark, base_dir).dim_products})[0]


def dim_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The customer dimension: one row per known storefront email."""
    return _published(spark, base_dir, {"dim_customers": Model(spark, base_dir).dim_customers})[0]


def fact_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """The order-line fact of all three channels."""
    return _published(spark, base_dir, {"fact_orders": Model(spark, base_dir).fact_orders})[0]


def fact_financials(spark: SparkSession, base_dir: str) -> DataFrame:
    """The financial fact of all three channels."""
    return _published(spark, base_dir, {"fact_financials": Model(spark, base_dir).fact_financials})[0]


def fact_order_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """The order-line fact with a per-order line number."""
    return facts.fact_order_items(Model(spark, base_dir).fact_orders)


def daily_sales_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily sales mart per platform."""
    return _published(spark, base_dir, {"daily_sales_summary": marts.daily_sales_summary(Model(spark, base_dir).fact_orders)})[0]


def product_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product mart per platform and month."""
    m = Model(spark, base_dir)
    return _published(spark, base_dir, {"product_performance": marts.product_performance(m.fact_orders, m.dim_products, m.catalog_small)})[0]


def product_refund_rate_null_safe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product refund rates with undated refunded lines counted in the undated group."""
    return marts.product_refund_rate_null_safe(Model(spark, base_dir).fact_orders)


def channel_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Channel margin mart per month."""
    return _published(spark, base_dir, {"channel_analysis": marts.channel_analysis(Model(spark, base_dir).fact_financials)})[0]


def customer_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly acquisition cohorts of storefront customers."""
    return _published(spark, base_dir, {"customer_cohort": marts.customer_cohort(Model(spark, base_dir).fact_orders)})[0]


def customer_first_purchase(spark: SparkSession, base_dir: str) -> DataFrame:
    """First purchase, cohort and lifetime value per known storefront customer."""
    return marts.customer_first_purchase(Model(spark, base_dir).fact_orders)


# audits and reports

def rows_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows dropped by the voided-line filter and the marketplace dedup."""
    m = Model(spark, base_dir)
    return reports.rows_removed(m.raw("storefront_orders"), m.raw("marketplace_orders"))


def social_feed_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data-quality counts of the social feed."""
    m = Model(spark, base_dir)
    return reports.social_feed_audit(m.raw("social_orders"), m.skus(SOCIAL))


def rows_by_platform(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts of both facts per platform."""
    return reports.rows_by_platform(Model(spark, base_dir).combined_facts)


def null_product_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact rows without a product per fact and platform."""
    return reports.null_product_count(Model(spark, base_dir).combined_facts)


def platform_order_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines, GMV and mean line value per platform."""
    return reports.platform_order_summary(Model(spark, base_dir).fact_orders)


def date_range_by_platform(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last order time and undated lines per platform."""
    return reports.date_range_by_platform(Model(spark, base_dir).fact_orders)


def platform_financial_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Financial fact totals per platform."""
    return reports.platform_financial_summary(Model(spark, base_dir).fact_financials)


def silver_validation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per platform checks over both facts."""
    return reports.silver_validation_report(Model(spark, base_dir).combined_facts)


def _unmapped_lines(m: Model) -> DataFrame:
    sf = channels.clean_storefront(m.raw("storefront_orders"), m.skus(STOREFRONT),
                                   extra=[F.col("lineitem_sku").alias("raw_sku")])
    so = channels.clean_social(m.raw("social_orders"), m.skus(SOCIAL), extra=[F.col("sku_id").alias("raw_sku")])
    return reports.unmapped_lines(sf, m.marketplace, so)


def unmapped_skus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw SKUs that mapped to no product."""
    return reports.unmapped_skus(_unmapped_lines(Model(spark, base_dir)))


def sku_mapping_proposals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog products proposed for SKUs that mapped to none, from the names they were sold under."""
    m = Model(spark, base_dir)
    return catalog.sku_mapping_proposals(_unmapped_lines(m), m.raw("product_catalog"))


def settlement_orphans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger order ids missing from the marketplace export."""
    m = Model(spark, base_dir)
    return settlement.settlement_orphans(m.raw("settlement_ledger"), m.raw("marketplace_orders"))


def settlement_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shipped order prices against settled principal."""
    m = Model(spark, base_dir)
    return settlement.settlement_reconciliation(m.marketplace, m.raw("settlement_ledger"))


def data_quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violation counts of the fixed data-quality rules."""
    m = Model(spark, base_dir)
    return quality.data_quality_rules(
        m.raw("product_catalog"), m.raw("storefront_orders"), m.raw("marketplace_orders"),
        m.raw("settlement_ledger"), m.raw("social_orders"), m.raw("social_adjustments"), m.skus(SOCIAL))


def social_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Social orders set aside with the reasons they fail validation; those that pass are cleaned and published."""
    m = Model(spark, base_dir)
    raw, skus = m.raw("social_orders"), m.skus(SOCIAL)
    return _published(spark, base_dir, {
        "social_quarantine": quality.social_quarantine(raw, skus),
        "social_passed": channels.clean_social(quality.social_passing(raw, skus), skus)})[0]


def monthly_gmv(spark: SparkSession, base_dir: str) -> DataFrame:
    """GMV per month and platform from the daily mart."""
    return reports.monthly_gmv(marts.daily_sales_summary(Model(spark, base_dir).fact_orders))


def top_products_by_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best-selling product names by GMV."""
    m = Model(spark, base_dir)
    return reports.top_products_by_name(marts.product_performance(m.fact_orders, m.dim_products, m.catalog_small))


def channel_margin_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per platform totals and mean monthly fee ratio and margin."""
    return reports.channel_margin_summary(marts.channel_analysis(Model(spark, base_dir).fact_financials))


def early_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cohort cells for the first four months."""
    return reports.early_retention(marts.customer_cohort(Model(spark, base_dir).fact_orders))


def retention_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cohort-by-offset retention grid."""
    return reports.retention_matrix(marts.customer_cohort(Model(spark, base_dir).fact_orders))


# KPIs and dashboard datasets

def executive_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline GMV, orders, AOV and net revenue."""
    return kpi.executive_summary(Model(spark, base_dir).combined_facts)


def category_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """GMV, units and lines by category and platform."""
    m = Model(spark, base_dir)
    return kpi.category_revenue(m.fact_orders, m.dim_products, m.catalog_small)


def reporting_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines inside the 2025 reporting year."""
    return kpi.reporting_window(Model(spark, base_dir).fact_orders)


def gmv_by_grain(spark: SparkSession, base_dir: str) -> DataFrame:
    """GMV by day, month and platform at once."""
    return kpi.gmv_by_grain(Model(spark, base_dir).fact_orders)


def apply_adjustments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Social orders with their refunds and corrections."""
    m = Model(spark, base_dir)
    return adjustments.apply_adjustments(m.social, m.raw("social_adjustments"))


def net_revenue_kpi(spark: SparkSession, base_dir: str) -> DataFrame:
    """KPI net revenue per platform and month."""
    m = Model(spark, base_dir)
    adj = adjustments.apply_adjustments(m.social, m.raw("social_adjustments"))
    return kpi.net_revenue_kpi(m.combined_facts, adj)


def net_revenue_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """KPI net revenue per platform and UTC day."""
    m = Model(spark, base_dir)
    adj = adjustments.apply_adjustments(m.social, m.raw("social_adjustments"))
    return kpi.net_revenue_kpi(m.combined_facts, adj, grain="day")


def refund_rate_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of refunded or cancelled orders per platform and month."""
    m = Model(spark, base_dir)
    return kpi.refund_rate_by_month(m.fact_orders, m.raw("social_adjustments"))


def mom_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month-over-month GMV growth per platform."""
    return kpi.mom_growth(Model(spark, base_dir).fact_orders)


def true_aov(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average order value per platform and month."""
    return kpi.true_aov(Model(spark, base_dir).fact_orders)


def discount_rate_kpi(spark: SparkSession, base_dir: str) -> DataFrame:
    """Discount share of GMV and share of discounted orders per platform and month."""
    return kpi.discount_rate_kpi(Model(spark, base_dir).fact_orders)


def sales_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales per platform, month and state."""
    return kpi.sales_by_state(Model(spark, base_dir).fact_orders)


def top_skus_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top ten products by revenue per month."""
    m = Model(spark, base_dir)
    return kpi.top_skus_by_period(m.fact_orders, m.dim_products, products_small=m.catalog_small)


def top_skus_by_quarter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top ten products by revenue per calendar quarter."""
    m = Model(spark, base_dir)
    return kpi.top_skus_by_period(m.fact_orders, m.dim_products, products_small=m.catalog_small, period="quarter")


def refund_rate_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of refunded or cancelled orders per platform and product."""
    m = Model(spark, base_dir)
    return kpi.refund_rate_by_product(m.fact_orders, m.raw("social_adjustments"))


def refund_rate_kpi(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of refunded or cancelled orders per platform."""
    m = Model(spark, base_dir)
    return kpi.refund_rate_kpi(m.fact_orders, m.raw("social_adjustments"))


def fee_ratio_kpi(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fees as a percentage of GMV per platform and month."""
    return kpi.fee_ratio_kpi(Model(spark, base_dir).combined_facts)


def channel_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each platform's share of monthly GMV."""
    return kpi.channel_mix(Model(spark, base_dir).fact_orders)


def repeat_purchase_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarterly share of storefront customers with repeat orders."""
    return kpi.repeat_purchase_rate(Model(spark, base_dir).fact_orders)


def creator_roi(spark: SparkSession, base_dir: str) -> DataFrame:
    """Creator GMV per dollar of commission by creator and month."""
    return kpi.creator_roi(Model(spark, base_dir).social)


def creator_monthly_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top ten creators per month by creator-driven GMV, with the month's social orders and GMV and their share of it."""
    return kpi.creator_monthly_leaderboard(Model(spark, base_dir).social)


def period_over_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly GMV against last week and the same week last year."""
    return kpi.period_over_period(Model(spark, base_dir).fact_orders)


def unique_orders_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct orders per day and platform."""
    return kpi.unique_orders_approx(Model(spark, base_dir).fact_orders)


def order_value_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile order value per platform."""
    return kpi.order_value_quantiles_approx(Model(spark, base_dir).fact_orders)


def storefront_processing_fee(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated processing fee per paid storefront order."""
    return kpi.storefront_processing_fee(Model(spark, base_dir).storefront)


def convert_currency_dated(spark: SparkSession, base_dir: str) -> DataFrame:
    """Social orders converted at the rate in force on their date."""
    m = Model(spark, base_dir)
    return adjustments.convert_currency_dated(m.raw("social_orders"), m.raw("fx_rates"))


def marketplace_dedup_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Marketplace dedup keeping the latest purchase per order id."""
    return channels.marketplace_dedup_latest(Model(spark, base_dir).raw("marketplace_orders"))


def promotion_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, sales, discount and customers won per storefront discount code."""
    m = Model(spark, base_dir)
    lines = channels.clean_storefront(m.raw("storefront_orders"), m.skus(STOREFRONT), extra=["discount_code"])
    return customers.promotion_performance(lines, marts.customer_first_purchase(facts.storefront_order_lines(lines)))


def products_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products that storefront customers buy in one order, with their lift over chance."""
    return customers.products_bought_together(Model(spark, base_dir).storefront)


def weekly_demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly units of each product forecast for December 2025, next to what was sold."""
    return planning.weekly_demand_forecast(Model(spark, base_dir).fact_orders)


def customer_identities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which storefront orders belong to one person, despite other emails or addresses."""
    return customers.customer_identities(Model(spark, base_dir).storefront)


def customer_value_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each storefront customer is expected to spend in the last quarter of 2025, next to what they spent."""
    return planning.customer_value_forecast(facts.storefront_order_lines(Model(spark, base_dir).storefront))


def product_earnings(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each product earns per platform after discounts, refunds and fees."""
    m = Model(spark, base_dir)
    return earnings.product_earnings(m.storefront, m.settlement_wide, m.skus(MARKETPLACE), m.social, m.raw("social_adjustments"))


def fee_overcharges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders charged more than the agreed fees, to claim the difference back."""
    m = Model(spark, base_dir)
    return earnings.fee_overcharges(m.raw("settlement_ledger"), m.raw("marketplace_orders"), m.social)


# jobs that publish tables of their own

def customer_address_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The versioned customer dimension: every address with the time it was valid, as written."""
    history = customers.customer_address_history(Model(spark, base_dir).storefront)
    return _published(spark, base_dir, {"customer_address_history": history})[0]


def dashboard_cards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly dashboard cards, published with the two facts as tables that dashboards query by name."""
    m = Model(spark, base_dir)
    orders, financials = _published(spark, base_dir, {"fact_orders": m.fact_orders, "fact_financials": m.fact_financials})
    return _published(spark, base_dir, {"dashboard_cards": planning.dashboard_cards(orders, financials)})[0]


def dashboard_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """One table for every dashboard filter: sales by period, platform and category, with exact orders and customers."""
    m = Model(spark, base_dir)
    lines = cube.with_category(m.fact_orders, m.dim_products, m.catalog_small)
    visits = _published(spark, base_dir, {"daily_visits": cube.daily_visits(lines)})[0]
    return _published(spark, base_dir, {"dashboard_cube": cube.dashboard_cube(lines, visits)})[0]


def cleaning_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """What cleaning read, removed, could not read and converted per channel; cleaned tables and report are written."""
    m = Model(spark, base_dir)
    defaulted = (F.col("email").isNull() | (F.col("email") == "")).alias("email_defaulted")
    raw = {STOREFRONT: "storefront_orders", MARKETPLACE: "marketplace_orders", SOCIAL: "social_orders"}
    cleaned = dict(zip(raw, _published(spark, base_dir, {
        "clean_storefront": channels.clean_storefront(m.raw(raw[STOREFRONT]), m.skus(STOREFRONT), extra=[defaulted]),
        "clean_marketplace": m.marketplace,
        "clean_social": m.social})))
    report = reports.cleaning_report({p: m.raw(name) for p, name in raw.items()}, cleaned)
    return _published(spark, base_dir, {"cleaning_report": report})[0]


def raw_files_landing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land the delivered export files as five raw tables with their original headers; profile every column."""
    found = delivered_exports(use_utc(spark), base_dir)
    raw = {table: found[name].toDF(*headers) for name, (table, headers) in RAW_TABLES.items()}
    return reports.column_profile(dict(zip(raw, _published(spark, base_dir, raw))))


def delivery_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild all layers over the exports and a delivery of files together; the daily sales mart."""
    tables = Tables(use_utc(spark), base_dir, "delivered")
    raw = layers.with_delivery(layers.exports(spark, base_dir), delivered_exports(spark, base_dir))
    layers.refresh(raw, read_export(spark, base_dir, "product_catalog"), tables)
    return tables.read("daily_sales_summary")


def delivery_change_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """What a delivery of files changes: rows added, removed and kept per table; the changed rows are published too."""
    weekly_refresh(spark, base_dir)
    before, after = Tables(spark, base_dir), Tables(spark, base_dir, "delivered")
    # The history is published by order already: only the delivery is shuffled, into as many buckets, so that both versions match.
    history = {name: before.read(name) for name in layers.RAW_EXPORTS}
    buckets = layers.bucket_count(history)
    raw = layers.with_delivery(history, layers.by_order(delivered_exports(spark, base_dir), buckets))
    layers.refresh(raw, read_export(spark, base_dir, "product_catalog"), after, buckets=buckets)
    return layers.change_report(before, after, Tables(spark, base_dir, "changes"))


def _workbook_sheets(spark: SparkSession, base_dir: str) -> list[DataFrame]:
    """Both sheets of the social shop's workbooks as written typed tables: orders and adjustments."""
    found = delivered_exports(use_utc(spark), base_dir)
    return _published(spark, base_dir, {name: found[name] for name in SHEETS}, "workbooks")


def social_workbook_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row of both workbook sheets with the sheet's table name; columns of the other sheet are NULL."""
    orders, adjustments_ = _workbook_sheets(spark, base_dir)
    return orders.select(F.lit("social_orders").alias("table_name"), "*").unionByName(
        adjustments_.select(F.lit("social_adjustments").alias("table_name"), "*"), allowMissingColumns=True)


def social_settlement_journal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payouts, refunds and corrections of the social shop's workbooks in one dated journal."""
    return adjustments.settlement_journal(*_workbook_sheets(spark, base_dir))


# layered builds

def raw_landing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land the five raw exports and report their row counts."""
    return layers.raw_landing(layers.exports(use_utc(spark), base_dir), Tables(spark, base_dir))


def silver_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build and publish the star schema from the exports; report rows written."""
    return layers.silver_build(layers.exports(use_utc(spark), base_dir), read_export(spark, base_dir, "product_catalog"),
                               Tables(spark, base_dir), Tables(spark, base_dir, "reports"))


def gold_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the four marts from the published star schema, which is built first if there is none; report rows written."""
    tables = Tables(use_utc(spark), base_dir)
    if not tables.has(*layers.SILVER_TABLES):
        silver_build(spark, base_dir)
    return layers.gold_build(tables, Tables(spark, base_dir, "reports"))


def weekly_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw, silver and gold layers in order; one row per table written."""
    return layers.refresh(layers.exports(use_utc(spark), base_dir), read_export(spark, base_dir, "product_catalog"),
                          Tables(spark, base_dir), Tables(spark, base_dir, "reports"))


# streaming jobs: each run processes what has arrived since the last one, whose progress and table
# it finds in the stream's own folder below the session's checkpoint folder

def _stream_root(spark: SparkSession, base_dir: str, name: str) -> str:
    return f"{checkpoint_root(use_utc(spark))}/storeloom/streams/{database_of(base_dir)}/{name}"


def _stream(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    from ..streaming import jobs as streaming

    # A stream takes a single file only by a pattern; the same pattern finds an export that is a folder of files.
    return streaming.read_stream(spark, export_path(base_dir, f"{{{name}}}"), name)


def storefront_stream_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned storefront lines appended by a streaming query; the committed table."""
    from ..streaming import jobs as streaming

    root = _stream_root(spark, base_dir, "storefront_stream_ingest")
    m = Model(spark, base_dir)
    table, ckpt = f"{root}/table", f"{root}/checkpoint"
    streaming.ingest_storefront(spark, _stream(spark, base_dir, "storefront_orders"), m.raw("product_catalog"),
                                table, ckpt)
    return streaming.read_ingested(spark, table)


def marketplace_stream_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per marketplace order id maintained by a streaming query."""
    from ..streaming import jobs as streaming

    root = _stream_root(spark, base_dir, "marketplace_stream_dedup")
    m = Model(spark, base_dir)
    table, ckpt = f"{root}/table", f"{root}/checkpoint"
    streaming.dedup_marketplace(spark, _stream(spark, base_dir, "marketplace_orders"), m.raw("product_catalog"),
                                table, ckpt)
    return streaming.read_marketplace(spark, table)


def settlement_stream_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The widened ledger maintained by a streaming query."""
    from ..streaming import jobs as streaming

    root = _stream_root(spark, base_dir, "settlement_stream_upsert")
    table, ckpt = f"{root}/table", f"{root}/checkpoint"
    streaming.widen_settlement(spark, _stream(spark, base_dir, "settlement_ledger"), table, ckpt)
    return streaming.read_settlement(spark, table)


def daily_sales_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily sales mart kept current by streaming queries over the three order exports."""
    from ..streaming import jobs as streaming

    root = _stream_root(spark, base_dir, "daily_sales_stream")
    m = Model(spark, base_dir)
    streams = {n: _stream(spark, base_dir, n) for n in ("storefront_orders", "marketplace_orders", "social_orders")}
    streaming.daily_sales(spark, streams, m.raw("product_catalog"), root)
    return streaming.read_daily_sales(spark, root)
