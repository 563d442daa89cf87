"""Every job with reference SQL, compared with DuckDB over the same exports.

Rows are compared as multisets after normalising types (money as text with
two places, doubles to six places, times as ISO text), and column names and
order must match.
"""

import pytest

from compare import diff, duck, rows_of_duck, rows_of_spark
from conftest import data_dir
from storeloom.operators import sql
from storeloom.plans import jobs

JOBS = {
    "clean_storefront": sql.CLEAN_STOREFRONT,
    "clean_marketplace": sql.CLEAN_MARKETPLACE,
    "clean_social": sql.CLEAN_SOCIAL,
    "settlement_wide": sql.SETTLEMENT_WIDE,
    "sku_crosswalk": sql.SKU_CROSSWALK,
    "dim_products": sql.DIM_PRODUCTS,
    "dim_customers": sql.DIM_CUSTOMERS,
    "fact_orders": sql.FACT_ORDERS,
    "fact_financials": sql.FACT_FINANCIALS,
    "fact_order_items": sql.FACT_ORDER_ITEMS,
    "daily_sales_summary": sql.DAILY_SALES_SUMMARY,
    "product_performance": sql.PRODUCT_PERFORMANCE,
    "product_refund_rate_null_safe": sql.PRODUCT_REFUND_RATE_NULL_SAFE,
    "channel_analysis": sql.CHANNEL_ANALYSIS,
    "customer_cohort": sql.CUSTOMER_COHORT,
    "customer_first_purchase": sql.CUSTOMER_FIRST_PURCHASE,
    "rows_removed": sql.ROWS_REMOVED,
    "social_feed_audit": sql.SOCIAL_FEED_AUDIT,
    "rows_by_platform": sql.ROWS_BY_PLATFORM,
    "null_product_count": sql.NULL_PRODUCT_COUNT,
    "platform_order_summary": sql.PLATFORM_ORDER_SUMMARY,
    "date_range_by_platform": sql.DATE_RANGE_BY_PLATFORM,
    "platform_financial_summary": sql.PLATFORM_FINANCIAL_SUMMARY,
    "silver_validation_report": sql.SILVER_VALIDATION_REPORT,
    "unmapped_skus": sql.UNMAPPED_SKUS,
    "settlement_orphans": sql.SETTLEMENT_ORPHANS,
    "settlement_reconciliation": sql.SETTLEMENT_RECONCILIATION,
    "data_quality_rules": sql.DATA_QUALITY_RULES,
    "social_quarantine": sql.SOCIAL_QUARANTINE,
    "monthly_gmv": sql.MONTHLY_GMV,
    "top_products_by_name": sql.TOP_PRODUCTS_BY_NAME,
    "channel_margin_summary": sql.CHANNEL_MARGIN_SUMMARY,
    "early_retention": sql.EARLY_RETENTION,
    "retention_matrix": sql.RETENTION_MATRIX,
    "executive_summary": sql.EXECUTIVE_SUMMARY,
    "category_revenue": sql.CATEGORY_REVENUE,
    "reporting_window": sql.REPORTING_WINDOW,
    "gmv_by_grain": sql.GMV_BY_GRAIN,
    "apply_adjustments": sql.APPLY_ADJUSTMENTS,
    "net_revenue_kpi": sql.NET_REVENUE_KPI,
    "mom_growth": sql.MOM_GROWTH,
    "true_aov": sql.TRUE_AOV,
    "top_skus_by_period": sql.TOP_SKUS_BY_PERIOD,
    "refund_rate_kpi": sql.REFUND_RATE_KPI,
    "top_skus_by_quarter": sql.TOP_SKUS_BY_QUARTER,
    "refund_rate_by_product": sql.REFUND_RATE_BY_PRODUCT,
    "refund_rate_by_month": sql.REFUND_RATE_BY_MONTH,
    "net_revenue_daily": sql.NET_REVENUE_DAILY,
    "creator_monthly_leaderboard": sql.CREATOR_MONTHLY_LEADERBOARD,
    "discount_rate_kpi": sql.DISCOUNT_RATE_KPI,
    "sales_by_state": sql.SALES_BY_STATE,
    "fee_ratio_kpi": sql.FEE_RATIO_KPI,
    "channel_mix": sql.CHANNEL_MIX,
    "repeat_purchase_rate": sql.REPEAT_PURCHASE_RATE,
    "creator_roi": sql.CREATOR_ROI,
    "period_over_period": sql.PERIOD_OVER_PERIOD,
    "storefront_processing_fee": sql.STOREFRONT_PROCESSING_FEE,
    "convert_currency_dated": sql.CONVERT_CURRENCY_DATED,
    "marketplace_dedup_latest": sql.MARKETPLACE_DEDUP_LATEST,
    "product_earnings": sql.PRODUCT_EARNINGS,
    "fee_overcharges": sql.FEE_OVERCHARGES,
    "sku_mapping_proposals": sql.SKU_MAPPING_PROPOSALS,
    "raw_landing": sql.RAW_LANDING,
    "silver_build": sql.SILVER_BUILD,
    "gold_build": sql.GOLD_BUILD,
    "weekly_refresh": sql.WEEKLY_REFRESH,
    "storefront_stream_ingest": sql.CLEAN_STOREFRONT,
    "marketplace_stream_dedup": sql.CLEAN_MARKETPLACE,
    "settlement_stream_upsert": sql.SETTLEMENT_WIDE,
    "daily_sales_stream": sql.DAILY_SALES_SUMMARY,
}

_connections = {}


def _duck(folder):
    if folder not in _connections:
        _connections[folder] = duck(data_dir(folder))
    return _connections[folder]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, name, folder):
    df = getattr(jobs, name)(spark, data_dir(folder))
    con = _duck(folder)
    query = JOBS[name]
    expected_cols = [d[0] for d in con.execute(query).description]
    assert df.columns == expected_cols
    only_spark, only_duck = diff(rows_of_spark(df), rows_of_duck(con, query))
    assert not only_spark and not only_duck, (only_spark, only_duck)
