"""Physical plan checks: pushdown, broadcast lookups, no Python in the hot path, no pair explosion."""

import contextlib
import io
import re

import pytest

from conftest import data_dir
from storeloom.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")

JOB_NAMES = [
    "clean_storefront", "clean_marketplace", "clean_social", "settlement_wide", "fact_orders", "fact_financials",
    "daily_sales_summary", "product_performance", "channel_analysis", "customer_cohort", "data_quality_rules",
    "executive_summary", "net_revenue_kpi", "refund_rate_kpi", "fee_ratio_kpi", "convert_currency_dated",
    "apply_adjustments", "rows_removed", "settlement_reconciliation", "top_skus_by_period", "gmv_by_grain",
    "refund_rate_by_product", "refund_rate_by_month", "settlement_orphans", "creator_monthly_leaderboard",
    "discount_rate_kpi", "sales_by_state",
]


@pytest.fixture(autouse=True)
def unwritten(monkeypatch):
    """Jobs return the plans of their tables instead of writing them."""
    monkeypatch.setattr(jobs, "_published", lambda spark, folder, tables, part="": list(tables.values()))
    monkeypatch.setattr(jobs, "_cleaned", lambda spark, folder, name, columns, clean: clean(None).select(*columns))


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", JOB_NAMES)
def test_no_python_and_no_pairs(spark, name):
    text = plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert not any(node in text for node in PYTHON_NODES)
    assert not any(node in text for node in PAIR_NODES)


def test_status_filter_and_columns_reach_the_scan(spark):
    text = plan(jobs.clean_storefront(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(financial_status), Not(EqualTo(financial_status,voided))]" in text
    assert "shipping_zip" not in text and "discount_code" not in text


def test_sku_lookups_are_broadcast(spark):
    text = plan(jobs.fact_orders(spark, data_dir("sf0.001")))
    assert text.count("BroadcastHashJoin") >= 3
    assert "SortMergeJoin" not in text


def test_dedup_uses_an_aggregate_not_a_window(spark):
    text = plan(jobs.clean_marketplace(spark, data_dir("sf0.001")))
    assert "Window" not in text
    assert "partial_min" in text


def test_pivot_has_no_discovery_and_one_shuffle(spark):
    text = plan(jobs.settlement_wide(spark, data_dir("sf0.001")))
    assert len(re.findall(r"^\(\d+\) Exchange", text, re.M)) == 1


def _first_node_below_join(df, join_type):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    lines = out.getvalue().splitlines()
    at = next(i for i, line in enumerate(lines) if "Join" in line and join_type in line)
    below = [line for line in lines[at + 1:] if not re.search(r"[-:] (Sort|Exchange|AQEShuffleRead) ", line)]
    return below[0]


def test_refund_lines_are_reduced_per_order_before_the_adjustment_join(spark):
    node = _first_node_below_join(jobs.refund_rate_by_product(spark, data_dir("sf0.001")), "LeftOuter")
    assert "HashAggregate" in node and "max(refund" in node


def test_ledger_is_summed_per_order_before_the_orphan_lookup(spark):
    node = _first_node_below_join(jobs.settlement_orphans(spark, data_dir("sf0.001")), "LeftOuter")
    assert "HashAggregate" in node and "count(distinct settlement_id" in node


def test_reference_checks_sum_rows_per_key_before_the_lookup(spark):
    node = _first_node_below_join(jobs.data_quality_rules(spark, data_dir("sf0.001")), "LeftOuter")
    assert "HashAggregate" in node and re.search(r"sum\(_c#\d+", node)


def test_creator_leaderboard_reads_social_orders_once_and_limits_before_the_shuffle(spark):
    df = jobs.creator_monthly_leaderboard(spark, data_dir("sf0.001"))
    assert len(re.findall(r"social_orders\.parquet", plan(df))) == 1
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    assert re.search(r"WindowGroupLimit .*row_number\(\), 11, Partial", out.getvalue())
