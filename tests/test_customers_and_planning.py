"""Customer, planning and delivery jobs against plain Python over the same tables."""

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations, groupby

import pytest

from conftest import data_dir
from storeloom.operators import planning
from storeloom.plans import jobs

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_products_bought_together(spark, folder):
    baskets = defaultdict(set)
    for r in jobs.clean_storefront(spark, data_dir(folder)).collect():
        if r.product_id is not None:
            baskets[r.order_id].add(r.product_id)
    single = Counter(p for b in baskets.values() for p in b)
    pairs = Counter(pair for b in baskets.values() for pair in combinations(sorted(b), 2))
    found = {(r.product_a, r.product_b): tuple(r)[2:] for r in jobs.products_bought_together(spark, data_dir(folder)).collect()}
    assert set(found) == set(pairs)
    for (a, b), n in pairs.items():
        assert found[a, b] == pytest.approx((n, single[a], single[b], n * len(baskets) / (single[a] * single[b])))


@pytest.mark.parametrize("folder", FOLDERS)
def test_customer_address_history(spark, folder):
    last = lambda x: (x is None, x or "")
    lines = {(r.customer_email, r.order_date_utc, r.order_id, r.billing_zip, r.billing_city, r.state)
             for r in jobs.clean_storefront(spark, data_dir(folder)).collect()
             if r.customer_email != "unknown" and r.order_date_utc is not None}
    expected = []
    order = lambda r: (*r[:3], *map(last, r[3:]))
    for email, own in groupby(sorted(lines, key=order), key=lambda r: r[0]):
        runs = [(address, list(rows)) for address, rows in groupby(own, key=lambda r: (r[4], r[5], r[3]))]
        starts = [rows[0][1] for _, rows in runs] + [None]
        expected += [(email, k + 1, *address, starts[k], starts[k + 1], len({r[2] for r in rows}))
                     for k, (address, rows) in enumerate(runs)]
    found = [tuple(r) for r in jobs.customer_address_history(spark, data_dir(folder)).collect()]
    assert Counter(found) == Counter(expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_promotion_performance(spark, folder):
    kept = [r for r in spark.read.parquet(f"{data_dir(folder)}/storefront_orders.parquet").collect()
            if r.financial_status not in (None, "voided")]
    codes, cents = defaultdict(list), lambda x: Decimal(repr(x)).quantize(Decimal("0.01"))
    for r in kept:
        codes[r.discount_code or "none"].append(r)
    first = {r.customer_email: r for r in jobs.customer_first_purchase(spark, data_dir(folder)).collect()}
    found = {r.code: r for r in jobs.promotion_performance(spark, data_dir(folder)).collect()}
    assert set(found) == set(codes)
    for code, rows in codes.items():
        won = {r.email for r in rows if r.email in first and first[r.email].first_order_id == r.order_name}
        back = sum(first[e].order_count > 1 for e in won)
        r = found[code]
        assert (r.orders, r.gmv, r.discount) == (
            len({x.order_name for x in rows}), sum(cents(x.subtotal) for x in rows), sum(cents(x.discount_amount) for x in rows))
        assert (r.new_customers, r.returning_customers) == (len(won), back)
        assert r.return_rate_pct == (pytest.approx(100 * back / len(won), abs=0.0051) if won else None)


@pytest.mark.parametrize("folder", FOLDERS)
def test_cleaning_report_adds_up(spark, folder):
    report = {r.platform: r for r in jobs.cleaning_report(spark, data_dir(folder)).collect()}
    assert len(report) == 3 and all(r.rows_read == r.rows_removed + r.rows_kept for r in report.values())
    assert sum(r.rows_kept for r in report.values()) == jobs.fact_orders(spark, data_dir(folder)).count()
    audit = jobs.social_feed_audit(spark, data_dir(folder)).first()
    social = report["TikTok"]
    assert (social.undated_rows, social.converted_rows, social.unconverted_rows, social.unmapped_rows) == (
        audit.date_failures, audit.cad_rows, audit.unconverted_rows, audit.unmapped_skus)


def test_dashboard_cards(spark):
    orders = [r for r in jobs.fact_orders(spark, data_dir("sf0.001")).collect() if r.order_date_utc is not None]
    gmv = defaultdict(Decimal)
    for r in orders:
        monday = r.order_date_utc.date() - dt.timedelta(days=r.order_date_utc.weekday())
        for platform in (r.platform, "all"):
            gmv[platform, monday] += r.gross_sales or 0
    cards = jobs.dashboard_cards(spark, data_dir("sf0.001")).collect()
    found = {(r.platform, r.week_start): r for r in cards if r.card == "gmv"}
    assert {k: r.value or 0 for k, r in found.items()} == gmv
    for (platform, monday), r in found.items():
        for days, prior in ((7, r.prior_week), (364, r.prior_year)):
            before = found.get((platform, monday - dt.timedelta(days=days)))
            assert prior == (before and before.value)
    assert {r.card for r in cards} == {"gmv", "orders", "aov", "net_revenue"}


def test_forecast_beats_last_week_and_ignores_later_orders(spark):
    orders = jobs.fact_orders(spark, data_dir("sf0.01"))
    rows = jobs.weekly_demand_forecast(spark, data_dir("sf0.01")).collect()
    naive = defaultdict(int)
    for r in orders.filter("order_date_utc >= '2025-11-24' and order_date_utc < '2025-12-01'").collect():
        naive[r.product_id] += r.quantity or 0
    error = sum(abs(r.forecast_units - r.actual_units) for r in rows)
    assert error <= 1.1 * sum(abs(naive[r.product_id] - r.actual_units) for r in rows)
    early = planning.weekly_demand_forecast(orders.filter("order_date_utc < '2025-12-01'")).collect()
    assert {(r.product_id, r.week_start, r.forecast_units) for r in early} == {
        (r.product_id, r.week_start, r.forecast_units) for r in rows}


def test_delivered_files(spark):
    journal = jobs.social_settlement_journal(spark, data_dir("sf0.001"))
    sheets = jobs.social_workbook_ingest(spark, data_dir("sf0.001"))
    assert journal.count() == sheets.count() > 0
    assert journal.filter("entry_date is not null and amount is not null").count() > 0
    profile = jobs.raw_files_landing(spark, data_dir("sf0.001")).collect()
    assert len({(r.table_name, r.column_name) for r in profile}) == len(profile) == 25 + 16 + 6 + 14 + 6
    assert all(r.distinct_count <= r.filled_count <= r.row_count > 0 for r in profile)
    lines = next(r.row_count for r in profile if r.table_name == "shopify_orders_raw")
    files = spark.read.parquet(f"{data_dir('sf0.001')}/storefront_files.parquet").collect()
    assert lines == sum(len(r.content.strip().splitlines()) - 1 for r in files)


def test_delivery_adds_its_sales(spark):
    before = jobs.daily_sales_summary(spark, data_dir("sf0.001")).groupBy().sum("order_count").first()[0]
    after = jobs.delivery_refresh(spark, data_dir("sf0.001")).groupBy().sum("order_count").first()[0]
    assert after > before
