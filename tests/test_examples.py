"""Worked examples over small hand-built rows, odd rows included.

Order ids, emails, ZIP codes and creator handles below are made up for the tests.
"""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from storeloom.operators import adjustments, catalog, channels, facts, kpi, marts, quality, reports, settlement
from storeloom.plans.model import Model
from storeloom.sources.exports import SCHEMAS

T = dt.datetime


def frame(spark, name, rows):
    """Rows for export ``name`` given as dicts; missing columns are NULL."""
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


CATALOG = [
    {"product_id": "P1", "product_name": "Mocha 8oz", "category": "Concentrate", "storefront_sku": "mocha-8",
     "marketplace_sku": "M-8", "social_sku": "S8", "base_price_usd": 19.99, "weight_oz": 9},
    {"product_id": "P2", "product_name": "Mug", "category": "Accessory", "storefront_sku": "mug",
     "marketplace_sku": "M-MUG", "social_sku": None, "base_price_usd": 12.5, "weight_oz": 14},
]


def ledger_rows(order, sku, pairs, batch=1):
    return [{"settlement_id": batch, "order_id": order, "sku": sku, "amount_type": "ItemPrice",
             "amount_description": d, "amount": a} for d, a in pairs]


def test_settlement_net_excludes_tax_and_other(spark):
    rows = ledger_rows("A", "M-8", [("Principal", 40.0), ("Tax", 3.2), ("Shipping", 3.99), ("Commission", -6.0),
                                    ("FBAPerUnitFulfillmentFee", -4.25)])
    rows += ledger_rows("B", "M-8", [("Principal", 20.0), ("Commission", -3.0), ("GiftWrap", -1.0)])
    wide = {r.order_id: r for r in settlement.settlement_wide(frame(spark, "settlement_ledger", rows)).collect()}
    assert wide["A"].net_revenue == D("33.74")
    assert (wide["B"].net_revenue, wide["B"].other_amount, wide["B"].fba_fee, wide["B"].item_tax) == (
        D("17.00"), D("-1.00"), D("0.00"), D("0.00"))


def test_settlement_keeps_ledger_total(spark):
    rows = ledger_rows("A", "M-8", [("Principal", 10.01), ("Principal", 10.01), ("Mystery", 0.07)])
    rows += ledger_rows("A", "M-8", [("Tax", 1.5)], batch=2) + ledger_rows(None, None, [(None, 2.25)])
    ledger = frame(spark, "settlement_ledger", rows)
    wide = settlement.settlement_wide(ledger)
    total = wide.select(sum(F.col(c) for c in settlement.WIDE_AMOUNTS).alias("t")).agg(F.sum("t")).first()[0]
    assert total == D("23.84")
    assert wide.count() == 3


def test_fixed_rate_conversion_rounds_half_up(spark):
    df = spark.createDataFrame([(10.25, "CAD"), (-0.25, "CAD"), (10.25, "USD"), (10.25, "EUR"), (1.0, None)],
                               "amount double, currency string")
    out = [r[0] for r in df.select(channels.fixed_rate_usd("amount", "currency")).collect()]
    assert out == [D("7.59"), D("-0.19"), D("10.25"), None, None]


def test_iso_offset_becomes_utc_and_bad_forms_null(spark):
    rows = [{"order_name": "#1", "financial_status": "paid", "paid_at": v, "lineitem_sku": "mocha-8", "subtotal": 1.0}
            for v in ["2024-12-31T20:30:00-08:00", "31/12/2024 20:30", "", None, "2025-01-01T00:00:00Z"]]
    cat = frame(spark, "product_catalog", CATALOG)
    m = Model(spark, None, product_catalog=cat, storefront_orders=frame(spark, "storefront_orders", rows))
    got = sorted((r.order_date_utc for r in m.storefront.collect()), key=lambda t: (t is None, t))
    assert got == [T(2025, 1, 1, 0, 0), T(2025, 1, 1, 4, 30), None, None, None]
    months = m.storefront.select(marts.month_key("order_date_utc")).collect()
    assert sorted(r[0] for r in months if r[0]) == ["2025-01", "2025-01"]


def test_strict_month_day_year(spark):
    rows = [{"order_id": f"S{i}", "order_date": v, "currency": "USD", "gross_sales": 1.0, "sku_id": "S8"}
            for i, v in enumerate(["03/05/2024", "13/45/2024", "3/5/2024", "2024-03-05", "02/29/2025", None])]
    raw = frame(spark, "social_orders", rows)
    skus = catalog.platform_skus(catalog.sku_crosswalk(frame(spark, "product_catalog", CATALOG)), "TikTok")
    got = {r.order_id: r.order_date_utc for r in channels.clean_social(raw, skus).collect()}
    assert got == {"S0": T(2024, 3, 5), "S1": None, "S2": None, "S3": None, "S4": None, "S5": None}
    audit = reports.social_feed_audit(raw, skus).first()
    assert audit.date_failures == 5


def test_status_filter_and_email_default(spark):
    rows = [{"order_name": "#1", "financial_status": s, "email": e, "lineitem_sku": "mocha-8", "subtotal": 1.0}
            for s, e in [("paid", None), ("voided", "a@x.test"), (None, "b@x.test"), ("paid", ""), ("paid", " ")]]
    m = Model(spark, None, product_catalog=frame(spark, "product_catalog", CATALOG),
              storefront_orders=frame(spark, "storefront_orders", rows))
    assert sorted(r.customer_email for r in m.storefront.collect()) == [" ", "unknown", "unknown"]


def test_dedup_first_and_last(spark):
    rows = [
        {"order_id": "X", "purchase_date": "2025-03-02T10:00:00+00:00", "sku": "a", "item_price": 5.0, "quantity": 1},
        {"order_id": "X", "purchase_date": "2025-03-01T10:00:00+00:00", "sku": "c", "item_price": 5.0, "quantity": 1},
        {"order_id": "X", "purchase_date": "2025-03-01T10:00:00Z", "sku": "b", "item_price": 5.0, "quantity": 1},
        {"order_id": "Y", "purchase_date": "not a date", "sku": "a", "item_price": 1.0, "quantity": 0},
        {"order_id": "Y", "purchase_date": "2025-01-01T00:00:00Z", "sku": "z", "item_price": 1.0, "quantity": 0},
    ]
    raw = frame(spark, "marketplace_orders", rows)
    first = {r.order_id: r for r in channels.dedup_marketplace(channels.marketplace_typed(raw)).collect()}
    assert first["X"].sku == "b" and first["Y"].sku == "z"
    latest = {r.order_id: r for r in channels.marketplace_dedup_latest(raw).collect()}
    assert latest["X"].sku == "a" and latest["X"].duplicate_rows == 3 and latest["Y"].sku == "z"
    skus = catalog.platform_skus(catalog.sku_crosswalk(frame(spark, "product_catalog", CATALOG)), "Amazon")
    cleaned = {r.order_id: r for r in channels.clean_marketplace(raw, skus).collect()}
    assert cleaned["Y"].unit_price is None
    # the survivor does not depend on partitioning
    again = channels.dedup_marketplace(channels.marketplace_typed(raw.repartition(5)))
    assert {r.order_id: r.sku for r in again.collect()} == {"X": "b", "Y": "z"}


def test_financials_dated_from_kept_order(spark):
    orders = [{"order_id": "A", "purchase_date": "2025-02-01T00:00:00Z", "sku": "M-8", "item_price": 10.0,
               "item_tax": 0.0, "shipping_price": 0.0, "quantity": 1, "order_status": "Shipped"}]
    ledger = ledger_rows("A", "M-8", [("Principal", 10.0)]) + ledger_rows("A", "M-MUG", [("Principal", 5.0)])
    ledger += ledger_rows("Z", "M-8", [("Principal", 7.0)])
    m = Model(spark, None, product_catalog=frame(spark, "product_catalog", CATALOG),
              marketplace_orders=frame(spark, "marketplace_orders", orders),
              settlement_ledger=frame(spark, "settlement_ledger", ledger),
              storefront_orders=frame(spark, "storefront_orders", []),
              social_orders=frame(spark, "social_orders", []))
    fin = sorted(((r.order_id, r.product_id, r.order_date_utc) for r in m.fact_financials.collect()))
    assert fin == [("A", "P1", T(2025, 2, 1)), ("A", "P2", T(2025, 2, 1)), ("Z", "P1", None)]


def _orders(spark, rows):
    cols = facts.FACT_ORDER_COLUMNS
    schema = ("order_id string, platform string, order_date_utc timestamp_ntz, product_id string, product_name string, "
              "quantity int, unit_price double, gross_sales decimal(18,2), discount_amount decimal(18,2), "
              "shipping decimal(18,2), tax decimal(18,2), total decimal(18,2), order_status string, "
              "customer_email string, state string, currency string")
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schema)


def line(order, gross, ts, platform="Shopify", email="unknown", status="paid", product="P1", total=None, qty=1):
    g = D(str(gross)) if gross is not None else None
    return {"order_id": order, "platform": platform, "order_date_utc": ts, "product_id": product,
            "gross_sales": g, "total": D(str(total)) if total is not None else g, "quantity": qty,
            "order_status": status, "customer_email": email, "discount_amount": D("0")}


def test_daily_lines_versus_orders(spark):
    day = T(2025, 3, 1, 12)
    orders = _orders(spark, [line("A", 10, day), line("A", 20, day), line("B", 30, day)])
    r = marts.daily_sales_summary(orders).first()
    assert (r.order_count, r.unique_orders, r.avg_order_value) == (3, 2, D("20.00"))
    assert kpi.true_aov(orders).first().aov == D("30.00")


def test_refund_rate_null_month(spark):
    orders = _orders(spark, [line("A", 10, T(2025, 3, 1)), line("B", 10, None, status="refunded")])
    perf = {r.order_month: r for r in marts.product_performance(orders, frame(spark, "product_catalog", CATALOG).select(
        "product_id", "product_name", "category", "base_price_usd")).collect()}
    assert perf["2025-03"].refund_rate == 0.0 and perf[None].refund_rate == 0.0
    safe = {r.order_month: r for r in marts.product_refund_rate_null_safe(orders).collect()}
    assert safe[None].refund_rate == 100.0 and safe[None].refund_count == 1


def test_channel_ratios(spark):
    fin = spark.createDataFrame(
        [("A", "Amazon", T(2025, 1, 5), "P1", D("200"), D("-30"), D("-10"), D("0"), D("165")),
         ("B", "TikTok", T(2025, 1, 5), "P1", D("0"), D("0"), D("0"), D("0"), D("0"))],
        "order_id string, platform string, order_date_utc timestamp_ntz, product_id string, gross_revenue decimal(18,2), "
        "platform_fee decimal(18,2), fulfillment_fee decimal(18,2), affiliate_commission decimal(18,2), net_revenue decimal(18,2)")
    out = {r.platform: r for r in marts.channel_analysis(fin).collect()}
    assert (out["Amazon"].total_fees, out["Amazon"].fee_ratio_pct, out["Amazon"].net_margin_pct) == (D("-40.00"), 20.0, 82.5)
    assert out["TikTok"].fee_ratio_pct is None and out["TikTok"].net_margin_pct is None


def test_margin_mean_is_unweighted(spark):
    fin = spark.createDataFrame(
        [("A", "Amazon", T(2025, 1, 5), "P1", D("100"), D("-10"), D("0"), D("0"), D("90")),
         ("B", "Amazon", T(2025, 2, 5), "P1", D("900"), D("-180"), D("0"), D("0"), D("720"))],
        "order_id string, platform string, order_date_utc timestamp_ntz, product_id string, gross_revenue decimal(18,2), "
        "platform_fee decimal(18,2), fulfillment_fee decimal(18,2), affiliate_commission decimal(18,2), net_revenue decimal(18,2)")
    assert reports.channel_margin_summary(marts.channel_analysis(fin)).first().avg_fee_ratio_pct == 15.0
    orders = _orders(spark, [line("A", 100, T(2025, 1, 5), "Amazon"), line("B", 900, T(2025, 2, 5), "Amazon")])
    weighted = kpi.fee_ratio_kpi(facts.stack_facts(orders, fin)).agg(F.sum("fees"), F.sum("gmv")).first()
    assert weighted[0] * 100 / weighted[1] == 19


def test_cohort_cells(spark):
    rows = [line("o1", 10, T(2025, 1, 3), email="u1"), line("o2", 10, T(2025, 1, 20), email="u1"),
            line("o3", 10, T(2025, 3, 1), email="u1"), line("o4", 10, T(2025, 1, 9), email="u2"),
            line("o5", 10, T(2025, 2, 9), email="u3"), line("o6", 10, T(2025, 2, 9), email="unknown"),
            line("o7", 10, None, email="u4")]
    cells = {(r.cohort_month, r.months_since_first): r for r in marts.customer_cohort(_orders(spark, rows)).collect()}
    assert set(cells) == {("2025-01", 0), ("2025-01", 2), ("2025-02", 0)}
    assert (cells[("2025-01", 0)].active_customers, cells[("2025-01", 0)].order_count,
            cells[("2025-01", 0)].retention_rate_pct) == (2, 3, 100.0)
    assert cells[("2025-01", 2)].retention_rate_pct == 50.0 and cells[("2025-02", 0)].cohort_size == 1


def test_customer_keeps_earliest_line(spark):
    rows = [{"order_name": "#2", "financial_status": "paid", "email": "a@x.test", "paid_at": "2025-03-01T00:00:00-05:00",
             "billing_zip": "90210", "lineitem_sku": "mug"},
            {"order_name": "#1", "financial_status": "paid", "email": "a@x.test", "paid_at": "2025-01-01T00:00:00-05:00",
             "billing_zip": "02134", "lineitem_sku": "mug"},
            {"order_name": "#0", "financial_status": "refunded", "email": "A@x.test ", "billing_zip": None,
             "lineitem_sku": "mug"}]
    m = Model(spark, None, product_catalog=frame(spark, "product_catalog", CATALOG),
              storefront_orders=frame(spark, "storefront_orders", rows))
    got = {r.customer_email: r.zip_code for r in m.dim_customers.collect()}
    assert got == {"a@x.test": "02134", "A@x.test ": None}


def test_month_over_month_gaps(spark):
    orders = _orders(spark, [line("a", 100, T(2025, 1, 5)), line("b", 150, T(2025, 2, 5)), line("c", 120, T(2025, 4, 5))])
    got = {r.order_month: r.mom_growth_pct for r in kpi.mom_growth(orders).collect()}
    assert got == {"2025-01": None, "2025-02": 50.0, "2025-04": None}


def test_creator_roi(spark):
    rows = [{"order_id": "1", "order_date": "01/02/2025", "currency": "USD", "gross_sales": 100.0,
             "affiliate_creator": "Kai ", "affiliate_commission": -15.0},
            {"order_id": "2", "order_date": "01/09/2025", "currency": "USD", "gross_sales": 50.0,
             "affiliate_creator": " kai", "affiliate_commission": -5.0},
            {"order_id": "3", "order_date": "01/09/2025", "currency": "USD", "gross_sales": 70.0,
             "affiliate_creator": "  ", "affiliate_commission": 0.0}]
    skus = catalog.platform_skus(catalog.sku_crosswalk(frame(spark, "product_catalog", CATALOG)), "TikTok")
    out = kpi.creator_roi(channels.clean_social(frame(spark, "social_orders", rows), skus)).collect()
    assert [(r.creator, r.orders, r.roi) for r in out] == [("kai", 2, 7.5)]


def test_adjustments_attach_once(spark):
    orders = [{"order_id": "S1", "order_date": "01/02/2025", "currency": "USD", "settlement_amount": 50.0}]
    adj = [{"adjustment_id": "ADJ1", "related_order_id": "S1", "adjustment_type": "Refund", "adjustment_amount": -10.0,
            "currency": "USD"},
           {"adjustment_id": "ADJ1", "related_order_id": "S1", "adjustment_type": "Refund", "adjustment_amount": -10.0,
            "currency": "USD"},
           {"adjustment_id": "ADJ2", "related_order_id": "S1", "adjustment_type": "Correction",
            "adjustment_amount": -1.0, "currency": "USD"},
           {"adjustment_id": "ADJ3", "related_order_id": "NOPE", "adjustment_type": "Refund",
            "adjustment_amount": -5.0, "currency": "USD"}]
    skus = catalog.platform_skus(catalog.sku_crosswalk(frame(spark, "product_catalog", CATALOG)), "TikTok")
    social = channels.clean_social(frame(spark, "social_orders", orders), skus)
    out = adjustments.apply_adjustments(social, frame(spark, "social_adjustments", adj)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.adjustment_count, r.refund_total, r.correction_total, r.refunded, r.adjusted_settlement) == (
        2, D("-10.00"), D("-1.00"), True, D("39.00"))


def test_dated_rate_takes_latest_earlier_publication(spark):
    rates = frame(spark, "fx_rates", [
        {"currency_code": "CAD", "rate_date": dt.date(2025, 1, 3), "usd_per_unit": 0.7},
        {"currency_code": "CAD", "rate_date": dt.date(2025, 1, 6), "usd_per_unit": 0.75},
        {"currency_code": "CAD", "rate_date": dt.date(2025, 1, 6), "usd_per_unit": 0.75}])
    orders = frame(spark, "social_orders", [
        {"order_id": o, "order_date": d, "currency": c, "gross_sales": 10.0, "net_sales": 10.0, "settlement_amount": 1.0}
        for o, d, c in [("a", "01/02/2025", "CAD"), ("b", "01/05/2025", "CAD"), ("c", "01/06/2025", "CAD"),
                        ("d", "03/01/2025", "CAD"), ("e", "01/05/2025", "USD"), ("f", "01/05/2025", "MXN"),
                        ("g", "1/5/2025", "CAD")]])
    got = {r.order_id: (r.rate_date, r.rate, r.gross_usd)
           for r in adjustments.convert_currency_dated(orders, rates).collect()}
    assert got == {"a": (None, None, None), "b": (dt.date(2025, 1, 3), 0.7, D("7.00")),
                   "c": (dt.date(2025, 1, 6), 0.75, D("7.50")), "d": (dt.date(2025, 1, 6), 0.75, D("7.50")),
                   "e": (None, 1.0, D("10.00")), "f": (None, None, None)}


@pytest.mark.parametrize("wrap", [lambda df: df, lambda df: df.repartition(7)])
def test_line_numbers_make_a_key(spark, wrap):
    rows = [line("A", 10, T(2025, 1, 1)), line("A", 10, T(2025, 1, 1)), line("A", 5, T(2025, 1, 1), product=None),
            line("A", 10, T(2025, 1, 1), platform="Amazon")]
    items = facts.fact_order_items(wrap(_orders(spark, rows)))
    got = sorted((r.platform, r.line_number, r.product_id) for r in items.collect())
    assert got == [("Amazon", 1, "P1"), ("Shopify", 1, "P1"), ("Shopify", 2, "P1"), ("Shopify", 3, None)]


def test_hot_order_is_numbered_across_partitions(spark):
    """One order holding a third of the lines, spread over several range partitions, numbers 1..n in line order."""
    rows = [line("HOT", (i * 7) % 50 + 1, T(2025, 1, 1), product=f"P{i % 13:02d}", qty=i % 3 + 1) for i in range(1200)]
    rows += [line(f"O{i}", i % 9 + 1, T(2025, 1, 2), product=None if i % 10 == 0 else f"P{i % 5}") for i in range(2400)]
    orders = _orders(spark, rows)
    items = facts.fact_order_items(orders.repartition(6), partitions=7)
    got = items.collect()
    assert len(got) == len(rows)
    by_order = {}
    for r in got:
        by_order.setdefault((r.platform, r.order_id), []).append(r)
    for lines in by_order.values():
        lines.sort(key=lambda r: r.line_number)
        assert [r.line_number for r in lines] == list(range(1, len(lines) + 1))
        keys = [tuple((getattr(r, c) is None, getattr(r, c)) for c in facts.line_sort_columns()) for r in lines]
        assert keys == sorted(keys)
    spread = items.filter(F.col("order_id") == "HOT").select(F.spark_partition_id()).distinct().count()
    assert spread > 1


def test_cleaning_observations(spark):
    from pyspark.sql import Observation

    rows = [{"order_name": "#1", "financial_status": s, "lineitem_sku": "mocha-8", "subtotal": 1.0}
            for s in ("paid", "voided", None, "refunded")]
    m = Model(spark, None, product_catalog=frame(spark, "product_catalog", CATALOG))
    obs = Observation("storefront")
    channels.clean_storefront(frame(spark, "storefront_orders", rows), m.skus("Shopify"),
                              observation=obs).write.format("noop").mode("overwrite").save()
    assert obs.get == {"rows": 4, "removed": 2}
    social = frame(spark, "social_orders", [
        {"order_id": "1", "order_date": "01/02/2025", "currency": "CAD", "sku_id": "S8"},
        {"order_id": "2", "order_date": "1/2/2025", "currency": "USD", "sku_id": ""}])
    obs2 = Observation("social")
    channels.clean_social(social, m.skus("TikTok"), observation=obs2).write.format("noop").mode("overwrite").save()
    assert obs2.get == {"date_failures": 1, "cad_rows": 1, "unmapped_skus": 1}


def test_quarantine_sets_failures_aside_and_passes_the_rest(spark):

    social = frame(spark, "social_orders", [
        {"order_id": "1", "order_date": "01/02/2025", "currency": "CAD", "sku_id": "S8", "gross_sales": 5.0, "net_sales": 5.0},
        {"order_id": "2", "order_date": "13/45/2025", "currency": "MXN", "sku_id": None, "gross_sales": -1.0}])
    m = Model(spark, None, product_catalog=frame(spark, "product_catalog", CATALOG))
    passing = quality.social_passing(social, m.skus("TikTok"))
    assert [r.order_id for r in passing.collect()] == ["1"]
    bad = quality.social_quarantine(social, m.skus("TikTok")).collect()
    assert [(r.order_id, r.reasons) for r in bad] == [("2", "bad_date,unknown_currency,unmapped_sku,negative_amount")]


def test_marketplace_observation(spark):
    from pyspark.sql import Observation

    rows = [{"order_id": o, "purchase_date": "2025-03-01T10:00:00Z", "sku": s, "item_price": 1.0, "quantity": 1}
            for o, s in (("X", "a"), ("X", "b"), ("X", "b"), ("Y", "a"))]
    m = Model(spark, None, product_catalog=frame(spark, "product_catalog", CATALOG))
    obs = Observation("marketplace")
    out = channels.clean_marketplace(frame(spark, "marketplace_orders", rows), m.skus("Amazon"), observation=obs)
    assert out.count() == 2 and obs.get == {"rows": 4, "kept": 2, "removed": 2}


def test_refund_rates_with_a_hot_order_match_brute_force(spark):
    """Refund rates per product and month against a plain Python count.

    One social order holds most of the lines across products and months; the
    adjustments repeat a refund, refund an order that does not exist and add
    a non-refund type; some statuses are NULL.
    """
    months = [T(2025, 1, 3), T(2025, 2, 9), None]
    rows = [line("HOT", i % 40 + 1, months[i % 3], platform="TikTok", status="completed", product=f"P{i % 4}")
            for i in range(900)]
    statuses = ["paid", "refunded", "Cancelled", None, "REFUNDED"]
    rows += [line(f"S{i}", 5, months[i % 3], status=statuses[i % 5], product=None if i % 7 == 0 else f"P{i % 3}")
             for i in range(60)]
    rows += [line(f"T{i}", 5, months[(i + 1) % 3], platform="TikTok", status="completed", product=f"P{i % 2}")
             for i in range(12)]
    orders = _orders(spark, rows)
    refund = {"adjustment_type": "Refund", "adjustment_amount": -1.0, "currency": "USD",
              "adjustment_date": "01/05/2025"}
    adj = [dict(refund, adjustment_id="A1", related_order_id="HOT"),
           dict(refund, adjustment_id="A1", related_order_id="HOT"),
           dict(refund, adjustment_id="A2", related_order_id="T3"),
           dict(refund, adjustment_id="A3", related_order_id="NOPE"),
           dict(refund, adjustment_id="A4", related_order_id="T5", adjustment_type="Correction")]
    adj_frame = frame(spark, "social_adjustments", adj)
    refunded_social = {a["related_order_id"] for a in adj if a["adjustment_type"] == "Refund"}

    def brute(grain):
        groups = {}
        for r in rows:
            if grain == "product_id" and r["product_id"] is None:
                continue
            value = r["product_id"] if grain == "product_id" else (
                r["order_date_utc"].strftime("%Y-%m") if r["order_date_utc"] else None)
            hit = r["order_status"] in ("refunded", "Cancelled") or (
                r["platform"] == "TikTok" and r["order_id"] in refunded_social)
            per = groups.setdefault((r["platform"], value), {})
            per[r["order_id"]] = per.get(r["order_id"], False) or hit
        return {k: (len(v), sum(v.values())) for k, v in groups.items()}

    for grain, fn in (("product_id", kpi.refund_rate_by_product), ("order_month", kpi.refund_rate_by_month)):
        got = {(r.platform, r[grain]): (r.orders, r.refunded_orders) for r in fn(orders, adj_frame).collect()}
        assert got == brute(grain)


def test_reference_rules_with_a_hot_key_match_brute_force(spark):
    """Ledger and adjustment reference rules against a plain Python count.

    One known order id holds most ledger rows, with copies; an unknown id
    has copies too; the adjustments reference a missing order and repeat a row.
    """
    descs = ["Principal", "Tax", "Shipping"]
    ledger = [{"settlement_id": i % 4, "order_id": "HOT", "sku": "M-8", "amount_type": "ItemPrice",
               "amount_description": descs[i % 3], "amount": float(i % 25)} for i in range(600)]
    ledger += [{"settlement_id": 9, "order_id": "GHOST", "sku": "M-8", "amount_type": "ItemPrice",
                "amount_description": "Principal", "amount": float(i % 2)} for i in range(15)]
    ledger += [{"settlement_id": 1, "order_id": "B", "sku": "M-MUG", "amount_type": "ItemPrice",
                "amount_description": "Principal", "amount": 3.0}]
    market = [{"order_id": o, "purchase_date": "2025-01-01T00:00:00+00:00", "order_status": "Shipped",
               "fulfillment_channel": "AFN", "sku": "M-8", "item_price": 1.0, "item_tax": 0.0,
               "shipping_price": 0.0, "quantity": 1, "currency": "USD"} for o in ("HOT", "B", "C")]
    social = [{"order_id": o, "order_date": "01/02/2025", "currency": "USD", "settlement_amount": 1.0,
               "gross_sales": 1.0, "net_sales": 1.0, "quantity": 1, "product_name": "Mocha 8oz",
               "seller_discount": 0.0, "referral_fee": 0.0, "transaction_fee": 0.0, "affiliate_commission": 0.0}
              for o in ("S1", "S2")]
    refund = {"adjustment_type": "Refund", "adjustment_amount": -1.0, "currency": "USD",
              "adjustment_date": "01/05/2025"}
    adj = [dict(refund, adjustment_id="A1", related_order_id="S1")] * 3 + [
        dict(refund, adjustment_id="A2", related_order_id="GONE"),
        dict(refund, adjustment_id="A3", related_order_id="S2")]
    cat = frame(spark, "product_catalog", CATALOG)
    skus = catalog.platform_skus(catalog.sku_crosswalk(cat), "TikTok")
    out = quality.data_quality_rules(
        cat, frame(spark, "storefront_orders", []), frame(spark, "marketplace_orders", market),
        frame(spark, "settlement_ledger", ledger), frame(spark, "social_orders", social),
        frame(spark, "social_adjustments", adj), skus)
    got = {r.rule: (r.rows_checked, r.violations) for r in out.collect()}

    def repeated(rows):
        return len(rows) - len({tuple(sorted(r.items())) for r in rows})

    known = {m["order_id"] for m in market}
    assert got["ledger_row_repeated"] == (len(ledger), repeated(ledger))
    assert got["ledger_order_unknown"] == (len(ledger), sum(r["order_id"] not in known for r in ledger))
    social_ids = {s["order_id"] for s in social}
    assert got["adjustment_repeated"] == (len(adj), repeated(adj))
    assert got["adjustment_order_unknown"] == (len(adj), sum(a["related_order_id"] not in social_ids for a in adj))


def test_discount_rate_counts_orders_once(spark):
    day = T(2025, 4, 2)
    rows = [line("A", 10, day), line("A", 30, day), line("B", 60, day), line("C", 5, None)]
    rows[0]["discount_amount"] = D("4.00")
    r = kpi.discount_rate_kpi(_orders(spark, rows)).collect()
    assert len(r) == 1
    assert (r[0].gmv, r[0].discounts, r[0].discount_rate_pct) == (D("100.00"), D("4.00"), 4.0)
    assert (r[0].orders, r[0].discounted_orders, r[0].discounted_order_share_pct) == (2, 1, 50.0)


def test_sku_mapping_is_the_same_without_broadcast(spark):
    """A catalog over the broadcast bound is looked up through a shuffled join with the same result."""
    skus = ["mocha-8", "mug", "MUG", None, "gone"] * 3
    rows = [{"order_name": f"#{i}", "financial_status": "paid", "lineitem_sku": s, "subtotal": 1.0 + i}
            for i, s in enumerate(skus)]
    raw = frame(spark, "storefront_orders", rows)
    xw = catalog.sku_crosswalk(frame(spark, "product_catalog", CATALOG))
    small = channels.clean_storefront(raw, catalog.platform_skus(xw, "Shopify", True))
    large = channels.clean_storefront(raw, catalog.platform_skus(xw, "Shopify", False))

    def pairs(df):
        return sorted((r.order_id, r.product_id or "") for r in df.select("order_id", "product_id").collect())

    assert pairs(small) == pairs(large)
    assert [p for _, p in pairs(large)].count("P1") == 3 and [p for _, p in pairs(large)].count("P2") == 3


def test_creator_leaderboard_matches_brute_force(spark):
    """Top three creators per month against a plain Python ranking.

    One creator holds about a third of the orders; there are more creators
    than ranks, tied GMVs, organic (blank or missing) handles and an
    unreadable date.
    """
    rows, n = [], 0
    for month in (1, 2):
        for i in range(60):
            handle = " Hot" if i % 3 == 0 else [f"c{i % 7}", "", None, f"C{i % 5} "][i % 4]
            rows.append({"order_id": f"o{n}", "order_date": f"{month:02d}/{i % 28 + 1:02d}/2025", "currency": "USD",
                         "gross_sales": float(10 + (i % 4) * 5), "affiliate_creator": handle})
            n += 1
    rows.append({"order_id": "bad", "order_date": "2025-01-05", "currency": "USD", "gross_sales": 99.0,
                 "affiliate_creator": "late"})
    skus = catalog.platform_skus(catalog.sku_crosswalk(frame(spark, "product_catalog", CATALOG)), "TikTok")
    social = channels.clean_social(frame(spark, "social_orders", rows), skus)
    got = [(r.order_month, r.rank, r.creator, r.orders, r.creator_gmv, r.social_orders, r.social_gmv)
           for r in kpi.creator_monthly_leaderboard(social, k=3).collect()]

    months = {}
    for r in rows:
        if r["order_id"] == "bad":
            continue
        month = f"2025-{r['order_date'][:2]}"
        handle = (r["affiliate_creator"] or "").strip().lower() or None
        m = months.setdefault(month, {"orders": 0, "gmv": D("0"), "creators": {}})
        m["orders"] += 1
        m["gmv"] += D(str(r["gross_sales"]))
        if handle is not None:
            c = m["creators"].setdefault(handle, [0, D("0")])
            c[0] += 1
            c[1] += D(str(r["gross_sales"]))
    want = []
    for month, m in months.items():
        ranked = sorted(m["creators"].items(), key=lambda kv: (-kv[1][1], kv[0]))[:3]
        want += [(month, i + 1, h, c[0], c[1], m["orders"], m["gmv"]) for i, (h, c) in enumerate(ranked)]
    assert sorted(got) == sorted(want)


def test_orphan_payouts_with_a_hot_id_match_brute_force(spark):
    """One unknown order id holds most ledger rows, with repeats across batches; a known id is left out."""
    descs = ["Principal", "Tax", "Shipping"]
    ledger = [{"settlement_id": i % 5, "order_id": "GHOST", "sku": "M-8", "amount_type": "ItemPrice",
               "amount_description": descs[i % 3], "amount": float(i % 9) - 2} for i in range(500)]
    ledger += [{"settlement_id": 1, "order_id": "KNOWN", "sku": "M-8", "amount_type": "ItemPrice",
                "amount_description": "Principal", "amount": 4.0}] * 3
    ledger += [{"settlement_id": 2, "order_id": "LONE", "sku": "M-8", "amount_type": "ItemPrice",
                "amount_description": "Tax", "amount": 1.25}]
    market = [{"order_id": "KNOWN", "purchase_date": "2025-01-01T00:00:00+00:00", "order_status": "Shipped",
               "fulfillment_channel": "AFN", "sku": "M-8", "item_price": 4.0, "item_tax": 0.0,
               "shipping_price": 0.0, "quantity": 1, "currency": "USD"}]
    out = settlement.settlement_orphans(frame(spark, "settlement_ledger", ledger),
                                        frame(spark, "marketplace_orders", market))
    got = {r.order_id: (r.ledger_rows, r.batches, r.total_amount, r.principal) for r in out.collect()}
    want = {}
    for r in ledger:
        if r["order_id"] == "KNOWN":
            continue
        rows, batches, total, principal = want.get(r["order_id"], (0, set(), D("0"), D("0")))
        amount = D(str(r["amount"])).quantize(D("0.01"))
        want[r["order_id"]] = (rows + 1, batches | {r["settlement_id"]}, total + amount,
                               principal + (amount if r["amount_description"] == "Principal" else 0))
    assert got == {k: (n, len(b), t, p) for k, (n, b, t, p) in want.items()}


def test_line_numbers_do_not_depend_on_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        test_hot_order_is_numbered_across_partitions(spark)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_iso_times_may_have_fractions(spark):
    from storeloom.functions.times import parse_iso_utc
    rows = spark.createDataFrame([("2025-03-01T10:00:00.123Z",), ("2025-03-01T10:00:00.5-05:00",), ("2025-03-01T10:00:00Z",)], "t string")
    assert [str(r[0]) for r in rows.select(parse_iso_utc("t")).collect()] == [
        "2025-03-01 10:00:00.123000", "2025-03-01 15:00:00.500000", "2025-03-01 10:00:00"]


def test_currency_and_colour_formats_are_no_dates():
    from storeloom.sources.workbooks import DATE_CODES, FORMAT_LITERALS
    dated = lambda code: bool(DATE_CODES.search(FORMAT_LITERALS.sub("", code)))
    assert not dated("[$USD] #,##0.00") and not dated("#,##0.00;[Red]-#,##0.00") and not dated('0.00" CAD"')
    assert dated("mm/dd/yyyy") and dated("[$-409]d-mmm-yy")
