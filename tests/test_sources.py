"""Delimited-text readers and the raw landing: declared schemas, original headers, reruns."""

import os
import shutil

import pytest

from compare import diff, rows_of_spark
from conftest import data_dir
from storeloom.operators.common import ordered
from storeloom.plans import jobs, layers
from storeloom.plans.model import Model
from storeloom.sources.exports import RAW_EXPORTS, SCHEMAS, catalog_from_rows, read_export, scan_text_export, scan_tsv
from storeloom.sources.published import Tables


def test_csv_with_original_headers(spark, scratch):
    path = os.path.join(scratch, "orders.csv")
    # A made-up export: original headers with spaces and '#' order names.
    with open(path, "w") as f:
        f.write("Name,Email,Financial Status,Paid at,Lineitem quantity,Lineitem price,Billing Zip\n")
        f.write("#SF1001,a@x.test,paid,2025-01-02T10:00:00-05:00,2,19.99,02134\n")
        f.write("#SF1002,,voided,,not a number,,\n")
    df = scan_text_export(spark, path, "storefront_orders")
    assert df.schema == SCHEMAS["storefront_orders"]
    rows = sorted(df.collect(), key=lambda r: r.order_name)
    assert (rows[0].order_name, rows[0].lineitem_quantity, rows[0].lineitem_price, rows[0].billing_zip) == (
        "#SF1001", 2, 19.99, "02134")
    assert rows[1].lineitem_quantity is None and rows[1].email is None and rows[1].subtotal is None


def test_tsv_round_trip_of_an_export(spark, scratch):
    ledger = read_export(spark, data_dir("odd"), "settlement_ledger")
    path = os.path.join(scratch, "ledger_tsv")
    ledger.write.option("header", True).option("sep", "\t").csv(path)
    back = scan_tsv(spark, path, SCHEMAS["settlement_ledger"])
    a, b = diff(rows_of_spark(back), rows_of_spark(ledger))
    assert not a and not b


def test_raw_landing_keeps_every_row_and_reruns_identically(spark):
    folder = data_dir("odd")
    counts = [{r.table_name: r.row_count for r in jobs.raw_landing(spark, folder).collect()} for _ in range(2)]
    assert counts[0] == counts[1] and set(counts[0]) == set(RAW_EXPORTS)
    for name in RAW_EXPORTS:
        landed = Tables(spark, folder).read(name)
        a, b = diff(rows_of_spark(landed), rows_of_spark(read_export(spark, folder, name)))
        assert not a and not b, name


def test_refreshing_twice_leaves_one_set_of_tables_for_every_session(spark, scratch):
    folder = os.path.join(scratch, "shop")
    shutil.copytree(data_dir("sf0.001"), folder)
    tables = Tables(spark, folder)
    listed = lambda session: {r.tableName for r in session.sql(f"SHOW TABLES IN {tables.database}").collect()}
    first = sorted(tuple(r) for r in jobs.weekly_refresh(spark, folder).collect())
    gold = rows_of_spark(tables.read("customer_cohort"))
    second = sorted(tuple(r) for r in jobs.weekly_refresh(spark, folder).collect())
    assert first == second and len(first) == 13 == len(listed(spark))
    other = spark.newSession()
    assert listed(other) == {name for _, name, _ in first}
    assert not any(diff(gold, rows_of_spark(other.table(tables.name("customer_cohort")))))


def test_a_failed_write_leaves_every_table_as_it_was(spark, scratch):
    tables = Tables(spark, scratch)
    tables.publish({"a": spark.range(3), "b": spark.range(4)}, {"b": (2, "id")})
    broken = spark.range(5).selectExpr("id", "raise_error('stopped') as x")
    with pytest.raises(Exception, match="stopped"):
        tables.publish({"a": spark.range(9), "b": broken}, {"b": (2, "id")})
    assert (tables.read("a").count(), tables.read("b").count()) == (3, 4)
    assert spark.sql(f"SHOW TABLES IN {tables.database}").count() == 2


def test_dating_the_ledger_needs_no_shuffle_where_both_tables_lie_in_matching_buckets(spark):
    folder = data_dir("sf0.001")
    jobs.raw_landing(spark, folder)
    tables = Tables(spark, folder)
    m = Model(spark, None, **{name: tables.read(name) for name in layers.BY_ORDER})
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = m.settlement_wide.join(m.marketplace_dates, "order_id", "left")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Join" in plan and "Exchange" not in plan


def test_changed_rows_are_paired_one_to_one(spark):
    shape = "`a b` string, n double"
    before = spark.createDataFrame([("x", 1.0), ("x", 1.0), ("x", 1.0), (None, None), ("y", 2.0)], shape)
    after = spark.createDataFrame([("x", 1.0), (None, None), (None, None), ("y", 2.5)], shape)
    assert {tuple(r) for r in layers.changes(before, after).collect()} == {
        ("x", 1.0, "removed", 2), (None, None, "added", 1), ("y", 2.0, "removed", 1), ("y", 2.5, "added", 1)}


def test_a_delivery_only_adds_to_raw_tables(spark):
    report = {r["table_name"]: r for r in jobs.delivery_change_report(spark, data_dir("sf0.001")).collect()}
    assert len(report) == 13
    for r in report.values():
        assert r["rows_kept"] + r["rows_removed"] == r["rows_before"] and r["rows_kept"] + r["rows_added"] == r["rows_after"]
        assert r["layer"] != "raw" or (r["rows_removed"] == 0 and r["rows_added"] > 0)
    assert report["dim_products"]["rows_added"] == 0 < report["daily_sales_summary"]["rows_added"]


def test_comparing_versions_of_tables_stored_by_order_needs_no_shuffle(spark):
    folder = data_dir("sf0.001")
    jobs.delivery_change_report(spark, folder)
    before, after = Tables(spark, folder), Tables(spark, folder, "delivered")
    for name in [*layers.BY_ORDER, "fact_orders", "fact_financials"]:
        plan = layers.changes(before.read(name), after.read(name))._jdf.queryExecution().executedPlan().toString()
        assert "Union" in plan and "Exchange" not in plan, name


def test_catalog_given_inline_and_shown_in_order(spark):
    rows = [(p, "made up", "Bundle", s, s, None, 9.5, 3) for p, s in (("P2", "b"), (None, "c"), ("P1", "a"))]
    catalog = catalog_from_rows(spark, rows)
    assert catalog.schema == SCHEMAS["product_catalog"]
    assert [r.product_id for r in ordered(catalog, ["product_id"]).collect()] == ["P1", "P2", None]
    assert [r.product_id for r in ordered(catalog, ["product_id"], 1).collect()] == ["P1"]
