"""Approximate jobs against brute-force exact answers."""

import math

from pyspark.sql import functions as F

from conftest import data_dir
from storeloom.functions import day_key
from storeloom.plans import jobs
from storeloom.plans.model import Model


def test_unique_orders_within_five_percent(spark):
    base = data_dir("sf0.01")
    approx = jobs.unique_orders_approx(spark, base)
    orders = Model(spark, base).fact_orders.filter(F.col("order_date_utc").isNotNull())
    exact = orders.groupBy(day_key("order_date_utc").alias("order_date"), "platform").agg(
        F.count_distinct("order_id").alias("exact"), F.count(F.lit(1)).alias("lines"))
    rows = approx.join(exact, ["order_date", "platform"], "full").collect()
    assert all(r.exact is not None and r.approx_unique_orders is not None for r in rows)
    assert all(r.order_count == r.lines and r.approx_unique_orders >= 0 for r in rows)
    close = sum(abs(r.approx_unique_orders - r.exact) <= 0.05 * r.exact for r in rows)
    assert close >= 0.95 * len(rows)


def test_quantiles_rank_within_one_percent(spark):
    base = data_dir("sf0.01")
    got = {r.platform: r for r in jobs.order_value_quantiles_approx(spark, base).collect()}
    values = Model(spark, base).fact_orders.groupBy("platform", "order_id").agg(F.sum("total").alias("v")).filter(
        F.col("v").isNotNull())
    for platform, rows in ((p, sorted(r.v for r in values.filter(F.col("platform") == p).collect())) for p in got):
        n = len(rows)
        assert got[platform].orders == n
        for q, value in ((0.5, got[platform].p50), (0.9, got[platform].p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(rows) if v == value]
            assert ranks, "the quantile must be an actual order value"
            assert min(abs(r - target) for r in ranks) <= 0.01 * n
