"""The dashboard cube against a recount of the order fact."""

import pytest

from compare import diff, duck, rows_of_duck, rows_of_spark
from conftest import data_dir
from storeloom.operators import sql
from storeloom.operators.cube import distinct_counts
from storeloom.plans import jobs
from storeloom.sources.published import Tables


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_level_equals_a_recount(spark, folder):
    con = duck(data_dir(folder))
    cube = jobs.dashboard_cube(spark, data_dir(folder))
    a, b = diff(rows_of_spark(cube), rows_of_duck(con, sql.DASHBOARD_CUBE))
    assert not a and not b, (a[:3], b[:3])


def test_orders_of_a_quarter_come_from_the_published_days(spark):
    jobs.dashboard_cube(spark, data_dir("sf0.001"))
    days = Tables(spark, data_dir("sf0.001")).read("daily_visits").filter("order_date between '2025-04-01' and '2025-06-30'")
    orders = jobs.fact_orders(spark, data_dir("sf0.001")).filter("date(order_date_utc) between '2025-04-01' and '2025-06-30'")
    want = orders.select("platform", "order_id").distinct().count()
    assert distinct_counts(days).filter("period = '2025-Q2' and platform = 'all' and category = 'all'").first()["orders"] == want
