"""Sales at every level of a dashboard's filters, with exact distinct orders and customers.

Distinct counts don't add up: an order with two categories is one order, and a customer of two months
is one customer of the quarter.  So each day keeps its orders and customers as bitmaps, one
bit for each, and any period, platform or category is the union of its days' bitmaps.  Orders and
customers are numbered by the day they first appear, which keeps the bits of a day close together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import day_key, money_sum
from ..session import work_dir
from ..config import UNKNOWN
from .common import bounded_broadcast, union_all

UNMAPPED, ALL = "unmapped", "all"
GRAIN = ["order_date", "platform", "category"]


def with_category(orders: DataFrame, products: DataFrame, products_small: bool | None = None) -> DataFrame:
    """Dated order lines with their UTC day and their product's category, ``unmapped`` where there is none."""
    categories = bounded_broadcast(products.select("product_id", "category"), products_small)
    return orders.filter("order_date_utc is not null").join(categories, "product_id", "left").select(
        day_key("order_date_utc").alias("order_date"), "platform", F.coalesce("category", F.lit(UNMAPPED)).alias("category"),
        "order_id", "customer_email", "quantity", "gross_sales")


def _bitmaps(seen: DataFrame, key: list[str], what: str) -> DataFrame:
    """``what, order_date, platform, category, bucket, bits``: the distinct ``key`` of each group as bitmaps."""
    spark = seen.sparkSession
    seen = seen.select(*GRAIN, *[F.col(k).alias(f"_{k}") for k in key]).distinct()
    key = [f"_{k}" for k in key]
    path = f"{work_dir(spark, 'cube')}/{what}"
    # numbers must stay the same once given, so they are written before they are used
    seen.groupBy(*key).agg(F.min("order_date").alias("first")).repartitionByRange("first", *key).sortWithinPartitions(
        "first", *key).select(*key, F.monotonically_increasing_id().alias("number")).write.parquet(path)
    return seen.join(spark.read.parquet(path), key).groupBy(
        F.lit(what).alias("what"), *GRAIN, F.bitmap_bucket_number("number").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bits"))


def daily_visits(lines: DataFrame) -> DataFrame:
    """Who bought on each day: bitmaps of orders and of customers with a known email, by platform and category."""
    return union_all([_bitmaps(lines, ["platform", "order_id"], "orders"),
                      _bitmaps(lines.filter(F.col("customer_email") != UNKNOWN), ["customer_email"], "customers")])


def _levels(df: DataFrame, *more: str) -> DataFrame:
    """Every row once for each period, platform and category level it counts in; ``month`` is ``yyyy-MM``."""
    quarter = F.expr("concat(left(month, 4), '-Q', cast(ceil(cast(right(month, 2) as int) / 3) as string))")
    return df.select(F.explode(F.array("month", quarter, F.left("month", F.lit(4)), F.lit(ALL))).alias("period"), "*").select(
        "period", F.explode(F.array("platform", F.lit(ALL))).alias("platform"), "category", *more).select(
        "period", "platform", F.explode(F.array("category", F.lit(ALL))).alias("category"), *more)


def distinct_counts(visits: DataFrame) -> DataFrame:
    """``period, platform, category, orders, customers`` from daily bitmaps, exact at every level."""
    month = F.left("order_date", F.lit(7)).alias("month")
    monthly = visits.groupBy("what", month, "platform", "category", "bucket").agg(F.bitmap_or_agg("bits").alias("bits"))
    level = ["period", "platform", "category"]
    united = _levels(monthly, "what", "bucket", "bits").groupBy("what", *level, "bucket").agg(F.bitmap_or_agg("bits").alias("bits"))
    count = lambda what: F.coalesce(F.sum(F.when(F.col("what") == what, F.bitmap_count("bits"))), F.lit(0)).alias(what)
    return united.groupBy(*level).agg(count("orders"), count("customers"))


def dashboard_cube(lines: DataFrame, visits: DataFrame) -> DataFrame:
    """Lines, orders, customers, units and GMV for every period, platform and category, ``all`` standing for each one's total."""
    month, level = F.left("order_date", F.lit(7)).alias("month"), ["period", "platform", "category"]
    monthly = lines.groupBy(month, "platform", "category").agg(
        F.count("*").alias("lines"), F.sum("quantity").alias("units"), money_sum("gross_sales").alias("gmv"))
    sums = _levels(monthly, "lines", "units", "gmv").groupBy(*level).agg(
        F.sum("lines").alias("lines"), F.sum("units").cast("bigint").alias("units"), money_sum("gmv").alias("gmv"))
    return sums.join(distinct_counts(visits), level).select(*level, "lines", "orders", "customers", "units", "gmv")
