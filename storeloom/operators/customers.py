"""Storefront customers: what discount codes bring, which products sell together, who customers are and where they live."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import UNKNOWN
from ..functions import money_sum, month_index, percent
from .common import default_blank, folded
from .components import components
from .facts import known_customers

NO_CODE = "none"


def promotion_performance(lines: DataFrame, first_purchases: DataFrame) -> DataFrame:
    """Orders, sales, discount and customers won per discount code (``'none'`` for lines without one).

    ``lines`` are cleaned storefront lines that kept their ``discount_code``;
    ``first_purchases`` is the result of :func:`storeloom.operators.marts.customer_first_purchase`.
    A customer is won by the codes on the lines of their first order and
    returns if they placed more than one.
    """
    coded = lines.withColumn("code", default_blank("discount_code", NO_CODE))
    sales = coded.groupBy("code").agg(
        F.count_distinct("order_id").alias("orders"),
        money_sum("gross_sales").alias("gmv"),
        money_sum("discount_amount").alias("discount"))
    first = first_purchases.select("customer_email", F.col("first_order_id").alias("order_id"), "order_count")
    won = coded.select("customer_email", "order_id", "code").distinct().join(first, ["customer_email", "order_id"])
    won = won.groupBy("code").agg(F.count(F.lit(1)).alias("won"), F.count_if(F.col("order_count") > 1).alias("back"))
    return sales.join(won, "code", "left").withColumns({
        "new_customers": F.coalesce("won", F.lit(0)).cast("bigint"),
        "returning_customers": F.coalesce("back", F.lit(0)).cast("bigint"),
    }).select("code", "orders", "gmv", "discount", percent("discount", "gmv").alias("discount_pct"),
              "new_customers", "returning_customers",
              percent("returning_customers", "new_customers").alias("return_rate_pct"))


def products_bought_together(lines: DataFrame) -> DataFrame:
    """Pairs of products found in one order, with their lift over chance.

    Orders are reduced to sets of products first, so an order with very many
    lines is never larger than the catalog.
    """
    baskets = lines.filter(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()
    pairs = baskets.select("order_id", F.col("product_id").alias("product_a")).join(
        baskets.select("order_id", F.col("product_id").alias("product_b")), "order_id").filter("product_a < product_b")
    pairs = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    counts = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    total = baskets.agg(F.count_distinct("order_id").alias("total"))  # one row
    return (pairs.join(counts.select(F.col("product_id").alias("product_a"), F.col("n").alias("orders_a")), "product_a")
            .join(counts.select(F.col("product_id").alias("product_b"), F.col("n").alias("orders_b")), "product_b")
            .crossJoin(F.broadcast(total))
            .select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                    (F.col("orders_together") * F.col("total") / (F.col("orders_a") * F.col("orders_b"))).alias("lift")))


def customer_address_history(lines: DataFrame) -> DataFrame:
    """Every address of each known customer with the time it was valid, one version per unbroken run.

    Runs are found within a customer's month first and then joined over the
    months, so no task sorts all orders of an account that holds many.
    """
    rows = known_customers(lines).filter(F.col("order_date_utc").isNotNull()).select(
        "customer_email", month_index("order_date_utc").alias("month"), "order_date_utc", "order_id",
        F.struct(F.col("billing_city").alias("city"), "state", F.col("billing_zip").alias("zip_code")).alias("address"),
    ).distinct()
    in_month = Window.partitionBy("customer_email", "month").orderBy(
        "order_date_utc", "order_id",
        *[F.col(f"address.{c}").asc_nulls_last() for c in ("zip_code", "city", "state")])
    moved = lambda order: F.when(F.lag("address").over(order).eqNullSafe(F.col("address")), 0).otherwise(1)
    rows = rows.withColumn("moved", moved(in_month)).withColumn("run", F.sum("moved").over(in_month))
    runs = rows.groupBy("customer_email", "month", "run", "address").agg(
        F.min("order_date_utc").alias("since"))
    over_months = Window.partitionBy("customer_email").orderBy("month", "run")
    runs = runs.withColumn("moved", moved(over_months)).withColumn(
        "version", F.sum("moved").over(over_months).cast("int")).select("customer_email", "month", "run", "version")
    versions = rows.join(runs, ["customer_email", "month", "run"]).groupBy("customer_email", "version", "address").agg(
        F.min("order_date_utc").alias("valid_from"), F.count_distinct("order_id").alias("order_count"))
    following = F.lead("valid_from").over(Window.partitionBy("customer_email").orderBy("version"))
    return versions.select("customer_email", "version", "address.city", "address.state", "address.zip_code",
                           "valid_from", following.alias("valid_to"), "order_count")


def customer_identities(lines: DataFrame) -> DataFrame:
    """The person behind each storefront order, with the orders and emails that person has.

    Two orders are one person's if they share the email, or both the billing name and the first five
    characters of the ZIP code; case and surrounding spaces don't count, and missing values link nothing.
    Links chain.  Every order is linked only with the smallest order that shares its value, so an
    account with very many orders adds one link an order.  Lines without an order id are left out.
    """
    email, name, area = folded("customer_email"), folded("billing_name"), F.substring("billing_zip", 1, 5)
    rows = lines.filter(F.col("order_id").isNotNull()).select(
        "order_id", F.when(~email.isin("", UNKNOWN), email).alias("email"),
        F.when((name != "") & (area != ""), F.struct(name.alias("name"), area.alias("area"))).alias("home")).distinct()
    links = []
    for shared in ("email", "home"):
        having = rows.filter(F.col(shared).isNotNull()).select("order_id", shared).distinct()
        first = having.groupBy(shared).agg(F.min("order_id").alias("first"))
        links.append(having.join(first, shared).select("order_id", "first"))
    people = components(links[0].union(links[1])).select(F.col("node").alias("order_id"), F.col("component").alias("person"))
    found = rows.join(people, "order_id", "left").withColumn("person_id", F.coalesce("person", "order_id"))
    persons = found.groupBy("person_id").agg(
        F.count_distinct("order_id").alias("person_orders"), F.count_distinct("email").alias("person_emails"))
    return found.select("order_id", "person_id").distinct().join(persons, "person_id").select(
        "order_id", "person_id", "person_orders", "person_emails")


PERSONAL_COLUMNS = ("email", "billing_name", "billing_city", "billing_zip", "shipping_name", "shipping_city", "shipping_zip")


def without_personal_data(orders: DataFrame, requests: DataFrame) -> DataFrame:
    """The storefront export with the personal columns emptied for everyone who asked for it.

    ``requests`` has a column ``email``; its spelling may differ from the export's in case and
    surrounding spaces.  All lines of an order on which a requested email stands are emptied, as they show the
    same person's name and address.  Rows, amounts and all other columns stay as they are.
    """
    asked = requests.select(folded("email").alias("asked")).filter("asked != ''").distinct()
    theirs = orders.select("order_name", folded("email").alias("asked")).join(asked, "asked", "left_semi").select(
        F.col("order_name").alias("_order"), F.lit(True).alias("_erase")).distinct()
    marked = orders.join(theirs, F.col("order_name").eqNullSafe(F.col("_order")), "left")
    return marked.select(*[F.when(F.col("_erase").isNull(), F.col(c)).alias(c) if c in PERSONAL_COLUMNS else F.col(c)
                           for c in orders.columns])
