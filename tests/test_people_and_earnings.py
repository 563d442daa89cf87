"""Who customers are, what they will spend and have erased, and what products earn."""

from collections import defaultdict
from decimal import Decimal

import pytest

from conftest import data_dir
from storeloom.operators import catalog, customers, earnings
from storeloom.plans import jobs
from storeloom.plans.erasure import erase_customers
from storeloom.plans.layers import exports
from storeloom.sources.exports import read_export
from storeloom.sources.published import Tables


def identities(lines):
    """People by merging the sets of orders that share a value, one value at a time."""
    shared, emails = defaultdict(set), defaultdict(set)
    for order, email, name, area in lines:
        email, name, area = (email or "").strip().lower(), (name or "").strip().lower(), (area or "")[:5]
        shared["order", order].add(order)
        if email not in ("", "unknown"):
            shared["email", email].add(order)
            emails[order].add(email)
        if name and area:
            shared["home", name, area].add(order)
    person = {}
    for orders in shared.values():
        merged = set(orders).union(*(person[o] for o in orders if o in person))
        person.update(dict.fromkeys(merged, merged))
    return {(o, min(group), len(group), len(set().union(*(emails[x] for x in group)))) for o, group in person.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_identities_of_the_exports(spark, folder):
    lines = jobs.clean_storefront(spark, data_dir(folder)).select("order_id", "customer_email", "billing_name", "billing_zip").collect()
    found = [tuple(r) for r in jobs.customer_identities(spark, data_dir(folder)).collect()]
    assert len(found) == len(set(found)) and set(found) == identities(lines)


def test_identities_chain_and_ignore_missing_values(spark):
    chain = [(f"#{k:03}", f" Mail{k // 2}@x ", f"name {(k + 1) // 2}", f"1234{(k + 1) // 2 % 10}-99") for k in range(60)]  # made up for the test
    lone = [("#900", "unknown", "Ann", None), ("#901", None, "ann", ""), ("#902", " ", None, "12345"), ("#902", " ", None, "12345")]
    lines = spark.createDataFrame(chain + lone, "order_id string, customer_email string, billing_name string, billing_zip string")
    found = {tuple(r) for r in customers.customer_identities(lines).collect()}
    assert found == identities(chain + lone)
    assert ("#059", "#000", 60, 30) in found and ("#901", "#901", 1, 0) in found
    assert customers.customer_identities(lines.limit(0)).count() == 0


def test_value_forecast_ranks_customers_and_uses_no_later_order(spark):
    lines = jobs.fact_orders(spark, data_dir("sf0.01"))
    rows = jobs.customer_value_forecast(spark, data_dir("sf0.01")).collect()
    spent = sum(r.actual_spend for r in rows)
    assert float(spent) / 2 < sum(r.expected_spend for r in rows) < 2 * float(spent)
    best = lambda key: sum(r.actual_spend for r in sorted(rows, key=lambda r: (-key(r), r.customer_email))[:-(-len(rows) // 10)])
    assert best(lambda r: r.expected_spend) >= Decimal("0.9") * best(lambda r: r.past_spend)
    from storeloom.operators.planning import customer_value_forecast
    earlier = customer_value_forecast(lines.filter("order_date_utc < '2025-10-01'")).collect()
    assert {r.customer_email: round(r.expected_spend, 6) for r in earlier} == {r.customer_email: round(r.expected_spend, 6) for r in rows}
    one_quarter = customer_value_forecast(lines.filter("order_date_utc >= '2025-07-01'"), season=1.0).collect()
    assert all(r.expected_spend == float(r.past_spend) for r in one_quarter)


def test_erased_customers_are_gone_from_all_tables(spark):
    folder = data_dir("sf0.001")
    raw, products, tables = exports(spark, folder), read_export(spark, folder, "product_catalog"), Tables(spark, folder, "erasure_test")
    tables.publish({"storefront_orders": raw["storefront_orders"]})
    email = raw["storefront_orders"].filter("email like '%@%'").first().email.strip()
    asked = spark.createDataFrame([(f" {email.upper()} ",), (None,), ("",), (email,)], "email string")
    before = raw["storefront_orders"].collect()
    gone = {r.order_name for r in before if (r.email or "").strip().lower() == email.lower()}
    expected = sorted(str(tuple(None if r.order_name in gone and c in customers.PERSONAL_COLUMNS else r[c] for c in r.__fields__)) for r in before)
    for _ in range(2):  # the second time on its own result
        stored = raw | {"storefront_orders": tables.read("storefront_orders")}
        assert sorted(str(tuple(r)) for r in erase_customers(stored, products, asked, tables).collect()) == expected
    held = f"lower(trim(customer_email)) = '{email.lower()}'"
    assert tables.read("dim_customers").filter(held).count() == tables.read("fact_orders").filter(held).count() == 0
    old = {r.path.split("/")[-3] for r in tables.read("files_to_expire").collect()}
    assert "storefront_orders" in old


def test_longest_product_name_within_a_title_is_proposed(spark):
    products = spark.createDataFrame([("P3", "Mint Oil"), ("P2", "mint oil"), ("P1", "Oil"), ("P4", "Strong Mint Oil")], "product_id string, product_name string")
    names = ["Best STRONG mint oil 🌿", "mint oil", "a boiler", "Oi", "", None, "soap"]
    found = {r.product_name: r.proposed_product_id for r in catalog.products_named_in(
        spark.createDataFrame([(n,) for n in names + names], "product_name string"), products).collect()}
    assert found == {"Best STRONG mint oil 🌿": "P4", "mint oil": "P2", "a boiler": "P1"}


def test_overcharges_by_hand(spark):
    ledger = spark.createDataFrame([
        ("A", "Principal", 100.0), ("A", "Commission", -10.0), ("A", "Commission", -5.02), ("A", "FBAPerUnitFulfillmentFee", -13.01),
        ("B", "Principal", 10.1), ("B", "Commission", -1.53), ("B", "FBAPerUnitFulfillmentFee", -99.0)],
        "order_id string, amount_description string, amount double")
    orders = spark.createDataFrame([("A", 1), ("A", 1)], "order_id string, quantity int")
    social = spark.createDataFrame([("S", 50, -1, None, -11), ("T", None, -9, -9, -9)],
                                   "order_id string, net_sales int, transaction_fee int, referral_fee int, affiliate_commission int")
    found = {tuple(map(str, r)) for r in earnings.fee_overcharges(ledger, orders, social).collect()}
    assert found == {("Amazon", "A", "referral", "15.02", "15.00", "0.02"), ("TikTok", "S", "creator", "11.00", "10.00", "1.00")}
