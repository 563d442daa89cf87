"""Figures for the people who run the shop: dashboard cards and the forecasts of demand and customer value."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import STOREFRONT, UNKNOWN
from ..functions import MONEY, money_sum, percent, ratio_half_up, week_start

ALL_CHANNELS = "all"
FORECAST_FROM = dt.date(2025, 12, 1)
FORECAST_WEEKS = 4
# Weeks of history that a forecast averages.
HISTORY_WEEKS = 8
# First day of the quarter that customer value is forecast for, and what its season adds: online shops in the US
# sell about a quarter more from October to December than in the three months before.
QUARTER_FROM = dt.date(2025, 10, 1)
SEASON = 1.25


def dashboard_cards(orders: DataFrame, financials: DataFrame) -> DataFrame:
    """GMV, orders, average order value and net revenue per week and channel, against last week and last year."""
    def weekly(fact: DataFrame) -> DataFrame:
        return fact.filter(F.col("order_date_utc").isNotNull()).withColumn(
            "week_start", week_start("order_date_utc")).withColumn(
            "channel", F.explode(F.array("platform", F.lit(ALL_CHANNELS))))

    def card(name: str, value) -> F.Column:
        return F.struct(F.lit(name).alias("card"), value.cast(MONEY).alias("value"))

    sold = weekly(orders).groupBy("channel", "week_start").agg(
        money_sum("gross_sales").alias("gmv"), F.count_distinct("platform", "order_id").alias("orders"),
        F.sum("total").alias("total"))
    sold = sold.select("channel", "week_start", F.explode(F.array(
        card("gmv", F.col("gmv")), card("orders", F.col("orders")),
        card("aov", ratio_half_up("total", "orders")))).alias("c"))
    earned = weekly(financials).groupBy("channel", "week_start").agg(money_sum("net_revenue").alias("net")).select(
        "channel", "week_start", card("net_revenue", F.col("net")).alias("c"))
    cards = sold.union(earned).select("c.card", F.col("channel").alias("platform"), "week_start", "c.value")
    days = Window.partitionBy("card", "platform").orderBy(F.unix_date("week_start"))
    before = lambda n: F.max("value").over(days.rangeBetween(-n, -n))
    change = lambda prior: percent((F.col("value") - F.col(prior)).cast(MONEY), prior)
    return cards.withColumns({"prior_week": before(7), "prior_year": before(364)}).withColumns({
        "week_change_pct": change("prior_week"), "year_change_pct": change("prior_year")})


def weekly_demand_forecast(orders: DataFrame, start: dt.date = FORECAST_FROM, weeks: int = FORECAST_WEEKS,
                           history: int = HISTORY_WEEKS) -> DataFrame:
    """Units each product will sell in the ``weeks`` from Monday ``start`` on, next to what it did sell.

    The forecast is the mean of the last ``history`` weeks before ``start``,
    weeks without sales included, and uses no later order.  Products without
    an earlier order have no forecast.
    """
    week, units = week_start("order_date_utc"), F.coalesce("quantity", F.lit(0))
    since = F.lit(start - dt.timedelta(weeks=history))
    mondays = [start + dt.timedelta(weeks=k) for k in range(weeks)]
    sums = orders.filter(F.col("product_id").isNotNull() & F.col("order_date_utc").isNotNull()).withColumn(
        "week", week).groupBy("product_id").agg(
        F.count_if(F.col("week") < F.lit(start)).alias("known"),
        F.sum(F.when((F.col("week") >= since) & (F.col("week") < F.lit(start)), units)).alias("recent"),
        *[F.sum(F.when(F.col("week") == F.lit(monday), units).otherwise(0)).alias(f"w{k}") for k, monday in enumerate(mondays)])
    forecast = F.greatest(F.coalesce("recent", F.lit(0)) / history, F.lit(0.0))
    return sums.filter("known > 0").select("product_id", forecast.alias("forecast_units"), F.explode(F.array(*[
        F.struct(F.lit(monday).alias("week_start"), F.col(f"w{k}").cast("bigint").alias("actual_units"))
        for k, monday in enumerate(mondays)])).alias("w")).select(
        "product_id", "w.week_start", "w.actual_units", F.col("forecast_units").cast("double"))


def customer_value_forecast(orders: DataFrame, start: dt.date = QUARTER_FROM, season: float = SEASON) -> DataFrame:
    """What each known storefront customer will spend in the quarter from ``start`` on, next to what they did spend.

    Customers buy at steady rates that differ from one to the next, so what to expect of one is linear in what they
    spent so far.  The line ``a + b * spent`` is fitted to the quarter before ``start`` and all spending until then;
    with that quarter's history added it becomes ``(a + b * spent) / (1 + b)``, as longer records overstate less how often
    people buy.  The slope is kept positive and ``a`` at least 0, so who spent more is expected to spend more.  No order from
    ``start`` on is used.  Where nobody bought before the last quarter, customers are expected to spend what they spent in it.
    """
    day = lambda months: F.add_months(F.lit(start), months).cast("timestamp_ntz")
    placed, spent = F.col("order_date_utc"), F.coalesce("gross_sales", F.lit(0))
    total = lambda rows: F.coalesce(F.sum(F.when(rows, spent)), F.lit(0)).cast(MONEY)
    customers = orders.filter((F.col("platform") == STOREFRONT) & (F.col("customer_email") != UNKNOWN) & placed.isNotNull()).groupBy(
        "customer_email").agg(
        F.count_if(placed < day(0)).alias("known"), F.count_if(placed < day(-3)).alias("known_before"),
        total(placed < day(0)).alias("past_spend"), total((placed >= day(0)) & (placed < day(3))).alias("actual_spend"),
        total(placed < day(-3)).cast("double").alias("before"),
        total((placed >= day(-3)) & (placed < day(0))).cast("double").alias("then")).filter("known > 0")
    fit = customers.filter("known_before > 0").agg(  # one row
        F.avg("before").alias("before"), F.avg("then").alias("then"), F.regr_slope("then", "before").alias("slope"))
    steepest = F.col("then") / F.col("before")
    fit = fit.filter("before > 0 and then > 0").withColumn(
        "b", F.least(F.greatest(F.coalesce("slope", F.lit(0.0)), 0.01 * steepest), steepest)).agg(
        F.max("b").alias("b"), F.max(F.col("then") - F.col("b") * F.col("before")).alias("a"))
    past = F.col("past_spend").cast("double")
    learned = (F.greatest("a", F.lit(0.0)) + F.col("b") * past) / (1 + F.col("b"))
    return customers.crossJoin(F.broadcast(fit)).select("customer_email", "past_spend", "actual_spend", F.greatest(
        season * F.coalesce(F.when(F.col("b").isNotNull(), learned), past), F.lit(0.0)).alias("expected_spend"))
