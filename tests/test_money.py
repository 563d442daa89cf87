"""Half-up ratios against Python's exact decimal arithmetic."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from storeloom.functions import mean_half_up, percent, ratio_half_up


def exact(n: Decimal, d: Decimal) -> Decimal:
    return (n / d).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) if d else None


cents = st.integers(min_value=-10**12, max_value=10**12).map(lambda c: Decimal(c) / 100)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(cents, cents), min_size=1, max_size=40))
def test_ratio_half_up_is_exact(spark, pairs):
    df = spark.createDataFrame([(n, d) for n, d in pairs], "n decimal(18,2), d decimal(18,2)")
    got = [r[0] for r in df.select(ratio_half_up("n", "d")).collect()]
    assert got == [exact(n, d) for n, d in pairs]


def test_ties_and_signs(spark):
    rows = [(1, 8), (-1, 8), (1, 3), (2, 3), (0, 5), (5, 0), (None, 2), (1, None), (-5, -8)]
    df = spark.createDataFrame(rows, "a long, b long")
    got = [r[0] for r in df.select(percent("a", "b")).collect()]
    assert got == [12.5, -12.5, 33.33, 66.67, 0.0, None, None, None, 62.5]
    near_tie = spark.createDataFrame([(Decimal("1.00"),), (Decimal("1.01"),)], "g decimal(18,2)")
    assert near_tie.agg(mean_half_up("g")).first()[0] == Decimal("1.01")
    many = spark.range(2001).select(F.when(F.col("id") < 1000, Decimal("0.01")).otherwise(Decimal("0.00")).cast("decimal(18,2)").alias("g"))
    # 1000 cents over 2001 rows is 0.49975... cents: below the tie, so it rounds down
    assert many.agg(mean_half_up("g")).first()[0] == Decimal("0.00")
