"""Exact money arithmetic.

Money is held as ``decimal(18,2)`` so sums are exact.  Ratios and means are
rounded half-up (away from zero on ties) with integer arithmetic: the
quotient is split into a whole part and a remainder with ``pmod``, so the
result never depends on a binary or truncated intermediate.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c) -> Column:
    """A double or decimal amount as exact cents (``decimal(18,2)``)."""
    return _col(c).cast(MONEY)


def money_sum(c) -> Column:
    """Sum of a money column kept at ``decimal(18,2)``; NULLs are skipped."""
    return F.sum(_col(c)).cast(MONEY)


def ratio_half_up(num, den, scale: int = 2) -> Column:
    """``num / den`` rounded half-up to ``scale`` places, NULL when ``den`` is 0 or NULL.

    ``num`` and ``den`` are exact (integers or decimals with at most two
    places).  The quotient is computed as whole units of ``10**-scale`` plus
    a remainder, so no intermediate rounding can move a value across a tie.
    """
    num, den = _col(num), _col(den)
    factor = F.lit(10 ** scale).cast("decimal(38,0)")
    an = (F.abs(num) * factor * F.lit(100)).cast("decimal(38,0)")
    ad = (F.abs(den) * F.lit(100)).cast("decimal(38,0)")
    rem = F.pmod(an, ad)
    whole = ((an - rem) / ad).cast("decimal(38,0)")
    units = whole + F.when(rem * 2 >= ad, F.lit(1)).otherwise(F.lit(0))
    negative = (num < 0) != (den < 0)
    signed = F.when(negative, -units).otherwise(units)
    value = (signed.cast(f"decimal(38,{scale})") / factor).cast(f"decimal(38,{scale})")
    return F.when(den.isNotNull() & (den != 0), value)


def percent(num, den) -> Column:
    """``100 * num / den`` rounded half-up to 2 places, as a double."""
    return to_double(ratio_half_up(_col(num) * F.lit(100), den, 2))


def mean_half_up(c) -> Column:
    """Mean of a money column over its non-NULL rows, rounded half-up to cents."""
    c = _col(c)
    return ratio_half_up(F.sum(c), F.count(c), 2).cast(MONEY)


def to_double(c) -> Column:
    return _col(c).cast("double")
