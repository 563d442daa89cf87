"""Column-level helpers: exact money arithmetic and time keys.

All helpers return built-in Spark expressions, so they stay inside
whole-stage code generation.
"""

from .money import MONEY, money, ratio_half_up, percent, mean_half_up, money_sum, to_double
from .times import parse_iso_utc, parse_mdy, parse_mdy_midnight, day_key, month_key, quarter_key, week_start, month_index

__all__ = [
    "MONEY", "money", "ratio_half_up", "percent", "mean_half_up", "money_sum", "to_double",
    "parse_iso_utc", "parse_mdy", "parse_mdy_midnight", "day_key", "month_key", "quarter_key", "week_start", "month_index",
]
