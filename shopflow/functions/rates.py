"""Exact rounded ratios computed with integer arithmetic.

A ratio rounded half up to two places is (2 * scale * num + den) div (2 * den)
hundredths for non-negative counts, so no floating point or intermediate
decimal rounding can move a value across a rounding boundary.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_div(a: Column, b: Column) -> Column:
    """a / b truncated toward zero, exactly, as bigint; null when b is 0 or null.

    `a % b` keeps the sign of `a`, so a - a % b is the multiple of b nearest
    zero and the division below is exact.
    """
    num = (a - a % b).cast("decimal(38,0)")
    return F.when(b != 0, (num / b.cast("decimal(38,0)")).cast("bigint"))


def _rounded(num: Column, den: Column, scale: int) -> Column:
    n, d = num.cast("bigint"), den.cast("bigint")
    hundredths = int_div(F.lit(2 * scale) * n + d, F.lit(2) * d)
    return F.when(d > 0, (hundredths.cast("decimal(38,0)") / F.lit(100)).cast("decimal(16,2)"))


def fraction_2dp(num: Column, den: Column) -> Column:
    """num / den as a fraction rounded half up to 2 places (null when den is 0)."""
    return _rounded(num, den, 100)


def percent_2dp(num: Column, den: Column) -> Column:
    """100 * num / den rounded half up to 2 places (null when den is 0)."""
    return _rounded(num, den, 10000)


def truncated_mean(total: Column, count: Column, divisor: int = 1) -> Column:
    """total / (count * divisor) truncated toward zero, as bigint (null when count is 0)."""
    return int_div(total.cast("bigint"), count.cast("bigint") * F.lit(divisor))
