"""Exact half-up rounding of ratios and means of whole numbers.

Decimal division in Spark first rounds the quotient to a fixed scale and then rounds
again, which can move a value that sits just below a half upwards.  These helpers use
integer arithmetic on ``decimal(38,0)`` so the result is exact for non-negative input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_D0 = "decimal(38,0)"


def floor_div(a: Column, b: Column) -> Column:
    """Exact floor(a / b) for non-negative decimal(38,0) a and positive b, as decimal(38,0)."""
    return ((a - a % b) / b).cast(_D0)


def ratio_half_up_2(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator rounded half-up to 2 decimals, as decimal(38,2).

    When the denominator is 0 the numerator itself is returned (the published
    convention for empty windows).  Inputs are non-negative integers.
    """
    n = numerator.cast(_D0)
    d = denominator.cast(_D0)
    cents = floor_div(n * 200 + d, F.when(d == 0, F.lit(1).cast(_D0)).otherwise(d) * 2)
    exact = (cents / F.lit(100)).cast("decimal(38,2)")
    return F.when(d == 0, n.cast("decimal(38,2)")).otherwise(exact)


def seconds_from_loops(loop_sum: Column, loop_count: Column) -> Column:
    """Mean game loops over 16 loops per second, half-up to 2 decimals, then half-up to whole seconds.

    ``loop_sum`` / ``loop_count`` are the sum and count of non-null loop values.
    Returns bigint; NULL when the count is 0.
    """
    s = loop_sum.cast(_D0)
    n = loop_count.cast(_D0)
    hundredths = floor_div(s * 200 + n * 16, F.when(n == 0, F.lit(1).cast(_D0)).otherwise(n) * 32)
    whole = floor_div(hundredths + 50, F.lit(100).cast(_D0))
    return F.when(n > 0, whole.cast("bigint"))
