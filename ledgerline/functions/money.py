"""Money and rounding.

Amounts are rounded to cents at load time the way NumPy does: scale the double by
100, round to the nearest integer with ties to even, and scale back.  Reports
sum money as exact decimals, so totals do not depend on the order of addition,
and round the result once, half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Exact decimal type used to add up cent amounts.
CENTS = "decimal(28,2)"


def round_cents(x: Column) -> Column:
    """Round a double to cents: rint(x * 100) / 100 (ties to even on the scaled value)."""
    return F.rint(x * F.lit(100.0)) / F.lit(100.0)


def sum_cents(x: Column) -> Column:
    """Exact sum of cent amounts held as doubles."""
    return F.sum(x.cast(CENTS))


def _rounded_quotient(part: Column, whole: Column, factor: int, scale: int) -> Column:
    """factor × part / whole rounded half away from zero; NULL when whole is 0.

    A decimal division would round to six places first, so the quotient is found in whole numbers: half the divisor is
    added and the remainder taken off, after which the division has no fraction.
    """
    def units(x: Column) -> Column:
        return (F.abs(x).cast("decimal(32,4)") * F.lit(10_000)).cast("decimal(38,0)")

    divisor = F.nullif(units(whole), F.lit(0).cast("decimal(38,0)"))
    doubled = (units(part) * F.lit(2 * factor * 10 ** scale) + divisor).cast("decimal(38,0)")
    twice = (divisor * F.lit(2)).cast("decimal(38,0)")
    steps = (doubled - doubled % twice) / twice
    signed = F.when((part < 0) != (whole < 0), -steps).otherwise(steps)
    return signed.cast("double") / F.lit(float(10 ** scale))


def percent_change(current: Column, previous: Column, scale: int = 1) -> Column:
    """100 × (current − previous) / previous; NULL for a zero or missing base."""
    return _rounded_quotient(current - previous, previous, 100, scale)


def percent_of(part: Column, whole: Column, scale: int) -> Column:
    """100 × part / whole rounded half away from zero; NULL when whole is 0."""
    return _rounded_quotient(part, whole, 100, scale)


def mean_amount(total: Column, count: Column) -> Column:
    """total / count in cents, rounded half away from zero; NULL when count is 0."""
    return _rounded_quotient(total, count, 1, 2)
