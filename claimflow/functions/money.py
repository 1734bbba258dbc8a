"""Exact money arithmetic.

Amounts arrive as doubles carrying dollars and cents.  Sums of doubles depend
on the order rows are added, which differs between runs on a cluster, so money
is summed as ``decimal`` (exact and order independent) and converted back to
double only at the end.  Means and ratios are rounded half up with integer
arithmetic on the exact sums, avoiding double rounding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(20, 2)
WIDE = DecimalType(38, 0)


def money(c: Column) -> Column:
    """A double amount as an exact ``decimal(20,2)``; NaN, infinities and larger amounts become NULL.

    Range checks of the quality suites count such amounts.
    """
    return c.try_cast(MONEY)


def cents(c: Column) -> Column:
    """A double amount as a whole number of cents (``decimal(38,0)``)."""
    return (money(c) * F.lit(100)).cast(WIDE)


def money_diff(a: Column, b: Column) -> Column:
    """``a - b`` computed in cents, as a double; NULL if either side is NULL."""
    return (money(a) - money(b)).cast("double")


def sum_money(c: Column) -> Column:
    """Exact sum of the non-NULL amounts, as a double (NULL when there are none)."""
    return F.sum(money(c)).cast("double")


def div_half_up(num: Column, den: Column) -> Column:
    """Integer ``num / den`` rounded half away from zero; NULL when ``den`` is 0 or NULL.

    Works on exact decimals: ``(2|n| + |d|) div 2|d|`` is taken as
    ``(m - pmod(m, q)) / q``, so no intermediate result is rounded.
    """
    n = num.cast(WIDE)
    d = den.cast(WIDE)
    mag = (F.abs(n) * F.lit(2) + F.abs(d)).cast(WIDE)
    den2 = (F.abs(d) * F.lit(2)).cast(WIDE)
    whole = ((mag - F.pmod(mag, den2)) / den2).cast(WIDE)
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    return F.when(d != 0, whole * sign)


def mean_money(c: Column) -> Column:
    """Mean of the non-NULL amounts, rounded half up to cents, as a double."""
    total_cents = F.sum(cents(c))
    n = F.count(money(c))
    return (div_half_up(total_cents, n) / F.lit(100)).cast("double")
