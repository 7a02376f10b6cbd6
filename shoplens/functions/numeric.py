"""Rounding, percentages and exact money arithmetic.

Money and rates are reported to two places, rounded half away from zero.
``r2`` rounds a double by scaling to cents first, so a value such as
``100.0 * 1 / 3`` rounds the same way a C ``round(x * 100) / 100`` would; it
never consults a decimal string of the double.

Money sums are exact: each price is turned into a fixed-point decimal before
it is added, so a total does not depend on the order in which partitions
arrive (a double sum does).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed-point type used to add prices exactly; 4 places keep any cent value
# and 18 digits fit the compact (long-backed) decimal representation.
MONEY_TYPE = "decimal(18,4)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def r2(x: Column | str) -> Column:
    """Round a double half away from zero to 2 places (NULL stays NULL)."""
    return F.round(_col(x) * F.lit(100.0), 0) / F.lit(100.0)


def pct(numerator: Column | str, denominator: Column | str) -> Column:
    """``100 * n / d`` rounded half away from zero to 2 places; NULL when ``d`` is 0 or NULL.

    ``n`` and ``d`` are counts or amounts of at most 2 places, so the division
    is done in whole cents and exact halves are seen as such.
    """
    n, d = (F.round(_col(c).cast("double") * 100).cast("decimal(20,0)") for c in (numerator, denominator))
    size = count_rate(F.abs(n), F.abs(d))
    return F.when((n < 0) != (d < 0), -size).otherwise(size)


def count_rate(part: Column | str, whole: Column | str) -> Column:
    """``100 * part / whole`` of two counts, in whole-number arithmetic; NULL when ``whole`` is 0 or NULL.

    A rate that lands on half a hundredth is rounded up, which a division of
    doubles can miss (201 of 20,000 is 1.005 and gives 1.01).
    """
    n = F.lit(10000).cast("decimal(5,0)") * _col(part).cast("decimal(20,0)")
    return rounded_quotient(n, whole).cast("double") / F.lit(100.0)


def rounded_quotient(n: Column | str, d: Column | str) -> Column:
    """``n / d`` of whole numbers, rounded half away from zero; NULL when ``d`` is 0 or NULL."""
    n, d = _col(n).cast("decimal(28,0)"), _col(d).cast("decimal(28,0)")
    doubled = 2 * F.abs(n) + F.abs(d)
    size = F.floor(F.try_divide(doubled - F.pmod(doubled, F.nullif(2 * F.abs(d), F.lit(0))), 2 * F.abs(d)))
    return F.when((n < 0) != (d < 0), -size).otherwise(size)


def exact_money(x: Column | str) -> Column:
    """A price as a fixed-point decimal, ready for an exact ``sum``."""
    return _col(x).cast(MONEY_TYPE)


def money_to_double(total: Column | str) -> Column:
    """An exact decimal total, rounded half away from zero to cents, as a double."""
    return F.round(_col(total), 2).cast("double")


def exact_mean(total: Column | str, count: Column | str) -> Column:
    """Mean of an exact decimal ``total`` over ``count`` items, to cents; NULL if none."""
    n = _col(count)
    return F.when(n > 0, F.round(_col(total) / n.cast("decimal(20,0)"), 2).cast("double"))
