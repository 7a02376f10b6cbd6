"""Period comparison: two periods of a performance table side by side.

For every segment present in either period the comparison gives both values
of each metric, the change and the growth.  Counts and money missing in a
period are 0; rates missing in a period are NULL.  Deltas and growth use the
stored 2-place values of the performance table.

Plan shape.  The two periods are aligned in one pass: the performance table
is filtered to the two periods and aggregated per segment with one
conditional ``max`` per metric and period.  That is a single shuffle on the
segment keys, where the equivalent full outer join of two filtered copies
would scan and shuffle the input twice.  Shares of a total use a scalar
subquery for the total, so rows are never gathered into one partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.numeric import pct, r2

# (metric stem, performance column, change column, growth column); counts and
# money default to 0 when the period is missing.
_CORE_AMOUNTS = (
    ("purchase_revenue", "purchase_revenue", "revenue_delta", "revenue_growth_pct"),
    ("purchase_events", "purchase_events", "purchase_event_delta", "purchase_event_growth_pct"),
    ("cart_events", "cart_events", "cart_event_delta", "cart_event_growth_pct"),
    ("active_users", "active_users", "active_user_delta", "active_user_growth_pct"),
)
_EXTENDED_AMOUNTS = (
    ("active_sessions", "active_sessions", "active_session_delta"),
    ("active_products", "active_products", "active_product_delta"),
)
# (stem, performance column, change column); NULL when the period is missing.
_RATES = (
    ("view_to_cart_rate_pct", "session_view_to_cart_rate_pct", "view_to_cart_rate_change_pp"),
    ("view_to_purchase_rate_pct", "session_view_to_purchase_rate_pct", "view_to_purchase_rate_change_pp"),
    ("cart_to_purchase_rate_pct", "session_cart_to_purchase_rate_pct", "cart_to_purchase_rate_change_pp"),
    ("strict_funnel_rate_pct", "strict_session_funnel_completion_rate_pct", "strict_funnel_rate_change_pp"),
)


@dataclass(frozen=True)
class Periods:
    """The base and current period and the column prefixes that name them."""

    base: str = "2019-10"
    current: str = "2019-11"
    base_prefix: str = "oct_"
    current_prefix: str = "nov_"
    period_column: str = "event_month"


def period_slice(perf: DataFrame, period: str, column: str = "event_month") -> DataFrame:
    """One period of a performance table."""
    return perf.filter(F.col(column) == period)


def align_periods(perf: DataFrame, keys: Sequence[str], periods: Periods, extended: bool) -> DataFrame:
    """One row per segment present in either period, both periods' values side by side."""
    needed = [col for _, col, *_ in _CORE_AMOUNTS] + [col for _, col, _ in _RATES]
    if extended:
        needed += [col for _, col, _ in _EXTENDED_AMOUNTS] + ["avg_purchase_price"]
    month = F.col(periods.period_column)
    aggs = []
    for col in needed:
        aggs.append(F.max(F.when(month == periods.base, F.col(col))).alias(f"_b_{col}"))
        aggs.append(F.max(F.when(month == periods.current, F.col(col))).alias(f"_c_{col}"))
    return perf.filter(month.isin(periods.base, periods.current)).groupBy(*keys).agg(*aggs)


def compare_periods(
    perf: DataFrame,
    keys: Sequence[str],
    periods: Periods = Periods(),
    extended: bool = False,
) -> DataFrame:
    """The diagnostics block of a performance table for two periods.

    The core block has, per metric, both values, the change and the growth
    for revenue, purchase events, cart events and active users, then both
    values and the change in points of the four session rates.  ``extended``
    adds active sessions, active products and mean purchase price.
    """
    aligned = align_periods(perf, keys, periods, extended)
    bp, cp = periods.base_prefix, periods.current_prefix
    cols: list[Column] = [F.col(k) for k in keys]

    def amount(col: str) -> tuple[Column, Column]:
        return F.coalesce(F.col(f"_b_{col}"), F.lit(0)), F.coalesce(F.col(f"_c_{col}"), F.lit(0))

    for stem, col, change, growth in _CORE_AMOUNTS:
        b, c = amount(col)
        delta = r2(c - b) if stem == "purchase_revenue" else (c - b)
        cols += [b.alias(bp + stem), c.alias(cp + stem), delta.alias(change), pct(c - b, b).alias(growth)]
    if extended:
        for stem, col, change in _EXTENDED_AMOUNTS:
            b, c = amount(col)
            cols += [b.alias(bp + stem), c.alias(cp + stem), (c - b).alias(change)]
        b, c = F.col("_b_avg_purchase_price"), F.col("_c_avg_purchase_price")
        cols += [
            b.alias(bp + "avg_purchase_price"),
            c.alias(cp + "avg_purchase_price"),
            r2(c - b).alias("avg_purchase_price_delta"),
        ]
    for stem, col, change in _RATES:
        b, c = F.col(f"_b_{col}"), F.col(f"_c_{col}")
        cols += [b.alias(bp + stem), c.alias(cp + stem), r2(c - b).alias(change)]
    return aligned.select(*cols)


def exact_total(df: DataFrame, column: str) -> Column:
    """The exact sum of a 2-place money column over all rows, as a scalar subquery."""
    return df.select(F.sum(F.col(column).cast("decimal(20,2)")).cast("double")).scalar()


def with_share(df: DataFrame, column: str, name: str) -> DataFrame:
    """Append ``name`` = each row's percentage of the total of ``column``.

    Signed; NULL when the total is 0 (for example deltas that cancel).  The
    total is a column of its own first: ``pct`` names it many times, and each
    time would be another subquery, many more in every later share.
    """
    with_total = df.withColumn("_total", exact_total(df, column))
    return with_total.withColumn(name, pct(column, "_total")).drop("_total")
