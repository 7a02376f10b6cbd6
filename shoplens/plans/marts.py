"""The eleven marts: six performance tables and five period comparisons.

Performance marts take clean events; comparison marts take the performance
mart they compare.  Each is a preset of ``segment_performance`` or
``compare_periods`` with its own segmentation and scope.

A comparison with share columns is read several times (by each share's
total and by the rows themselves), so it is computed once and checkpointed
first; it is small, one row per segment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.compare import Periods, compare_periods, with_share
from shoplens.operators.funnel import multi_segment_performance, segment_performance, split_segmentation
from shoplens.operators.stage import (
    brand_dims,
    brand_price_band_dims,
    category_dims,
    electronics_scope,
    price_band_dims,
    smartphone_scope,
    subcategory_dims,
)
from shoplens.session import materialized, small_tasks

PERIODS = Periods()

CATEGORY_KEYS = ["category_l1"]
SUBCATEGORY_KEYS = ["category_l1", "category_l2"]
BRAND_KEYS = ["brand"]
PRICE_BAND_KEYS = ["price_band_order", "price_band"]
BRAND_PRICE_BAND_KEYS = ["brand", "price_band_order", "price_band"]


def smartphone_events(events: DataFrame) -> DataFrame:
    """Events of the smartphone category (electronics, smartphone)."""
    return events.filter(smartphone_scope())


def monthly_kpis(events: DataFrame) -> DataFrame:
    """Platform activity, revenue, funnel and the six conversion rates per month."""
    return segment_performance(events, {}, event_rates=True)


def daily_kpis(events: DataFrame) -> DataFrame:
    """The platform KPIs per day; a session spanning midnight counts on each day."""
    return segment_performance(events, {}, period="event_day", event_rates=True)


def monthly_category_performance(events: DataFrame) -> DataFrame:
    """Performance per month and top-level category."""
    return segment_performance(events, category_dims())


def monthly_subcategory_performance(events: DataFrame) -> DataFrame:
    """Performance per month, category and subcategory."""
    return segment_performance(events, subcategory_dims())


def monthly_smartphone_brand_performance(events: DataFrame) -> DataFrame:
    """Smartphone performance per month and brand."""
    return segment_performance(smartphone_events(events), brand_dims())


def monthly_smartphone_price_band_performance(events: DataFrame) -> DataFrame:
    """Smartphone performance per month and price band."""
    return segment_performance(smartphone_events(events), price_band_dims())


def monthly_smartphone_brand_price_band_performance(events: DataFrame) -> DataFrame:
    """Smartphone performance per month, brand and price band."""
    return segment_performance(smartphone_events(events), brand_price_band_dims())


def category_mom_diagnostics(perf: DataFrame, periods: Periods = PERIODS) -> DataFrame:
    """Category comparison of two months (core block; no shares, so left lazy)."""
    return compare_periods(perf, CATEGORY_KEYS, periods)


def electronics_subcategory_mom_diagnostics(perf: DataFrame, periods: Periods = PERIODS) -> DataFrame:
    """Electronics subcategory comparison with each one's share of current revenue."""
    diag = materialized(compare_periods(perf.filter(electronics_scope()), SUBCATEGORY_KEYS, periods))
    return with_share(diag, periods.current_prefix + "purchase_revenue",
                      f"{periods.current_prefix}electronics_revenue_share_pct")


def _smartphone_diagnostics(perf: DataFrame, keys: list[str], periods: Periods) -> DataFrame:
    diag = materialized(compare_periods(perf, keys, periods, extended=True))
    diag = with_share(diag, periods.current_prefix + "purchase_revenue",
                      f"{periods.current_prefix}smartphone_revenue_share_pct")
    return with_share(diag, "revenue_delta", "net_smartphone_revenue_growth_share_pct")


def smartphone_brand_mom_diagnostics(perf: DataFrame, periods: Periods = PERIODS) -> DataFrame:
    """Smartphone brand comparison (extended block, revenue and net-growth shares)."""
    return _smartphone_diagnostics(perf, BRAND_KEYS, periods)


def smartphone_price_band_mom_diagnostics(perf: DataFrame, periods: Periods = PERIODS) -> DataFrame:
    """Smartphone price band comparison (extended block, shares)."""
    return _smartphone_diagnostics(perf, PRICE_BAND_KEYS, periods)


def smartphone_brand_price_band_mom_diagnostics(perf: DataFrame, periods: Periods = PERIODS) -> DataFrame:
    """Smartphone brand and price band comparison (extended block, shares)."""
    return _smartphone_diagnostics(perf, BRAND_PRICE_BAND_KEYS, periods)


def segmentations() -> dict[str, tuple]:
    """Segmentation of each performance mart: (scope, dims, with event rates)."""
    return {
        "monthly_kpis": (None, {}, True),
        "monthly_category_performance": (None, category_dims(), False),
        "monthly_subcategory_performance": (None, subcategory_dims(), False),
        "monthly_smartphone_brand_performance": (smartphone_scope(), brand_dims(), False),
        "monthly_smartphone_price_band_performance": (smartphone_scope(), price_band_dims(), False),
        "monthly_smartphone_brand_price_band_performance": (smartphone_scope(), brand_price_band_dims(), False),
    }


def performance_by_segment(events: DataFrame, names: list[str] | None = None) -> DataFrame:
    """The rows of several performance marts (all by default) in one table, told apart by ``segmentation``."""
    segs = segmentations()
    return multi_segment_performance(events, {n: segs[n][:2] for n in names or segs})


def performance_marts(events: DataFrame, names: list[str] | None = None) -> dict[str, DataFrame]:
    """Several performance marts from one scan of the events.

    The combined table (one row per period and segment of every requested
    mart, so small) is computed once and checkpointed; each mart is then a
    filter of it.
    """
    segs = segmentations()
    names = names or list(segs)
    spark = events.sparkSession
    few = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with small_tasks(spark):
        combined = materialized(performance_by_segment(events, names).coalesce(few))
    return {n: split_segmentation(combined, n, list(segs[n][1]), event_rates=segs[n][2]) for n in names}


# Each comparison mart, the performance mart it reads and its stored order.
PERFORMANCE_MARTS = {
    "monthly_kpis": monthly_kpis,
    "monthly_category_performance": monthly_category_performance,
    "monthly_subcategory_performance": monthly_subcategory_performance,
    "monthly_smartphone_brand_performance": monthly_smartphone_brand_performance,
    "monthly_smartphone_price_band_performance": monthly_smartphone_price_band_performance,
    "monthly_smartphone_brand_price_band_performance": monthly_smartphone_brand_price_band_performance,
}
DIAGNOSTICS_MARTS = {
    "category_mom_diagnostics": ("monthly_category_performance", category_mom_diagnostics),
    "electronics_subcategory_mom_diagnostics": (
        "monthly_subcategory_performance",
        electronics_subcategory_mom_diagnostics,
    ),
    "smartphone_brand_mom_diagnostics": ("monthly_smartphone_brand_performance", smartphone_brand_mom_diagnostics),
    "smartphone_price_band_mom_diagnostics": (
        "monthly_smartphone_price_band_performance",
        smartphone_price_band_mom_diagnostics,
    ),
    "smartphone_brand_price_band_mom_diagnostics": (
        "monthly_smartphone_brand_price_band_performance",
        smartphone_brand_price_band_mom_diagnostics,
    ),
}
# Build order of the marts job: each comparison right after the mart it reads.
MART_ORDER = [
    "monthly_kpis",
    "monthly_category_performance",
    "category_mom_diagnostics",
    "monthly_subcategory_performance",
    "electronics_subcategory_mom_diagnostics",
    "monthly_smartphone_brand_performance",
    "smartphone_brand_mom_diagnostics",
    "monthly_smartphone_price_band_performance",
    "smartphone_price_band_mom_diagnostics",
    "monthly_smartphone_brand_price_band_performance",
    "smartphone_brand_price_band_mom_diagnostics",
]

# Sort order of each mart when it is exported or shown: (column, descending).
MART_SORT = {
    "monthly_kpis": [("event_month", False)],
    "monthly_category_performance": [("event_month", False), ("purchase_revenue", True), ("category_l1", False)],
    "monthly_subcategory_performance": [
        ("event_month", False), ("category_l1", False), ("purchase_revenue", True), ("category_l2", False)],
    "monthly_smartphone_brand_performance": [("event_month", False), ("purchase_revenue", True), ("brand", False)],
    "monthly_smartphone_price_band_performance": [("event_month", False), ("price_band_order", False)],
    "monthly_smartphone_brand_price_band_performance": [
        ("event_month", False), ("purchase_revenue", True), ("brand", False), ("price_band_order", False)],
    "category_mom_diagnostics": [("revenue_delta", True), ("category_l1", False)],
    "electronics_subcategory_mom_diagnostics": [("revenue_delta", True), ("category_l1", False), ("category_l2", False)],
    "smartphone_brand_mom_diagnostics": [("revenue_delta", True), ("brand", False)],
    "smartphone_price_band_mom_diagnostics": [("price_band_order", False), ("price_band", False)],
    "smartphone_brand_price_band_mom_diagnostics": [
        ("revenue_delta", True), ("brand", False), ("price_band_order", False), ("price_band", False)],
}


def sort_columns(spec: list[tuple[str, bool]]) -> list:
    """Sort expressions for a (column, descending) list, NULLs last."""
    return [F.col(c).desc_nulls_last() if desc else F.col(c).asc_nulls_last() for c, desc in spec]


def ordered_mart(df: DataFrame, name: str) -> DataFrame:
    """A mart in its presentation order (ties by the segment keys, NULLs last)."""
    return df.orderBy(*sort_columns(MART_SORT[name]))
