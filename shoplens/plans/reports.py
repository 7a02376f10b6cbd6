"""Report tables built on the marts: rankings, growth summaries and drill-downs.

Every function takes the mart(s) it reads as DataFrames.  Ranking presets
follow one pattern per level: revenue leaders, growth contributors and
conversion declines, with the level's own ``k`` and columns.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.segments import PRICE_BAND_LABELS
from shoplens.operators import insights
from shoplens.operators.compare import Periods
from shoplens.operators.rankings import conversion_declines, growth_contributors, revenue_leaders
from shoplens.plans.marts import (
    BRAND_KEYS,
    BRAND_PRICE_BAND_KEYS,
    CATEGORY_KEYS,
    PRICE_BAND_KEYS,
    SUBCATEGORY_KEYS,
)
from shoplens.sources.raw import union_by_name

MIN_CARTS = 1000

_LEADER_TAIL = ["revenue_delta", "revenue_growth_pct", "nov_cart_to_purchase_rate_pct", "cart_to_purchase_rate_change_pp"]
_DECLINE_TAIL = ["oct_cart_to_purchase_rate_pct", "nov_cart_to_purchase_rate_pct", "cart_to_purchase_rate_change_pp",
                 "nov_purchase_revenue"]

# Per level: keys, k, revenue share column, net growth share column, whether
# growth contributors show base revenue, and the cart minimum of conversion
# declines.  Price bands are all ranked.
LEVELS = {
    "category": dict(keys=CATEGORY_KEYS, k=10, share=None, net_share=None, show_base=True, min_carts=MIN_CARTS),
    "subcategory": dict(keys=SUBCATEGORY_KEYS, k=12, share="nov_electronics_revenue_share_pct", net_share=None,
                        show_base=False, min_carts=MIN_CARTS),
    "brand": dict(keys=BRAND_KEYS, k=12, share="nov_smartphone_revenue_share_pct",
                  net_share="net_smartphone_revenue_growth_share_pct", show_base=False, min_carts=MIN_CARTS),
    "price_band": dict(keys=PRICE_BAND_KEYS, k=None, share="nov_smartphone_revenue_share_pct",
                       net_share="net_smartphone_revenue_growth_share_pct", show_base=False, min_carts=0),
    "brand_price_band": dict(keys=BRAND_PRICE_BAND_KEYS, k=15, share="nov_smartphone_revenue_share_pct",
                             net_share="net_smartphone_revenue_growth_share_pct", show_base=False,
                             min_carts=MIN_CARTS),
}


def revenue_leaders_at(diag: DataFrame, level: str) -> DataFrame:
    """Revenue leaders of a comparison table at ``level``."""
    spec = LEVELS[level]
    cols = [*spec["keys"], "nov_purchase_revenue", *([spec["share"]] if spec["share"] else []), *_LEADER_TAIL]
    return revenue_leaders(diag, spec["keys"], cols, spec["k"])


def growth_contributors_at(diag: DataFrame, level: str) -> DataFrame:
    """Growth contributors of a comparison table at ``level``."""
    spec = LEVELS[level]
    cols = [*spec["keys"], "revenue_delta"]
    if spec["net_share"]:
        cols.append(spec["net_share"])
    cols.append("revenue_growth_pct")
    if spec["show_base"]:
        cols.append("oct_purchase_revenue")
    cols += ["nov_purchase_revenue", "cart_to_purchase_rate_change_pp"]
    return growth_contributors(diag, spec["keys"], cols, spec["k"])


def conversion_declines_at(diag: DataFrame, level: str) -> DataFrame:
    """Conversion declines of a comparison table at ``level``."""
    spec = LEVELS[level]
    return conversion_declines(diag, spec["keys"], [*spec["keys"], *_DECLINE_TAIL], spec["k"], spec["min_carts"])


#: The comparison mart that each level's rankings read.
COMPARISON_OF_LEVEL = {
    "category": "category_mom_diagnostics",
    "subcategory": "electronics_subcategory_mom_diagnostics",
    "brand": "smartphone_brand_mom_diagnostics",
    "price_band": "smartphone_price_band_mom_diagnostics",
    "brand_price_band": "smartphone_brand_price_band_mom_diagnostics",
}


def all_rankings(comparisons: Mapping[str, DataFrame], periods: Periods) -> DataFrame:
    """Revenue leaders, growth contributors and conversion declines of every level in one table.

    ``comparisons`` holds the comparison of two periods for each level, with
    the prefixes that ``periods`` gives its columns.
    """
    revenue = periods.current_prefix + "purchase_revenue"
    columns = ["segment", revenue, "revenue_delta", "revenue_growth_pct", "cart_to_purchase_rate_change_pp"]
    parts = []
    for level, diag in comparisons.items():
        keys, k = LEVELS[level]["keys"], LEVELS[level]["k"]
        named = diag.withColumn("segment", F.concat_ws(" / ", *(key for key in keys if key != "price_band_order")))
        rankings = {
            "revenue_leaders": revenue_leaders(named, keys, columns, k, periods.current_prefix),
            "growth_contributors": growth_contributors(named, keys, columns, k),
            "conversion_declines": conversion_declines(
                named, keys, columns, k, LEVELS[level]["min_carts"], periods.base_prefix, periods.current_prefix),
        }
        parts += [df.select(F.lit(name).alias("ranking"), F.lit(level).alias("level"), "*") for name, df in rankings.items()]
    return union_by_name(parts).withColumnRenamed(revenue, "current_purchase_revenue")


def kpi_overview(kpis: DataFrame) -> DataFrame:
    """Month-by-month events, users, sessions, purchases, revenue and session rates."""
    return kpis.select(
        "event_month", "total_events", "active_users", "active_sessions", "purchase_events", "purchase_revenue",
        "session_view_to_cart_rate_pct", "session_view_to_purchase_rate_pct", "session_cart_to_purchase_rate_pct",
        "strict_session_funnel_completion_rate_pct",
    ).orderBy("event_month")


def subcategory_growth_share(electronics_diag: DataFrame) -> DataFrame:
    """Each electronics subcategory's signed share of the net electronics revenue change."""
    return insights.growth_share(electronics_diag, SUBCATEGORY_KEYS, "net_electronics_revenue_growth_share_pct")


def segment_group_rollup(groups: DataFrame, brand_diag: DataFrame, band_diag: DataFrame) -> DataFrame:
    """Named groups of smartphone brands and price bands with revenue, change and shares."""
    return insights.segment_group_rollup(groups, "brand", brand_diag, "brand").unionByName(
        insights.segment_group_rollup(groups, "price_band", band_diag, "price_band")
    )


def unknown_segment_impact(category_diag: DataFrame, brand_diag: DataFrame) -> DataFrame:
    """Revenue and growth of events with a missing category or smartphone brand."""
    return insights.unknown_segment_impact(category_diag, "category", "category_l1").unionByName(
        insights.unknown_segment_impact(brand_diag, "brand", "brand")
    )


def growth_risk_segments(brand_band_diag: DataFrame) -> DataFrame:
    """Smartphone brand and band segments labelled by growth and conversion direction."""
    return insights.growth_risk_segments(brand_band_diag, BRAND_PRICE_BAND_KEYS)


def top_bands_per_brand(brand_band_diag: DataFrame, k: int = 3) -> DataFrame:
    """Each smartphone brand's ``k`` fastest growing price bands."""
    return insights.top_growing_within(
        brand_band_diag, "brand", "price_band_order",
        ["price_band_order", "price_band", "revenue_delta", "nov_purchase_revenue"], k, "band_rank",
    )


def growth_driver_path(category: DataFrame, subcategory: DataFrame, brand: DataFrame, band: DataFrame,
                       brand_band: DataFrame) -> DataFrame:
    """The largest revenue-growth contributor at each drill-down level."""
    parts = [
        insights.largest_contributor(category, CATEGORY_KEYS, ["category_l1"], 1, "category"),
        insights.largest_contributor(subcategory, SUBCATEGORY_KEYS, ["category_l1", "category_l2"], 2, "subcategory"),
        insights.largest_contributor(brand, BRAND_KEYS, ["brand"], 3, "brand"),
        insights.largest_contributor(band, PRICE_BAND_KEYS, ["price_band"], 4, "price_band"),
        insights.largest_contributor(brand_band, BRAND_PRICE_BAND_KEYS, ["brand", "price_band"], 5, "brand_price_band"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def opportunity_matrix(brand_band_diag: DataFrame, value: str = "revenue_delta") -> DataFrame:
    """Smartphone brands as rows and price bands as columns, holding ``value`` per segment.

    The band labels are passed to ``pivot`` explicitly, in band order, so
    Spark needs no extra pass to discover them; a brand without a segment in
    a band gets NULL there.
    """
    return (
        brand_band_diag.groupBy("brand")
        .pivot("price_band", list(PRICE_BAND_LABELS))
        .agg(F.max(value))
    )
