"""Report analytics over the KPI and comparison tables.

Totals that a row is compared with (the whole table's revenue or net change)
are scalar subqueries: Spark computes the one-row aggregate once, with
partial aggregation, and uses the value in every row, so no table is ever
gathered into one partition and nothing is cross-joined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.numeric import pct, r2
from shoplens.operators.compare import Periods, exact_total, with_share
from shoplens.session import materialized

HEADLINE_METRICS = (
    "total_events",
    "active_users",
    "active_sessions",
    "active_products",
    "purchase_events",
    "purchasing_users",
    "purchase_revenue",
    "avg_purchase_price",
)
RATE_METRICS = (
    "session_view_to_cart_rate_pct",
    "session_view_to_purchase_rate_pct",
    "session_cart_to_purchase_rate_pct",
    "strict_session_funnel_completion_rate_pct",
    "event_view_to_cart_rate_pct",
    "event_view_to_purchase_rate_pct",
)


def _money_sum(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col.cast("decimal(20,2)")).cast("double")


def _two_periods(kpis: DataFrame, metrics: Sequence[str], periods: Periods) -> DataFrame:
    """One row per metric with its base and current value as doubles."""
    month = periods.period_column
    long = kpis.filter(F.col(month).isin(periods.base, periods.current)).select(
        month, *[F.col(m).cast("double").alias(m) for m in metrics]
    ).unpivot([month], list(metrics), "metric", "value")
    return long.groupBy("metric").agg(
        F.max(F.when(F.col(month) == periods.base, F.col("value"))).alias("oct_value"),
        F.max(F.when(F.col(month) == periods.current, F.col("value"))).alias("nov_value"),
    )


def kpi_growth_summary(kpis: DataFrame, periods: Periods = Periods()) -> DataFrame:
    """Headline metrics of two months with their percent change."""
    both = _two_periods(kpis, HEADLINE_METRICS, periods)
    return both.select("metric", "oct_value", "nov_value",
                       pct(F.col("nov_value") - F.col("oct_value"), "oct_value").alias("change_pct"))


def funnel_change_summary(kpis: DataFrame, periods: Periods = Periods()) -> DataFrame:
    """The six conversion rates of two months with their change in points."""
    both = _two_periods(kpis, RATE_METRICS, periods)
    return both.select("metric", "oct_value", "nov_value",
                       r2(F.col("nov_value") - F.col("oct_value")).alias("change_pp"))


def growth_share(diag: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Each segment's signed share of the table's net revenue change."""
    return with_share(diag, "revenue_delta", name).select(*keys, "revenue_delta", name)


def growth_concentration(diag: DataFrame, keys: Sequence[str], top_n: int, basis: str) -> DataFrame:
    """How much of the growth the ``top_n`` largest gains carry.

    ``basis`` is ``'positive'`` (the sum of gains) or ``'net'`` (the net
    change, losses included).  The share can exceed 100 when other segments
    shrink.
    """
    if basis not in ("positive", "net"):
        raise ValueError("basis must be 'positive' or 'net'")
    diag = materialized(diag)
    order = [F.col("revenue_delta").desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in keys]]
    top = diag.orderBy(*order).limit(top_n)
    delta = F.col("revenue_delta")
    basis_rows = diag.filter(delta > 0) if basis == "positive" else diag
    basis_total = basis_rows.select(_money_sum(delta)).scalar()
    summary = top.agg(F.coalesce(_money_sum(delta), F.lit(0.0)).alias("top_delta")).withColumn("_total", basis_total)
    return summary.select(
        F.lit(top_n).cast("int").alias("top_n"),
        F.lit(basis).alias("basis"),
        r2("top_delta").alias("top_delta"),
        r2(F.coalesce("_total", F.lit(0.0))).alias("basis_total"),
        pct("top_delta", "_total").alias("concentration_pct"),
    )


def _rollup_columns(oct_rev: Column, nov_rev: Column, delta: Column, nov_total: Column, delta_total: Column):
    return [
        r2(oct_rev).alias("oct_purchase_revenue"),
        r2(nov_rev).alias("nov_purchase_revenue"),
        r2(delta).alias("revenue_delta"),
        pct(nov_rev, nov_total).alias("nov_revenue_share_pct"),
        pct(delta, delta_total).alias("net_growth_share_pct"),
    ]


def segment_group_rollup(groups: DataFrame, level: str, diag: DataFrame, key: str) -> DataFrame:
    """Revenue, change and shares of named groups of one level's segments.

    ``groups`` has ``group_label``, ``level`` and ``member``; members of
    ``level`` are matched exactly against ``diag[key]``.  Repeated members
    count once; members matching nothing add nothing.
    """
    members = groups.filter(F.col("level") == level).select("group_label", "level", "member").distinct()
    segs = diag.select(F.col(key).alias("member"), "oct_purchase_revenue", "nov_purchase_revenue", "revenue_delta")
    matched = members.join(segs, "member", "left")
    sums = matched.groupBy("group_label", "level").agg(
        F.coalesce(_money_sum("oct_purchase_revenue"), F.lit(0.0)).alias("o"),
        F.coalesce(_money_sum("nov_purchase_revenue"), F.lit(0.0)).alias("n"),
        F.coalesce(_money_sum("revenue_delta"), F.lit(0.0)).alias("d"),
    )
    totals = {"nov_total": exact_total(diag, "nov_purchase_revenue"), "delta_total": exact_total(diag, "revenue_delta")}
    return sums.withColumns(totals).select(
        "group_label", "level",
        *_rollup_columns(F.col("o"), F.col("n"), F.col("d"), F.col("nov_total"), F.col("delta_total")),
    )


def unknown_segment_impact(diag: DataFrame, level: str, key: str, unknown: str = "unknown") -> DataFrame:
    """The 'unknown' segment's revenue, change and shares of the table's totals (one row)."""
    is_unknown = F.col(key) == unknown
    agg = diag.agg(
        F.coalesce(_money_sum(F.when(is_unknown, F.col("oct_purchase_revenue"))), F.lit(0.0)).alias("o"),
        F.coalesce(_money_sum(F.when(is_unknown, F.col("nov_purchase_revenue"))), F.lit(0.0)).alias("n"),
        F.coalesce(_money_sum(F.when(is_unknown, F.col("revenue_delta"))), F.lit(0.0)).alias("d"),
        _money_sum("nov_purchase_revenue").alias("nov_total"),
        _money_sum("revenue_delta").alias("delta_total"),
    )
    return agg.select(F.lit(level).alias("level"),
                      *_rollup_columns(F.col("o"), F.col("n"), F.col("d"), F.col("nov_total"), F.col("delta_total")))


# Labels of growth_risk_segments, by sign of revenue change and of conversion change.
RISK_LABELS = {
    "unknown": "conversion unknown",
    "grow_weaker": "growing, weaker conversion",
    "grow_steady": "growing, steady or better conversion",
    "shrink_weaker": "shrinking, weaker conversion",
    "shrink_steady": "shrinking, steady or better conversion",
    "flat": "flat revenue",
}


def risk_label(delta: Column, change: Column) -> Column:
    """Label a segment by whether revenue grew and whether conversion weakened."""
    return (
        F.when(change.isNull(), F.lit(RISK_LABELS["unknown"]))
        .when((delta > 0) & (change < 0), F.lit(RISK_LABELS["grow_weaker"]))
        .when(delta > 0, F.lit(RISK_LABELS["grow_steady"]))
        .when((delta < 0) & (change < 0), F.lit(RISK_LABELS["shrink_weaker"]))
        .when(delta < 0, F.lit(RISK_LABELS["shrink_steady"]))
        .when(delta == 0, F.lit(RISK_LABELS["flat"]))
    )


def growth_risk_segments(diag: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every segment with its revenue change, conversion change and risk label."""
    return diag.select(
        *keys, "revenue_delta", "cart_to_purchase_rate_change_pp", "nov_purchase_revenue",
        risk_label(F.col("revenue_delta"), F.col("cart_to_purchase_rate_change_pp")).alias("risk_label"),
    )


def top_growing_within(diag: DataFrame, group: str, order_key: str, columns: Sequence[str], k: int,
                       rank_name: str) -> DataFrame:
    """Per ``group``, its ``k`` segments with the largest positive revenue change.

    The window is partitioned by ``group``, so each task sorts only the
    segments of the groups it owns.
    """
    w = Window.partitionBy(group).orderBy(F.col("revenue_delta").desc(), F.col(order_key).asc_nulls_last())
    return (
        diag.filter(F.col("revenue_delta") > 0)
        .withColumn(rank_name, F.row_number().over(w).cast("int"))
        .filter(F.col(rank_name) <= k)
        .select(group, rank_name, *columns)
    )


def largest_contributor(diag: DataFrame, keys: Sequence[str], text_keys: Sequence[str], level_order: int,
                        level: str) -> DataFrame:
    """The segment with the largest revenue change (ties by keys), labelled by its text keys."""
    order = [F.col("revenue_delta").desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in keys]]
    top = diag.orderBy(*order).limit(1)
    return top.select(
        F.lit(level_order).cast("int").alias("level_order"),
        F.lit(level).alias("level"),
        F.concat_ws(" / ", *[F.col(c) for c in text_keys]).alias("segment"),
        "revenue_delta",
        "nov_purchase_revenue",
    )


def previous_month(month: Column) -> Column:
    """The ``YYYY-MM`` month before a ``YYYY-MM`` month."""
    return F.date_format(F.add_months(F.to_date(F.concat(month, F.lit("-01"))), -1), "yyyy-MM")


def consecutive_month_growth(kpis: DataFrame) -> DataFrame:
    """Change of revenue, purchases, users and conversion between consecutive months.

    Each month is joined to its previous calendar month (an equi-join on the
    derived key), so a gap in the history yields no row.  The monthly table
    (one row per month) is checkpointed first so that both sides of the join
    read it instead of recomputing it.
    """
    kpis = materialized(kpis)
    cur = kpis.select(
        "event_month", previous_month(F.col("event_month")).alias("prev_month"),
        "purchase_revenue", "purchase_events", "active_users", "session_cart_to_purchase_rate_pct",
    )
    prev = kpis.select(
        F.col("event_month").alias("prev_month"),
        F.col("purchase_revenue").alias("p_rev"),
        F.col("purchase_events").alias("p_pur"),
        F.col("active_users").alias("p_users"),
        F.col("session_cart_to_purchase_rate_pct").alias("p_c2p"),
    )
    j = cur.join(prev, "prev_month")
    return j.select(
        "event_month",
        "prev_month",
        r2(F.col("purchase_revenue") - F.col("p_rev")).alias("revenue_delta"),
        pct(F.col("purchase_revenue") - F.col("p_rev"), "p_rev").alias("revenue_growth_pct"),
        pct(F.col("purchase_events") - F.col("p_pur"), "p_pur").alias("purchase_event_growth_pct"),
        pct(F.col("active_users") - F.col("p_users"), "p_users").alias("active_user_growth_pct"),
        r2(F.col("session_cart_to_purchase_rate_pct") - F.col("p_c2p")).alias("cart_to_purchase_rate_change_pp"),
    )


def conversion_mix_shift(levels: dict[str, tuple[DataFrame, str]], periods: Periods = Periods()) -> DataFrame:
    """Each segment's part in a change of cart-to-purchase conversion, by its share of carts and by its own rate.

    ``levels`` maps a level to its performance table and segment column.  The
    mix effect is what a segment's new share of carts would have done at its old
    rate, against the level's; the rate effect is the rest.  Over a level both
    add up to the change of its conversion.
    """
    month, (base, current) = F.col(periods.period_column), (periods.base_prefix, periods.current_prefix)
    in_month = {base: month == periods.base, current: month == periods.current}
    steps = {"carts": "sessions_cart_after_view", "bought": "sessions_purchase_after_cart"}
    sums = {f"{side}{name}": F.coalesce(F.sum(F.when(when, F.col(column))), F.lit(0)) for side, when in in_month.items() for name, column in steps.items()}
    per_level = [
        perf.filter(month.isin(periods.base, periods.current))
        .groupBy(F.lit(level).alias("level"), F.col(key).alias("segment"))
        .agg(*[total.alias(name) for name, total in sums.items()])
        for level, (perf, key) in levels.items()
    ]
    segments = per_level[0]
    for other in per_level[1:]:
        segments = segments.unionByName(other)
    totals = segments.groupBy("level").agg(*[F.sum(name).cast("double").alias(f"all_{name}") for name in sums])
    part = lambda n, d: F.try_divide(F.col(n).cast("double"), F.col(d).cast("double"))
    old_share, new_share = part(f"{base}carts", f"all_{base}carts"), part(f"{current}carts", f"all_{current}carts")
    overall = part(f"all_{base}bought", f"all_{base}carts")
    rate = F.coalesce(part(f"{base}bought", f"{base}carts"), overall)
    moved = new_share - old_share
    change = part(f"{current}bought", f"all_{current}carts") - part(f"{base}bought", f"all_{base}carts")
    shown = lambda x: F.round(100 * x, 4) + F.lit(0.0)
    return segments.join(totals, "level").select(
        "level", "segment",
        shown(old_share).alias(f"{base}cart_share_pct"), shown(new_share).alias(f"{current}cart_share_pct"),
        shown(moved * (rate - overall)).alias("mix_effect_pp"), shown(change - moved * rate).alias("rate_effect_pp"),
    )
