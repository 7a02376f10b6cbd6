"""Activity, revenue and session-funnel metrics for any segmentation.

A *performance table* has one row per period and segment with 19 metrics:

* event counts: all events and the view, cart and purchase events;
* exact distinct users, sessions, products and purchasing users;
* purchase revenue (exact sum, 0 if none) and mean purchase price (NULL if
  no priced purchase);
* five session-funnel counts and four session conversion rates.

The funnel works on *first occurrences*: for each session within a period and
segment, ``v``, ``c`` and ``p`` are its earliest view, cart and purchase time.
A session has a view if ``v`` exists, a cart after the view if ``c >= v``, a
purchase after the view if ``p >= v``, a purchase after the cart if
``p >= c`` (no view needed) and completes the strict funnel if
``c >= v and p >= c``.  Ties count as ordered.  Rows without a session count
in activity but not in the funnel; a group without any session has NULL
funnel counts.  Event types other than view, cart and purchase count only in
totals and distinct counts.

Plan shape.  All metrics come from a single scan of the events.  Each event
is emitted once per *grain* (its user, its product and its session) and the
rows are aggregated per (period, segment, grain, member): that partial
aggregation deduplicates members map-side, so a hot user, session or product
collapses to one row per task before the shuffle.  A second, tiny
aggregation per (period, segment) counts members and funnel outcomes.  Every
aggregate is combinable (count, sum, min, max), so no group is ever collected
into one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.numeric import count_rate, exact_mean, exact_money, money_to_double

VIEW, CART, PURCHASE = "view", "cart", "purchase"

# Grain tags of the one-scan plan.
_USER, _PRODUCT, _SESSION = 0, 1, 2

ACTIVITY_COLUMNS = [
    "total_events",
    "view_events",
    "cart_events",
    "purchase_events",
    "active_users",
    "active_sessions",
    "active_products",
    "purchasing_users",
    "purchase_revenue",
    "avg_purchase_price",
]
FUNNEL_COUNT_COLUMNS = [
    "sessions_with_view",
    "sessions_cart_after_view",
    "sessions_purchase_after_view",
    "sessions_purchase_after_cart",
    "strict_funnel_complete_sessions",
]
SESSION_RATE_COLUMNS = [
    "session_view_to_cart_rate_pct",
    "session_view_to_purchase_rate_pct",
    "session_cart_to_purchase_rate_pct",
    "strict_session_funnel_completion_rate_pct",
]
EVENT_RATE_COLUMNS = ["event_view_to_cart_rate_pct", "event_view_to_purchase_rate_pct"]
PERFORMANCE_COLUMNS = ACTIVITY_COLUMNS + FUNNEL_COUNT_COLUMNS + SESSION_RATE_COLUMNS


def _first_time(event_type: str) -> Column:
    return F.min(F.when(F.col("event_type") == event_type, F.col("event_ts")))


def sessioned_events(events: DataFrame) -> DataFrame:
    """Events that carry a session id (the only ones the funnel looks at)."""
    return events.filter(F.col("user_session").isNotNull())


def session_steps(events: DataFrame, keys: Sequence[str] = ("event_month",)) -> DataFrame:
    """First view, cart and purchase time of each session per ``keys``.

    Rows without a session are left out; a session with only other event
    types still gets a row (with NULL times).
    """
    return (
        sessioned_events(events)
        .groupBy(*keys, "user_session")
        .agg(
            _first_time(VIEW).alias("first_view_ts"),
            _first_time(CART).alias("first_cart_ts"),
            _first_time(PURCHASE).alias("first_purchase_ts"),
        )
    )


def funnel_flags(v: Column, c: Column, p: Column) -> dict[str, Column]:
    """The five funnel outcomes of one session's first view/cart/purchase times."""
    cart_after_view = c >= v
    purchase_after_cart = p >= c
    return {
        "sessions_with_view": v.isNotNull(),
        "sessions_cart_after_view": F.coalesce(cart_after_view, F.lit(False)),
        "sessions_purchase_after_view": F.coalesce(p >= v, F.lit(False)),
        "sessions_purchase_after_cart": F.coalesce(purchase_after_cart, F.lit(False)),
        "strict_funnel_complete_sessions": F.coalesce(cart_after_view & purchase_after_cart, F.lit(False)),
    }


def funnel_counts(steps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count funnel outcomes of session steps per ``keys``."""
    flags = funnel_flags(F.col("first_view_ts"), F.col("first_cart_ts"), F.col("first_purchase_ts"))
    return steps.groupBy(*keys).agg(*[F.count_if(flag).alias(name) for name, flag in flags.items()])


def session_conversion_rates() -> dict[str, Column]:
    """Session rates over the funnel counts of the same row."""
    return {
        "session_view_to_cart_rate_pct": count_rate("sessions_cart_after_view", "sessions_with_view"),
        "session_view_to_purchase_rate_pct": count_rate("sessions_purchase_after_view", "sessions_with_view"),
        "session_cart_to_purchase_rate_pct": count_rate("sessions_purchase_after_cart", "sessions_cart_after_view"),
        "strict_session_funnel_completion_rate_pct": count_rate("strict_funnel_complete_sessions", "sessions_with_view"),
    }


def event_conversion_rates() -> dict[str, Column]:
    """Cart and purchase events over view events."""
    return {
        "event_view_to_cart_rate_pct": count_rate("cart_events", "view_events"),
        "event_view_to_purchase_rate_pct": count_rate("purchase_events", "view_events"),
    }


def grain_rows(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each event once per grain, carrying only the fields that grain needs.

    The user grain carries the event type and price (event counts, revenue,
    purchasing users); the product grain only the product; the session grain
    the event type and time (first-step times).
    """
    none = {
        "bigint": F.lit(None).cast("bigint"),
        "string": F.lit(None).cast("string"),
        "money": F.lit(None).cast("decimal(18,4)"),
        "double": F.lit(None).cast("double"),
        "ts": F.lit(None).cast("timestamp_ntz"),
    }

    def grain(tag: int, member_id: Column, member_key: Column, etype: Column,
              price_exact: Column, price: Column, ts: Column) -> Column:
        return F.struct(
            F.lit(tag).alias("grain"),
            member_id.alias("member_id"),
            member_key.alias("member_key"),
            etype.alias("etype"),
            price_exact.alias("price_exact"),
            price.alias("price"),
            ts.alias("ts"),
        )

    etype = F.col("event_type")
    rows = F.array(
        grain(_USER, F.col("user_id"), none["string"], etype, exact_money("price"), F.col("price"), none["ts"]),
        grain(_PRODUCT, F.col("product_id"), none["string"], none["string"], none["money"], none["double"], none["ts"]),
        grain(_SESSION, none["bigint"], F.col("user_session"), etype, none["money"], none["double"], F.col("event_ts")),
    )
    return events.select(*keys, F.inline(rows))


def member_partials(
    events: DataFrame,
    dims: Mapping[str, Column] | None = None,
    period: str = "event_month",
) -> DataFrame:
    """First phase of the performance table: one row per (keys, grain, member).

    Rows carry combinable partial results (counts, exact revenue, purchase
    flag, first-step times), so partials of separate batches of events can be
    merged with ``merge_member_partials`` and still give the exact table.
    """
    dims = dict(dims or {})
    keys = [period, *dims]
    projected = events.select(
        F.col(period),
        *[expr.alias(name) for name, expr in dims.items()],
        "event_ts",
        "event_type",
        "user_id",
        "user_session",
        "product_id",
        "price",
    )
    tagged = grain_rows(projected, keys)
    is_purchase = F.col("etype") == PURCHASE

    def first(event_type: str) -> Column:
        return F.min(F.when(F.col("etype") == event_type, F.col("ts")))

    return tagged.groupBy(*keys, "grain", "member_id", "member_key").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("etype") == VIEW).alias("views"),
        F.count_if(F.col("etype") == CART).alias("carts"),
        F.count_if(is_purchase).alias("purchases"),
        F.sum(F.when(is_purchase, F.col("price_exact"))).alias("revenue"),
        F.count(F.when(is_purchase, F.col("price"))).alias("priced"),
        F.max(is_purchase).alias("bought"),
        first(VIEW).alias("v"),
        first(CART).alias("c"),
        first(PURCHASE).alias("p"),
    )


def merge_member_partials(partials: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Combine member partials of several batches into one row per (keys, grain, member)."""
    return partials.groupBy(*keys, "grain", "member_id", "member_key").agg(
        F.sum("n").alias("n"),
        F.sum("views").alias("views"),
        F.sum("carts").alias("carts"),
        F.sum("purchases").alias("purchases"),
        F.sum("revenue").alias("revenue"),
        F.sum("priced").alias("priced"),
        F.max("bought").alias("bought"),
        F.min("v").alias("v"),
        F.min("c").alias("c"),
        F.min("p").alias("p"),
    )


def performance_from_members(members: DataFrame, keys: Sequence[str], event_rates: bool = False) -> DataFrame:
    """Second phase: count members and funnel outcomes per keys, then derive the rates."""
    g = F.col("grain")
    is_user = g == _USER
    is_session = (g == _SESSION) & F.col("member_key").isNotNull()
    flags = funnel_flags(F.col("v"), F.col("c"), F.col("p"))
    totals = members.groupBy(*keys).agg(
        F.sum(F.when(is_user, F.col("n"))).alias("total_events"),
        F.sum(F.when(is_user, F.col("views"))).alias("view_events"),
        F.sum(F.when(is_user, F.col("carts"))).alias("cart_events"),
        F.sum(F.when(is_user, F.col("purchases"))).alias("purchase_events"),
        F.count_if(is_user & F.col("member_id").isNotNull()).alias("active_users"),
        F.count_if(is_session).alias("active_sessions"),
        F.count_if((g == _PRODUCT) & F.col("member_id").isNotNull()).alias("active_products"),
        F.count_if(is_user & F.col("member_id").isNotNull() & F.col("bought")).alias("purchasing_users"),
        F.sum(F.when(is_user, F.col("revenue"))).alias("revenue_exact"),
        F.sum(F.when(is_user, F.col("priced"))).alias("priced_purchases"),
        *[F.count_if(is_session & flag).alias(name) for name, flag in flags.items()],
    )

    has_sessions = F.col("active_sessions") > 0
    out = totals.select(
        *keys,
        *[F.col(c).cast("bigint").alias(c) for c in ACTIVITY_COLUMNS[:8]],
        money_to_double(F.coalesce(F.col("revenue_exact"), F.lit(0).cast("decimal(18,4)"))).alias("purchase_revenue"),
        exact_mean("revenue_exact", "priced_purchases").alias("avg_purchase_price"),
        *[F.when(has_sessions, F.col(c)).cast("bigint").alias(c) for c in FUNNEL_COUNT_COLUMNS],
    )
    rates = session_conversion_rates()
    if event_rates:
        rates.update(event_conversion_rates())
    return out.select("*", *[expr.alias(name) for name, expr in rates.items()])


def segment_performance(
    events: DataFrame,
    dims: Mapping[str, Column] | None = None,
    period: str = "event_month",
    event_rates: bool = False,
) -> DataFrame:
    """The performance table of ``events`` per ``period`` and segment ``dims``.

    ``dims`` maps output key names to Column expressions over the events
    (for example ``{"brand": coalesce(brand, 'unknown')}``); they are
    projected once, before any aggregation.  With ``event_rates`` the two
    event-level conversion rates are appended.
    """
    dims = dict(dims or {})
    keys = [period, *dims]
    return performance_from_members(member_partials(events, dims, period), keys, event_rates)


def multi_segment_performance(
    events: DataFrame,
    segmentations: Mapping[str, tuple[Column | None, Mapping[str, Column]]],
    period: str = "event_month",
) -> DataFrame:
    """Performance tables of several segmentations from one scan of ``events``.

    ``segmentations`` maps a name to ``(scope, dims)``: an optional row filter
    and the segment keys.  A key means the same in every segmentation that
    has it.  Events are aggregated once per member of the finest segment that
    all keys together make; each segmentation is then rolled up from these
    partial results, not from the events.  They are brought together by member
    before they are repeated for every segmentation, so only one copy of them
    is shuffled.  The result has a ``segmentation``
    column, the union of all key columns (NULL where unused), the 19
    performance columns and the two event rates; select one segmentation with
    ``split_segmentation``.
    """
    uses: dict[str, tuple[Column, list[Column | None]]] = {}
    for scope, dims in segmentations.values():
        for name, expr in dims.items():
            uses.setdefault(name, (expr, []))[1].append(scope)
    finest = {}
    for name, (expr, scopes) in uses.items():
        in_any = None if any(scope is None for scope in scopes) else reduce(or_, scopes)
        finest[name] = expr if in_any is None else F.when(in_any, expr)
    flags = {f"in_{seg}": F.coalesce(scope, F.lit(False)) for seg, (scope, _) in segmentations.items() if scope is not None}
    members = member_partials(events, {**finest, **flags}, period)

    types = {name: members.schema[name].dataType.simpleString() for name in finest}
    entries = [
        F.struct(
            F.lit(number).alias("segmentation"),
            *[(F.col(k) if k in dims else F.lit(None).cast(t)).alias(k) for k, t in types.items()],
            (F.lit(True) if scope is None else F.col(f"in_{seg}")).alias("in_scope"),
        )
        for number, (seg, (scope, dims)) in enumerate(segmentations.items())
    ]
    partial = [c for c in members.columns if c not in (period, *finest, *flags)]
    by_member = members.repartition(period, "grain", "member_id", "member_key")
    rolled_up = by_member.select(period, *partial, F.inline(F.array(*entries))).filter("in_scope")
    keys = [period, "segmentation", *finest]
    performance = performance_from_members(merge_member_partials(rolled_up, keys), keys, event_rates=True)
    names = F.array(*[F.lit(seg) for seg in segmentations])
    return performance.withColumn("segmentation", names[F.col("segmentation")])  # members are counted by its number


def split_segmentation(combined: DataFrame, name: str, dims: Sequence[str], period: str = "event_month",
                       event_rates: bool = False) -> DataFrame:
    """One segmentation's performance table out of ``multi_segment_performance``."""
    rates = EVENT_RATE_COLUMNS if event_rates else []
    return combined.filter(F.col("segmentation") == name).select(period, *dims, *PERFORMANCE_COLUMNS, *rates)


def hourly_activity(events: DataFrame) -> DataFrame:
    """Events, views, carts, purchases and exact purchase revenue per day and hour."""
    is_p = F.col("event_type") == PURCHASE
    agg = events.groupBy("event_day", "event_hour").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_if(F.col("event_type") == VIEW).alias("view_events"),
        F.count_if(F.col("event_type") == CART).alias("cart_events"),
        F.count_if(is_p).alias("purchase_events"),
        F.sum(F.when(is_p, exact_money("price"))).alias("revenue_exact"),
    )
    return agg.select(
        "event_day", "event_hour", "total_events", "view_events", "cart_events", "purchase_events",
        money_to_double(F.coalesce(F.col("revenue_exact"), F.lit(0).cast("decimal(18,4)"))).alias("purchase_revenue"),
    )
