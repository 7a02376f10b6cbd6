"""Products in carts: what is bought after it was carted, and what is not."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.numeric import count_rate, rounded_quotient
from shoplens.functions.segments import price_band_label, price_band_order

#: Hours after carting within which a purchase in another session still counts.
PATIENCE_HOURS = 168


def product_cart_abandonment(events: DataFrame) -> DataFrame:
    """Carted, bought and abandoned sessions per month and product.

    A session buys a carted product if its last purchase of it is not before
    its first cart event, so one aggregation per session and product decides,
    and events need not be joined or sorted.  Repeated events change nothing.
    """
    time_of = lambda event_type: F.when(F.col("event_type") == event_type, F.col("event_ts"))
    sessions = (
        events.filter(F.col("user_session").isNotNull() & F.col("event_type").isin("cart", "purchase"))
        .groupBy("event_month", "product_id", "user_session")
        .agg(F.min(time_of("cart")).alias("carted"), F.max(time_of("purchase")).alias("bought"))
        .filter("carted IS NOT NULL")
    )
    counts = sessions.groupBy("event_month", "product_id").agg(
        F.count("*").alias("carted_sessions"), F.count_if(F.col("bought") >= F.col("carted")).alias("bought_sessions")
    )
    abandoned = F.col("carted_sessions") - F.col("bought_sessions")
    return counts.select(
        "*", abandoned.alias("abandoned_sessions"), count_rate(abandoned, "carted_sessions").alias("abandonment_rate_pct")
    )


def settled_carts(events: DataFrame) -> DataFrame:
    """One row per user, session and carted product, with the purchase that settled it.

    ``in_session`` tells that the session itself bought the product at or after
    the first cart event.  ``next_bought`` is the user's next purchase of the
    product from then on; where the session has none, it lies in another one.
    A running minimum from the latest event backwards finds it, so carts and
    purchases share one shuffle by user and product and are never joined.
    """
    bought_at = F.when(F.col("event_type") == "purchase", F.col("event_ts"))
    from_then_on = Window.partitionBy("user_id", "product_id").orderBy(F.desc("event_ts"))
    # Of cart events at the same time the highest price counts, and any price before none.
    cart = F.struct("event_ts", F.col("price").isNull().alias("unpriced"), (-F.col("price")).alias("below"), "event_month", "next_bought")
    return (
        events.filter(F.col("event_type").isin("cart", "purchase"))
        .select("user_id", "product_id", "user_session", "event_type", "event_ts", "event_month", "price")
        .withColumn("next_bought", F.min(bought_at).over(from_then_on))
        .groupBy("user_id", "product_id", "user_session")
        .agg(F.min(F.when(F.col("event_type") == "cart", cart)).alias("cart"), F.max(bought_at).alias("last_bought"))
        .filter("user_session IS NOT NULL AND cart IS NOT NULL")
        .select(
            "user_id", "product_id", "user_session", "cart.event_month", F.col("cart.event_ts").alias("carted"),
            (-F.col("cart.below")).alias("price"), "cart.next_bought",
            F.coalesce(F.col("last_bought") >= F.col("cart.event_ts"), F.lit(False)).alias("in_session"),
        )
    )


def delayed_purchases(events: DataFrame, patience_hours: int = PATIENCE_HOURS) -> DataFrame:
    """Carts bought in their session, bought later and never bought, per month and price band."""
    waited = F.timestamp_diff("MICROSECOND", F.col("carted"), F.col("next_bought"))
    later = ~F.col("in_session") & (waited <= patience_hours * 3_600_000_000)
    counts = (
        settled_carts(events)
        .withColumns({"price_band_order": price_band_order("price"), "waited": F.when(later, waited).cast("decimal(20,0)")})
        .groupBy("event_month", "price_band_order")
        .agg(
            F.count("*").alias("carts"), F.count_if("in_session").alias("bought_in_session"),
            F.count("waited").alias("bought_later"), F.sum("waited").alias("waited"),
        )
    )
    bought = F.col("bought_in_session") + F.col("bought_later")
    hundredths = rounded_quotient(F.col("waited"), F.col("bought_later") * 36_000_000)
    return counts.select(
        "event_month", "price_band_order", price_band_label("price_band_order").alias("price_band"),
        "carts", "bought_in_session", "bought_later", (F.col("carts") - bought).alias("not_bought"),
        count_rate("bought_in_session", "carts").alias("in_session_rate_pct"),
        count_rate(bought, "carts").alias("eventual_rate_pct"),
        (hundredths.cast("double") / 100).alias("avg_hours_to_later_purchase"),
    )
