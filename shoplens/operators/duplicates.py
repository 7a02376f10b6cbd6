"""Events that were recorded or delivered more than once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.numeric import exact_money, money_to_double, pct
from shoplens.sources.raw import union_by_name

#: What makes an event: all clean columns but the brand, which some feeds lack, and what follows from the time.
IDENTITY = ("event_month", "event_ts", "event_type", "product_id", "category_id", "category_code", "price", "user_id", "user_session")


def distinct_events(feeds: Sequence[DataFrame]) -> DataFrame:
    """Each event of the clean ``feeds`` once, with its number of rows and a bit for each feed that sent it.

    NULL equals NULL.  Copies are counted within each task before the shuffle,
    so an event that was sent any number of times is no hot key.
    """
    rows = union_by_name(feed.select(*IDENTITY, F.lit(1 << i).alias("feed")) for i, feed in enumerate(feeds))
    return rows.groupBy(*IDENTITY).agg(F.count("*").alias("copies"), F.bit_or("feed").alias("feeds"))


def duplicate_event_impact(feeds: Sequence[DataFrame]) -> DataFrame:
    """How far repeated events raise the event count and the purchase revenue of each month."""
    price = F.when(F.col("event_type") == "purchase", exact_money("price"))
    months = distinct_events(feeds).groupBy("event_month").agg(
        F.sum("copies").alias("total_events"),
        F.count("*").alias("distinct_events"),
        F.count_if(F.bit_count("feeds") > 1).alias("resent_events"),
        F.sum(price * F.col("copies").cast("decimal(19,0)")).alias("revenue"),
        F.sum(price).alias("distinct_revenue"),
    )
    money = lambda c: money_to_double(F.coalesce(c, F.lit(0).cast("decimal(18,4)")))
    rounded = months.withColumns({"purchase_revenue": money("revenue"), "distinct_purchase_revenue": money("distinct_revenue")})
    return rounded.select(
        "event_month", "total_events", "distinct_events",
        (F.col("total_events") - F.col("distinct_events")).alias("repeated_events"),
        "resent_events", "purchase_revenue", "distinct_purchase_revenue",
        pct(F.col("purchase_revenue") - F.col("distinct_purchase_revenue"), "distinct_purchase_revenue").alias("overstated_pct"),
    )
