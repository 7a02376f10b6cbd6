"""Cohorts of users by the month in which they first appear."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.numeric import count_rate, exact_money, money_to_double


def user_months(events: DataFrame) -> DataFrame:
    """One row per user and month: purchases, their exact revenue, and the user's history up to then.

    ``cohort_month`` is the user's first month with any event.  ``repeat`` tells
    that the purchases up to the end of the month fall on at least two dates:
    in a month with purchases, the first of all is then older than the last.
    A user has one row per month before the window, however active they are.
    """
    bought = F.col("event_type") == "purchase"
    per_month = events.groupBy("user_id", "event_month").agg(
        F.count_if(bought).alias("purchases"),
        F.sum(F.when(bought, exact_money("price"))).alias("revenue"),
        F.min(F.when(bought, F.col("event_date"))).alias("first_bought"),
        F.max(F.when(bought, F.col("event_date"))).alias("last_bought"),
    )
    so_far = Window.partitionBy("user_id").orderBy("event_month")
    return per_month.select(
        "user_id", "event_month", "purchases", "revenue",
        F.first("event_month").over(so_far).alias("cohort_month"),
        F.coalesce(F.min("first_bought").over(so_far) < F.col("last_bought"), F.lit(False)).alias("repeat"),
    )


def user_cohort_retention(events: DataFrame) -> DataFrame:
    """Activity and revenue of each user cohort in each month it is active."""
    has_bought = F.col("purchases") > 0
    cohorts = user_months(events).groupBy("cohort_month", "event_month").agg(
        F.count("*").alias("active_users"),
        F.count_if(has_bought).alias("purchasing_users"),
        F.count_if(has_bought & F.col("repeat")).alias("repeat_buyers"),
        F.sum("purchases").alias("purchase_events"),
        F.sum("revenue").alias("revenue"),
    )
    # All users of a cohort are active in its first month.
    size = F.first("active_users").over(Window.partitionBy("cohort_month").orderBy("event_month"))
    return cohorts.select(
        "cohort_month", "event_month", "active_users",
        count_rate("active_users", size).alias("retention_pct"),
        "purchasing_users", "repeat_buyers", "purchase_events",
        money_to_double(F.coalesce("revenue", F.lit(0).cast("decimal(18,4)"))).alias("purchase_revenue"),
    )
