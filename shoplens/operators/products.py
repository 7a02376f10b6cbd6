"""Products over time: their prices, what moved their revenue, and attributes that some events lack."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.numeric import exact_money, money_to_double, rounded_quotient
from shoplens.functions.segments import UNKNOWN
from shoplens.operators.compare import Periods

#: Attributes that belong to a product but are missing from some of its events, and the column that tells a filled one.
PRODUCT_ATTRIBUTES = {"brand": "brand_filled", "category_code": "category_filled"}


def product_days(events: DataFrame) -> DataFrame:
    """Views, carts, purchases and the usual price of each product and day.

    The usual price is the most frequent positive one, the lower of equally
    frequent ones, and NULL on a day without any.  Events are first counted per
    price, so a product that holds much of the traffic shrinks before it is shuffled.
    """
    kinds = {f"{kind}_events": kind for kind in ("view", "cart", "purchase")}
    per_price = events.groupBy("product_id", "event_date", "price").agg(
        F.count("*").alias("n"), *[F.count_if(F.col("event_type") == kind).alias(name) for name, kind in kinds.items()]
    )
    usual = F.min(F.when(F.col("price") > 0, F.struct((-F.col("n")).alias("rarity"), "price")))
    return per_price.groupBy("product_id", "event_date").agg(usual["price"].alias("price"), *[F.sum(name).alias(name) for name in kinds])


def product_price_periods(events: DataFrame) -> DataFrame:
    """Runs of days on which a product kept its price, with the change from the run before.

    Days without a price belong to a run only if it goes on after them.
    """
    by_day = Window.partitionBy("product_id").orderBy("event_date")
    before = F.last("price", ignorenulls=True).over(by_day)
    after = F.last("price", ignorenulls=True).over(Window.partitionBy("product_id").orderBy(F.desc("event_date")))
    days = product_days(events).withColumns({"before": before, "after": after})
    days = days.withColumn("price", F.coalesce("price", F.when(F.col("before") == F.col("after"), F.col("before")))).filter("price IS NOT NULL")
    changed = F.coalesce(F.col("price") != F.lag("price").over(by_day), F.lit(True))
    periods = (
        days.withColumn("changed", changed.cast("int"))
        .withColumn("period", F.sum("changed").over(by_day))
        .groupBy("product_id", "period")
        .agg(
            F.min("event_date").alias("valid_from"), F.max("event_date").alias("valid_to"), F.first("price").alias("price"),
            *[F.sum(name).alias(name) for name in ("view_events", "cart_events", "purchase_events")],
        )
        .withColumn("previous_price", F.lag("price").over(Window.partitionBy("product_id").orderBy("period")))
    )
    now, old = (exact_money(c) * 10000 for c in ("price", "previous_price"))
    change = rounded_quotient((now - old) * 10000, old).cast("double") / 100
    return periods.select(
        "product_id", "valid_from", "valid_to", "price", "previous_price", change.alias("price_change_pct"),
        "view_events", "cart_events", "purchase_events",
    )


def product_revenue_drivers(events: DataFrame, periods: Periods = Periods()) -> DataFrame:
    """Each product's revenue change, split into units sold, price level and products that came or went.

    Amounts are whole cents until the end, so the three effects add up to the change.
    """
    sides = {periods.base_prefix: periods.base, periods.current_prefix: periods.current}
    month, zero = F.col(periods.period_column), F.lit(0).cast("decimal(18,4)")
    sold = (
        events.filter(month.isin(periods.base, periods.current) & (F.col("event_type") == "purchase") & F.col("price").isNotNull())
        .groupBy("product_id")
        .agg(
            *[F.count_if(month == period).alias(f"{side}units") for side, period in sides.items()],
            *[F.coalesce(F.sum(F.when(month == period, exact_money("price"))), zero).alias(f"{side}revenue") for side, period in sides.items()],
        )
    )
    old_units, new_units = (F.col(f"{side}units") for side in sides)
    old, new = ((F.round(f"{side}revenue", 2) * 100).cast("decimal(20,0)") for side in sides)
    in_both = (old_units > 0) & (new_units > 0)
    volume = F.when(in_both, rounded_quotient((new_units - old_units) * old, old_units)).otherwise(0)
    cents = sold.withColumns({
        "delta": new - old, "volume": volume.cast("decimal(28,0)"), "assortment": F.when(in_both, 0).otherwise(new - old),
    })
    money = lambda c: c.cast("double") / 100 + F.lit(0.0)
    return cents.select(
        "product_id", *[f"{side}units" for side in sides], *[money_to_double(f"{side}revenue").alias(f"{side}revenue") for side in sides],
        money(F.col("delta")).alias("revenue_delta"), money(F.col("volume")).alias("volume_effect"),
        money(F.col("delta") - F.col("volume") - F.col("assortment")).alias("price_effect"), money(F.col("assortment")).alias("assortment_effect"),
    )


def _is_missing(column: str) -> Column:
    return F.col(column).isNull() | (F.col(column) == UNKNOWN)


def usual_attributes(events: DataFrame) -> DataFrame:
    """Each product's most frequent known brand and category path (columns ``usual_*``).

    Of equally frequent values the first by code point counts.  All attributes
    are counted in one scan, which leaves a row per product and combination.
    """
    names = list(PRODUCT_ATTRIBUTES)
    values = events.groupBy("product_id", *names).agg(F.count("*").alias("n")).unpivot(["product_id", "n"], names, "attribute", "value")
    counts = values.filter(~_is_missing("value")).groupBy("product_id", "attribute", "value").agg((-F.sum("n")).alias("rarity"))
    best = lambda name: F.min(F.when(F.col("attribute") == name, F.struct("rarity", "value")))["value"]
    return counts.groupBy("product_id").agg(*[best(name).alias(f"usual_{name}") for name in names])


def with_filled_attributes(events: DataFrame) -> DataFrame:
    """Events whose missing brand and category path are those usual for the product, and flags that tell so.

    A value that is there never changes.  The attributes grow with the catalogue,
    not with the events; whether they are broadcast is left to their measured size.
    """
    joined = events.join(usual_attributes(events), "product_id", "left")
    filled = {flag: _is_missing(name) & F.col(f"usual_{name}").isNotNull() for name, flag in PRODUCT_ATTRIBUTES.items()}
    values = {name: F.when(filled[flag], F.col(f"usual_{name}")).otherwise(F.col(name)) for name, flag in PRODUCT_ATTRIBUTES.items()}
    kept = [values[c].alias(c) if c in values else F.col(c) for c in events.columns if c not in filled]
    return joined.select(*kept, *[condition.alias(flag) for flag, condition in filled.items()])
