"""Prices, revenue drivers, late purchases and filled attributes on hand-worked rows."""

import datetime as dt

from shoplens.operators.carts import delayed_purchases
from shoplens.operators.insights import conversion_mix_shift
from shoplens.operators.products import product_price_periods, product_revenue_drivers, with_filled_attributes
from tests.rows import at, clean_rows


def test_carts_bought_in_a_later_session(spark):
    def event(kind, session, when, price=50.0, user=1):
        return dict(event_type=kind, user_session=session, event_ts=when, price=price, user_id=user)

    events = clean_rows(spark, [
        event("cart", "a", at(10, 1)), event("cart", "a", at(10, 1), 300.0), event("cart", "a", at(10, 1), None),  # the highest price counts
        event("purchase", None, at(10, 1, 5400)), event("purchase", None, at(10, 3)),  # 1.5 hours later, without a session
        event("cart", "b", at(10, 3), 300.0), event("purchase", "b", at(10, 3)),  # at once, in the same second
        event("cart", "c", at(10, 3, 1), None), event("purchase", "c", at(9, 30)),  # bought before only
        event("cart", None, at(10, 3)), event("purchase", "z", at(10, 3, 9), user=2),
        event("cart", "d", at(10, 10), 300.0, user=3), event("purchase", "e", at(10, 17), user=3),  # exactly 168 hours
        event("cart", "d", at(10, 10), 300.0, user=4), event("purchase", "e", at(10, 17, 1), user=4),
    ])
    rows = {r.price_band_order: tuple(r)[2:] for r in delayed_purchases(events.union(events)).collect()}
    assert rows == {0: ("Non-positive / Unknown", 1, 0, 0, 1, 0.0, 0.0, None), 3: ("$250-$499", 4, 1, 2, 1, 25.0, 75.0, 84.75)}


def test_price_periods_bridge_days_without_a_price(spark):
    day = lambda date, price, kind="view": dict(event_ts=at(10, date), price=price, event_type=kind)
    events = clean_rows(spark, [
        day(1, 10.0), day(1, 10.0), day(1, 12.0), day(2, None, "cart"), day(3, 10.0), day(3, 20.0),  # a tie goes to the lower price
        day(4, -1.0, "purchase"), day(5, 8.0, "purchase"), day(6, 0.0), day(7, 10.0), day(9, None),
    ])
    date = lambda d: dt.date(2019, 10, d)
    assert sorted(map(tuple, product_price_periods(events).collect())) == [
        (1, date(1), date(3), 10.0, None, None, 5, 1, 0),
        (1, date(5), date(5), 8.0, 10.0, -20.0, 0, 0, 1),
        (1, date(7), date(7), 10.0, 8.0, 25.0, 1, 0, 0),
    ]


def test_revenue_effects_add_up(spark):
    sale = lambda product, month, price: dict(event_type="purchase", product_id=product, event_ts=at(month, 1), price=price)
    events = clean_rows(spark, [
        *[sale(1, 10, p) for p in (1.0, 1.0, 1.01, 1.0)], sale(1, 11, 2.0), sale(1, 11, None),  # 3 of 4 units lost: 3.0075
        sale(2, 10, 5.0), sale(3, 11, 7.0), sale(4, 10, None), sale(5, 9, 1.0),
        sale(6, 10, 0.01), sale(6, 10, 0.0), sale(6, 11, 0.01),  # half a cent is rounded away from zero
    ])
    assert sorted(map(tuple, product_revenue_drivers(events).collect())) == [
        (1, 4, 1, 4.01, 2.0, -2.01, -3.01, 1.0, 0.0), (2, 1, 0, 5.0, 0.0, -5.0, 0.0, 0.0, -5.0),
        (3, 0, 1, 0.0, 7.0, 7.0, 0.0, 0.0, 7.0), (6, 2, 1, 0.01, 0.01, 0.0, -0.01, 0.01, 0.0),
    ]


def test_conversion_effects_of_mix_and_rate(spark):
    rows = [("2019-10", "a", 80, 40), ("2019-10", "b", 20, 2), ("2019-11", "a", 50, 25), ("2019-11", "b", 40, 4), ("2019-11", "new", 10, 0)]
    perf = spark.createDataFrame(rows, "event_month string, brand string, sessions_cart_after_view long, sessions_purchase_after_cart long")
    got = {r.segment: tuple(r)[2:] for r in conversion_mix_shift({"brand": (perf, "brand")}).collect()}
    # Conversion fell from 42 to 29 points: 10.4 by carts that moved, the rest by the new brand's rate.
    assert got == {"a": (80.0, 50.0, -2.4, 0.0), "b": (20.0, 40.0, -6.4, 0.0), "new": (0.0, 10.0, 0.0, -4.2)}
    one_month = conversion_mix_shift({"brand": (perf.where("event_month = '2019-11'"), "brand")})
    assert {tuple(r)[2:] for r in one_month.collect()} == {(None, s, None, None) for s in (50.0, 40.0, 10.0)}
