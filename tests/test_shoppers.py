"""Cohorts, carts and repeated events on hand-worked rows."""

from shoplens.operators.carts import product_cart_abandonment
from shoplens.operators.duplicates import duplicate_event_impact
from shoplens.operators.retention import user_cohort_retention
from tests.rows import at, clean_rows


def test_cohorts_and_repeat_buyers(spark):
    buy = lambda user, *when, price=10.0: dict(user_id=user, event_type="purchase", event_ts=at(*when), price=price)
    events = clean_rows(spark, [
        dict(user_id=1, event_ts=at(8, 1)), buy(1, 8, 2), buy(1, 8, 2, 60), buy(1, 10, 5, price=None),  # second date only in October
        dict(user_id=2, event_ts=at(8, 9)), dict(user_id=3, event_ts=at(8, 9)), dict(user_id=3, event_ts=at(9, 9)),
        buy(4, 9, 1, price=0.125), buy(4, 9, 3, price=0.01), buy(4, 9, 3, price=0.01),
    ])
    assert sorted(map(tuple, user_cohort_retention(events).collect())) == [
        ("2019-08", "2019-08", 3, 100.0, 1, 0, 2, 20.0),
        ("2019-08", "2019-09", 1, 33.33, 0, 0, 0, 0.0),
        ("2019-08", "2019-10", 1, 33.33, 1, 1, 1, 0.0),
        ("2019-09", "2019-09", 1, 100.0, 1, 1, 3, 0.15),
    ]
    assert user_cohort_retention(events.limit(0)).count() == 0


def test_carts_settled_by_a_later_purchase(spark):
    event = lambda kind, product, session, second, month=10: dict(
        event_type=kind, product_id=product, user_session=session, event_ts=at(month, 1, second))
    events = clean_rows(spark, [
        event("cart", 1, "a", 5), event("purchase", 1, "a", 5), event("purchase", 1, "a", 1),  # the same second counts
        event("purchase", 1, "b", 4), event("cart", 1, "b", 5), event("cart", 1, "b", 5),  # bought before it was carted
        event("cart", 1, None, 1), event("purchase", 2, "a", 9), event("remove_from_cart", 3, "a", 9),
        event("cart", 1, "c", 1), event("purchase", 1, "c", 1, month=11), event("purchase", 2, "c", 7),
    ])
    assert [tuple(r) for r in product_cart_abandonment(events).collect()] == [("2019-10", 1, 3, 1, 2, 66.67)]


def test_repeated_events_with_missing_values(spark):
    buy = dict(event_type="purchase", price=1.005, brand="x")
    main = clean_rows(spark, [buy, buy, {**buy, "category_code": None, "user_session": None}, dict(event_type="view", price=None)])
    resent = clean_rows(spark, [
        {**buy, "brand": None}, {**buy, "category_code": None, "user_session": None, "brand": None},
        {**buy, "category_code": None}, dict(event_type="View", price=None), dict(event_ts=at(11, 1)), dict(event_ts=at(11, 1)),
    ])
    rows = sorted(map(tuple, duplicate_event_impact([main, resent]).collect()))
    # October: purchases of 1.005 in 6 rows are 3 events, two of them sent by both feeds.
    assert rows == [("2019-10", 8, 5, 3, 2, 6.03, 3.02, 99.67), ("2019-11", 2, 1, 1, 0, 0.0, 0.0, None)]
