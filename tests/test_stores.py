import os
import pytest
from tests.rows import at, clean_rows


def _archive(spark):
    return clean_rows(spark, [
        dict(event_ts=at(9, 1), user_id=1), dict(event_ts=at(9, 1), user_id=1),
        dict(event_ts=at(10, 1), user_id=2), dict(event_ts=at(11, 2), user_id=3),
    ])


def _delivery(spark):
    return clean_rows(spark, [
        dict(event_ts=at(10, 3), user_id=20), dict(event_ts=at(11, 4), user_id=30),
        dict(event_ts=at(9, 30), user_id=40), dict(event_ts=at(12, 1), user_id=50),
    ])


def test_corrected_delivery_under_the_same_path_is_read(spark, scratch):
    from shoplens.plans import jobs

    header = "event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session\n"
    feed = os.path.join(scratch, "feed.csv")

    def deliver(user):
        with open(feed, "w", encoding="utf-8") as f:
            f.write(header + f"2019-11-01 00:00:00 UTC,view,1,1,,,1.0,{user},s\n")

    deliver(1)
    jobs.prepare_clean_events(spark, [feed], f"{scratch}/store")
    for user in (22, 333):
        deliver(user)
        assert [r.user_id for r in jobs.refresh_clean_months(spark, [feed], f"{scratch}/store", ["2019-11"]).collect()] == [user]


def test_staging_view_is_queryable_with_sql(spark):
    from shoplens.plans.jobs import register_staging_view

    events = clean_rows(spark, [dict(category_code="a.b.c.d.e"), dict(category_code=None)])
    register_staging_view(events, "stg_events_test")
    got = spark.sql("SELECT category_l1, category_l4 FROM stg_events_test ORDER BY category_l1 NULLS LAST").collect()
    assert [(r.category_l1, r.category_l4) for r in got] == [("a", "d"), (None, None)]
