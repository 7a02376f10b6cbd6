from pyspark.sql import functions as F

from shoplens.operators.funnel import session_steps
from shoplens.plans import marts
from tests.rows import at, clean_rows

# Eight sessions in one month and segment; each event is (type, second).
FUNNEL_CASES = {
    "f1": [("view", 1), ("cart", 2), ("purchase", 3)],
    "f2": [("view", 1), ("cart", 1), ("purchase", 1)],
    "f3": [("view", 1)],
    "f4": [("view", 1), ("purchase", 2)],
    "f5": [("cart", 1), ("purchase", 2)],
    "f6": [("cart", 1), ("view", 2), ("cart", 3), ("purchase", 4)],
    "f7": [("view", 1), ("purchase", 2), ("cart", 3), ("purchase", 4)],
    "f8": [("signup", 1)],
}


def _funnel_events(spark):
    rows = [dict(event_ts=at(10, 5, sec), event_type=t, user_session=s, user_id=i)
            for i, (s, evs) in enumerate(FUNNEL_CASES.items()) for t, sec in evs]
    return clean_rows(spark, rows)


def test_funnel_counts_and_rates(spark):
    (r,) = marts.monthly_kpis(_funnel_events(spark)).collect()
    assert (r.total_events, r.view_events, r.cart_events, r.purchase_events) == (20, 6, 6, 7)
    assert (r.sessions_with_view, r.sessions_cart_after_view, r.sessions_purchase_after_view,
            r.sessions_purchase_after_cart, r.strict_funnel_complete_sessions) == (6, 3, 5, 4, 2)
    assert (r.session_view_to_cart_rate_pct, r.session_view_to_purchase_rate_pct,
            r.session_cart_to_purchase_rate_pct, r.strict_session_funnel_completion_rate_pct) == (50.0, 83.33, 133.33, 33.33)
    assert (r.event_view_to_cart_rate_pct, r.event_view_to_purchase_rate_pct) == (100.0, 116.67)
    assert r.active_sessions == 8 and r.active_users == 8


def test_session_crossing_months_splits(spark):
    rows = [dict(event_ts=at(10, 31, 0, hour=23), event_type="view", user_session="x"),
            dict(event_ts=at(11, 1, 0, hour=0), event_type="cart", user_session="x")]
    got = {r.event_month: r for r in marts.monthly_kpis(clean_rows(spark, rows)).collect()}
    assert got["2019-10"].active_sessions == 1 and got["2019-11"].active_sessions == 1
    assert got["2019-10"].sessions_cart_after_view == 0 and got["2019-11"].sessions_cart_after_view == 0
    steps = {r.event_month: r for r in session_steps(clean_rows(spark, rows)).collect()}
    assert steps["2019-10"].first_cart_ts is None and steps["2019-11"].first_view_ts is None


def test_session_across_brands(spark):
    rows = [dict(event_ts=at(10, 5, 1), event_type="view", brand="a", user_session="x"),
            dict(event_ts=at(10, 5, 2), event_type="cart", brand="b", user_session="x")]
    events = clean_rows(spark, rows)
    assert marts.monthly_kpis(events).first().sessions_cart_after_view == 1
    per_brand = marts.monthly_smartphone_brand_performance(events).collect()
    assert [r.sessions_cart_after_view for r in per_brand] == [0, 0]


def test_one_product_split_across_bands(spark):
    rows = [dict(event_ts=at(10, 5, 1), event_type="view", price=250.0),
            dict(event_ts=at(10, 5, 2), event_type="cart", price=249.0)]
    bands = marts.monthly_smartphone_price_band_performance(clean_rows(spark, rows)).collect()
    assert sorted((r.price_band_order, r.total_events) for r in bands) == [(2, 1), (3, 1)]


def test_group_without_sessions_has_null_funnel(spark):
    rows = [dict(event_type="view", user_session=None), dict(event_type="purchase", user_session=None, price=4.0)]
    (r,) = marts.monthly_kpis(clean_rows(spark, rows)).collect()
    assert r.active_sessions == 0 and r.purchase_revenue == 4.0
    assert r.sessions_with_view is None and r.session_view_to_cart_rate_pct is None


def test_revenue_and_mean_price(spark):
    rows = [dict(event_type="purchase", price=10.0), dict(event_type="purchase", price=None),
            dict(event_type="view", price=99.0)]
    (r,) = marts.monthly_kpis(clean_rows(spark, rows)).collect()
    assert (r.purchase_events, r.purchase_revenue, r.avg_purchase_price) == (2, 10.0, 10.0)
    (r,) = marts.monthly_kpis(clean_rows(spark, [dict(event_type="view")])).collect()
    assert r.purchase_revenue == 0.0 and r.avg_purchase_price is None


def test_mean_price_rounds_half_cent_away_from_zero(spark):
    rows = [dict(event_type="purchase", price=100.01), dict(event_type="purchase", price=100.0)]
    assert marts.monthly_kpis(clean_rows(spark, rows)).first().avg_purchase_price == 100.01


def test_null_and_literal_unknown_brand_merge(spark):
    rows = [dict(brand=None), dict(brand="unknown"), dict(brand="acme")]
    got = {r.brand: r.total_events for r in marts.monthly_smartphone_brand_performance(clean_rows(spark, rows)).collect()}
    assert got == {"unknown": 2, "acme": 1}


def test_other_types_count_only_in_totals(spark):
    rows = [dict(event_type="remove_from_cart", user_id=5), dict(event_type="", user_id=6)]
    (r,) = marts.monthly_kpis(clean_rows(spark, rows)).collect()
    assert (r.total_events, r.view_events, r.active_users, r.sessions_with_view) == (2, 0, 2, 0)


def test_matches_a_brute_force_funnel(spark):
    """The one-scan plan against a direct pandas computation of the same definitions."""
    import random

    rnd = random.Random(7)
    rows = []
    for i in range(400):
        rows.append(dict(
            event_ts=at(rnd.choice([10, 11]), rnd.randint(1, 3), rnd.randint(0, 50)),
            event_type=rnd.choice(["view", "view", "cart", "purchase", "other"]),
            brand=rnd.choice(["a", "b", None]),
            user_session=rnd.choice([None, "s1", "s2", "s3", "s4", "s5"]),
            user_id=rnd.randint(1, 9),
            product_id=rnd.randint(1, 5),
            price=rnd.choice([None, 0.0, 12.34, 99.99, 250.0]),
        ))
    events = clean_rows(spark, rows)
    got = {(r.event_month, r.brand): r.asDict() for r in marts.monthly_smartphone_brand_performance(events).collect()}
    pdf = events.withColumn("brand", F.coalesce("brand", F.lit("unknown"))).toPandas()
    for (month, brand), g in pdf.groupby(["event_month", "brand"]):
        r = got[(month, brand)]
        assert r["total_events"] == len(g)
        assert r["active_users"] == g.user_id.nunique()
        assert r["active_sessions"] == g.user_session.dropna().nunique()
        assert r["purchasing_users"] == g[g.event_type == "purchase"].user_id.nunique()
        strict = 0
        for _, s in g.dropna(subset=["user_session"]).groupby("user_session"):
            first = {t: s[s.event_type == t].event_ts.min() for t in ("view", "cart", "purchase")}
            v, c, p = first["view"], first["cart"], first["purchase"]
            ok = all(x == x for x in (v, c, p)) and c >= v and p >= c
            strict += bool(ok)
        if r["active_sessions"]:
            assert r["strict_funnel_complete_sessions"] == strict


def test_one_scan_build_equals_separate_marts(spark, data_root):
    """All performance marts from one fanned-out aggregation equal the marts built one by one."""
    import os

    from shoplens.plans.inputs import clean_events_of
    from tests.compare import spark_rows

    events = clean_events_of(spark, os.path.join(data_root, "odd"))
    combined = marts.performance_marts(events)
    for name, build in marts.PERFORMANCE_MARTS.items():
        single = build(events)
        assert combined[name].columns == single.columns, name
        assert spark_rows(combined[name]) == spark_rows(single), name
