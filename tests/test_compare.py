from shoplens.operators.compare import compare_periods, with_share
from shoplens.operators.insights import segment_group_rollup
from shoplens.operators.rankings import conversion_declines
from shoplens.plans import marts

PERF_SCHEMA = (
    "event_month string, seg string, purchase_revenue double, purchase_events bigint, cart_events bigint, "
    "active_users bigint, active_sessions bigint, active_products bigint, avg_purchase_price double, "
    "session_view_to_cart_rate_pct double, session_view_to_purchase_rate_pct double, "
    "session_cart_to_purchase_rate_pct double, strict_session_funnel_completion_rate_pct double"
)


def _perf(spark, rows):
    full = [(m, s, rev, 1, carts, 1, 1, 1, 10.0, 50.0, 20.0, rate, 10.0) for m, s, rev, carts, rate in rows]
    return spark.createDataFrame(full, PERF_SCHEMA)


def _diag(spark, rows):
    d = compare_periods(_perf(spark, rows), ["seg"], extended=True)
    d = with_share(d, "nov_purchase_revenue", "share")
    return {r.seg: r for r in with_share(d, "revenue_delta", "net_share").collect()}


def test_growth_shares_and_missing_periods(spark):
    got = _diag(spark, [
        ("2019-10", "grows", 100.0, 5, 10.0), ("2019-11", "grows", 250.0, 5, 20.0),
        ("2019-10", "shrinks", 150.0, 5, 10.0), ("2019-11", "shrinks", 100.0, 5, 10.0),
        ("2019-11", "new", 50.0, 5, 10.0),
        ("2019-10", "gone", 50.0, 5, 10.0),
        ("2019-12", "later", 999.0, 5, 10.0),
    ])
    assert set(got) == {"grows", "shrinks", "new", "gone"}
    expect = {"grows": (150.0, 150.0, 62.5, 150.0), "shrinks": (-50.0, -33.33, 25.0, -50.0),
              "new": (50.0, None, 12.5, 50.0), "gone": (-50.0, -100.0, 0.0, -50.0)}
    for seg, (delta, growth, share, net) in expect.items():
        r = got[seg]
        assert (r.revenue_delta, r.revenue_growth_pct, r.share, r.net_share) == (delta, growth, share, net)
    assert got["new"].oct_purchase_revenue == 0.0 and got["new"].oct_cart_to_purchase_rate_pct is None
    assert got["new"].cart_to_purchase_rate_change_pp is None and got["new"].oct_avg_purchase_price is None
    assert got["grows"].cart_to_purchase_rate_change_pp == 10.0


def test_each_share_reads_its_total_once(spark):
    d = compare_periods(_perf(spark, [("2019-10", "a", 100.0, 5, 1.0), ("2019-11", "a", 150.0, 5, 1.0)]), ["seg"])
    d = with_share(with_share(d, "nov_purchase_revenue", "share"), "revenue_delta", "net_share")
    groups = spark.createDataFrame([("first", "brand", "a")], "group_label string, level string, member string")
    rollup = segment_group_rollup(groups, "brand", d, "seg")
    plan = rollup._jdf.queryExecution().analyzed().toString()
    assert plan.count("scalar-subquery#") < 40
    assert [(r.nov_revenue_share_pct, r.net_growth_share_pct) for r in rollup.collect()] == [(100.0, 100.0)]


def test_cancelling_deltas_give_null_net_share(spark):
    got = _diag(spark, [("2019-10", "a", 100.0, 5, 1.0), ("2019-11", "a", 150.0, 5, 1.0),
                        ("2019-10", "b", 150.0, 5, 1.0), ("2019-11", "b", 100.0, 5, 1.0)])
    assert got["a"].net_share is None and got["b"].net_share is None


def test_negative_zero_change_is_zero(spark):
    got = _diag(spark, [("2019-10", "a", 0.1, 5, 0.3), ("2019-11", "a", 0.1, 5, 0.3)])
    assert str(got["a"].cart_to_purchase_rate_change_pp) in ("0.0", "-0.0")
    assert got["a"].cart_to_purchase_rate_change_pp == 0.0


def test_cart_support_filter(spark):
    diag = compare_periods(_perf(spark, [
        ("2019-10", "enough", 1.0, 1000, 10.0), ("2019-11", "enough", 1.0, 1000, 5.0),
        ("2019-10", "short", 1.0, 999, 10.0), ("2019-11", "short", 1.0, 1000, 5.0),
    ]), ["seg"])
    got = conversion_declines(diag, ["seg"], ["seg", "cart_to_purchase_rate_change_pp"], 10, 1000).collect()
    assert [(r["rank"], r.seg) for r in got] == [(1, "enough")]


def test_electronics_share_uses_only_electronics_rows(spark):
    rows = [("2019-11", "electronics", "smartphone", 30.0), ("2019-11", "electronics", "tv", 10.0),
            ("2019-11", "toys", "unspecified", 1000.0)]
    perf = spark.createDataFrame(
        [(m, a, b, rev, 1, 1, 1, 1.0, 1.0, 1.0, 1.0) for m, a, b, rev in rows],
        "event_month string, category_l1 string, category_l2 string, purchase_revenue double, "
        "purchase_events bigint, cart_events bigint, active_users bigint, session_view_to_cart_rate_pct double, "
        "session_view_to_purchase_rate_pct double, session_cart_to_purchase_rate_pct double, "
        "strict_session_funnel_completion_rate_pct double")
    got = {r.category_l2: r.nov_electronics_revenue_share_pct
           for r in marts.electronics_subcategory_mom_diagnostics(perf).collect()}
    assert got == {"smartphone": 75.0, "tv": 25.0}
