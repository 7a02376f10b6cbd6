"""Report analytics on small comparison tables built by hand."""

from shoplens.operators import insights
from shoplens.plans import reports

DIAG_SCHEMA = (
    "brand string, price_band_order int, price_band string, oct_purchase_revenue double, "
    "nov_purchase_revenue double, revenue_delta double, cart_to_purchase_rate_change_pp double"
)


def _diag(spark, rows):
    return spark.createDataFrame(
        [(b, o, lbl, oct_, nov, round(nov - oct_, 2), chg) for b, o, lbl, oct_, nov, chg in rows], DIAG_SCHEMA)


def test_risk_labels_cover_every_case(spark):
    diag = _diag(spark, [
        ("a", 1, "Under $100", 10.0, 20.0, -1.0),
        ("b", 1, "Under $100", 10.0, 20.0, 0.0),
        ("c", 1, "Under $100", 20.0, 10.0, -1.0),
        ("d", 1, "Under $100", 20.0, 10.0, 2.0),
        ("e", 1, "Under $100", 10.0, 10.0, -5.0),
        ("f", 1, "Under $100", 10.0, 20.0, None),
    ])
    got = {r.brand: r.risk_label for r in reports.growth_risk_segments(diag).collect()}
    assert got == {
        "a": "growing, weaker conversion",
        "b": "growing, steady or better conversion",
        "c": "shrinking, weaker conversion",
        "d": "shrinking, steady or better conversion",
        "e": "flat revenue",
        "f": "conversion unknown",
    }


def test_group_rollup_counts_each_segment_once(spark):
    brands = _diag(spark, [("x", 0, "-", 100.0, 150.0, 1.0), ("y", 0, "-", 100.0, 50.0, 1.0),
                           ("z", 0, "-", 0.0, 100.0, 1.0)])
    bands = _diag(spark, [("all", 4, "$500-$799", 10.0, 30.0, 1.0), ("all", 5, "$800-$1199", 10.0, 10.0, 1.0)])
    groups = spark.createDataFrame([
        ("pair", "brand", "x"), ("pair", "brand", "x"), ("pair", "brand", "y"), ("pair", "brand", "nobody"),
        ("empty", "brand", "nobody"),
        ("premium", "price_band", "$500-$799"), ("premium", "price_band", "$800-$1199"),
    ], "group_label string, level string, member string")
    got = {r.group_label: r for r in reports.segment_group_rollup(groups, brands, bands).collect()}
    pair = got["pair"]
    assert (pair.oct_purchase_revenue, pair.nov_purchase_revenue, pair.revenue_delta) == (200.0, 200.0, 0.0)
    assert pair.nov_revenue_share_pct == 66.67 and pair.net_growth_share_pct == 0.0
    empty = got["empty"]
    assert (empty.nov_purchase_revenue, empty.revenue_delta, empty.nov_revenue_share_pct) == (0.0, 0.0, 0.0)
    assert got["premium"].net_growth_share_pct == 100.0 and got["premium"].nov_revenue_share_pct == 100.0


def test_concentration_bases(spark):
    diag = _diag(spark, [("a", 0, "-", 0.0, 60.0, 0.0), ("b", 0, "-", 0.0, 40.0, 0.0),
                         ("c", 0, "-", 30.0, 0.0, 0.0)])
    pos = insights.growth_concentration(diag, ["brand"], 1, "positive").first()
    assert (pos.top_n, pos.basis, pos.top_delta, pos.basis_total, pos.concentration_pct) == (1, "positive", 60.0,
                                                                                             100.0, 60.0)
    net = insights.growth_concentration(diag, ["brand"], 2, "net").first()
    assert (net.top_delta, net.basis_total, net.concentration_pct) == (100.0, 70.0, 142.86)
    flat = insights.growth_concentration(_diag(spark, [("a", 0, "-", 5.0, 5.0, 0.0)]), ["brand"], 3, "net").first()
    assert flat.concentration_pct is None


def test_top_bands_ties_and_non_growing_brands(spark):
    diag = _diag(spark, [
        ("a", 3, "$250-$499", 0.0, 50.0, 0.0), ("a", 2, "$100-$249", 0.0, 50.0, 0.0),
        ("a", 1, "Under $100", 0.0, 10.0, 0.0), ("a", 4, "$500-$799", 0.0, 5.0, 0.0),
        ("a", 5, "$800-$1199", 10.0, 0.0, 0.0), ("b", 1, "Under $100", 10.0, 0.0, 0.0),
    ])
    got = [(r.brand, r.band_rank, r.price_band_order) for r in reports.top_bands_per_brand(diag).collect()]
    assert sorted(got) == [("a", 1, 2), ("a", 2, 3), ("a", 3, 1)]


def test_unknown_impact_without_an_unknown_row(spark):
    cat = spark.createDataFrame([("toys", 10.0, 30.0, 20.0)],
                                "category_l1 string, oct_purchase_revenue double, nov_purchase_revenue double, "
                                "revenue_delta double")
    (r,) = insights.unknown_segment_impact(cat, "category", "category_l1").collect()
    assert (r.level, r.oct_purchase_revenue, r.nov_purchase_revenue, r.revenue_delta) == ("category", 0.0, 0.0, 0.0)
    assert r.nov_revenue_share_pct == 0.0 and r.net_growth_share_pct == 0.0


def test_consecutive_months_skip_gaps(spark):
    kpis = spark.createDataFrame(
        [("2019-08", 100.0, 10, 5, 10.0), ("2019-09", 150.0, 20, 5, 12.5), ("2019-11", 10.0, 1, 1, None)],
        "event_month string, purchase_revenue double, purchase_events bigint, active_users bigint, "
        "session_cart_to_purchase_rate_pct double")
    got = insights.consecutive_month_growth(kpis).collect()
    assert [(r.event_month, r.prev_month, r.revenue_delta, r.revenue_growth_pct, r.purchase_event_growth_pct,
             r.active_user_growth_pct, r.cart_to_purchase_rate_change_pp) for r in got] == [
        ("2019-09", "2019-08", 50.0, 50.0, 100.0, 0.0, 2.5)]


def test_opportunity_matrix_columns_follow_band_order(spark):
    diag = _diag(spark, [("a", 6, "$1200+", 0.0, 5.0, 1.0), ("a", 1, "Under $100", 5.0, 0.0, 1.0)])
    m = reports.opportunity_matrix(diag)
    assert m.columns == ["brand", "Non-positive / Unknown", "Under $100", "$100-$249", "$250-$499", "$500-$799",
                         "$800-$1199", "$1200+"]
    (r,) = m.collect()
    assert r["$1200+"] == 5.0 and r["Under $100"] == -5.0 and r["$100-$249"] is None
