"""Rankings and monthly overviews on small tables built by hand."""

from shoplens.plans import reports
from shoplens.operators.insights import funnel_change_summary

COMPARISON = (
    "category_l1 string, oct_purchase_revenue double, nov_purchase_revenue double, revenue_delta double, "
    "revenue_growth_pct double, nov_revenue_share_pct double, net_growth_share_pct double, "
    "nov_cart_to_purchase_rate_pct double, cart_to_purchase_rate_change_pp double"
)
ROWS = [
    ("toys", 10.0, 50.0, 40.0, 400.0, 10.0, 20.0, 5.0, 1.0),
    ("auto", 90.0, 50.0, -40.0, -44.44, 10.0, -20.0, 6.0, -1.0),
    (None, 10.0, 50.0, 40.0, 400.0, 10.0, 20.0, None, None),
    ("kids", 0.0, 99.5, 99.5, None, 20.0, 50.0, 7.0, None),
    *[(f"small{i}", 1.0, 1.0, 0.0, 0.0, 1.0, 0.0, 1.0, 0.0) for i in range(9)],
]
RATES = [
    "session_view_to_cart_rate_pct", "session_view_to_purchase_rate_pct", "session_cart_to_purchase_rate_pct",
    "strict_session_funnel_completion_rate_pct", "event_view_to_cart_rate_pct", "event_view_to_purchase_rate_pct",
]
COUNTS = ["total_events", "active_users", "active_sessions", "purchase_events"]


def _kpis(spark, rows):
    schema = ", ".join(["event_month string", *(f"{c} bigint" for c in COUNTS), "purchase_revenue double", *(f"{c} double" for c in RATES)])
    return spark.createDataFrame(rows, schema)


def test_revenue_leaders_break_ties_by_name_with_unnamed_last(spark):
    got = reports.revenue_leaders_at(spark.createDataFrame(ROWS, COMPARISON), "category").collect()
    assert [(r["rank"], r.category_l1, r.nov_purchase_revenue) for r in got[:4]] == [
        (1, "kids", 99.5), (2, "auto", 50.0), (3, "toys", 50.0), (4, None, 50.0)]
    assert [(r["rank"], r.category_l1) for r in got[4:]] == [(5 + i, f"small{i}") for i in range(6)]
    assert (got[1].revenue_delta, got[1].revenue_growth_pct, got[1].cart_to_purchase_rate_change_pp) == (-40.0, -44.44, -1.0)


def test_growth_contributors_keep_losses_in_order(spark):
    got = reports.growth_contributors_at(spark.createDataFrame(ROWS[:5], COMPARISON), "category").collect()
    assert [(r["rank"], r.category_l1, r.revenue_delta) for r in got] == [
        (1, "kids", 99.5), (2, "toys", 40.0), (3, None, 40.0), (4, "small0", 0.0), (5, "auto", -40.0)]
    assert got[0].revenue_growth_pct is None and got[4].oct_purchase_revenue == 90.0


def test_overview_copies_every_month_in_order(spark):
    months = [("2019-11", 9, 3, 4, 2, 20.5, 50.0, 25.0, None, 10.0, 1.0, 2.0), ("2019-10", 5, 2, 2, 0, 0.0, *[None] * 6)]
    got = reports.kpi_overview(_kpis(spark, months)).collect()
    assert [tuple(r) for r in got] == [("2019-10", 5, 2, 2, 0, 0.0, *[None] * 4), ("2019-11", 9, 3, 4, 2, 20.5, 50.0, 25.0, None, 10.0)]


def test_funnel_changes_in_points(spark):
    months = [
        ("2019-10", 1, 1, 1, 1, 1.0, 50.0, 10.01, 33.33, None, 0.0, 7.0),
        ("2019-11", 1, 1, 1, 1, 1.0, 40.5, 10.03, 33.33, 5.0, 0.07, None),
        ("2019-09", 1, 1, 1, 1, 1.0, *[99.0] * 6),
    ]
    got = {r.metric: (r.oct_value, r.nov_value, r.change_pp) for r in funnel_change_summary(_kpis(spark, months)).collect()}
    assert got == dict(zip(RATES, [
        (50.0, 40.5, -9.5), (10.01, 10.03, 0.02), (33.33, 33.33, 0.0), (None, 5.0, None), (0.0, 0.07, 0.07), (7.0, None, None)]))
