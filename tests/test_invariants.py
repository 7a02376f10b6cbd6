"""Properties that must hold on real-shaped data whatever the exact values."""

import os

import pytest
from pyspark.sql import functions as F

from shoplens.operators.funnel import FUNNEL_COUNT_COLUMNS
from shoplens.plans import marts
from shoplens.plans.inputs import clean_events_of
from tests.compare import spark_rows


@pytest.fixture(scope="module")
def events(spark, data_root):
    return clean_events_of(spark, os.path.join(data_root, "odd"))


@pytest.fixture(scope="module")
def perf(events):
    return marts.performance_marts(events)


def test_events_and_revenue_reconcile_across_levels(perf):
    kpis = {r.event_month: (r.total_events, r.purchase_revenue) for r in perf["monthly_kpis"].collect()}
    for name in ("monthly_category_performance", "monthly_subcategory_performance"):
        sums = perf[name].groupBy("event_month").agg(
            F.sum("total_events").alias("e"),
            F.sum(F.col("purchase_revenue").cast("decimal(20,2)")).cast("double").alias("r"),
        )
        for r in sums.collect():
            assert (r.e, round(r.r, 2)) == kpis[r.event_month], name
    brand = perf["monthly_smartphone_brand_performance"].groupBy("event_month").agg(F.sum("total_events").alias("e"))
    band = perf["monthly_smartphone_price_band_performance"].groupBy("event_month").agg(F.sum("total_events").alias("e"))
    assert spark_rows(brand) == spark_rows(band)


def test_strict_completions_never_exceed_other_funnel_counts(perf):
    for name, df in perf.items():
        strict = F.col("strict_funnel_complete_sessions")
        bad = df.filter(F.greatest(*[strict - F.col(c) for c in FUNNEL_COUNT_COLUMNS]) > 0)
        assert bad.count() == 0, name
        assert df.filter(F.col("sessions_with_view") > F.col("active_sessions")).count() == 0, name


def test_shares_sum_to_one_hundred(perf):
    diag = marts.smartphone_brand_mom_diagnostics(perf["monthly_smartphone_brand_performance"])
    total = diag.agg(F.sum("nov_smartphone_revenue_share_pct"), F.sum("net_smartphone_revenue_growth_share_pct")).first()
    rows = diag.count()
    assert abs(total[0] - 100) <= 0.005 * rows + 1e-9
    assert abs(total[1] - 100) <= 0.005 * rows + 1e-9


def test_results_do_not_depend_on_partitioning(events):
    a = marts.monthly_smartphone_brand_price_band_performance(events)
    b = marts.monthly_smartphone_brand_price_band_performance(events.repartition(3, "user_session"))
    c = marts.monthly_smartphone_brand_price_band_performance(events.coalesce(1))
    assert spark_rows(a) == spark_rows(b) == spark_rows(c)
