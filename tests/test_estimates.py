import os

from shoplens.plans import queries


def _within(est, exact, slack=0):
    if exact == 0:
        return est == 0
    return abs(est - exact) <= max(0.05 * exact, slack)


def test_estimated_overview_within_five_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    est = queries.approx_dataset_overview(spark, folder).first()
    exact = queries.dataset_overview(spark, folder).first()
    assert (est.total_rows, est.min_event_ts, est.max_event_ts) == (exact.total_rows, exact.min_event_ts,
                                                                     exact.max_event_ts)
    for c in ("unique_users", "unique_sessions", "unique_products", "unique_categories", "unique_brands"):
        assert _within(est[c], exact[c]), c
