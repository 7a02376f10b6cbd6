"""Checks on the physical plans: built-in expressions only, and the expected shuffles."""

import os

from shoplens.plans import queries


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_the_plans(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    for name in ("monthly_kpis", "smartphone_brand_price_band_mom_diagnostics", "top_values",
                 "growth_driver_path", "inspect_raw_sources"):
        text = _plan(getattr(queries, name)(spark, folder))
        assert "PythonUDF" not in text and "EvalPython" not in text and "FlatMapGroupsInPandas" not in text, name


def test_performance_table_shuffles_twice(spark, data_root):
    """One scan of the events, one shuffle per aggregation level, no join."""
    folder = os.path.join(data_root, "sf0.001")
    text = _plan(queries.monthly_smartphone_brand_performance(spark, folder))
    assert text.count("Exchange hashpartitioning") == 2
    assert "Join" not in text
    assert text.count("FileScan parquet") == 2  # the two raw feeds, each read once


def test_members_are_not_shuffled_once_per_segmentation(spark, data_root):
    from shoplens.plans import marts
    from shoplens.plans.inputs import clean_events_of

    text = _plan(marts.performance_by_segment(clean_events_of(spark, os.path.join(data_root, "sf0.001"))))
    keys = [line for line in text.splitlines() if "Exchange hashpartitioning" in line]
    assert len(keys) == 3 and not any("segmentation#" in line and "member_id#" in line for line in keys)


def test_top_values_never_gather_a_field_in_one_task(spark, data_root):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = _plan(queries.top_values(spark, os.path.join(data_root, "sf0.001")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "SortMergeJoin" not in text


def test_comparison_aligns_periods_without_a_join(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    text = _plan(queries.category_mom_diagnostics(spark, folder))
    assert "Join" not in text


def test_rows_are_spread_evenly_on_request(spark):
    from pyspark.sql import functions as F

    from shoplens.sources.raw import spread

    # A block of identical rows, as a feed with re-sent events would have.
    one = spark.createDataFrame([("same", 1)] * 400, "a string, b int").coalesce(1)
    sizes = [r["count"] for r in spread(one, 4).groupBy(F.spark_partition_id().alias("p")).count().collect()]
    assert len(sizes) == 4 and max(sizes) < 200


def test_materialized_cuts_the_lineage(spark, data_root):
    from shoplens.plans import marts
    from shoplens.plans.inputs import clean_events_of
    from shoplens.session import materialized

    perf = marts.monthly_category_performance(clean_events_of(spark, os.path.join(data_root, "sf0.001")))
    saved = materialized(perf)
    assert "FileScan parquet" in _plan(perf)
    assert "FileScan parquet" not in _plan(saved)
    assert sorted(map(tuple, saved.collect())) == sorted(map(tuple, perf.collect()))
