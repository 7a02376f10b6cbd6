"""Stored outputs of the jobs: failure safety, export order, quarantine."""

import csv
import os

import pytest

from shoplens.plans import jobs, marts
from shoplens.plans.mart_store import read_mart
from shoplens.plans.inputs import raw_feed_paths


def test_exports_are_ordered(spark, scratch, data_root):
    folder = os.path.join(data_root, "odd")
    jobs.prepare_clean_events(spark, raw_feed_paths(folder), f"{scratch}/store")
    jobs.build_marts(spark, f"{scratch}/store", f"{scratch}/marts")
    manifest = {r.table_name: (r.file_name, r.rows)
                for r in jobs.export_dashboard_datasets(spark, f"{scratch}/marts", f"{scratch}/out").collect()}
    assert set(manifest) == set(jobs.EXPORTED_MARTS)
    for name in jobs.EXPORTED_MARTS:
        with open(f"{scratch}/out/{name}.csv") as f:
            rows = list(csv.DictReader(f))
        assert manifest[name] == (f"{name}.csv", len(rows))
        want = read_mart(spark, f"{scratch}/marts", name)
        keys = [c for c, _ in marts.MART_SORT[name]]
        expected = [tuple(str(r[k]) if r[k] is not None else "" for k in keys)
                    for r in marts.ordered_mart(want, name).collect()]
        got = [tuple(r[k] for k in keys) for r in rows]

        def norm(t):
            return tuple(f"{float(x):.2f}" if _is_number(x) else x for x in t)

        assert [norm(t) for t in got] == [norm(t) for t in expected], name


def _is_number(x: str) -> bool:
    try:
        float(x)
        return True
    except ValueError:
        return False


def test_quarantine_keeps_rejected_rows_with_reasons(spark, scratch, data_root):
    folder = os.path.join(data_root, "odd")
    feeds = {"shop_events": os.path.join(folder, "shop_events.parquet"),
             "event_redelivery": os.path.join(folder, "event_redelivery.parquet")}
    summary = {(r.source, r.reason): r.rejected_rows
               for r in jobs.rejected_event_summary(spark, feeds, f"{scratch}/quarantine").collect()}
    quarantine = spark.read.parquet(f"{scratch}/quarantine")
    assert {"source", "reason", "event_time", "user_id"} <= set(quarantine.columns)
    counted = {(r.source, r.reason): r["count"] for r in quarantine.groupBy("source", "reason").count().collect()}
    assert counted == summary and sum(summary.values()) > 0
