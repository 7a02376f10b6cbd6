"""Stored marts that are brought up to date month by month.

The six performance marts are stored in one folder for each mart and month,
and the five comparison marts in one folder each.  A version (see
``shoplens.sources.versions``) names the folders that count, so readers see
all marts before an update or all after it.  It also names the folders of the
clean store that each month was built from: a month is rebuilt if these have
changed, and its marts are kept as they are if not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.funnel import split_segmentation
from shoplens.plans import marts
from shoplens.schema import CLEAN_EVENT_SCHEMA
from shoplens.session import small_tasks
from shoplens.sources import files
from shoplens.sources.store import read_clean_events
from shoplens.sources.versions import Version, current_version, month_of, run_tag, switch


def _mart_of(part: str) -> str:
    """The mart of a folder ``build=<tag>/mart=<name>`` or ``build=<tag>/mart=<name>/month=<month>``."""
    return part.split("/")[1].removeprefix("mart=")


def _read_parts(spark: SparkSession, marts_path: str, parts: list[str], name: str) -> DataFrame:
    paths = [f"{marts_path}/{part}" for part in parts if _mart_of(part) == name]
    if name not in marts.PERFORMANCE_MARTS:
        return spark.read.parquet(*paths)
    if paths:
        stored = spark.read.parquet(*paths)
    else:
        stored = marts.performance_by_segment(spark.createDataFrame([], CLEAN_EVENT_SCHEMA))
    _, dims, event_rates = marts.segmentations()[name]
    return split_segmentation(stored, name, list(dims), event_rates=event_rates)


def read_mart(spark: SparkSession, marts_path: str, name: str) -> DataFrame:
    """A stored mart as its last complete update left it."""
    version = current_version(spark, marts_path)
    if not version.number:
        raise FileNotFoundError(f"{marts_path} holds no complete marts")
    return _read_parts(spark, marts_path, version.parts, name)


def _write_months(spark: SparkSession, events: DataFrame, marts_path: str, build: str) -> list[str]:
    """Write the performance marts of ``events``; return a folder for each mart and month."""
    combined = marts.performance_by_segment(events)
    tagged = combined.withColumns({"mart": F.col("segmentation"), "month": F.col("event_month")})
    with small_tasks(spark):
        tagged.write.partitionBy("mart", "month").option("compression", "zstd").parquet(f"{marts_path}/{build}")
    return [
        f"{build}/{files.base_name(mart)}/{files.base_name(month)}"
        for mart in files.list_children(spark, f"{marts_path}/{build}", True)
        for month in files.list_children(spark, mart, True)
    ]


def update_marts(spark: SparkSession, store_path: str, marts_path: str, rebuild: bool = False) -> list[str]:
    """Bring the marts up to date with the clean store and return the months that were rebuilt.

    Only months whose stored events have changed are read, or all months with
    ``rebuild``.  Comparisons are renewed if one of their two months is.  If
    the job stops at any step, readers keep the marts they had.
    """
    old, events = current_version(spark, marts_path), current_version(spark, store_path).by_month()
    changed = sorted(m for m in {*events, *old.sources} if rebuild or events.get(m) != old.sources.get(m))
    if old.number and not changed:
        return []
    build = f"build=r{run_tag()}"
    touched = read_clean_events(spark, store_path).filter(F.col("event_month").isin(changed))
    kept = [p for p in old.parts if _mart_of(p) in marts.PERFORMANCE_MARTS and month_of(p) not in changed]
    parts = kept + _write_months(spark, touched, marts_path, build)
    if old.number and not {marts.PERIODS.base, marts.PERIODS.current} & set(changed):
        parts += [p for p in old.parts if _mart_of(p) in marts.DIAGNOSTICS_MARTS]
    else:
        for name, (source, compare) in marts.DIAGNOSTICS_MARTS.items():
            part = f"{build}/mart={name}"
            compare(_read_parts(spark, marts_path, parts, source)).write.option("compression", "zstd").parquet(f"{marts_path}/{part}")
            parts.append(part)
    switch(spark, marts_path, Version(old.number + 1, parts, sources=events))
    return changed


def monthly_totals(spark: SparkSession, marts_path: str) -> DataFrame:
    """Rows, events and revenue of each performance mart and month, from the stored marts."""
    parts = [p for p in current_version(spark, marts_path).parts if _mart_of(p) in marts.PERFORMANCE_MARTS]
    if parts:
        stored = spark.read.parquet(*(f"{marts_path}/{part}" for part in parts))
    else:
        stored = marts.performance_by_segment(spark.createDataFrame([], CLEAN_EVENT_SCHEMA))
    return stored.groupBy(F.col("segmentation").alias("mart_name"), "event_month").agg(
        F.count("*").alias("rows"),
        F.sum("total_events").alias("total_events"),
        F.sum(F.col("purchase_revenue").cast("decimal(20,2)")).cast("double").alias("purchase_revenue"),
    )
