"""Jobs that store data: the clean store, a monthly refresh, the marts and exports.

Each job takes explicit input and output paths and returns a DataFrame over
what it stored, so callers can inspect or count the result lazily.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import products, profile
from shoplens.operators.clean import clean_events, rejected_events, summarize_rejections
from shoplens.operators.stage import stage_events
from shoplens.operators.compare import Periods
from shoplens.plans import marts, reports
from shoplens.plans.mart_store import monthly_totals, read_mart, update_marts
from shoplens.session import materialized
from shoplens.sources import export, store
from shoplens.sources.raw import file_format, read_raw_events
from shoplens.sources.store import read_clean_events, write_clean_events, write_table


class TimestampCheckFailed(RuntimeError):
    """Some clean events have no event time."""


def prepare_clean_events(spark: SparkSession, raw_paths: list[str], store_path: str,
                         overwrite: bool = False) -> DataFrame:
    """Read, align, clean and store raw feeds as the month-partitioned clean store."""
    write_clean_events(spark, clean_events(read_raw_events(spark, raw_paths)), store_path, overwrite)
    return read_clean_events(spark, store_path)


def fill_missing_attributes(spark: SparkSession, store_path: str, filled_path: str) -> DataFrame:
    """Store the clean events with missing product attributes filled, by month; the clean store stays as it is."""
    filled = products.with_filled_attributes(read_clean_events(spark, store_path))
    write_table(spark, filled, filled_path, partition_by=("event_month",))
    return spark.read.schema(filled.schema).parquet(filled_path).select(*filled.columns)


def refresh_clean_months(spark: SparkSession, raw_paths: list[str], store_path: str,
                         delivered_months: list[str]) -> DataFrame:
    """Merge a raw delivery into an existing clean store, replacing the delivered months."""
    delivered = clean_events(read_raw_events(spark, raw_paths))
    store.refresh_months(spark, store_path, delivered, delivered_months, store.delivery_id(spark, raw_paths, delivered_months))
    return read_clean_events(spark, store_path)


def clean_csv_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Clean events of all CSV files in a folder, whatever the order and number of their columns."""
    if file_format(folder, spark) != "csv":
        raise ValueError(f"{folder} holds no CSV files")
    return clean_events(read_raw_events(spark, folder))


def build_marts(spark: SparkSession, store_path: str, marts_path: str) -> DataFrame:
    """Build and store the eleven marts from the clean store; return each mart's row count.

    The six performance marts come from a single scan of the clean store; each
    comparison mart reads the stored performance mart it compares.  Earlier
    marts are replaced all at once, when the new ones are complete.
    """
    update_marts(spark, store_path, marts_path, rebuild=True)
    return mart_row_counts(spark, marts_path)


def refresh_marts(spark: SparkSession, store_path: str, marts_path: str) -> DataFrame:
    """Rebuild the stored marts of the months whose events have changed.

    Returns rows, events and revenue per performance mart and month, and
    whether this run rebuilt the month.
    """
    changed = update_marts(spark, store_path, marts_path)
    return monthly_totals(spark, marts_path).withColumn("refreshed", F.col("event_month").isin(changed))


def rank_stored_marts(spark: SparkSession, marts_path: str, base_month: str, current_month: str) -> DataFrame:
    """All rankings of two stored months, from the stored marts alone."""
    periods = Periods(base_month, current_month, "base_", "current_")
    comparisons = {}
    for level, name in reports.COMPARISON_OF_LEVEL.items():
        source, compare = marts.DIAGNOSTICS_MARTS[name]
        comparisons[level] = materialized(compare(read_mart(spark, marts_path, source), periods))
    return reports.all_rankings(comparisons, periods)


def register_staging_view(clean: DataFrame, name: str = "stg_events") -> DataFrame:
    """Stage clean events (category levels added) and expose them to SQL as ``name``."""
    staged = stage_events(clean)
    staged.createOrReplaceTempView(name)
    return staged


def mart_row_counts(spark: SparkSession, marts_path: str) -> DataFrame:
    """One row per stored mart: its name and row count."""
    parts = [
        read_mart(spark, marts_path, name)
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
        .select(F.lit(name).alias("mart_name"), "rows")
        for name in marts.MART_ORDER
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# The seven marts exported for dashboards.
EXPORTED_MARTS = [
    "monthly_kpis",
    "monthly_category_performance",
    "category_mom_diagnostics",
    "electronics_subcategory_mom_diagnostics",
    "smartphone_brand_mom_diagnostics",
    "smartphone_price_band_mom_diagnostics",
    "smartphone_brand_price_band_mom_diagnostics",
]


def export_dashboard_datasets(spark: SparkSession, marts_path: str, export_path: str) -> DataFrame:
    """Export the dashboard marts as ordered CSV files; return table, file and row count."""
    counts = []
    for name in EXPORTED_MARTS:
        df = read_mart(spark, marts_path, name)
        path = export.export_csv(spark, df, export_path, name, marts.sort_columns(marts.MART_SORT[name]))
        counts.append(export.csv_row_count(spark, path, name))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def rejected_event_summary(spark: SparkSession, feeds: dict[str, str], quarantine_path: str) -> DataFrame:
    """Quarantine the raw rows that cleaning drops and count them per source and reason.

    ``feeds`` maps a source name to its raw path.  The quarantine table keeps
    every rejected raw row with its source and reason.
    """
    tagged = None
    for source, path in feeds.items():
        part = read_raw_events(spark, [path]).withColumn("source", F.lit(source))
        tagged = part if tagged is None else tagged.unionByName(part)
    write_table(spark, rejected_events(tagged), quarantine_path)
    quarantined = spark.read.parquet(quarantine_path)
    raw_counts = tagged.groupBy("source").agg(F.count(F.lit(1)).alias("raw_rows"))
    return summarize_rejections(quarantined, raw_counts)


def profile_clean_events(spark: SparkSession, store_path: str, report_path: str) -> DataFrame:
    """Profile the clean store in one job and fail when an event lacks a timestamp.

    Stores five profiles under ``report_path`` (overview, event type mix,
    missing values, purchases by month, timestamp check) and returns them
    in one long table of (section, item, value) text rows.
    """
    events = read_clean_events(spark, store_path)
    sections = {
        "dataset_overview": profile.dataset_overview(events),
        "event_type_distribution": profile.event_type_distribution(events),
        "missingness_summary": profile.missingness_summary(events),
        "purchase_summary": profile.purchase_summary(events),
        "null_timestamp_check": profile.null_timestamp_check(events),
    }
    for name, df in sections.items():
        write_table(spark, df, f"{report_path}/{name}")
    check = spark.read.parquet(f"{report_path}/null_timestamp_check").first()
    if check is None or not check["passed"]:
        raise TimestampCheckFailed(f"timestamp check failed: {check['null_event_ts'] if check else 'no result'} "
                                   "clean events have no event time")
    return profile_report(spark, report_path)


def profile_report(spark: SparkSession, report_path: str) -> DataFrame:
    """The stored profiles as (section, item, value) rows."""
    def long(name: str, item, cols: list[str]) -> DataFrame:
        df = spark.read.parquet(f"{report_path}/{name}")
        return df.select(
            F.lit(name).alias("section"),
            item.alias("item"),
            F.explode(F.array(*[F.concat(F.lit(c + "="), F.coalesce(F.col(c).cast("string"), F.lit("NULL")))
                                for c in cols])).alias("value"),
        )

    parts = [
        long("dataset_overview", F.lit("all"), ["total_rows", "min_event_ts", "max_event_ts", "unique_users",
                                                 "unique_sessions", "unique_products", "unique_categories",
                                                 "unique_brands"]),
        long("event_type_distribution", F.concat_ws(" ", "event_month", F.format_string("%s", "event_type")),
             ["event_count", "pct_within_month"]),
        long("missingness_summary", F.col("column_name"), ["missing_rows", "missing_pct"]),
        long("purchase_summary", F.col("event_month"), ["purchase_events", "purchase_revenue", "avg_purchase_price"]),
        long("null_timestamp_check", F.lit("event_ts"), ["null_event_ts", "passed"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
