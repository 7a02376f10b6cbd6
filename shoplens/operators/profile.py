"""Data-quality profiles of raw feeds and of the clean store.

Profiles are single aggregations over the whole input (never a sample) whose
one-row results are reshaped with ``unpivot``; column metadata such as type
names comes from the DataFrame schema.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.numeric import exact_mean, exact_money, pct
from shoplens.operators.estimates import estimated_distinct

# Fields whose cardinality and frequent values are worth profiling, when a
# feed has them.
CANDIDATE_FIELDS = (
    "event_type",
    "event_name",
    "user_id",
    "user_session",
    "product_id",
    "category_id",
    "category_code",
    "brand",
)
# Optional columns of the clean store whose missing share is reported.
OPTIONAL_CLEAN_COLUMNS = ("category_code", "brand", "user_session", "event_ts")


def event_type_distribution(events: DataFrame) -> DataFrame:
    """Events per month and type with each type's share of its month.

    The month total is a window over the small per-(month, type) aggregate,
    partitioned by month.
    """
    counts = events.groupBy("event_month", "event_type").agg(F.count(F.lit(1)).alias("event_count"))
    month_total = F.sum("event_count").over(Window.partitionBy("event_month"))
    return counts.select(
        "event_month", "event_type", "event_count", pct("event_count", month_total).alias("pct_within_month")
    ).orderBy("event_month", F.desc("event_count"), "event_type")


def dataset_overview(events: DataFrame, approximate: bool = False) -> DataFrame:
    """Row count, time range and distinct users, sessions, products, categories and brands.

    With ``approximate`` the distinct counts are HyperLogLog estimates
    (``estimates.estimated_distinct``); they need one pass and shuffle only
    sketches, not the values themselves.
    """
    def distinct(c: str) -> Column:
        return estimated_distinct(F.col(c)) if approximate else F.count_distinct(c)

    return events.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.min("event_ts").alias("min_event_ts"),
        F.max("event_ts").alias("max_event_ts"),
        distinct("user_id").alias("unique_users"),
        distinct("user_session").alias("unique_sessions"),
        distinct("product_id").alias("unique_products"),
        distinct("category_id").alias("unique_categories"),
        distinct("brand").alias("unique_brands"),
    )


def missingness_summary(events: DataFrame, columns: Sequence[str] = OPTIONAL_CLEAN_COLUMNS) -> DataFrame:
    """NULL count and share of each listed column, in the listed order."""
    counts = events.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in columns],
    )
    long = counts.unpivot(["_rows"], list(columns), "column_name", "missing_rows")
    position = F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("column_name"))
    return long.select(
        "column_name",
        F.col("missing_rows").cast("bigint").alias("missing_rows"),
        F.coalesce(pct("missing_rows", "_rows"), F.lit(0.0)).alias("missing_pct"),
    ).orderBy(position)


def purchase_summary(events: DataFrame) -> DataFrame:
    """Purchases, revenue and mean price per month; NULL money when no priced purchase."""
    is_p = F.col("event_type") == "purchase"
    agg = events.groupBy("event_month").agg(
        F.count_if(is_p).alias("purchase_events"),
        F.sum(F.when(is_p, exact_money("price"))).alias("_revenue"),
        F.count(F.when(is_p, F.col("price"))).alias("_priced"),
    )
    return agg.select(
        "event_month",
        "purchase_events",
        F.round("_revenue", 2).cast("double").alias("purchase_revenue"),
        exact_mean("_revenue", "_priced").alias("avg_purchase_price"),
    ).orderBy("event_month")


def null_timestamp_check(events: DataFrame) -> DataFrame:
    """Count of NULL event times and whether the check passed (none)."""
    return events.agg(F.count_if(F.col("event_ts").isNull()).alias("null_event_ts")).select(
        "null_event_ts", (F.col("null_event_ts") == 0).alias("passed")
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Type, filled and missing counts and missing share of every column."""
    names = df.columns
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(c) for c in names])
    long = counts.unpivot(["_rows"], names, "column_name", "non_null_count")
    type_of = F.create_map(*[x for n in names for x in (F.lit(n), F.lit(types[n]))])
    position = F.array_position(F.array(*[F.lit(c) for c in names]), F.col("column_name"))
    missing = F.col("_rows") - F.col("non_null_count")
    return long.select(
        "column_name",
        type_of[F.col("column_name")].alias("data_type"),
        F.col("non_null_count").cast("bigint").alias("non_null_count"),
        missing.cast("bigint").alias("missing_count"),
        F.coalesce(pct(missing, "_rows"), F.lit(0.0)).alias("missing_pct"),
    ).orderBy(position)


def source_profile(df: DataFrame, source: str) -> DataFrame:
    """Per column of a raw feed: type, filled/missing counts, missing share, exact distinct values."""
    names = df.columns
    distinct = df.agg(*[F.count_distinct(F.col(c)).alias(c) for c in names])
    distinct_long = distinct.unpivot([], names, "column_name", "distinct_values")
    prof = column_profile(df)
    return prof.join(distinct_long, "column_name").select(
        F.lit(source).alias("source"),
        "column_name",
        "data_type",
        "non_null_count",
        "missing_count",
        "missing_pct",
        F.col("distinct_values").cast("bigint").alias("distinct_values"),
    )


def field_cardinality(df: DataFrame, source: str, candidates: Sequence[str] = CANDIDATE_FIELDS) -> DataFrame:
    """Exact distinct non-null values of each candidate field the feed has."""
    fields = [c for c in candidates if c in df.columns]
    agg = df.agg(*[F.count_distinct(F.col(c)).alias(c) for c in fields])
    return agg.unpivot([], fields, "column_name", "distinct_values").select(
        F.lit(source).alias("source"), "column_name", F.col("distinct_values").cast("bigint").alias("distinct_values")
    )


def top_values(
    df: DataFrame,
    source: str,
    candidates: Sequence[str] = CANDIDATE_FIELDS,
    k: int = 10,
    max_distinct: int = 20,
    buckets: int = 1024,
) -> DataFrame:
    """The ``k`` most frequent values of each profiled field, NULL included.

    Text fields are always profiled; other fields only when they have at most
    ``max_distinct`` distinct non-null values.  Non-text fields are first
    screened with distinct-count sketches (``_few_valued``), so a field with
    millions of ids is never counted value by value; the survivors are then
    checked exactly on the same per-(field, value) counts.  Values are
    counted in one shuffle.  The top ``k`` per field is taken in two
    steps so that no task has to sort all values of a high-cardinality field:
    first within each (field, hash bucket of the value), then among the
    ``k * buckets`` survivors of each field.  The global top ``k`` is always
    among the survivors, so the result is exact.
    """
    present = [c for c in candidates if c in df.columns]
    if not present:
        raise ValueError("no field to profile")
    text = [c for c, t in df.dtypes if c in present and t == "string"]
    fields = text + _few_valued(df, [c for c in present if c not in text], max_distinct)
    long = df.select(*[F.col(c).cast("string").alias(c) for c in fields]).unpivot(
        [], fields, "column_name", "value"
    )
    all_counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))
    # Exact check of the screened non-text fields: distinct non-null values
    # per field = its non-null (field, value) groups.
    eligible = (
        all_counts.groupBy("column_name")
        .agg(F.count("value").alias("_distinct"))
        .filter(F.col("column_name").isin(text) | (F.col("_distinct") <= max_distinct))
        .select("column_name")
    )
    # A row per field: broadcast, or the join would bring all values of a field into one task.
    counts = all_counts.join(F.broadcast(eligible), "column_name")
    order = [F.desc("row_count"), F.col("value").asc_nulls_first()]
    bucket = F.pmod(F.xxhash64("value"), F.lit(buckets))
    local = counts.withColumn("_b", bucket).withColumn(
        "_r", F.row_number().over(Window.partitionBy("column_name", "_b").orderBy(*order))
    ).filter(F.col("_r") <= k)
    ranked = local.withColumn("value_rank", F.row_number().over(Window.partitionBy("column_name").orderBy(*order)))
    return ranked.filter(F.col("value_rank") <= k).select(
        F.lit(source).alias("source"), "column_name", F.col("value_rank").cast("int"), "value", "row_count"
    )


def _few_valued(df: DataFrame, fields: list[str], max_distinct: int) -> list[str]:
    """Fields that may have at most ``max_distinct`` distinct values.

    One pass of HyperLogLog sketches, which shuffles only sketches.  While a
    sketch holds few values it keeps them as exact hash coupons, so its
    estimate never exceeds the true number of distinct values there; a field
    estimated above five times the limit certainly exceeds it.  The result
    is a one-row aggregate read on the driver.
    """
    if not fields:
        return []
    estimates = df.agg(*[estimated_distinct(F.col(c)).alias(c) for c in fields]).first()
    return [c for c in fields if estimates[c] <= 5 * max_distinct]


def sample_rows(df: DataFrame, n: int = 5) -> DataFrame:
    """``n`` rows chosen repeatably: the first ``n`` in the order of all columns.

    A top-``n`` over all columns is distributed (each task keeps ``n`` rows)
    and returns the same rows on every run over the same input.
    """
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in df.columns]).limit(n)
