"""Cleaning raw events into the 14-column clean layout.

Rules, applied in one narrow projection (no shuffle):

* ``event_time``: a trailing `` UTC`` is dropped, ``/`` counts as ``-`` and
  the rest must be a calendar-valid ``YYYY-MM-DD HH:MM:SS``; otherwise the row
  is dropped.  Date, month, day and hour derive from the parsed time.
* rows with a NULL ``event_type``, ``user_id`` or ``product_id`` are dropped.
* text is trimmed of Unicode space separators (not tabs); ``event_type`` and
  ``brand`` are lower-cased; blank ``category_code``, ``brand`` and
  ``user_session`` become NULL; ``event_type`` may stay ``''``.
* ids and prices pass through; prices are not validated and repeated rows
  are kept.  Text ids (CSV input) are cast strictly, so a malformed id or
  price fails the job rather than silently vanishing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.numeric import pct
from shoplens.functions.text import blank_to_null, unicode_trim
from shoplens.functions.time import calendar_fields, parse_event_time
from shoplens.schema import CLEAN_COLUMNS, RAW_EVENT_FIELDS

# Reasons a raw row is rejected, in the order they are tested.
REJECT_REASONS = (
    "bad_event_time",
    "missing_event_type",
    "missing_user_id",
    "missing_product_id",
)


def _typed(name: str) -> Column:
    """A raw field cast to its target type (strict in ANSI mode)."""
    return F.col(name).cast(RAW_EVENT_FIELDS[name])


def reject_reason(raw: DataFrame) -> Column:
    """The first failed validity rule of a raw row, or NULL if it is kept."""
    ts = parse_event_time("event_time")
    return (
        F.when(ts.isNull(), F.lit(REJECT_REASONS[0]))
        .when(F.col("event_type").isNull(), F.lit(REJECT_REASONS[1]))
        .when(_typed("user_id").isNull(), F.lit(REJECT_REASONS[2]))
        .when(_typed("product_id").isNull(), F.lit(REJECT_REASONS[3]))
    )


def clean_events(raw: DataFrame) -> DataFrame:
    """Validate and normalize aligned raw events into the clean layout.

    ``raw`` holds the raw event fields by name plus ``source_file``.
    """
    ts = parse_event_time("event_time")
    valid = (
        F.col("event_ts").isNotNull()
        & F.col("event_type").isNotNull()
        & F.col("user_id").isNotNull()
        & F.col("product_id").isNotNull()
    )
    typed = raw.select(
        ts.alias("event_ts"),
        F.col("event_type"),
        _typed("product_id").alias("product_id"),
        _typed("category_id").alias("category_id"),
        F.col("category_code"),
        F.col("brand"),
        _typed("price").alias("price"),
        _typed("user_id").alias("user_id"),
        F.col("user_session"),
        F.col("source_file"),
    ).filter(valid)
    cal = calendar_fields("event_ts")
    return typed.select(
        "event_ts",
        cal["event_date"].alias("event_date"),
        cal["event_month"].alias("event_month"),
        cal["event_day"].alias("event_day"),
        cal["event_hour"].alias("event_hour"),
        F.lower(unicode_trim("event_type")).alias("event_type"),
        "product_id",
        "category_id",
        blank_to_null(unicode_trim("category_code")).alias("category_code"),
        blank_to_null(F.lower(unicode_trim("brand"))).alias("brand"),
        "price",
        "user_id",
        blank_to_null(unicode_trim("user_session")).alias("user_session"),
        F.col("source_file").cast("string").alias("source_file"),
    ).select(*CLEAN_COLUMNS)


def rejected_events(raw: DataFrame) -> DataFrame:
    """Raw rows that cleaning drops, with the first rule each one fails."""
    return raw.withColumn("reason", reject_reason(raw)).filter(F.col("reason").isNotNull())


def summarize_rejections(rejected: DataFrame, raw_counts: DataFrame) -> DataFrame:
    """Rejected rows per source and reason, with their share of the source's rows.

    ``rejected`` has ``source`` and ``reason``; ``raw_counts`` has ``source``
    and ``raw_rows``.
    """
    per_reason = rejected.groupBy("source", "reason").agg(F.count(F.lit(1)).alias("rejected_rows"))
    return per_reason.join(raw_counts, "source").select(
        "source",
        "reason",
        "rejected_rows",
        pct("rejected_rows", "raw_rows").alias("share_pct"),
    )


def merge_delivery(store: DataFrame, delivered: DataFrame, delivered_months: list[str]) -> DataFrame:
    """The clean store after a delivery: stored rows of other months plus every delivered row.

    Stored rows of the delivered months are replaced (all of them, even rows
    the delivery does not repeat); delivered rows of other months (late or
    early strays) join their month beside the stored rows.  Nothing is
    deduplicated.
    """
    kept = store.filter(~F.col("event_month").isin(*delivered_months))
    return kept.select(*CLEAN_COLUMNS).unionByName(delivered.select(*CLEAN_COLUMNS))
