"""Builders of small raw and clean event rows for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shoplens.schema import CLEAN_EVENT_SCHEMA

RAW_SCHEMA = (
    "event_time string, event_type string, product_id bigint, category_id bigint, category_code string, "
    "brand string, price double, user_id bigint, user_session string"
)


def raw_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Raw feed rows in the main feed's column order, tagged with a source file name."""
    from pyspark.sql import functions as F

    return spark.createDataFrame(rows, RAW_SCHEMA).withColumn("source_file", F.lit("test.csv"))


def clean_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Clean events from dicts; missing fields get defaults that keep the row valid."""
    full = []
    for r in rows:
        ts = r.get("event_ts", dt.datetime(2019, 10, 1, 0, 0, 0))
        full.append((
            ts,
            ts.date(),
            ts.strftime("%Y-%m"),
            ts.strftime("%Y-%m-%d"),
            ts.hour,
            r.get("event_type", "view"),
            r.get("product_id", 1),
            r.get("category_id", 1),
            r.get("category_code", "electronics.smartphone"),
            r.get("brand", "acme"),
            r.get("price", 10.0),
            r.get("user_id", 1),
            r.get("user_session", "s1"),
            "test.csv",
        ))
    return spark.createDataFrame(full, CLEAN_EVENT_SCHEMA)


def at(month: int, day: int, second: int = 0, hour: int = 12) -> dt.datetime:
    """A time in 2019, ``second`` seconds after ``hour``:00."""
    return dt.datetime(2019, month, day, hour, 0, 0) + dt.timedelta(seconds=second)
