"""Where a data folder keeps its tables, and the clean events derived from them.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``
(a single file or a directory of part files):

* ``shop_events``: the main raw event feed;
* ``event_redelivery``: a second raw feed with another column order, no
  brand and an extra column;
* ``clean_event_archive``: an earlier load of cleaned events;
* ``segment_groups``: named sets of brands or price bands.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators.clean import clean_events
from shoplens.sources.raw import read_raw_events

SHOP_EVENTS = "shop_events"
EVENT_REDELIVERY = "event_redelivery"
CLEAN_EVENT_ARCHIVE = "clean_event_archive"
SEGMENT_GROUPS = "segment_groups"
RAW_FEEDS = (SHOP_EVENTS, EVENT_REDELIVERY)


def table_path(data_dir: str, table: str) -> str:
    """Path of a table in a data folder."""
    return os.path.join(data_dir, f"{table}.parquet")


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table of a data folder."""
    return spark.read.parquet(table_path(data_dir, table))


def raw_feed_paths(data_dir: str, feeds: tuple[str, ...] = RAW_FEEDS) -> list[str]:
    """Paths of the raw event feeds of a data folder."""
    return [table_path(data_dir, f) for f in feeds]


def raw_events(spark: SparkSession, data_dir: str, feeds: tuple[str, ...] = RAW_FEEDS) -> DataFrame:
    """The raw feeds aligned by column name and tagged with their file."""
    return read_raw_events(spark, raw_feed_paths(data_dir, feeds))


def clean_events_of(spark: SparkSession, data_dir: str, feeds: tuple[str, ...] = RAW_FEEDS) -> DataFrame:
    """Clean events of the raw feeds of a data folder, computed lazily."""
    return clean_events(raw_events(spark, data_dir, feeds))
