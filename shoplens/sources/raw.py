"""Raw event feeds.

A delivery is one or more files (CSV with a header, or Parquet) whose columns
may come in any order, may be missing or may include extras.  Feeds are read
per file format and aligned by column name; every row is tagged with the base
name of the file it came from.
"""

from __future__ import annotations

import csv
import io
import os
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.schema import RAW_EVENT_FIELDS
from shoplens.sources import files

SUPPORTED_FORMATS = {".csv": "csv", ".parquet": "parquet"}
# Quotes within a value are doubled, and a quoted value may span lines.
CSV_OPTIONS = {"header": True, "escape": '"', "multiLine": True}
#: Bytes at the start of a CSV file that hold its header.
HEADER_BYTES = 1 << 16


def file_format(path: str, spark: SparkSession | None = None) -> str:
    """The reader format for a path, chosen by suffix; other suffixes are refused.

    A directory without a suffix takes the suffix of the files inside it.
    """
    suffix = os.path.splitext(path.rstrip("/"))[1].lower()
    if not suffix and spark is not None and files.is_directory(spark, path):
        inner = {os.path.splitext(f)[1].lower() for f in files.list_children(spark, path, False)}
        inner.discard(".crc")
        if len(inner) == 1:
            suffix = inner.pop()
    if suffix not in SUPPORTED_FORMATS:
        raise ValueError(f"unsupported input file type {suffix!r} for {path}; expected CSV or Parquet")
    return SUPPORTED_FORMATS[suffix]


def _files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """The CSV files of a folder, grouped by their header.

    Only the start of each file is read, of many files at a time and without a
    Spark job.  Empty files are left out.
    """
    def header(file: str) -> tuple[str, ...]:
        start = files.read_start(spark, file, HEADER_BYTES).decode("utf-8-sig", "replace")
        return tuple(next(csv.reader(io.StringIO(start)), ()))

    found = files.list_children(spark, path, False)
    by_header: dict[tuple[str, ...], list[str]] = {}
    with ThreadPoolExecutor(16) as readers:
        for file, columns in zip(found, readers.map(header, found)):
            by_header.setdefault(columns, []).append(file)
    by_header.pop((), None)
    if not by_header:
        raise FileNotFoundError(f"{path} holds no CSV file")
    return list(by_header.values())


def _alike(spark: SparkSession, path: str, rows_are_lines: bool) -> list[DataFrame]:
    """The files of a feed, one DataFrame for those with the same header."""
    if file_format(path, spark) == "parquet":
        return [spark.read.option("mergeSchema", True).parquet(path)]
    groups = _files_by_header(spark, path) if files.is_directory(spark, path) else [path]
    reader = spark.read.options(**CSV_OPTIONS | {"multiLine": not rows_are_lines})
    return [reader.csv(group) for group in groups]


def read_feed(spark: SparkSession, path: str, rows_are_lines: bool = False) -> DataFrame:
    """Read one raw feed (a file or a directory of part files) as delivered.

    CSV is read with a header and every column as text (no schema inference:
    it costs a pass and guesses types); Parquet keeps its stored types.  Files
    of one folder may differ in the order and number of their columns: they
    are aligned by name, and a column that a file lacks is NULL for its rows.

    Values may hold line breaks (read as LF where rows end in CR LF), so each
    CSV file is read by one task.  Large
    files whose rows are known to be single lines are split between tasks with
    ``rows_are_lines``.
    """
    return union_by_name(_alike(spark, path, rows_are_lines))


def with_source_file(df: DataFrame, column: str = "source_file") -> DataFrame:
    """Tag every row with the base name of the file it was read from."""
    return df.withColumn(column, F.col("_metadata.file_name"))


def align_raw_fields(df: DataFrame) -> DataFrame:
    """Select the raw event fields by name, NULL for those the feed lacks.

    Columns outside the raw event fields (other than ``source_file``) are
    dropped.  Types are left as delivered; cleaning casts them.
    """
    present = set(df.columns)
    cols: list[Column] = []
    for name, dtype in RAW_EVENT_FIELDS.items():
        cols.append(F.col(name) if name in present else F.lit(None).cast(dtype).alias(name))
    if "source_file" in present:
        cols.append(F.col("source_file"))
    return df.select(*cols)


def read_raw_events(spark: SparkSession, paths: Sequence[str] | str, spread_over: int | None = None,
                    rows_are_lines: bool = False) -> DataFrame:
    """Read every raw feed, tag rows with their file and union them by column name.

    ``spread_over`` deals the rows to so many tasks (see ``spread``); by
    default they are read split by split.  ``rows_are_lines`` is that of
    ``read_feed``.
    """
    if isinstance(paths, str):
        paths = [paths]
    if not paths:
        raise FileNotFoundError("no raw event files were given")
    frames = [align_raw_fields(with_source_file(df)) for p in paths for df in _alike(spark, p, rows_are_lines)]
    events = union_by_name(frames)
    return events if spread_over is None else spread(events, spread_over)


def spread(df: DataFrame, partitions: int) -> DataFrame:
    """Spread rows over ``partitions`` tasks by their position in the input.

    Worth its shuffle for a delivery of a few large files that cannot be
    split.  Even a block of repeated rows or a hot user is spread evenly, and
    a lost executor's share is read again identically.
    """
    return df.repartition(partitions, F.xxhash64(F.monotonically_increasing_id()))


def union_by_name(frames: Iterable[DataFrame]) -> DataFrame:
    """Union-all of DataFrames aligned by column name; absent columns become NULL."""
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def read_sample(spark: SparkSession, path: str, rows: int = 5000) -> DataFrame:
    """The first ``rows`` rows of a raw CSV or Parquet file, as delivered.

    They are taken from the first splits alone and keep their stored order,
    also when the sample is written.  At most ``rows`` rows pass through the
    driver.
    """
    if rows < 0:
        raise ValueError("rows must be non-negative")
    feed = read_feed(spark, path)
    return spark.createDataFrame(feed.take(rows), feed.schema)


def source_inventory(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """One row per input file: base name, size in bytes and row count.

    Sizes come from the file listing (``binaryFile`` metadata, content not
    read) so that a file without rows is listed with 0; row counts come from
    each file's own scan, grouped by ``_metadata.file_name``.
    """
    listed, counted = [], []
    for p in paths:
        file_format(p, spark)
        listed.append(spark.read.format("binaryFile").load(p).select(F.col("_metadata.file_path").alias("file_path"), F.col("length").alias("size_bytes")))
        groups = files.list_children(spark, p, False) if files.is_directory(spark, p) else [p]
        reader = spark.read.format(file_format(p, spark)).options(**CSV_OPTIONS)
        counted.append(reader.load(groups).groupBy(F.col("_metadata.file_path").alias("file_path")).agg(F.count(F.lit(1)).alias("rows")))
    found = union_by_name(listed).join(union_by_name(counted), "file_path", "left")
    return found.select(
        F.element_at(F.split("file_path", "/"), -1).alias("file_name"),
        F.col("size_bytes").cast("bigint").alias("size_bytes"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
    )
