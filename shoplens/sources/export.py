"""CSV exports for dashboards.

Each export is one CSV file with a header, its rows in a stated order.
Doubles are written through a fixed-point decimal so that no value appears in
exponent form (``229957502.27``, not ``2.2995750227E8``); NULL is an empty
field.  Exports are small (one row per segment), so a single task sorts and
writes each file; the file is written in a staging folder and renamed to
``<name>.csv`` when complete.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.sources import files


def plain_numbers(df: DataFrame, scale: int = 2) -> DataFrame:
    """Doubles rendered as fixed-point decimals with ``scale`` places."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = c.cast(f"decimal(38,{scale})")
        cols.append(c.alias(f.name))
    return df.select(*cols)


def export_csv(spark: SparkSession, df: DataFrame, folder: str, name: str, order: list[Column]) -> str:
    """Write ``df`` sorted by ``order`` as ``<folder>/<name>.csv``; return the file path."""
    staging = f"{folder}/_staging-{name}-{uuid.uuid4().hex[:12]}"
    (
        plain_numbers(df)
        .repartition(1)
        .sortWithinPartitions(*order)
        .write.option("header", True)
        .options(emptyValue='""', escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        .mode("errorifexists")
        .csv(staging)
    )
    parts = [p for p in files.list_children(spark, staging, False) if files.base_name(p).endswith(".csv")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one CSV part in {staging}, found {len(parts)}")
    target = f"{folder}/{name}.csv"
    if files.exists(spark, target):
        files.rename(spark, target, f"{target}.replaced-{uuid.uuid4().hex[:12]}")
    files.rename(spark, parts[0], target)
    files.remove_own_staging(spark, staging)
    return target


def csv_row_count(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """One row: the table name, the file's base name and its rows (header excluded; a value may hold line breaks)."""
    return (
        spark.read.options(header=True, multiLine=True, escape='"').csv(path)
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
        .select(F.lit(table_name).alias("table_name"), F.lit(files.base_name(path)).alias("file_name"), "rows")
    )
