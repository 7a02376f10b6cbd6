"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import gc
from collections.abc import Iterable

from pyspark.sql import DataFrame

from shoplens.session import run_folder
from shoplens.sources.files import remove_own_staging


class Staging:
    """Tables that one run writes, so that later steps read them instead of computing them again.

    They lie in the shared folder, so a lost executor costs only its running
    tasks.  ``drop`` removes a table of this run that nothing reads any more.
    """

    def __init__(self, df: DataFrame, job: str) -> None:
        self.spark = df.sparkSession
        self.folder = run_folder(self.spark, job)
        self._saved: list[tuple[DataFrame, str]] = []

    def save(self, df: DataFrame, name: str) -> DataFrame:
        return self.save_parts([df], name)

    def save_parts(self, parts: Iterable[DataFrame], name: str) -> DataFrame:
        """One table from parts of the same columns, written one after the other.

        The shuffle files of a part are freed before the next one begins.
        """
        path = f"{self.folder}/{len(self._saved)}-{name}"
        for number, df in enumerate(parts):
            if number:
                self.free_shuffles()
            df.write.mode("append").option("compression", "zstd").parquet(path)
        saved = self.spark.read.schema(df.schema).parquet(path)
        self._saved.append((saved, path))
        return saved

    def drop(self, saved: DataFrame) -> None:
        path = next(path for table, path in self._saved if table is saved)
        remove_own_staging(self.spark, path)

    def free_shuffles(self) -> None:
        """Let Spark delete the shuffle files of steps that are saved.

        Spark does so once the driver has collected their plans as garbage,
        which a driver with memory to spare may put off for longer than the
        executors' disks last.
        """
        gc.collect()
        self.spark.sparkContext._jvm.System.gc()
