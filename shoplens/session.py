"""Session settings and the shared work folder."""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on.  Timestamps are zone-less, so the session zone
# only matters for display; adaptive execution coalesces small shuffles and
# splits skewed partitions at run time.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

#: Most bytes of compressed input, read from files or from a shuffle, that one task takes in ``small_tasks``.  Events
#: take about twenty times that while they are sorted or counted.
TASK_BYTES = 16 << 20
#: Shuffle partitions that adaptive execution starts from in ``small_tasks``, as a multiple of the session's own.
FINER_SHUFFLE = 5


def get_session(app_name: str = "shoplens", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Get or create a session with the settings above (``conf`` overrides)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for tables the jobs write.

    It is the folder named in ``spark.checkpoint.dir``.  When that is unset
    on a local session (tests, a laptop) a fresh temporary folder is used and
    set as the checkpoint folder; on a cluster an unset folder is an error,
    because a machine-local folder would not be seen by the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder (for example on HDFS or object storage)")
    root = tempfile.mkdtemp(prefix="shoplens-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def _in_bytes(size: str) -> int:
    """A Spark size setting such as ``64m``, ``64MB`` or ``67108864`` as a number."""
    number, unit = re.fullmatch(r"(\d+)([a-z]*)", size.strip().lower()).groups()
    return int(number) << 10 * " kmgtp".index(unit.removesuffix("b") or " ")


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Bound what one task of the jobs run inside takes in, so that more input makes more tasks, not larger ones.

    Spark's own bounds, 128 MB of a file and 64 MB of a shuffle, let a task
    hold gigabytes of events.  The number of shuffle partitions, fixed
    otherwise, starts high, and adaptive execution merges the small ones.
    Smaller bounds set by the user are kept; all settings are put back at the end.
    """
    sizes = ("spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes")
    start = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    before = {key: spark.conf.get(key, None) for key in (*sizes, start)}
    try:
        for key in sizes:
            spark.conf.set(key, str(min(TASK_BYTES, _in_bytes(spark.conf.get(key)))))
        if before[start] is None:
            spark.conf.set(start, str(FINER_SHUFFLE * int(spark.conf.get("spark.sql.shuffle.partitions"))))
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def materialized(df: DataFrame) -> DataFrame:
    """``df`` computed once and saved to the shared checkpoint folder, lineage cut.

    Used for small results (one row per segment) that several later steps
    read: without it each reader would recompute the whole pipeline from the
    raw events.  A reliable checkpoint survives the loss of executors.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(shared_root(spark), "shoplens", "checkpoints"))
    # A reliable checkpoint runs one job to compute the rows and another to
    # write them; keeping them for the second job avoids computing twice.
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    saved = kept.checkpoint(eager=True)
    kept.unpersist()
    return saved


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared root."""
    return os.path.join(shared_root(spark), "shoplens", job, uuid.uuid4().hex)
