"""File-system operations through Hadoop's FileSystem API.

Jobs publish their output with renames on the cluster file system (HDFS,
object-store connectors, local disk), so the paths work wherever Spark's own
readers and writers work.  The only removal is ``remove_own_staging``, for a
staging folder the calling job created itself in the same run.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move ``src`` to ``dst`` (atomic on HDFS and local disks); fail if it does not happen."""
    fs, s = _fs_path(spark, src)
    _, d = _fs_path(spark, dst)
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new file."""
    fs, p = _fs_path(spark, path)
    out = fs.create(p, False)
    try:
        out.write(text.encode())
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small file."""
    fs, p = _fs_path(spark, path)
    source = fs.open(p)
    try:
        return bytes(source.readAllBytes()).decode()
    finally:
        source.close()


def read_start(spark: SparkSession, path: str, size: int) -> bytes:
    """The first ``size`` bytes of a file."""
    fs, p = _fs_path(spark, path)
    source = fs.open(p)
    try:
        return bytes(source.readNBytes(size))
    finally:
        source.close()


def list_children(spark: SparkSession, path: str, directories: bool) -> list[str]:
    """Full paths of the visible direct children of ``path`` (names starting with ``_`` or ``.`` skipped)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith(("_", ".")):
            continue
        if bool(status.isDirectory()) == directories:
            out.append(status.getPath().toString())
    return sorted(out)


def versions(spark: SparkSession, path: str) -> list[str]:
    """Path, size and modification time of a file, or of every visible file directly in a folder."""
    fs, p = _fs_path(spark, path)
    return sorted(f"{s.getPath()}|{s.getLen()}|{s.getModificationTime()}" for s in fs.listStatus(p) if s.getPath().getName()[0] not in "_.")


def base_name(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[-1]


def remove_own_staging(spark: SparkSession, path: str) -> None:
    """Remove a staging folder that the calling job created in this run."""
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)
