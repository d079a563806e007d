"""The few direct file-system calls: commit markers and folder listings.

Spark's readers hide files whose names start with '_' or '.', so a commit marker (``_SUCCESS``) is only
visible through the Hadoop FileSystem of the path, reached through the session's JVM gateway. These calls
touch metadata only, run on the driver, and resolve the file system from each path (local, HDFS, object
stores alike).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

COMMIT_MARKER = "_SUCCESS"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_committed(spark: SparkSession, folder: str) -> bool:
    """True when ``folder`` holds a commit marker."""
    return exists(spark, f"{folder.rstrip('/')}/{COMMIT_MARKER}")


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its file system, as Spark names the files that it reads."""
    fs, p = _fs_path(spark, path)
    return str(fs.makeQualified(p))


def table_folders(spark: SparkSession, output_root: str) -> list[tuple[str, str]]:
    """Every folder of every table under ``output_root``, as table and folder name, in one listing."""
    fs, p = _fs_path(spark, f"{output_root.rstrip('/')}/*/*")
    paths = [s.getPath() for s in fs.globStatus(p) or [] if s.isDirectory()]
    return sorted((path.getParent().getName(), path.getName()) for path in paths)


def committed_folders(spark: SparkSession, output_root: str, table_name: str = "*") -> list[tuple[str, str]]:
    """Those folders of ``table_folders`` that hold a commit marker, in one listing."""
    fs, p = _fs_path(spark, f"{output_root.rstrip('/')}/{table_name}/*/{COMMIT_MARKER}")
    folders = [s.getPath().getParent() for s in fs.globStatus(p) or []]
    return sorted((folder.getParent().getName(), folder.getName()) for folder in folders)
