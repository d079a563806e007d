"""Where jobs write when the caller gives no output location.

The shared folder named by ``spark.checkpoint.dir`` is used; every call gets a fresh sub-folder. Only a
local session without that setting gets a folder of its own, made here.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    existing = sc.getCheckpointDir()
    if existing:
        return existing.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="landfall-"))
    return sc.getCheckpointDir().rstrip("/")


def new_workspace(spark: SparkSession, name: str) -> str:
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def resolve(base: str | None, path: str) -> str:
    """``path`` under ``base`` unless it is already absolute or qualified."""
    if base is None or path.startswith("/") or "://" in path or path.startswith("file:"):
        return path
    return f"{base.rstrip('/')}/{path}"
