"""Reading the stored tables and locating shared work folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a tables folder (``<tables_dir>/<name>.parquet``)."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs write their outputs, quarantine tables and streaming checkpoints
    below it, so every executor sees them and they survive executor loss. In
    local mode, when nothing is configured, a fresh temporary folder is set;
    on a cluster an unset folder is an error.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="larder-"))
    return sc.getCheckpointDir()


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared root for one job's output."""
    root = shared_root(spark)
    return root.rstrip("/") + f"/{name}-{uuid.uuid4().hex[:12]}"
