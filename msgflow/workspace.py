"""Where jobs keep their outputs, checkpoints and intermediate tables.

Everything goes under the session's checkpoint folder (``spark.checkpoint.dir``), which
on a cluster is shared storage that survives executor loss.  Each job run takes a new
sub-folder, so runs never overwrite each other and nothing is ever deleted here.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.  Only a local-mode session without one gets a
    fresh private folder; a cluster session must name shared storage."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to shared storage before running jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="msgflow-"))
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of job ``name``."""
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/{name}/{uuid.uuid4().hex}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` inside a data folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of Parquet tables."""
    return spark.read.parquet(table_path(root, name))
