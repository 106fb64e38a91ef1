"""Where jobs keep their tables: the shared folder the cluster names."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (`spark.checkpoint.dir`).

    A local session that names none gets a fresh local folder, which is also set
    as the checkpoint folder.  On a cluster that would be a folder which other
    machines cannot read, so there a missing setting is an error.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="retailflow-")
        spark.sparkContext.setCheckpointDir(folder)
        spark.conf.set("spark.checkpoint.dir", folder)
    return folder.rstrip("/")


def fresh_root(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder for one run's tables."""
    return f"{shared_folder(spark)}/retailflow/{name}-{uuid.uuid4().hex[:12]}"
