"""Session helpers: where jobs keep the tables they write."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that persist intermediate or final tables write below this folder, so every
    executor sees them and lineage can be cut by reading them back.  The setting is
    read from the running session; the library never invents a local folder.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return configured.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder below :func:`shared_dir` for one run of ``job``."""
    return f"{shared_dir(spark)}/tidemark/{job}/{uuid.uuid4().hex}"


def new_run_id() -> str:
    """An identifier for one run of a load."""
    return uuid.uuid4().hex
