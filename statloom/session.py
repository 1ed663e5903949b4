"""Spark session defaults and the shared work folder.

Every job in this package runs on a plain ``SparkSession``.  The settings here
are the ones the jobs rely on: adaptive execution (runtime broadcast decisions,
partition coalescing and skew-join splitting), UTC session time, and no UI.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app_name: str = "statloom", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults.

    ``master`` is only set when given, so a cluster submit keeps its own.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_folder(spark: SparkSession) -> str:
    """Shared folder for checkpoints and written intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``.  Only a local session
    without that setting gets a fresh temporary folder of its own; a cluster
    session without it is refused, because a machine-local folder is not
    visible to the executors.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="statloom-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, never reused sub-folder of the work folder for one run."""
    return f"{work_folder(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a Parquet table in a fresh run folder and read it back.

    Cuts the lineage of an intermediate result that several later steps read,
    so it is computed once and survives the loss of an executor.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)
