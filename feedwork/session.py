"""Session settings and the shared working folder.

Jobs that write tables, checkpoints or archives put them under the folder the
cluster names in ``spark.checkpoint.dir`` (a shared file system on a cluster).
Only when that setting is missing and Spark runs in local mode do we pick a
fresh temporary folder, as tests do.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Session settings the jobs are written for: UTC timestamps, adaptive execution
#: (coalescing small shuffles, splitting skewed join partitions) and Arrow batches
#: for the few pandas steps.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[*]", app: str = "feedwork", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Apply the settings every job relies on to an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset and the
    master is local, a new temporary folder is made and registered as the
    checkpoint folder; on a cluster an unset value is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    path = tempfile.mkdtemp(prefix="feedwork-")
    sc.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, job: str) -> str:
    """The name of a new folder for one run of ``job`` under :func:`shared_dir`; its writer creates it."""
    return os.path.join(shared_dir(spark), "feedwork-runs", f"{job}-{uuid.uuid4().hex[:12]}")


def run_database(spark: SparkSession, job: str) -> tuple[str, str]:
    """Create a fresh database for one run of ``job``; returns ``(name, location)``."""
    location = run_dir(spark, job)
    name = f"{job}_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}/warehouse'")
    return name, location
