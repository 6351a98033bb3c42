"""Spark session settings and the shared working folder of a job.

Jobs that must cut lineage or stage data write into the folder the cluster names in
``spark.checkpoint.dir``. Only a local session without that setting gets a private
temporary folder; on a cluster the setting is required.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_WORK_DIRS: dict[str, str] = {}

# Settings the jobs are tuned for; AQE re-plans joins and partition counts at run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "stemtafel", **conf: str) -> SparkSession:
    """Create or get a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_base(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session without the setting gets one temporary folder per application,
    which is also registered as the checkpoint folder. A cluster session without it
    is an error: a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None)
    if base:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(base)
        return base.rstrip("/")
    app = sc.applicationId
    if app not in _LOCAL_WORK_DIRS:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs need a shared folder on a cluster"
            )
        _LOCAL_WORK_DIRS[app] = tempfile.mkdtemp(prefix="stemtafel-")
        sc.setCheckpointDir(os.path.join(_LOCAL_WORK_DIRS[app], "checkpoints"))
    return _LOCAL_WORK_DIRS[app]


def run_dir(spark: SparkSession, label: str) -> str:
    """A new folder name under the shared folder for one run of one job."""
    return f"{checkpoint_base(spark)}/stemtafel/{label}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    checkpoint_base(spark)
