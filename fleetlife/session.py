"""Spark session settings and shared storage locations.

Jobs that write intermediate tables, models or streaming checkpoints put them
under the cluster's shared checkpoint folder (``spark.checkpoint.dir``).  The
folder is read from the session; a private one is created only when the
session has none and runs in one process; on a cluster that is an error.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app: str = "fleetlife", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, created locally only when unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    root = tempfile.mkdtemp(prefix="fleetlife-ckpt-")
    sc.setCheckpointDir(root)
    # The context reports the folder with a random child; keep the one we made.
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def job_dir(spark: SparkSession, job: str, fresh: bool = True) -> str:
    """A folder for one run of ``job`` under the checkpoint root."""
    base = os.path.join(checkpoint_root(spark), "fleetlife", job)
    return os.path.join(base, uuid.uuid4().hex) if fresh else base
