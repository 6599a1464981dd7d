"""Session settings and the shared scratch area that writing jobs use."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a job of this library expects; AQE coalesces small shuffles and splits skewed ones at runtime.
SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **extra: str) -> SparkSession:
    """A session for local runs; on a cluster, submit with the same settings instead."""
    builder = SparkSession.builder.master(master).appName("fareway")
    conf = dict(SESSION_DEFAULTS)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra)
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Writing jobs and lineage cuts go under it, never under a machine-local folder. Only a local
    session without the setting gets a fresh temporary folder, which is then recorded in the
    session so that later calls agree.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    app = spark.sparkContext.applicationId
    if app in _LOCAL_ROOTS:
        return _LOCAL_ROOTS[app]
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running writing jobs")
    root = tempfile.mkdtemp(prefix="fareway-")
    spark.sparkContext.setCheckpointDir(root)
    _LOCAL_ROOTS[app] = root
    return root


# Scratch roots handed out to local sessions that name no checkpoint folder, by application id.
_LOCAL_ROOTS: dict[str, str] = {}


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
