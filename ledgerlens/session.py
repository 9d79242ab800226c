"""Session settings and the shared working folder.

Jobs that store tables (a loaded transactions table, a fitted model, a stream's
checkpoint) put them under the folder the cluster names in
``spark.checkpoint.dir``, which every executor can reach. Only where that
setting is absent, as on a laptop or in tests, is a fresh local folder made and
registered as the checkpoint folder.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_ROOT: dict[int, str] = {}

# Settings every job relies on: ANSI arithmetic, naive timestamps compared in
# UTC, and adaptive execution so that joins against small aggregates become
# broadcasts at run time and skewed join partitions are split.
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "ledgerlens",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for stored tables and checkpoints.

    Uses the cluster's ``spark.checkpoint.dir``. If it is unset, a session on
    one machine gets a local folder, registered as the checkpoint folder; on a
    cluster that is an error, as executors can't share a local folder.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        return configured.rstrip("/")
    key = id(sc)
    if key not in _LOCAL_ROOT:
        current = sc.getCheckpointDir()
        if current:
            _LOCAL_ROOT[key] = os.path.dirname(current.rstrip("/")).replace("file:", "")
        elif not re.match(r"local(\[|$)", sc.master):
            raise RuntimeError("Set spark.checkpoint.dir to a folder that the driver and all executors share")
        else:
            root = tempfile.mkdtemp(prefix="ledgerlens-")
            sc.setCheckpointDir(os.path.join(root, "checkpoints"))
            _LOCAL_ROOT[key] = root
    return _LOCAL_ROOT[key]


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a job, under the shared root."""
    return f"{shared_root(spark)}/ledgerlens-runs/{name}-{uuid.uuid4().hex[:12]}"

