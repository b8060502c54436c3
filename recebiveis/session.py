"""Spark session settings and the shared work folder.

The settings here are the ones the jobs are designed around: adaptive query
execution (runtime broadcast of small join sides, partition coalescing and
skew-join splitting for the hot client), explicit shuffle sizing and UTC as
the session zone.  Operation timestamps are ``TIMESTAMP_NTZ``, so no zone is
ever applied to them; the UTC pin only keeps logs and ``current_timestamp``
stable.

Written tables, streaming checkpoints and lineage cuts all live under one
shared folder taken from ``spark.checkpoint.dir``.  On a cluster that setting
must name shared storage; only a local session without it gets a private
temporary folder.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on; callers may override any of them.
SCALE_CONFIG = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    "spark.sql.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.files.maxPartitionBytes": "128MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "recebiveis",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    ``shuffle_partitions`` should be sized so one shuffle partition holds
    roughly 128 MB at the target scale; AQE then coalesces small ones.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SCALE_CONFIG)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


_RESOLVED_KEY = "recebiveis.work.dir"


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    value = sc.getConf().get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        value = spark.conf.get("spark.checkpoint.dir", None)
    except Exception:
        value = None
    if value:
        return value
    return sc.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Read from ``spark.checkpoint.dir``.  When it is unset and the session is
    local, a private temporary folder is created and registered as the
    checkpoint directory; on a cluster an unset value is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    remembered = spark.conf.get(_RESOLVED_KEY, None)
    if remembered:
        return remembered
    root = _configured_checkpoint_dir(spark)
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster"
            )
        root = tempfile.mkdtemp(prefix="recebiveis-")
        spark.sparkContext.setCheckpointDir(root)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    root = root.rstrip("/")
    spark.conf.set(_RESOLVED_KEY, root)
    return root


def table_path(spark: SparkSession, name: str) -> str:
    """A stable location for a dataset that reruns replace by partition."""
    return f"{work_root(spark)}/recebiveis/{name}"


def new_run_path(spark: SparkSession, name: str) -> str:
    """A fresh location for one run's output; nothing existing is touched."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_root(spark)}/recebiveis/{name}/run-{stamp}-{uuid.uuid4().hex[:8]}"
