"""Session settings and shared storage locations.

Jobs that write (landing files, staging tables, marks, stream checkpoints)
need a folder every executor can reach. The library never invents one on a
machine's local disk: it uses the session's ``spark.checkpoint.dir``, the
shared folder a cluster names for exactly this purpose, and a unique run
folder below it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Loads cut lineage with reliable checkpoints; let Spark remove their
    # files once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "vidstar",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs assume (UTC, adaptive execution)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Taken from ``SparkContext.setCheckpointDir`` or ``spark.checkpoint.dir``.
    When neither is set, a folder inside the session's warehouse location,
    which is shared storage wherever tables are written, is registered as
    the checkpoint folder.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        found = sc.getConf().get("spark.checkpoint.dir", None)
        if not found:
            warehouse = spark.conf.get("spark.sql.warehouse.dir")
            found = f"{warehouse.rstrip('/')}/_vidstar_checkpoints"
        sc.setCheckpointDir(found)
        found = sc.getCheckpointDir() or found
    return found.rstrip("/")


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of a job, below the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/vidstar/{purpose}-{uuid.uuid4().hex[:12]}"
