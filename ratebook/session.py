"""Spark session settings the jobs are written for."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

# Settings every job relies on: UTC day boundaries, ANSI arithmetic (division by
# zero and decimal overflow raise instead of silently yielding NULL) and adaptive
# execution so broadcast choices, partition coalescing and skewed-join splitting
# are decided from measured runtime sizes. Spark removes the checkpoint files of
# finished jobs itself once nothing references them.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "ratebook",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with ``RECOMMENDED_CONF`` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, streaming progress and published tables.

    It is the cluster's ``spark.checkpoint.dir``. A local session without it uses
    a folder beside its warehouse; on a cluster executors might not share that,
    so there an unset folder is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        root = f"{warehouse}/_ratebook_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")
