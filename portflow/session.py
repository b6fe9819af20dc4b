"""Spark session settings for the jobs and the shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app: str = "portflow", shuffle_partitions: int | None = None):
    """A session with adaptive execution on, UTC time and the web UI off.

    ``master`` and ``shuffle_partitions`` are left to the cluster's settings
    when not given.
    """
    b = (
        SparkSession.builder.appName(app)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if master:
        b = b.master(master)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as set in ``spark.checkpoint.dir``."""
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder all executors share")
    return base.rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for this library's tables inside the shared checkpoint folder."""
    return "/".join([shared_dir(spark), "portflow", *parts])


def run_dir(spark: SparkSession, *parts: str) -> str:
    """A new folder for one run's tables, so that runs never overwrite each other's."""
    return work_dir(spark, *parts, uuid.uuid4().hex)
