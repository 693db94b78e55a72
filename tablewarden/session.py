"""Spark session settings the library relies on, and the shared work folder.

All tables store UTC instants and every day or hour bucket is a UTC bucket, so
sessions built here run in UTC. Adaptive query execution stays on: it picks
broadcast versus sort-merge joins from measured sizes, splits skewed join
partitions and coalesces small shuffle partitions at run time. Streaming state
(per-record decisions, duplicate detection) lives in RocksDB, on local disk
with durable checkpoints, rather than on the JVM heap.
"""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "tablewarden",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings listed in SESSION_DEFAULTS."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_DEFAULTS)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (timestamps render and parse as UTC)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that keep state between runs (stream checkpoints, written tables,
    published files) place it below this folder so every executor sees it.
    Only a local-mode session without the setting gets a fresh temporary
    folder, since there the driver's disk is the only disk.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        folder = jdir.get() if jdir.isDefined() else None
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="tablewarden-")
        log.warning("spark.checkpoint.dir is not set; using %s for this local session", folder)
        spark.conf.set("spark.checkpoint.dir", folder)
    return folder.rstrip("/")


def checkpoint_ready(spark: SparkSession) -> bool:
    """True when DataFrame.checkpoint() can write; adopts ``spark.checkpoint.dir`` if only the setting is there."""
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return True
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        spark.sparkContext.setCheckpointDir(folder)
        return True
    return False


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the shared folder for one run of a job."""
    return f"{shared_folder(spark)}/{purpose}/{uuid.uuid4().hex}"
