"""Session and work-folder helpers.

Every job here runs on a plain ``SparkSession``. Business times are zone-less ISO text
that the game writes in UTC, so the session time zone is pinned to UTC; the web UI is
off for batch runs; adaptive execution stays on so Spark can coalesce small shuffles,
split skewed join partitions and turn small joins into broadcasts after measuring them.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


# Streaming state kept in RocksDB on local disk, checkpointed as changelogs: the setting
# for the exactly-once dedup and the live aggregates once their state outgrows memory.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str = "arenalog", master: str | None = None,
                  conf: dict[str, str] | None = None,
                  large_state: bool = False) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on.

    ``large_state`` keeps streaming state in RocksDB instead of executor memory; a
    query keeps the provider it started with, so choose it before the first run.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {**DEFAULT_CONF, **(LARGE_STATE_CONF if large_state else {}), **(conf or {})}
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Times are read as UTC instants; make the session agree."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    It comes from the session (``spark.checkpoint.dir`` or the context's checkpoint
    folder). Only a local-mode session without one gets a folder of its own; on a cluster
    jobs never fall back to a machine-local folder, because only a shared file system
    survives the loss of an executor.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and spark.sparkContext.master.startswith("local"):
        # A local session runs on one machine, so a folder of its own is shared enough.
        import tempfile
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="arenalog-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared checkpoint folder: set spark.checkpoint.dir or call "
            "sparkContext.setCheckpointDir() before running jobs")
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the checkpoint root for one run of ``job``."""
    return posixpath.join(checkpoint_root(spark), "arenalog", job, uuid.uuid4().hex)
