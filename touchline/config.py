"""Session settings and shared storage locations.

Nothing here changes results; these settings only shape the physical plan.
Every large join, window and aggregate in the package has ``match_id`` among
its keys, so the settings below let one hash partitioning on ``match_id`` serve
a chain of operators instead of re-shuffling on each wider key.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Plan-shaping settings recommended for production runs of this package.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A partitioning on match_id satisfies joins and aggregates whose keys
    # include match_id, so the fact pipeline shuffles each input once.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "touchline",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or fetch) a session with the package's recommended settings.

    The web UI is switched off; use ``explain()`` or an event log for timings.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def share_match_partitioning(spark: SparkSession) -> None:
    """Let a partitioning on the match id serve the session's joins on the match id and further keys.

    Without it Spark shuffles both sides of each such join again, whoever made the session.
    """
    name = "spark.sql.requireAllClusterKeysForCoPartition"
    spark.conf.set(name, RECOMMENDED_CONF[name])


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job state, read from the session.

    The cluster names it in ``spark.checkpoint.dir``.  Only a local-mode
    session without that setting gets a fresh folder of its own; on a cluster
    a missing setting is an error, because a machine-local folder would not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running")
    folder = tempfile.mkdtemp(prefix="touchline-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def warehouse_root(spark: SparkSession) -> str:
    """Folder under which named tables are written (``spark.sql.warehouse.dir``)."""
    root = spark.conf.get("spark.sql.warehouse.dir")
    if root.startswith("file:"):
        root = root[len("file:"):]
    return root


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint root for one run's state."""
    return join_path(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def join_path(root: str, *parts: str) -> str:
    """Join path parts with '/', keeping any URI scheme of ``root``."""
    out = root.rstrip("/")
    for part in parts:
        out = out + "/" + part.strip("/")
    return out
