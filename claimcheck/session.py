"""Session helpers: a local session for tests and tools, and the shared state folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(app_name: str = "claimcheck", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """Build (or reuse) a local session with the settings the library is tuned for.

    On a cluster, build the session with the cluster's own settings instead; every
    job in this library only relies on AQE being available and on a shared
    ``spark.checkpoint.dir``.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def state_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables, taken from ``spark.checkpoint.dir``.

    The setting names a folder every executor can reach. When the session has none
    (a plain local session), the folder falls back to ``_state`` under the SQL
    warehouse folder and is registered as the checkpoint folder, so lineage cuts
    and staged tables land in the same place.
    """
    root = spark.conf.get(_CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.split("[")[0] == "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_state"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the state root, one per call."""
    return f"{state_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def join_path(*parts: str) -> str:
    head, *rest = parts
    return "/".join([head.rstrip("/")] + [p.strip("/") for p in rest])
