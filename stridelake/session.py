"""Session helpers: a tuned local session and a shared work area.

Jobs that write (landing, sinks, table publication, streaming checkpoints)
put their files under the folder the cluster names in ``spark.checkpoint.dir``
so that every executor sees them and a lost executor loses nothing.  When a
session has no such setting (a laptop or a test), one is chosen under the
session's warehouse folder and recorded on the session.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(app: str = "stridelake", cores: str = "*", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A local session with the settings every job here assumes.

    UTC session time zone (all instants are UTC), adaptive execution with
    skew-join splitting and partition coalescing, and no web UI.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]").appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, chosen once if unset."""
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if not root:
        root = _join(spark.conf.get("spark.sql.warehouse.dir"), "_stridelake_checkpoints")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared checkpoint area."""
    return _join(checkpoint_root(spark), "work", job, uuid.uuid4().hex)


def _join(base: str, *parts: str) -> str:
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, *parts) if "://" not in base else "/".join([base.rstrip("/"), *parts])
