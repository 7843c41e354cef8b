"""Session construction and shared-folder helpers.

Every job in the library writes intermediate or durable output (stream checkpoints,
stores, exports) below the folder that the cluster names in ``spark.checkpoint.dir``.
That folder is shared by all executors, so jobs survive the loss of an executor; a
machine-local temporary folder would not.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app: str = "tidewater", master: str | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the library's plans assume.

    AQE is on so shuffle partition counts, join strategies and skewed partitions are
    re-planned at runtime; the session time zone is UTC because every event time in the
    feeds is UTC.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (dates, hours and text formats of timestamps)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Where none is named, a session that runs in one process on one machine gets a folder of
    its own. On a cluster that would be unsafe, so there the setting must be given."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="tidewater-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused path below the shared folder for one run of one job."""
    return f"{shared_root(spark)}/tidewater/{label}-{uuid.uuid4().hex[:12]}"


def child_session(spark: SparkSession) -> SparkSession:
    """A new session on the same cluster carrying this session's settings.

    It has its own SQL state (views, functions, observations) but shares the
    SparkContext and cached data, so work started there does not change this session.
    """
    side = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key) and side.conf.get(key, None) != value:
            side.conf.set(key, value)
    return side


def session_for_rows(spark: SparkSession, rows: int, per_task: int) -> SparkSession:
    """A :func:`child_session` whose shuffles have a partition for every ``per_task`` of
    ``rows``, where this session has fewer. A task's memory then does not grow with the table."""
    side = child_session(spark)
    side.conf.set("spark.sql.shuffle.partitions", max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // per_task)))
    return side
