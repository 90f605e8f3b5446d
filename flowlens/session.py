"""Spark session helpers: building a session and finding the shared work folder.

Jobs that write tables or cut lineage need a folder every executor can
reach: the one named by ``spark.checkpoint.dir``.  Only a session on a single
machine may go without the setting and then gets a fresh local folder.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "flowlens",
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings these jobs assume.

    ANSI mode stays on; every division in the library goes through
    ``try_divide`` so undefined ratios become NULL instead of failing.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def exact_names(spark: SparkSession) -> SparkSession:
    """A session with the same settings that tells apart column names which differ only in case.

    Tables with a column per investor category need it, since categories are exact text.
    """
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name):
            session.conf.set(name, value)
    session.conf.set("spark.sql.caseSensitive", "true")
    return session


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for written tables and checkpoints.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset, a
    local session gets one fresh folder; any other is an error, since its
    executors could not reach a folder of the driver.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        _ensure_context_checkpoint(spark, root)
        return root.rstrip("/")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="flowlens-"))
    return sc.getCheckpointDir().rstrip("/")


def _ensure_context_checkpoint(spark: SparkSession, root: str) -> None:
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{root.rstrip('/')}/rdd-checkpoints")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under the shared root for one job run."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
