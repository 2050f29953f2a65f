"""Spark session construction and the shared work folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: no time zone shifts on timestamp_ntz data,
# adaptive execution for runtime re-planning (partition coalescing,
# broadcast conversion by measured size, skewed-partition splitting).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Checkpoint files (running totals store range-numbered rows this way) are
    # removed by Spark once nothing refers to the checkpointed data any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "mercato", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


# Session key that records the work folder when ``spark.checkpoint.dir`` is
# unset; the checkpoint setting itself is fixed once the context is up.
WORK_DIR_KEY = "mercato.work.dir"


def use_work_dir(spark: SparkSession, root: str) -> str:
    """Record ``root`` as this session's work folder (for sessions without a checkpoint setting)."""
    spark.conf.set(WORK_DIR_KEY, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_root(spark: SparkSession) -> str:
    """Shared folder for intermediate tables, models and stream state.

    On a cluster this is the folder named by ``spark.checkpoint.dir`` or set on
    the context, which all executors can reach.  Only a local session without
    one gets a fresh folder, which is recorded in the session.
    """
    context = spark.sparkContext
    root = (spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get(WORK_DIR_KEY, None)
            or context.getCheckpointDir())
    if not root:
        if not context.master.startswith("local[") and context.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        return use_work_dir(spark, tempfile.mkdtemp(prefix="mercato-"))
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared work folder."""
    return "/".join([work_root(spark), *[p.strip("/") for p in parts]])
