"""Session helpers: a local session for development and the shared work folder.

Jobs never create a session themselves in production; the caller passes
one. :func:`local_session` exists for tests, notebooks and the command line.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
WAREHOUSE_CONF = "spark.sql.warehouse.dir"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app_name: str = "gridlake", driver_memory: str = "8g") -> SparkSession:
    """Start (or reuse) a local session tuned for small data.

    In local mode the driver is the only executor, so ``driver_memory`` is the
    memory of the whole job. Adaptive execution stays on so shuffle
    partitions coalesce and skewed joins split at runtime. When no checkpoint folder is configured, a fresh
    one is taken under the system temporary folder; that is only right on a
    single machine, which is what a local session is.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if not checkpoint_folder(spark):
        folder = tempfile.mkdtemp(prefix="gridlake-")
        spark.conf.set(CHECKPOINT_CONF, folder)
        spark.sparkContext.setCheckpointDir(folder)
    return spark


def checkpoint_folder(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    folder = spark.sparkContext.getCheckpointDir()
    if folder:
        return folder
    return spark.conf.get(CHECKPOINT_CONF, None) or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable, reading the session's setting.

    The folder must be shared by all executors, so it is taken from
    ``spark.checkpoint.dir``. Only on a single machine may it be unset; the
    session's warehouse folder is used then.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if folder:
        return folder
    folder = spark.conf.get(CHECKPOINT_CONF, None) or f"{_shared_root(spark)}/_checkpoints"
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def _shared_root(spark: SparkSession) -> str:
    """The configured checkpoint folder, or on a single machine the warehouse folder."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root and not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
    return (root or spark.conf.get(WAREHOUSE_CONF)).rstrip("/")


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder for one job's tables under the shared work root.

    The root is the session's checkpoint folder; on a single machine, the
    warehouse folder if none is set. Each call returns a path nobody has used yet, so concurrent
    jobs never share tables.
    """
    return f"{_shared_root(spark)}/gridlake-{purpose}-{uuid.uuid4().hex[:12]}"
