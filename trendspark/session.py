"""Session helpers: a local session for tests and scripts, and the shared folder.

Jobs that write tables, checkpoints or stream state put them under the folder the
cluster names in ``spark.checkpoint.dir``, which every executor can reach.  Only a
local session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Folders made for local sessions without the setting, by application id.
_LOCAL_FOLDERS: dict[str, str] = {}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "trendspark") -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE, no UI)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _configured_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if not value:
        value = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    return value or None


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for this session, from ``spark.checkpoint.dir``.

    A local session without the setting gets a new folder under the system
    temporary directory, which is then also used for ``DataFrame.checkpoint``.
    A cluster session must name the folder itself.
    """
    configured = _configured_dir(spark)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder every executor can reach; "
            "jobs keep tables and stream state there"
        )
    sc = spark.sparkContext
    folder = _LOCAL_FOLDERS.get(sc.applicationId)
    if folder is None:
        folder = tempfile.mkdtemp(prefix="trendspark-")
        _LOCAL_FOLDERS[sc.applicationId] = folder
        sc.setCheckpointDir(os.path.join(folder, "rdd-checkpoints"))
        try:
            spark.conf.set(CHECKPOINT_CONF, folder)
        except Exception:  # some sessions refuse runtime changes to core settings
            pass
    return folder


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"
