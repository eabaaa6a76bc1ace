"""Session helpers: a local session for tests and tools, and the shared
working folder that jobs use for output and lineage cuts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution with skew
# handling, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "sluice") -> SparkSession:
    """A local session with the package's settings (tests, tools, benchmarks)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for k, v in DEFAULT_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Key dates and upload days are UTC dates; pin the session time zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster this must be set (a folder every executor can reach).  In
    local mode, when it is unset, a fresh temporary folder is created and
    registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    folder = tempfile.mkdtemp(prefix="sluice-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def new_run_id() -> str:
    return uuid.uuid4().hex[:12]


def run_folder(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder of its own for one run of one job, under the shared folder."""
    return f"{shared_dir(spark)}/{job}/{run_id or new_run_id()}"
