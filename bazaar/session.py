"""Session settings and the shared working folder.

Jobs that write intermediate results (staged raw tables, published marts, stream
state) put them under the folder the cluster names in ``spark.checkpoint.dir``.
That folder is shared by all executors, so a lost executor never takes written
results with it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job in this library relies on: ANSI casts make unparsable raw
# values fail the job instead of turning into NULL, and UTC keeps calendar
# functions on zone-free timestamps stable.
REQUIRED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings the warehouse needs and return the session."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def local_session(app_name: str = "bazaar", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session for development and tests, with the UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in REQUIRED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    Only a local session without one gets a fresh temporary folder; a cluster
    session without a shared folder is an error, because a machine-local folder
    would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            root = current
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running warehouse jobs")
        root = tempfile.mkdtemp(prefix="bazaar-checkpoint-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def warehouse_dir(spark: SparkSession) -> str:
    """The warehouse of jobs that are given none: each run replaces what the one before published."""
    return f"{checkpoint_root(spark)}/bazaar/warehouse"


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one job run."""
    name = f"{purpose}-{uuid.uuid4().hex[:12]}"
    root = checkpoint_root(spark)
    path = f"{root}/bazaar/{name}"
    if path.startswith("/"):
        os.makedirs(path, exist_ok=True)
    return path
