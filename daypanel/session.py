"""Spark session and shared-folder helpers.

Jobs that write intermediate tables (typed loads, merge targets, stream
checkpoints) put them under the folder that every machine of the cluster
shares: ``spark.checkpoint.dir``, or the folder given to
``SparkContext.setCheckpointDir``.  ``local_session`` sets up a local folder
when there is neither; any other session without one gets an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "daypanel") -> SparkSession:
    """A local session tuned for small inputs: AQE on, UI off, UTC clock."""
    parts = shuffle_partitions or cores
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "12g")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .getOrCreate()
    )
    if not spark.conf.get("spark.checkpoint.dir", None) and spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="daypanel-"))
    return spark


def shared_root(spark: SparkSession) -> str:
    """The folder for job outputs that the whole cluster shares.

    Also makes it the checkpoint folder, so ``checkpoint()`` works after this call.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root and spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    root = root or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("Set spark.checkpoint.dir to a folder that the driver and all executors share")
    return root.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored under the shared root, with its lineage cut."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def run_folder(spark: SparkSession, job: str) -> str:
    """A folder path, unique to this call, under the shared root."""
    return f"{shared_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"
