"""Session and scratch-folder helpers.

Jobs that write (exports, tables, stream checkpoints) put their files under
the shared folder the cluster names in ``spark.checkpoint.dir``.  Only a
local-mode session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def build_session(master: str = "local[*]", app: str = "menuflow", shuffle_partitions: int = 8) -> SparkSession:
    """Session with the settings the jobs assume: UTC clock, AQE, no web UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def shared_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and job output.

    Reads ``spark.checkpoint.dir`` from the session.  A local-mode session
    without it gets a fresh temporary folder, registered as its checkpoint
    folder; on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            # setCheckpointDir adds a per-application subfolder; use its parent.
            root = current.rsplit("/", 1)[0]
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="menuflow-")
    sc.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable under the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(shared_root(spark), "checkpoints"))


def scratch(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path for one job run under the shared folder."""
    return f"{shared_root(spark)}/menuflow/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whatever store ``path`` names."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


def settle(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    The work behind ``df`` then happens once, and losing an executor later
    costs only a reread.
    """
    path = scratch(df.sparkSession, name)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sent_whole(ids: DataFrame, most: int = 5_000_000) -> DataFrame:
    """``ids`` marked to be broadcast if they are at most ``most`` rows; a longer list is left to an ordinary join."""
    return F.broadcast(ids) if ids.count() <= most else ids
