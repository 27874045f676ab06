"""Session helpers shared by the jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Calendar fields and timestamp text are defined in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs.

    Taken from the session: ``SparkContext.setCheckpointDir`` or the
    ``spark.checkpoint.dir`` setting. Jobs never fall back to a machine-local
    folder, because executors on other hosts could not see it.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if not folder:
        named = spark.conf.get("spark.checkpoint.dir", None)
        if named:
            # the folder the cluster names; checkpoint() needs it on the context too
            sc.setCheckpointDir(named)
            folder = sc.getCheckpointDir()
    if not folder and sc.master.startswith("local"):
        # single-machine session: a private folder is shared by every executor thread
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickwise-"))
        folder = sc.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a path every executor can reach"
        )
    return folder.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder, unique to this run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def make_dir(spark: SparkSession, path: str) -> None:
    """Create a folder in the store that ``path`` names, if it is missing."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(folder)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str):
    """Read one Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))
