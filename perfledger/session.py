"""Session-level helpers: the shared work folder and file-system operations.

Jobs that hand data between stages or publish folders need a location every
executor can reach.  That is the folder the cluster names in
``spark.checkpoint.dir``; the helpers read it from the session and only make
a private folder of their own when the session runs in local mode and names
none.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared work folder (``spark.checkpoint.dir``).

    In local mode without one, a private folder is made and registered as the
    checkpoint folder.  On a cluster a missing setting is an error, because a
    machine-local folder is not visible to the executors.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="perfledger-")
    sc.setCheckpointDir(local)
    return local


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, not yet existing path under the shared work folder."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialises ``df`` in the shared checkpoint folder and cuts its lineage.

    A lost executor then re-reads the checkpoint instead of recomputing the
    whole plan from the raw feeds.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, hpath = _fs(spark, path)
    fs.mkdirs(hpath)


def rename_path(spark: SparkSession, source: str, target: str) -> None:
    """Moves a folder in one step (atomic on HDFS and local file systems)."""
    fs, src = _fs(spark, source)
    _, dst = _fs(spark, target)
    if not fs.rename(src, dst):
        raise OSError(f"could not move {source} to {target}")


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Deletes a folder this process created earlier in the same run."""
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))
