"""Shared work folders for jobs that store tables, models or stream state.

Jobs write intermediate tables and checkpoints under the folder the cluster
names in ``spark.checkpoint.dir`` (or the one set with ``setCheckpointDir``) so
that every executor can reach them and a lost executor never loses committed
work.  The library never falls back to a folder of one machine: without a
shared folder it raises an error that says what to set.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder."""
    context_dir = spark.sparkContext.getCheckpointDir()
    root = spark.conf.get(CHECKPOINT_KEY, None) or context_dir
    if not root:
        raise ValueError(f"This job stores intermediate tables: set {CHECKPOINT_KEY} to a folder that the driver "
                         "and all executors share when the session is built, or call setCheckpointDir")
    if context_dir is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root, deleted when the application ends."""
    path = f"{checkpoint_root(spark)}/blotter/{purpose}/{uuid.uuid4().hex}"
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(hpath)
    fs.deleteOnExit(hpath)
    return path


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet in a new work folder and read it back: computed once, lineage cut."""
    path = f"{new_work_dir(df.sparkSession, purpose)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through the Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if absent)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def data_mark(spark: SparkSession, path: str) -> str:
    """A short text that changes when the files under ``path`` do: their names, sizes and times."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    files = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(hpath)
    seen = sorted((f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in files)
    return hashlib.sha256(repr(seen).encode()).hexdigest()[:16]
