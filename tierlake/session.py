"""Session settings every job relies on, and the shared folder jobs write to."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

#: Settings a job needs whatever session it is handed.  Times are UTC; writes
#: replace only the partitions they produce.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.compression.codec": "snappy",
}


def configure(spark: SparkSession) -> SparkSession:
    """Pin the runtime settings the jobs depend on (UTC, dynamic overwrite, AQE)."""
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs store their tables and streaming progress beneath it, so that they
    survive the loss of an executor.  The setting belongs to the cluster; a
    session without it is refused rather than falling back to a local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder to write to")
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, beneath the shared root."""
    return f"{shared_root(spark)}/tierlake/{name}-{uuid.uuid4().hex[:12]}"


def lake_folder(spark: SparkSession, data_dir: str, name: str) -> str:
    """The folder where jobs over one data folder keep ``name`` from run to run."""
    lake = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_root(spark)}/tierlake/lakes/{lake}/{name}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in whatever store the path names."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop)


def input_version(spark: SparkSession, data_dir: str, tables: list[str]) -> str:
    """A name for the present state of input tables: it changes when a file of theirs
    is added, removed or written anew."""
    seen = []
    for table in tables:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{data_dir.rstrip('/')}/{table}.parquet")
        files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        for status in [files.getFileStatus(path), *files.listStatus(path)]:
            seen.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return hashlib.sha256(repr(sorted(set(seen))).encode()).hexdigest()[:16]
