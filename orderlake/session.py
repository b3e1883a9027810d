"""Spark session defaults and shared-storage helpers."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the library relies on: UTC wall-clock semantics for business times,
# adaptive execution for runtime join choice, partition coalescing and skew
# splitting (one bulk customer carries a tenth of all lines).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "orderlake", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints, materialised layers and job outputs.

    Uses the cluster's checkpoint folder (``spark.checkpoint.dir`` or one set on
    the context). A local session without one gets a fresh folder under the
    system temporary directory, registered as its checkpoint folder; on a
    cluster that is an error, since executors would not see each other's files.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all workers share")
    import tempfile

    path = tempfile.mkdtemp(prefix="orderlake-")
    sc.setCheckpointDir(path)
    return path


def materialize(df: DataFrame, name: str = "layer") -> DataFrame:
    """Write ``df`` as Parquet into the shared folder and continue from the written table.

    Cuts the lineage at a layer boundary with one job: later plans start from a
    Parquet scan (with column pruning and filter pushdown), planning stays cheap
    however many layers are stacked, and a lost executor recomputes nothing
    upstream of the written table.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a table folder exists on the session's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def folder_stamp(spark: SparkSession, path: str) -> tuple:
    """Names, sizes and times of a folder's entries; differs once a table in it has been replaced."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    entries = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(hpath)
    return tuple(sorted((e.getPath().getName(), e.getLen(), e.getModificationTime()) for e in entries))


def is_directory(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder (a table written by Spark) rather than a single file."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


__all__ = ["DEFAULT_CONF", "build_session", "shared_dir", "materialize", "path_exists", "folder_stamp", "is_directory"]
