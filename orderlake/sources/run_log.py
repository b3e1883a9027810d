"""Ids for run-log rows that no two jobs share, also when they run at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.session import path_exists

#: Ids are reserved in ranges of this many.
RANGE = 100


def reserve_ids(spark: SparkSession, log: str, count: int, earlier: list[DataFrame]) -> list[int]:
    """``count`` new run ids for rows of the log at ``log``, above all ids in it and in the ``earlier`` logs.

    A range belongs to the job that creates its marker file beside the log. File systems let only one job
    create a file, so jobs that start at the same time get different ranges. Ids of a failed job stay unused.
    """
    logs = [*earlier, *([spark.read.parquet(log)] if path_exists(spark, log) else [])]
    highest = max((frame.agg(F.coalesce(F.max("run_id"), F.lit(0))).first()[0] for frame in logs), default=0)
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(f"{log.rstrip('/')}_ids")
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(folder)
    taken = [int(entry.getPath().getName()) for entry in fs.listStatus(folder)]
    number, ids = max([-(-highest // RANGE), *[t + 1 for t in taken]]), []
    while len(ids) < count:
        if _create(jvm, fs, jvm.org.apache.hadoop.fs.Path(folder, str(number))):
            ids += range(number * RANGE + 1, number * RANGE + RANGE + 1)
        number += 1
    return ids[:count]


def _create(jvm, fs, path) -> bool:
    """Create an empty file; False if it exists."""
    if fs.getScheme() == "file":
        # Spark's local file system looks first and creates then, which two jobs can do at once.
        return jvm.java.io.File(path.toUri().getPath()).createNewFile()
    return fs.createNewFile(path)
