"""Table writers: replace parts, insert if absent, snapshots.

Tables are Parquet folders. Writers never overwrite or delete files: replaced
parts and whole tables go to new folders, and a list written last says which folders count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.dedup import keep_one
from orderlake.session import path_exists


def replace_parts(df: DataFrame, path: str, part: str, parts: DataFrame, run: str) -> None:
    """Replace the rows of the given ``parts`` (for example the batches being re-staged) in the table at ``path``.

    ``df`` holds the new rows, ``part`` names the column that tells them apart, and ``parts`` lists its values, those without new rows
    included: their old rows go too. Nothing changes until the list of current parts is written, in one file at the end.
    """
    write_snapshot(df, f"{path}/rows", run, [part])
    df.limit(0).write.mode("ignore").parquet(f"{path}/schema")
    parts.select(part).distinct().withColumn("run", F.lit(run)).coalesce(1).write.mode("append").parquet(f"{path}/parts")


def read_parts(spark: SparkSession, path: str, part: str) -> DataFrame:
    """The table written by ``replace_parts``: each part as the last run that replaced it left it."""
    schema = spark.read.parquet(f"{path}/schema").schema
    current = spark.read.parquet(f"{path}/parts").groupBy(part).agg(F.max("run").alias("run"))
    rows = spark.read.schema(schema.add("run", "string")).parquet(f"{path}/rows")
    return rows.join(current, [part, "run"], "left_semi").select(schema.names[:-1])


def insert_if_absent(df: DataFrame, path: str, keys: Sequence[str], order: Sequence | None = None,
                     partition_cols: Sequence[str] = ()) -> int:
    """Append rows whose key is not yet in the table at ``path``; the first row of a new key wins.

    Returns the number of rows appended. Re-running with the same input appends nothing.
    """
    spark: SparkSession = df.sparkSession
    incoming = keep_one(df, list(keys), list(order) if order else [F.col(k) for k in keys])
    if path_exists(spark, path):
        existing = spark.read.parquet(path).select(*keys)
        incoming = incoming.join(existing, [incoming[k].eqNullSafe(existing[k]) for k in keys], "left_anti")
    incoming = incoming.persist()
    try:
        n = incoming.count()
        if n:
            incoming.write.mode("append").partitionBy(*partition_cols).parquet(path)
    finally:
        incoming.unpersist()
    return n


def write_snapshot(df: DataFrame, path: str, run_id: str, partition_cols: Sequence[str] = ()) -> str:
    """Write ``df`` as the snapshot ``run=<run_id>`` of the table at ``path``; returns its folder."""
    target = f"{path}/run={run_id}"
    df.write.mode("errorifexists").partitionBy(*partition_cols).parquet(target)
    return target


def latest_snapshot(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest snapshot of a table written by ``write_snapshot``, or None."""
    if not path_exists(spark, path):
        return None
    all_runs = spark.read.parquet(path)
    newest = all_runs.agg(F.max("run")).first()[0]
    return all_runs.where(F.col("run") == F.lit(newest)).drop("run")
