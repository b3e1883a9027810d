"""Access to the input tables of a data folder.

Each input table is a Parquet folder or file named ``<table>.parquet`` under a
data directory. Reads are lazy, so Catalyst prunes columns and pushes filters
into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = [
    "order_lines_raw", "landing_files", "load_ledger", "shipping_modes", "quality_rules",
    "customer_versions", "task_runs",
]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))
