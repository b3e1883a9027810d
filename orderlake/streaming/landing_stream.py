"""Land feed files as they arrive, exactly once, surviving restarts.

The landing table is read as a file stream; each micro-batch's files are
landed by the same rules as the batch landing job inside ``foreachBatch``.
Exactly-once comes from the stream checkpoint (which records consumed input
files) plus idempotent sinks: every micro-batch writes its landed rows and
ledger rows to folders named by its batch id with overwrite, so a replay after
a crash rewrites the same output instead of appending it twice. Names already
loaded successfully, by the initial ledger or by an earlier micro-batch, are
skipped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.operators.dedup import keep_one
from orderlake.schemas import FEED_FIELDS
from orderlake.session import materialize, path_exists
from orderlake.sources import landing

LANDING_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("content", T.BinaryType()),
    T.StructField("size_bytes", T.LongType()), T.StructField("arrived_at", T.TimestampType()),
])


# Columns of Spark's binary file source.
BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()), T.StructField("content", T.BinaryType()),
])


class LandingStream:
    """A restartable stream from a landing folder into raw-line and ledger folders under ``out_dir``."""

    def __init__(self, spark: SparkSession, source_dir: str, ledger: DataFrame, out_dir: str,
                 glob: str = "*.parquet", files_per_trigger: int | None = None, csv_folder: bool = False):
        """``source_dir`` holds landing-table Parquet files, or with ``csv_folder`` the CSV files themselves."""
        self.spark = spark
        self.source_dir = source_dir
        self.ledger = ledger
        self.out_dir = out_dir.rstrip("/")
        self.glob = glob
        self.files_per_trigger = files_per_trigger
        self.csv_folder = csv_folder

    @property
    def raw_dir(self) -> str:
        return f"{self.out_dir}/raw"

    @property
    def ledger_dir(self) -> str:
        return f"{self.out_dir}/ledger"

    @property
    def checkpoint_dir(self) -> str:
        return f"{self.out_dir}/checkpoint"

    def _stream_ledger(self, before_epoch: int) -> DataFrame | None:
        if not path_exists(self.spark, self.ledger_dir):
            return None
        written = self.spark.read.parquet(self.ledger_dir)
        return written.where(F.col("epoch") < before_epoch).drop("epoch")

    def _land_epoch(self, files: DataFrame, epoch: int) -> None:
        ledger = self.ledger
        earlier = self._stream_ledger(epoch)
        if earlier is not None:
            ledger = ledger.unionByName(earlier.select(*ledger.columns))
        # Of several files with one name, the first readable one in arrival order lands. Each gets a name of its own to be judged.
        own_name = F.concat_ws("\0", "file_name", F.col("arrived_at").cast("string"), F.md5("content"))
        broken = materialize(landing.unreadable_files(files.select(own_name.alias("file_name"), "content").dropDuplicates(["file_name"])), "unreadable-files")
        judged = files.join(broken.select(F.col("file_name").alias("_own"), F.lit(True).alias("_broken")), own_name == F.col("_own"), "left")
        first = keep_one(judged, ["file_name"], [F.col("_broken").isNotNull(), F.col("arrived_at").asc_nulls_last()]).drop("_own", "_broken")
        landed_at = dt.datetime.now(dt.timezone.utc).replace(microsecond=0, tzinfo=None)
        max_id = self.spark.createDataFrame([], "id long")
        if path_exists(self.spark, self.raw_dir):
            max_id = self.spark.read.parquet(self.raw_dir).where(F.col("epoch") < epoch).select("id")
        first_id = max_id.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
        new = landing.Landing(first, ledger, landed_at, first_row_id=first_id)
        folder = f"{self.raw_dir}/epoch={epoch}"
        new.lines.withColumn("epoch", F.lit(epoch)).write.mode("overwrite").parquet(folder)
        stored = self.spark.read.schema("source_file string").parquet(folder)
        new.quarantined(stored).write.mode("overwrite").parquet(f"{self.out_dir}/quarantine/epoch={epoch}")
        new.ledger_rows(stored).withColumn("epoch", F.lit(epoch)).write.mode("overwrite").parquet(f"{self.ledger_dir}/epoch={epoch}")

    def run_available(self) -> None:
        """Consume every file currently in the landing folder, then stop."""
        reader = self.spark.readStream.option("pathGlobFilter", self.glob).option("recursiveFileLookup", "true")
        if self.files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.files_per_trigger)
        if self.csv_folder:
            # Each arriving CSV file is one row: name, bytes, size and modification time as arrival.
            stream = reader.format("binaryFile").schema(BINARY_FILE_SCHEMA).load(self.source_dir).select(
                F.element_at(F.split(F.col("path"), "/"), -1).alias("file_name"), "content",
                F.col("length").alias("size_bytes"), F.col("modificationTime").alias("arrived_at"))
        else:
            stream = reader.schema(LANDING_SCHEMA).parquet(self.source_dir)
        query = (stream.writeStream.foreachBatch(lambda df, epoch: self._land_epoch(df, epoch))
                 .option("checkpointLocation", self.checkpoint_dir).trigger(availableNow=True).start())
        query.awaitTermination()

    def landed(self) -> DataFrame:
        """Every landed record so far: source file, position and the 53 feed fields."""
        raw = self.spark.read.parquet(self.raw_dir)
        return raw.select("source_file", F.col("row_number").cast("long"), *FEED_FIELDS)
