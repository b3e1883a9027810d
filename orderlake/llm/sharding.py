"""Dealing records into shards of nearly equal bytes through fixed virtual slots.

A record's slot is a hash of its id and never changes. A small, versioned map
says which shard each slot belongs to. Balancing edits that map and so moves whole
slots; every other record stays where it is.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.session import materialize, path_exists

SLOTS = 8192
#: Bytes a record takes besides its text.
RECORD_OVERHEAD = 16


def slot_of(key: Column, slots: int = SLOTS) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def slot_sizes(records: DataFrame, slots: int = SLOTS) -> list[int]:
    """Bytes in each slot, from the columns ``virtual_slot`` and ``size``: one number per slot at any scale."""
    sizes = [0] * slots
    for row in records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes")).collect():
        sizes[row["virtual_slot"]] = row["bytes"]
    return sizes


def first_map(sizes: list[int], shards: int) -> list[int]:
    """Shard of each slot: the largest slots first, each to the shard with the fewest bytes so far."""
    filled, shard_of = [(0, 0, shard) for shard in range(shards)], [0] * len(sizes)
    for slot in sorted(range(len(sizes)), key=lambda s: -sizes[s]):
        held, slots, shard = heapq.heappop(filled)
        shard_of[slot] = shard
        heapq.heappush(filled, (held + sizes[slot], slots + 1, shard))
    return shard_of


def rebalanced(shard_of: list[int], sizes: list[int], shards: int, tolerance: float = 0.01) -> list[int]:
    """The map after as few moves as needed for ``shards`` shards within ``tolerance`` of their mean size.

    Slots only leave shards that are too full, or that no longer exist, and go to
    the emptiest shard. A shard stays above the bound only if every slot it could
    give away is too large to fit elsewhere.
    """
    shard_of, held = list(shard_of), [0] * shards
    homeless = [slot for slot, shard in enumerate(shard_of) if shard >= shards]
    for slot, shard in enumerate(shard_of):
        if shard < shards:
            held[shard] += sizes[slot]
    most = sum(sizes) / shards * (1 + tolerance)
    own = [sorted((s for s, shard in enumerate(shard_of) if shard == k), key=lambda s: sizes[s]) for k in range(shards)]
    target = lambda: min(range(shards), key=held.__getitem__)
    for slot in sorted(homeless, key=lambda s: -sizes[s]):
        shard_of[slot] = to = target()
        held[to] += sizes[slot]
    for shard in sorted(range(shards), key=lambda k: -held[k]):
        for slot in reversed(own[shard]):
            to = target()
            if held[shard] > most and 0 < sizes[slot] <= held[shard] - sum(sizes) / shards * (1 - tolerance) and held[to] + sizes[slot] <= most:
                shard_of[slot] = to
                held[shard] -= sizes[slot]
                held[to] += sizes[slot]
    return shard_of


def save_map(spark: SparkSession, folder: str, version: int, shard_of: list[int]) -> DataFrame:
    """Store one version of the map under ``folder``; a version is written once and never changed."""
    listed = F.split(F.lit(",".join(map(str, shard_of))), ",")
    spark.range(0, len(shard_of), 1, 1).select(
        F.col("id").cast("int").alias("virtual_slot"), F.element_at(listed, (F.col("id") + 1).cast("int")).cast("int").alias("shard"),
    ).write.mode("errorifexists").parquet(f"{folder}/version={version}")
    return load_map(spark, folder, version)


def load_map(spark: SparkSession, folder: str, version: int) -> DataFrame:
    """A stored version of the map: ``virtual_slot`` and ``shard``."""
    path = f"{folder}/version={version}"
    if not path_exists(spark, path):
        raise ValueError(f"no version {version} of the shard map in {folder}")
    return spark.read.parquet(path)


def sized_records(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``doc_id``, ``size`` (UTF-8 bytes of the text and a fixed overhead), ``text_crc32`` and ``virtual_slot`` of every row.

    A null text has no bytes and the checksum of an empty one.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long"), (F.octet_length(text).cast("long") + RECORD_OVERHEAD).alias("size"),
                       F.crc32(text).alias("text_crc32"), slot_of(F.col("doc_id"), slots).alias("virtual_slot"))


def place(records: DataFrame, shard_map: DataFrame) -> DataFrame:
    """Add each record's ``shard`` and its ``position`` there, counted from 0 without gaps.

    Records are counted within their virtual slot, after the slots that come before
    it in the shard, so no task sorts a whole shard. Repeated rows take places of
    their own. ``shard_map`` has one row per virtual slot, few enough to send
    to every task.
    """
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    counts = records.groupBy("virtual_slot").agg(F.count("*").alias("rows"))
    starts = F.broadcast(shard_map).join(counts, "virtual_slot").select(
        "virtual_slot", "shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return records.withColumn("within", F.row_number().over(within) - 1).join(F.broadcast(starts), "virtual_slot").withColumn(
        "position", (F.col("first") + F.col("within")).cast("long")).drop("first", "within")


def shard_documents(docs: DataFrame, folder: str, shards: int = 40) -> DataFrame:
    """Deal every document into a shard, storing the slot map as version 1 under ``folder``.

    Returns the columns of ``sized_records`` with ``shard`` and ``position``.
    Other columns are ignored; an empty table gives an empty result.
    """
    records = materialize(sized_records(docs), "records")
    shard_map = save_map(docs.sparkSession, folder, 1, first_map(slot_sizes(records), shards))
    return place(records, shard_map)
