"""Near-duplicate texts by SimHash fingerprints of word shingles.

A fingerprint condenses a text's shingles into 64 bits, so texts that share
most shingles differ in few bits. Fingerprints are compared through the bit
counts of their sixteen 4-bit segments: two fingerprints that differ in d bits
have segment counts at most d apart in Manhattan distance, so a range join on a
grid of counts finds every candidate and only candidates are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.components import connected_components
from orderlake.llm.text import blocks, utf8
from orderlake.session import materialize

SEED = 42
SEGMENTS = 16
SEGMENT_BITS = 4


def simhash(text: bytes, shingle_words: int) -> int:
    """Unsigned 64-bit fingerprint: each bit is set if over half of the shingles' XXH64 values have it.

    A text with fewer words than a shingle is one shingle; a text without words gives 0.
    """
    ones, total, carried = np.zeros(64, np.int64), 0, []
    digest = xxhash.xxh64_intdigest
    for block in blocks(text):
        words = carried + block.lower().split()
        starts = range(len(words) - shingle_words + 1)
        if starts:
            hashes = np.fromiter((digest(b" ".join(words[i:i + shingle_words]), SEED) for i in starts), "<u8", len(starts))
            ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.uint32)
            total += len(starts)
            carried = words[len(starts):]
        else:
            carried = words
    if not total and carried:
        return digest(b" ".join(carried), SEED)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and signed 64-bit ``fingerprint`` of every whole text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([simhash(text, shingle_words) for text in utf8(batch.column(1))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, fingerprint long")


def _segment(value: Column, k: int) -> Column:
    return F.shiftrightunsigned(value, k * SEGMENT_BITS).bitwiseAND(F.lit(15))


def _cells(value: Column) -> Column:
    """The grid cell of a fingerprint's segment counts and every cell one count away.

    Two points share one of these cells exactly if their counts are at most two apart.
    A cell packs one count per hexadecimal digit. ``segment`` and ``step`` say how it was reached.
    """
    counts = [F.bit_count(_segment(value, k)).cast("long") for k in range(SEGMENTS)]
    own = F.shiftleft(counts[0], 0)
    for k in range(1, SEGMENTS):
        own = own.bitwiseOR(F.shiftleft(counts[k], k * SEGMENT_BITS))
    around = [F.struct(own.alias("cell"), F.lit(-1).alias("segment"), F.lit(0).alias("step"))]
    for k in range(SEGMENTS):
        unit = F.lit(1 << (k * SEGMENT_BITS)).cast("long")
        around.append(F.when(counts[k] < SEGMENT_BITS, F.struct(
            (own + unit).alias("cell"), F.lit(k).alias("segment"), F.lit(1).alias("step"))))
        around.append(F.when(counts[k] > 0, F.struct(
            (own - unit).alias("cell"), F.lit(k).alias("segment"), F.lit(-1).alias("step"))))
    return F.array_compact(F.array(*around))


def _between() -> Column:
    """Fingerprints at most one bit from ``fingerprint`` whose segment counts are those of ``cell``."""
    value, segment = F.col("fingerprint"), F.col("segment")
    wanted = F.when(F.col("step") > 0, 0).otherwise(1)
    flips = [F.when(F.getbit(value, (segment * SEGMENT_BITS + b).cast("int")) == wanted,
                    value.bitwiseXOR(F.expr(f"shiftleft(1L, segment * {SEGMENT_BITS} + {b})"))) for b in range(SEGMENT_BITS)]
    return F.when(segment < 0, F.array(value)).otherwise(F.array_compact(F.array(*flips)))


def close_fingerprints(distinct: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints at most two bits apart.

    ``distinct`` holds each ``fingerprint`` once. Fingerprints two bits apart
    have one halfway between them, one bit from each. So members of a shared
    cell are verified by meeting at an equal halfway value, where at most 65
    can meet and all are linked to the smallest: a dense group costs a number
    of rows in proportion to its size, never all its pairs.
    """
    # Each fingerprint becomes some thirty rows, so they are dealt to all tasks first, however small they are.
    tasks = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # By the fingerprint itself they may lie already, in partitions merged for their small size; its hash deals them anew.
    distinct = distinct.repartition(tasks, F.xxhash64("fingerprint"))
    grid = distinct.select("fingerprint", F.explode(_cells(F.col("fingerprint"))).alias("g")).select("fingerprint", "g.*")
    shared = grid.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1").select("cell")
    # Spark takes the grid for as small as the fingerprints and would send it to every task by way of the driver; a merge join never does.
    candidates = grid.join(shared.hint("merge"), "cell").select("fingerprint", F.explode(_between()).alias("halfway"))
    met = candidates.groupBy("halfway").agg(F.array_sort(F.collect_list("fingerprint")).alias("near")).where("size(near) > 1")
    return met.select(F.explode("near").alias("a"), F.col("near")[0].alias("b")).where("a <> b").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Every document's fingerprint and near-duplicate group.

    Texts whose fingerprints differ in two bits at most are linked; a group is
    everything reachable by links. Returns ``doc_id``, ``fingerprint`` (long)
    and ``component_id``, the smallest ``doc_id`` of the group. Null texts
    count as empty; repeated rows stay; other columns are ignored; an empty
    table gives an empty result. Rows with a null ``doc_id`` keep a group by their
    fingerprint, whose id is null if no member has one.
    """
    marked = materialize(fingerprints(docs, shingle_words), "fingerprints")
    first = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(close_fingerprints(first.select("fingerprint")))
    named = first.join(groups.withColumnRenamed("id", "fingerprint").hint("merge"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = named.join(smallest.hint("merge"), "component").select("fingerprint", "component_id")
    return marked.join(labels.hint("merge"), "fingerprint").select("doc_id", "fingerprint", "component_id")
