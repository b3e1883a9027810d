"""A Merkle manifest of a dataset: one digest for all records, and a proof for each.

Every record is a leaf. The leaves of a source, in order of their ids, are hashed in
runs of three until one digest is left, and the sources' digests are hashed the same
way into the root. A record's proof holds the siblings on its way up, so whoever
has the root and the proof can check that record without the others.

The tree is built in blocks of ``BLOCK`` neighbouring nodes. No run crosses a block, so one
shuffle serves all levels inside it, and a source that holds most records is
dealt over many tasks. Within a block, a level's nodes lie a fixed number of rows apart: lag
and lead columns at that offset, masked by a node's slot in its run and by the length of the run, give its
siblings, and the row of a run's first child hashes the parent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.session import materialize

RUN = 3
LEVELS = 6
BLOCK = RUN ** LEVELS


def digest(*parts: Column) -> Column:
    """SHA-256 of texts put together, as lower-case hexadecimal text."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def record_digest(*columns: Column) -> Column:
    """Digest of a record's values, each with its length in bytes, so that no two records read alike; ``-`` stands for null."""
    texts = [c.cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def climb(leaf: Column, path: Column) -> Column:
    """The digest that a leaf leads to along a proof's ``path``: the root, if the leaf is genuine."""
    return F.aggregate(path, leaf, lambda node, run: digest(run["left"], node, run["right"]))


def siblings(path: Column) -> Column:
    """All sibling digests of a proof's ``path`` as one text, lowest level first."""
    return F.array_join(F.transform(path, lambda run: F.concat(run["left"], run["right"])), "")


def manifest(leaves: DataFrame) -> DataFrame:
    """Add the digests above each leaf, and its proof, to rows of ``source``, ``doc_id`` and ``leaf``.

    ``subroot`` is the digest of the source, ``root`` that of the dataset, and ``path`` lists the left and right
    siblings of every run from the leaf to the root. Null sources are one source, the first.
    Rows with equal ids are ordered by their leaves, and a null id comes first. Other columns stay, except that
    ``subroot``, ``root`` and ``path`` are replaced; an empty table has no rows.
    """
    # "=" before the name keeps the null source apart from an empty name and first in order.
    group = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    rows = leaves.select(group.alias("group"), F.struct("doc_id", "leaf").alias("place"), F.col("leaf").alias("node"),
                         F.struct(*[c for c in leaves.columns if c not in ("subroot", "root", "path")]).alias("record"))
    numbered = materialize(_numbered(materialize(rows, "leaves")), "numbered-leaves")
    sources = _tops(numbered.select("group", "position", "size", "node"))
    top = sources.select(F.lit("").alias("group"), F.col("group").alias("place"), F.col("top").alias("node"), F.col("group").alias("record"))
    roots = _with_paths(materialize(_numbered(top), "numbered-sources")).select(
        F.col("record").alias("group"), F.col("node").alias("subroot"), F.col("top").alias("root"), F.col("path").alias("above"))
    return _with_paths(numbered).join(roots, "group").select(
        "record.*", "subroot", "root", F.concat("path", "above").alias("path"))


def _numbered(rows: DataFrame) -> DataFrame:
    """Add each row's ``position`` from 0 in its group, by ``place``, and the group's ``size``.

    Rows are dealt into ranges of group and place, so a large group spans many tasks. Only the first and the last
    group of a range can reach into another one, so the counts passed between ranges are few at any size.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(rows.repartitionByRange(parts, "group", "place").withColumn("range", F.spark_partition_id()), "ranges")
    counts = ranged.groupBy("range", "group").agg(F.count("*").alias("n"))
    ends = counts.groupBy("range").agg(F.min("group").alias("low"), F.max("group").alias("high"))
    shared = counts.join(ends, "range").where("group = low OR group = high").select("range", "group", "n")
    own = Window.partitionBy("group")
    shared = shared.select("range", "group", (F.sum("n").over(own.orderBy("range")) - F.col("n")).alias("before"), F.sum("n").over(own).alias("total"))
    inside = Window.partitionBy("range", "group")
    return ranged.withColumns({"local": F.row_number().over(inside.orderBy("place")), "rows": F.count("*").over(inside)}).join(
        F.broadcast(shared), ["range", "group"], "left").select(
        "group", (F.coalesce("before", F.lit(0)) + F.col("local") - 1).alias("position"), F.coalesce("total", "rows").alias("size"),
        "node", "record")


def _climbed(nodes: DataFrame, paths: bool) -> DataFrame:
    """Take every block of nodes up to its own top digest, with the siblings on the way if ``paths``."""
    nodes = nodes.withColumn("block", F.floor(F.col("position") / BLOCK))
    row = Window.partitionBy("group", "block").orderBy("position")
    so_far = row.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    nodes = nodes.withColumn("level0", F.col("node"))
    runs = {}
    for level in range(LEVELS):
        step, node = RUN ** level, F.col(f"level{level}")
        nodes = nodes.withColumns({f"{name}{k}": move(node, k * step).over(row) for k in range(1, RUN) for name, move in (("lag", F.lag), ("lead", F.lead))})
        slot = F.floor(F.col("position") / step) % RUN
        # Nodes from this one to the end of its level, itself included.
        left_over = F.ceil((F.col("size") - F.col("position")) / step)
        before = F.concat(*[F.when(slot >= k, F.col(f"lag{k}")).otherwise("") for k in reversed(range(1, RUN))])
        after = F.concat(*[F.when((slot + k < RUN) & (left_over > k), F.col(f"lead{k}")).otherwise("") for k in range(1, RUN)])
        first_row, unfinished = F.col("position") % step == 0, F.col("size") > step
        runs[f"run{level}"] = F.when(first_row & unfinished, F.struct(before.alias("left"), after.alias("right")))
        parent = F.when(F.col("position") % (step * RUN) == 0, F.when(unfinished, digest(node, after)).otherwise(node))
        nodes = nodes.withColumns({f"level{level + 1}": parent, **({f"run{level}": runs[f"run{level}"]} if paths else {})}).drop(
            *[f"{name}{k}" for k in range(1, RUN) for name in ("lag", "lead")])
    if not paths:
        return nodes.where(F.col("position") % BLOCK == 0).select("group", "block", "size", F.col(f"level{LEVELS}").alias("top"))
    # The siblings of a node stand in its first row; all rows below that node take them from there.
    carried = nodes.withColumns({f"run{level}": F.last(f"run{level}", ignorenulls=True).over(so_far) for level in range(LEVELS)})
    return carried.select("group", "block", "position", "size", "node", "record", F.array_compact(F.array(*runs)).alias("path"),
                          F.first(f"level{LEVELS}").over(so_far).alias("top"))


def _tops(nodes: DataFrame) -> DataFrame:
    """The digest of each group: ``group, top``."""
    blocks = _climbed(nodes, paths=False)
    while True:
        blocks = materialize(blocks, "blocks")
        if blocks.where(F.col("size") > BLOCK).isEmpty():
            return blocks.select("group", "top")
        blocks = _climbed(_parents(blocks), paths=False)


def _parents(blocks: DataFrame) -> DataFrame:
    """Blocks as the nodes of the next tree above them."""
    return blocks.select("group", F.col("block").alias("position"), F.ceil(F.col("size") / BLOCK).alias("size"), F.col("top").alias("node"),
                         F.col("block").alias("record"))


def _with_paths(nodes: DataFrame) -> DataFrame:
    """Add to each node its group's digest (``top``) and the siblings on the way there (``path``)."""
    own = _climbed(nodes, paths=True)
    if nodes.where(F.col("size") > BLOCK).isEmpty():
        return own
    blocks = materialize(_climbed(nodes, paths=False), "blocks")
    above = _with_paths(_parents(blocks)).select("group", F.col("record").alias("block"), F.col("path").alias("above"), F.col("top").alias("whole"))
    return own.join(above, ["group", "block"]).withColumns({"path": F.concat("path", "above"), "top": F.col("whole")}).drop("above", "whole")
