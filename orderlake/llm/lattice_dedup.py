"""Near-duplicate embeddings by hashing to points of the E8 lattice.

Unit vectors are projected to eight random directions and rounded to the nearest
point of E8, the densest arrangement of cells in eight dimensions. Close vectors
fall into the same cell or a neighbouring one, so each vector also visits the
neighbours nearest to it, in several independent tables. Vectors that meet are
compared by their exact cosine.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.components import connected_components
from orderlake.session import materialize

TABLES = 4
#: Neighbouring cells that each vector visits besides its own.
PROBES = 4
#: Cells per unit length. For cosines of 0.98, a pair meets with probability 0.998 at this scale.
SCALE = 9.0
#: Members of a cell that are compared at once; fuller cells are split into pairs of blocks.
BLOCK = 1000
BUCKET_ROWS = 20_000


def _neighbours() -> np.ndarray:
    """The 240 lattice points closest to the origin."""
    pairs = [np.eye(8)[i] * s + np.eye(8)[j] * t for i, j in itertools.combinations(range(8), 2) for s in (1, -1) for t in (1, -1)]
    halves = [np.array(s) / 2 for s in itertools.product((1, -1), repeat=8) if np.prod(s) > 0]
    return np.array(pairs + halves)


NEIGHBOURS = _neighbours()


def nearest_point(points: np.ndarray) -> np.ndarray:
    """The closest E8 point to each row: all whole or all half numbers, with an even sum."""
    found = []
    for shift in (0, 0.5):
        rounded = np.rint(points - shift)
        rest = points - shift - rounded
        odd = np.flatnonzero(rounded.sum(1) % 2)
        worst = np.abs(rest[odd]).argmax(1)
        rounded[odd, worst] += np.where(rest[odd, worst] >= 0, 1, -1)
        found.append(rounded + shift)
    nearer = ((points - found[0]) ** 2).sum(1) <= ((points - found[1]) ** 2).sum(1)
    return np.where(nearer[:, None], *found)


def lattice_cells(units: np.ndarray, seed: int = 0) -> np.ndarray:
    """Cell numbers of unit vectors: [vector, table, own cell and then the nearest neighbours]."""
    rng = np.random.default_rng([seed, units.shape[1]])
    weights = np.random.default_rng(1).integers(1, 1 << 62, 8) * 2 + 1
    out = np.zeros((len(units), TABLES, 1 + PROBES), np.int64)
    for table in range(TABLES):
        directions = rng.normal(size=(units.shape[1], 8))
        if len(directions) >= 8:
            directions = np.linalg.qr(directions)[0]
        points = units @ directions * SCALE
        own = nearest_point(points)
        order = np.argsort((own - points) @ NEIGHBOURS.T, axis=1, kind="stable")[:, :PROBES]
        cells = np.concatenate([own[:, None], own[:, None] + NEIGHBOURS[order]], axis=1)
        out[:, table] = ((cells * 2).astype(np.int64) * weights).sum(-1)
    return out


def _units(vectors: list) -> np.ndarray:
    """Rows scaled to length one; dividing by the largest part first keeps huge and tiny vectors exact."""
    rows = np.stack(vectors).astype(np.float64)
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _with_cells(distinct: DataFrame) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            cells = pd.Series([None] * len(rows), rows.index, object)
            for _, own in rows.groupby("dims"):
                cells[own.index] = pd.Series(lattice_cells(_units(own["embedding"].tolist())).tolist(), own.index)
            yield rows.assign(cells=cells)

    kept = distinct.select("node", "label", "dims", "copies", "embedding")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInPandas(run, f"{schema}, cells array<array<long>>")


def _compare(rows: pd.DataFrame, table: int, cell: int, least: float) -> pd.DataFrame:
    """Links between members of one meeting: ``node``, ``links`` and ``root``, a node all its links here lead to.

    Pairs that met in an earlier table, or meet in another cell of this one, are
    counted there only. They still connect their nodes.
    """
    units, cells = _units(rows["embedding"].tolist()), np.array([np.stack(c) for c in rows["cells"]])
    own, block, copies = cells[:, :, 0], rows["block"].to_numpy(), rows["copies"].to_numpy()
    close = np.triu(units @ units.T >= least, 1) & ((own[:, None, table] == cell) | (own[:, table] == cell))
    if rows["low"].iat[0] != rows["high"].iat[0]:
        close &= block[:, None] != block
    a, b = np.nonzero(close)
    to_a, to_b = (own[a][:, :, None] == cells[b]).any(2), (own[b][:, :, None] == cells[a]).any(2)
    at_a, at_b, in_a, in_b = own[a, table], own[b, table], to_a[:, table], to_b[:, table]
    meeting = np.where(in_a & in_b, np.minimum(at_a, at_b), np.where(in_a, at_a, at_b))
    here = ((to_a | to_b).argmax(1) == table) & (meeting == cell)
    links = np.bincount(a[here], copies[b[here]], len(rows)) + np.bincount(b[here], copies[a[here]], len(rows))
    root, before = np.arange(len(rows)), None
    while before is None or (root != before).any():
        before = root.copy()
        for x, y in ((a, b), (b, a)):
            np.minimum.at(root, x, before[y])
    linked = np.union1d(a, b)
    nodes = rows["node"].to_numpy()
    return pd.DataFrame({"node": nodes[linked], "links": links[linked].astype(np.int64), "root": nodes[root[linked]]})


def close_vectors(distinct: DataFrame, least: float) -> DataFrame:
    """Links of distinct vectors with equal ``label`` and a cosine of at least ``least``.

    ``distinct`` has ``node``, ``label``, ``dims``, ``copies`` and ``embedding``. Returns rows of
    ``node``, ``links`` (to sum up) and ``root``. Only cells where vectors meet are
    compared. A full cell is split into blocks, compared pair by pair in
    separate tasks, which return counts, never the pairs.
    """
    placed = materialize(_with_cells(distinct), "cells")
    key = ["label", "dims", "table", "cell"]
    places = placed.select("node", "label", "dims", F.posexplode("cells").alias("table", "near")).select(
        "node", "label", "dims", "table", F.posexplode("near").alias("rank", "cell"))
    meetings = materialize(places.groupBy(*key).agg(F.count("*").alias("n"), F.min("rank").alias("nearest")).where(
        "n > 1 AND nearest = 0").select(*key, F.ceil(F.col("n") / BLOCK).alias("blocks")), "meetings")
    block = F.pmod(F.xxhash64("node"), "blocks")
    met = places.join(meetings, key).withColumn("block", block).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    met = met.select("node", "table", "cell", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    buckets = max(1, math.ceil(met.count() / BUCKET_ROWS))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        parts = [_compare(part, int(k[2]), int(k[3]), least) for k, part in rows.groupby([*key, "low", "high"])]
        return pd.concat(parts)

    rows = met.join(placed, "node").withColumn("bucket", F.pmod(F.xxhash64(*key, "low", "high"), F.lit(buckets)))
    return rows.groupBy("bucket").applyInPandas(compare, "node long, links long, root long")


def near_duplicates(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """Links and group of every vector.

    Vectors are linked if their ``label`` is equal and their cosine, in double
    precision, is at least ``least``. Returns ``vec_id``, ``n_links`` (other
    vectors linked directly), ``component_id`` (smallest ``vec_id`` reachable by links)
    and ``kept`` (whether that is the vector itself), one row per row. Vectors that are null,
    empty, zero or hold null or non-finite parts, and those without a label, link with
    nothing. Equal vectors are copies, compared once. Vectors of different lengths
    never link. Other columns are ignored; an empty table gives an empty result.
    """
    sound = F.col("label").isNotNull() & F.exists("embedding", lambda x: x != 0) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select("vec_id", "label", "embedding", F.coalesce(sound, F.lit(False)).alias("sound"))
    distinct = materialize(rows.where("sound").groupBy("label", "embedding").agg(F.count("*").alias("copies"), F.min("vec_id").alias("first")).select(
        "*", F.size("embedding").alias("dims"), F.monotonically_increasing_id().alias("node")), "vectors")
    found = materialize(close_vectors(distinct, least), "links")
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b"))).withColumnRenamed("id", "node")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = distinct.join(links, "node", "left").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    verdicts = materialize(named.join(smallest, "component").select(
        "label", "embedding", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id"), "verdicts")
    linked = rows.where("sound").join(verdicts, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where("NOT sound").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
