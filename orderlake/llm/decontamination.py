"""Finding documents that contain test items of a benchmark, also in another order.

A document and an item that share a run of words are compared by greedy string
tiling: the longest run of words they still have in common is marked on both
sides, again and again. An item whose words are mostly marked has leaked, however
its passages were moved around.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.text import blocks, utf8

WORDS = re.compile(r"\w+")
#: Bytes of benchmark text sent to the workers at once.
BENCHMARK_BLOCK = 16_000_000
_POWERS = np.cumprod(np.full(1 << 16, 0x9E3779B97F4A7C15, np.uint64))
_BASE = int(_POWERS[0])
LEAKS = "array<struct<item_id: bigint, matched: int, words: int>>"


def run_hashes(words: np.ndarray, free: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and Karp-Rabin hashes of all runs of ``size`` words that are free throughout."""
    taken = np.concatenate([[0], np.cumsum(~free)])
    starts = np.flatnonzero(taken[size:] == taken[:-size])
    hashes = np.zeros(len(starts), np.uint64)
    for k in range(size):
        hashes = hashes * np.uint64(_BASE) + words[starts + k].astype(np.uint64)
    return starts, hashes


def tiled(item: np.ndarray, text: np.ndarray, shortest: int) -> np.ndarray:
    """Which words of ``item`` belong to tiles shared with ``text``.

    Words are numbers above 0; 0 in ``text`` matches nothing. Tiles have at least
    ``shortest`` words, longer ones are marked first, and no word is in two tiles.
    """
    free_item, free_text = np.ones(len(item), bool), text > 0
    most = min(len(item), len(text))
    while most >= shortest:
        low, high = shortest - 1, most
        while low < high:
            size = (low + high + 1) // 2
            common = np.isin(run_hashes(item, free_item, size)[1], run_hashes(text, free_text, size)[1]).any()
            low, high = (size, high) if common else (low, size - 1)
        if low < shortest:
            break
        starts, hashes = run_hashes(text, free_text, low)
        order = np.argsort(hashes, kind="stable")
        starts, hashes = starts[order], hashes[order]
        for at, value in zip(*run_hashes(item, free_item, low)):
            if free_item[at:at + low].all():
                for other in starts[np.searchsorted(hashes, value):np.searchsorted(hashes, value, "right")]:
                    if free_text[other:other + low].all() and (item[at:at + low] == text[other:other + low]).all():
                        free_item[at:at + low] = free_text[other:other + low] = False
                        break
        most = low - 1 if low == most or not free_item.any() else low
        if not np.isin(run_hashes(item, free_item, low)[1], run_hashes(text, free_text, low)[1]).any():
            most = low - 1
    return ~free_item


class Benchmark:
    """Test items as word numbers, with an index of the runs of ``shortest`` words they hold."""

    def __init__(self, items: list[tuple[int, str]], shortest: int, coverage: float):
        self._shortest, self._coverage = shortest, coverage
        self._numbers: dict[str, int] = {}
        self._ids, self._items = [], []
        for item_id, text in items:
            words = WORDS.findall(text.lower())
            if len(words) >= shortest:
                self._ids.append(item_id)
                self._items.append(np.array([self._numbers.setdefault(w, len(self._numbers) + 1) for w in words]))
        runs = [run_hashes(words, np.ones(len(words), bool), shortest)[1] for words in self._items]
        hashes = np.concatenate(runs) if runs else np.zeros(0, np.uint64)
        order = np.argsort(hashes, kind="stable")
        self._runs, self._owners = hashes[order], np.repeat(np.arange(len(runs)), [len(r) for r in runs])[order]

    def leaks(self, text: bytes) -> list[dict]:
        """Items of which the text holds at least the set share of words."""
        get = self._numbers.get
        words = np.array([get(w, 0) for block in blocks(text) for w in WORDS.findall(block.decode().lower())], np.int64)
        if len(words) < self._shortest:
            return []
        starts, hashes = run_hashes(words, words > 0, self._shortest)
        first, after = np.searchsorted(self._runs, hashes), np.searchsorted(self._runs, hashes, "right")
        starts, first, after = (x[after > first] for x in (starts, first, after))
        touched = np.unique(np.concatenate([self._owners[a:b] for a, b in set(zip(first.tolist(), after.tolist()))])) if len(first) else []
        found = []
        shared = np.zeros(len(words), bool)
        for k in range(self._shortest):
            shared[starts + k] = True
        near = np.where(shared, words, 0)[shared | np.concatenate([[False], shared[:-1]])]
        for owner in touched:
            item = self._items[owner]
            matched = int(tiled(item, near, self._shortest).sum())
            if matched >= self._coverage * len(item):
                found.append({"item_id": self._ids[owner], "matched": matched, "words": len(item)})
        return found


def find_leaks(docs: DataFrame, benchmark: DataFrame, shortest: int = 5, coverage: float = 0.5) -> DataFrame:
    """Add ``leaks`` to every row: the benchmark items its whole ``text`` contains.

    Words are compared in lower case and without punctuation. An item counts if
    tiles of at least ``shortest`` words cover ``coverage`` of it; each leak has the
    ``item_id``, the ``matched`` words and all ``words`` of the item. Items that are
    null or have fewer words than a tile never match, and null texts hold
    none. Other columns stay; a clashing one is replaced. The benchmark (``item_id``,
    ``text``) is compared with all documents in blocks of bounded size.
    """
    items = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(size / BENCHMARK_BLOCK))
    docs = docs.withColumn("leaks", F.array().cast(LEAKS))
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()
        docs = docs.withColumn("leaks", F.concat("leaks", _finder(docs, [tuple(r) for r in own], shortest, coverage)(F.col("text").cast("string"))))
    return docs


def _finder(docs: DataFrame, items: list[tuple[int, str]], shortest: int, coverage: float):
    shared = docs.sparkSession.sparkContext.broadcast(items)

    @F.arrow_udf(LEAKS)
    def find(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        held = Benchmark(shared.value, shortest, coverage)
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("matched", pa.int32()), ("words", pa.int32())]))
        for column in columns:
            yield pa.array([held.leaks(text) for text in utf8(column)], kind)

    return find.asNondeterministic()
