"""Removal of byte passages that occur more than once in a corpus.

Every window of ``length`` bytes that also starts elsewhere is found without
a row for every byte. The window's smallest rolling hash is its trigger, so equal
windows have their trigger at the same place. The triggers cut each text into
phrases: runs of neighbouring windows at similar distances from one trigger. A
phrase is known by its core, which all its possible windows contain, and by its
hull, which its windows cover together. In the dictionary of all phrases

* a core that occurs once rules out every window of its phrase,
* a hull that occurs twice confirms every window of its phrase,
* only the phrases in between, at the edges of repeated passages, are compared
  window by window, against one example of each distinct hull with the same core.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.text import utf8
from orderlake.session import materialize

GRAM = 8
POSITION_BITS = 20
#: Window starts handled at once; positions within a block fit POSITION_BITS.
BLOCK = 1 << 18


class RollingHash:
    """Hashes of any stretch of a byte block, equal for equal bytes wherever they lie."""

    def __init__(self, seed: int, size: int):
        rng = np.random.default_rng(seed)
        base = int(rng.integers(1 << 62, 1 << 63)) | 1
        self._values = rng.integers(0, 1 << 64, 256, np.uint64)
        self._powers = np.cumprod(np.full(size, base, np.uint64))
        self._inverse = np.cumprod(np.full(size, pow(base, -1, 1 << 64), np.uint64))

    def sums(self, data: np.ndarray) -> np.ndarray:
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(self._values[data] * self._powers[:len(data)])])

    def of(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return ((sums[end] - sums[start]) * self._inverse[start]).view(np.int64)


class Phrases:
    """Phrases of texts for windows of ``length`` bytes (at least 24)."""

    def __init__(self, length: int):
        self.length, self.step = length, length // 5
        self._cores, self._hulls = RollingHash(1, BLOCK + length), RollingHash(2, BLOCK + length)
        self._places = np.arange(BLOCK + length, dtype=np.uint64)

    def cut(self, text: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Core, hull, first window start and number of windows of each phrase, block by block."""
        for at in range(0, len(text) - self.length + 1, BLOCK):
            data = np.frombuffer(text, np.uint8, min(BLOCK + self.length - 1, len(text) - at), at)
            windows = len(data) - self.length + 1
            trigger = self._triggers(text, at, len(data), windows)
            cell = (trigger - np.arange(windows)) // self.step
            phrase = trigger * 8 + cell
            first = np.flatnonzero(np.concatenate([[True], phrase[1:] != phrase[:-1]]))
            after = np.append(first[1:], windows)
            core = trigger[first] - cell[first] * self.step
            yield (self._cores.of(self._cores.sums(data), core, core - self.step + 1 + self.length),
                   self._hulls.of(self._hulls.sums(data), first, after - 1 + self.length), first + at, after - first)

    def _triggers(self, text: bytes, at: int, size: int, windows: int) -> np.ndarray:
        """Position of the smallest hash of eight bytes inside each window, the first of equals."""
        grams = np.ndarray(size - GRAM + 1, "<u8", text, at, (1,)) * np.uint64(0x9E3779B97F4A7C15)
        grams ^= grams >> np.uint64(29)
        grams *= np.uint64(0xBF58476D1CE4E5B9)
        lowest = (grams >> np.uint64(POSITION_BITS) << np.uint64(POSITION_BITS)) | self._places[:len(grams)]
        reach, span = self.length - GRAM + 1, 1
        while 2 * span <= reach:
            lowest = np.minimum(lowest[:-span], lowest[span:])
            span *= 2
        lowest = np.minimum(lowest[:windows], lowest[reach - span:reach - span + windows])
        return (lowest & np.uint64((1 << POSITION_BITS) - 1)).astype(np.int64)

    def windows(self, text: bytes, start: int, count: int) -> np.ndarray:
        """Hash of each of ``count`` windows from ``start`` on."""
        sums = self._hulls.sums(np.frombuffer(text, np.uint8, count + self.length - 1, start))
        return self._hulls.of(sums, np.arange(count), np.arange(count) + self.length)


def _phrases(texts: DataFrame, length: int) -> DataFrame:
    names = ["core", "hull", "row", "check", "start", "windows"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = Phrases(length)
        for batch in batches:
            parts, held = [], 0
            for row, check, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), utf8(batch.column(2))):
                for core, hull, start, windows in phrases.cut(text):
                    parts.append((core, hull, np.full(len(core), row), np.full(len(core), check, np.int32), start, windows.astype(np.int32)))
                    held += len(core)
                if held > 200_000:
                    yield _joined(parts, names)
                    parts, held = [], 0
            if parts:
                yield _joined(parts, names)

    return texts.mapInArrow(run, "core long, hull long, row long, check int, start long, windows int")


def _joined(parts: list[tuple], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*parts)], names)


def _compared(texts: DataFrame, edges: DataFrame, length: int) -> DataFrame:
    """A row for each window of the phrases in ``edges``."""
    names = ["core", "window", "row", "check", "start", "once"]
    wanted = edges.groupBy("row", "check").agg(F.collect_list(F.struct("core", "start", "windows", "once")).alias("wanted"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = Phrases(length)
        for batch in batches:
            parts, held = [], 0
            for row, check, text, wanted in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(),
                                                utf8(batch.column(2)), batch.column(3).to_pylist()):
                for w in wanted:
                    n = w["windows"]
                    parts.append((np.full(n, w["core"]), phrases.windows(text, w["start"], n), np.full(n, row),
                                  np.full(n, check, np.int32), w["start"] + np.arange(n), np.full(n, w["once"])))
                    held += n
                if held > 200_000:
                    yield _joined(parts, names)
                    parts, held = [], 0
            if parts:
                yield _joined(parts, names)

    return texts.join(wanted, ["row", "check"]).select("row", "check", "text", "wanted").mapInArrow(
        run, "core long, window long, row long, check int, start long, once boolean")


def _keyed(docs: DataFrame) -> DataFrame:
    """Name rows by their id and text, so repeated rows share a verdict and equal ids of different texts do not."""
    return docs.withColumn("row", F.xxhash64("doc_id", "text")).withColumn("check", F.hash("text"))


def repeated_windows(docs: DataFrame, length: int = 400) -> DataFrame:
    """Runs of window starts whose ``length`` bytes also start elsewhere: ``row``, ``check``, ``start``, ``windows``."""
    texts = _keyed(docs.select("doc_id", F.col("text").cast("string"))).where(
        F.octet_length("text") >= length).select("row", "check", "text")
    phrases = _phrases(texts, length)
    shared = materialize(phrases.groupBy("core").agg(F.count("*").alias("n")).where("n > 1").select("core"), "shared")
    candidates = materialize(phrases.join(shared, "core"), "phrases")
    dictionary = materialize(candidates.groupBy("core", "hull").agg(
        F.count("*").alias("n"), F.min(F.struct("row", "check", "start", "windows")).alias("first")), "dictionary")
    whole = candidates.join(dictionary.where("n > 1").select("core", "hull"), ["core", "hull"]).select(
        "row", "check", "start", "windows")
    unclear = materialize(dictionary.groupBy("core").agg(F.count("*").alias("hulls"), F.min("n").alias("least")).where(
        "hulls > 1 AND least = 1").select("core"), "unclear")
    edges = dictionary.join(unclear, "core").select("core", "first.*", (F.col("n") == 1).alias("once"))
    windows = materialize(_compared(texts, edges, length), "windows")
    again = materialize(windows.groupBy("core", "window").agg(F.count("*").alias("n")).where("n > 1").select("core", "window"), "again")
    single = windows.where("once").join(again, ["core", "window"]).select("row", "check", "start", F.lit(1).alias("windows"))
    return whole.unionByName(single)


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Drop every byte covered by a ``length``-byte string that also starts anywhere else.

    Texts are read as UTF-8 bytes, null as empty; matches never cross rows,
    overlaps within one text count, and every string is judged on the input. Each
    row keeps its columns (clashing ones are replaced) and gets ``kept``, the
    remaining bytes joined together, which may cut a character; ``n_removed``,
    the bytes dropped; and ``n_spans``, the number of separate stretches dropped.
    Repeated rows are copies of each other. An empty table gives an empty one.
    """
    found = repeated_windows(docs, length).groupBy("row", "check").agg(F.collect_list(F.struct("start", "windows")).alias("spans"))

    @F.arrow_udf("kept binary, n_removed long, n_spans long")
    def cut(text: pa.Array, spans: pa.Array) -> pa.Array:
        rows = [_without(*pair, length) if pair[1] else (None, 0, 0) for pair in zip(utf8(text), spans.to_pylist())]
        kept, removed, count = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(count, pa.int64())],
                                          ["kept", "n_removed", "n_spans"])

    columns = [c for c in docs.columns if c not in ("kept", "n_removed", "n_spans", "row", "check", "spans")]
    joined = _keyed(docs.select(*[F.col(f"`{c}`") for c in columns])).join(found, ["row", "check"], "left")
    joined = joined.withColumn("_cut", cut.asNondeterministic()(F.when(F.col("spans").isNotNull(), F.col("text")), F.col("spans")))
    return joined.select(*[F.col(f"`{c}`") for c in columns],
                         F.coalesce("_cut.kept", F.col("text").cast("binary"), F.lit(b"")).alias("kept"), "_cut.n_removed", "_cut.n_spans")


def _without(text: bytes, spans: list[dict], length: int) -> tuple[bytes, int, int]:
    kept, end, removed, count = [], 0, 0, 0
    for start, windows in sorted((s["start"], s["windows"]) for s in spans):
        stop = start + windows - 1 + length
        if start > end or not count:
            kept.append(text[end:start])
            count += 1
            removed += stop - start
        else:
            removed += max(stop, end) - end
        end = max(stop, end)
    return b"".join(kept) + text[end:], removed, count
