"""Probability of texts under a word-pair model kept in a log-frequency Bloom filter.

The filter stores each word and word pair once for every power of two up to its
count. Probing it for rising powers until one is missing gives a count that is
right to a factor of two, in a few bits per entry. It grows with the corpus, in
slices of a fixed size: workers keep them on disk and hold one at a time in memory.
Words are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from orderlake.llm.text import SPACE, blocks, utf8
from orderlake.session import materialize

#: Hashes of the places before and after a text. No word holds white space, so none shares them.
START, END = (np.uint64(xxhash.xxh64_intdigest(place)) for place in (b"\n\n", b"\n"))
#: Room for each power of two of an entry.
BITS_PER_POWER = 10
#: Parts of a slice that are filled independently.
PARTS = 64
#: Weight of single-word frequencies against a word pair's count, in occurrences.
PRIOR = 50.0
TEXTS_AT_ONCE = 1000
TOKENS_AT_ONCE = 700_000


def pair_hash(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    mixed = before * np.uint64(0x9E3779B97F4A7C15) + word
    mixed ^= mixed >> np.uint64(32)
    return mixed * np.uint64(0xD6E8FEB86659FD93)


class CountFilter:
    """Approximate counts by hash; each entry and power of two sets four bits of one 64-bit cell."""

    def __init__(self, cells: np.ndarray):
        self.cells = cells

    @staticmethod
    def place(hashes: np.ndarray, power: int, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Cell and bits of entries at a power of two. All powers of an entry lie in the same part."""
        mixed = (hashes ^ np.uint64((power + 1) * 0xA0761D6478BD642F & (1 << 64) - 1)) * np.uint64(0xE7037ED1A0B428DB)
        mixed ^= mixed >> np.uint64(29)
        bits = np.zeros(len(hashes), np.uint64)
        for shift in (0, 6, 12, 18):
            bits |= np.uint64(1) << (mixed >> np.uint64(shift) & np.uint64(63))
        part = np.uint64(size // PARTS)
        return hashes % np.uint64(PARTS) * part + (mixed >> np.uint64(24)) % part, bits

    def add(self, hashes: np.ndarray, counts: np.ndarray) -> None:
        power = 0
        while len(hashes):
            cell, bits = self.place(hashes, power, len(self.cells))
            np.bitwise_or.at(self.cells, cell, bits)
            power += 1
            more = counts >= 2 ** power
            hashes, counts = hashes[more], counts[more]

    def count(self, hashes: np.ndarray) -> np.ndarray:
        """The largest power of two stored for each hash, 0 if none."""
        found, left, power = np.zeros(len(hashes)), np.arange(len(hashes)), 0
        while len(left) and power < 60:
            cell, bits = self.place(hashes[left], power, len(self.cells))
            left = left[self.cells[cell] & bits == bits]
            found[left] = 2.0 ** power
            power += 1
        return found


class SlicedFilter:
    """Counts from the slices of a filter, each read from the worker's disk when it is needed."""

    def __init__(self, count: int, slices: dict[int, Broadcast]):
        self._count, self._slices = count, slices
        self._held, self._filter = -1, CountFilter(np.zeros(PARTS, np.uint64))

    def _read(self, number: int) -> CountFilter:
        if number != self._held:
            sent = self._slices[number]
            # ``value`` would keep every slice in memory.
            cells = sent.load_from_path(sent._path) if getattr(sent, "_path", None) else sent.value
            self._held, self._filter = number, CountFilter(np.frombuffer(cells, np.uint64))
        return self._filter

    def count(self, hashes: np.ndarray) -> np.ndarray:
        found, place = np.zeros(len(hashes)), hashes // np.uint64(PARTS) % np.uint64(self._count)
        for number in sorted(self._slices, key=lambda n: n != self._held):
            mine = np.flatnonzero(place == number)
            if len(mine):
                found[mine] = self._read(number).count(hashes[mine])
        return found


class Run(NamedTuple):
    """Neighbouring tokens: number of each in ``hashes``, number of the token before it, and the text it belongs to.

    Number 0 is the end of a text.
    """

    hashes: np.ndarray
    numbers: np.ndarray
    before: np.ndarray
    owner: np.ndarray

    def pairs(self) -> np.ndarray:
        return pair_hash(self.hashes[self.before], self.hashes[self.numbers])


def _runs(texts: list[bytes]) -> Iterator[Run]:
    """The tokens of all texts, at most about ``TOKENS_AT_ONCE`` at a time. A long text may go on in the next run."""
    found: list[tuple[int, bytes]] = []
    held, last = 0, START
    for i, text in enumerate(texts):
        for block in blocks(text):
            if part := block.lower().strip():
                found.append((i, part))
                held += len(part) - len(part.translate(None, SPACE)) + 1
            if held > TOKENS_AT_ONCE:
                yield (run := _run(found, last))
                held, last, found = 0, run.hashes[run.numbers[-1]], []
        found.append((i, b""))
    if found:
        yield _run(found, last)


def _run(found: list[tuple[int, bytes]], last: np.uint64) -> Run:
    """Number the words of ``found``, where an empty part ends its text."""
    owner, parts = zip(*found)
    split = pc.ascii_split_whitespace(pa.array([b"", *parts], pa.large_binary()).view(pa.large_string()))
    coded = split.flatten().dictionary_encode()
    words = coded.dictionary.view(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    hashes[0] = END
    numbers = coded.indices.to_numpy()[1:]
    before = np.concatenate([[len(words) + 1], numbers[:-1]])
    before[before == 0] = len(words)
    return Run(np.append(hashes, [START, last]), numbers, before, np.repeat(owner, pc.list_value_length(split).to_numpy()[1:]))


def _counted(docs: DataFrame) -> DataFrame:
    """Occurrences of each word and word pair: ``pair``, ``hash``, ``n``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (batch.column(0).slice(at, TEXTS_AT_ONCE) for batch in batches for at in range(0, len(batch), TEXTS_AT_ONCE)):
            for tokens in _runs(utf8(texts)):
                for pair, hashes in ((False, tokens.hashes[tokens.numbers]), (True, tokens.pairs())):
                    found, n = np.unique(hashes, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(n), pair)), pa.array(found.view(np.int64)), pa.array(n)],
                                                     ["pair", "hash", "n"])

    found = docs.select(F.col("text").cast("string")).mapInArrow(run, "pair boolean, hash long, n long")
    return found.groupBy("pair", "hash").agg(F.sum("n").alias("n"))


def _least_count(counts: DataFrame, room: int) -> int:
    """A count that at most ``room`` entries reach, the smallest to within a tenth."""
    levels = counts.groupBy(F.floor(F.log2("n") * 8).alias("level")).agg(F.count("*").alias("entries"), F.min("n").alias("least"))
    found = 1 << 62
    for row in levels.orderBy(F.desc("level")).collect():
        room -= row["entries"]
        if room < 0:
            break
        found = row["least"]
    return found


@dataclass
class PairModel:
    """What scoring needs: sizes of the training text, exact counts of frequent words, and the filter.

    ``words`` is the table of all exact word counts (``hash``, ``n``), ``filter``
    that of the filter's ``slices`` in parts (``slice``, ``part``, ``cells``).
    """

    tokens: int
    types: int
    frequent: np.ndarray
    frequent_counts: np.ndarray
    slices: int
    filter: DataFrame
    words: DataFrame

    def send_filter(self) -> SlicedFilter:
        """Send the slices to the workers, one after the other."""
        context = self.filter.sparkSession.sparkContext
        rows = self.filter.orderBy("slice", "part").toLocalIterator()
        return SlicedFilter(self.slices, {number: context.broadcast(_joined(parts)) for number, parts in groupby(rows, lambda r: r["slice"])})


def _joined(rows: Iterator[Row]) -> bytes:
    """A whole slice; parts without entries are not in the table."""
    parts = {row["part"]: bytes(row["cells"]) for row in rows}
    empty = bytes(len(next(iter(parts.values()))))
    return b"".join(parts.get(part, empty) for part in range(PARTS))


def train(docs: DataFrame, slice_bits: int = 1 << 28, exact_words: int = 200_000) -> PairModel:
    """Count the words and word pairs of all ``text`` values; null counts as an empty text.

    The filter takes all of them, in as many slices of ``slice_bits`` as they need.
    Up to ``exact_words`` of the most frequent words travel with their exact
    counts. Without rows, the model knows no words.
    """
    counts = materialize(_counted(docs), "ngrams")
    words = counts.where("NOT pair").select("hash", "n")
    sizes = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("types")).first()
    frequent = words.where(F.col("n") >= _least_count(words, exact_words)).toArrow().sort_by("hash")
    powers = counts.agg(F.coalesce(F.sum(F.floor(F.log2("n")) + 1), F.lit(0))).first()[0]
    slices = max(1, -(-powers * BITS_PER_POWER // slice_bits))
    size = slice_bits // 64 // PARTS

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        whole = CountFilter(np.zeros(size * PARTS, np.uint64))
        whole.add(rows["hash"].to_numpy().view(np.uint64), rows["n"].to_numpy())
        return pd.DataFrame({"slice": [key[0]], "part": [key[1]], "cells": [whole.cells[key[1] * size:(key[1] + 1) * size].tobytes()]})

    placed = counts.select("hash", "n", (F.shiftrightunsigned("hash", PARTS.bit_length() - 1) % slices).cast("int").alias("slice"),
                           F.col("hash").bitwiseAND(F.lit(PARTS - 1)).cast("int").alias("part"))
    built = materialize(placed.groupBy("slice", "part").applyInPandas(build, "slice int, part int, cells binary"), "filter")
    return PairModel(sizes["tokens"], sizes["types"], frequent["hash"].to_numpy(), frequent["n"].to_numpy(), slices, built, words)


class Scorer:
    """Scores texts by probing the filter for every word and the pair it forms with the word before it."""

    def __init__(self, scale: float, frequent: np.ndarray, frequent_counts: np.ndarray, counts: SlicedFilter):
        self._scale, self._frequent, self._frequent_counts = scale, frequent, np.append(frequent_counts, 0)
        self._filter = counts

    def _look_up(self, words: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Counts of words, whether they are exact, and counts of pairs. Those of frequent words are exact, all others come from the filter."""
        found = self._filter.count(np.concatenate([words, pairs]))
        at = np.searchsorted(self._frequent, words.view(np.int64))
        exact = np.append(self._frequent, 0)[at] == words.view(np.int64)
        exact &= at < len(self._frequent)
        counts = np.where(exact, self._frequent_counts[at], found[:len(words)])
        counts[words == START] = counts[0]  # as many texts begin as end
        return counts, exact, found[len(words):]

    def __call__(self, texts: list[bytes]) -> pa.StructArray:
        """Tokens, known tokens and both log10 scores per text; ``rest`` lists words whose exact count is still to be joined."""
        sums = np.zeros((4, len(texts)))
        rest, rest_owner = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for tokens in _runs(texts):
            hashes, numbers, before, owner = tokens
            counts, known, pairs = self._look_up(hashes, tokens.pairs())
            alone, exact = (counts + 0.5) / self._scale, known[numbers]
            base = np.where(known, np.log10(alone), 0)
            context = np.maximum(counts[before], pairs)
            values = (None, exact, base[numbers], np.log10((pairs + PRIOR * alone[numbers]) / (context + PRIOR)))
            sums += [np.bincount(owner, v, len(texts)) for v in values]
            rest.append(hashes[numbers[~exact]].view(np.int64))
            rest_owner.append(owner[~exact])
        first = np.searchsorted(np.concatenate(rest_owner), np.arange(len(texts) + 1)).astype(np.int32)
        return pa.StructArray.from_arrays(
            [pa.array(sums[0].astype(np.int64)), pa.array(sums[1].astype(np.int64)), pa.array(sums[2]), pa.array(sums[3]),
             pa.ListArray.from_arrays(pa.array(first), pa.array(np.concatenate(rest)))],
            ["n_tokens", "n_known", "base_score", "score", "rest"])


def score(docs: DataFrame, model: PairModel) -> DataFrame:
    """Add to every row the log10 probability of its whole ``text``, which itself is left out.

    Tokens are the lower-cased (A-Z) words between white space and one end mark;
    a null text has the end mark only. ``score`` is the model's: each word given
    the word before it, smoothed with the word's own frequency. ``base_score`` uses
    single words only, with exact counts and half an occurrence added to each.
    ``n_tokens`` and ``n_known`` count the tokens and those met in training, and
    ``train_tokens`` the training tokens. Other columns stay; clashing ones are replaced.
    """
    added = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    scale = model.tokens + 0.5 * (model.types + 1)
    shared = docs.sparkSession.sparkContext.broadcast((scale, model.frequent, model.frequent_counts))
    counts = model.send_filter()

    @F.arrow_udf("n_tokens long, n_known long, base_score double, score double, rest array<long>")
    def judge(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = Scorer(*shared.value, counts)
        for column in columns:
            yield pa.concat_arrays([scorer(utf8(column.slice(at, TEXTS_AT_ONCE))) for at in range(0, max(1, len(column)), TEXTS_AT_ONCE)])

    kept = [F.col(f"`{c}`") for c in docs.columns if c not in [*added, "text", "_found", "_row"]]
    judged = docs.select(*kept, judge.asNondeterministic()(F.col("text").cast("string")).alias("_found"))
    judged = materialize(judged.withColumn("_row", F.monotonically_increasing_id()), "scores")
    rare = judged.select("_row", F.explode("_found.rest").alias("hash")).join(model.words, "hash", "left")
    rare = rare.groupBy("_row").agg(F.count("n").alias("_known"), F.sum(F.log10((F.coalesce("n", F.lit(0)) + 0.5) / scale)).alias("_base"))
    return judged.join(rare, "_row", "left").select(
        *kept, "_found.n_tokens", (F.col("_found.n_known") + F.coalesce("_known", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("_found.base_score") + F.coalesce("_base", F.lit(0.0))).alias("base_score"), "_found.score")
