"""Stretches of a text that repeat the same words over and over, and the text without the repeats.

A run is a stretch whose words equal those ``period`` words before, for several periods, and that
neither neighbouring word continues. All runs of a word sequence come from two suffix trees, built with
Ukkonen's algorithm: the tree of the sequence tells how far two places agree to the right, that of its reversal how
far they agree to the left. Either is the depth of two leaves' lowest common ancestor, the lowest point of the tree's Euler tour
between them. Every run contains a Lyndon word of one period, the longest one to start there under
one of two orders of the words, so extending each place's longest Lyndon word both ways finds every run.

In a run, short word sequences recur several times. Stretches where they do not cannot hold a run, and no trees are built for
them. A tree takes about half a kilobyte for each word of the longest stretch left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.text import utf8

#: Texts are searched together until they hold this many words.
CHUNK = 1_000_000
FOUND = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"
RUN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def collapse_runs(docs: DataFrame, repeats: int = 4, least_words: int = 6) -> DataFrame:
    """Add to each document its ``runs`` and its words with each run cut down to one period (``collapsed``).

    Runs have at least ``repeats`` periods (3 or more) and ``least_words`` words, and are listed by start and period. Words are
    separated by ASCII white space and numbered from 0; in ``collapsed`` one space separates them. A null or empty text has no runs
    and collapses to an empty one. Existing columns named ``runs`` or ``collapsed`` are replaced.
    """
    finder = RunFinder(repeats, least_words)

    @F.arrow_udf(FOUND)
    def found(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            runs, collapsed = [], []
            for texts in _chunks(utf8(column)):
                for words, own in zip(texts, finder.runs(texts)):
                    runs.append([dict(zip(("start", "length", "period"), run)) for run in own])
                    collapsed.append(b" ".join(_kept(words, own)).decode("utf-8", "replace"))
            yield pa.StructArray.from_arrays([pa.array(runs, RUN_TYPE), pa.array(collapsed, pa.string())], ["runs", "collapsed"])

    return docs.withColumn("runs", found(F.col("text").cast("string"))).withColumns({"collapsed": F.col("runs.collapsed"), "runs": F.col("runs.runs")})


def _chunks(texts: list[bytes]) -> Iterator[list[list[bytes]]]:
    chunk, size = [], 0
    for text in texts:
        chunk.append(text.split())
        size += len(chunk[-1])
        if size >= CHUNK:
            yield chunk
            chunk, size = [], 0
    yield chunk


def _kept(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words outside of runs and in each run's first period."""
    if not runs:
        return words
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]


class RunFinder:
    """Finds the runs of word sequences."""

    def __init__(self, repeats: int, least_words: int):
        if repeats < 3:
            raise ValueError("a run must have at least 3 periods")
        self.repeats, self.least_words = repeats, max(least_words, repeats)
        #: Word sequences of these lengths occur at least so many times in every run.
        periods = range(1, self.least_words + 1)
        often = {size: min((max(self.least_words, repeats * p) - size + 1) // p for p in periods) for size in range(1, self.least_words + 1)}
        self._recurring = sorted(((size, times) for size, times in often.items() if times >= 2), reverse=True)[::2]

    def runs(self, texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
        """Start, length and period of every run of each text, by start and period."""
        found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        sizes = np.array([len(words) for words in texts], np.int64)
        if not sizes.sum():
            return found
        ends = np.cumsum(sizes)
        ids = pa.array([word for words in texts for word in words], pa.large_binary()).dictionary_encode().indices.to_numpy().astype(np.int64)
        for start, end in zip(*self._stretches(ids, ends - sizes, ends)):
            text = int(np.searchsorted(ends, start, "right"))
            shift = int(start - ends[text] + sizes[text])
            found[text] += [(s + shift, length, period) for s, length, period in self.of(ids[start:end].tolist())]
        return [sorted(own, key=lambda run: (run[0], run[2])) for own in found]

    def _stretches(self, ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Narrow stretches of words down to those where every short sequence recurs."""
        left = None
        while left is None or 0 < (ends - starts).sum() < 0.9 * left:
            left = (ends - starts).sum()
            for size, times in self._recurring:
                starts, ends = self._narrowed(ids, starts, ends, size, times)
        return starts, ends

    def _narrowed(self, ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int, times: int) -> tuple[np.ndarray, np.ndarray]:
        counts = np.maximum(ends - starts - size + 1, 0)
        stretch = np.repeat(np.arange(len(starts)), counts)
        place = np.arange(len(stretch)) + np.repeat(starts - np.cumsum(counts) + counts, counts)
        key = stretch.astype(np.uint64)
        for k in range(size):
            # Equal sequences get equal keys. A chance meeting of unequal ones only keeps a stretch longer than needed.
            key = (key ^ ids[place + k].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(31)
        order = np.argsort(key)
        key = key[order]
        first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])[:len(key)])
        alike = np.diff(np.append(first, len(key)))
        kept = np.zeros(len(place), bool)
        kept[order] = np.repeat(alike >= times, alike)
        place, stretch = place[kept], stretch[kept]
        new = np.flatnonzero(np.concatenate([[True], (np.diff(place) != 1) | (np.diff(stretch) != 0)])[:len(place)])
        starts, ends = place[new], place[np.append(new[1:], len(place)) - 1] + size if len(place) else place
        long = ends - starts >= self.least_words
        return starts[long], ends[long]

    def of(self, words: list[int]) -> list[tuple[int, int, int]]:
        """Runs of one sequence of word numbers."""
        n = len(words)
        forward, backward = SuffixTree(words), SuffixTree(words[::-1])
        places, periods = [], []
        for ranks in (forward.ranks, forward.ranks_reversed()):
            after = np.array(_next_smaller(ranks)[:n])
            inside = np.flatnonzero(after < n)
            places.append(inside)
            periods.append(after[inside] - inside)
        at, period = np.concatenate(places), np.concatenate(periods)
        start = at - backward.agreement(n - at, n - at - period)
        length = at + period + forward.agreement(at, at + period) - start
        full = length >= np.maximum(self.least_words, self.repeats * period)
        return [tuple(run) for run in np.unique(np.stack([start, length, period], 1)[full], axis=0).tolist()]


def _next_smaller(ranks: list[int]) -> list[int]:
    """For each suffix the next one that is smaller: there its longest Lyndon word ends."""
    after, waiting = [0] * len(ranks), []
    for place in range(len(ranks) - 1, -1, -1):
        rank = ranks[place]
        while waiting and ranks[waiting[-1]] > rank:
            waiting.pop()
        after[place] = waiting[-1] if waiting else place
        waiting.append(place)
    return after


class SuffixTree:
    """Suffix tree of a sequence of numbers from 0, closed by an end mark that sorts before them."""

    END = -1

    def __init__(self, sequence: list[int]):
        self._text = [*sequence, self.END]
        self._grow()
        order, self.ranks, between = self._tour(reverse=False)
        self._rank = np.array(self.ranks)
        # Lowest points of the tour over spans of 1, 2, 4, ... steps between leaves.
        self._lowest = [np.array(between, np.int64)]
        span = 1
        while 2 * span <= len(between):
            last = self._lowest[-1]
            self._lowest.append(np.minimum(last[:-span], last[span:]))
            span *= 2

    def _grow(self) -> None:
        """Ukkonen's algorithm: take in one number after the other, keeping the longest suffix that is not a leaf yet."""
        text, n = self._text, len(self._text)
        begin, end, children, link = [0], [0], [{}], [0]
        node = edge = depth = waiting = 0
        for at, number in enumerate(text):
            waiting += 1
            unlinked = 0
            while waiting:
                if not depth:
                    edge = at
                branches = children[node]
                below = branches.get(text[edge])
                if below is None:
                    branches[text[edge]] = len(begin)
                    parent = node
                else:
                    span = end[below] - begin[below]
                    if depth >= span:
                        node, edge, depth = below, edge + span, depth - span
                        continue
                    middle = begin[below] + depth
                    if text[middle] == number:
                        depth += 1
                        if unlinked:
                            link[unlinked] = node
                        break
                    parent = len(begin)
                    branches[text[edge]] = parent
                    begin.append(begin[below])
                    end.append(middle)
                    children.append({text[middle]: below, number: parent + 1})
                    link.append(0)
                    begin[below] = middle
                # The new leaf: its edge runs to the end of the text, however long that gets.
                begin.append(at)
                end.append(n)
                children.append(None)
                link.append(0)
                if unlinked:
                    link[unlinked] = parent
                unlinked = parent
                waiting -= 1
                if node:
                    node = link[node]
                elif depth:
                    depth -= 1
                    edge = at - waiting + 1
        self._begin, self._end, self._children = begin, end, children

    def _tour(self, reverse: bool) -> tuple[list[int], list[int], list[int]]:
        """Suffixes in order, the rank of each, and the lowest depth that the tour passes between neighbours."""
        begin, end, children, n = self._begin, self._end, self._children, len(self._text)
        order, between, after_leaf = [], [], False
        ahead = [(0, 0)]
        while ahead:
            node, depth = ahead.pop()
            if after_leaf:
                between.append(depth)
                after_leaf = False
            depth += end[node] - begin[node]
            branches = children[node]
            if branches is None:
                order.append(n - depth)
                after_leaf = True
                continue
            numbers = sorted(branches, reverse=not reverse)
            if reverse and numbers[0] == self.END:
                # The end mark comes first in either order.
                numbers.append(numbers.pop(0))
            ahead += [(branches[number], depth) for number in numbers]
        ranks = [0] * n
        for rank, suffix in enumerate(order):
            ranks[suffix] = rank
        return order, ranks, between

    def ranks_reversed(self) -> list[int]:
        """Ranks of the suffixes when larger numbers sort before smaller ones."""
        return self._tour(reverse=True)[1]

    def agreement(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """How many numbers the suffixes at two different places have in common, for arrays of places."""
        low = np.minimum(self._rank[one], self._rank[other])
        high = np.maximum(self._rank[one], self._rank[other])
        level = np.frexp(high - low)[1] - 1
        out = np.zeros(len(low), np.int64)
        for k in np.unique(level):
            here = level == k
            row = self._lowest[k]
            out[here] = np.minimum(row[low[here]], row[high[here] - (1 << int(k))])
        return out


__all__ = ["collapse_runs", "RunFinder", "SuffixTree"]
