"""Packing tokenised documents into fixed-length training sequences.

Documents are cut into full windows and one shorter rest each. Pieces are then
placed by best-fit decreasing: from the longest to the shortest, each goes into
the open window it fills best.
"""

from __future__ import annotations

import math
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlake.llm.text import blocks, utf8
from orderlake.session import materialize

#: Pieces that one task places together; more leave less padding and need more memory.
GROUP_PIECES = 50_000
#: Memory for words' ids in each worker.
CACHE_BYTES = 200_000_000


#: Latin words with closing punctuation (no apostrophe). The tokenizer splits them there and ignores case.
PLAIN_WORD = re.compile(r"([a-zà-öø-ÿA-ZÀ-ÖØ-Þ]+)([!-&(-/:;=-@[-^`{-~]*)")
#: Characters by which the vocabulary writes the bytes that are no visible Latin-1 character.
BYTE_LETTERS = {byte: 162 + byte for byte in range(127, 161)} | {173: 323}


class WordIds(dict):
    """Token ids of words as little-endian unsigned 32-bit numbers, worked out when first asked for.

    Tokens must not cross white space, so a text's ids are those of its words. The
    common kind of word goes straight to the vocabulary's merges, which is
    several times faster than the whole tokenizer and gives the same ids.
    """

    def __init__(self, definition: str):
        super().__init__()
        self._tokenizer = Tokenizer.from_str(definition)
        self._merges = self._tokenizer.model
        self._parts: dict[str, bytes] = {}
        self._held = 0

    def encode(self, text: bytes) -> bytes:
        """Ids of a whole UTF-8 text."""
        out = []
        for block in blocks(text):
            out.append(b"".join(map(self.__getitem__, block.split())))
            if self._held > CACHE_BYTES:
                self.clear()
                self._parts.clear()
                self._held = 0
        return b"".join(out)

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        plain = PLAIN_WORD.fullmatch(text)
        if plain:
            letters, rest = plain[1].lower(), plain[2]
            ids = self._parts.get(letters) or self._letters(letters)
            if rest:
                ids += self._parts.get(rest) or self._whole(rest)
        else:
            ids = self._whole(text)
        self[word] = ids
        self._held += len(word) + len(ids) + 200
        return ids

    def _letters(self, text: str) -> bytes:
        written = text if text.isascii() else text.encode().decode("latin-1").translate(BYTE_LETTERS)
        return self._keep(text, [token.id for token in self._merges.tokenize(written)])

    def _whole(self, text: str) -> bytes:
        return self._keep(text, self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _keep(self, text: str, ids: list[int]) -> bytes:
        self._parts[text] = found = struct.pack(f"<{len(ids)}I", *ids)
        self._held += 2 * len(text) + 200
        return found


@lru_cache(maxsize=1)
def _word_ids(definition: str) -> WordIds:
    """The worker's own store of words, kept from one task to the next."""
    return WordIds(definition)


def cut_documents(docs: DataFrame, tokenizer_file: str, window: int = 2048, end_id: int = 1) -> DataFrame:
    """Cut every document's token ids into full windows and a rest.

    A document's ids are those of its whole text followed by ``end_id``. Returns
    ``doc_id``, ``start`` (ids of the document before the piece), ``length``,
    ``ids`` (little-endian unsigned 32-bit numbers) and ``doc_tokens`` (ids of
    the document). A null or empty text is one piece that holds ``end_id`` only.
    Repeated rows are separate documents; other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    size, end = 4 * window, np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_ids(definition.value)
        for batch in batches:
            rows: list[tuple] = []
            held = 0
            for doc_id, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
                ids = words.encode(text) + end
                rows += [(doc_id, at // 4, len(piece := ids[at:at + size]) // 4, piece, len(ids) // 4)
                         for at in range(0, len(ids), size)]
                held += len(ids)
                if held > 8_000_000:
                    yield _pieces(rows)
                    rows, held = [], 0
            if rows:
                yield _pieces(rows)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, start long, length long, ids binary, doc_tokens long")


def _pieces(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                      ["doc_id", "start", "length", "ids", "doc_tokens"])


class OpenWindows:
    """Open windows by remaining capacity, under a segment tree that counts them.

    Leaf ``c`` counts the windows with exactly ``c`` free places and every inner
    node its leaves' sum, so the tightest window for a piece is found in as many
    steps as the tree is high.
    """

    def __init__(self, window: int):
        self._leaves = 1 << window.bit_length()
        self._count = [0] * (2 * self._leaves)
        self._windows: list[list[int]] = [[] for _ in range(window + 1)]

    def put(self, number: int, free: int) -> None:
        self._windows[free].append(number)
        self._add(free, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return the window, and its free places, with the fewest that hold ``length``."""
        count, node = self._count, self._leaves + length
        while not count[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node *= 2
            if not count[node]:
                node += 1
        free = node - self._leaves
        self._add(free, -1)
        return self._windows[free].pop(), free

    def _add(self, free: int, change: int) -> None:
        node = self._leaves + free
        while node:
            self._count[node] += change
            node >>= 1


def best_fit_decreasing(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Window number and offset of each piece; no piece may be longer than ``window``."""
    number, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    opened, used = OpenWindows(window), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = opened.take_tightest(length)
        if found is None:
            found, used = (used, window), used + 1
        number[i], offset[i] = found[0], window - found[1]
        if found[1] > length:
            opened.put(found[0], found[1] - length)
    return number, offset


def place_pieces(pieces: DataFrame, window: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece, by its ``length`` (1 to ``window``).

    Pieces of a sequence lie one behind the other from offset 0. Groups of about
    ``GROUP_PIECES`` pieces are packed independently, dealt out evenly whatever
    their keys, so the work spreads and memory stays bounded. All other columns
    are kept; clashing ones are replaced. ``pieces`` should be a stored table,
    so that a repeated task deals out the same groups.
    """
    pieces = pieces.drop("sequence_id", "offset", "_group")
    groups = max(1, math.ceil(pieces.count() / GROUP_PIECES))

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        number, offset = best_fit_decreasing(rows["length"].to_numpy(), window)
        return rows.drop(columns="_group").assign(sequence_id=(int(key[0]) << 32) + number, offset=offset)

    dealt = pieces.withColumn("_group", F.pmod(F.monotonically_increasing_id(), F.lit(groups)))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.groupBy("_group").applyInPandas(run, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_file: str, window: int = 2048, end_id: int = 1) -> DataFrame:
    """Every piece of every document with its place in a training sequence and a checksum of its ids.

    Columns: ``doc_id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``,
    ``sequence_id``, ``offset``. The ids themselves come from ``cut_documents``;
    they stay out of the packing shuffle.
    """
    pieces = cut_documents(docs, tokenizer_file, window, end_id).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return place_pieces(materialize(pieces, "pieces"), window)
