"""Token totals kept up to date by signed changes.

Totals by source, language and tokenizer version are sums of small change rows.
A new document adds its counts, a deleted one subtracts them, and a revised one
does both. Changes arrive in named batches, each stored once, so repeating a batch
after a failure changes nothing. A store folder holds for every batch the signed
counts of each changed document (``counts``) and their sums (``totals``).
"""

from __future__ import annotations

import base64
import time
import uuid
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.session import path_exists

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
GROUP = ["source", "lang", "tokenizer"]
VALUES = ["docs", "chars", "tokens"]
STATE = ["doc_id", "text_hash", *GROUP, "chars", "tokens"]
#: Texts are counted in stretches of about this many characters, cut before a word.
STRETCH = 200_000


def count_tokens(docs: DataFrame, ranks_file: str, tokenizer: str) -> DataFrame:
    """Size of every whole text in characters and tokens, with its source and language.

    ``tokenizer`` names the version the counts belong to. A null text counts as
    empty; null sources and languages are groups of their own. Columns beyond
    ``doc_id``, ``text``, ``source`` and ``lang`` are ignored.
    """
    with open(ranks_file, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf("long")
    def tokens(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pairs = (line.split() for line in ranks.value.splitlines())
        encoding = tiktoken.Encoding("counted", pat_str=SPLIT_PATTERN, special_tokens={},
                                     mergeable_ranks={base64.b64decode(piece): int(rank) for piece, rank in pairs})
        for column in columns:
            yield pa.array([sum(len(encoding.encode_ordinary(part)) for part in _stretches(text or "")) for text in column.to_pylist()],
                           pa.int64())

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64(text).alias("text_hash"), "source", "lang",
                       F.lit(tokenizer).alias("tokenizer"), F.length(text).cast("long").alias("chars"), tokens(text).alias("tokens"))


def _stretches(text: str) -> Iterator[str]:
    """Parts whose tokens together are those of the text: each cut is between a letter and the space before a letter."""
    start, at = 0, STRETCH
    while at < len(text):
        if text[at] == " " and text[at - 1].isalpha() and text[at + 1:at + 2].isalpha():
            yield text[start:at]
            start, at = at, at + STRETCH
        else:
            at += 1
    yield text[start:]


def inserted(counts: DataFrame) -> DataFrame:
    """Signed changes for documents that are new to the store."""
    return counts.select(*STATE, F.lit(1).alias("docs"))


def deleted(held: DataFrame) -> DataFrame:
    """Signed changes that take the given stored documents out again."""
    return held.select("doc_id", "text_hash", *GROUP, *[(-F.col(c)).alias(c) for c in ("chars", "tokens")], F.lit(-1).alias("docs"))


def revised(held: DataFrame, counts: DataFrame) -> DataFrame:
    """Changes from the ``held`` state of some documents to the new ``counts``: new, gone and altered ones.

    Covers a changed text, source or language and a new tokenizer version. Documents that are alike in
    both tables cause no rows; repeated rows count as often as they occur.
    """
    return inserted(counts.exceptAll(held.select(counts.columns))).unionByName(deleted(held.exceptAll(counts.select(held.columns))))


class TokenRollup:
    """A store of signed token counts under a folder that all workers share."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder.rstrip("/")

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Add a batch of changes; False, and no effect, if that batch is already committed.

        Every attempt writes the documents' counts first and then their sums as one
        file, which commits it. An interrupted attempt has no sums and never counts;
        of two attempts at once, the earlier does. An empty batch leaves no trace.
        """
        if path_exists(self._spark, f"{self._folder}/totals") and self._committed().where(F.col("batch") == batch).count():
            return False
        attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
        counts = f"{self._folder}/counts/attempt={attempt}"
        changes.select(*STATE, "docs").write.parquet(counts)
        sums = self._spark.read.parquet(counts).groupBy(*GROUP).agg(*[F.sum(c).alias(c) for c in VALUES])
        sums.select(F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt"), *GROUP, *VALUES).coalesce(1).write.mode(
            "append").parquet(f"{self._folder}/totals")
        return True

    def _committed(self) -> DataFrame:
        """The attempt that counts for each batch."""
        return self._spark.read.parquet(f"{self._folder}/totals").groupBy("batch").agg(F.min("attempt").alias("attempt"))

    def totals(self) -> DataFrame:
        """Documents, characters and tokens by source, language and tokenizer version; groups without documents are left out."""
        found = self._spark.read.parquet(f"{self._folder}/totals").join(self._committed(), ["batch", "attempt"])
        return found.groupBy(*GROUP).agg(*[F.sum(c).alias(c) for c in VALUES]).where("docs <> 0")

    def held(self) -> DataFrame:
        """The documents the totals now stand for, with their counts."""
        found = self._spark.read.parquet(f"{self._folder}/counts").join(self._committed().select("attempt"), "attempt")
        copies = found.withColumns({c: F.col(c) * F.col("docs") for c in ("chars", "tokens")}).groupBy(*STATE).agg(
            F.sum("docs").cast("int").alias("copies")).where("copies > 0")
        return copies.select(*STATE, F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).drop("copy")
