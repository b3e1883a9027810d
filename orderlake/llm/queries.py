"""Corpus queries over a data folder, each ``(spark, data_dir) -> DataFrame``.

The folder holds ``documents``, ``benchmark`` and ``embeddings`` as Parquet tables.
Public tokenizer files come from the folder in the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import (
    bloom_lm, decontamination, language_id, lattice_dedup, license_scan, packing, pii, repeated_text, sharding, simhash, token_rollup)
from orderlake.session import shared_dir
from orderlake.sources.tables import read_table


def vocabulary(name: str) -> str:
    """Path of a public tokenizer's file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _new_folder(spark: SparkSession, name: str) -> str:
    """A folder of its own for one run, in storage that all workers share."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def _remainder(divisor: int) -> Column:
    """A document's fixed place in one of ``divisor`` folds."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are nearly the same text, by fingerprints of three-word shingles."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled documents outside the held-out third."""
    docs = read_table(spark, data_dir, "documents")
    model = language_id.train(docs.where(_remainder(3) != 1), vocabulary("piece_bpe_32k.model"))
    return language_id.identify(docs.select("doc_id", (_remainder(3) == 1).alias("held_out"), "text"), model).drop("text", "fit")


def leaked_test_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items, in any order of their passages, and how much of each item."""
    found = decontamination.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", F.inline("leaks")).withColumn("coverage", F.col("matched") / F.col("words"))


def documents_with_surrogates(spark: SparkSession, data_dir: str, key: bytes = b"change me") -> DataFrame:
    """Every document's text with personal data and secrets replaced. Pass a ``key`` of your own to keep surrogates untraceable."""
    return pii.replace_entities(read_table(spark, data_dir, "documents").select("doc_id", "text"), key)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without the passages of 400 bytes found elsewhere, how much that drops, and a checksum of the bytes that remain.

    A character of which only some bytes remain shows as a replacement character in ``text``.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return repeated_text.remove_repeats(docs).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_removed", "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"), F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents, characters and tokens by source and language, from a rollup into which all documents are committed."""
    rollup = token_rollup.TokenRollup(spark, _new_folder(spark, "rollup"))
    counts = token_rollup.count_tokens(read_table(spark, data_dir, "documents"), vocabulary("byte_bpe_50k.tiktoken"), "byte_bpe_50k")
    rollup.commit("documents", token_rollup.inserted(counts))
    return rollup.totals()


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which embeddings with the same label point almost the same way, and which one of each group to keep."""
    return lattice_dedup.near_duplicates(read_table(spark, data_dir, "embeddings"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), vocabulary("word_bpe_49k.json"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A shard from 0 to 39 for every document, so that shards have nearly equal bytes, and its place there."""
    found = sharding.shard_documents(read_table(spark, data_dir, "documents"), _new_folder(spark, "shard-map"), shards=40)
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("position").alias("slot"),
                        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def document_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable each document's text is under a word-pair model learned outside the held-out fifth."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", (_remainder(5) == 1).alias("held_out"), "text")
    return bloom_lm.score(docs, bloom_lm.train(docs.where("NOT held_out")))


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document names licenses, which ones it names or quotes, and how much of it is license wording."""
    found = license_scan.scan(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    phrases = [phrase for texts in license_scan.PHRASES.values() for phrase in texts]
    named = found.select("doc_id", "n_words", "licensed_words", "matches", F.filter("matches", lambda m: m["template"].isin(phrases)).alias("named"))
    return named.select(
        "doc_id", "n_words", F.size("named").cast("long").alias("n_base"), F.array_min("named.start").alias("first_word"),
        F.array_max("named.start").alias("last_word"), _listed("named.label").alias("base_labels"), _listed("matches.label").alias("labels"),
        F.when(F.col("n_words") > 0, F.col("licensed_words") / F.col("n_words")).otherwise(0.0).alias("score"))


def _listed(labels: str) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")
