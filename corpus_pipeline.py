"""From raw documents to packed training sequences, one stored table per stage.

Every stage takes ``(spark, docs, data_dir)``. All but the last return rows with the
columns of ``docs``, whatever these are named, ready for the next stage.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import decontamination, language_id, packing, pii, simhash
from orderlake.llm.queries import vocabulary
from orderlake.session import materialize
from orderlake.sources.tables import read_table

#: Documents that fit their likeliest language less than this are left out. A rare word or two may cost as much.
LEAST_LANGUAGE_FIT = -25.0


def _kept_whole(docs: DataFrame, *columns: str) -> DataFrame:
    """Documents as one column beside those an operator needs, so that its results replace nothing."""
    return docs.select(F.struct("*").alias("document"), *columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out texts without letters and those that fit no language of the labelled documents."""
    judged = language_id.identify(_kept_whole(docs, "text"), language_id.train(docs, vocabulary("piece_bpe_32k.model")))
    fits = (F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("fit") >= LEAST_LANGUAGE_FIT)
    return judged.where(fits).select("document.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates. ``docs`` must be a stored table, read in the same order each time."""
    numbered = _kept_whole(docs, "text").withColumn("row", F.monotonically_increasing_id())
    groups = simhash.near_duplicates(numbered.select(F.col("row").alias("doc_id"), "text"))
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("row"))
    return numbered.drop("text").join(first, "row", "left_semi").select("document.*")


def drop_leaked_test_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that contain items of the benchmark."""
    leaks = decontamination.find_leaks(_kept_whole(docs, "doc_id", "text"), read_table(spark, data_dir, "benchmark"))
    return leaks.where("size(leaks) = 0").select("document.*")


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data and secrets with surrogates and bring the character counts up to date.

    The key comes from the environment variable SURROGATE_KEY. Without it every run has a new random key, so nobody can trace surrogates back.
    """
    key = os.environ.get("SURROGATE_KEY", "").encode() or secrets.token_bytes(32)
    replaced = pii.replace_entities(_kept_whole(docs, "text"), key)
    return replaced.select(F.col("document").withField("text", F.col("text")).withField("n_chars", F.length("text").cast("long")).alias(
        "document")).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document's tokens in training sequences."""
    return packing.pack_documents(docs, vocabulary("word_bpe_49k.json"))


STAGES = [
    ("language ID", keep_known_languages),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_leaked_test_items),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take ``documents`` through all stages to packed training sequences."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
