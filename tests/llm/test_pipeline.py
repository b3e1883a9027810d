import os

from pyspark.sql import functions as F

import corpus_pipeline
from orderlake.llm import queries
from orderlake.session import materialize


def test_stages_hand_on_documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    schema = docs.schema.simpleString()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = materialize(stage(spark, docs, os.path.join(data_root, "sf0.001")))
        assert kept.schema.simpleString() == schema
        assert 0.5 * docs.count() < kept.count() <= docs.count()
        docs = kept


def test_columns_of_any_name_pass_unchanged(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    names = ["score", "fit", "leaks", "row", "_row", "document", "component_id", "n_entities", "lang_pred"]
    docs = materialize(docs.withColumns({name: F.col("doc_id") * 7 for name in names}))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder))
    assert docs.count() > 100 and docs.where(" OR ".join(f"{name} <> doc_id * 7" for name in names)).count() == 0
    assert docs.where("n_chars <> length(text)").count() == 0


def test_only_texts_in_other_languages_are_left_out(spark, data_root):
    other = ["Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. Są oni obdarzeni rozumem i sumieniem.",
             "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. Heille on annettu järki ja omatunto.",
             "Όλοι οι άνθρωποι γεννιούνται ελεύθεροι και ίσοι στην αξιοπρέπεια και τα δικαιώματα."]
    short = ["En.", "De.", "Xylophonist."]
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).select("doc_id", "text", "lang")
    added = spark.createDataFrame([(-1 - i, text, None) for i, text in enumerate([*other, *short])], docs.schema)
    kept = corpus_pipeline.keep_known_languages(spark, docs.union(added), data_root)
    assert {r.text for r in kept.where("doc_id < 0").collect()} == set(short)
    assert kept.where("doc_id >= 0").count() >= 0.99 * docs.where(r"text RLIKE '\\p{L}'").count()


def test_odd_documents_reach_the_end(spark, data_root):
    packed = corpus_pipeline.run(spark, os.path.join(data_root, "odd"))
    row = packed.selectExpr("count(*)", "max(offset + length)", "min(length)").first()
    assert row[0] > 0 and row[1] <= 2048 and row[2] > 0


def test_queries_return_a_row_per_document(spark, data_root):
    folder = os.path.join(data_root, "odd")
    rows = spark.read.parquet(os.path.join(folder, "documents.parquet")).count()
    for query in (queries.near_duplicate_documents, queries.document_languages, queries.repeated_passages,
                  queries.sharded_documents, queries.document_probabilities):
        assert query(spark, folder).count() == rows, query
