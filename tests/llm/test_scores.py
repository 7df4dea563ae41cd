"""Held-out accuracy of the classifiers, and what they make of odd rows."""

import os

from pyspark.sql import functions as F

from corpus_pipeline import known_language
from orderpulse.llm.language import document_languages, fit_language_model, identify_languages
from orderpulse.llm.quality import document_quality, fit_quality_model, score_quality, term_rarity


def test_languages_of_held_out_documents(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    truth = spark.read.parquet(f"{tables}/documents.parquet").where("lang is not null").select("doc_id", "lang")
    judged = document_languages(spark, tables).where("held_out").join(truth, "doc_id")
    assert judged.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_quality_of_held_out_documents(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    truth = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "quality")
    judged = document_quality(spark, tables).where("held_out").join(truth, "doc_id")
    assert judged.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.95


def test_odd_texts_and_missing_labels(spark, made_up_docs, made_up_texts):
    docs = made_up_docs.withColumn("lang", F.lit(None).cast("string"))
    untaught = identify_languages(spark, docs, fit_language_model(docs)).collect()
    assert {(r.lang_pred, r.score) for r in untaught} == {("und", 0.0)}
    taught = identify_languages(spark, docs, fit_language_model(docs.withColumn("lang", F.lit("xx")))).collect()
    assert {r.doc_id for r in taught if r.lang_pred == "und"} == {0, 1, 2, 15} and len(taught) == docs.count()
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    rarity = term_rarity(docs)
    assert {r.score for r in score_quality(spark, docs, fit_quality_model(docs, labels, rarity)).collect()} == {0.5}
    labels = spark.createDataFrame([(5, 1), (12, 0), (14, 1), (None, 1), (8, None)], "doc_id bigint, quality int")
    scores = {r.doc_id: r.score for r in score_quality(spark, docs, fit_quality_model(docs, labels, rarity)).collect()}
    assert len(scores) == len(made_up_texts) and all(0 <= x <= 1 for x in scores.values())


def test_unlabelled_documents_pass_the_language_stage(spark, made_up_docs):
    docs = made_up_docs.withColumn("lang", F.lit(None).cast("string"))
    kept = known_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r.doc_id for r in docs.collect() if r.doc_id not in (0, 1, 2, 15))
