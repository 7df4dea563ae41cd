"""Turn raw documents into training tokens, stage by stage.

Every stage takes the documents its predecessor kept and returns documents; the last one returns
their tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.llm import bpe, decontaminate, language, near_duplicates, repeats
from orderpulse.sources.tables import new_run_dir


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Name the language of unlabelled documents, and drop those in none: null texts and those without a letter."""
    return language.identify_languages(spark, docs, language.fit_language_model(docs), keep_all_columns=True)


def one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest doc_id."""
    return near_duplicates.drop_near_duplicates(spark, docs)


def without_repeats(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut passages that repeat earlier documents, and drop documents of which nothing is left."""
    kept = repeats.remove_repeats(spark, docs).where(F.length(F.trim("text")) > 0)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontaminate.drop_contaminated(spark, docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def tokens(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of every document, with a digest of what they decode to."""
    return bpe.encode_documents(spark, docs, bpe.read_vocabulary())


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("repeated passages", without_repeats),
    ("benchmark passages", without_benchmarks),
    ("tokens", tokens),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written to the shared folder."""
    docs, folder = spark.read.parquet(f"{tables}/documents.parquet"), new_run_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
