"""Prepares raw documents for training a language model, stage by stage.

Each stage works on all rows that the stage before it kept; its result is stored
before the next one reads it.  The last stage adds the piece ids of the cleaned
texts.  ``run`` applies the stages to the documents of a folder, which also
holds the quality labels and the benchmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import personal_data, pieces, quality_votes, similar_documents, template_leaks
from eventide.llm.queries import held_out, piece_model
from eventide.session import ship_library, stored


def drop_poor_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    ship_library(spark)
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out())
    scored = quality_votes.score_quality(docs, quality_votes.fit_quality(docs, labels), "_quality")
    return scored.where("_quality >= 0.5").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of similar ones."""
    ship_library(spark)
    return similar_documents.one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a benchmark question."""
    ship_library(spark)
    return template_leaks.without_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with placeholders for personal data and the new text length."""
    ship_library(spark)
    cleaned = personal_data.redacted(docs, personal_data.fit_tagger(docs))
    return cleaned.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else cleaned


def add_piece_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with the piece ids of their texts."""
    ship_library(spark)
    return pieces.encoded(docs, piece_model())


STAGES = [
    ("quality classifier", drop_poor_quality),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("SentencePiece encoding", add_piece_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents`` of the folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.lower().replace(" ", "-"))
    return docs
