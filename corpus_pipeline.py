"""From a table of documents to packed training windows.

:data:`STAGES` lists the steps. Each takes the session, the documents that the step before it kept
and the folder of the tables, and returns documents with the same columns; the last one returns the
packed pieces. :func:`run` writes each step's result as Parquet and hands the written table on, so a
lost executor costs at most the step it was working on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cohortlens.llm import language_id, ngram_join, packing, quality_rules, source_mixing, tokens
from cohortlens.sources.tables import fresh_path

#: Weights of the sources in the mix, taken in turn by source name.
SOURCE_WEIGHTS = (5, 2, 1)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without a letter and texts in no language that the labelled documents teach."""
    return language_id.known_language_filter(docs, language_id.train_language_model(docs))


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that fail a rule of the standard quality policy."""
    return quality_rules.quality_filter(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return ngram_join.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out or repeat documents so that the sources have their shares."""
    return source_mixing.mix_documents(docs, SOURCE_WEIGHTS)


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents into windows of 2048 token ids."""
    return packing.pack_documents(docs, tokens.tokenizer_path("byte_bpe_50k.tiktoken"))


STAGES = [
    ("language ID", keep_known_languages),
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_each),
    ("source mixing", mix_sources),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; the packed pieces, read from the last written table."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    for name, stage in STAGES:
        path = fresh_path(spark, f"corpus/{name.replace(' ', '_').lower()}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
