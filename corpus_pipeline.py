"""Documents to training tokens, in five stages.

Each stage takes (spark, docs, root), works on all rows that the stage
before it kept, and is written before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicflow.llm import bpe, exact_dedup, language, mixing, near_duplicates
from civicflow.llm.text import documents, stored, text_settings


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leaves out documents without a language."""
    text_settings(spark)
    return language.keep_identified(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document for each text."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    text_settings(spark)
    return near_duplicates.keep_one_of_each_group(docs)


def mix_domains(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leaves out or repeats documents until the domains have their shares."""
    return mixing.mixed(docs, mixing.label_domains(spark.read.parquet(f"{root}/labels.parquet")))


def tokenise(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Adds the token ids of each text."""
    text_settings(spark)
    codec = bpe.corpus_codec(docs, bpe.default_vocabulary())
    return docs.withColumn("token_ids", bpe.encoded(docs["text"], codec))


STAGES = [
    ("language", identify_language),
    ("exact_duplicates", drop_exact_copies),
    ("near_duplicates", drop_near_copies),
    ("mixing", mix_domains),
    ("tokens", tokenise),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table under ``root``."""
    docs = documents(spark, root)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name)
    return docs
