"""Turn the documents table into token ids for training, in five stored steps.

Each stage takes the session, the documents that its predecessor kept and the folder of the
stored tables, and returns documents; the last returns where each one's token ids are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.llm import common, decontamination, language, mixing, simhash, tokens


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told."""
    return language.in_known_language(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.without_near_duplicates(docs)


def outside_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold text of a benchmark item."""
    return decontamination.without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the source mix asks for."""
    return mixing.mixed_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the documents as token ids and return each one's place, length and checksum."""
    return tokens.tokenized(docs)


STAGES = [
    ("language", known_language),
    ("near duplicates", distinct_documents),
    ("benchmark", outside_benchmark),
    ("source mix", mixed_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written before the next stage reads it."""
    docs = common.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = common.stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
