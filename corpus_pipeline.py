"""Prepares a corpus for training: from raw documents to token ids.

Each stage takes all that the one before it kept, and its output is written as
Parquet and read again, so a stage can be repeated without those before it.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labcube.llm import byte_bpe, mixing, near_duplicates, quality, secret_scan
from labcube.llm.common import read_table, saved


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return near_duplicates.keep_one(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces credentials in the texts; keeps all documents."""
    return secret_scan.mask(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or thins out documents so that sources reach their target weights."""
    return mixing.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds the token ids of each text."""
    return byte_bpe.encode_column(docs)[0]


STAGES = [
    ("quality rules", drop_poor_quality),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a table folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), "corpus-" + name.replace(" ", "-"))
    return docs
