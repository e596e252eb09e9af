"""Turns raw documents into a training mix, stage by stage.

Each stage takes all documents that the one before kept and returns those it
keeps, with the columns of ``documents``; the last returns the mix.  Between stages
the documents are written to the shared work folder, so a failure costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sentivol.llm.decontamination import without_benchmark_passages
from sentivol.llm.mixing import mixed_texts
from sentivol.llm.near_duplicates import keep_one_of_each_group
from sentivol.llm.secrets import mask_secrets
from sentivol.llm.tables import saved
from sentivol.llm.toxicity import without_toxic_documents
from sentivol.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that are more likely toxic than clean, as learned from all ``labels``."""
    return without_toxic_documents(docs, spark.read.parquet(table_path(sf_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies: runs of five words, similarity of 0.8 or more."""
    return keep_one_of_each_group(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold ten consecutive words of a ``benchmark`` item, or a whole shorter item."""
    return without_benchmark_passages(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mask_found_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps all documents and masks the secrets in them."""
    return mask_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mixes the sources by weight into shards of text."""
    return mixed_texts(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_text),
    ("secrets", mask_found_secrets),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"pipeline_{name}")
    return docs
