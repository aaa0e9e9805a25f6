"""From raw documents to shards ready for training, stage by stage.

Each stage takes the session, the documents that the stage before it left and the folder of
the landing tables.  All but the last return documents with the columns they had.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakestrata.llm.common import stored
from lakestrata.llm.decontaminate import remove_contaminated
from lakestrata.llm.mixing import mixed_documents
from lakestrata.llm.quality import keep_good
from lakestrata.llm.sharding import shuffle_into_shards
from lakestrata.llm.simhash import drop_near_duplicates


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def unlike_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the mix of sources, repeated where their source is short of its target."""
    return mixed_documents(docs)


def training_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents in random order, with their shard and slot."""
    return shuffle_into_shards(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("near-duplicates", unlike_documents),
    ("benchmark decontamination", clean_documents),
    ("source mix", mixed_sources),
    ("shards", training_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each written before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
