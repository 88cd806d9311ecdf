"""From raw documents to shards for training: filter, deduplicate, decontaminate, mix, shard.

``run(spark, folder)`` applies the stages to the ``documents`` table.  Each
stage takes what the one before kept; its result is written as Parquet in the
shared checkpoint folder and read again for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.llm.contamination import drop_contaminated
from sensorlake.llm.curve_shards import shard_documents
from sensorlake.llm.documents import read_table
from sensorlake.llm.host_rules import keep_good_documents
from sensorlake.llm.mixing import mix_documents
from sensorlake.llm.near_duplicates import drop_near_duplicates
from sensorlake.session import cut_lineage


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or come from a rejected host."""
    return keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents of each source up to its target weight, repeating them where the target asks for it."""
    return mix_documents(docs)


def sharding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents into shards along a curve through source, language and size."""
    return shard_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("source mixing", source_mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of ``sf_dir`` after all stages, with shard and slot."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
