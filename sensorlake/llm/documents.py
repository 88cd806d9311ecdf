"""The ``documents`` table (doc_id, text, lang, source, n_chars) and its relatives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.session import ship_package


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of ``folder``; also makes this package importable in executor Python."""
    ship_package(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fresh_name(taken: list[str], name: str) -> str:
    """``name``, with underscores put before it until no column of ``taken`` has it."""
    while name.lower() in {c.lower() for c in taken}:
        name = f"_{name}"
    return name
