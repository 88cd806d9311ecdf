"""Reading the named input tables from a folder (one Parquet file or folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .session import ensure_utc

TABLES = (
    "sites",
    "staff",
    "sensor_registry",
    "sensor_readings",
    "maintenance_jobs",
    "activity_log",
    "device_stream",
    "device_documents",
    "accounts",
    "shop_transactions",
    "access_log",
    "store_responses",
    "events",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table lazily; Catalyst prunes columns and pushes filters into the scan."""
    ensure_utc(spark)
    return spark.read.parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]
