"""Readers and writers: CSV, JSON, Parquet, timestamped exports, snapshots, JDBC and table listings."""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def new_run_id(now: dt.datetime | None = None) -> str:
    """Run id from the wall clock (``yyyyMMdd_HHmmss``), used to name one run's exports."""
    return (now or dt.datetime.now(dt.timezone.utc)).strftime("%Y%m%d_%H%M%S")


def read_csv(spark: SparkSession, path: str, sep: str = ",", schema: T.StructType | None = None) -> DataFrame:
    """Headered CSV; types are inferred only when no schema is given."""
    reader = spark.read.option("header", True).option("sep", sep)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def read_json_records(spark: SparkSession, path: str, field: str | None = None, schema: T.StructType | None = None) -> DataFrame:
    """Nested JSON documents: a top-level array of records, or an array under an envelope field."""
    reader = spark.read.option("multiLine", True)
    if schema is not None and field is None:
        reader = reader.schema(schema)
    df = reader.json(path)
    if field is not None:
        return df.select(F.inline(F.col(field)))
    return df


def read_if_present(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing is there; an unreadable one raises."""
    try:
        return (spark.read.schema(schema) if schema is not None else spark.read).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def union_sources(*dfs: DataFrame | None) -> DataFrame:
    """Concatenate by column name, keeping duplicates; absent sources are skipped."""
    present = [d for d in dfs if d is not None]
    if not present:
        raise ValueError("no source could be read")
    out = present[0]
    for d in present[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


def write_csv(df: DataFrame, root: str, run_id: str) -> str:
    """Headered CSV in gzip files, which readers of CSV open as they are."""
    path = f"{root.rstrip('/')}/csv/run_id={run_id}"
    df.write.mode("overwrite").option("header", True).option("timestampFormat", TIMESTAMP_FORMAT).csv(path, compression="gzip")
    return path


def write_json(df: DataFrame, root: str, run_id: str) -> str:
    """JSON Lines in gzip files, with timestamps as ``yyyy-MM-dd HH:mm:ss`` and nulls written out."""
    path = f"{root.rstrip('/')}/json/run_id={run_id}"
    (
        df.write.mode("overwrite")
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("ignoreNullFields", False)
        .json(path, compression="gzip")
    )
    return path


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite") -> str:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path, compression="zstd")
    return path


def write_export(df: DataFrame, root: str, run_id: str, formats: Sequence[str] = ("csv", "json", "parquet")) -> dict:
    """Export one DataFrame in several formats under one run id."""
    out = {}
    if "csv" in formats:
        out["csv"] = write_csv(df, root, run_id)
    if "json" in formats:
        out["json"] = write_json(df, root, run_id)
    if "parquet" in formats:
        out["parquet"] = write_parquet(df, f"{root.rstrip('/')}/parquet/run_id={run_id}")
    return out


def newest_run(spark: SparkSession, base: str) -> str:
    """The largest run id among the ``run_id=...`` folders in ``base``; only names are listed."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(base)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [entry.getPath().getName() for entry in files.listStatus(path)]
    runs = [n.removeprefix("run_id=") for n in names if n.startswith("run_id=")]
    if not runs:
        raise ValueError(f"no export in {base}")
    return max(runs)


def read_latest_export(spark: SparkSession, root: str, fmt: str = "parquet", schema: T.StructType | None = None) -> DataFrame:
    """The newest of several timestamped exports (``run_id=...`` folders) with its ``run_id``; no other is read."""
    base = f"{root.rstrip('/')}/{fmt}"
    run = newest_run(spark, base)
    path = f"{base}/run_id={run}"
    if fmt == "parquet":
        df = spark.read.parquet(path)
    elif fmt == "csv":
        reader = spark.read.option("header", True).option("timestampFormat", TIMESTAMP_FORMAT)
        df = (reader.schema(schema) if schema is not None else reader.option("inferSchema", True)).csv(path)
    else:
        reader = spark.read.option("timestampFormat", TIMESTAMP_FORMAT)
        df = (reader.schema(schema) if schema is not None else reader).json(path)
    return df.withColumn("run_id", F.lit(run))


def write_snapshot(df: DataFrame, path: str, order: Sequence[str], limit: int | None, updated_at: int) -> str:
    """Replace the snapshot at ``path``: ordered records and a one-row header.

    Returns the new version's folder, which ``current_version`` gives to
    readers; they find the version before until it is complete.

    ``records`` holds JSON lines in ``order`` across part files (only the
    first ``limit`` when given); ``header`` holds the update time in epoch
    seconds and the record count.  No task gathers all records.
    """
    rows = df.orderBy(*order)
    if limit:
        rows = rows.limit(limit)
    version = f"{path.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"
    rows.write.json(f"{version}/records")
    written = df.sparkSession.read.schema(rows.schema).json(f"{version}/records")
    written.agg(F.lit(updated_at).alias("updated_at"), F.count("*").alias("count")).write.json(f"{version}/header")
    switch_version(df.sparkSession, path, version)
    return version


def switch_version(spark: SparkSession, root: str, version: str) -> None:
    """Make the complete folder ``version`` the current one of ``root``.

    Each switch adds a pointer file and none is overwritten, so readers find
    the version before until the new pointer is there.
    """
    pointer = spark.createDataFrame([(version, time.time_ns())], "version string, written bigint")
    pointer.coalesce(1).write.mode("append").json(f"{root.rstrip('/')}/_current")


def current_version(spark: SparkSession, root: str) -> str | None:
    """The folder that ``root`` last switched to; None if nothing was ever written there."""
    try:
        pointers = spark.read.schema("version string, written bigint").json(f"{root.rstrip('/')}/_current")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return pointers.agg(F.max_by("version", "written")).first()[0]


def table_info(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count and column types of each named table, as one labelled list."""
    parts = [
        df.agg(F.count("*").alias("row_count")).select(
            F.lit(name).alias("table_name"),
            "row_count",
            F.lit(len(df.columns)).alias("column_count"),
            F.lit(", ".join(f"{c} {t}" for c, t in df.dtypes)).alias("columns"),
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def jdbc_write(df: DataFrame, url: str, table: str, mode: str = "append", batch_size: int = 1000, properties: dict | None = None) -> None:
    """Write to a relational database in batched inserts, one connection per task."""
    writer = df.write.mode(mode).option("batchsize", batch_size)
    writer.jdbc(url, table, properties=properties or {})


def jdbc_read(
    spark: SparkSession,
    url: str,
    table_or_query: str,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Read a table, or a query wrapped as ``(query) q``; partitioned reads split on a numeric column."""
    source = table_or_query if " " not in table_or_query.strip() else f"({table_or_query}) q"
    if partition_column:
        return spark.read.jdbc(
            url, source, column=partition_column, lowerBound=lower, upperBound=upper, numPartitions=partitions,
            properties=properties or {},
        )
    return spark.read.jdbc(url, source, properties=properties or {})
