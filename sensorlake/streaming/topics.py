"""Landing a broker topic: segments of records, start offsets, capped batches, each record once.

A topic is kept as a folder of segment files, as brokers keep it: records of a
partition in the order of their offsets, a bounded number in each file.  A
stream takes a bounded number of segments per batch.  Its checkpoint remembers
which ones it has read, and a batch that is run again replaces its own output.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_path
from ..sources.io import read_if_present
from ..tables import read_table
from .devices import decode_messages
from .runner import folder_stream, read_batches, run_to_batches

SEGMENT_RECORDS = 250_000
#: Most records of one batch, at least one segment.
BATCH_RECORDS = 16_000_000


def append_segments(records: DataFrame, topic: str, segment_records: int = SEGMENT_RECORDS) -> None:
    """Add records (partition, offset, ...) to the segments of a topic."""
    in_order = records.repartitionByRange("partition", "offset").sortWithinPartitions("partition", "offset")
    in_order.write.mode("append").option("maxRecordsPerFile", segment_records).parquet(topic)


def start_offsets(spark: SparkSession, topic: str, starting: str | Mapping[int, int], root: str) -> dict[int, int]:
    """First offset to read of each partition: ``earliest``, ``latest`` (what comes from now on) or given ones.

    Settled at the first start and kept under ``root``, so that a restart
    goes on from its checkpoint instead of skipping what came meanwhile.
    """
    kept = read_if_present(spark, f"{root}/start")
    if kept is None:
        if starting == "latest":
            ends = spark.read.parquet(topic).groupBy("partition").agg((F.max("offset") + 1).alias("offset")).collect()
            starting = {r["partition"]: r["offset"] for r in ends}
        offsets = [] if starting == "earliest" else list(starting.items())
        spark.createDataFrame(offsets, "partition int, offset bigint").coalesce(1).write.parquet(f"{root}/start")
        kept = spark.read.parquet(f"{root}/start")
    return {r["partition"]: r["offset"] for r in kept.collect()}


def land_device_topic(
    spark: SparkSession,
    topic: str,
    root: str,
    starting: str | Mapping[int, int] = "earliest",
    batch_records: int = BATCH_RECORDS,
    segment_records: int = SEGMENT_RECORDS,
) -> DataFrame:
    """Land all records that are new since the last call as typed rows under ``root``; returns everything landed.

    Neither the size of the batches nor a restart changes the result.  Late
    records and redeliveries under a new offset are kept.  A partition without
    a given start offset is read from its beginning.
    """
    offsets = start_offsets(spark, topic, starting, root)
    schema = spark.read.parquet(topic).schema
    records = folder_stream(spark, topic, schema, max_files=max(1, batch_records // segment_records))
    if offsets:
        first = F.create_map(*(F.lit(x) for pair in offsets.items() for x in pair))
        records = records.where(F.col("offset") >= F.coalesce(F.try_element_at(first, F.col("partition")), F.lit(0)))
    run_to_batches(decode_messages(records, "status", "location"), f"{root}/records", f"{root}/checkpoint")
    landed = read_batches(spark, f"{root}/records", decode_messages(spark.read.parquet(topic), "status", "location").schema)
    return landed.drop("batch_id")


def device_topic_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The device topic from its earliest offsets on, as typed records."""
    root = work_path(spark, "device-topic")
    append_segments(read_table(spark, folder, "device_stream"), f"{root}/topic")
    return land_device_topic(spark, f"{root}/topic", f"{root}/landed")
