"""Jobs over schemaless device documents (nested ``data`` struct whose fields depend on the sensor type)."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.sequence import global_row_number
from ..session import work_path
from ..sources.io import current_version, switch_version
from ..tables import read_table
from .readings import rank_rows

AS_OF = "2025-06-01 00:00:00"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "device_documents")


def _ts(value: str) -> Column:
    return F.to_timestamp(F.lit(value))


def device_averages(spark: SparkSession, folder: str, sensor_type: str = "DHT22") -> DataFrame:
    docs = documents(spark, folder).where(F.upper("sensor_type") == sensor_type.upper())
    return docs.groupBy("device_id").agg(
        F.count("*").alias("documents"),
        F.avg("data.temperature").alias("avg_temperature"),
        F.avg("data.humidity").alias("avg_humidity"),
    )


def document_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    docs = documents(spark, folder).where(F.col("recorded_at").isNotNull() & F.col("data.temperature").isNotNull())
    per = docs.groupBy(F.to_date("recorded_at").alias("doc_date")).agg(
        F.avg("data.temperature").alias("avg_temperature"),
        F.min("data.temperature").alias("min_temperature"),
        F.max("data.temperature").alias("max_temperature"),
        F.count("*").alias("documents"),
    )
    # One row per day: the ranked set grows with the calendar, not with the documents.
    return global_row_number(per, [F.col("doc_date").desc()]).select("rank", *per.columns)


def latest_documents(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    docs = documents(spark, folder).where(F.col("recorded_at").isNotNull())
    order = [F.col("recorded_at").desc(), F.col("doc_id").desc()]
    top = docs.select("doc_id", "device_id", "recorded_at", "sensor_type").orderBy(*order).limit(k)
    return rank_rows(top, order).select("rank", "doc_id", "device_id", "recorded_at", "sensor_type")


def recent_documents(spark: SparkSession, folder: str, as_of: str = AS_OF, hours: int = 24) -> DataFrame:
    docs = documents(spark, folder)
    lo = _ts(as_of) - F.expr(f"INTERVAL {hours} HOURS")
    recent = docs.where((F.col("recorded_at") >= lo) & (F.col("recorded_at") < _ts(as_of)))
    return recent.groupBy(F.date_trunc("hour", "recorded_at").alias("hour_start")).agg(
        F.count("*").alias("documents"),
        F.avg("data.temperature").alias("avg_temperature"),
        F.avg("data.humidity").alias("avg_humidity"),
    )


def motion_documents(spark: SparkSession, folder: str) -> DataFrame:
    docs = documents(spark, folder).where(F.col("data.motion_detected") == F.lit(True))
    return docs.groupBy("device_id").agg(
        F.count("*").alias("motion_events"),
        F.max("data.motion_intensity").alias("max_intensity"),
        F.max("recorded_at").alias("last_motion_at"),
    )


def silent_devices(spark: SparkSession, folder: str, as_of: str = AS_OF, minutes: int = 5) -> DataFrame:
    """Registered devices with no document in [as_of - minutes, as_of], with their last document time."""
    registry = read_table(spark, folder, "sensor_registry").select(F.col("sensor_id"))
    docs = documents(spark, folder).select(F.col("device_id").alias("sensor_id"), "recorded_at")
    lo = _ts(as_of) - F.expr(f"INTERVAL {minutes} MINUTES")
    recent = docs.where(F.col("recorded_at").between(lo, _ts(as_of))).select("sensor_id")
    last_seen = docs.groupBy("sensor_id").agg(F.max("recorded_at").alias("last_seen"))
    silent = registry.join(recent, "sensor_id", "left_anti")
    return silent.join(last_seen, "sensor_id", "left").select("sensor_id", "last_seen")


# --- alerts ---------------------------------------------------------------------


def document_alerts(docs: DataFrame) -> DataFrame:
    """One alert per document and rule met (batch and stream alike; stateless)."""
    d = F.col("data")
    candidates = F.array(
        F.when(
            d["temperature"] > 30,
            F.struct(
                F.lit("high_temperature").alias("alert_type"),
                F.lit("high").alias("severity"),
                F.format_string("Temperature %.1f C above 30", d["temperature"]).alias("message"),
            ),
        ),
        F.when(
            (d["motion_detected"] == F.lit(True)) & (d["motion_intensity"] > 7),
            F.struct(
                F.lit("motion_detected").alias("alert_type"),
                F.lit("medium").alias("severity"),
                F.format_string("Motion of intensity %d", d["motion_intensity"]).alias("message"),
            ),
        ),
        F.when(
            d["light_intensity"] < 100,
            F.struct(
                F.lit("low_light").alias("alert_type"),
                F.lit("low").alias("severity"),
                F.format_string("Light intensity %d below 100", d["light_intensity"]).alias("message"),
            ),
        ),
    )
    alerts = docs.select("doc_id", "device_id", "recorded_at", F.explode(F.array_compact(candidates)).alias("a"))
    return alerts.select(
        "doc_id",
        "device_id",
        "recorded_at",
        F.col("a.alert_type").alias("alert_type"),
        F.col("a.severity").alias("severity"),
        F.lit(False).alias("acknowledged"),
        F.col("a.message").alias("message"),
    )


def device_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return document_alerts(documents(spark, folder)).drop("severity")


def alerts_per_device(spark: SparkSession, folder: str) -> DataFrame:
    alerts = document_alerts(documents(spark, folder))
    return alerts.groupBy("device_id").agg(
        F.count("*").alias("alerts"),
        F.count_if(F.col("severity") == "high").alias("high_alerts"),
        F.max("recorded_at").alias("latest_alert"),
    )


def acknowledge(alerts: DataFrame, condition: Column, as_of: str) -> DataFrame:
    """Set acknowledged and acknowledged_at on matching alerts; others keep false and null."""
    hit = F.coalesce(condition, F.lit(False))
    return alerts.withColumns(
        {
            "acknowledged": F.col("acknowledged") | hit,
            "acknowledged_at": F.when(hit, _ts(as_of)),
        }
    )


def acknowledge_alerts(spark: SparkSession, folder: str, device: str = "S000-000004", as_of: str = AS_OF) -> DataFrame:
    alerts = document_alerts(documents(spark, folder))
    out = acknowledge(alerts, F.col("device_id") == device, as_of)
    root = work_path(spark, "alerts")
    write_version(out, root)
    return read_current(spark, root).select("doc_id", "alert_type", "device_id", "acknowledged", "acknowledged_at")


# --- versioned tables: retention and archive ------------------------------------


def write_version(df: DataFrame, root: str) -> str:
    """Write ``df`` as a new version under ``root`` and switch to it."""
    version = f"{root.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"
    df.write.mode("overwrite").parquet(version)
    switch_version(df.sparkSession, root, version)
    return version


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest complete version under ``root``; None if nothing was ever written there."""
    version = current_version(spark, root)
    return None if version is None else spark.read.parquet(version)


def split_by_cutoff(docs: DataFrame, as_of: str = AS_OF, days: int = 7) -> tuple[DataFrame, DataFrame]:
    """(live, old): one shared cut-off; null times stay live."""
    cutoff = _ts(as_of) - F.expr(f"INTERVAL {days} DAYS")
    old = F.coalesce(F.col("recorded_at") < cutoff, F.lit(False))
    return docs.where(~old), docs.where(old)


def document_retention(spark: SparkSession, folder: str, as_of: str = AS_OF, days: int = 7) -> DataFrame:
    """The live collection after moving documents older than the cut-off to the archive."""
    root = work_path(spark, "retention")
    archive_documents(documents(spark, folder), f"{root}/live", f"{root}/archive", as_of, days)
    return read_current(spark, f"{root}/live").select("doc_id", "device_id", "recorded_at", "sensor_type")


def archive_documents(
    docs: DataFrame, live_root: str, archive_root: str, as_of: str = AS_OF, days: int = 7, keep_days: int = 30
) -> dict:
    """Move old documents to the archive without losing or doubling any.

    The archive gets the old documents appended, deduplicated on doc_id
    (a rerun adds nothing); the live collection is written as a new version
    and switched to; then archive rows older than ``keep_days`` are dropped
    as a separate retention step.
    """
    spark = docs.sparkSession
    live, old = split_by_cutoff(docs, as_of, days)
    previous = read_current(spark, archive_root)
    archive = old if previous is None else previous.unionByName(old.join(previous.select("doc_id"), "doc_id", "left_anti"))
    archive_version = write_version(archive, archive_root)
    live_version = write_version(live, live_root)
    kept = spark.read.parquet(archive_version)
    keep_from = _ts(as_of) - F.expr(f"INTERVAL {keep_days} DAYS")
    retained_version = write_version(kept.where(F.coalesce(F.col("recorded_at") >= keep_from, F.lit(True))), archive_root)
    return {"live": live_version, "archive": retained_version}


def encode_messages(docs: DataFrame) -> DataFrame:
    """Keyed JSON broker records; the value decodes back with the table's own schema."""
    value = F.to_json(F.struct(*[F.col(c) for c in docs.columns]), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
    return docs.select("doc_id", F.col("device_id").alias("key"), value.alias("value"))
