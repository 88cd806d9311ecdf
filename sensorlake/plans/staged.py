"""Daily temperature per site, computed twice (SQL over staged tables and DataFrame job) and reconciled."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table
from .inventory import readings_with_site
from ..session import with_scalars, work_path

# Reference form of the summary as SQL over the staged raw tables.
DAILY_SITE_TEMPERATURE_SQL = """
SELECT s.site_name,
       to_date(r.recorded_at) AS reading_date,
       avg(r.temperature_celsius) AS avg_temp,
       min(r.temperature_celsius) AS min_temp,
       max(r.temperature_celsius) AS max_temp,
       count(*) AS reading_count
FROM (
    SELECT reading_id, copy.sensor_id, copy.recorded_at, copy.temperature_celsius
    FROM (
        SELECT reading_id,
               min(struct(received_at, sensor_id, recorded_at,
                          nanvl(temperature_celsius, NULL) AS temperature_celsius)) AS copy
        FROM {readings}
        GROUP BY reading_id
    )
) r
JOIN {registry} g ON r.sensor_id = g.sensor_id
JOIN {sites} s ON g.site_id = s.site_id
WHERE r.temperature_celsius IS NOT NULL
GROUP BY s.site_name, to_date(r.recorded_at)
"""


def daily_site_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """DataFrame form: distinct readings with a known site and a temperature, per site and UTC date."""
    r = readings_with_site(spark, folder, "recorded_at", "temperature_celsius").where(
        F.col("temperature_celsius").isNotNull()
    )
    return r.groupBy("site_name", F.to_date("recorded_at").alias("reading_date")).agg(
        F.avg("temperature_celsius").alias("avg_temp"),
        F.min("temperature_celsius").alias("min_temp"),
        F.max("temperature_celsius").alias("max_temp"),
        F.count("*").alias("reading_count"),
    )


def reconcile(a: DataFrame, b: DataFrame, keys: list[str], col: str, tolerance: float = 0.01) -> DataFrame:
    """Keys whose values differ by more than ``tolerance`` or that exist on one side only."""
    left = a.select(*keys, F.col(col).alias("_a"))
    right = b.select(*keys, F.col(col).alias("_b"))
    both = left.join(right, keys, "full_outer")
    bad = F.col("_a").isNull() | F.col("_b").isNull() | (F.abs(F.col("_a") - F.col("_b")) > tolerance)
    return both.where(bad)


def run_staged_daily_summary(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Stage, compute two ways, gate on emptiness, reconcile and write the summary.

    Staging tables are replaced on every run (a fresh folder per run under
    ``root``).  Raises ``ValueError`` if a staged or summary table is empty or
    the two results disagree.
    """
    run = f"{root.rstrip('/')}/run-{uuid.uuid4().hex[:12]}"
    staged = {}
    for name, table in (("stg_readings", "sensor_readings"), ("stg_registry", "sensor_registry"), ("stg_sites", "sites")):
        read_table(spark, folder, table).write.mode("overwrite").parquet(f"{run}/{name}")
        staged[name] = spark.read.parquet(f"{run}/{name}")
        staged[name].createOrReplaceTempView(name)
    sql_summary = spark.sql(
        DAILY_SITE_TEMPERATURE_SQL.format(readings="stg_readings", registry="stg_registry", sites="stg_sites")
    )
    sql_summary.write.mode("overwrite").parquet(f"{run}/daily_site_temperature")
    summary = spark.read.parquet(f"{run}/daily_site_temperature")
    frame = daily_site_temperature(spark, folder)
    counts = (
        staged["stg_readings"].agg(F.count("*").alias("readings"))
        .transform(with_scalars, staged["stg_registry"].agg(F.count("*").alias("registry")))
        .transform(with_scalars, summary.agg(F.count("*").alias("summary")))
        .first()
    )
    empty = [k for k, v in counts.asDict().items() if v == 0]
    if empty:
        raise ValueError(f"empty tables: {empty}")
    keys = ["site_name", "reading_date"]
    for col in ("avg_temp", "min_temp", "max_temp", "reading_count"):
        diff = reconcile(summary, frame, keys, col).limit(1).count()
        if diff:
            raise ValueError(f"SQL and DataFrame summaries disagree on {col}")
    return summary


def staged_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The summary written by a full run: staged, checked for emptiness, computed two ways and reconciled."""
    return run_staged_daily_summary(spark, folder, work_path(spark, "staged-daily"))
