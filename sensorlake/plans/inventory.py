"""Sensor inventory: sites, registry, staff, maintenance jobs and the activity log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import mysql_week
from ..operators.sequence import global_row_number
from ..session import small_side, with_scalars, work_path
from ..tables import TABLES, read_table
from .documents import read_current, write_version
from .readings import rank_rows, readings

AS_OF = "2025-06-01 00:00:00"


def _is_technician(role_col: str = "role"):
    return F.lower(F.trim(F.col(role_col))) == "technician"


def readings_with_site(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    """Distinct readings with the site_name reached through the registry; unknown sites dropped."""
    r = readings(spark, folder, "sensor_id", *cols)
    registry = read_table(spark, folder, "sensor_registry").select("sensor_id", "site_id")
    sites = read_table(spark, folder, "sites").select("site_id", "site_name")
    sensor_site = registry.join(sites, "site_id").select("sensor_id", "site_name")
    return r.join(small_side(sensor_site), "sensor_id")


def sensors_per_site(spark: SparkSession, folder: str) -> DataFrame:
    sites = read_table(spark, folder, "sites").select("site_id", "site_name")
    counts = read_table(spark, folder, "sensor_registry").groupBy("site_id").agg(F.count("*").alias("sensors"))
    return sites.join(counts, "site_id", "left").select(
        "site_id", "site_name", F.coalesce("sensors", F.lit(0)).cast("bigint").alias("sensors")
    )


def recent_technician_activity(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    log = read_table(spark, folder, "activity_log").dropDuplicates(["log_id"])
    staff = read_table(spark, folder, "staff").where(_is_technician()).select("user_id", "full_name")
    rows = log.join(small_side(staff), "user_id")
    order = [F.col("logged_at").desc(), F.col("log_id").desc()]
    top = rows.select("log_id", "user_id", "full_name", "activity", "logged_at").orderBy(*order).limit(k)
    return rank_rows(top, order).select("rank", "log_id", "user_id", "full_name", "activity", "logged_at")


def daily_temp_with_maintenance(spark: SparkSession, folder: str) -> DataFrame:
    """Mean temperature per site and day, and same-day jobs on sensors that reported there.

    Jobs are aggregated on their own before the join, so a sensor with two
    jobs on one day does not weight its readings twice.
    """
    r = readings_with_site(spark, folder, "recorded_at", "temperature_celsius").withColumn(
        "reading_date", F.to_date("recorded_at")
    )
    temps = r.groupBy("site_name", "reading_date").agg(F.avg("temperature_celsius").alias("avg_temp"))
    reporting = r.select("site_name", "reading_date", "sensor_id").distinct()
    jobs = read_table(spark, folder, "maintenance_jobs").select(
        "job_id", "sensor_id", F.col("job_date").alias("reading_date")
    )
    job_counts = (
        reporting.join(jobs, ["sensor_id", "reading_date"])
        .groupBy("site_name", "reading_date")
        .agg(F.count_distinct("job_id").alias("jobs"))
    )
    return temps.join(job_counts, ["site_name", "reading_date"], "left").select(
        "site_name", "reading_date", "avg_temp", F.coalesce("jobs", F.lit(0)).cast("bigint").alias("jobs")
    )


def technician_names(staff: DataFrame) -> DataFrame:
    """One row: the sorted names of all technicians (the staff table is a small dimension)."""
    return staff.where(_is_technician()).agg(F.sort_array(F.collect_list("full_name")).alias("technicians"))


def hot_readings_last_maintenance(spark: SparkSession, folder: str, threshold: float = 38.0) -> DataFrame:
    r = readings(spark, folder, "sensor_id", "temperature_celsius").where(F.col("temperature_celsius") > threshold)
    registry = read_table(spark, folder, "sensor_registry").select("sensor_id", "site_id")
    sites = read_table(spark, folder, "sites").select("site_id", "site_name")
    sensor_site = registry.join(sites, "site_id", "left").select("sensor_id", "site_name")
    last_job = read_table(spark, folder, "maintenance_jobs").groupBy("sensor_id").agg(
        F.max("job_date").alias("last_maintenance")
    )
    techs = technician_names(read_table(spark, folder, "staff"))
    out = (
        r.join(small_side(sensor_site), "sensor_id", "left")
        .join(small_side(last_job), "sensor_id", "left")
        .transform(with_scalars, techs)
    )
    return out.select(
        "reading_id", "sensor_id", "temperature_celsius", "site_name", "last_maintenance", "technicians"
    )


def most_maintained_sensors(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Top sensors by job count, then log lines mentioning each (case-insensitive substring).

    The top-k is taken first, so the substring join compares every log line
    with only k ids (a broadcast nested-loop join of bounded width).
    """
    jobs = read_table(spark, folder, "maintenance_jobs").groupBy("sensor_id").agg(F.count("*").alias("jobs"))
    order = [F.col("jobs").desc(), F.col("sensor_id")]
    top = rank_rows(jobs.orderBy(*order).limit(k), order)
    log = read_table(spark, folder, "activity_log").select(F.lower("activity").alias("_text"))
    ids = top.select("sensor_id", F.lower("sensor_id").alias("_id"))
    mentions = (
        log.join(F.broadcast(ids), F.col("_text").contains(F.col("_id")))
        .groupBy("sensor_id")
        .agg(F.count("*").alias("log_mentions"))
    )
    return top.join(mentions, "sensor_id", "left").select(
        "rank", "sensor_id", "jobs", F.coalesce("log_mentions", F.lit(0)).cast("bigint").alias("log_mentions")
    )


def weekly_site_trend(spark: SparkSession, folder: str, as_of: str = AS_OF, months: int = 6) -> DataFrame:
    r = readings_with_site(spark, folder, "recorded_at", "temperature_celsius")
    since = F.add_months(F.to_timestamp(F.lit(as_of)), -months)
    r = r.where((F.col("recorded_at") >= since) & F.col("temperature_celsius").isNotNull())
    d = F.to_date("recorded_at")
    per = r.groupBy("site_name", F.year(d).alias("year"), mysql_week(d).alias("week")).agg(
        F.avg("temperature_celsius").alias("avg_temp"), F.count("*").alias("readings")
    )
    order = [F.col("avg_temp").desc(), "site_name", "year", "week"]
    return global_row_number(per, order).select(
        "rank", "site_name", "year", "week", "avg_temp", "readings"
    )


def refresh_sensor_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    registry = read_table(spark, folder, "sensor_registry")
    last = read_table(spark, folder, "sensor_readings").groupBy("sensor_id").agg(F.max("recorded_at").alias("last_seen"))
    root = work_path(spark, "registry")
    write_version(registry.join(last, "sensor_id", "left"), root)
    return read_current(spark, root).select("sensor_id", "sensor_type", "site_id", "status", "last_seen")


NEW_JOBS = (
    ("S000-000002", "2025-06-01", "Routine calibration"),
    ("S000-000003", "2025-06-01", "Replaced battery pack"),
    ("S000-000002", "2025-06-02", "Cleaned intake filter"),
)


def append_with_ids(table: DataFrame, new_rows: DataFrame, id_col: str, order_col: str) -> DataFrame:
    """New rows numbered after the table's largest id, in ``order_col`` order (the new batch is small)."""
    top = table.agg(F.coalesce(F.max(id_col), F.lit(0)).alias("_max"))
    w = Window.orderBy(order_col)
    numbered = new_rows.transform(with_scalars, top).withColumn(id_col, F.col("_max") + F.row_number().over(w))
    return numbered.drop("_max", order_col)


def register_maintenance_jobs(spark: SparkSession, folder: str, new_jobs=NEW_JOBS) -> DataFrame:
    jobs = read_table(spark, folder, "maintenance_jobs")
    rows = [(i, s, d, desc) for i, (s, d, desc) in enumerate(new_jobs)]
    new = spark.createDataFrame(rows, "_i int, sensor_id string, job_date string, description string").withColumn(
        "job_date", F.to_date("job_date")
    )
    root = work_path(spark, "maintenance-jobs")
    write_version(jobs.unionByName(append_with_ids(jobs, new, "job_id", "_i")), root)
    added = read_current(spark, root).join(jobs.select("job_id"), "job_id", "left_anti")
    return added.select("job_id", "sensor_id", "job_date", "description")


def table_inventory(spark: SparkSession, folder: str) -> DataFrame:
    names = [t for t in TABLES if t != "events"]
    parts = [
        read_table(spark, folder, t).agg(F.count("*").alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count", F.lit(len(read_table(spark, folder, t).columns)).alias("column_count")
        )
        for t in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
