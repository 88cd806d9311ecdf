"""Incremental loads of readings by the date of their arrival, into a table partitioned by reading date."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.cleaning import first_copy
from ..session import cut_lineage, ensure_utc, work_path
from ..sources.io import read_if_present
from .readings import raw_readings

#: The newest dates are loaded one by one, all before them in one go.
DAILY_LOADS = 3


def load_arrivals(spark: SparkSession, raw: DataFrame, root: str, first: date, last: date) -> None:
    """Merge the deliveries that arrived from ``first`` to ``last`` into ``root``/readings and log them in ``root``/log.

    A reading counts for the first date that delivers it; later deliveries
    change nothing.  Several dates at once give the same table and log as one
    after the other.  Loading dates again replaces their rows by equal ones,
    so a load that was cut short is simply run again.  Only reading dates that
    the load touches are rewritten.
    """
    ensure_utc(spark)
    arrived = raw.where((F.col("received_at") >= F.lit(first)) & (F.col("received_at") < F.lit(last + timedelta(days=1))))
    deliveries = arrived.groupBy(F.to_date("received_at").alias("load_date")).agg(F.count("*").alias("delivered"))
    new = first_copy(arrived, "reading_id", "received_at").select(
        *raw.columns, F.to_date("received_at").alias("load_date"), F.to_date("recorded_at").alias("reading_date")
    )
    table = read_if_present(spark, f"{root}/readings")
    if table is not None:
        others = table.where(~F.col("load_date").between(F.lit(first), F.lit(last)))
        new = cut_lineage(new.join(others.select("reading_id"), "reading_id", "left_anti").select(*new.columns))
        # as many dates as the calendar has; they select the folders to read
        touched = [r[0] for r in new.select("reading_date").distinct().collect()]
        merged = others.where(F.col("reading_date").isin(touched)).select(*new.columns).union(new)
    else:
        new = merged = cut_lineage(new)
    # written aside first, as a folder can't be read and replaced at once
    merged = merged if table is None else cut_lineage(merged)
    by_date = merged.repartition("reading_date", F.hour("recorded_at"))
    by_date.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("reading_date").parquet(f"{root}/readings")

    days = new.groupBy("load_date", "reading_date").agg(F.count("*").alias("n"))
    late = F.sum(F.when(F.col("reading_date") < F.col("load_date"), F.col("n")).otherwise(0))
    loads = days.groupBy("load_date").agg(F.sum("n").alias("loaded"), late.alias("late"), F.count("*").alias("dates_touched"))
    counts = {c: F.coalesce(c, F.lit(0)).cast("bigint") for c in ("loaded", "late", "dates_touched")}
    log = deliveries.join(loads, "load_date", "left").withColumns(counts).withColumn("repeated", F.col("delivered") - F.col("loaded"))
    log = log.select("load_date", "delivered", "loaded", "repeated", "late", "dates_touched")
    log.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load_date").parquet(f"{root}/log")


def load_log(spark: SparkSession, root: str) -> DataFrame:
    """One row per date loaded so far."""
    return spark.read.parquet(f"{root}/log").select("load_date", "delivered", "loaded", "repeated", "late", "dates_touched")


def incremental_reading_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load all arrivals, the newest dates one after the other, and return the load log."""
    raw = raw_readings(spark, folder)
    root = work_path(spark, "arrivals")
    dates = sorted(r[0] for r in raw.select(F.to_date("received_at")).distinct().collect())
    daily = dates[-DAILY_LOADS:]
    if len(dates) > len(daily):
        load_arrivals(spark, raw, root, dates[0], daily[0] - timedelta(days=1))
    for day in daily:
        load_arrivals(spark, raw, root, day, day)
    return load_log(spark, root)
