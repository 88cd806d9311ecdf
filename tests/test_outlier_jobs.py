"""Outlier jobs over the given tables: properties that hold whatever the exact scores are."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from sensorlake.plans import quality, readings


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_isolation_outliers_flag_a_tenth_and_every_impossible_value(spark, data_root, tables):
    out = quality.isolation_outliers(spark, os.path.join(data_root, tables))
    stats = out.agg(
        F.count("*").alias("n"),
        F.count_distinct("reading_id").alias("ids"),
        F.avg(F.col("is_outlier").cast("double")).alias("share"),
        F.count_if(~F.col("temperature_celsius").between(-50, 60) & ~F.col("is_outlier")).alias("missed"),
        F.min("score").alias("lo"),
        F.max("score").alias("hi"),
    ).first()
    assert stats.n == stats.ids
    assert 0.09 <= stats.share <= 0.11
    assert stats.missed == 0
    assert 0.0 < stats.lo <= stats.hi <= 1.0


def test_isolation_outliers_do_not_depend_on_partitioning(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    first = {r.reading_id: (r.score, r.is_outlier) for r in quality.isolation_outliers(spark, folder).collect()}
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        second = {r.reading_id: (r.score, r.is_outlier) for r in quality.isolation_outliers(spark, folder).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert first == second


def test_before_and_after_cleaning_work_out_distinct_readings_once(spark, sf_small):
    files = readings.cleaning_before_after(spark, sf_small).inputFiles()
    assert files and not any("sensor_readings" in f for f in files)
