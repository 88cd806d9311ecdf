"""Runs of the sensor ETL: what a configuration switches on and off, and what is written."""

from __future__ import annotations

import datetime as dt
import time

import pytest

from sensorlake.plans import etl
from sensorlake.session import work_path


def reading(n: int, temperature: float | None, location: str = "lab", hour: int | None = None):
    """A made-up reading of one sensor; all but its temperature is the same."""
    at = dt.datetime(2025, 3, 1, n if hour is None else hour)
    return (n, at, "s1", location, temperature, 50.0, 1000.0, 40.0, None, at)


@pytest.fixture(scope="module")
def folder(spark):
    """Four readings with a gap of two, the last one sent twice, and a second table with one more."""
    root = work_path(spark, "readings")
    rows = [reading(1, 10.0), reading(2, None), reading(3, None), reading(4, 40.0), reading(4, 40.0)]
    spark.createDataFrame(rows, etl.READING_SCHEMA).write.parquet(f"{root}/sensor_readings.parquet")
    spark.createDataFrame([reading(5, 70.0)], etl.READING_SCHEMA).write.parquet(f"{root}/late_readings.parquet")
    spark.createDataFrame([], etl.READING_SCHEMA).write.parquet(f"{root}/no_readings.parquet")
    return root


def temperatures(spark, folder, **settings):
    rows = etl.process_readings(etl.read_raw(spark, folder), config=etl.EtlConfig(**settings))
    return [r.temperature_celsius for r in rows.orderBy("reading_id").collect()]


@pytest.mark.parametrize(
    ("settings", "expected"),
    [
        ({}, [10, 10, 10, 40]),
        ({"distinct": False}, [10, 10, 10, 40, 40]),
        ({"carry_limit": 1}, [10, 10, 20, 40]),
        ({"carry": False}, [10, 25, 25, 40]),
        ({"location_mean": False, "carry_limit": 1}, [10, 10, None, 40]),
        ({"carry": False, "location_mean": False}, [10, None, None, 40]),
    ],
)
def test_each_step_can_be_switched(spark, folder, settings, expected):
    assert temperatures(spark, folder, **settings) == expected


def test_only_chosen_outputs_are_written(spark, folder):
    config = etl.EtlConfig(**{"summaries": ["daily"], "formats": ["json"], "features": False, "statistics": False})
    run = etl.run_sensor_etl(spark, folder, work_path(spark, "run"), config=config)
    assert (list(run["summaries"]), list(run["exports"]), list(run["reports"])) == (["daily"], ["json"], ["quality"])
    assert spark.read.parquet(run["processed"]).columns == list(etl.PROCESSED_COLUMNS)
    sections = {r.section for r in etl.run_figures(spark, run).select("section").distinct().collect()}
    assert sections == {"manifest", "export", "daily"}
    for wrong in ({"formats": ["xls"]}, {"summaries": ["yearly"]}):
        with pytest.raises(ValueError, match="unknown"):
            etl.EtlConfig(**wrong)


def test_several_sources_are_one_run(spark, folder):
    config = etl.EtlConfig(sources=("sensor_readings", "late_readings", "absent_readings"), preview_rows=2)
    run = etl.run_sensor_etl(spark, folder, work_path(spark, "run"), run_id="r1", config=config)
    assert (run["rows_read"], run["rows_processed"]) == (6, 5)
    preview = spark.read.parquet(run["reports"]["preview"])
    assert [r.reading_id for r in preview.orderBy("reading_id").collect()] == [1, 2]
    missing = {r.column_name: r.missing for r in spark.read.parquet(run["reports"]["missing"]).collect()}
    assert missing["temperature_celsius"] == 0 and missing["comfort_index"] == 2
    steps = {r.step: r.rows for r in spark.read.json(run["manifest"]).collect()}
    assert steps["hourly"] == 5 and steps["preview"] == 2
    with pytest.raises(ValueError, match="no source"):
        etl.read_raw(spark, folder, ["absent_readings"])


def test_a_run_without_readings_writes_empty_outputs(spark, folder):
    run = etl.run_sensor_etl(spark, folder, work_path(spark, "run"), config=etl.EtlConfig(sources=("no_readings",)))
    figures = {(r.section, r.item, r.metric): r.value for r in etl.run_figures(spark, run).collect()}
    assert figures["manifest", "processed", "rows"] == figures["export", "csv", "rows"] == 0
    assert figures["statistics", "pressure_hpa", "median"] is None
    assert figures["quality", "raw", "completeness"] is None


def test_text_exports_are_compressed(spark, folder):
    run = etl.run_sensor_etl(spark, folder, work_path(spark, "run"))
    for fmt in ("csv", "json"):
        files = spark.read.format("text").load(run["exports"][fmt]).inputFiles()
        assert files and all(f.endswith(f".{fmt}.gz") for f in files)


def shuffle_files(spark) -> set[str]:
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {f for f in blocks.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in f}


def test_a_run_leaves_no_shuffles_on_disk(spark, folder):
    before = shuffle_files(spark)
    etl.run_sensor_etl(spark, folder, work_path(spark, "run"), config=etl.EtlConfig(formats=("parquet",)))
    until = time.monotonic() + 5
    while (left := shuffle_files(spark) - before) and time.monotonic() < until:
        time.sleep(0.1)
    assert not left
