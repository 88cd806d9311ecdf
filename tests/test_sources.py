"""Writers and readers: snapshots, timestamped exports and CSV / JSON round trips."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from sensorlake.sources import io

ROWS = [(3, "c", 1.5), (1, "a", None), (2, "b", 2.5), (5, "e", 0.0), (4, "d", -1.0)]
SCHEMA = "id int, name string, x double"


def test_snapshot_is_ordered_with_header(spark):
    df = spark.createDataFrame(ROWS, SCHEMA).repartition(3)
    root = tempfile.mkdtemp(prefix="snapshot-")
    path = io.write_snapshot(df, os.path.join(root, "all"), ["id"], None, 1700000000)
    records = spark.read.schema(df.schema).json(f"{path}/records")
    assert sorted(r.id for r in records.collect()) == [1, 2, 3, 4, 5]
    header = spark.read.json(f"{path}/header").first()
    assert (header.updated_at, header["count"]) == (1700000000, 5)
    top = io.write_snapshot(df, os.path.join(root, "top"), ["id"], 2, 1700000001)
    assert sorted(r.id for r in spark.read.schema(df.schema).json(f"{top}/records").collect()) == [1, 2]
    assert spark.read.json(f"{top}/header").first()["count"] == 2
    # Readers go to the new version once it is complete; the one before stays whole.
    assert io.current_version(spark, os.path.join(root, "all")) == path
    newer = io.write_snapshot(df.where("id > 3"), os.path.join(root, "all"), ["id"], None, 1700000002)
    assert io.current_version(spark, os.path.join(root, "all")) == newer
    assert [spark.read.json(f"{p}/header").first()["count"] for p in (path, newer)] == [5, 2]


def test_latest_export_only(spark):
    root = tempfile.mkdtemp(prefix="exports-")
    df = spark.createDataFrame(ROWS, SCHEMA)
    io.write_export(df.where("id <= 2"), root, "20250101_000000", formats=("parquet",))
    io.write_export(df, root, "20250102_000000", formats=("parquet",))
    io.write_export(df.where("id = 1"), root, "20241231_235959", formats=("parquet",))
    latest = io.read_latest_export(spark, root, "parquet")
    assert sorted(r.id for r in latest.collect()) == [1, 2, 3, 4, 5]


def test_csv_and_json_round_trip(spark):
    root = tempfile.mkdtemp(prefix="files-")
    ts = dt.datetime(2025, 3, 1, 12, 30, 5)
    df = spark.createDataFrame([(1, "a,b", ts, 1.25), (2, None, None, None)], "id int, s string, t timestamp, x double")
    run = io.new_run_id(dt.datetime(2025, 3, 1))
    csv_path = io.write_csv(df, root, run)
    back = io.read_csv(spark, csv_path, schema=df.schema)
    assert sorted(back.collect(), key=lambda r: r.id) == sorted(df.collect(), key=lambda r: r.id)
    json_path = io.write_json(df, root, run)
    lines = spark.read.text(json_path).collect()
    assert any("2025-03-01 12:30:05" in r.value for r in lines)
    assert spark.read.json(json_path).where(F.col("id") == 1).first().s == "a,b"
