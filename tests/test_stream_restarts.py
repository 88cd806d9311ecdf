"""Stream jobs that are stopped and started again, on small inputs made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import random
import time

import pytest

from sensorlake.plans import readings
from sensorlake.session import work_path
from sensorlake.sources.io import current_version
from sensorlake.streaming import runner, transactions

START = dt.datetime(2025, 5, 31, 12)
TOPIC = "key string, value string, topic string, partition int, offset bigint, timestamp timestamp"
SALES = "transaction_id string, customer_id bigint, purchased_at timestamp, total_amount double"


def messages(first: int, last: int) -> list[tuple]:
    """One message every two seconds, from three devices in turn."""
    rows = []
    for i in range(first, last):
        ts = START + dt.timedelta(seconds=2 * i)
        value = {"device_id": f"d{i % 3}", "ts": int(ts.replace(tzinfo=dt.timezone.utc).timestamp() * 1000), "temperature": 20 + i % 7}
        rows.append((f"d{i % 3}", json.dumps(value | {"humidity": 50.0, "pressure": 1000.0, "battery": 100 - i % 5}), "t", 0, i, ts))
    return rows


def test_fraud_totals_run_on_after_a_restart(spark):
    rng = random.Random(4)
    rows = [(f"T{i}", rng.randrange(5), START + dt.timedelta(seconds=12 * i), rng.choice([None, 10.0, 600.0, 1500.0])) for i in range(120)]
    root, source = work_path(spark, "fraud"), work_path(spark, "fraud-in")
    for part in (rows[:70], rows[70:]):
        spark.createDataFrame(part, SALES).coalesce(1).write.mode("append").parquet(source)
        stream = runner.folder_stream(spark, source, spark.createDataFrame([], SALES).schema)
        got = transactions.run_fraud_screening(spark, stream, root)
    want = transactions.fraud_batch(spark.createDataFrame(rows, SALES)).collect()
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want), key=str)
    totals = spark.read.parquet(f"{root}/totals").orderBy("batch_id").collect()
    fraud = sum(r.rule != "high_value" for r in want)
    assert totals[0].events == 70
    assert tuple(totals[-1])[:4] == (120, fraud, len(want) - fraud, pytest.approx(fraud / 120))


def test_removed_deliveries_are_reported(spark):
    row = (1, START, "s", " cold_room_a", 1.0, float("nan"), 2.0, 3.0, "ACTIVE ", START)
    later = (*row[:-1], START + dt.timedelta(hours=1))
    schema = (
        "reading_id bigint, recorded_at timestamp, sensor_id string, location string, temperature_celsius double,"
        " humidity_percent double, pressure_hpa double, air_quality_aqi double, status string, received_at timestamp"
    )
    root = work_path(spark, "distinct")
    clean = readings.write_distinct_readings(spark.createDataFrame([later, row, row, (2, *row[1:])], schema), root)
    assert sorted((r.reading_id, r.location, r.status, r.received_at) for r in clean.collect()) == [(i, "Cold_Room_A", "active", START) for i in (1, 2)]
    assert tuple(spark.read.parquet(f"{root}/report").first()) == (4, 2, 2)
