"""Warehouse fact and dimensions: values against SQL, surrogate keys by their properties, and a full load."""

from __future__ import annotations

import datetime
import os
import tempfile

import pytest

from sensorlake.plans import warehouse
from sensorlake.plans.etl import READING_SCHEMA
from sensorlake.plans.readings_sql import DISTINCT_READINGS
from sensorlake.plans.warehouse_sql import WAREHOUSE_FACT
from tests.frames import duckdb_over, rows_of_duckdb, rows_of_spark

FACT_VALUES = ["reading_id", "time_key", "recorded_at", "temperature_celsius", "humidity_percent", "pressure_hpa",
               "air_quality_aqi", "aqi_category"]


def _approx_equal(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= 1e-9 * max(1.0, abs(a))
    return a == b


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_fact_values_and_keys(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    fact = warehouse.warehouse_load(spark, folder)
    assert fact.columns == ["reading_id", "sensor_key", "location_key", "time_key", "recorded_at",
                            "temperature_celsius", "humidity_percent", "pressure_hpa", "air_quality_aqi", "aqi_category"]
    con = duckdb_over(folder)
    _, want = rows_of_duckdb(con, f"""
        SELECT reading_id, CAST(strftime(recorded_at AT TIME ZONE 'UTC', '%Y%m%d%H') AS BIGINT) AS time_key, recorded_at,
               temperature_celsius, humidity_percent, pressure_hpa, air_quality_aqi, aqi_category, sensor_id, location
        FROM ({WAREHOUSE_FACT})""")
    _, got = rows_of_spark(fact)
    got_by_id = {r[0]: r for r in got}
    assert len(got_by_id) == len(got) == len(want)
    sensor_keys, location_keys = {}, {}
    for w in want:
        g = got_by_id[w[0]]
        values = (g[0], g[3], g[4], g[5], g[6], g[7], g[8], g[9])
        assert all(_approx_equal(x, y) for x, y in zip(values, w[:8])), (values, w)
        sensor_keys.setdefault(g[1], set()).add(w[8])
        location_keys.setdefault(g[2], set()).add(w[9])
    # Equal sensors (locations) share one key and different ones differ.
    assert all(len(v) == 1 for v in sensor_keys.values())
    assert len({next(iter(v)) for v in sensor_keys.values()}) == len(sensor_keys)
    assert all(len(v) == 1 for v in location_keys.values())
    assert len({next(iter(v)) for v in location_keys.values()}) == len(location_keys)


def test_sensor_dimension(spark, data_root):
    folder = os.path.join(data_root, "odd")
    dim = warehouse.sensor_dimension(spark, folder).collect()
    keys = [r.sensor_key for r in dim]
    assert len(set(keys)) == len(keys) and min(keys) > 0
    con = duckdb_over(folder)
    _, want = rows_of_duckdb(con, f"""
        WITH r AS (SELECT reading_id, recorded_at, sensor_id, lower(trim(status)) AS status
                   FROM ({DISTINCT_READINGS})),
        m AS (SELECT status AS fs FROM r WHERE status IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, status LIMIT 1)
        SELECT sensor_id, arg_max(coalesce(status, fs), (recorded_at, reading_id)) AS status, count(*) AS readings
        FROM r, m GROUP BY sensor_id""")
    assert sorted((r.sensor_id, r.status, r.readings) for r in dim) == sorted(want)


def test_full_load_switches_versions(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    root = tempfile.mkdtemp(prefix="warehouse-")
    first = warehouse.load_warehouse(spark, folder, root)
    second = warehouse.load_warehouse(spark, folder, root)
    assert first["version"] != second["version"]
    assert warehouse.current_version(spark, root) == second["version"]
    assert second["fact_rows"] + second["unresolved_rows"] == second["clean_rows"]
    view = warehouse.register_star_views(spark, root)
    assert view.count() == second["fact_rows"]


def test_hourly_moving_average(spark, tmp_path):
    """Readings made up for the test: two in the first hour, then one an hour, and a gap before the last."""
    hours_and_temps = [(0, 10.0), (0, 20.0), (1, 18.0), (2, 21.0), (5, 30.0)]
    rows = [
        (i, datetime.datetime(2025, 3, 1, hour, i, tzinfo=datetime.timezone.utc), "s1", "lab a", temp, 40.0, 1000.0, 50.0, "active", None)
        for i, (hour, temp) in enumerate(hours_and_temps)
    ]
    spark.createDataFrame(rows, READING_SCHEMA).write.parquet(str(tmp_path / "sensor_readings.parquet"))
    got = warehouse.location_hourly_moving_avg(spark, str(tmp_path)).orderBy("hour").collect()
    assert [(r.location, r.hour, r.hourly_avg_temp, r.moving_avg_3) for r in got] == [
        ("Lab A", 0, 15.0, 15.0), ("Lab A", 1, 18.0, 16.5), ("Lab A", 2, 21.0, 18.0), ("Lab A", 5, 30.0, 23.0),
    ]
