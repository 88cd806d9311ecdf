"""Telemetry, session, price and topic jobs on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from sensorlake.operators.sequence import Plan
from sensorlake.plans import arrivals, catalog, logs
from sensorlake.session import work_path
from sensorlake.streaming import topics

DAY = dt.datetime(2025, 3, 1)


def at(hours: float) -> dt.datetime:
    return DAY + dt.timedelta(hours=hours)


READING = (
    "reading_id bigint, recorded_at timestamp, sensor_id string, location string, temperature_celsius double,"
    " humidity_percent double, pressure_hpa double, air_quality_aqi double, status string, received_at timestamp"
)


def reading(i: int, recorded: float, received: float, t: float = 20.0) -> tuple:
    return (i, at(recorded), "s", "Hall", t, 50.0, 1000.0, 10.0, "active", at(received))


def test_loads_by_arrival_date_match_one_load_and_can_be_repeated(spark):
    rows = [reading(1, 1, 2), reading(1, 1, 30, 99.0), reading(2, 3, 26), reading(3, 25, 26), reading(3, 25, 26), reading(4, 2, 50), reading(1, 1, 51)]
    raw = spark.createDataFrame(rows, READING)
    one, many = work_path(spark, "one"), work_path(spark, "many")
    first = DAY.date()
    days = [first + dt.timedelta(days=d) for d in range(3)]
    arrivals.load_arrivals(spark, raw, one, days[0], days[2])
    for day in [*days, days[1], days[0], days[2]]:
        arrivals.load_arrivals(spark, raw, many, day, day)

    def table(root: str) -> list[tuple]:
        return sorted(map(tuple, spark.read.parquet(f"{root}/readings").select(*raw.columns, "load_date").collect()))

    assert table(one) == table(many)
    assert [(r[0], r[4]) for r in table(one)] == [(1, 20.0), (2, 20.0), (3, 20.0), (4, 20.0)]
    log = [(days[0], 1, 1, 0, 0, 1), (days[1], 4, 2, 2, 1, 2), (days[2], 2, 1, 1, 1, 1)]
    assert sorted(map(tuple, arrivals.load_log(spark, one).collect())) == log
    assert sorted(map(tuple, arrivals.load_log(spark, many).collect())) == log


def test_a_load_leaves_untouched_dates_alone(spark):
    root = work_path(spark, "untouched")
    raw = spark.createDataFrame([reading(1, 1, 2), reading(2, 25, 26), reading(3, 26, 49)], READING)
    arrivals.load_arrivals(spark, raw, root, DAY.date(), at(24).date())
    files = {f for f in spark.read.parquet(f"{root}/readings").inputFiles() if "reading_date=2025-03-01" in f}
    arrivals.load_arrivals(spark, raw, root, at(48).date(), at(48).date())
    table = spark.read.parquet(f"{root}/readings")
    assert table.count() == 3
    assert files and files < set(table.inputFiles())


def message(partition: int, offset: int, value: dict | str) -> tuple:
    text = value if isinstance(value, str) else json.dumps(value)
    return ("d", text, "telemetry", partition, offset, at(offset / 60))


def test_topic_lands_once_across_batches_and_restarts(spark):
    schema = "key string, value string, topic string, partition int, offset bigint, timestamp timestamp"
    rows = [message(p, o, {"device_id": f"d{p}", "ts": 1000 * o + 999, "temperature": "hot" if o == 3 else o, "status": "ok"}) for p in (0, 1) for o in range(10)]
    rows[5] = message(0, 5, '{"device_id": "d0", "ts": 1')
    rows[6] = message(0, 6, {"device_id": None, "ts": 6000})
    records = spark.createDataFrame(rows, schema)
    root = work_path(spark, "topic")
    topics.append_segments(records.where("offset < 6"), f"{root}/log", 2)

    def land(name: str, **options) -> list[tuple]:
        landed = topics.land_device_topic(spark, f"{root}/log", f"{root}/{name}", segment_records=2, **options)
        return sorted((r.partition, r.offset) for r in landed.collect())

    early = [(p, o) for p in (0, 1) for o in range(6) if (p, o) != (0, 5)]
    assert land("small", batch_records=2) == early
    assert land("latest", starting="latest") == []
    topics.append_segments(records.where("offset >= 6"), f"{root}/log", 3)
    late = [(p, o) for p in (0, 1) for o in range(6, 10) if (p, o) != (0, 6)]
    assert land("small", batch_records=4) == sorted(early + late)
    assert land("small") == sorted(early + late)
    assert land("large") == sorted(early + late)
    assert land("latest", starting="latest") == late
    assert land("given", starting={0: 8, 1: 9}) == [(0, 8), (0, 9), (1, 9)]
    row = spark.read.parquet(f"{root}/large/records").where("partition = 1 and offset = 3").first()
    assert (row.temperature, row.status, row.event_time) == (None, "ok", dt.datetime(1970, 1, 1, 0, 0, 3))


def test_a_session_ends_after_more_than_half_an_hour(spark):
    minutes = [(0, 200, 5), (30, 404, None), (60, 200, 1), (60, 200, 1), (90.5, 500, None), (121, 200, 2)]
    rows = [("a", at(m / 60), "GET", f"/{s}", s, b) for m, s, b in minutes] + [("b", at(23.9), "GET", "/", 200, 1), ("b", at(24.2), "GET", "/", 200, 1)]
    df = spark.createDataFrame(rows, "ip string, request_time timestamp, method string, url string, status int, size bigint").repartition(4)
    got = [tuple(r) for r in logs.visitor_sessions(df).orderBy("ip", "session_start").collect()]
    assert got == [
        ("a", at(0), at(1), 4, 1, 2, 7),
        ("a", at(90.5 / 60), at(90.5 / 60), 1, 1, 1, 0),
        ("a", at(121 / 60), at(121 / 60), 1, 0, 1, 2),
        ("b", at(23.9), at(24.2), 2, 0, 1, 2),
    ]


@pytest.mark.parametrize("plan", [Plan(), Plan(hot_rows=0, bucket_rows=2)])
def test_a_returning_price_opens_a_new_period(spark, plan):
    prices = [10.0, 10.0, 5.0, 5.0, 5.0, 10.0, 10.0]
    rows = [(1, at(i), i, "EUR", 10.0, p, 0) for i, p in enumerate(prices)] + [(2, at(0), 99, "EUR", 1.0, 1.0, 0)]
    df = spark.createDataFrame(rows, "app_id bigint, fetched_at timestamp, response_id bigint, currency string, price_initial double, price_final double, discount_percent int")
    got = catalog.price_periods(df, plan).orderBy("app_id", "period").collect()
    assert [(r.app_id, r.period, r.valid_from, r.valid_to, r.price_final, r.polls) for r in got] == [
        (1, 1, at(0), at(2), 10.0, 2),
        (1, 2, at(2), at(5), 5.0, 3),
        (1, 3, at(5), None, 10.0, 2),
        (2, 1, at(0), None, 1.0, 1),
    ]
