"""Odd input and repeated runs: what must be skipped, kept apart or raised."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sensorlake.functions.logs import parse_access_log
from sensorlake.operators.sequence import Plan, forward_fill, interpolate
from sensorlake.plans.catalog import successful_details
from sensorlake.plans.documents import read_current, write_version
from sensorlake.plans.staged import run_staged_daily_summary
from sensorlake.streaming.runner import read_batches, run_to_batches
from sensorlake.streaming.transactions import trailing_category_query


def test_an_empty_body_is_skipped(spark):
    rows = spark.createDataFrame([("appdetails", 200, "{}", 5)], "endpoint string, http_status int, body string, app_id long")
    assert successful_details(rows).count() == 0


def test_an_overlong_size_is_null(spark):
    line = '10.0.0.1 - - [01/Mar/2025:00:00:00 +0000] "GET /a HTTP/1.1" 200 ' + "9" * 20
    rows = parse_access_log(spark.createDataFrame([(line,)], "value string")).collect()
    assert [(r.status, r["size"]) for r in rows] == [(200, None)]


@pytest.mark.parametrize("fill", [forward_fill, interpolate])
def test_columns_keep_their_order_for_a_hot_key(spark, fill):
    rows = spark.createDataFrame([(i, "k", i, None if i % 3 else float(i)) for i in range(60)], "id long, key string, t long, v double")
    small, hot = (fill(rows, ["v"], "key", ["t", "id"], Plan(hot_rows=h)) for h in (10**6, 0))
    assert small.columns == hot.columns == rows.columns
    assert sorted(map(tuple, small.collect())) == sorted(map(tuple, hot.collect()))


def test_versions(spark, tmp_path):
    root = str(tmp_path / "table")
    assert read_current(spark, root) is None
    for n in (3, 5):
        write_version(spark.range(n), root)
        assert read_current(spark, root).count() == n


def test_unreadable_batches_raise(spark, tmp_path):
    schema = spark.range(1).schema
    assert read_batches(spark, str(tmp_path / "none"), schema).count() == 0
    (tmp_path / "bad").mkdir()
    (tmp_path / "bad" / "part-0.parquet").write_text("this is no Parquet file, made up for the test")
    with pytest.raises(Exception) as raised:
        read_batches(spark, str(tmp_path / "bad"), schema).count()
    assert not isinstance(raised.value, AssertionError)


def test_late_keys_do_not_end_the_stream(spark, tmp_path):
    """Three files, the last with rows far older than the watermark."""
    schema = "transaction_id string, product_category string, purchased_at timestamp, total_amount double"
    for k, minute in enumerate((50, 55, 1)):
        rows = [(f"{k}-{i}", f"c{k}", f"2025-03-01 00:{minute:02d}:{i:02d}", 1.0) for i in range(5)]
        spark.createDataFrame(rows, "a string, b string, c string, d double").select(
            F.col("a").alias("transaction_id"), F.col("b").alias("product_category"),
            F.to_timestamp("c").alias("purchased_at"), F.col("d").alias("total_amount"),
        ).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "in"))
    out = str(tmp_path / "out")
    run_to_batches(trailing_category_query(stream), out, str(tmp_path / "checkpoint"))
    assert spark.read.parquet(out).where("transaction_id like '0-%'").count() == 5


def test_an_empty_staging_table_fails_the_summary(spark, tmp_path):
    import os

    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for name in ("sensor_readings", "sensor_registry", "sites"):
        table = spark.read.parquet(f"{source}/{name}.parquet")
        (table.limit(0) if name == "sensor_readings" else table).write.parquet(str(tmp_path / f"{name}.parquet"))
    with pytest.raises(ValueError, match="empty"):
        run_staged_daily_summary(spark, str(tmp_path), str(tmp_path / "work"))


