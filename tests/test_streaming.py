"""Stream jobs over several micro-batches agree with their batch twins and with pandas."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
import tempfile

import pandas as pd
import pytest

from sensorlake.streaming import runner, transactions

SCHEMA = "transaction_id string, product_category string, purchased_at timestamp, total_amount double"


def _transactions(seed: int = 5):
    """Made-up purchases in time order: one hot category, bursts inside a minute, a missing amount."""
    rng = random.Random(seed)
    t = dt.datetime(2025, 3, 1, 12, 0, 0)
    rows = []
    for i in range(240):
        t += dt.timedelta(seconds=rng.choice([0, 1, 5, 20, 70]))
        cat = "Electronics" if rng.random() < 0.6 else rng.choice(["Books", "Toys"])
        amount = None if i == 17 else round(rng.uniform(1, 1500), 2)
        rows.append((f"T{i:04d}", cat, t, amount))
    return rows


@pytest.fixture(scope="module")
def batches(spark):
    """The purchases split into four Parquet files, streamed one file per micro-batch."""
    rows = _transactions()
    folder = tempfile.mkdtemp(prefix="stream-in-")
    for part in range(4):
        chunk = rows[part * 60 : (part + 1) * 60]
        spark.createDataFrame(chunk, SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"part{part}"))
    schema = spark.createDataFrame([], SCHEMA).schema
    return rows, [os.path.join(folder, f"part{p}") for p in range(4)], schema


def _stream(spark, paths, schema):
    staging = tempfile.mkdtemp(prefix="stream-files-")
    for i, p in enumerate(paths):
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(staging, f"{i:03d}-{f}"))
    return runner.folder_stream(spark, staging, schema, max_files=1)


def test_trailing_category_stream_matches_batch(spark, batches):
    rows, paths, schema = batches
    out, chk = runner.scratch(spark, "test-trailing")
    query = runner.run_to_batches(transactions.trailing_category_query(_stream(spark, paths, schema)), out, chk)
    assert query.lastProgress is not None
    streamed = runner.read_batches(spark, out, transactions.TRAILING_OUTPUT)
    assert streamed.select("batch_id").distinct().count() >= 4
    got = {r.transaction_id: r for r in streamed.collect()}
    batch = transactions.trailing_category_batch(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows) == len(batch)
    for b in batch:
        s = got[b.transaction_id]
        assert s.window_count == b.window_count
        assert math.isclose(s.window_sum, b.window_sum, abs_tol=1e-6)
        assert (s.window_mean is None and b.window_mean is None) or math.isclose(s.window_mean, b.window_mean, abs_tol=1e-6)

    # Brute force for a few rows: same category, time within the last 60 seconds.
    pdf = pd.DataFrame(rows, columns=["id", "category", "ts", "amount"])
    for _, r in pdf.sample(20, random_state=1).iterrows():
        w = pdf[(pdf.category == r.category) & (pdf.ts <= r.ts) & (pdf.ts >= r.ts - pd.Timedelta(seconds=60))]
        assert got[r.id].window_count == len(w)
        assert math.isclose(got[r.id].window_sum, w.amount.fillna(0).sum(), abs_tol=1e-6)


def test_running_statistics_match_pandas(spark, batches):
    rows, paths, schema = batches
    out, chk = runner.scratch(spark, "test-running")
    runner.run_to_batches(transactions.category_partials(_stream(spark, paths, schema)), out, chk, mode="complete")
    parts_schema = transactions.category_partials(spark.createDataFrame(rows, SCHEMA)).schema
    stats = transactions.combine_partials(runner.last_batch(runner.read_batches(spark, out, parts_schema))).first()
    pdf = pd.DataFrame(rows, columns=["id", "category", "ts", "amount"])
    assert stats.transactions == len(pdf)
    assert math.isclose(stats.revenue, pdf.amount.sum(), rel_tol=1e-9)
    assert math.isclose(stats.mean_amount, pdf.amount.mean(), rel_tol=1e-9)
    assert stats.max_amount == pdf.amount.max()
    assert math.isclose(stats.std_pop, pdf.amount.std(ddof=0), rel_tol=1e-9)
    assert dict(stats.category_counts) == pdf.category.value_counts().to_dict()


def test_no_state_gathers_all_rows_of_a_category_or_customer(spark, tmp_path):
    """Made-up purchases of one customer in one category, 25 seconds apart over three days, in one micro-batch."""
    start = dt.datetime(2025, 3, 1)
    rows = [(f"T{i}", "Books", start + dt.timedelta(seconds=25 * i), float(i % 1200), 7) for i in range(3 * 3456)]
    made = spark.createDataFrame(rows, SCHEMA + ", customer_id bigint")
    made.coalesce(1).write.parquet(str(tmp_path / "in"))
    for name, query, batch, buckets in (
        ("category", transactions.trailing_category_query, transactions.trailing_category_batch, 72),
        ("customer", transactions.fraud_query, transactions.fraud_batch, 3),
    ):
        stream = runner.folder_stream(spark, str(tmp_path / "in"), made.schema)
        run = runner.run_to_batches(query(stream), str(tmp_path / name), str(tmp_path / f"{name}-checkpoint"))
        assert max(p.stateOperators[0].numRowsUpdated for p in run.recentProgress) >= buckets
        got, want = spark.read.parquet(str(tmp_path / name)).drop("batch_id"), batch(made)
        if "rule" in got.columns:
            got = got.where("rule is not null")
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_fraud_screening_keeps_one_state_for_many_customers(spark):
    """Made-up purchases of 400 customers in one hour; the last one is unknown and ids are too large for a double."""
    start, large = dt.datetime(2025, 3, 1, 12), 2**60
    rows = [(f"T{c}-{i}", None if c == 399 else large + c, start + dt.timedelta(seconds=c + 25 * i), 20.0) for c in range(400) for i in range(4)]
    folder = tempfile.mkdtemp(prefix="stream-in-")
    tx = spark.createDataFrame(rows, "transaction_id string, customer_id bigint, purchased_at timestamp, total_amount double")
    tx.coalesce(1).write.parquet(f"{folder}/in")
    stream = transactions.fraud_query(runner.folder_stream(spark, f"{folder}/in", tx.schema))
    query = runner.run_to_batches(stream, f"{folder}/out", f"{folder}/checkpoint")
    assert 0 < max(p.stateOperators[0].numRowsTotal for p in query.recentProgress) <= transactions.CUSTOMER_GROUPS
    got = spark.read.parquet(f"{folder}/out").where("rule is not null").select("transaction_id", "customer_id", "rule")
    want = transactions.fraud_batch(tx).select(*got.columns)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
