"""Quantiles, cleaning, isolation forest and scalar attachment against brute force."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorlake.operators import cleaning, quantiles
from sensorlake.session import with_scalars


@pytest.fixture
def tiny_refinement(monkeypatch):
    """Few buckets and a tiny final slice so that small input needs several refinement rounds."""
    monkeypatch.setattr(quantiles, "BUCKETS", 4)
    monkeypatch.setattr(quantiles, "FINAL_ROWS", 3)


def _groups(seed: int = 3):
    rng = random.Random(seed)
    rows = []
    for g, n in (("hot", 500), ("small", 7), ("one", 1), ("ties", 30)):
        for _ in range(n):
            if g == "ties":
                v = rng.choice([1.0, 1.0, 2.0, 5.0])
            else:
                v = rng.choice([None, rng.gauss(10, 4), rng.gauss(10, 4), float(rng.randint(0, 3))])
            rows.append((g, v))
    rows.append(("nulls", None))
    return rows


@pytest.mark.parametrize("refine", [False, True])
def test_exact_percentiles_match_numpy(spark, request, refine):
    if refine:
        request.getfixturevalue("tiny_refinement")
    rows = _groups()
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.25, 0.5, 0.9, 1.0]
    out = {r.g: r for r in quantiles.exact_percentiles(df, "v", probs, ["g"]).collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert set(out) == set(groups)
    for g, vals in groups.items():
        assert out[g].n == len(vals)
        want = np.percentile(np.array(vals), [p * 100 for p in probs], method="linear")
        got = [out[g][f"p_{i}"] for i in range(len(probs))]
        assert np.allclose(got, want), (g, got, want)


def test_exact_medians_one_row(spark):
    df = spark.createDataFrame([(1.0, 4.0), (3.0, None), (2.0, 8.0), (None, 6.0)], "a double, b double")
    row = quantiles.exact_medians(df, ["a", "b"]).collect()
    assert len(row) == 1 and row[0].a == 2.0 and row[0].b == 6.0


def test_most_frequent_ties_to_smallest(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,), (None,), (None,)], "x string")
    assert cleaning.most_frequent(df, "x").first().x == "a"


def test_most_frequent_values_break_number_ties_numerically(spark):
    df = spark.createDataFrame(
        [(1243.81, "b"), (39.64, "a"), (1243.81, "b"), (39.64, "a"), (5.0, None)], "x double, s string"
    )
    row = cleaning.most_frequent_values(df, ["x", "s"]).first()
    assert row.x == 39.64 and row.s == "a"


def test_fill_group_mean_and_redeliveries(spark):
    df = spark.createDataFrame(
        [(1, "n", 1.0), (2, "n", None), (3, "n", 3.0), (4, "s", None), (5, None, None), (6, None, 9.0)],
        "id int, loc string, v double",
    )
    got = {r.id: r.v for r in cleaning.fill_group_mean(df, ["v"], "loc").collect()}
    assert got == {1: 1.0, 2: 2.0, 3: 3.0, 4: None, 5: None, 6: 9.0}
    whole = {r.id: r.v for r in cleaning.fill_group_mean(df, ["v"], None).collect()}
    assert whole[2] == pytest.approx(13.0 / 3)

    copies = spark.createDataFrame(
        [(1, "x", 5), (1, "x", 3), (2, "y", 4), (2, None, 1), (2, None, 2)], "id int, s string, arrived int"
    )
    kept = sorted((tuple(r) for r in cleaning.drop_redeliveries(copies, "arrived").collect()), key=str)
    assert kept == sorted([(1, "x", 3), (2, None, 1), (2, "y", 4)], key=str)


def test_with_scalars_adds_one_row_values(spark):
    df = spark.range(5)
    out = df.transform(with_scalars, df.agg(F.max("id").alias("top"), F.count("*").alias("n")))
    assert [(r.id, r.top, r.n) for r in out.collect()] == [(i, 4, 5) for i in range(5)]
