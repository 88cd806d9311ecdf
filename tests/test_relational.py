"""Relational helpers on small made-up frames."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sensorlake.operators import relational


def test_run_sql_and_labelled_counts(spark):
    a = spark.createDataFrame([(1, "x"), (2, "y"), (2, "y")], "id int, s string")
    b = spark.createDataFrame([(2, "y")], "id int, s string")
    out = relational.run_sql(spark, "SELECT s, count(*) AS n FROM a GROUP BY s ORDER BY s", a=a)
    assert [tuple(r) for r in out.collect()] == [("x", 1), ("y", 2)]
    counts = {r.table_name: r.row_count for r in relational.labelled_counts(a=a, b=b).collect()}
    assert counts == {"a": 3, "b": 1}
    assert [tuple(r) for r in relational.table_difference(a, b).collect()] == [(1, "x")]


def test_standardize_names(spark):
    df = spark.createDataFrame([(1, 2)], "`Sensor ID` int, `Air-Quality` int")
    assert relational.standardize_names(df).columns == ["sensor_id", "air_quality"]
    with pytest.raises(ValueError):
        relational.standardize_names(spark.createDataFrame([(1, 2)], "`A b` int, `a-b` int"))


def test_orphans_duplicates_updates_defaults(spark):
    child = spark.createDataFrame([(1, 10), (2, 20), (3, None), (4, 10)], "id int, parent int")
    parent = spark.createDataFrame([(10,), (10,), (None,)], "parent int")
    assert sorted(r.id for r in relational.orphan_rows(child, parent, "parent").collect()) == [2, 3]
    dup = relational.duplicate_keys(child, ["parent"]).collect()
    assert [(r.parent, r.rows) for r in dup] == [(10, 2)]
    assert sorted(r.id for r in relational.duplicate_keys(child, ["parent"], rows=True).collect()) == [1, 4]
    updated = relational.update_where(child, F.col("parent") == 10, {"parent": 11, "flag": True})
    got = {r.id: (r.parent, r.flag) for r in updated.collect()}
    assert got == {1: (11, True), 2: (20, None), 3: (None, None), 4: (11, True)}
    filled = relational.fill_defaults(child, {"parent": F.col("id") * 100})
    assert {r.id: r.parent for r in filled.collect()}[3] == 300
