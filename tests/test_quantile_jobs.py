"""Approximate quartiles stay within their stated rank error of the exact ones."""

from __future__ import annotations

import math
import os

import pytest

from sensorlake.plans import readings
from sensorlake.plans.readings_sql import CLEAN_LOCATION, DISTINCT_READINGS
from tests.frames import duckdb_over


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_approx_location_quartiles_rank_error(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    got = {r.location: r for r in readings.approx_location_quartiles(spark, folder).collect()}
    con = duckdb_over(folder)
    values = {}
    for loc, t in con.sql(
        f"SELECT {CLEAN_LOCATION} AS location, temperature_celsius FROM ({DISTINCT_READINGS}) "
        "WHERE temperature_celsius IS NOT NULL"
    ).fetchall():
        values.setdefault(loc, []).append(t)
    assert set(got) == set(values)
    for loc, vals in values.items():
        vals.sort()
        n = len(vals)
        row = got[loc]
        assert row.n == n
        slack = max(1, math.floor(0.01 * n))
        for p, q in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            exact = max(1, math.ceil(p * n))
            # 1-based ranks the returned value can hold among the sorted values.
            first = next(i for i, v in enumerate(vals) if v == q) + 1
            last = n - next(i for i, v in enumerate(reversed(vals)) if v == q)
            assert first - slack <= exact <= last + slack, (loc, p, q, exact, first, last)
