"""Ordered per-key operators against a plain pandas computation, in both plans.

The bucketed plan (used for hot keys) is forced on small input with tiny
buckets, so halo rows and cross-bucket carries are exercised.
"""

from __future__ import annotations

import datetime as dt
import math
import random

import pandas as pd
import pytest

from sensorlake.operators import sequence

PLANS = {
    "plain": sequence.Plan(),
    "bucketed": sequence.Plan(hot_rows=0, bucket_rows=3),
}


def _rows(seed: int = 7):
    """A hot key with most rows, small keys, leading and trailing nulls, repeated values and time ties."""
    rng = random.Random(seed)
    t0 = dt.datetime(2025, 1, 1)
    rows = []
    rid = 0
    for key, n in (("hot", 40), ("a", 5), ("b", 1), ("c", 7)):
        for i in range(n):
            rid += 1
            v = rng.choice([None, None, 1.0, 2.0, 2.0, 3.5, rng.uniform(-5, 5)])
            ts = t0 + dt.timedelta(minutes=(i // 2) * 5)  # pairs share a time; reading_id breaks ties
            rows.append((rid, key, ts, v))
    return rows


@pytest.fixture(scope="module")
def frame(spark):
    return spark.createDataFrame(_rows(), "rid long, k string, ts timestamp, v double")


def _ordered():
    pdf = pd.DataFrame(_rows(), columns=["rid", "k", "ts", "v"])
    return pdf.sort_values(["k", "ts", "rid"]).reset_index(drop=True)


def _same(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def _check(got: dict, want: dict):
    assert set(got) == set(want)
    for k in want:
        assert _same(got[k], want[k]), (k, got[k], want[k])


@pytest.mark.parametrize("plan", sorted(PLANS))
def test_forward_fill(frame, plan):
    out = sequence.forward_fill(frame, ["v"], "k", ["ts", "rid"], PLANS[plan])
    got = {r.rid: r.v for r in out.collect()}
    pdf = _ordered()
    pdf["f"] = pdf.groupby("k")["v"].ffill()
    want = {int(r.rid): (None if pd.isna(r.f) else float(r.f)) for r in pdf.itertuples()}
    _check(got, want)


@pytest.mark.parametrize("plan", sorted(PLANS))
def test_interpolate(frame, plan):
    out = sequence.interpolate(frame, ["v"], "k", ["ts", "rid"], PLANS[plan])
    got = {r.rid: r.v for r in out.collect()}
    want = {}
    for _, g in _ordered().groupby("k"):
        vals = list(g["v"])
        known = [i for i, x in enumerate(vals) if not pd.isna(x)]
        for i, rid in enumerate(g["rid"]):
            if not pd.isna(vals[i]):
                want[int(rid)] = float(vals[i])
                continue
            before = [j for j in known if j < i]
            after = [j for j in known if j > i]
            if not before:
                want[int(rid)] = None
            elif not after:
                want[int(rid)] = float(vals[before[-1]])
            else:
                a, b = before[-1], after[0]
                want[int(rid)] = vals[a] + (vals[b] - vals[a]) * (i - a) / (b - a)
    _check(got, want)


@pytest.mark.parametrize("plan", sorted(PLANS))
def test_trailing_and_centred_frames(frame, plan):
    out = sequence.row_frame(
        frame,
        "k",
        ["ts", "rid"],
        {"trail": sequence.trailing_mean("v", 4), "centre": sequence.full_window_mean("v", 4)},
        3,
        0,
        PLANS[plan],
    )
    trail = {r.rid: r.trail for r in out.collect()}
    pdf = _ordered()
    pdf["t"] = pdf.groupby("k")["v"].transform(lambda s: s.rolling(4, min_periods=1).mean())
    want = {int(r.rid): (None if pd.isna(r.t) else float(r.t)) for r in pdf.itertuples()}
    _check(trail, want)

    centred = sequence.row_frame(
        frame, "k", ["ts", "rid"], {"centre": sequence.full_window_mean("v", 4)}, 2, 1, PLANS[plan]
    )
    got = {r.rid: r.centre for r in centred.collect()}
    want = {}
    for _, g in pdf.groupby("k"):
        vals = list(g["v"])
        for i, rid in enumerate(g["rid"]):
            window = vals[i - 2 : i + 2] if i >= 2 else []
            full = len(window) == 4 and not any(pd.isna(x) for x in window)
            want[int(rid)] = sum(window) / 4 if full else None
    _check(got, want)


@pytest.mark.parametrize("plan", sorted(PLANS))
def test_repeat_runs(frame, plan):
    out = sequence.repeat_runs(frame, "v", "k", ["ts", "rid"], 2, PLANS[plan])
    got = {r.rid: r.run_length for r in out.collect()}
    want = {}
    for _, g in _ordered().groupby("k"):
        vals, rids = list(g["v"]), list(g["rid"])
        run: list[int] = []
        for i in range(1, len(vals) + 1):
            cont = i < len(vals) and not pd.isna(vals[i]) and not pd.isna(vals[i - 1]) and vals[i] == vals[i - 1]
            if cont:
                run.append(int(rids[i]))
            else:
                if len(run) >= 2:
                    want.update({r: len(run) for r in run})
                run = []
    assert got == want


def test_only_hot_keys_are_cut_into_buckets(frame):
    seen = {}

    def work(rows, plan):
        seen[plan.largest > plan.hot_rows] = {r["k"] for r in rows.select("k").distinct().collect()}
        return sequence.forward_fill(rows, ["v"], "k", ["ts", "rid"], plan)

    got = sequence.apart_from_hot_keys(frame, frame, "k", work, sequence.Plan(hot_rows=10, bucket_rows=3))
    want = sequence.forward_fill(frame, ["v"], "k", ["ts", "rid"])
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)
    assert seen == {True: {"hot"}, False: {"a", "b", "c"}}
