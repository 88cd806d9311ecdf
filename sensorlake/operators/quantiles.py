"""Exact and approximate quantiles that stay distributed for hot groups.

Spark's exact ``percentile`` keeps every distinct value of a group in one
task's memory, which fails when one group (one location, one column of a
whole table) holds a large share of the rows.  ``exact_percentiles`` finds the
needed order statistics by histogram refinement instead:

1. per group: n, min, max (map-side combined aggregate);
2. each wanted rank starts with the range [min, max]; every round counts the
   values of each open range in ``buckets`` equal-width buckets (a shuffle of
   at most ``buckets`` rows per range) and narrows the range to the bucket that
   holds the rank;
3. once a range holds at most ``final_rows`` values, or only one distinct
   value, the rank is resolved exactly by a row number over that small slice.

Every round is an aggregate over the (materialized) value column, so work is
spread over all tasks whatever the group sizes.  Linear interpolation between
order statistics follows the usual definition: h = (n - 1) p.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage

BUCKETS = 2048
# Largest slice ranked in one task at the end (a sort of this many doubles).
FINAL_ROWS = 50_000
MAX_ROUNDS = 12


def _group_key(group_cols: Sequence[str]):
    if group_cols:
        return F.struct(*[F.col(c) for c in group_cols])
    return F.struct(F.lit(0).alias("_all"))


def exact_order_statistics(values: DataFrame, ranks: DataFrame) -> DataFrame:
    """Resolve 0-based ranks exactly.

    ``values``: columns ``_g`` (group key) and ``v`` (non-null doubles).
    ``ranks``: columns ``_g``, ``r`` (0-based rank), ``lo``, ``hi`` (range
    holding the rank), ``below`` (values of the group under ``lo``) and
    ``inside`` (values of the group in [lo, hi]).
    Returns ``_g``, ``r``, ``value``.
    """
    state = ranks
    resolved = []
    for _ in range(MAX_ROUNDS):
        done = state.where((F.col("lo") == F.col("hi")) | (F.col("inside") <= FINAL_ROWS))
        resolved.append(done)
        state = cut_lineage(state.where((F.col("lo") < F.col("hi")) & (F.col("inside") > FINAL_ROWS)))
        if state.isEmpty():
            break
        ranges = state.select("_g", "lo", "hi").distinct()
        hist = (
            values.join(ranges, "_g")
            .where(F.col("v").between(F.col("lo"), F.col("hi")))
            .withColumn(
                "b",
                F.least(
                    F.floor((F.col("v") - F.col("lo")) / (F.col("hi") - F.col("lo")) * BUCKETS),
                    F.lit(BUCKETS - 1),
                ),
            )
            .groupBy("_g", "lo", "hi", "b")
            .agg(F.count("*").alias("cnt"), F.min("v").alias("bmin"), F.max("v").alias("bmax"))
        )
        w = Window.partitionBy("_g", "lo", "hi", "r").orderBy("b")
        picked = (
            state.join(hist, ["_g", "lo", "hi"])
            .withColumn("before", F.col("below") + F.sum("cnt").over(w) - F.col("cnt"))
            .where((F.col("before") <= F.col("r")) & (F.col("r") < F.col("before") + F.col("cnt")))
        )
        state = picked.select(
            "_g",
            "r",
            F.col("bmin").alias("lo"),
            F.col("bmax").alias("hi"),
            F.col("before").alias("below"),
            F.col("cnt").alias("inside"),
        )
    else:
        resolved.append(state)

    target = resolved[0]
    for extra in resolved[1:]:
        target = target.unionByName(extra)
    single = target.where(F.col("lo") == F.col("hi")).select("_g", "r", F.col("lo").alias("value"))
    multi = target.where(F.col("lo") < F.col("hi"))
    # Each open range now holds a bounded number of rows: rank them exactly.
    slice_ = values.join(multi.select("_g", "lo", "hi").distinct(), "_g").where(
        F.col("v").between(F.col("lo"), F.col("hi"))
    )
    w = Window.partitionBy("_g", "lo", "hi").orderBy("v")
    ranked = slice_.withColumn("_i", F.row_number().over(w) - 1)
    exact = (
        multi.join(ranked, ["_g", "lo", "hi"])
        .where(F.col("below") + F.col("_i") == F.col("r"))
        .select("_g", "r", F.col("v").alias("value"))
    )
    return single.unionByName(exact)


def exact_percentiles(
    df: DataFrame, value_col: str, probs: Sequence[float], group_cols: Sequence[str] = (), materialize: bool = True
) -> DataFrame:
    """Exact linearly interpolated quantiles of ``value_col`` per group.

    Returns the group columns, ``n`` (non-null values) and one column
    ``p_<index>`` per requested probability, in the order given.  Groups with
    no non-null value are absent.  The values are read once per refinement
    round; they are materialized first unless ``materialize`` is false
    (for input that is itself materialized).
    """
    group_cols = list(group_cols)
    values = df.where(F.col(value_col).isNotNull()).select(
        _group_key(group_cols).alias("_g"), F.col(value_col).cast("double").alias("v")
    )
    if materialize:
        values = cut_lineage(values)
    stats = values.groupBy("_g").agg(
        F.count("*").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")
    )
    prob_rows = F.array(*[F.lit(float(p)) for p in probs])
    wanted = (
        stats.select("_g", "n", "lo", "hi", F.posexplode(prob_rows).alias("pi", "p"))
        .withColumn("h", (F.col("n") - 1) * F.col("p"))
        .withColumn("r_lo", F.floor("h"))
        .withColumn("r_hi", F.ceil("h"))
    )
    ranks = (
        wanted.select("_g", "lo", "hi", "n", F.explode(F.array("r_lo", "r_hi")).alias("r"))
        .distinct()
        .select(
            "_g",
            "r",
            "lo",
            "hi",
            F.lit(0).cast("bigint").alias("below"),
            F.col("n").alias("inside"),
        )
    )
    stats_values = exact_order_statistics(values, ranks)
    lo_v = stats_values.select("_g", F.col("r").alias("r_lo"), F.col("value").alias("v_lo"))
    hi_v = stats_values.select("_g", F.col("r").alias("r_hi"), F.col("value").alias("v_hi"))
    q = (
        wanted.join(lo_v, ["_g", "r_lo"])
        .join(hi_v, ["_g", "r_hi"])
        .withColumn(
            "q", F.col("v_lo") + (F.col("h") - F.col("r_lo")) * (F.col("v_hi") - F.col("v_lo"))
        )
    )
    pivoted = q.groupBy("_g", "n").pivot("pi", list(range(len(probs)))).agg(F.first("q"))
    out = pivoted.select(
        *[F.col("_g")[c].alias(c) for c in group_cols],
        "n",
        *[F.col(str(i)).alias(f"p_{i}") for i in range(len(probs))],
    )
    return out


def exact_medians(df: DataFrame, cols: Sequence[str], materialize: bool = True) -> DataFrame:
    """One row, one column per input column: the exact median of its non-null values.

    All columns go through one refinement (unpivoted to name/value pairs).
    """
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("x")) for c in cols])
        ).alias("kv")
    ).select("kv.name", "kv.x")
    med = exact_percentiles(long, "x", [0.5], ["name"], materialize)
    row = med.groupBy().pivot("name", list(cols)).agg(F.first("p_0"))
    return row.select(*[F.col(c).cast("double").alias(c) for c in cols])


def approx_percentiles(
    df: DataFrame, value_col: str, probs: Sequence[float], group_cols: Sequence[str] = (), accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles (Greenwald-Khanna sketches merged map-side).

    The rank error is at most n / accuracy; each result is an actual value.
    """
    arr = F.percentile_approx(F.col(value_col), [float(p) for p in probs], accuracy)
    agg = df.groupBy(*group_cols).agg(F.count(F.col(value_col)).alias("n"), arr.alias("_q"))
    return agg.select(*group_cols, "n", *[F.col("_q")[i].alias(f"p_{i}") for i in range(len(probs))])
