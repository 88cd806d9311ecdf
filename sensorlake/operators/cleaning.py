"""Cleaning and imputation operators.

Group statistics are computed with map-side combined aggregates and joined
back (a one-row result is attached as scalar subquery values), never with a
window partitioned by a possibly hot group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import clamp, null_if_nan
from ..session import cut_lineage, small_side, with_scalars
from .quantiles import exact_medians


def nan_to_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.withColumns({c: null_if_nan(c) for c in cols})


def dedupe(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Remove exact duplicate rows (nulls compare equal), or duplicates on ``subset``."""
    return df.dropDuplicates(list(subset)) if subset else df.dropDuplicates()


def first_copy(df: DataFrame, key: str, arrival_col: str | None = None) -> DataFrame:
    """One row per ``key``: the copy that arrived first, ties to the smallest values.

    Copies of a record should agree, but a re-sent copy may differ; picking by
    a total order keeps the result the same under any partitioning.  Planned
    as a map-side combined minimum of whole rows, so a key with many copies
    never gathers them in one task.
    """
    others = [c for c in df.columns if c != key]
    order = ([arrival_col] if arrival_col else []) + [c for c in others if c != arrival_col]
    picked = df.groupBy(key).agg(F.min(F.struct(*order)).alias("_copy"))
    return picked.select(key, *[F.col(f"_copy.{c}").alias(c) for c in others])


def drop_redeliveries(df: DataFrame, arrival_col: str) -> DataFrame:
    """Rows equal in every column but ``arrival_col`` are one record; keep the earliest arrival."""
    keys = [c for c in df.columns if c != arrival_col]
    return df.groupBy(*keys).agg(F.min(arrival_col).alias(arrival_col)).select(*df.columns)


def clip_ranges(df: DataFrame, ranges: Mapping[str, tuple[float, float]]) -> DataFrame:
    """Clamp each column into its inclusive range; nulls stay null."""
    return df.withColumns({c: clamp(c, lo, hi) for c, (lo, hi) in ranges.items() if c in df.columns})


def fill_group_mean(df: DataFrame, cols: Sequence[str], by: str | None) -> DataFrame:
    """A null takes the mean of its column within the same ``by`` group (whole table when ``by`` is None)."""
    if by is None:
        means = df.agg(*[F.avg(c).alias(f"_m_{c}") for c in cols])
        joined = df.transform(with_scalars, means)
    else:
        # The rows feed both the means and the fill: written once, they are
        # not computed twice, and they stay where they are if the means are few.
        df = cut_lineage(df)
        means = cut_lineage(df.where(F.col(by).isNotNull()).groupBy(by).agg(*[F.avg(c).alias(f"_m_{c}") for c in cols]))
        joined = df.join(small_side(means), by, "left")
    out = joined.withColumns({c: F.coalesce(F.col(c), F.col(f"_m_{c}")) for c in cols})
    return out.drop(*[f"_m_{c}" for c in cols])


def most_frequent(df: DataFrame, col: str) -> DataFrame:
    """One row: the most frequent non-null value of ``col``, ties to the smallest.

    Counted by a distributed group-by, then reduced with ``min_by`` on
    (-count, value), so no single task holds all distinct values.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(col).count()
    return counts.agg(F.min_by(F.col(col), F.struct(-F.col("count"), F.col(col))).alias(col))


def most_frequent_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row with the most frequent value of each column (one shuffle for all columns)."""
    types = dict(df.dtypes)
    numeric = {c for c in cols if types[c] in ("tinyint", "smallint", "int", "bigint", "float", "double") or types[c].startswith("decimal")}

    def entry(c: str) -> F.Column:
        # Values travel as text; numbers keep a numeric sort key so that ties go to the smaller number.
        num = F.col(c).cast("double") if c in numeric else F.lit(None).cast("double")
        return F.struct(F.lit(c).alias("name"), F.col(c).cast("string").alias("x"), num.alias("n"))

    long = df.select(F.explode(F.array(*[entry(c) for c in cols])).alias("kv")).select("kv.name", "kv.x", "kv.n")
    counts = long.where(F.col("x").isNotNull()).groupBy("name", "x", "n").count()
    best = counts.groupBy("name").agg(F.min_by("x", F.struct(-F.col("count"), F.col("n"), F.col("x"))).alias("x"))
    row = best.groupBy().pivot("name", list(cols)).agg(F.first("x"))
    return row.select(*[F.col(c).cast(types[c]).alias(c) for c in cols])


def impute(
    df: DataFrame,
    medians: Sequence[str] = (),
    modes: Sequence[str] = (),
    means: Sequence[str] = (),
) -> DataFrame:
    """Fill nulls: exact median, most frequent value (ties to smallest) or mean, per column."""
    fills = []
    if medians:
        fills.append(exact_medians(df, medians))
    if modes:
        fills.append(most_frequent_values(df, modes))
    if means:
        fills.append(df.agg(*[F.avg(c).alias(c) for c in means]))
    out = df
    for i, f in enumerate(fills):
        renamed = f.select(*[F.col(c).alias(f"_f{i}_{c}") for c in f.columns])
        out = out.transform(with_scalars, renamed)
        out = out.withColumns({c: F.coalesce(F.col(c), F.col(f"_f{i}_{c}")) for c in f.columns})
        out = out.drop(*[f"_f{i}_{c}" for c in f.columns])
    return out
