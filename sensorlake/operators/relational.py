"""Small relational helpers: ad-hoc SQL over named frames, renames, differences, orphans, updates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import standardize_name


def run_sql(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Run Spark SQL with each keyword frame visible as a temporary view of that name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)


def standardize_names(df: DataFrame) -> DataFrame:
    """Lower-case column names with blanks and hyphens as underscores; two columns may not collide."""
    names = [standardize_name(c) for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"standardized column names collide: {names}")
    return df.toDF(*names)


def table_difference(a: DataFrame, b: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows of ``a`` (over ``cols``) that do not occur in ``b`` (SQL ``EXCEPT``)."""
    cols = list(cols or a.columns)
    return a.select(*cols).subtract(b.select(*cols))


def orphan_rows(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Rows of ``child`` whose ``key`` matches no row of ``parent`` (null keys are orphans too)."""
    parent_key = parent_key or key
    keys = parent.select(F.col(parent_key).alias(key)).where(F.col(key).isNotNull()).distinct()
    return child.join(keys, key, "left_anti")


def duplicate_keys(df: DataFrame, keys: Sequence[str], rows: bool = False) -> DataFrame:
    """Keys carried by more than one row with their counts, or (``rows``) every row that carries one."""
    keys = list(keys)
    counts = df.groupBy(*keys).agg(F.count("*").alias("rows")).where(F.col("rows") > 1)
    if not rows:
        return counts
    return df.join(counts.select(*keys), keys, "left_semi")


def labelled_counts(**tables: DataFrame) -> DataFrame:
    """One row per named frame: its name and row count (a labelled ``UNION ALL`` of counts)."""
    parts = [df.agg(F.count("*").alias("row_count")).select(F.lit(n).alias("table_name"), "row_count") for n, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def update_where(df: DataFrame, condition: Column, assignments: Mapping[str, Column | object]) -> DataFrame:
    """Set columns on the rows matching ``condition``; other rows keep their values.

    A column that does not exist yet is added, null on the other rows.
    """
    out = {}
    for name, value in assignments.items():
        value = value if isinstance(value, Column) else F.lit(value)
        current = F.col(name) if name in df.columns else F.lit(None).cast(df.select(value.alias("_v")).schema[0].dataType)
        out[name] = F.when(condition, value).otherwise(current)
    return df.withColumns(out)


def fill_defaults(df: DataFrame, values: Mapping[str, Column | object]) -> DataFrame:
    """Replace nulls of each named column with a constant or with an expression of the row."""
    return df.withColumns(
        {c: F.coalesce(F.col(c), v if isinstance(v, Column) else F.lit(v)) for c, v in values.items()}
    )
