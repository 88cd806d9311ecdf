"""Ordered per-key operators (fills, rolling means, runs) that survive hot keys.

A window ``partitionBy(sensor).orderBy(time)`` puts every row of a sensor in
one task.  That is fine while a sensor is small, but one gateway sensor may
hold a large share of all rows.  This module therefore plans ordered work in
two ways:

* **plain**: when the largest key has at most ``hot_rows`` rows, an ordinary
  window partitioned by the key;
* **bucketed**: otherwise each key's rows get their 0-based position from a
  global range-partitioned sort (a hot key is spread over many partitions),
  and are cut into buckets of ``bucket_rows`` consecutive rows.  Row frames
  (the last 24 rows, a centred 24-row window) copy the few boundary rows a
  bucket needs from its neighbours ("halo" rows).  Unbounded look-backs
  (last non-null value, start of the current run) are solved per bucket and
  stitched through a per-bucket summary that is ``bucket_rows`` times smaller
  than the data.

``apart_from_hot_keys`` uses each plan for the keys that it suits.  Both plans
give identical results; tests force the bucketed plan on small data.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage, small_side

HOT_KEY_ROWS = 2_000_000
BUCKET_ROWS = 100_000


@dataclass
class Plan:
    hot_rows: int = HOT_KEY_ROWS
    bucket_rows: int = BUCKET_ROWS
    # Upper bound of the largest key's row count; counted on the data when None.
    largest: int | None = None


def largest_key_rows(df: DataFrame, key: str) -> int:
    return df.groupBy(key).count().agg(F.max("count")).first()[0] or 0


def sized_plan(source: DataFrame, key: str, plan: Plan | None = None) -> Plan:
    """``plan`` with the largest key counted on ``source``, an upstream of the data.

    Counting on the raw scan (only the key column is read) bounds the size
    after deduplication and filtering without computing that pipeline twice.
    """
    return replace(plan or Plan(), largest=largest_key_rows(source.select(key), key))


def apart_from_hot_keys(
    df: DataFrame, source: DataFrame, key: str, work: Callable[[DataFrame, Plan], DataFrame], plan: Plan | None = None
) -> DataFrame:
    """``work`` on the rows of ordinary keys and, apart from them, on those of hot keys.

    Only hot keys then pay for the bucketed plan.  They are counted on
    ``source``, an upstream of ``df``, and are few: each has more than
    ``hot_rows`` rows.
    """
    plan = plan or Plan()
    sizes = source.groupBy(F.col(key).alias("key")).count().where(F.col("count") > plan.hot_rows).collect()
    ordinary, hot = replace(plan, largest=0), replace(plan, largest=max((r["count"] for r in sizes), default=0))
    if not sizes:
        return work(df, ordinary)
    df = cut_lineage(df)
    is_hot = F.col(key).isin([r["key"] for r in sizes if r["key"] is not None])
    is_hot = F.when(F.col(key).isNull(), any(r["key"] is None for r in sizes)).otherwise(is_hot)
    return work(df.where(~is_hot), ordinary).unionByName(work(df.where(is_hot), hot))


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def _sort_column(c) -> Column:
    return c if isinstance(c, Column) else F.col(c).asc_nulls_first()


def _distributed_positions(df: DataFrame, key: str, order: Sequence) -> DataFrame:
    """0-based position of each row within its key, without grouping a key into one task.

    ``order`` holds column names (ascending, nulls first) or sort Columns.
    """
    parts = _shuffle_partitions(df)
    sort_cols = [_sort_column(key), *[_sort_column(c) for c in order]]
    ranged = (
        df.repartitionByRange(parts, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    # Freeze the ids: they depend on partition order, so recomputation must not change them.
    ranged = cut_lineage(ranged)
    chunks = ranged.groupBy("_pid", key).agg(F.min("_mid").alias("_first"), F.count("*").alias("_n"))
    w = Window.partitionBy(key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    chunks = small_side(chunks.select("_pid", key, "_first", "_offset"))
    pos = ranged.join(chunks, ["_pid", key]).withColumn(
        "_pos", F.col("_offset") + F.col("_mid") - F.col("_first")
    )
    return pos.drop("_pid", "_mid", "_first", "_offset")


def global_position(df: DataFrame, order: Sequence, name: str = "position") -> DataFrame:
    """Add the 0-based position (bigint) of each row over the whole frame in ``order``.

    A window with no partition would move every row into one task; here the
    frame is range-partitioned and sorted, and each partition's offset comes
    from a per-partition count.
    """
    keyed = _distributed_positions(df.withColumn("_all", F.lit(0)), "_all", order)
    return keyed.withColumn(name, F.col("_pos")).drop("_all", "_pos")


def global_row_number(df: DataFrame, order: Sequence, name: str = "rank") -> DataFrame:
    """1-based row number (int) over the whole frame in ``order``, for ranked reports."""
    numbered = global_position(df, order, "_position")
    return numbered.withColumn(name, (F.col("_position") + 1).cast("int")).drop("_position")


def with_positions(
    df: DataFrame, key: str, order: Sequence[str], plan: Plan | None = None
) -> tuple[DataFrame, bool]:
    """Add ``_pos`` (position within key) and ``_b`` (bucket); return (df, bucketed?)."""
    plan = plan or Plan()
    largest = plan.largest if plan.largest is not None else largest_key_rows(df, key)
    if largest <= plan.hot_rows:
        w = Window.partitionBy(key).orderBy(*order)
        out = df.withColumn("_pos", F.row_number().over(w) - 1).withColumn("_b", F.lit(0).cast("bigint"))
        return out, False
    out = _distributed_positions(df, key, order)
    return out.withColumn("_b", F.floor(F.col("_pos") / plan.bucket_rows)), True


def _with_halo(df: DataFrame, before: int, after: int, plan: Plan, bucketed: bool) -> DataFrame:
    """Each row in its own bucket (``_home`` true) plus copies in neighbour buckets that need it."""
    home = df.withColumn("_home", F.lit(True))
    if not bucketed:
        return home
    off = F.col("_pos") - F.col("_b") * plan.bucket_rows
    parts = [home]
    if before > 0:
        # Rows near a bucket's end are the look-back of the next bucket.
        parts.append(
            df.where(off >= plan.bucket_rows - before)
            .withColumn("_b", F.col("_b") + 1)
            .withColumn("_home", F.lit(False))
        )
    if after > 0:
        parts.append(
            df.where(off < after).withColumn("_b", F.col("_b") - 1).withColumn("_home", F.lit(False))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def row_frame(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    outputs: dict,
    before: int,
    after: int,
    plan: Plan | None = None,
) -> DataFrame:
    """Evaluate window expressions over the row frame [-before, +after] per key.

    ``outputs`` maps new column names to functions ``(window) -> Column``.
    """
    plan = plan or Plan()
    pos, bucketed = with_positions(df, key, order, plan)
    framed = _with_halo(pos, before, after, plan, bucketed)
    w = Window.partitionBy(key, "_b").orderBy("_pos").rowsBetween(-before, after)
    cols = {name: fn(w) for name, fn in outputs.items()}
    return framed.withColumns(cols).where("_home").select(*df.columns, *(c for c in outputs if c not in df.columns))


def _carry_last(pos: DataFrame, key: str, value_cols: Sequence[str], bucketed: bool) -> DataFrame:
    """Per row: last non-null of each value column at or before it (any earlier bucket included)."""
    w_in = Window.partitionBy(key, "_b").orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
    out = pos.withColumns({f"_last_{c}": F.last(c, ignorenulls=True).over(w_in) for c in value_cols})
    if not bucketed:
        return out
    summary = pos.groupBy(key, "_b").agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("_pos"))).alias(f"_bl_{c}") for c in value_cols]
    )
    w_b = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(
        key, "_b", *[F.last(f"_bl_{c}", ignorenulls=True).over(w_b).alias(f"_carry_{c}") for c in value_cols]
    )
    out = out.join(summary, [key, "_b"], "left")
    out = out.withColumns({f"_last_{c}": F.coalesce(f"_last_{c}", f"_carry_{c}") for c in value_cols})
    return out.drop(*[f"_carry_{c}" for c in value_cols])


def _carry_next(pos: DataFrame, key: str, value_cols: Sequence[str], bucketed: bool) -> DataFrame:
    """Per row: first non-null of each value column at or after it (later buckets included)."""
    w_in = Window.partitionBy(key, "_b").orderBy(F.col("_pos").desc()).rowsBetween(Window.unboundedPreceding, 0)
    out = pos.withColumns({f"_next_{c}": F.last(c, ignorenulls=True).over(w_in) for c in value_cols})
    if not bucketed:
        return out
    summary = pos.groupBy(key, "_b").agg(
        *[F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("_pos"))).alias(f"_bn_{c}") for c in value_cols]
    )
    w_b = Window.partitionBy(key).orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(
        key, "_b", *[F.last(f"_bn_{c}", ignorenulls=True).over(w_b).alias(f"_carryn_{c}") for c in value_cols]
    )
    out = out.join(summary, [key, "_b"], "left")
    out = out.withColumns({f"_next_{c}": F.coalesce(f"_next_{c}", f"_carryn_{c}") for c in value_cols})
    return out.drop(*[f"_carryn_{c}" for c in value_cols])


def forward_fill(
    df: DataFrame, cols: Sequence[str], key: str, order: Sequence[str], plan: Plan | None = None, limit: int | None = None
) -> DataFrame:
    """A null takes the nearest earlier non-null value of the same key; leading nulls stay.

    With ``limit``, only the first so many nulls of each run are filled.
    """
    plan = plan or Plan()
    pos, bucketed = with_positions(df, key, order, plan)
    if limit is not None:
        valued = {f"_pv_{c}": F.when(F.col(c).isNotNull(), F.struct(F.col("_pos").alias("p"), F.col(c).alias("v"))) for c in cols}
        out = _carry_last(pos.withColumns(valued), key, list(valued), bucketed)
        near = {c: F.when(F.col("_pos") - F.col(f"_last__pv_{c}")["p"] <= limit, F.col(f"_last__pv_{c}")["v"]) for c in cols}
        return out.withColumns({c: F.coalesce(F.col(c), near[c]) for c in cols}).select(*df.columns)
    out = _carry_last(pos, key, cols, bucketed)
    out = out.withColumns({c: F.coalesce(F.col(c), F.col(f"_last_{c}")) for c in cols})
    return out.select(*df.columns)


def interpolate(
    df: DataFrame, cols: Sequence[str], key: str, order: Sequence[str], plan: Plan | None = None
) -> DataFrame:
    """Linear interpolation by row position between neighbouring non-null values.

    Leading nulls stay null; trailing nulls take the last non-null value.
    """
    plan = plan or Plan()
    pos, bucketed = with_positions(df, key, order, plan)
    tagged = pos.withColumns(
        {f"_pv_{c}": F.when(F.col(c).isNotNull(), F.struct(F.col("_pos").alias("p"), F.col(c).alias("v"))) for c in cols}
    )
    tagged = _carry_last(tagged, key, [f"_pv_{c}" for c in cols], bucketed)
    tagged = _carry_next(tagged, key, [f"_pv_{c}" for c in cols], bucketed)
    fills = {}
    for c in cols:
        prev, nxt = F.col(f"_last__pv_{c}"), F.col(f"_next__pv_{c}")
        between = prev["v"] + (nxt["v"] - prev["v"]) * (F.col("_pos") - prev["p"]) / (nxt["p"] - prev["p"])
        fills[c] = (
            F.when(F.col(c).isNotNull(), F.col(c))
            .when(prev.isNull(), F.lit(None).cast("double"))
            .when(nxt.isNull(), prev["v"])
            .otherwise(between)
        )
    out = tagged.withColumns(fills)
    return out.select(*df.columns)


def repeat_runs(
    df: DataFrame, col: str, key: str, order: Sequence[str], min_run: int, plan: Plan | None = None
) -> DataFrame:
    """Rows that repeat their predecessor's non-null value, in runs of at least ``min_run`` rows.

    A row continues a run when its value is non-null and equals the previous
    row's.  Returns those continuing rows whose run is long enough, with
    ``run_length``.  Runs may cross bucket boundaries and are measured with a
    distributed count per (key, run start).
    """
    plan = plan or Plan()
    pos, bucketed = with_positions(df, key, order, plan)
    framed = _with_halo(pos, 1, 0, plan, bucketed)
    w = Window.partitionBy(key, "_b").orderBy("_pos")
    prev = F.lag(col, 1).over(w)
    marked = (
        framed.withColumn("_cont", F.col(col).isNotNull() & prev.isNotNull() & (F.col(col) == prev))
        .where("_home")
        .drop("_home")
        .withColumn("_brk", F.when(~F.col("_cont"), F.col("_pos")))
    )
    carried = _carry_last(marked, key, ["_brk"], bucketed)
    runs_rows = carried.where("_cont").withColumn("_start", F.col("_last__brk"))
    lengths = runs_rows.groupBy(key, "_start").agg(F.count("*").alias("run_length"))
    long_runs = lengths.where(F.col("run_length") >= min_run)
    out = runs_rows.join(long_runs, [key, "_start"])
    return out.drop("_cont", "_brk", "_last__brk", "_start", "_pos", "_b").withColumn(
        "run_length", F.col("run_length").cast("int")
    )


def unchanged_spans(
    df: DataFrame, cols: Sequence[str], key: str, order: Sequence[str], plan: Plan | None = None
) -> DataFrame:
    """The first row of every unbroken run of rows that agree in ``cols`` (nulls equal), with ``span_rows``."""
    plan = plan or Plan()
    pos, bucketed = with_positions(df, key, order, plan)
    state = F.struct(*cols)
    before = F.lag(state).over(Window.partitionBy(key, "_b").orderBy("_pos"))
    framed = _with_halo(pos, 1, 0, plan, bucketed).withColumn("_new", (F.col("_pos") == 0) | ~state.eqNullSafe(before))
    starts = framed.where("_home and _new")
    rows = pos.groupBy(key).agg((F.max("_pos") + 1).alias("_rows"))
    following = F.lead("_pos").over(Window.partitionBy(key).orderBy("_pos"))
    spans = starts.withColumn("_next", following).join(rows, key)
    return spans.withColumn("span_rows", F.coalesce("_next", "_rows") - F.col("_pos")).select(*df.columns, "span_rows")


def trailing_mean(col: str, n: int):
    """Mean of non-null values in the last ``n`` rows (helper for ``row_frame``)."""
    return lambda w: F.avg(col).over(w)


def full_window_mean(col: str, n: int):
    """Mean of the frame, null unless all ``n`` positions exist and are non-null."""

    def fn(w) -> Column:
        return F.when(F.count(col).over(w) == n, F.avg(col).over(w))

    return fn


def trailing_time_frame(df: DataFrame, key: str, ts: str, seconds: int, outputs: dict) -> DataFrame:
    """Evaluate window expressions over rows of the same key with time in [t - seconds, t].

    Rows are cut into time buckets ``seconds`` wide; each bucket also receives
    a copy of the previous bucket's rows, which covers every look-back.  The
    window is partitioned by (key, bucket), so a hot key is spread over as many
    tasks as it has buckets.  ``outputs`` maps names to ``(window) -> Column``;
    rows sharing the time t are inside each other's window.
    """
    micros = F.unix_micros(F.col(ts))
    width = seconds * 1_000_000
    base = df.withColumn("_t", micros).withColumn("_b", F.floor(F.col("_t") / width)).withColumn("_home", F.lit(True))
    copies = base.withColumn("_b", F.col("_b") + 1).withColumn("_home", F.lit(False))
    framed = base.unionByName(copies)
    w = Window.partitionBy(key, "_b").orderBy("_t").rangeBetween(-width, 0)
    cols = {name: fn(w) for name, fn in outputs.items()}
    return framed.withColumns(cols).where("_home").drop("_t", "_b", "_home")
