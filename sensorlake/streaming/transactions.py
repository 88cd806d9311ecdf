"""Shop transaction and event streams: trailing category windows, running statistics, fraud screening.

Per-key state is held by ``applyInPandasWithState`` and bounded by event
time: a category or customer keeps only the rows of its last 60 seconds.
Customers are many and have few rows each, so groups of them share one call.  The
state is keyed by time bucket as well, so that no worker gathers all rows of a
category or customer, however much of a table arrives at once.
Each job has a batch twin built from built-in window functions over time
buckets (``operators.sequence.trailing_time_frame``), used to check the stream
and to recompute history at scale.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..operators.sequence import trailing_time_frame
from ..sources.io import read_if_present
from ..tables import read_table
from .runner import last_batch, read_batches, run_to_batches, scratch, table_stream
from ..session import with_scalars

WINDOW_SECONDS = 60
#: Width of the time buckets that a category's and a customer's rows are cut into.
CATEGORY_BUCKET, CUSTOMER_BUCKET = 3600, 86400
#: Customers are screened in so many groups, since few have more than some rows in a bucket.
CUSTOMER_GROUPS = 64
FRAUD_AMOUNT = 1000.0
HIGH_VALUE = 500.0
VELOCITY_COUNT = 3
_US = 1_000_000


def _trailing_counts(times: np.ndarray, amounts: np.ndarray, query: np.ndarray, width: int):
    """For each query time t: count, sum and non-null count of rows with time in [t - width, t]."""
    order = np.argsort(times, kind="stable")
    ts, am = times[order], amounts[order]
    ok = ~np.isnan(am)
    csum = np.concatenate([[0.0], np.cumsum(np.where(ok, am, 0.0))])
    cnn = np.concatenate([[0], np.cumsum(ok)])
    lo = np.searchsorted(ts, query - width, side="left")
    hi = np.searchsorted(ts, query, side="right")
    return hi - lo, csum[hi] - csum[lo], cnn[hi] - cnn[lo]


def _micros(s: pd.Series) -> np.ndarray:
    return s.astype("datetime64[us]").astype("int64").to_numpy()


# --- trailing category statistics ---------------------------------------------------------

TRAILING_OUTPUT = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("purchased_at", T.TimestampType()),
        T.StructField("window_count", T.LongType()),
        T.StructField("window_sum", T.DoubleType()),
        T.StructField("window_mean", T.DoubleType()),
    ]
)
TIMES_STATE = T.StructType(
    [T.StructField("times", T.ArrayType(T.LongType())), T.StructField("amounts", T.ArrayType(T.DoubleType()))]
)


def _restore(state: GroupState):
    if state.exists:
        times, amounts = state.get
        return np.array(times or [], dtype="int64"), np.array([np.nan if a is None else a for a in (amounts or [])], dtype="float64")
    return np.array([], dtype="int64"), np.array([], dtype="float64")


def _bucketed(stream: DataFrame, key: Column, seconds: int, *more: Column):
    """Rows grouped by ``key`` and time bucket, with the columns ``more``.

    A row of a bucket's last 60 seconds also goes to the next bucket, where it
    is not ``own`` and only counts in the windows of others.
    """
    rows = stream.select("transaction_id", key.alias("key"), *more, "purchased_at", "total_amount").withWatermark(
        "purchased_at", f"{WINDOW_SECONDS} seconds"
    )

    def bucket(later: int):
        return F.floor((F.unix_micros("purchased_at") + later * _US) / (seconds * _US))

    placed = rows.withColumn("bucket", F.explode(F.array_distinct(F.array(bucket(0), bucket(WINDOW_SECONDS)))))
    return placed.withColumn("own", F.col("bucket").eqNullSafe(bucket(0))).groupBy("key", "bucket")


def _expire_with_bucket(state: GroupState, bucket, seconds: int) -> None:
    """The state ends when the watermark has passed its bucket."""
    end = 0 if pd.isna(bucket) else (int(bucket) + 1) * seconds * 1000
    state.setTimeoutTimestamp(max(end, state.getCurrentWatermarkMs()) + 1)


def _own_windows(key, pdfs: Iterator[pd.DataFrame], state: GroupState, seconds: int):
    """The bucket's own new rows, with count, sum and non-null count of the 60 seconds up to each."""
    batch = pd.concat(list(pdfs), ignore_index=True)
    old_t, old_a = _restore(state)
    times = np.concatenate([old_t, _micros(batch["purchased_at"])])
    amounts = np.concatenate([old_a, batch["total_amount"].to_numpy(dtype="float64")])
    own = batch[batch["own"].astype(bool)].reset_index(drop=True)
    windows = _trailing_counts(times, amounts, _micros(own["purchased_at"]), WINDOW_SECONDS * _US)
    # rows to come are newer than the watermark
    keep = times >= state.getCurrentWatermarkMs() * 1000 - WINDOW_SECONDS * _US
    state.update(([int(t) for t in times[keep]], [None if np.isnan(a) else float(a) for a in amounts[keep]]))
    _expire_with_bucket(state, key[1], seconds)
    return own, *windows


def _trailing_category(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    if state.hasTimedOut:
        state.remove()
        return
    own, count, total, nonnull = _own_windows(key, pdfs, state, CATEGORY_BUCKET)
    if own.empty:
        return
    with np.errstate(invalid="ignore", divide="ignore"):
        mean = np.where(nonnull > 0, total / np.maximum(nonnull, 1), np.nan)
    yield pd.DataFrame(
        {
            "transaction_id": own["transaction_id"],
            "product_category": key[0],
            "purchased_at": own["purchased_at"],
            "window_count": count.astype("int64"),
            "window_sum": total,
            "window_mean": mean,
        }
    )


def trailing_category_query(stream: DataFrame) -> DataFrame:
    return _bucketed(stream, F.col("product_category"), CATEGORY_BUCKET).applyInPandasWithState(
        _trailing_category, TRAILING_OUTPUT, TIMES_STATE, "append", GroupStateTimeout.EventTimeTimeout
    )


def trailing_category_batch(tx: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Batch twin over time buckets: a hot category is spread over its minutes."""
    amount = F.col("total_amount")
    out = trailing_time_frame(
        tx,
        "product_category",
        "purchased_at",
        seconds,
        {
            "window_count": lambda w: F.count("*").over(w),
            "window_sum": lambda w: F.coalesce(F.sum(amount).over(w), F.lit(0.0)),
            "window_mean": lambda w: F.avg(amount).over(w),
        },
    )
    return out.select("transaction_id", "product_category", "purchased_at", "window_count", "window_sum", "window_mean")


def trailing_category_stats(spark: SparkSession, folder: str) -> DataFrame:
    out, chk = scratch(spark, "trailing-category")
    run_to_batches(trailing_category_query(table_stream(spark, folder, "shop_transactions")), out, chk)
    return read_batches(spark, out, TRAILING_OUTPUT).drop("batch_id")


# --- running statistics ---------------------------------------------------------------------


def category_partials(stream: DataFrame) -> DataFrame:
    """Streaming per-category partial statistics (complete mode)."""
    a = F.col("total_amount")
    return stream.groupBy("product_category").agg(
        F.count("*").alias("n"),
        F.count(a).alias("a"),
        F.sum(a).alias("s"),
        F.avg(a).alias("mu"),
        F.max(a).alias("mx"),
        F.var_pop(a).alias("v"),
    )


def combine_partials(parts: DataFrame) -> DataFrame:
    """Combine per-category partials into totals; variances merge with the parallel formula."""
    total = parts.agg(F.sum("n").alias("_n"), F.sum("a").alias("_a"), F.sum("s").alias("_s"))
    mean = F.col("_s") / F.col("_a")
    joined = parts.transform(with_scalars, total.withColumn("_mu", mean))
    m2 = F.col("a") * F.col("v") + F.col("a") * F.pow(F.col("mu") - F.col("_mu"), 2)
    return joined.agg(
        F.first("_n").cast("bigint").alias("transactions"),
        F.first("_a").cast("bigint").alias("amounts"),
        F.first("_s").alias("revenue"),
        F.first("_mu").alias("mean_amount"),
        F.max("mx").alias("max_amount"),
        F.sqrt(F.sum(F.when(F.col("a") > 0, m2)) / F.first("_a")).alias("std_pop"),
        F.map_from_entries(F.collect_list(F.struct("product_category", F.col("n").cast("bigint")))).alias("category_counts"),
    )


def running_sales_statistics(spark: SparkSession, folder: str) -> DataFrame:
    out, chk = scratch(spark, "running-sales")
    stream = category_partials(table_stream(spark, folder, "shop_transactions"))
    run_to_batches(stream, out, chk, mode="complete")
    parts = last_batch(read_batches(spark, out, category_partials(read_table(spark, folder, "shop_transactions")).schema))
    return combine_partials(parts)


def stream_totals(stream: DataFrame) -> DataFrame:
    a = F.col("total_amount")
    return stream.agg(
        F.count("*").alias("transactions"), F.sum(a).alias("revenue"), F.count_if(a > FRAUD_AMOUNT).alias("fraud_alerts")
    )


def batch_stream_reconcile(spark: SparkSession, folder: str, tolerance: float = 0.01) -> DataFrame:
    """The same totals from a batch job and from a streaming job, compared metric by metric."""
    out, chk = scratch(spark, "reconcile")
    run_to_batches(stream_totals(table_stream(spark, folder, "shop_transactions")), out, chk, mode="complete")
    batch = stream_totals(read_table(spark, folder, "shop_transactions"))
    stream = last_batch(read_batches(spark, out, batch.schema))

    def long(df: DataFrame, name: str) -> DataFrame:
        entries = [F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias(name)) for m in ("transactions", "revenue", "fraud_alerts")]
        return df.select(F.inline(F.array(*entries)))

    both = long(batch, "batch_value").join(long(stream, "stream_value"), "metric", "full_outer")
    diff = F.abs(F.col("batch_value") - F.col("stream_value"))
    return both.withColumn("matches", F.coalesce(diff <= tolerance, F.lit(False)))


# --- fraud screening -------------------------------------------------------------------------

FRAUD_OUTPUT = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("purchased_at", T.TimestampType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("rule", T.StringType()),
    ]
)


#: The rows that each customer of a group made in the last 60 seconds; a null customer is ``unknown``.
CUSTOMERS_STATE = T.StructType(
    [
        T.StructField("unknown", T.ArrayType(T.BooleanType())),
        T.StructField("customers", T.ArrayType(T.LongType())),
        T.StructField("times", T.ArrayType(T.LongType())),
    ]
)


def _customer_counts(unknown: np.ndarray, customers: np.ndarray, times: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """For each row in ``asked``: its customer's rows in the 60 seconds up to it."""
    width = WINDOW_SECONDS * _US
    number = np.where(unknown, 0, np.unique(customers, return_inverse=True)[1] + 1)
    # one axis on which the customers follow each other, further apart than a window is wide
    start = times.min()
    at = number * (times.max() - start + width + 1) + times - start
    ordered = np.sort(at)
    return np.searchsorted(ordered, at[asked], side="right") - np.searchsorted(ordered, at[asked] - width, side="left")


def _screen(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Per customer: amount rules and a velocity rule over the last 60 s; one row per input row and rule.

    Every input row is also emitted once with a null rule (an event marker)
    so running totals count every event; the alert table keeps rule rows only.
    """
    if state.hasTimedOut:
        state.remove()
        return
    batch = pd.concat(list(pdfs), ignore_index=True)
    rows = (batch["unknown"].to_numpy(bool), batch["customer"].to_numpy("int64"), _micros(batch["purchased_at"]))
    if state.exists:
        rows = tuple(np.concatenate([new, np.array(old, new.dtype)]) for new, old in zip(rows, state.get))
    own = np.flatnonzero(batch["own"].to_numpy(bool))
    # rows without a time are in no window
    count = np.zeros(len(own), "int64") if pd.isna(key[1]) else _customer_counts(*rows, own)
    # rows to come are newer than the watermark
    keep = rows[2] >= state.getCurrentWatermarkMs() * 1000 - WINDOW_SECONDS * _US
    state.update(tuple(column[keep].tolist() for column in rows))
    _expire_with_bucket(state, key[1], CUSTOMER_BUCKET)
    if not len(own):
        return
    batch = batch.iloc[own]
    amount = np.nan_to_num(batch["total_amount"].to_numpy(dtype="float64"), nan=-np.inf)
    rules = {"high_amount": amount > FRAUD_AMOUNT, "high_value": amount > HIGH_VALUE, "velocity": count >= VELOCITY_COUNT}
    out = pd.concat([*(batch[hit].assign(rule=name) for name, hit in rules.items() if hit.any()), batch.assign(rule=None)])
    yield pd.DataFrame(
        {
            "transaction_id": out["transaction_id"],
            "customer_id": out["customer"].astype("Int64").mask(out["unknown"].astype(bool)),
            "purchased_at": out["purchased_at"],
            "amount": out["total_amount"],
            "rule": out["rule"],
        }
    )


def fraud_query(stream: DataFrame) -> DataFrame:
    customer = F.col("customer_id")
    group = F.pmod(F.xxhash64(customer), F.lit(CUSTOMER_GROUPS))
    known = (F.coalesce(customer, F.lit(0)).cast("bigint").alias("customer"), customer.isNull().alias("unknown"))
    return _bucketed(stream, group, CUSTOMER_BUCKET, *known).applyInPandasWithState(
        _screen, FRAUD_OUTPUT, CUSTOMERS_STATE, "append", GroupStateTimeout.EventTimeTimeout
    )


def fraud_batch(tx: DataFrame) -> DataFrame:
    """Batch twin of the screening rules (velocity over 60-second time buckets)."""
    counted = trailing_time_frame(
        tx, "customer_id", "purchased_at", WINDOW_SECONDS, {"_n": lambda w: F.count("*").over(w)}
    )
    a = F.col("total_amount")
    rules = F.array_compact(
        F.array(
            F.when(a > FRAUD_AMOUNT, F.lit("high_amount")),
            F.when(a > HIGH_VALUE, F.lit("high_value")),
            F.when(F.col("_n") >= VELOCITY_COUNT, F.lit("velocity")),
        )
    )
    return counted.select(
        "transaction_id", "customer_id", "purchased_at", a.alias("amount"), F.explode(rules).alias("rule")
    )


def fraud_counts(screened: DataFrame) -> DataFrame:
    """Events, fraud alerts and high-value sales among screened rows."""
    return screened.agg(
        F.count_if(F.col("rule").isNull()).alias("events"),
        F.count_if(F.col("rule").isin("high_amount", "velocity")).alias("fraud_alerts"),
        F.count_if(F.col("rule") == "high_value").alias("high_value"),
    )


def run_fraud_screening(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    """Screen all new transactions; returns every row and rule it met so far.

    ``root``/totals has, after each batch N, the totals since the first one in
    its folder batch_id=N, with the share of events that raised a fraud alert.
    """

    def add_up(batch: DataFrame, batch_id: int) -> None:
        counts = fraud_counts(batch)
        before = read_if_present(spark, f"{root}/totals/batch_id={batch_id - 1}")
        if before is not None:
            counts = counts.union(before.select(*counts.columns))
        totals = counts.agg(*(F.sum(c).alias(c) for c in counts.columns))
        totals = totals.withColumn("fraud_rate", F.try_divide("fraud_alerts", "events"))
        totals.write.mode("overwrite").parquet(f"{root}/totals/batch_id={batch_id}")

    run_to_batches(fraud_query(stream), f"{root}/screened", f"{root}/checkpoint", on_batch=add_up)
    screened = read_batches(spark, f"{root}/screened", FRAUD_OUTPUT).drop("batch_id")
    return screened.where(F.col("rule").isNotNull())


def transaction_fraud_stream(spark: SparkSession, folder: str) -> DataFrame:
    root, _ = scratch(spark, "fraud")
    return run_fraud_screening(spark, table_stream(spark, folder, "shop_transactions"), root)


# --- event type revenue ------------------------------------------------------------------------


def event_revenue(events: DataFrame) -> DataFrame:
    purchase = (F.col("event_type") == "purchase") & F.col("value").isNotNull()
    return events.groupBy("event_type").agg(
        F.count("*").alias("events"),
        F.coalesce(F.sum(F.when(purchase, F.col("value"))), F.lit(0.0)).alias("revenue"),
    )


def event_type_revenue_stream(spark: SparkSession, folder: str) -> DataFrame:
    out, chk = scratch(spark, "event-revenue")
    run_to_batches(event_revenue(table_stream(spark, folder, "events")), out, chk, mode="complete")
    return last_batch(read_batches(spark, out, event_revenue(read_table(spark, folder, "events")).schema))
