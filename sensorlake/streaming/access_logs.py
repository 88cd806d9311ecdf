"""Streaming web-log monitor: server-error alerts, busy-address alerts and running totals.

Lines are parsed with the same expressions as the batch job.  Per-address
request counts live in streaming state (``applyInPandasWithState``), which
gives exact distinct addresses and the "every request after the 50th"
alerts; the other totals are summed per micro-batch into a running table
that is written per batch id, so a retried batch does not count twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..functions import with_parsed_log
from .runner import read_batches, run_to_batches, scratch, table_stream
from ..session import with_scalars

BUSY_LIMIT = 50

IP_OUTPUT = T.StructType(
    [
        T.StructField("ip", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("request_time", T.TimestampType()),
        T.StructField("url", T.StringType()),
        T.StructField("running_count", T.LongType()),
    ]
)
IP_STATE = T.StructType([T.StructField("count", T.LongType())])


def _count_ip(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Running request count of one address; an alert row for each request past the limit.

    Also emits one ``total`` row per batch carrying the count so far, from
    which exact distinct addresses are read.
    """
    batch = pd.concat(list(pdfs), ignore_index=True).sort_values("request_time", kind="stable")
    before = state.get[0] if state.exists else 0
    running = before + np.arange(1, len(batch) + 1)
    hot = running > BUSY_LIMIT
    alerts = pd.DataFrame(
        {
            "ip": key[0],
            "kind": "busy_ip",
            "request_time": batch["request_time"].to_numpy()[hot],
            "url": batch["url"].to_numpy()[hot],
            "running_count": running[hot].astype("int64"),
        }
    )
    total = int(before + len(batch))
    state.update((total,))
    summary = pd.DataFrame({"ip": [key[0]], "kind": ["total"], "request_time": [pd.NaT], "url": [None], "running_count": [total]})
    yield pd.concat([alerts, summary], ignore_index=True)


def ip_count_query(parsed: DataFrame) -> DataFrame:
    rows = parsed.where("parsed").select("ip", "request_time", "url")
    return rows.groupBy("ip").applyInPandasWithState(_count_ip, IP_OUTPUT, IP_STATE, "append", GroupStateTimeout.NoTimeout)


def batch_counts(parsed: DataFrame) -> DataFrame:
    ok = F.col("parsed")
    return parsed.agg(
        F.count_if(ok).alias("requests"),
        F.count_if(ok & (F.col("status") >= 400)).alias("error_requests"),
        F.count_if(~ok).alias("parse_errors"),
        F.count_if(ok & (F.col("status") >= 500)).alias("server_error_alerts"),
    )


def run_log_monitor(spark: SparkSession, stream: DataFrame, root: str, trigger: dict | None = None) -> dict:
    """Run both monitor queries over ``stream`` (raw lines in a ``value`` column).

    The first writes, per micro-batch, the server-error alerts and one row of
    counts; the second keeps per-address counts in state.
    """
    parsed = with_parsed_log(stream)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.where("parsed AND status >= 500").select("ip", "url", "status", "request_time").write.mode(
            "overwrite"
        ).parquet(f"{root}/server_errors/batch_id={batch_id}")
        batch_counts(batch).write.mode("overwrite").parquet(f"{root}/counts/batch_id={batch_id}")

    query = (
        parsed.writeStream.option("checkpointLocation", f"{root}/checkpoint_totals")
        .foreachBatch(per_batch)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    # both queries run side by side, also under a trigger that never ends
    run_to_batches(ip_count_query(parsed), f"{root}/ip_state", f"{root}/checkpoint_ips", trigger=trigger)
    query.awaitTermination()
    return {"server_errors": f"{root}/server_errors", "ips": f"{root}/ip_state", "counts": f"{root}/counts"}


def monitor_totals(spark: SparkSession, root: str) -> DataFrame:
    """Final totals from the monitor's outputs."""
    counts = spark.read.parquet(f"{root}/counts").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("requests", "error_requests", "parse_errors", "server_error_alerts")]
    )
    ips = read_batches(spark, f"{root}/ip_state", IP_OUTPUT)
    per_ip = ips.where(F.col("kind") == "total").groupBy("ip").agg(F.max("running_count").alias("n"))
    ip_totals = per_ip.agg(
        F.count("*").alias("distinct_ips"),
        F.coalesce(F.sum(F.greatest(F.col("n") - BUSY_LIMIT, F.lit(0))), F.lit(0)).cast("bigint").alias("busy_ip_alerts"),
    )
    return counts.transform(with_scalars, ip_totals).select(
        "requests",
        "error_requests",
        F.try_divide(F.col("error_requests"), F.col("requests")).alias("error_rate"),
        "distinct_ips",
        "parse_errors",
        "server_error_alerts",
        "busy_ip_alerts",
    )


def access_log_stream_monitor(spark: SparkSession, folder: str) -> DataFrame:
    root, _ = scratch(spark, "log-monitor")
    run_log_monitor(spark, table_stream(spark, folder, "access_log"), root)
    return monitor_totals(spark, root)
