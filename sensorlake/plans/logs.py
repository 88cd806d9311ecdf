"""Web server access-log analysis (batch form; the stream form shares the parser)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import parse_access_log, with_parsed_log
from ..operators.spells import label_spells, slot_of
from ..session import cut_lineage, with_scalars
from ..tables import read_table

#: A visitor's session ends after this many seconds without a request.
SESSION_PAUSE = 1800


def parsed_access_log(spark: SparkSession, folder: str) -> DataFrame:
    return parse_access_log(read_table(spark, folder, "access_log"))


def access_log_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic summary in two aggregates: one over lines, one over hours for the peak."""
    lines = with_parsed_log(read_table(spark, folder, "access_log"))
    ok = F.col("parsed")
    totals = lines.agg(
        F.count_if(ok).alias("requests"),
        F.count_distinct(F.when(ok, F.col("ip"))).alias("distinct_ips"),
        (F.count_if(ok & (F.col("status") >= 400)) * 100.0 / F.count_if(ok)).alias("error_pct"),
        F.avg(F.when(ok, F.col("size"))).alias("avg_size"),
        F.count_if(~ok).alias("parse_errors"),
    )
    hours = lines.where(ok).groupBy(F.hour("request_time").alias("h")).count()
    peak = hours.agg(F.min_by("h", F.struct(-F.col("count"), F.col("h"))).alias("peak_hour"))
    return totals.transform(with_scalars, peak).select(
        "requests", "distinct_ips", "error_pct", "avg_size", F.col("peak_hour").cast("int"), "parse_errors"
    )


def access_log_breakdown(spark: SparkSession, folder: str, top_urls: int = 5) -> DataFrame:
    """Counts by status, method, hour and URL in one scan; only the top URLs are kept."""
    req = parsed_access_log(spark, folder)
    dims = F.array(
        F.struct(F.lit("status").alias("dimension"), F.col("status").cast("string").alias("value")),
        F.struct(F.lit("method").alias("dimension"), F.col("method").alias("value")),
        F.struct(F.lit("hour").alias("dimension"), F.hour("request_time").cast("string").alias("value")),
        F.struct(F.lit("url").alias("dimension"), F.col("url").alias("value")),
    )
    counts = req.select(F.inline(dims)).groupBy("dimension", "value").agg(F.count("*").alias("requests"))
    # Top URLs by a limit (partial top-k per task), not a window over every distinct URL.
    urls = counts.where(F.col("dimension") == "url").orderBy(F.col("requests").desc(), F.col("value")).limit(top_urls)
    return counts.where(F.col("dimension") != "url").unionByName(urls)


def visitor_sessions(requests: DataFrame, pause_seconds: int = SESSION_PAUSE) -> DataFrame:
    """Requests of each address grouped into sessions, which end after a pause of more than ``pause_seconds``.

    The order of the rows does not matter, and sessions have no greatest length.
    """
    slot = slot_of("request_time", pause_seconds).alias("slot")
    by_url = cut_lineage(
        requests.groupBy("ip", slot, "url").agg(
            F.min("request_time").alias("first_at"),
            F.max("request_time").alias("last_at"),
            F.count("*").alias("requests"),
            F.count_if(F.col("status") >= 400).alias("errors"),
            F.coalesce(F.sum("size"), F.lit(0)).alias("bytes"),
        )
    )
    slots = by_url.groupBy("ip", "slot").agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
    sessions = label_spells(slots, "ip", pause_seconds).select("ip", "slot", "spell_start")
    totals = {c: F.sum(c).alias(c) for c in ("requests", "errors", "bytes")}
    pages = by_url.join(sessions, ["ip", "slot"]).groupBy("ip", F.col("spell_start").alias("session_start"), "url").agg(
        F.max("last_at").alias("last_at"), *totals.values()
    )
    return pages.groupBy("ip", "session_start").agg(
        F.max("last_at").alias("session_end"), totals["requests"], totals["errors"], F.count("url").alias("urls"), totals["bytes"]
    )


def web_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions of all visitors of the web server."""
    return visitor_sessions(parsed_access_log(spark, folder))
