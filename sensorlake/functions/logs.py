"""Apache common-log-format parsing with built-in regex functions (batch and stream alike)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ._util import as_col

# ip, two fields, [dd/Mon/yyyy:HH:mm:ss ±hhmm], "METHOD url protocol", status, size.
# Anchored at the line start only; trailing text is allowed.
COMMON_LOG_PATTERN = (
    r'^(\S+) \S+ \S+ \[(\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\] '
    r'"(\S+) (\S+) (\S+)" (\d{3}) (\d+|-)'
)
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"


def _group(line: Column, i: int) -> Column:
    return F.regexp_extract(line, COMMON_LOG_PATTERN, i)


def parse_log_columns(line) -> dict[str, Column]:
    """Column expressions of the parsed fields (null when the line does not parse)."""
    line = as_col(line)
    ok = line.rlike(COMMON_LOG_PATTERN)
    size_text = _group(line, 7)
    fields = {
        "ip": _group(line, 1),
        "request_time": F.try_to_timestamp(_group(line, 2), F.lit(LOG_TIME_FORMAT)),
        "method": _group(line, 3),
        "url": _group(line, 4),
        "status": _group(line, 6).cast("int"),
        "size": F.when(size_text == "-", F.lit(None).cast("bigint")).otherwise(size_text.try_cast("bigint")),
    }
    return {k: F.when(ok, v) for k, v in fields.items()}


def with_parsed_log(lines: DataFrame, col: str = "value") -> DataFrame:
    """Add the parsed fields and ``parsed`` (true when the line is a valid record)."""
    cols = parse_log_columns(col)
    out = lines.withColumns(cols)
    return out.withColumn("parsed", F.col("request_time").isNotNull() & F.col("status").isNotNull())


def parse_access_log(lines: DataFrame, col: str = "value") -> DataFrame:
    """Typed request rows; unparsable lines give no row."""
    return with_parsed_log(lines, col).where("parsed").select(
        "ip", "request_time", "method", "url", "status", "size"
    )
