"""Reference SQL (DuckDB dialect) of the access-log monitor's final totals.

States, in plain SQL over the whole log, what the stream job has counted once
all input is consumed; the test suite compares the job with it.
"""

from ..plans.logs_sql import PARSED_ACCESS_LOG_SQL

ACCESS_LOG_STREAM_MONITOR_SQL = f"""
WITH p AS ({PARSED_ACCESS_LOG_SQL}),
i AS (SELECT ip, count(*) AS n FROM p GROUP BY 1)
SELECT count(*) AS requests, count(*) FILTER (WHERE status >= 400) AS error_requests,
       count(*) FILTER (WHERE status >= 400) / count(*) AS error_rate,
       (SELECT count(*) FROM i) AS distinct_ips,
       (SELECT count(*) FROM access_log) - count(*) AS parse_errors,
       count(*) FILTER (WHERE status >= 500) AS server_error_alerts,
       (SELECT coalesce(sum(greatest(n - 50, 0)), 0) FROM i) AS busy_ip_alerts
FROM p
"""
