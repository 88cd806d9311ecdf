"""Reference SQL (DuckDB dialect) of the access-log jobs, over the tables registered as views.

Each constant states, in plain SQL, what the job of the same name returns;
the test suite compares the Spark job with it.
"""

# Common log format: ip, two fields, [time], "METHOD url protocol", status, size; trailing text allowed.
LOG_LINE = r'^(\S+) \S+ \S+ \[(\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\] "(\S+) (\S+) (\S+)" (\d{3}) (\d+|-)'

_PARSED = f"""
SELECT regexp_extract(value, '{LOG_LINE}', 1) AS ip,
       try_strptime(regexp_extract(value, '{LOG_LINE}', 2), '%d/%b/%Y:%H:%M:%S %z') AS request_time,
       regexp_extract(value, '{LOG_LINE}', 3) AS method,
       regexp_extract(value, '{LOG_LINE}', 4) AS url,
       CAST(regexp_extract(value, '{LOG_LINE}', 6) AS INTEGER) AS status,
       CAST(nullif(regexp_extract(value, '{LOG_LINE}', 7), '-') AS BIGINT) AS size
FROM access_log WHERE regexp_matches(value, '{LOG_LINE}')
"""

PARSED_ACCESS_LOG_SQL = f"SELECT * FROM ({_PARSED}) WHERE request_time IS NOT NULL"

ACCESS_LOG_SUMMARY_SQL = f"""
WITH p AS ({PARSED_ACCESS_LOG_SQL}),
h AS (SELECT CAST(hour(request_time AT TIME ZONE 'UTC') AS INTEGER) AS h, count(*) AS n FROM p GROUP BY 1)
SELECT count(*) AS requests, count(DISTINCT ip) AS distinct_ips,
       100.0 * count(*) FILTER (WHERE status >= 400) / count(*) AS error_pct, avg(size) AS avg_size,
       (SELECT h FROM h ORDER BY n DESC, h LIMIT 1) AS peak_hour,
       (SELECT count(*) FROM access_log) - count(*) AS parse_errors
FROM p
"""

WEB_SESSIONS_SQL = f"""
WITH p AS (SELECT *, row_number() OVER () AS line FROM ({PARSED_ACCESS_LOG_SQL})),
n AS (SELECT *, CASE WHEN request_time - lag(request_time) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS begins
      FROM p WINDOW w AS (PARTITION BY ip ORDER BY request_time, line)),
s AS (SELECT *, sum(begins) OVER (PARTITION BY ip ORDER BY request_time, line ROWS UNBOUNDED PRECEDING) AS session FROM n)
SELECT ip, min(request_time) AS session_start, max(request_time) AS session_end, count(*) AS requests,
       count(*) FILTER (WHERE status >= 400) AS errors, count(DISTINCT url) AS urls, CAST(coalesce(sum(size), 0) AS BIGINT) AS bytes
FROM s GROUP BY ip, session
"""
