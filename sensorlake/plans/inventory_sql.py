"""Reference SQL (DuckDB dialect) of the sensor inventory jobs, over the tables registered as views.

Each constant states, in plain SQL, what the job of the same name returns;
the test suite compares the Spark job with it.
"""

SENSORS_PER_SITE_SQL = """
SELECT s.site_id, s.site_name, count(g.sensor_id) AS sensors
FROM sites s LEFT JOIN sensor_registry g ON g.site_id = s.site_id
GROUP BY s.site_id, s.site_name
"""

RECENT_TECHNICIAN_ACTIVITY_SQL = """
WITH l AS (SELECT DISTINCT * FROM activity_log),
t AS (SELECT l.log_id, l.user_id, s.full_name, l.activity, l.logged_at
      FROM l JOIN staff s ON s.user_id = l.user_id WHERE lower(trim(s.role)) = 'technician')
SELECT CAST(row_number() OVER (ORDER BY logged_at DESC, log_id DESC) AS INTEGER) AS rank, * FROM t QUALIFY rank <= 20
"""

MOST_MAINTAINED_SENSORS_SQL = """
WITH j AS (SELECT sensor_id, count(*) AS jobs FROM maintenance_jobs GROUP BY 1),
top AS (SELECT CAST(row_number() OVER (ORDER BY jobs DESC, sensor_id) AS INTEGER) AS rank, * FROM j QUALIFY rank <= 5)
SELECT rank, sensor_id, jobs,
       (SELECT count(*) FROM activity_log a WHERE contains(lower(a.activity), lower(top.sensor_id))) AS log_mentions
FROM top
"""

REFRESH_SENSOR_LAST_SEEN_SQL = """
SELECT g.sensor_id, g.sensor_type, g.site_id, g.status,
       (SELECT max(r.recorded_at) FROM sensor_readings r WHERE r.sensor_id = g.sensor_id) AS last_seen
FROM sensor_registry g
"""

REGISTER_MAINTENANCE_JOBS_SQL = """
WITH n AS (SELECT * FROM (VALUES (1, 'S000-000002', DATE '2025-06-01', 'Routine calibration'),
                                 (2, 'S000-000003', DATE '2025-06-01', 'Replaced battery pack'),
                                 (3, 'S000-000002', DATE '2025-06-02', 'Cleaned intake filter'))
           t(k, sensor_id, job_date, description))
SELECT (SELECT coalesce(max(job_id), 0) FROM maintenance_jobs) + k AS job_id, sensor_id, job_date, description FROM n
"""

# The twelve data tables, in the order listed.
TABLE_INVENTORY_SQL = """
SELECT 'sites' AS table_name, count(*) AS row_count, CAST((SELECT count(*) FROM (DESCRIBE SELECT * FROM sites)) AS INTEGER) AS column_count FROM sites
UNION ALL SELECT 'staff' AS table_name, count(*) AS row_count, CAST((SELECT count(*) FROM (DESCRIBE SELECT * FROM staff)) AS INTEGER) AS column_count FROM staff
UNION ALL SELECT 'sensor_registry' AS table_name, count(*) AS row_count, CAST((SELECT count(*) FROM (DESCRIBE SELECT * FROM sensor_registry)) AS INTEGER) AS column_count FROM sensor_registry
UNION ALL SELECT 'sensor_readings' AS table_name, count(*) AS row_count, CAST((SELECT count(*) FROM (DESCRIBE SELECT * FROM sensor_readings)) AS INTEGER) AS column_count FROM sensor_readings
UNION ALL SELECT 'maintenance_jobs' AS table_name, count(*) AS row_count, CAST((SELECT count(*) FROM (DESCRIBE SELECT * FROM maintenance_jobs)) AS INTEGER) AS column_count FROM maintenance_jobs
UNION ALL SELECT 'activity_log' AS table_name, count(*) AS row_count, CAST((SELECT count(*) FROM (DESCRIBE SELECT * FROM activity_log)) AS INTEGER) AS column_count FROM activity_log
UNION ALL SELECT 'device_stream' AS table_name, count(*) AS row_count, CAST((SELECT count(*) FROM (DESCRIBE SELECT * FROM device_stream)) AS INTEGER) AS column_count FROM device_stream
UNION ALL SELECT 'device_documents' AS table_name, count(*) AS row_count, CAST((SELECT count(*) FROM (DESCRIBE SELECT * FROM device_documents)) AS INTEGER) AS column_count FROM device_documents
UNION ALL SELECT 'accounts' AS table_name, count(*) AS row_count, CAST((SELECT count(*) FROM (DESCRIBE SELECT * FROM accounts)) AS INTEGER) AS column_count FROM accounts
UNION ALL SELECT 'shop_transactions' AS table_name, count(*) AS row_count, CAST((SELECT count(*) FROM (DESCRIBE SELECT * FROM shop_transactions)) AS INTEGER) AS column_count FROM shop_transactions
UNION ALL SELECT 'access_log' AS table_name, count(*) AS row_count, CAST((SELECT count(*) FROM (DESCRIBE SELECT * FROM access_log)) AS INTEGER) AS column_count FROM access_log
UNION ALL SELECT 'store_responses' AS table_name, count(*) AS row_count, CAST((SELECT count(*) FROM (DESCRIBE SELECT * FROM store_responses)) AS INTEGER) AS column_count FROM store_responses
"""
