"""Reference SQL (DuckDB dialect) of the device document jobs, over the tables registered as views.

Each constant states, in plain SQL, what the job of the same name returns;
the test suite compares the Spark job with it.
"""

AS_OF = "TIMESTAMPTZ '2025-06-01 00:00:00+00'"

DEVICE_AVERAGES_SQL = """
SELECT device_id, count(*) AS documents, avg(data.temperature) AS avg_temperature, avg(data.humidity) AS avg_humidity
FROM device_documents WHERE lower(sensor_type) = 'dht22' GROUP BY 1
"""

DOCUMENT_DAILY_SUMMARY_SQL = """
WITH d AS (SELECT CAST(recorded_at AT TIME ZONE 'UTC' AS DATE) AS doc_date, avg(data.temperature) AS avg_temperature,
                  min(data.temperature) AS min_temperature, max(data.temperature) AS max_temperature, count(*) AS documents
           FROM device_documents WHERE recorded_at IS NOT NULL AND data.temperature IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY doc_date DESC) AS INTEGER) AS rank, * FROM d
"""

LATEST_DOCUMENTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY recorded_at DESC, doc_id DESC) AS INTEGER) AS rank, doc_id, device_id,
       recorded_at, sensor_type
FROM device_documents WHERE recorded_at IS NOT NULL QUALIFY rank <= 10
"""

ALERTS_PER_DEVICE_SQL = """
WITH a AS (SELECT device_id, recorded_at, 'high' AS severity FROM device_documents WHERE data.temperature > 30
           UNION ALL SELECT device_id, recorded_at, 'medium' FROM device_documents
                     WHERE data.motion_detected AND data.motion_intensity > 7
           UNION ALL SELECT device_id, recorded_at, 'low' FROM device_documents WHERE data.light_intensity < 100)
SELECT device_id, count(*) AS alerts, count(*) FILTER (WHERE severity = 'high') AS high_alerts,
       max(recorded_at) AS latest_alert
FROM a GROUP BY 1
"""

MOTION_DOCUMENTS_SQL = """
SELECT device_id, count(*) AS motion_events, max(data.motion_intensity) AS max_intensity,
       max(recorded_at) AS last_motion_at
FROM device_documents WHERE data.motion_detected GROUP BY 1
"""

RECENT_DOCUMENTS_SQL = f"""
SELECT date_trunc('hour', recorded_at AT TIME ZONE 'UTC') AS hour_start, count(*) AS documents,
       avg(data.temperature) AS avg_temperature, avg(data.humidity) AS avg_humidity
FROM device_documents
WHERE recorded_at >= {AS_OF} - INTERVAL 24 HOUR AND recorded_at < {AS_OF}
GROUP BY 1
"""

SILENT_DEVICES_SQL = f"""
WITH active AS (SELECT DISTINCT device_id FROM device_documents
                WHERE recorded_at BETWEEN {AS_OF} - INTERVAL 5 MINUTE AND {AS_OF}),
seen AS (SELECT device_id, max(recorded_at) AS last_seen FROM device_documents GROUP BY 1)
SELECT g.sensor_id, s.last_seen
FROM (SELECT DISTINCT sensor_id FROM sensor_registry) g
LEFT JOIN seen s ON s.device_id = g.sensor_id
WHERE g.sensor_id NOT IN (SELECT device_id FROM active WHERE device_id IS NOT NULL)
"""

ACKNOWLEDGE_ALERTS_SQL = f"""
WITH a AS (SELECT doc_id, 'high_temperature' AS alert_type, device_id FROM device_documents WHERE data.temperature > 30
           UNION ALL SELECT doc_id, 'motion_detected', device_id FROM device_documents
                     WHERE data.motion_detected AND data.motion_intensity > 7
           UNION ALL SELECT doc_id, 'low_light', device_id FROM device_documents WHERE data.light_intensity < 100)
SELECT doc_id, alert_type, device_id, coalesce(device_id = 'S000-000004', false) AS acknowledged,
       CASE WHEN device_id = 'S000-000004' THEN {AS_OF} END AS acknowledged_at
FROM a
"""

DOCUMENT_RETENTION_SQL = f"""
SELECT doc_id, device_id, recorded_at, sensor_type FROM device_documents
WHERE recorded_at IS NULL OR recorded_at >= {AS_OF} - INTERVAL 7 DAY
"""
