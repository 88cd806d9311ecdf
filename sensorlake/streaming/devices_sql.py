"""Reference SQL (DuckDB dialect) of the device stream results, over the tables registered as views.

Each constant states, in plain SQL over the whole input, what the job of the
same name returns; the test suite compares the job with it.
"""

# Decodable messages with their event time (ts cut to whole seconds) and arrival order.
DECODED_MESSAGES = """
WITH m AS (SELECT "partition", "offset", "timestamp" AS broker_time, value FROM device_stream WHERE json_valid(value))
SELECT "partition", "offset", broker_time,
       json_extract_string(value, '$.device_id') AS device_id,
       to_timestamp(TRY_CAST(json_extract_string(value, '$.ts') AS BIGINT) // 1000) AS event_time,
       TRY_CAST(json_extract_string(value, '$.temperature') AS DOUBLE) AS temperature,
       TRY_CAST(json_extract_string(value, '$.humidity') AS DOUBLE) AS humidity,
       TRY_CAST(json_extract_string(value, '$.pressure') AS DOUBLE) AS pressure,
       TRY_CAST(json_extract_string(value, '$.battery') AS DOUBLE) AS battery
FROM m
WHERE json_extract_string(value, '$.device_id') IS NOT NULL
  AND TRY_CAST(json_extract_string(value, '$.ts') AS BIGINT) IS NOT NULL
"""

LATEST_WINDOW_PER_DEVICE_SQL = f"""
WITH d AS ({DECODED_MESSAGES}),
w AS (SELECT device_id, time_bucket(INTERVAL 10 SECOND, event_time) AS window_start, count(*) AS message_count,
             avg(temperature) AS avg_temperature, avg(humidity) AS avg_humidity, min(battery) AS min_battery,
             max(battery) AS max_battery
      FROM d GROUP BY 1, 2)
SELECT * FROM w WHERE window_start = (SELECT max(window_start) FROM w)
"""

SENSOR_MOVING_AVERAGE_STREAM_SQL = f"""
WITH d AS ({DECODED_MESSAGES}),
a AS (SELECT "partition", "offset", device_id, event_time, temperature,
             avg(temperature) OVER w AS avg_temperature, avg(humidity) OVER w AS avg_humidity,
             avg(pressure) OVER w AS avg_pressure, CAST(count(*) OVER w AS INTEGER) AS window_size
      FROM d
      WINDOW w AS (PARTITION BY device_id ORDER BY broker_time, "partition", "offset"
                   ROWS BETWEEN 9 PRECEDING AND CURRENT ROW))
SELECT *, list_filter([CASE WHEN avg_temperature > 30 THEN 'high_temperature' END,
                       CASE WHEN avg_humidity > 75 THEN 'high_humidity' END,
                       CASE WHEN avg_temperature < 20 THEN 'low_temperature' END], lambda x: x IS NOT NULL) AS alerts
FROM a
"""

DEVICE_TOPIC_INGEST_SQL = f"""
SELECT d.*, json_extract_string(s.value, '$.status') AS status, json_extract_string(s.value, '$.location') AS location
FROM ({DECODED_MESSAGES}) d JOIN (SELECT DISTINCT "partition", "offset", value FROM device_stream) s USING ("partition", "offset")
"""
