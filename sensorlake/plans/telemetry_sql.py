"""Reference SQL (DuckDB dialect) of the telemetry jobs, over the tables registered as views.

Each constant states, in plain SQL, what the job of the same name returns;
the test suite compares the Spark job with it.
"""

from ..streaming.devices_sql import DEVICE_TOPIC_INGEST_SQL
from .readings_sql import CLEAN_LOCATION, DISTINCT_READINGS

TELEMETRY_ROLLUPS_SQL = f"""
WITH r AS (SELECT *, epoch_us(recorded_at) // 1000000 AS s, {CLEAN_LOCATION} AS place FROM ({DISTINCT_READINGS})),
i(resolution, w) AS (VALUES ('15 minutes', 900), ('6 hours', 21600), ('1 day', 86400)),
b AS (SELECT resolution, place, unnest(range(min(s) // w * w, max(s) // w * w + w, w)) AS b, w FROM r, i GROUP BY resolution, place, w)
SELECT b.resolution, b.place AS location, to_timestamp(b.b) AS bucket_start, count(r.reading_id) AS readings,
       avg(temperature_celsius) AS temperature_mean, min(temperature_celsius) AS temperature_min,
       max(temperature_celsius) AS temperature_max, avg(humidity_percent) AS humidity_mean,
       median(pressure_hpa) AS pressure_median, max(air_quality_aqi) AS aqi_max
FROM b LEFT JOIN r ON r.place IS NOT DISTINCT FROM b.place AND r.s // b.w * b.w = b.b
GROUP BY ALL
"""

GAP_FILL_LEDGER_SQL = f"""
WITH r AS (SELECT *, {CLEAN_LOCATION} AS place, row_number() OVER (PARTITION BY sensor_id ORDER BY recorded_at, reading_id) AS p
           FROM ({DISTINCT_READINGS})),
m AS (UNPIVOT (SELECT reading_id, sensor_id, place, p, {{'v': temperature_celsius}} AS temperature_celsius,
                      {{'v': humidity_percent}} AS humidity_percent, {{'v': pressure_hpa}} AS pressure_hpa,
                      {{'v': air_quality_aqi}} AS air_quality_aqi FROM r)
      ON temperature_celsius, humidity_percent, pressure_hpa, air_quality_aqi INTO NAME column_name VALUE x),
a AS (SELECT *, x.v AS v, last_value(CASE WHEN x.v IS NOT NULL THEN p END IGNORE NULLS) OVER w AS vp,
             last_value(x.v IGNORE NULLS) OVER w AS last_v
      FROM m WINDOW w AS (PARTITION BY sensor_id, column_name ORDER BY p)),
c AS (SELECT *, CASE WHEN v IS NOT NULL THEN v WHEN p - vp <= 6 THEN last_v END AS carried FROM a),
n AS (SELECT *, last_value(CASE WHEN carried IS NOT NULL THEN p END IGNORE NULLS) OVER b AS p0, last_value(carried IGNORE NULLS) OVER b AS v0,
             first_value(CASE WHEN carried IS NOT NULL THEN p END IGNORE NULLS) OVER f AS p1, first_value(carried IGNORE NULLS) OVER f AS v1
      FROM c WINDOW b AS (PARTITION BY sensor_id, column_name ORDER BY p),
                    f AS (PARTITION BY sensor_id, column_name ORDER BY p ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
l AS (SELECT *, CASE WHEN carried IS NOT NULL THEN carried WHEN p0 IS NULL THEN NULL WHEN p1 IS NULL THEN v0
                     ELSE v0 + (v1 - v0) * (p - p0) / (p1 - p0) END AS line FROM n),
g AS (SELECT *, CASE WHEN place IS NOT NULL THEN avg(line) OVER (PARTITION BY place, column_name) END AS mean FROM l)
SELECT reading_id, column_name,
       CASE WHEN carried IS NOT NULL THEN 'carried' WHEN line IS NOT NULL THEN 'interpolated'
            WHEN mean IS NOT NULL THEN 'location_mean' ELSE 'unfilled' END AS method,
       coalesce(carried, line, mean) AS value
FROM g WHERE v IS NULL
"""

UNIFIED_TELEMETRY_SQL = f"""
WITH u AS (
  SELECT 'readings' AS source, sensor_id AS device_id, recorded_at AS measured_at, location, temperature_celsius AS temperature,
         humidity_percent AS humidity, pressure_hpa AS pressure FROM sensor_readings
  UNION ALL SELECT 'stream', device_id, event_time, location, temperature, humidity, pressure FROM ({DEVICE_TOPIC_INGEST_SQL})
  UNION ALL SELECT 'documents', device_id, recorded_at, location, data.temperature, data.humidity, NULL FROM device_documents)
SELECT DISTINCT source, device_id, measured_at, {CLEAN_LOCATION} AS location,
       CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature,
       CASE WHEN isnan(humidity) THEN NULL ELSE humidity END AS humidity,
       CASE WHEN isnan(pressure) THEN NULL ELSE pressure END AS pressure
FROM u WHERE measured_at IS NOT NULL
"""

SENSOR_OUTAGES_SQL = """
WITH t AS (SELECT DISTINCT sensor_id, recorded_at AS last_before FROM sensor_readings),
n AS (SELECT *, lead(last_before) OVER (PARTITION BY sensor_id ORDER BY last_before) AS first_after FROM t),
o AS (SELECT *, coalesce(first_after, TIMESTAMPTZ '2025-06-01 00:00:00+00') AS ended FROM n)
SELECT sensor_id, last_before, first_after, (epoch_us(ended) - epoch_us(last_before)) / 3.6e9 AS hours,
       EXISTS (SELECT 1 FROM maintenance_jobs j WHERE j.sensor_id = o.sensor_id
               AND j.job_date BETWEEN CAST(last_before AT TIME ZONE 'UTC' AS DATE) AND CAST(ended AT TIME ZONE 'UTC' AS DATE)) AS maintained
FROM o WHERE epoch_us(ended) - epoch_us(last_before) > 10800000000
"""

INCREMENTAL_READING_LOAD_SQL = """
WITH d AS (SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS load_date, count(*) AS delivered FROM sensor_readings GROUP BY 1),
f AS (SELECT CAST(min(received_at) AT TIME ZONE 'UTC' AS DATE) AS load_date,
             CAST(arg_min(recorded_at, received_at) AT TIME ZONE 'UTC' AS DATE) AS reading_date
      FROM sensor_readings GROUP BY reading_id),
l AS (SELECT load_date, count(*) AS loaded, count(*) FILTER (WHERE reading_date < load_date) AS late,
             count(DISTINCT reading_date) AS dates_touched FROM f GROUP BY 1)
SELECT load_date, delivered, coalesce(loaded, 0) AS loaded, delivered - coalesce(loaded, 0) AS repeated,
       coalesce(late, 0) AS late, coalesce(dates_touched, 0) AS dates_touched
FROM d LEFT JOIN l USING (load_date)
"""
