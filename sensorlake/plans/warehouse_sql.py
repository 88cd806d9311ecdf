"""Reference SQL (DuckDB dialect) of the warehouse reports, over the tables registered as views.

Each constant states, in plain SQL, what the job of the same name returns;
the test suite compares the Spark job with it.
"""

from .readings_sql import DISTINCT_READINGS

# Cleaned warehouse fact: text cleanup, clamped measures, medians and most frequent values filled in.
WAREHOUSE_FACT = f"""
WITH d AS ({DISTINCT_READINGS}),
c AS (
  SELECT reading_id, recorded_at, sensor_id,
         CASE WHEN location IS NOT NULL THEN array_to_string(list_transform(
              regexp_extract_all(trim(location), '(\\p{{L}}+|\\P{{L}}+)'), lambda x: upper(x[1]) || lower(x[2:])), '') END AS location,
         lower(trim(status)) AS status,
         CASE WHEN temperature_celsius IS NOT NULL THEN least(greatest(temperature_celsius, -50), 60) END AS t,
         CASE WHEN humidity_percent IS NOT NULL THEN least(greatest(humidity_percent, 0), 100) END AS h,
         CASE WHEN pressure_hpa IS NOT NULL THEN least(greatest(pressure_hpa, 900), 1100) END AS p,
         CASE WHEN air_quality_aqi IS NOT NULL THEN least(greatest(air_quality_aqi, 0), 500) END AS a
  FROM d),
m AS (SELECT median(t) AS mt, median(h) AS mh, median(p) AS mp, median(a) AS ma FROM c),
ml AS (SELECT location AS fl FROM c WHERE location IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, location LIMIT 1),
ms AS (SELECT status AS fs FROM c WHERE status IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, status LIMIT 1),
f AS (
  SELECT reading_id, recorded_at, sensor_id, coalesce(location, fl) AS location, coalesce(status, fs) AS status,
         coalesce(t, mt) AS temperature_celsius, coalesce(h, mh) AS humidity_percent,
         coalesce(p, mp) AS pressure_hpa, coalesce(a, ma) AS air_quality_aqi
  FROM c, m, ml, ms)
SELECT *, CAST(recorded_at AT TIME ZONE 'UTC' AS DATE) AS reading_date,
       CASE WHEN air_quality_aqi IS NULL THEN NULL WHEN air_quality_aqi <= 50 THEN 'Good'
            WHEN air_quality_aqi <= 100 THEN 'Moderate' WHEN air_quality_aqi <= 150 THEN 'Unhealthy for Sensitive Groups'
            WHEN air_quality_aqi <= 200 THEN 'Unhealthy' WHEN air_quality_aqi <= 300 THEN 'Very Unhealthy'
            ELSE 'Hazardous' END AS aqi_category
FROM f
"""

DAILY_SENSOR_SUMMARY_SQL = f"""
WITH w AS ({WAREHOUSE_FACT})
SELECT reading_date, sensor_id, location, count(*) AS readings, avg(temperature_celsius) AS avg_temp,
       min(temperature_celsius) AS min_temp, max(temperature_celsius) AS max_temp, avg(humidity_percent) AS avg_humidity,
       avg(pressure_hpa) AS avg_pressure, avg(air_quality_aqi) AS avg_aqi
FROM w GROUP BY 1, 2, 3
"""

LOCATION_SUMMARY_SQL = f"""
WITH w AS ({WAREHOUSE_FACT}),
l AS (SELECT location, count(DISTINCT sensor_id) AS sensors, count(*) AS readings, avg(temperature_celsius) AS avg_temp,
             avg(humidity_percent) AS avg_humidity, avg(air_quality_aqi) AS avg_aqi, min(temperature_celsius) AS min_temp,
             max(temperature_celsius) AS max_temp, min(recorded_at) AS first_reading, max(recorded_at) AS last_reading
      FROM w GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY avg_aqi DESC, location) AS INTEGER) AS rank, * FROM l
"""

DAILY_TREND_SQL = f"""
WITH w AS ({WAREHOUSE_FACT})
SELECT reading_date, dayname(reading_date) AS day_name, count(*) AS readings, avg(temperature_celsius) AS avg_temp,
       avg(humidity_percent) AS avg_humidity, avg(air_quality_aqi) AS avg_aqi
FROM w GROUP BY 1
"""

WEEKEND_VS_WEEKDAY_SQL = f"""
WITH w AS ({WAREHOUSE_FACT})
SELECT CASE WHEN isodow(reading_date) >= 6 THEN 'Weekend' ELSE 'Weekday' END AS day_type, count(*) AS readings,
       avg(temperature_celsius) AS avg_temp, avg(humidity_percent) AS avg_humidity, avg(air_quality_aqi) AS avg_aqi,
       min(temperature_celsius) AS min_temp, max(temperature_celsius) AS max_temp
FROM w GROUP BY 1
"""

LOCATION_AQI_BREAKDOWN_SQL = f"""
WITH w AS ({WAREHOUSE_FACT}),
g AS (SELECT location, aqi_category, count(DISTINCT sensor_id) AS sensors, count(*) AS readings,
             avg(air_quality_aqi) AS avg_aqi, avg(temperature_celsius) AS avg_temp
      FROM w GROUP BY 1, 2)
SELECT *, row_number() OVER (PARTITION BY location ORDER BY readings DESC, aqi_category) = 1 AS dominant FROM g
"""

SENSOR_PERFORMANCE_SQL = f"""
WITH w AS ({WAREHOUSE_FACT}),
s AS (SELECT sensor_id, arg_max(status, (recorded_at, reading_id)) AS status FROM w GROUP BY 1)
SELECT w.sensor_id, location, s.status, count(*) AS readings, avg(temperature_celsius) AS avg_temp,
       avg(humidity_percent) AS avg_humidity, avg(air_quality_aqi) AS avg_aqi, min(recorded_at) AS first_reading,
       max(recorded_at) AS last_reading
FROM w JOIN s USING (sensor_id) GROUP BY w.sensor_id, location, s.status
"""

HOUR_OF_DAY_PROFILE_SQL = f"""
WITH w AS ({WAREHOUSE_FACT})
SELECT CAST(hour(recorded_at AT TIME ZONE 'UTC') AS INTEGER) AS hour, count(*) AS readings,
       avg(temperature_celsius) AS avg_temp, avg(humidity_percent) AS avg_humidity, avg(air_quality_aqi) AS avg_aqi,
       min(temperature_celsius) AS min_temp, max(temperature_celsius) AS max_temp
FROM w GROUP BY 1
"""

MONTHLY_TREND_SQL = f"""
WITH w AS ({WAREHOUSE_FACT})
SELECT strftime(reading_date, '%Y-%m') AS month, count(*) AS readings, avg(temperature_celsius) AS avg_temp,
       avg(humidity_percent) AS avg_humidity, avg(pressure_hpa) AS avg_pressure, avg(air_quality_aqi) AS avg_aqi
FROM w GROUP BY 1
"""

WARMEST_DAYS_SQL = f"""
WITH w AS ({WAREHOUSE_FACT}),
d AS (SELECT reading_date, avg(temperature_celsius) AS avg_temp, max(temperature_celsius) AS max_temp,
             count(*) AS readings FROM w GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY avg_temp DESC, reading_date) AS INTEGER) AS rank, * FROM d QUALIFY rank <= 5
"""

BEST_WORST_SITES_SQL = f"""
WITH w AS ({WAREHOUSE_FACT}),
l AS (SELECT location, avg(air_quality_aqi) AS avg_aqi, count(*) AS readings FROM w GROUP BY 1),
b AS (SELECT 'Best' AS label, CAST(row_number() OVER (ORDER BY avg_aqi, location) AS INTEGER) AS rank, * FROM l),
x AS (SELECT 'Worst' AS label, CAST(row_number() OVER (ORDER BY avg_aqi DESC, location) AS INTEGER) AS rank, * FROM l)
SELECT * FROM b WHERE rank <= 3 UNION ALL SELECT * FROM x WHERE rank <= 3
"""

UNUSUAL_READINGS_SQL = f"""
WITH w AS ({WAREHOUSE_FACT})
SELECT sensor_id, location, count(*) AS unusual_readings, avg(temperature_celsius) AS avg_temp,
       avg(humidity_percent) AS avg_humidity
FROM w WHERE temperature_celsius > 50 OR temperature_celsius < -10 OR humidity_percent > 95 OR humidity_percent < 5
GROUP BY 1, 2
"""

ENVIRONMENT_CLASS_SQL = f"""
WITH w AS ({WAREHOUSE_FACT}),
l AS (SELECT location, avg(temperature_celsius) AS avg_temp, avg(air_quality_aqi) AS avg_aqi, count(*) AS readings
      FROM w GROUP BY 1)
SELECT *, CASE WHEN avg_temp > 30 AND avg_aqi > 100 THEN 'High Temp, Poor Air'
               WHEN avg_temp > 30 AND avg_aqi <= 50 THEN 'High Temp, Good Air'
               WHEN avg_temp <= 20 AND avg_aqi > 100 THEN 'Low Temp, Poor Air'
               WHEN avg_temp <= 20 AND avg_aqi <= 50 THEN 'Low Temp, Good Air'
               ELSE 'Moderate' END AS category
FROM l
"""

AVAILABILITY_TIMELINE_SQL = f"""
WITH w AS ({WAREHOUSE_FACT})
SELECT reading_date, count(*) AS readings, count(DISTINCT sensor_id) AS sensors, count(DISTINCT location) AS locations
FROM w GROUP BY 1
"""

EXTREME_READINGS_SQL = f"""
WITH w AS ({WAREHOUSE_FACT}),
e AS (SELECT 'highest_temperature' AS extreme, temperature_celsius AS value, * FROM w
      WHERE temperature_celsius = (SELECT max(temperature_celsius) FROM w)
      UNION ALL SELECT 'lowest_temperature', temperature_celsius, * FROM w
      WHERE temperature_celsius = (SELECT min(temperature_celsius) FROM w)
      UNION ALL SELECT 'worst_aqi', air_quality_aqi, * FROM w
      WHERE air_quality_aqi = (SELECT max(air_quality_aqi) FROM w))
SELECT extreme, value, reading_id, recorded_at, sensor_id, location FROM e
QUALIFY row_number() OVER (PARTITION BY extreme ORDER BY recorded_at, reading_id) = 1
"""

TIME_DIMENSION_SQL = """
WITH h AS (SELECT DISTINCT date_trunc('hour', recorded_at AT TIME ZONE 'UTC') AS t FROM sensor_readings)
SELECT CAST(strftime(t, '%Y%m%d%H') AS BIGINT) AS time_key, CAST(t AS DATE) AS full_date,
       CAST(year(t) AS INTEGER) AS year, CAST(month(t) AS INTEGER) AS month, CAST(day(t) AS INTEGER) AS day,
       CAST(hour(t) AS INTEGER) AS hour, CAST(isodow(t) - 1 AS INTEGER) AS day_of_week, isodow(t) >= 6 AS is_weekend,
       CASE WHEN hour(t) <= 6 THEN 'Night' WHEN hour(t) <= 12 THEN 'Morning' WHEN hour(t) <= 18 THEN 'Afternoon'
            ELSE 'Evening' END AS time_period
FROM h
"""

HEADLINE_INSIGHTS_SQL = f"""
WITH w AS ({WAREHOUSE_FACT}),
l AS (SELECT location AS subject, avg(air_quality_aqi) AS metric FROM w GROUP BY 1),
p AS (SELECT CASE WHEN hour(recorded_at AT TIME ZONE 'UTC') <= 6 THEN 'Night'
                  WHEN hour(recorded_at AT TIME ZONE 'UTC') <= 12 THEN 'Morning'
                  WHEN hour(recorded_at AT TIME ZONE 'UTC') <= 18 THEN 'Afternoon' ELSE 'Evening' END AS subject,
             avg(air_quality_aqi) AS metric FROM w GROUP BY 1),
s AS (SELECT sensor_id AS subject, CAST(count(*) AS DOUBLE) AS metric FROM w GROUP BY 1),
h AS (SELECT CAST(hour(recorded_at AT TIME ZONE 'UTC') AS VARCHAR) AS subject, avg(temperature_celsius) AS t,
             avg(air_quality_aqi) AS a FROM w GROUP BY 1)
SELECT 'best_location' AS insight, * FROM (SELECT * FROM l ORDER BY metric, subject LIMIT 1)
UNION ALL SELECT 'worst_location', * FROM (SELECT * FROM l ORDER BY metric DESC, subject LIMIT 1)
UNION ALL SELECT 'best_period', * FROM (SELECT * FROM p ORDER BY metric, subject LIMIT 1)
UNION ALL SELECT 'busiest_sensor', * FROM (SELECT * FROM s ORDER BY metric DESC, subject LIMIT 1)
UNION ALL SELECT 'hottest_hour', * FROM (SELECT subject, t FROM h ORDER BY t DESC, subject LIMIT 1)
UNION ALL SELECT 'cleanest_hour', * FROM (SELECT subject, a FROM h ORDER BY a, subject LIMIT 1)
"""
