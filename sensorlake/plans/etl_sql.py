"""Reference SQL (DuckDB dialect) of the sensor ETL and its summaries, over the tables registered as views.

Each constant states, in plain SQL, what the job of the same name returns;
the test suite compares the Spark job with it.
"""

from .readings_sql import DISTINCT_READINGS, QUALITY_SCORE_SQL

SENSOR_ETL_SQL = f"""
WITH d AS ({DISTINCT_READINGS}),
c AS (
  SELECT reading_id, recorded_at, sensor_id,
         CASE WHEN location IS NOT NULL THEN array_to_string(list_transform(
              regexp_extract_all(trim(location), '(\\p{{L}}+|\\P{{L}}+)'), lambda x: upper(x[1]) || lower(x[2:])), '') END AS location,
         coalesce(lower(trim(status)), 'active') AS status,
         temperature_celsius, humidity_percent, pressure_hpa, air_quality_aqi,
         CASE WHEN air_quality_aqi IS NULL THEN 'Unknown' WHEN air_quality_aqi <= 50 THEN 'Good'
              WHEN air_quality_aqi <= 100 THEN 'Moderate' WHEN air_quality_aqi <= 150 THEN 'Unhealthy for Sensitive Groups'
              WHEN air_quality_aqi <= 200 THEN 'Unhealthy' WHEN air_quality_aqi <= 300 THEN 'Very Unhealthy'
              ELSE 'Hazardous' END AS aqi_category,
         CASE WHEN temperature_celsius IS NOT NULL AND humidity_percent IS NOT NULL THEN
              (least(greatest(100 - 5 * abs(temperature_celsius - 22), 0), 100)
               + least(greatest(100 - 2 * abs(humidity_percent - 50), 0), 100)) / 2 END AS comfort_index
  FROM d),
f AS (
  SELECT reading_id, recorded_at, sensor_id, location, status, aqi_category, comfort_index,
         coalesce(temperature_celsius, last_value(temperature_celsius IGNORE NULLS) OVER w) AS temperature_celsius,
         coalesce(humidity_percent, last_value(humidity_percent IGNORE NULLS) OVER w) AS humidity_percent,
         coalesce(pressure_hpa, last_value(pressure_hpa IGNORE NULLS) OVER w) AS pressure_hpa,
         coalesce(air_quality_aqi, last_value(air_quality_aqi IGNORE NULLS) OVER w) AS air_quality_aqi
  FROM c WINDOW w AS (PARTITION BY sensor_id ORDER BY recorded_at, reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
m AS (SELECT location, avg(temperature_celsius) AS mt, avg(humidity_percent) AS mh, avg(pressure_hpa) AS mp,
             avg(air_quality_aqi) AS ma FROM f WHERE location IS NOT NULL GROUP BY 1)
SELECT reading_id, recorded_at, sensor_id, f.location, status,
       coalesce(temperature_celsius, mt) AS temperature_celsius, coalesce(humidity_percent, mh) AS humidity_percent,
       coalesce(pressure_hpa, mp) AS pressure_hpa, coalesce(air_quality_aqi, ma) AS air_quality_aqi,
       aqi_category, comfort_index
FROM f LEFT JOIN m ON f.location = m.location
"""

HOURLY_SUMMARY_SQL = f"""
WITH p AS ({SENSOR_ETL_SQL})
SELECT date_trunc('hour', recorded_at AT TIME ZONE 'UTC') AS hour_start,
       avg(temperature_celsius) AS temperature_celsius_mean, min(temperature_celsius) AS temperature_celsius_min,
       max(temperature_celsius) AS temperature_celsius_max, stddev_samp(temperature_celsius) AS temperature_celsius_std,
       avg(humidity_percent) AS humidity_percent_mean, min(humidity_percent) AS humidity_percent_min,
       max(humidity_percent) AS humidity_percent_max, avg(pressure_hpa) AS pressure_hpa_mean,
       avg(air_quality_aqi) AS air_quality_aqi_mean
FROM p GROUP BY 1
"""

DAILY_SUMMARY_SQL = f"""
WITH p AS ({SENSOR_ETL_SQL})
SELECT CAST(recorded_at AT TIME ZONE 'UTC' AS DATE) AS reading_date,
       avg(temperature_celsius) AS temp_mean, min(temperature_celsius) AS temp_min, max(temperature_celsius) AS temp_max,
       avg(humidity_percent) AS humidity_mean, min(humidity_percent) AS humidity_min, max(humidity_percent) AS humidity_max,
       avg(pressure_hpa) AS pressure_mean, stddev_samp(pressure_hpa) AS pressure_std,
       avg(air_quality_aqi) AS aqi_mean, max(air_quality_aqi) AS aqi_max, count(DISTINCT sensor_id) AS sensors
FROM p GROUP BY 1
"""

LOCATION_STATS_SQL = f"""
WITH p AS ({SENSOR_ETL_SQL})
SELECT location, count(temperature_celsius) AS temp_count, avg(temperature_celsius) AS temp_mean,
       stddev_samp(temperature_celsius) AS temp_std, min(temperature_celsius) AS temp_min,
       max(temperature_celsius) AS temp_max, avg(humidity_percent) AS humidity_mean,
       stddev_samp(humidity_percent) AS humidity_std, avg(air_quality_aqi) AS aqi_mean, max(air_quality_aqi) AS aqi_max,
       avg(comfort_index) AS comfort_mean
FROM p GROUP BY 1
"""

_MEASURES = ("temperature_celsius", "humidity_percent", "pressure_hpa", "air_quality_aqi")


def _figures(section: str, table: str, item: str, key: str = "") -> str:
    """All columns of ``table`` but its key as (section, item, metric, value)."""
    rest = f"* EXCLUDE ({key})" if key else "*"
    return f"""SELECT '{section}' AS section, item, metric, value
  FROM (SELECT {item} AS item, CAST(COLUMNS({rest}) AS DOUBLE) FROM {table})
  UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (item))))"""


_STATISTICS = " UNION ALL ".join(
    f"""SELECT '{c}' AS measure, count({c}) AS count, count(*) - count({c}) AS missing, avg({c}) AS mean, stddev_samp({c}) AS std,
  min({c}) AS min, quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median, quantile_cont({c}, 0.75) AS q3, max({c}) AS max
  FROM processed"""
    for c in _MEASURES
)

SENSOR_ETL_EXPORTS_SQL = f"""
WITH processed AS ({SENSOR_ETL_SQL}), hourly AS ({HOURLY_SUMMARY_SQL}), daily AS ({DAILY_SUMMARY_SQL}),
locations AS ({LOCATION_STATS_SQL}), statistics AS ({_STATISTICS}), quality AS ({QUALITY_SCORE_SQL}),
exported AS (SELECT format, count(*) AS rows, {", ".join(f"avg({c}) AS {c}_mean" for c in _MEASURES)}
             FROM processed, (VALUES ('csv'), ('json'), ('parquet')) f(format) GROUP BY 1)
SELECT 'manifest' AS section, 'extracted' AS item, 'rows' AS metric, CAST(count(*) AS DOUBLE) AS value FROM sensor_readings
UNION ALL SELECT 'manifest', 'processed', 'rows', count(*) FROM processed
UNION ALL {_figures("export", "exported", "format", "format")}
UNION ALL {_figures("hourly", "hourly", "strftime(hour_start, '%Y-%m-%d %H:%M:%S')", "hour_start")}
UNION ALL {_figures("daily", "daily", "CAST(reading_date AS VARCHAR)", "reading_date")}
UNION ALL {_figures("location", "locations", "location", "location")}
UNION ALL {_figures("statistics", "statistics", "measure", "measure")}
UNION ALL {_figures("quality", "quality", "'raw'")}
"""
