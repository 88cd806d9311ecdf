"""Reference SQL (DuckDB dialect) of reading jobs, over the tables registered as views.

Each constant states, in plain SQL, what the job of the same name returns;
the test suite compares the Spark job with it.
"""

# Distinct readings, one row per reading_id from its first delivery (ties to the smallest values), NaN measures as NULL.
DISTINCT_READINGS = """
WITH f AS (
  SELECT reading_id, arg_min_null({'recorded_at': recorded_at, 'sensor_id': sensor_id, 'location': location,
           'temperature_celsius': temperature_celsius, 'humidity_percent': humidity_percent, 'pressure_hpa': pressure_hpa,
           'air_quality_aqi': air_quality_aqi, 'status': status}, received_at) AS c
  FROM sensor_readings GROUP BY reading_id)
SELECT reading_id, c.recorded_at, c.sensor_id, c.location,
       CASE WHEN isnan(c.temperature_celsius) THEN NULL ELSE c.temperature_celsius END AS temperature_celsius,
       CASE WHEN isnan(c.humidity_percent) THEN NULL ELSE c.humidity_percent END AS humidity_percent,
       CASE WHEN isnan(c.pressure_hpa) THEN NULL ELSE c.pressure_hpa END AS pressure_hpa,
       CASE WHEN isnan(c.air_quality_aqi) THEN NULL ELSE c.air_quality_aqi END AS air_quality_aqi,
       c.status
FROM f
"""

HOT_HUMID_READINGS_SQL = f"""
WITH r AS ({DISTINCT_READINGS})
SELECT reading_id, recorded_at, sensor_id, temperature_celsius, humidity_percent
FROM r WHERE temperature_celsius > 25 AND humidity_percent > 70
"""

BUSINESS_HOURS_READINGS_SQL = f"""
WITH r AS ({DISTINCT_READINGS}),
t AS (SELECT sensor_id, isodow(recorded_at AT TIME ZONE 'UTC') AS dow, hour(recorded_at AT TIME ZONE 'UTC') AS h FROM r)
SELECT sensor_id,
       count(*) AS total_readings,
       count(*) FILTER (WHERE dow <= 5 AND h BETWEEN 9 AND 17) AS business_readings,
       count(*) FILTER (WHERE dow >= 6) AS weekend_readings,
       count(*) FILTER (WHERE dow <= 5 AND h BETWEEN 9 AND 17) / count(*) AS business_share
FROM t GROUP BY sensor_id
"""

TRAILING_WEEK_READINGS_SQL = f"""
WITH r AS ({DISTINCT_READINGS}),
m AS (SELECT max(recorded_at) AS m FROM sensor_readings)
SELECT sensor_id, count(*) AS readings, min(recorded_at) AS first_at, max(recorded_at) AS last_at,
       avg(temperature_celsius) AS avg_temperature
FROM r, m WHERE recorded_at >= m.m - INTERVAL 7 DAY
GROUP BY sensor_id
"""

MINMAX_NORMALIZED_READINGS_SQL = f"""
WITH r AS ({DISTINCT_READINGS}),
b AS (SELECT min(temperature_celsius) t0, max(temperature_celsius) t1, min(humidity_percent) h0, max(humidity_percent) h1,
             min(pressure_hpa) p0, max(pressure_hpa) p1, min(air_quality_aqi) a0, max(air_quality_aqi) a1 FROM r)
SELECT reading_id,
       CASE WHEN t1 <> t0 THEN (temperature_celsius - t0) / (t1 - t0) END AS temperature_celsius_normalized,
       CASE WHEN h1 <> h0 THEN (humidity_percent - h0) / (h1 - h0) END AS humidity_percent_normalized,
       CASE WHEN p1 <> p0 THEN (pressure_hpa - p0) / (p1 - p0) END AS pressure_hpa_normalized,
       CASE WHEN a1 <> a0 THEN (air_quality_aqi - a0) / (a1 - a0) END AS air_quality_aqi_normalized
FROM r, b
"""

CLIPPED_READINGS_SQL = f"""
WITH r AS ({DISTINCT_READINGS})
SELECT reading_id,
       CASE WHEN temperature_celsius IS NOT NULL THEN least(greatest(temperature_celsius, -50), 60) END AS temperature_celsius,
       CASE WHEN humidity_percent IS NOT NULL THEN least(greatest(humidity_percent, 0), 100) END AS humidity_percent,
       CASE WHEN pressure_hpa IS NOT NULL THEN least(greatest(pressure_hpa, 900), 1100) END AS pressure_hpa,
       CASE WHEN air_quality_aqi IS NOT NULL THEN least(greatest(air_quality_aqi, 0), 500) END AS air_quality_aqi,
       CAST(coalesce(temperature_celsius NOT BETWEEN -50 AND 60, false)::INT
          + coalesce(humidity_percent NOT BETWEEN 0 AND 100, false)::INT
          + coalesce(pressure_hpa NOT BETWEEN 900 AND 1100, false)::INT
          + coalesce(air_quality_aqi NOT BETWEEN 0 AND 500, false)::INT AS INTEGER) AS clipped_count
FROM r
"""

READINGS_WITH_SENSOR_STATS_SQL = f"""
WITH r AS ({DISTINCT_READINGS})
SELECT reading_id, sensor_id,
       count(*) OVER (PARTITION BY sensor_id) AS sensor_readings,
       avg(CASE WHEN lower(trim(status)) = 'active' THEN 1.0 ELSE 0.0 END) OVER (PARTITION BY sensor_id) AS uptime_ratio
FROM r
"""

SENSOR_STATS_SQL = f"""
WITH r AS ({DISTINCT_READINGS})
SELECT sensor_id, count(*) AS readings, avg(temperature_celsius) AS temp_mean, stddev_samp(temperature_celsius) AS temp_std,
       min(temperature_celsius) AS temp_min, max(temperature_celsius) AS temp_max, avg(humidity_percent) AS humidity_mean,
       avg(CASE WHEN lower(trim(status)) = 'active' THEN 1.0 ELSE 0.0 END) AS uptime_ratio,
       (epoch_us(max(recorded_at)) - epoch_us(min(recorded_at))) / 3.6e9 AS span_hours
FROM r GROUP BY sensor_id
"""

STATUS_COUNTS_SQL = f"""
WITH r AS ({DISTINCT_READINGS})
SELECT sensor_id, lower(trim(status)) AS status, count(*) AS readings FROM r GROUP BY 1, 2
"""

SENSOR_RELIABILITY_SQL = f"""
WITH r AS ({DISTINCT_READINGS}),
s AS (SELECT sensor_id, count(*) AS readings, count(DISTINCT CAST(recorded_at AT TIME ZONE 'UTC' AS DATE)) AS active_days,
             min(recorded_at) AS first_reading, max(recorded_at) AS last_reading FROM r GROUP BY sensor_id),
k AS (SELECT *, CAST(row_number() OVER (ORDER BY readings DESC, sensor_id) AS INTEGER) AS rank FROM s)
SELECT rank, sensor_id, readings, active_days, readings / active_days AS readings_per_day, first_reading, last_reading
FROM k WHERE rank <= 10
"""

AQI_DISTRIBUTION_SQL = f"""
WITH r AS ({DISTINCT_READINGS}),
c AS (SELECT air_quality_aqi AS a,
             CASE WHEN air_quality_aqi IS NULL THEN NULL WHEN air_quality_aqi <= 50 THEN 'Good'
                  WHEN air_quality_aqi <= 100 THEN 'Moderate' WHEN air_quality_aqi <= 150 THEN 'Unhealthy for Sensitive Groups'
                  WHEN air_quality_aqi <= 200 THEN 'Unhealthy' WHEN air_quality_aqi <= 300 THEN 'Very Unhealthy'
                  ELSE 'Hazardous' END AS aqi_category FROM r)
SELECT aqi_category, count(*) AS readings, 100.0 * count(*) / (SELECT count(*) FROM c) AS share_pct,
       avg(a) AS avg_aqi, min(a) AS min_aqi, max(a) AS max_aqi
FROM c WHERE aqi_category IS NOT NULL GROUP BY aqi_category
"""

TEMP_AQI_CROSSTAB_SQL = f"""
WITH r AS ({DISTINCT_READINGS})
SELECT CASE WHEN temperature_celsius < 20 THEN 'Cool (<20°C)' WHEN temperature_celsius BETWEEN 20 AND 30 THEN 'Moderate (20-30°C)'
            ELSE 'Warm (>30°C)' END AS temp_band,
       CASE WHEN air_quality_aqi <= 50 THEN 'Good' WHEN air_quality_aqi <= 100 THEN 'Moderate' ELSE 'Unhealthy' END AS aqi_level,
       count(*) AS readings, avg(temperature_celsius) AS avg_temp, avg(air_quality_aqi) AS avg_aqi
FROM r GROUP BY 1, 2
"""

ANOMALOUS_DAYS_SQL = f"""
WITH r AS ({DISTINCT_READINGS}),
d AS (SELECT CAST(recorded_at AT TIME ZONE 'UTC' AS DATE) AS reading_date, count(*) AS readings,
             max(temperature_celsius) AS max_temp, max(air_quality_aqi) AS max_aqi FROM r GROUP BY 1)
SELECT reading_date, readings, max_temp, max_aqi,
       CASE WHEN max_temp > 50 OR max_aqi > 150 THEN 'Potential Anomaly' ELSE 'Normal' END AS label
FROM d WHERE max_temp > 45 OR max_aqi > 120
"""

HISTOGRAM_SQL = f"""
WITH r AS ({DISTINCT_READINGS}),
v AS (SELECT temperature_celsius AS x FROM r WHERE temperature_celsius IS NOT NULL),
b AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
c AS (SELECT CASE WHEN hi = lo THEN 1 ELSE least(CAST(floor((x - lo) / ((hi - lo) / 50)) AS BIGINT) + 1, 50) END AS bin,
             count(*) AS n FROM v, b GROUP BY 1)
SELECT CAST(s.bin AS INTEGER) AS bin, lo + (s.bin - 1) * (hi - lo) / 50 AS lower, lo + s.bin * (hi - lo) / 50 AS upper,
       coalesce(c.n, 0) AS readings
FROM (SELECT range AS bin FROM range(1, 51)) s CROSS JOIN b LEFT JOIN c ON c.bin = s.bin
"""

ROLLING_MEAN_24_SQL = f"""
WITH r AS ({DISTINCT_READINGS})
SELECT reading_id, sensor_id, recorded_at,
       avg(temperature_celsius) OVER (PARTITION BY sensor_id ORDER BY recorded_at, reading_id
                                      ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS rolling_temp
FROM r
"""

CENTERED_MEAN_24_SQL = f"""
WITH r AS ({DISTINCT_READINGS})
SELECT reading_id, sensor_id, recorded_at,
       CASE WHEN count(temperature_celsius) OVER w = 24 THEN avg(temperature_celsius) OVER w END AS centered_temp
FROM r
WINDOW w AS (PARTITION BY sensor_id ORDER BY recorded_at, reading_id ROWS BETWEEN 12 PRECEDING AND 11 FOLLOWING)
"""

FORWARD_FILL_READINGS_SQL = f"""
WITH r AS ({DISTINCT_READINGS})
SELECT reading_id, sensor_id, recorded_at,
       coalesce(temperature_celsius, last_value(temperature_celsius IGNORE NULLS) OVER w) AS temperature_celsius,
       coalesce(humidity_percent, last_value(humidity_percent IGNORE NULLS) OVER w) AS humidity_percent,
       coalesce(pressure_hpa, last_value(pressure_hpa IGNORE NULLS) OVER w) AS pressure_hpa,
       coalesce(air_quality_aqi, last_value(air_quality_aqi IGNORE NULLS) OVER w) AS air_quality_aqi
FROM r
WINDOW w AS (PARTITION BY sensor_id ORDER BY recorded_at, reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

DUPLICATE_READING_KEYS_SQL = """
SELECT sensor_id, recorded_at, count(*) AS rows, count(DISTINCT reading_id) AS distinct_readings
FROM sensor_readings GROUP BY 1, 2 HAVING count(*) > 1
"""

_MEASURE_LONG = f"""
WITH r AS ({DISTINCT_READINGS})
SELECT 'temperature_celsius' AS column_name, temperature_celsius AS x, -50.0 AS lo, 60.0 AS hi FROM r
UNION ALL SELECT 'humidity_percent', humidity_percent, 0.0, 100.0 FROM r
UNION ALL SELECT 'pressure_hpa', pressure_hpa, 900.0, 1100.0 FROM r
UNION ALL SELECT 'air_quality_aqi', air_quality_aqi, 0.0, 500.0 FROM r
"""

RANGE_VALIDITY_SQL = f"""
WITH l AS ({_MEASURE_LONG})
SELECT column_name, count(*) AS total, count(*) FILTER (WHERE x BETWEEN lo AND hi) AS valid,
       count(*) FILTER (WHERE NOT coalesce(x BETWEEN lo AND hi, false)) AS invalid,
       100.0 * count(*) FILTER (WHERE x BETWEEN lo AND hi) / count(*) AS valid_pct
FROM l GROUP BY column_name
"""

METRIC_HEALTH_SQL = f"""
WITH l AS ({_MEASURE_LONG})
SELECT column_name, count(*) AS total, count(x) AS non_null, 100.0 * count(x) / count(*) AS completeness_pct,
       min(x) AS min, max(x) AS max, avg(x) AS mean
FROM l GROUP BY column_name
"""

ZSCORE_OUTLIERS_SQL = f"""
WITH r AS ({DISTINCT_READINGS}),
s AS (SELECT avg(temperature_celsius) AS mu, stddev_pop(temperature_celsius) AS sd FROM r)
SELECT reading_id, sensor_id, temperature_celsius, (temperature_celsius - mu) / sd AS z_score
FROM r, s WHERE sd > 0 AND abs((temperature_celsius - mu) / sd) > 3
"""

STAGED_DAILY_SUMMARY_SQL = f"""
WITH r AS ({DISTINCT_READINGS})
SELECT s.site_name, CAST(r.recorded_at AT TIME ZONE 'UTC' AS DATE) AS reading_date,
       avg(r.temperature_celsius) AS avg_temp, min(r.temperature_celsius) AS min_temp,
       max(r.temperature_celsius) AS max_temp, count(*) AS reading_count
FROM r JOIN sensor_registry g ON r.sensor_id = g.sensor_id JOIN sites s ON g.site_id = s.site_id
WHERE r.temperature_celsius IS NOT NULL
GROUP BY 1, 2
"""

DAILY_TEMP_WITH_MAINTENANCE_SQL = f"""
WITH r AS ({DISTINCT_READINGS}),
x AS (SELECT s.site_name, CAST(r.recorded_at AT TIME ZONE 'UTC' AS DATE) AS reading_date, r.sensor_id, r.temperature_celsius
      FROM r JOIN sensor_registry g ON r.sensor_id = g.sensor_id JOIN sites s ON g.site_id = s.site_id),
t AS (SELECT site_name, reading_date, avg(temperature_celsius) AS avg_temp FROM x GROUP BY 1, 2),
j AS (SELECT p.site_name, p.reading_date, count(DISTINCT m.job_id) AS jobs
      FROM (SELECT DISTINCT site_name, reading_date, sensor_id FROM x) p
      JOIN maintenance_jobs m ON m.sensor_id = p.sensor_id AND m.job_date = p.reading_date GROUP BY 1, 2)
SELECT t.site_name, t.reading_date, t.avg_temp, coalesce(j.jobs, 0) AS jobs
FROM t LEFT JOIN j ON t.site_name = j.site_name AND t.reading_date = j.reading_date
"""

WEEKLY_SITE_TREND_SQL = f"""
WITH r AS ({DISTINCT_READINGS}),
x AS (SELECT s.site_name, CAST(r.recorded_at AT TIME ZONE 'UTC' AS DATE) AS d, r.temperature_celsius AS t
      FROM r JOIN sensor_registry g ON r.sensor_id = g.sensor_id JOIN sites s ON g.site_id = s.site_id
      WHERE r.recorded_at >= TIMESTAMPTZ '2024-12-01 00:00:00+00' AND r.temperature_celsius IS NOT NULL),
w AS (SELECT site_name, CAST(year(d) AS INTEGER) AS year, CAST(strftime(d, '%U') AS INTEGER) AS week,
             avg(t) AS avg_temp, count(*) AS readings FROM x GROUP BY 1, 2, 3)
SELECT CAST(row_number() OVER (ORDER BY avg_temp DESC, site_name, year, week) AS INTEGER) AS rank, *
FROM w
"""

# Location trimmed and title-cased per run of letters.
CLEAN_LOCATION = (
    "CASE WHEN location IS NOT NULL THEN array_to_string(list_transform("
    "regexp_extract_all(trim(location), '(\\p{L}+|\\P{L}+)'), lambda x: upper(x[1]) || lower(x[2:])), '') END"
)

FILL_LOCATION_MEAN_SQL = f"""
WITH r AS (SELECT reading_id, {CLEAN_LOCATION} AS location, temperature_celsius, humidity_percent, pressure_hpa,
                  air_quality_aqi FROM ({DISTINCT_READINGS})),
m AS (SELECT location, avg(temperature_celsius) AS t, avg(humidity_percent) AS h, avg(pressure_hpa) AS p,
             avg(air_quality_aqi) AS a FROM r WHERE location IS NOT NULL GROUP BY 1)
SELECT reading_id, r.location, coalesce(temperature_celsius, t) AS temperature_celsius,
       coalesce(humidity_percent, h) AS humidity_percent, coalesce(pressure_hpa, p) AS pressure_hpa,
       coalesce(air_quality_aqi, a) AS air_quality_aqi
FROM r LEFT JOIN m ON r.location = m.location
"""

DEDUPE_READINGS_SQL = f"""
WITH n AS (
  SELECT reading_id, recorded_at, sensor_id, {CLEAN_LOCATION} AS location,
         CASE WHEN isnan(temperature_celsius) THEN NULL ELSE temperature_celsius END AS temperature_celsius,
         CASE WHEN isnan(humidity_percent) THEN NULL ELSE humidity_percent END AS humidity_percent,
         CASE WHEN isnan(pressure_hpa) THEN NULL ELSE pressure_hpa END AS pressure_hpa,
         CASE WHEN isnan(air_quality_aqi) THEN NULL ELSE air_quality_aqi END AS air_quality_aqi,
         lower(trim(status)) AS status, received_at
  FROM sensor_readings)
SELECT reading_id, recorded_at, sensor_id, location, temperature_celsius, humidity_percent, pressure_hpa,
       air_quality_aqi, status, min(received_at) AS received_at
FROM n GROUP BY ALL
"""

INCOMPLETE_READINGS_SQL = f"""
WITH r AS ({DISTINCT_READINGS}),
m AS (SELECT reading_id, sensor_id, recorded_at,
             list_filter([CASE WHEN location IS NULL THEN 'location' END,
                          CASE WHEN temperature_celsius IS NULL THEN 'temperature_celsius' END,
                          CASE WHEN humidity_percent IS NULL THEN 'humidity_percent' END,
                          CASE WHEN pressure_hpa IS NULL THEN 'pressure_hpa' END,
                          CASE WHEN air_quality_aqi IS NULL THEN 'air_quality_aqi' END,
                          CASE WHEN status IS NULL THEN 'status' END], lambda x: x IS NOT NULL) AS missing
      FROM r)
SELECT * FROM m WHERE len(missing) > 0
"""

NUMERIC_DESCRIPTION_SQL = f"""
WITH r AS (SELECT {CLEAN_LOCATION} AS location, temperature_celsius AS t FROM ({DISTINCT_READINGS}))
SELECT location, count(t) AS count, avg(t) AS mean, stddev_samp(t) AS std, min(t) AS min,
       quantile_cont(t, 0.25) AS q1, quantile_cont(t, 0.5) AS median, quantile_cont(t, 0.75) AS q3, max(t) AS max,
       count(*) - count(t) AS missing
FROM r GROUP BY 1
"""

_MEASURE_PAIRS = f"""
WITH r AS ({DISTINCT_READINGS}),
l AS (SELECT reading_id, 'temperature_celsius' AS name, temperature_celsius AS v FROM r
      UNION ALL SELECT reading_id, 'humidity_percent', humidity_percent FROM r
      UNION ALL SELECT reading_id, 'pressure_hpa', pressure_hpa FROM r
      UNION ALL SELECT reading_id, 'air_quality_aqi', air_quality_aqi FROM r)
SELECT a.name AS x, b.name AS y, a.v AS xv, b.v AS yv
FROM l a JOIN l b ON a.reading_id = b.reading_id
WHERE a.v IS NOT NULL AND b.v IS NOT NULL
"""

CORRELATION_MATRIX_SQL = f"""
WITH p AS ({_MEASURE_PAIRS}),
n AS (SELECT * FROM (VALUES ('temperature_celsius'), ('humidity_percent'), ('pressure_hpa'), ('air_quality_aqi')) t(name))
SELECT a.name AS x, b.name AS y,
       CASE WHEN count(p.xv) >= 2 AND stddev_pop(p.xv) > 0 AND stddev_pop(p.yv) > 0 THEN corr(p.xv, p.yv) END AS r,
       count(p.xv) AS pairs
FROM n a CROSS JOIN n b LEFT JOIN p ON p.x = a.name AND p.y = b.name
GROUP BY 1, 2
"""

PERIOD_PROFILE_SQL = f"""
WITH r AS (SELECT {CLEAN_LOCATION} AS location, hour(recorded_at AT TIME ZONE 'UTC') AS h, temperature_celsius AS t,
                  humidity_percent AS hu, air_quality_aqi AS a FROM ({DISTINCT_READINGS})),
c AS (SELECT location, CASE WHEN h <= 6 THEN 'Night' WHEN h <= 12 THEN 'Morning' WHEN h <= 18 THEN 'Afternoon'
                            ELSE 'Evening' END AS time_period,
             CAST(CASE WHEN h <= 6 THEN 0 WHEN h <= 12 THEN 1 WHEN h <= 18 THEN 2 ELSE 3 END AS INTEGER) AS period_order,
             t, hu, a,
             CASE WHEN t IS NOT NULL AND hu IS NOT NULL THEN
                  (least(greatest(100 - 5 * abs(t - 22), 0), 100) + least(greatest(100 - 2 * abs(hu - 50), 0), 100)) / 2
             END AS comfort
      FROM r)
SELECT location, time_period, period_order, count(*) AS readings, avg(t) AS avg_temp, avg(hu) AS avg_humidity,
       avg(a) AS avg_aqi, avg(comfort) AS avg_comfort
FROM c GROUP BY 1, 2, 3
"""

INTERPOLATE_READINGS_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY recorded_at, reading_id) - 1 AS i
           FROM ({DISTINCT_READINGS})),
k AS (
  SELECT *,
    last_value(CASE WHEN temperature_celsius IS NOT NULL THEN i END IGNORE NULLS) OVER b AS ta,
    first_value(CASE WHEN temperature_celsius IS NOT NULL THEN i END IGNORE NULLS) OVER f AS tb,
    last_value(CASE WHEN humidity_percent IS NOT NULL THEN i END IGNORE NULLS) OVER b AS ha,
    first_value(CASE WHEN humidity_percent IS NOT NULL THEN i END IGNORE NULLS) OVER f AS hb,
    last_value(CASE WHEN pressure_hpa IS NOT NULL THEN i END IGNORE NULLS) OVER b AS pa,
    first_value(CASE WHEN pressure_hpa IS NOT NULL THEN i END IGNORE NULLS) OVER f AS pb,
    last_value(CASE WHEN air_quality_aqi IS NOT NULL THEN i END IGNORE NULLS) OVER b AS aa,
    first_value(CASE WHEN air_quality_aqi IS NOT NULL THEN i END IGNORE NULLS) OVER f AS ab,
    last_value(temperature_celsius IGNORE NULLS) OVER b AS tva, first_value(temperature_celsius IGNORE NULLS) OVER f AS tvb,
    last_value(humidity_percent IGNORE NULLS) OVER b AS hva, first_value(humidity_percent IGNORE NULLS) OVER f AS hvb,
    last_value(pressure_hpa IGNORE NULLS) OVER b AS pva, first_value(pressure_hpa IGNORE NULLS) OVER f AS pvb,
    last_value(air_quality_aqi IGNORE NULLS) OVER b AS ava, first_value(air_quality_aqi IGNORE NULLS) OVER f AS avb
  FROM r
  WINDOW b AS (PARTITION BY sensor_id ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         f AS (PARTITION BY sensor_id ORDER BY i ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT reading_id, sensor_id, recorded_at,
  CASE WHEN temperature_celsius IS NOT NULL THEN temperature_celsius WHEN ta IS NULL THEN NULL WHEN tb IS NULL THEN tva
       ELSE tva + (tvb - tva) * (i - ta) / (tb - ta) END AS temperature_celsius,
  CASE WHEN humidity_percent IS NOT NULL THEN humidity_percent WHEN ha IS NULL THEN NULL WHEN hb IS NULL THEN hva
       ELSE hva + (hvb - hva) * (i - ha) / (hb - ha) END AS humidity_percent,
  CASE WHEN pressure_hpa IS NOT NULL THEN pressure_hpa WHEN pa IS NULL THEN NULL WHEN pb IS NULL THEN pva
       ELSE pva + (pvb - pva) * (i - pa) / (pb - pa) END AS pressure_hpa,
  CASE WHEN air_quality_aqi IS NOT NULL THEN air_quality_aqi WHEN aa IS NULL THEN NULL WHEN ab IS NULL THEN ava
       ELSE ava + (avb - ava) * (i - aa) / (ab - aa) END AS air_quality_aqi
FROM k
"""

STUCK_SENSOR_RUNS_SQL = f"""
WITH r AS (SELECT reading_id, sensor_id, recorded_at, temperature_celsius,
                  temperature_celsius IS NOT NULL
                  AND temperature_celsius = lag(temperature_celsius) OVER (PARTITION BY sensor_id ORDER BY recorded_at, reading_id)
                  AS cont,
                  row_number() OVER (PARTITION BY sensor_id ORDER BY recorded_at, reading_id) AS i
           FROM ({DISTINCT_READINGS})),
g AS (SELECT *, sum(CASE WHEN coalesce(cont, false) THEN 0 ELSE 1 END)
                  OVER (PARTITION BY sensor_id ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_id
      FROM r),
c AS (SELECT *, count(*) FILTER (WHERE cont) OVER (PARTITION BY sensor_id, run_id) AS run_length FROM g)
SELECT reading_id, sensor_id, recorded_at, temperature_celsius, CAST(run_length AS INTEGER) AS run_length
FROM c WHERE cont AND run_length >= 6
"""

RESAMPLE_HOURLY_SQL = f"""
WITH r AS ({DISTINCT_READINGS}),
b AS (SELECT sensor_id, date_trunc('hour', min(recorded_at) AT TIME ZONE 'UTC') AS h0,
             date_trunc('hour', max(recorded_at) AT TIME ZONE 'UTC') AS h1 FROM r GROUP BY 1),
s AS (SELECT sensor_id, unnest(generate_series(h0, h1, INTERVAL 1 HOUR)) AS hour_start FROM b),
h AS (SELECT sensor_id, date_trunc('hour', recorded_at AT TIME ZONE 'UTC') AS hour_start, count(*) AS n,
             avg(temperature_celsius) AS avg_temp FROM r GROUP BY 1, 2)
SELECT s.sensor_id, s.hour_start, coalesce(h.n, 0) AS readings, h.avg_temp
FROM s LEFT JOIN h ON h.sensor_id = s.sensor_id AND h.hour_start = s.hour_start
"""

# Every row as given with NaN measures as NULL.
_RAW_NAN_NULL = """
SELECT reading_id, recorded_at, sensor_id, location,
       CASE WHEN isnan(temperature_celsius) THEN NULL ELSE temperature_celsius END AS temperature_celsius,
       CASE WHEN isnan(humidity_percent) THEN NULL ELSE humidity_percent END AS humidity_percent,
       CASE WHEN isnan(pressure_hpa) THEN NULL ELSE pressure_hpa END AS pressure_hpa,
       CASE WHEN isnan(air_quality_aqi) THEN NULL ELSE air_quality_aqi END AS air_quality_aqi,
       status, received_at
FROM sensor_readings
"""

_NULL_CELLS = """((reading_id IS NULL)::INT + (recorded_at IS NULL)::INT + (sensor_id IS NULL)::INT + (location IS NULL)::INT
  + (temperature_celsius IS NULL)::INT + (humidity_percent IS NULL)::INT + (pressure_hpa IS NULL)::INT
  + (air_quality_aqi IS NULL)::INT + (status IS NULL)::INT + (received_at IS NULL)::INT)"""

QUALITY_SCORE_SQL = f"""
WITH r AS ({_RAW_NAN_NULL}),
s AS (SELECT 100.0 * (10 * count(*) - sum({_NULL_CELLS})) / (10 * count(*)) AS completeness,
             100.0 * (SELECT count(*) FROM (SELECT DISTINCT * FROM sensor_readings)) / count(*) AS uniqueness,
             (100.0 * count(*) FILTER (WHERE temperature_celsius BETWEEN -50 AND 60) / count(*)
              + 100.0 * count(*) FILTER (WHERE humidity_percent BETWEEN 0 AND 100) / count(*)
              + 100.0 * count(*) FILTER (WHERE pressure_hpa BETWEEN 900 AND 1100) / count(*)
              + 100.0 * count(*) FILTER (WHERE air_quality_aqi BETWEEN 0 AND 500) / count(*)) / 4 AS validity
      FROM r)
SELECT completeness, uniqueness, validity, 100.0 AS consistency,
       0.3 * completeness + 0.2 * uniqueness + 0.4 * validity + 0.1 * 100.0 AS overall,
       completeness >= 90 AND validity >= 95 AND uniqueness >= 98 AS passed
FROM s
"""

DATASET_SUMMARY_SQL = f"""
WITH r AS ({_RAW_NAN_NULL})
SELECT count(*) AS rows, 10 AS columns, min(recorded_at) AS first_at, max(recorded_at) AS last_at,
       (epoch_us(max(recorded_at)) - epoch_us(min(recorded_at))) / 3.6e9 AS span_hours,
       count(DISTINCT sensor_id) AS sensors, count(DISTINCT {CLEAN_LOCATION}) AS locations,
       sum({_NULL_CELLS}) AS missing_cells, count(*) - count(DISTINCT reading_id) AS repeated_rows
FROM r
"""

OUTLIER_SUMMARY_SQL = f"""
WITH l AS ({_MEASURE_LONG}),
v AS (SELECT column_name, x FROM l WHERE x IS NOT NULL),
b AS (SELECT column_name, 'iqr' AS method,
             quantile_cont(x, 0.25) - 1.5 * (quantile_cont(x, 0.75) - quantile_cont(x, 0.25)) AS lower_bound,
             quantile_cont(x, 0.75) + 1.5 * (quantile_cont(x, 0.75) - quantile_cont(x, 0.25)) AS upper_bound
      FROM v GROUP BY 1
      UNION ALL
      SELECT column_name, 'zscore', avg(x) - 3 * stddev_pop(x), avg(x) + 3 * stddev_pop(x) FROM v GROUP BY 1)
SELECT b.column_name, method, count(*) FILTER (WHERE x < lower_bound OR x > upper_bound) AS outliers,
       100.0 * count(*) FILTER (WHERE x < lower_bound OR x > upper_bound) / count(*) AS outlier_pct,
       lower_bound, upper_bound
FROM b JOIN v ON v.column_name = b.column_name
GROUP BY b.column_name, method, lower_bound, upper_bound
"""

CLEANING_BEFORE_AFTER_SQL = f"""
WITH l AS ({_MEASURE_LONG}),
c AS (SELECT column_name, x, CASE WHEN x IS NOT NULL THEN least(greatest(x, lo), hi) END AS y FROM l),
m AS (SELECT column_name, median(y) AS med FROM c GROUP BY 1),
s AS (SELECT c.column_name, 'before' AS side, x AS v FROM c
      UNION ALL SELECT c.column_name, 'after', coalesce(y, med) FROM c JOIN m USING (column_name))
SELECT column_name, side, count(*) - count(v) AS nulls, avg(v) AS mean, median(v) AS median,
       stddev_samp(v) AS std, min(v) AS min, max(v) AS max
FROM s GROUP BY 1, 2
"""

KERNEL_DENSITY_SQL = f"""
WITH x AS (SELECT temperature_celsius AS x FROM ({DISTINCT_READINGS}) WHERE temperature_celsius IS NOT NULL),
p AS (SELECT count(*) AS n, stddev_samp(x) * pow(count(*), -0.2) AS h, min(x) AS lo, max(x) AS hi FROM x),
g AS (SELECT CAST(range AS INTEGER) AS k, lo + range * (hi - lo) / 99 AS point, n, h FROM p, range(100))
SELECT k, point, sum(exp(-0.5 * pow((point - x) / h, 2)) / sqrt(2 * pi())) / (n * h) AS density
FROM g, x GROUP BY k, point, n, h
"""

READING_FEATURES_SQL = f"""
WITH r AS (SELECT reading_id, recorded_at AT TIME ZONE 'UTC' AS ts, temperature_celsius AS t, humidity_percent AS h,
                  air_quality_aqi AS a, temperature_celsius * 9 / 5 + 32 AS tf FROM ({DISTINCT_READINGS})),
f AS (SELECT *, CASE WHEN t IS NULL OR h IS NULL THEN NULL WHEN tf < 80 THEN tf
                     ELSE -42.379 + 2.04901523 * tf + 10.14333127 * h - 0.22475541 * tf * h - 0.00683783 * tf * tf
                          - 0.05481717 * h * h + 0.00122874 * tf * tf * h + 0.00085282 * tf * h * h
                          - 0.00000199 * tf * tf * h * h END AS hi
      FROM r)
SELECT reading_id, CAST(hour(ts) AS INTEGER) AS hour, CAST(isodow(ts) - 1 AS INTEGER) AS day_of_week,
       isodow(ts) >= 6 AS is_weekend,
       CASE WHEN hour(ts) <= 6 THEN 'Night' WHEN hour(ts) <= 12 THEN 'Morning' WHEN hour(ts) <= 18 THEN 'Afternoon'
            ELSE 'Evening' END AS time_period,
       tf AS temperature_fahrenheit, t + 273.15 AS temperature_kelvin, hi AS heat_index_f,
       (hi - 32) * 5 / 9 AS heat_index_c,
       CASE WHEN a IS NULL THEN 'Unknown' WHEN a <= 50 THEN 'Good' WHEN a <= 100 THEN 'Moderate'
            WHEN a <= 150 THEN 'Unhealthy for Sensitive Groups' WHEN a <= 200 THEN 'Unhealthy'
            WHEN a <= 300 THEN 'Very Unhealthy' ELSE 'Hazardous' END AS aqi_category,
       CASE WHEN t IS NOT NULL AND h IS NOT NULL THEN
            (least(greatest(100 - 5 * abs(t - 22), 0), 100) + least(greatest(100 - 2 * abs(h - 50), 0), 100)) / 2
       END AS comfort_index
FROM f
"""

DATASET_VALIDATION_SQL = f"""
WITH r AS ({_RAW_NAN_NULL}),
f AS (
  SELECT 'out_of_range' AS "check", 'temperature_celsius' AS column_name, 1 AS o,
         count(*) FILTER (WHERE temperature_celsius NOT BETWEEN -50 AND 60) AS count FROM r
  UNION ALL SELECT 'out_of_range', 'humidity_percent', 2, count(*) FILTER (WHERE humidity_percent NOT BETWEEN 0 AND 100) FROM r
  UNION ALL SELECT 'out_of_range', 'pressure_hpa', 3, count(*) FILTER (WHERE pressure_hpa NOT BETWEEN 900 AND 1100) FROM r
  UNION ALL SELECT 'out_of_range', 'air_quality_aqi', 4, count(*) FILTER (WHERE air_quality_aqi NOT BETWEEN 0 AND 500) FROM r
  UNION ALL SELECT 'nulls', 'recorded_at', 5, count(*) - count(recorded_at) FROM r
  UNION ALL SELECT 'nulls', 'sensor_id', 6, count(*) - count(sensor_id) FROM r
  UNION ALL SELECT 'nulls', 'location', 7, count(*) - count(location) FROM r
  UNION ALL SELECT 'nulls', 'temperature_celsius', 8, count(*) - count(temperature_celsius) FROM r
  UNION ALL SELECT 'nulls', 'humidity_percent', 9, count(*) - count(humidity_percent) FROM r
  UNION ALL SELECT 'nulls', 'pressure_hpa', 10, count(*) - count(pressure_hpa) FROM r
  UNION ALL SELECT 'nulls', 'air_quality_aqi', 11, count(*) - count(air_quality_aqi) FROM r
  UNION ALL SELECT 'nulls', 'status', 12, count(*) - count(status) FROM r
  UNION ALL SELECT 'duplicate_rows', '', 13, (SELECT count(*) FROM r) - (SELECT count(*) FROM (SELECT DISTINCT * FROM r)))
SELECT 'warning' AS severity, "check", column_name, count, true AS valid FROM f WHERE count > 0
"""
