"""Star-schema warehouse: cleaning for the fact, dimensions, fact, load and reports.

Cleaning, in order: one row per reading_id; NaN is null; location trimmed
and title-cased; status trimmed and lower-cased; measures clamped to their
valid ranges; null measures take the exact column median (over all distinct
readings, after clamping); null location or status takes the most frequent
value.  Every report below starts from these cleaned readings.

Dimension keys are dense integers from a distributed global sort (no
single-task window), and the fact is joined to the dimensions with a
size-checked broadcast that falls back to a shuffle join.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import (
    MEASURES,
    VALID_RANGES,
    aqi_category,
    clamp,
    day_of_week,
    time_key,
    time_period,
)
from ..operators.cleaning import most_frequent_values
from ..operators.quantiles import exact_medians
from ..operators.sequence import global_row_number
from ..session import cut_lineage, small_side, with_scalars, work_path
from ..sources.io import current_version, switch_version
from .readings import distinct_readings, normalize_readings, rank_rows, raw_readings

T, H, P, AQI = MEASURES


def clean_for_warehouse(raw: DataFrame) -> DataFrame:
    """Cleaned distinct readings with ``aqi_category`` of the filled index."""
    df = normalize_readings(distinct_readings(raw))
    df = df.withColumns({c: clamp(c, lo, hi) for c, (lo, hi) in VALID_RANGES.items()})
    # The medians, the most frequent values and the fill all read the clamped
    # rows: materialize them once rather than deduplicating the raw table three times.
    df = cut_lineage(df)
    medians = exact_medians(df, MEASURES, materialize=False).select(*[F.col(c).alias(f"_md_{c}") for c in MEASURES])
    modes = most_frequent_values(df, ["location", "status"]).select(
        F.col("location").alias("_mf_location"), F.col("status").alias("_mf_status")
    )
    filled = df.transform(with_scalars, medians).transform(with_scalars, modes)
    filled = filled.withColumns(
        {
            **{c: F.coalesce(F.col(c), F.col(f"_md_{c}")) for c in MEASURES},
            "location": F.coalesce("location", "_mf_location"),
            "status": F.coalesce("status", "_mf_status"),
        }
    )
    filled = filled.withColumn("aqi_category", aqi_category(AQI, null_label=None))
    return filled.select(
        "reading_id", "recorded_at", "sensor_id", "location", "status", *MEASURES, "aqi_category"
    )


def warehouse_readings(spark: SparkSession, folder: str) -> DataFrame:
    return clean_for_warehouse(raw_readings(spark, folder))


# --- dimensions and fact ----------------------------------------------------


def dense_key(df: DataFrame, order: list[str], name: str) -> DataFrame:
    """Dense 1-based key in ``order`` from a distributed range sort."""
    return global_row_number(df, order, name).withColumn(name, F.col(name).cast("bigint"))


def build_dim_sensors(clean: DataFrame) -> DataFrame:
    latest = clean.groupBy("sensor_id").agg(
        F.max_by("status", F.struct("recorded_at", "reading_id")).alias("status"),
        F.count("*").alias("readings"),
    )
    return dense_key(latest, ["sensor_id"], "sensor_key").select("sensor_key", "sensor_id", "status", "readings")


def sensor_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """One row per sensor: latest status (nulls filled with the most frequent) and a dense key."""
    df = normalize_readings(distinct_readings(raw_readings(spark, folder), "recorded_at", "sensor_id", "status"))
    mode = most_frequent_values(df, ["status"]).select(F.col("status").alias("_mf"))
    df = df.transform(with_scalars, mode).withColumn("status", F.coalesce("status", "_mf")).drop("_mf")
    return build_dim_sensors(df)


def build_dim_locations(clean: DataFrame) -> DataFrame:
    names = clean.select(F.col("location").alias("location_name")).where("location_name IS NOT NULL").distinct()
    return dense_key(names, ["location_name"], "location_key").select("location_key", "location_name")


def build_dim_time(df: DataFrame, ts: str = "recorded_at") -> DataFrame:
    hours = df.select(F.date_trunc("hour", ts).alias("_h")).distinct()
    return hours.select(
        time_key("_h").alias("time_key"),
        F.to_date("_h").alias("full_date"),
        F.year("_h").alias("year"),
        F.month("_h").alias("month"),
        F.dayofmonth("_h").alias("day"),
        F.hour("_h").alias("hour"),
        day_of_week("_h").alias("day_of_week"),
        (day_of_week("_h") >= 5).alias("is_weekend"),
        time_period(F.hour("_h")).alias("time_period"),
    )


def time_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return build_dim_time(raw_readings(spark, folder).select("recorded_at"))


def build_fact(clean: DataFrame, dim_sensors: DataFrame, dim_locations: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Swap natural keys for surrogate keys; unresolved rows are dropped by the inner joins."""
    s = small_side(dim_sensors.select("sensor_id", "sensor_key"))
    loc = small_side(dim_locations.select(F.col("location_name").alias("location"), "location_key"))
    t = small_side(dim_time.select("time_key"))
    fact = (
        clean.withColumn("time_key", time_key("recorded_at"))
        .join(s, "sensor_id")
        .join(loc, "location")
        .join(t, "time_key")
    )
    return fact.select(
        "reading_id", "sensor_key", "location_key", "time_key", "recorded_at", *MEASURES, "aqi_category"
    )


def warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    """The reading fact of a full load; its dimensions and the joined view are registered in the session."""
    root = work_path(spark, "warehouse")
    load_warehouse(spark, folder, root)
    register_star_views(spark, root)
    return spark.table("fact_sensor_readings").drop("reading_date")


def load_warehouse(spark: SparkSession, folder: str, root: str) -> dict:
    """Full refresh of the star schema under ``root``.

    Each load is written to a new version folder, to which ``root`` switches
    last, so readers see the previous load or the whole new one.  Returns
    counts, including rows dropped as unresolved by the dimension lookups;
    the load's ``report`` holds them too.
    """
    clean = cut_lineage(warehouse_readings(spark, folder))
    version = f"{root.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"
    dims = {
        "dim_sensors": build_dim_sensors(clean),
        "dim_locations": build_dim_locations(clean),
        "dim_time": build_dim_time(clean),
    }
    for name, d in dims.items():
        d.write.parquet(f"{version}/{name}")
    dims = {name: spark.read.parquet(f"{version}/{name}") for name in dims}
    fact = build_fact(clean, dims["dim_sensors"], dims["dim_locations"], dims["dim_time"])
    # one file a day and task at most: days are spread over tasks by hour
    by_day = fact.withColumn("reading_date", F.to_date("recorded_at")).repartition("reading_date", F.hour("recorded_at"))
    by_day.write.partitionBy("reading_date").parquet(f"{version}/fact_sensor_readings")
    loaded = spark.read.parquet(f"{version}/fact_sensor_readings").count()
    cleaned = clean.count()
    counts = {"fact_rows": loaded, "clean_rows": cleaned, "unresolved_rows": cleaned - loaded}
    spark.createDataFrame([tuple(counts.values())], ", ".join(f"{c} bigint" for c in counts)).coalesce(1).write.json(f"{version}/report")
    switch_version(spark, root, version)
    return {"version": version, **counts}


def register_star_views(spark: SparkSession, root: str) -> DataFrame:
    """Register the current load's tables and ``vw_sensor_readings_complete`` (fact joined to all dimensions)."""
    version = current_version(spark, root)
    for name in ("dim_sensors", "dim_locations", "dim_time", "fact_sensor_readings"):
        spark.read.parquet(f"{version}/{name}").createOrReplaceTempView(name)
    view = spark.sql(
        """
        SELECT f.reading_id, f.recorded_at, s.sensor_id, s.status AS sensor_status,
               l.location_name, t.full_date, t.hour, t.day_of_week, t.is_weekend, t.time_period,
               f.temperature_celsius, f.humidity_percent, f.pressure_hpa, f.air_quality_aqi,
               f.aqi_category, f.sensor_key, f.location_key, f.time_key
        FROM fact_sensor_readings f
        JOIN dim_sensors s ON f.sensor_key = s.sensor_key
        JOIN dim_locations l ON f.location_key = l.location_key
        JOIN dim_time t ON f.time_key = t.time_key
        """
    )
    view.createOrReplaceTempView("vw_sensor_readings_complete")
    return view


# --- reports ------------------------------------------------------------------


def _means(*pairs):
    return [F.avg(c).alias(a) for c, a in pairs]


def daily_sensor_summary(spark: SparkSession, folder: str) -> DataFrame:
    df = warehouse_readings(spark, folder)
    return df.groupBy(F.to_date("recorded_at").alias("reading_date"), "sensor_id", "location").agg(
        F.count("*").alias("readings"),
        F.avg(T).alias("avg_temp"),
        F.min(T).alias("min_temp"),
        F.max(T).alias("max_temp"),
        *_means((H, "avg_humidity"), (P, "avg_pressure"), (AQI, "avg_aqi")),
    )


def location_summary(spark: SparkSession, folder: str) -> DataFrame:
    df = warehouse_readings(spark, folder)
    per = df.groupBy("location").agg(
        F.countDistinct("sensor_id").alias("sensors"),
        F.count("*").alias("readings"),
        *_means((T, "avg_temp"), (H, "avg_humidity"), (AQI, "avg_aqi")),
        F.min(T).alias("min_temp"),
        F.max(T).alias("max_temp"),
        F.min("recorded_at").alias("first_reading"),
        F.max("recorded_at").alias("last_reading"),
    )
    ranked = global_row_number(per, [F.col("avg_aqi").desc(), F.col("location").asc()])
    return ranked.select("rank", *per.columns)


def daily_trend(spark: SparkSession, folder: str) -> DataFrame:
    df = warehouse_readings(spark, folder).withColumn("reading_date", F.to_date("recorded_at"))
    per = df.groupBy("reading_date").agg(
        F.count("*").alias("readings"), *_means((T, "avg_temp"), (H, "avg_humidity"), (AQI, "avg_aqi"))
    )
    return per.select("reading_date", F.date_format("reading_date", "EEEE").alias("day_name"), *per.columns[1:])


def _profile_aggs():
    return [
        F.count("*").alias("readings"),
        *_means((T, "avg_temp"), (H, "avg_humidity"), (AQI, "avg_aqi")),
        F.min(T).alias("min_temp"),
        F.max(T).alias("max_temp"),
    ]


def weekend_vs_weekday(spark: SparkSession, folder: str) -> DataFrame:
    df = warehouse_readings(spark, folder)
    day_type = F.when(day_of_week("recorded_at") >= 5, "Weekend").otherwise("Weekday")
    return df.groupBy(day_type.alias("day_type")).agg(*_profile_aggs())


def hour_of_day_profile(spark: SparkSession, folder: str) -> DataFrame:
    df = warehouse_readings(spark, folder)
    return df.groupBy(F.hour("recorded_at").alias("hour")).agg(*_profile_aggs())


def location_aqi_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    df = warehouse_readings(spark, folder)
    per = df.groupBy("location", "aqi_category").agg(
        F.countDistinct("sensor_id").alias("sensors"),
        F.count("*").alias("readings"),
        *_means((AQI, "avg_aqi"), (T, "avg_temp")),
    )
    w = Window.partitionBy("location").orderBy(F.col("readings").desc(), F.col("aqi_category"))
    return per.withColumn("dominant", F.row_number().over(w) == 1)


def sensor_performance(spark: SparkSession, folder: str) -> DataFrame:
    df = warehouse_readings(spark, folder)
    status = df.groupBy("sensor_id").agg(F.max_by("status", F.struct("recorded_at", "reading_id")).alias("status"))
    per = df.groupBy("sensor_id", "location").agg(
        F.count("*").alias("readings"),
        *_means((T, "avg_temp"), (H, "avg_humidity"), (AQI, "avg_aqi")),
        F.min("recorded_at").alias("first_reading"),
        F.max("recorded_at").alias("last_reading"),
    )
    out = per.join(small_side(status), "sensor_id")
    return out.select("sensor_id", "location", "status", *per.columns[2:])


def unusual_readings(spark: SparkSession, folder: str) -> DataFrame:
    df = warehouse_readings(spark, folder)
    odd = (F.col(T) > 50) | (F.col(T) < -10) | (F.col(H) > 95) | (F.col(H) < 5)
    return (
        df.where(odd)
        .groupBy("sensor_id", "location")
        .agg(F.count("*").alias("unusual_readings"), *_means((T, "avg_temp"), (H, "avg_humidity")))
    )


def environment_class(spark: SparkSession, folder: str) -> DataFrame:
    df = warehouse_readings(spark, folder)
    per = df.groupBy("location").agg(*_means((T, "avg_temp"), (AQI, "avg_aqi")), F.count("*").alias("readings"))
    t, a = F.col("avg_temp"), F.col("avg_aqi")
    category = (
        F.when((t > 30) & (a > 100), "High Temp, Poor Air")
        .when((t > 30) & (a <= 50), "High Temp, Good Air")
        .when((t <= 20) & (a > 100), "Low Temp, Poor Air")
        .when((t <= 20) & (a <= 50), "Low Temp, Good Air")
        .otherwise("Moderate")
    )
    return per.withColumn("category", category)


def availability_timeline(spark: SparkSession, folder: str) -> DataFrame:
    df = warehouse_readings(spark, folder)
    return df.groupBy(F.to_date("recorded_at").alias("reading_date")).agg(
        F.count("*").alias("readings"),
        F.countDistinct("sensor_id").alias("sensors"),
        F.countDistinct("location").alias("locations"),
    )


def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    df = warehouse_readings(spark, folder)
    return df.groupBy(F.date_format("recorded_at", "yyyy-MM").alias("month")).agg(
        F.count("*").alias("readings"),
        *_means((T, "avg_temp"), (H, "avg_humidity"), (P, "avg_pressure"), (AQI, "avg_aqi")),
    )


def location_hourly_moving_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly mean per location, then the mean of this and the two previous hourly rows."""
    df = warehouse_readings(spark, folder)
    hourly = df.groupBy(
        "location", F.to_date("recorded_at").alias("reading_date"), F.hour("recorded_at").alias("hour")
    ).agg(F.avg(T).alias("hourly_avg_temp"))
    # The window runs over the hourly aggregate: its size grows with locations x hours, not with readings.
    w = Window.partitionBy("location").orderBy("reading_date", "hour").rowsBetween(-2, 0)
    return hourly.withColumn("moving_avg_3", F.avg("hourly_avg_temp").over(w))


def warmest_days(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    df = warehouse_readings(spark, folder)
    per = df.groupBy(F.to_date("recorded_at").alias("reading_date")).agg(
        F.avg(T).alias("avg_temp"), F.max(T).alias("max_temp"), F.count("*").alias("readings")
    )
    order = [F.col("avg_temp").desc(), F.col("reading_date")]
    return rank_rows(per.orderBy(*order).limit(k), order).select("rank", *per.columns)


def best_worst_sites(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    df = warehouse_readings(spark, folder)
    per = df.groupBy("location").agg(F.avg(AQI).alias("avg_aqi"), F.count("*").alias("readings"))
    best_order = [F.col("avg_aqi"), F.col("location")]
    worst_order = [F.col("avg_aqi").desc(), F.col("location")]
    best = rank_rows(per.orderBy(*best_order).limit(k), best_order).withColumn("label", F.lit("Best"))
    worst = rank_rows(per.orderBy(*worst_order).limit(k), worst_order).withColumn("label", F.lit("Worst"))
    return best.unionByName(worst).select("label", "rank", "location", "avg_aqi", "readings")


def extreme_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Hottest, coldest and worst-AQI readings in one scan (earliest, then smallest id, on ties)."""
    df = warehouse_readings(spark, folder)
    who = F.struct("reading_id", "recorded_at", "sensor_id", "location")
    row = df.agg(
        F.min_by(F.struct(F.col(T).alias("value"), who.alias("r")), F.struct(-F.col(T), "recorded_at", "reading_id")).alias("hi"),
        F.min_by(F.struct(F.col(T).alias("value"), who.alias("r")), F.struct(F.col(T), "recorded_at", "reading_id")).alias("lo"),
        F.min_by(F.struct(F.col(AQI).alias("value"), who.alias("r")), F.struct(-F.col(AQI), "recorded_at", "reading_id")).alias("aq"),
    )
    entries = F.array(
        F.struct(F.lit("highest_temperature").alias("extreme"), F.col("hi").alias("x")),
        F.struct(F.lit("lowest_temperature").alias("extreme"), F.col("lo").alias("x")),
        F.struct(F.lit("worst_aqi").alias("extreme"), F.col("aq").alias("x")),
    )
    return row.select(F.inline(entries)).select(
        "extreme",
        F.col("x.value").alias("value"),
        F.col("x.r.reading_id").alias("reading_id"),
        F.col("x.r.recorded_at").alias("recorded_at"),
        F.col("x.r.sensor_id").alias("sensor_id"),
        F.col("x.r.location").alias("location"),
    )


def headline_insights(spark: SparkSession, folder: str) -> DataFrame:
    """Six headline facts; each is an aggregate, then a min_by over the (small) aggregate."""
    df = warehouse_readings(spark, folder).withColumn("_h", F.hour("recorded_at"))
    by_loc = df.groupBy(F.col("location").alias("subject")).agg(F.avg(AQI).alias("m"))
    by_period = df.groupBy(time_period("_h").alias("subject")).agg(F.avg(AQI).alias("m"))
    by_sensor = df.groupBy(F.col("sensor_id").alias("subject")).agg(F.count("*").cast("double").alias("m"))
    by_hour = df.groupBy(F.col("_h").cast("string").alias("subject")).agg(
        F.avg(T).alias("t"), F.avg(AQI).alias("m")
    )

    def pick(d: DataFrame, name: str, metric: str, highest: bool) -> DataFrame:
        key = F.struct((-F.col(metric)) if highest else F.col(metric), F.col("subject"))
        return d.agg(
            F.min_by("subject", key).alias("subject"), F.min_by(F.col(metric), key).alias("metric")
        ).select(F.lit(name).alias("insight"), "subject", F.col("metric").cast("double").alias("metric"))

    parts = [
        pick(by_loc, "best_location", "m", False),
        pick(by_loc, "worst_location", "m", True),
        pick(by_period, "best_period", "m", False),
        pick(by_sensor, "busiest_sensor", "m", True),
        pick(by_hour, "hottest_hour", "t", True),
        pick(by_hour, "cleanest_hour", "m", False),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
