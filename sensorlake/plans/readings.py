"""Jobs over the raw sensor reading table.

Raw readings arrive with exact copies and late re-sends of the same
``reading_id``.  Unless a job says otherwise it works on *distinct readings*:
one row per ``reading_id``, NaN measures turned into nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import (
    MEASURES,
    VALID_RANGES,
    aqi_category,
    clamp,
    clean_location,
    clean_status,
    comfort_index,
    day_of_week,
    fahrenheit,
    heat_index_f,
    kelvin,
    null_if_nan,
    period_order,
    time_period,
    to_celsius,
)
from ..operators import sequence
from ..operators.cleaning import drop_redeliveries, fill_group_mean, first_copy
from ..operators.quantiles import approx_percentiles, exact_medians, exact_percentiles
from ..session import cut_lineage, small_side, with_scalars, work_path
from ..tables import read_table

READING_COLUMNS = (
    "reading_id",
    "recorded_at",
    "sensor_id",
    "location",
    "temperature_celsius",
    "humidity_percent",
    "pressure_hpa",
    "air_quality_aqi",
    "status",
    "received_at",
)
ORDER = ("recorded_at", "reading_id")


def raw_readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sensor_readings")


def normalize_readings(raw: DataFrame) -> DataFrame:
    """NaN measures become null; location trimmed and title-cased; status trimmed and lower-cased."""
    cols = {c: null_if_nan(c) for c in MEASURES if c in raw.columns}
    if "location" in raw.columns:
        cols["location"] = clean_location("location")
    if "status" in raw.columns:
        cols["status"] = clean_status("status")
    return raw.withColumns(cols)


def distinct_readings(raw: DataFrame, *cols: str) -> DataFrame:
    """One row per reading_id over the given columns, from its first delivery; NaN is null."""
    wanted = [c for c in (cols or [c for c in raw.columns if c != "received_at"])]
    if "reading_id" not in wanted:
        wanted = ["reading_id", *wanted]
    arrival = ["received_at"] if "received_at" in raw.columns and "received_at" not in wanted else []
    df = first_copy(raw.select(*wanted, *arrival), "reading_id", "received_at" if "received_at" in raw.columns else None)
    return df.select(*wanted).withColumns({c: null_if_nan(c) for c in MEASURES if c in wanted})


def readings(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    return distinct_readings(raw_readings(spark, folder), *cols)


# --- cleaning -------------------------------------------------------------


def write_distinct_readings(raw: DataFrame, root: str) -> DataFrame:
    """Write each reading once, as first delivered, to ``root``/readings and how many rows that removed to ``root``/report."""
    spark = raw.sparkSession
    taken = Observation("rows read")
    counted = raw.observe(taken, F.count(F.lit(1)).alias("n"))
    drop_redeliveries(normalize_readings(counted), "received_at").write.parquet(f"{root}/readings")
    clean = spark.read.parquet(f"{root}/readings")
    rows_in, rows_out = taken.get["n"], clean.count()
    report = spark.createDataFrame([(rows_in, rows_out, rows_in - rows_out)], "rows_in bigint, rows_out bigint, rows_removed bigint")
    report.coalesce(1).write.parquet(f"{root}/report")
    return clean


def dedupe_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize text fields, then collapse repeated deliveries to the earliest arrival."""
    return write_distinct_readings(raw_readings(spark, folder), work_path(spark, "distinct-readings"))


def forward_fill_readings(spark: SparkSession, folder: str, plan: sequence.Plan | None = None) -> DataFrame:
    raw = raw_readings(spark, folder)
    df = distinct_readings(raw, "sensor_id", "recorded_at", *MEASURES)
    return sequence.forward_fill(df, MEASURES, "sensor_id", ORDER, sequence.sized_plan(raw, "sensor_id", plan))


def interpolate_readings(spark: SparkSession, folder: str, plan: sequence.Plan | None = None) -> DataFrame:
    raw = raw_readings(spark, folder)
    df = distinct_readings(raw, "sensor_id", "recorded_at", *MEASURES)
    return sequence.interpolate(df, MEASURES, "sensor_id", ORDER, sequence.sized_plan(raw, "sensor_id", plan))


def fill_location_mean(spark: SparkSession, folder: str) -> DataFrame:
    df = readings(spark, folder, "location", *MEASURES).withColumn("location", clean_location("location"))
    return fill_group_mean(df, MEASURES, "location").select("reading_id", "location", *MEASURES)


def clipped_readings(spark: SparkSession, folder: str) -> DataFrame:
    df = readings(spark, folder, *MEASURES)
    moved = [
        F.when(F.col(c).isNotNull() & ~F.col(c).between(lo, hi), 1).otherwise(0)
        for c, (lo, hi) in VALID_RANGES.items()
    ]
    out = df.withColumn("clipped_count", sum(moved[1:], moved[0]).cast("int"))
    return out.withColumns({c: clamp(c, lo, hi) for c, (lo, hi) in VALID_RANGES.items()})


def minmax_normalized_readings(spark: SparkSession, folder: str) -> DataFrame:
    df = readings(spark, folder, *MEASURES)
    bounds = df.agg(*[F.min(c).alias(f"_lo_{c}") for c in MEASURES], *[F.max(c).alias(f"_hi_{c}") for c in MEASURES])
    joined = df.transform(with_scalars, bounds)
    cols = []
    for c in MEASURES:
        lo, hi = F.col(f"_lo_{c}"), F.col(f"_hi_{c}")
        cols.append(F.when(hi != lo, (F.col(c) - lo) / (hi - lo)).alias(f"{c}_normalized"))
    return joined.select("reading_id", *cols)


def incomplete_readings(spark: SparkSession, folder: str) -> DataFrame:
    df = readings(spark, folder, "sensor_id", "recorded_at", "location", *MEASURES, "status")
    critical = ["location", *MEASURES, "status"]
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in critical]))
    return df.select("reading_id", "sensor_id", "recorded_at", missing.alias("missing")).where(F.size("missing") > 0)


# --- features and filters ---------------------------------------------------


def reading_features(spark: SparkSession, folder: str) -> DataFrame:
    df = readings(spark, folder, "recorded_at", "temperature_celsius", "humidity_percent", "air_quality_aqi")
    t, h = "temperature_celsius", "humidity_percent"
    hif = heat_index_f(t, h)
    return df.select(
        "reading_id",
        F.hour("recorded_at").alias("hour"),
        day_of_week("recorded_at").alias("day_of_week"),
        (day_of_week("recorded_at") >= 5).alias("is_weekend"),
        time_period(F.hour("recorded_at")).alias("time_period"),
        fahrenheit(t).alias("temperature_fahrenheit"),
        kelvin(t).alias("temperature_kelvin"),
        hif.alias("heat_index_f"),
        to_celsius(hif).alias("heat_index_c"),
        aqi_category("air_quality_aqi").alias("aqi_category"),
        comfort_index(t, h).alias("comfort_index"),
    )


def hot_humid_readings(spark: SparkSession, folder: str) -> DataFrame:
    df = readings(spark, folder, "recorded_at", "sensor_id", "temperature_celsius", "humidity_percent")
    return df.where((F.col("temperature_celsius") > 25) & (F.col("humidity_percent") > 70))


def business_hours_readings(spark: SparkSession, folder: str) -> DataFrame:
    df = readings(spark, folder, "sensor_id", "recorded_at")
    dow = day_of_week("recorded_at")
    business = (dow <= 4) & F.hour("recorded_at").between(9, 17)
    out = df.groupBy("sensor_id").agg(
        F.count("*").alias("total_readings"),
        F.count_if(business).alias("business_readings"),
        F.count_if(dow >= 5).alias("weekend_readings"),
    )
    return out.withColumn("business_share", F.col("business_readings") / F.col("total_readings"))


def trailing_week_readings(spark: SparkSession, folder: str) -> DataFrame:
    raw = raw_readings(spark, folder)
    latest = raw.agg(F.max("recorded_at").alias("_m"))
    df = distinct_readings(raw, "sensor_id", "recorded_at", "temperature_celsius")
    recent = df.transform(with_scalars, latest).where(F.col("recorded_at") >= F.col("_m") - F.expr("INTERVAL 7 DAYS"))
    return recent.groupBy("sensor_id").agg(
        F.count("*").alias("readings"),
        F.min("recorded_at").alias("first_at"),
        F.max("recorded_at").alias("last_at"),
        F.avg("temperature_celsius").alias("avg_temperature"),
    )


# --- per-sensor statistics --------------------------------------------------


def _uptime(status_col: str = "status"):
    return F.avg(F.when(clean_status(status_col) == "active", 1.0).otherwise(0.0))


def readings_with_sensor_stats(spark: SparkSession, folder: str) -> DataFrame:
    df = readings(spark, folder, "sensor_id", "status")
    stats = df.groupBy("sensor_id").agg(F.count("*").alias("sensor_readings"), _uptime().alias("uptime_ratio"))
    return df.join(small_side(stats), "sensor_id").select("reading_id", "sensor_id", "sensor_readings", "uptime_ratio")


def sensor_stats(spark: SparkSession, folder: str) -> DataFrame:
    df = readings(spark, folder, "sensor_id", "recorded_at", "temperature_celsius", "humidity_percent", "status")
    t = "temperature_celsius"
    return df.groupBy("sensor_id").agg(
        F.count("*").alias("readings"),
        F.avg(t).alias("temp_mean"),
        F.stddev_samp(t).alias("temp_std"),
        F.min(t).alias("temp_min"),
        F.max(t).alias("temp_max"),
        F.avg("humidity_percent").alias("humidity_mean"),
        _uptime().alias("uptime_ratio"),
        ((F.unix_micros(F.max("recorded_at")) - F.unix_micros(F.min("recorded_at"))) / 3.6e9).alias("span_hours"),
    )


def status_counts(spark: SparkSession, folder: str) -> DataFrame:
    df = readings(spark, folder, "sensor_id", "status").withColumn("status", clean_status("status"))
    return df.groupBy("sensor_id", "status").agg(F.count("*").alias("readings"))


def sensor_reliability(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    df = readings(spark, folder, "sensor_id", "recorded_at")
    per = df.groupBy("sensor_id").agg(
        F.count("*").alias("readings"),
        F.countDistinct(F.to_date("recorded_at")).alias("active_days"),
        F.min("recorded_at").alias("first_reading"),
        F.max("recorded_at").alias("last_reading"),
    )
    top = per.orderBy(F.col("readings").desc(), "sensor_id").limit(k)
    return rank_rows(top, [F.col("readings").desc(), F.col("sensor_id")]).select(
        "rank",
        "sensor_id",
        "readings",
        "active_days",
        (F.col("readings") / F.col("active_days")).alias("readings_per_day"),
        "first_reading",
        "last_reading",
    )


def rank_rows(top: DataFrame, order) -> DataFrame:
    """Number the rows of an already limited (small) result 1..k in ``order``."""
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


# --- grouped profiles -------------------------------------------------------


def period_profile(spark: SparkSession, folder: str) -> DataFrame:
    df = readings(spark, folder, "recorded_at", "location", "temperature_celsius", "humidity_percent", "air_quality_aqi")
    df = df.withColumn("location", clean_location("location")).withColumn("_h", F.hour("recorded_at"))
    return df.groupBy(
        "location", time_period("_h").alias("time_period"), period_order("_h").cast("int").alias("period_order")
    ).agg(
        F.count("*").alias("readings"),
        F.avg("temperature_celsius").alias("avg_temp"),
        F.avg("humidity_percent").alias("avg_humidity"),
        F.avg("air_quality_aqi").alias("avg_aqi"),
        F.avg(comfort_index("temperature_celsius", "humidity_percent")).alias("avg_comfort"),
    )


def aqi_distribution(spark: SparkSession, folder: str) -> DataFrame:
    df = readings(spark, folder, "air_quality_aqi")
    total = df.agg(F.count("*").alias("_total"))
    per = df.withColumn("aqi_category", aqi_category("air_quality_aqi", null_label=None)).groupBy("aqi_category").agg(
        F.count("*").alias("readings"),
        F.avg("air_quality_aqi").alias("avg_aqi"),
        F.min("air_quality_aqi").alias("min_aqi"),
        F.max("air_quality_aqi").alias("max_aqi"),
    )
    return (
        per.where(F.col("aqi_category").isNotNull())
        .transform(with_scalars, total)
        .select(
            "aqi_category",
            "readings",
            (F.col("readings") * 100.0 / F.col("_total")).alias("share_pct"),
            "avg_aqi",
            "min_aqi",
            "max_aqi",
        )
    )


def temp_aqi_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    df = readings(spark, folder, "temperature_celsius", "air_quality_aqi")
    t, a = F.col("temperature_celsius"), F.col("air_quality_aqi")
    band = F.when(t < 20, "Cool (<20°C)").when(t.between(20, 30), "Moderate (20-30°C)").otherwise("Warm (>30°C)")
    level = F.when(a <= 50, "Good").when(a <= 100, "Moderate").otherwise("Unhealthy")
    return df.groupBy(band.alias("temp_band"), level.alias("aqi_level")).agg(
        F.count("*").alias("readings"), F.avg(t).alias("avg_temp"), F.avg(a).alias("avg_aqi")
    )


def anomalous_days(spark: SparkSession, folder: str) -> DataFrame:
    df = readings(spark, folder, "recorded_at", "temperature_celsius", "air_quality_aqi")
    per = df.groupBy(F.to_date("recorded_at").alias("reading_date")).agg(
        F.count("*").alias("readings"),
        F.max("temperature_celsius").alias("max_temp"),
        F.max("air_quality_aqi").alias("max_aqi"),
    )
    flagged = per.where((F.col("max_temp") > 45) | (F.col("max_aqi") > 120))
    label = F.when((F.col("max_temp") > 50) | (F.col("max_aqi") > 150), "Potential Anomaly").otherwise("Normal")
    return flagged.withColumn("label", label)


def resample_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Regular hourly series per sensor, empty hours included (count 0, mean null)."""
    df = readings(spark, folder, "sensor_id", "recorded_at", "temperature_celsius")
    df = df.withColumn("hour_start", F.date_trunc("hour", "recorded_at"))
    hourly = df.groupBy("sensor_id", "hour_start").agg(
        F.count("*").alias("readings"), F.avg("temperature_celsius").alias("avg_temp")
    )
    span = hourly.groupBy("sensor_id").agg(F.min("hour_start").alias("_a"), F.max("hour_start").alias("_z"))
    spine = span.select(
        "sensor_id", F.explode(F.sequence("_a", "_z", F.expr("INTERVAL 1 HOUR"))).alias("hour_start")
    )
    out = spine.join(hourly, ["sensor_id", "hour_start"], "left")
    return out.select("sensor_id", "hour_start", F.coalesce("readings", F.lit(0)).alias("readings"), "avg_temp")


# --- ordered per-sensor work -----------------------------------------------


def rolling_mean_24(spark: SparkSession, folder: str, plan: sequence.Plan | None = None) -> DataFrame:
    raw = raw_readings(spark, folder)
    df = distinct_readings(raw, "sensor_id", "recorded_at", "temperature_celsius")
    plan = sequence.sized_plan(raw, "sensor_id", plan)
    out = sequence.row_frame(
        df, "sensor_id", ORDER, {"rolling_temp": sequence.trailing_mean("temperature_celsius", 24)}, 23, 0, plan
    )
    return out.select("reading_id", "sensor_id", "recorded_at", "rolling_temp")


def centered_mean_24(spark: SparkSession, folder: str, plan: sequence.Plan | None = None) -> DataFrame:
    raw = raw_readings(spark, folder)
    df = distinct_readings(raw, "sensor_id", "recorded_at", "temperature_celsius")
    plan = sequence.sized_plan(raw, "sensor_id", plan)
    out = sequence.row_frame(
        df, "sensor_id", ORDER, {"centered_temp": sequence.full_window_mean("temperature_celsius", 24)}, 12, 11, plan
    )
    return out.select("reading_id", "sensor_id", "recorded_at", "centered_temp")


def stuck_sensor_runs(spark: SparkSession, folder: str, min_run: int = 6, plan: sequence.Plan | None = None) -> DataFrame:
    raw = raw_readings(spark, folder)
    df = distinct_readings(raw, "sensor_id", "recorded_at", "temperature_celsius")
    out = sequence.repeat_runs(df, "temperature_celsius", "sensor_id", ORDER, min_run, sequence.sized_plan(raw, "sensor_id", plan))
    return out.select("reading_id", "sensor_id", "recorded_at", "temperature_celsius", "run_length")


# --- distributions -----------------------------------------------------------


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson r of every ordered pair of measures on pairwise-complete rows, in one scan."""
    df = readings(spark, folder, *MEASURES)
    aggs = []
    pairs = [(x, y) for i, x in enumerate(MEASURES) for y in MEASURES[i:]]
    for i, (x, y) in enumerate(pairs):
        both = F.col(x).isNotNull() & F.col(y).isNotNull()
        xv, yv = F.when(both, F.col(x)), F.when(both, F.col(y))
        aggs += [
            F.count_if(both).alias(f"n{i}"),
            F.covar_samp(xv, yv).alias(f"c{i}"),
            F.stddev_samp(xv).alias(f"sx{i}"),
            F.stddev_samp(yv).alias(f"sy{i}"),
        ]
    row = df.agg(*aggs)
    entries = []
    for i, (x, y) in enumerate(pairs):
        n, c, sx, sy = (F.col(f"{p}{i}") for p in ("n", "c", "sx", "sy"))
        defined = (n >= 2) & (sx > 0) & (sy > 0)
        r = F.when(defined, F.lit(1.0) if x == y else F.least(F.lit(1.0), F.greatest(F.lit(-1.0), c / (sx * sy))))
        entries.append(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), r.alias("r"), n.alias("pairs")))
        if x != y:
            entries.append(F.struct(F.lit(y).alias("x"), F.lit(x).alias("y"), r.alias("r"), n.alias("pairs")))
    return row.select(F.inline(F.array(*entries)))


def histogram(spark: SparkSession, folder: str, bins: int = 50) -> DataFrame:
    df = readings(spark, folder, "temperature_celsius").where(F.col("temperature_celsius").isNotNull())
    bounds = df.agg(F.min("temperature_celsius").alias("_lo"), F.max("temperature_celsius").alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / bins
    binned = df.transform(with_scalars, bounds).withColumn(
        "bin",
        F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(
            F.least(F.floor((F.col("temperature_celsius") - F.col("_lo")) / width) + 1, F.lit(bins))
        ).cast("int"),
    )
    counts = binned.groupBy("bin").agg(F.count("*").alias("readings"))
    spine = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).transform(with_scalars, bounds)
    out = spine.join(counts, "bin", "left")
    return out.select(
        "bin",
        (F.col("_lo") + (F.col("bin") - 1) * width).alias("lower"),
        (F.col("_lo") + F.col("bin") * width).alias("upper"),
        F.coalesce("readings", F.lit(0)).cast("bigint").alias("readings"),
    )


def kernel_density(spark: SparkSession, folder: str, points: int = 100) -> DataFrame:
    """Gaussian KDE (Scott bandwidth) on an even grid: one aggregate with one sum per grid point."""
    x = F.col("temperature_celsius")
    df = readings(spark, folder, "temperature_celsius").where(x.isNotNull())
    stats = df.agg(
        F.count("*").alias("_n"), F.stddev_samp(x).alias("_s"), F.min(x).alias("_lo"), F.max(x).alias("_hi")
    ).withColumn("_h", F.col("_s") * F.pow(F.col("_n"), -0.2))
    step = (F.col("_hi") - F.col("_lo")) / (points - 1)
    joined = df.transform(with_scalars, stats)
    sums = [
        F.sum(F.exp(-0.5 * F.pow((F.col("_lo") + k * step - x) / F.col("_h"), 2))).alias(f"k{k}")
        for k in range(points)
    ]
    row = joined.groupBy("_n", "_h", "_lo", "_hi").agg(*sums)
    norm = F.col("_n") * F.col("_h") * F.sqrt(F.lit(2 * 3.141592653589793))
    entries = [
        F.struct(
            F.lit(k).alias("k"),
            (F.col("_lo") + k * step).alias("point"),
            F.when(F.col("_h") > 0, F.col(f"k{k}") / norm).alias("density"),
        )
        for k in range(points)
    ]
    return row.select(F.inline(F.array(*entries)))


def numeric_description(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot statistics of temperature per cleaned location, exact quartiles."""
    df = readings(spark, folder, "location", "temperature_celsius").withColumn("location", clean_location("location"))
    t = "temperature_celsius"
    base = df.groupBy("location").agg(
        F.count(t).alias("count"),
        F.avg(t).alias("mean"),
        F.stddev_samp(t).alias("std"),
        F.min(t).alias("min"),
        F.max(t).alias("max"),
        F.count_if(F.col(t).isNull()).alias("missing"),
    )
    q = exact_percentiles(df, t, [0.25, 0.5, 0.75], ["location"]).select(
        F.col("location").alias("_loc"), F.col("p_0").alias("q1"), F.col("p_1").alias("median"), F.col("p_2").alias("q3")
    )
    out = base.join(q, base["location"].eqNullSafe(q["_loc"]), "left")
    return out.select("location", "count", "mean", "std", "min", "q1", "median", "q3", "max", "missing")


def approx_location_quartiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Quartiles from mergeable sketches: rank error at most n / accuracy per location."""
    df = readings(spark, folder, "location", "temperature_celsius").withColumn("location", clean_location("location"))
    q = approx_percentiles(df, "temperature_celsius", [0.25, 0.5, 0.75], ["location"], accuracy)
    return q.select("location", "n", F.col("p_0").alias("q1"), F.col("p_1").alias("median"), F.col("p_2").alias("q3"))


def cleaning_before_after(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of each measure before and after clamping plus median filling."""
    # each column is read several times: the distinct readings and the medians are worked out once
    df = cut_lineage(readings(spark, folder, *MEASURES).select(*MEASURES))
    clamped = df.select(*[clamp(c, lo, hi).alias(c) for c, (lo, hi) in VALID_RANGES.items()])
    med = cut_lineage(exact_medians(clamped, MEASURES, materialize=False))
    after = clamped.transform(with_scalars, med.select(*[F.col(c).alias(f"_m_{c}") for c in MEASURES])).select(
        *[F.coalesce(F.col(c), F.col(f"_m_{c}")).alias(c) for c in MEASURES]
    )
    return _side_stats(df, "before").unionByName(_side_stats(cut_lineage(after), "after"))


def _side_stats(df: DataFrame, side: str) -> DataFrame:
    """Statistics of each measure of ``df``, which is materialized."""
    medians = exact_medians(df, MEASURES, materialize=False)
    stats = df.agg(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.count_if(F.col(c).isNull()).alias("nulls"),
                F.avg(c).alias("mean"),
                F.stddev_samp(c).alias("std"),
                F.min(c).alias("min"),
                F.max(c).alias("max"),
            ).alias(c)
            for c in MEASURES
        ]
    )
    long = stats.select(F.inline(F.array(*MEASURES)))
    named = medians.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("median")) for c in MEASURES])))
    out = long.join(named, "column_name", "left").withColumn("side", F.lit(side))
    return out.select("column_name", "side", "nulls", "mean", "median", "std", "min", "max")
