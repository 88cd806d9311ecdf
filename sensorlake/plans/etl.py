"""Sensor ETL: raw readings to one clean, gap-filled, feature-enriched row per reading.

Order of work: declared-schema read; one row per reading_id; text cleanup
(location title-cased, status lower-cased, null status is ``active``); NaN
to null; features from the unfilled values (air-quality category, comfort);
then each measure is filled forward per sensor, and what is still missing
takes the mean of its cleaned location.  Summaries and the quality report
read the processed rows, which are materialized once before the fan-out.
``EtlConfig`` chooses the sources, steps, summaries and formats of a run.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import (
    MEASURES,
    VALID_RANGES,
    aqi_category,
    clean_location,
    clean_status,
    comfort_index,
    day_of_week,
    fahrenheit,
    heat_index_f,
    kelvin,
    null_if_nan,
    time_period,
    to_celsius,
)
from ..operators import sequence
from ..operators.cleaning import fill_group_mean, first_copy
from ..operators.quantiles import exact_percentiles
from ..sources import io
from ..tables import table_path
from .quality import score_quality
from .readings import ORDER
from ..session import ensure_utc, shuffles_freed_early, with_scalars, work_path

T_, H_, P_, AQI_ = MEASURES

# Declared schema of raw readings: no type inference on read.
READING_SCHEMA = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("recorded_at", T.TimestampType()),
        T.StructField("sensor_id", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("temperature_celsius", T.DoubleType()),
        T.StructField("humidity_percent", T.DoubleType()),
        T.StructField("pressure_hpa", T.DoubleType()),
        T.StructField("air_quality_aqi", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)
PROCESSED_COLUMNS = (
    "reading_id",
    "recorded_at",
    "sensor_id",
    "location",
    "status",
    *MEASURES,
    "aqi_category",
    "comfort_index",
)


FORMATS = ("csv", "json", "parquet")


@dataclass(frozen=True)
class EtlConfig:
    """What a run reads, does and writes; made from settings by ``EtlConfig(**settings)``.

    ``carry`` fills a gap from the sensor's last value, over at most
    ``carry_limit`` readings (None: without end); ``location_mean`` fills what
    is left.  ``features`` adds the time and derived columns to what is written.
    """

    sources: Sequence[str] = ("sensor_readings",)
    distinct: bool = True
    carry: bool = True
    carry_limit: int | None = None
    location_mean: bool = True
    features: bool = True
    summaries: Sequence[str] = ("hourly", "daily", "location")
    formats: Sequence[str] = FORMATS
    statistics: bool = True
    preview_rows: int = 1000

    def __post_init__(self) -> None:
        for chosen, known in ((self.summaries, SUMMARIES), (self.formats, FORMATS)):
            if unknown := set(chosen) - set(known):
                raise ValueError(f"unknown: {sorted(unknown)}; known: {sorted(known)}")


def read_raw(spark: SparkSession, folder: str, sources: Sequence[str] = ("sensor_readings",)) -> DataFrame:
    """The readings of all ``sources`` in ``folder``; absent ones are skipped, and none at all is an error."""
    ensure_utc(spark)
    return io.union_sources(*(io.read_if_present(spark, table_path(folder, name), READING_SCHEMA) for name in sources))


def process_readings(
    raw: DataFrame, plan: sequence.Plan | None = None, config: EtlConfig | None = None, columns: Sequence[str] = PROCESSED_COLUMNS
) -> DataFrame:
    """One clean, gap-filled row per reading; only ``columns`` are carried through the fills."""
    config = config or EtlConfig()
    df = raw.select(*READING_SCHEMA.fieldNames())
    if config.distinct:
        df = first_copy(df, "reading_id", "received_at")
    df = df.drop("received_at").withColumns(
        {
            **{c: null_if_nan(c) for c in MEASURES},
            "location": clean_location("location"),
            "status": F.coalesce(clean_status("status"), F.lit("active")),
        }
    )
    df = df.withColumns(
        {
            "aqi_category": aqi_category(AQI_),
            "comfort_index": comfort_index(T_, H_),
        }
    )
    df = df.select(*(c for c in PROCESSED_COLUMNS if c in {*columns, *ORDER, "sensor_id", "location", *MEASURES}))
    if config.carry:
        carried = lambda rows, plan: sequence.forward_fill(rows, MEASURES, "sensor_id", ORDER, plan, config.carry_limit)
        df = sequence.apart_from_hot_keys(df, raw, "sensor_id", carried, plan)
    if config.location_mean:
        df = fill_group_mean(df, MEASURES, "location")
    return df.select(*columns)


def sensor_etl(spark: SparkSession, folder: str) -> DataFrame:
    """The processed rows of a full run, as written beside its summaries, report, manifest and exports."""
    run = run_sensor_etl(spark, folder, work_path(spark, "sensor-etl"), config=EtlConfig(statistics=False))
    return spark.read.parquet(run["processed"]).select(*PROCESSED_COLUMNS)


def enrich(processed: DataFrame) -> DataFrame:
    """All time and derived features plus whole-table min-max normalized measures."""
    ts = F.col("recorded_at")
    df = processed.withColumns(
        {
            "year": F.year(ts),
            "month": F.month(ts),
            "day": F.dayofmonth(ts),
            "hour": F.hour(ts),
            "day_of_week": day_of_week(ts),
            "day_name": F.date_format(ts, "EEEE"),
            "is_weekend": day_of_week(ts) >= 5,
            "time_period": time_period(F.hour(ts)),
            "temperature_fahrenheit": fahrenheit(T_),
            "temperature_kelvin": kelvin(T_),
            "heat_index_f": heat_index_f(T_, H_),
        }
    ).withColumn("heat_index_c", to_celsius("heat_index_f"))
    bounds = processed.agg(*[F.min(c).alias(f"_lo_{c}") for c in MEASURES], *[F.max(c).alias(f"_hi_{c}") for c in MEASURES])
    df = df.transform(with_scalars, bounds)
    df = df.withColumns(
        {
            f"{c}_normalized": F.when(F.col(f"_hi_{c}") != F.col(f"_lo_{c}"), (F.col(c) - F.col(f"_lo_{c}")) / (F.col(f"_hi_{c}") - F.col(f"_lo_{c}")))
            for c in MEASURES
        }
    )
    return df.drop(*[f"_lo_{c}" for c in MEASURES], *[f"_hi_{c}" for c in MEASURES])


# --- summaries of the processed rows ------------------------------------------------


def summarize_hourly(processed: DataFrame) -> DataFrame:
    return processed.groupBy(F.date_trunc("hour", "recorded_at").alias("hour_start")).agg(
        F.avg(T_).alias("temperature_celsius_mean"),
        F.min(T_).alias("temperature_celsius_min"),
        F.max(T_).alias("temperature_celsius_max"),
        F.stddev_samp(T_).alias("temperature_celsius_std"),
        F.avg(H_).alias("humidity_percent_mean"),
        F.min(H_).alias("humidity_percent_min"),
        F.max(H_).alias("humidity_percent_max"),
        F.avg(P_).alias("pressure_hpa_mean"),
        F.avg(AQI_).alias("air_quality_aqi_mean"),
    )


def summarize_daily(processed: DataFrame) -> DataFrame:
    return processed.groupBy(F.to_date("recorded_at").alias("reading_date")).agg(
        F.avg(T_).alias("temp_mean"),
        F.min(T_).alias("temp_min"),
        F.max(T_).alias("temp_max"),
        F.avg(H_).alias("humidity_mean"),
        F.min(H_).alias("humidity_min"),
        F.max(H_).alias("humidity_max"),
        F.avg(P_).alias("pressure_mean"),
        F.stddev_samp(P_).alias("pressure_std"),
        F.avg(AQI_).alias("aqi_mean"),
        F.max(AQI_).alias("aqi_max"),
        F.count_distinct("sensor_id").alias("sensors"),
    )


def summarize_locations(processed: DataFrame) -> DataFrame:
    return processed.groupBy("location").agg(
        F.count(T_).alias("temp_count"),
        F.avg(T_).alias("temp_mean"),
        F.stddev_samp(T_).alias("temp_std"),
        F.min(T_).alias("temp_min"),
        F.max(T_).alias("temp_max"),
        F.avg(H_).alias("humidity_mean"),
        F.stddev_samp(H_).alias("humidity_std"),
        F.avg(AQI_).alias("aqi_mean"),
        F.max(AQI_).alias("aqi_max"),
        F.avg("comfort_index").alias("comfort_mean"),
    )


SUMMARIES = {"hourly": summarize_hourly, "daily": summarize_daily, "location": summarize_locations}
SUMMARY_COLUMNS = ("recorded_at", "sensor_id", "location", *MEASURES)


def hourly_summary(spark: SparkSession, folder: str) -> DataFrame:
    return summarize_hourly(process_readings(read_raw(spark, folder), columns=SUMMARY_COLUMNS))


def daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    return summarize_daily(process_readings(read_raw(spark, folder), columns=SUMMARY_COLUMNS))


def location_stats(spark: SparkSession, folder: str) -> DataFrame:
    return summarize_locations(process_readings(read_raw(spark, folder), columns=(*SUMMARY_COLUMNS, "comfort_index")))


def quality_report(df: DataFrame) -> DataFrame:
    """Long-form quality metrics: completeness and range validity per measure; null without rows."""
    cells = len(df.columns)
    filled = sum((F.count(c) for c in df.columns[1:]), F.count(df.columns[0]))
    rows = [F.struct(F.lit("completeness_pct").alias("metric"), F.try_divide(filled * 100.0, F.count("*") * cells).alias("value"))]
    for c, (lo, hi) in VALID_RANGES.items():
        rows.append(F.struct(F.lit(f"valid_pct_{c}").alias("metric"), F.try_divide(F.count_if(F.col(c).between(lo, hi)) * 100.0, F.count("*")).alias("value")))
    rows.append(F.struct(F.lit("rows").alias("metric"), F.count("*").cast("double").alias("value")))
    return df.agg(F.array(*rows).alias("m")).select(F.inline("m"))


def measure_statistics(df: DataFrame) -> DataFrame:
    """One row per measure: count, missing, mean, std, min, exact quartiles and max."""
    rows = [
        F.struct(
            F.lit(c).alias("measure"),
            F.count(c).alias("count"),
            F.count_if(F.col(c).isNull()).alias("missing"),
            F.avg(c).alias("mean"),
            F.stddev_samp(c).alias("std"),
            F.min(c).alias("min"),
            F.max(c).alias("max"),
        )
        for c in MEASURES
    ]
    base = df.agg(F.array(*rows).alias("m")).select(F.inline("m"))
    values = df.select(F.inline(F.array(*(F.struct(F.lit(c).alias("measure"), F.col(c).alias("value")) for c in MEASURES))))
    quartiles = exact_percentiles(values, "value", [0.25, 0.5, 0.75], ["measure"])
    return base.join(quartiles, "measure", "left").select(
        "measure", "count", "missing", "mean", "std", "min", F.col("p_0").alias("q1"), F.col("p_1").alias("median"), F.col("p_2").alias("q3"), "max"
    )


def missing_values(df: DataFrame) -> DataFrame:
    """Number and share of nulls in each column."""
    missing = [
        F.struct(F.lit(c).alias("column_name"), F.count_if(F.col(c).isNull()).alias("missing"), F.count("*").alias("rows")) for c in df.columns
    ]
    counts = df.agg(F.array(*missing).alias("m")).select(F.inline("m"))
    return counts.select("column_name", "missing", F.try_divide(F.col("missing") * 100.0, "rows").alias("missing_pct"))


def run_sensor_etl(
    spark: SparkSession, folder: str, out_root: str, run_id: str | None = None, config: EtlConfig | None = None
) -> dict:
    """The full job: process, enrich, summarize, report and export under one run id.

    The processed rows are written once (Parquet) and every later step reads
    that copy, so the per-sensor fill runs once however many outputs fan out.
    Returns the run id, row counts and the folder of everything written.
    """
    config = config or EtlConfig()
    run_id = run_id or io.new_run_id()
    root = out_root.rstrip("/")
    raw = read_raw(spark, folder, config.sources)

    def write(name: str, df: DataFrame) -> str:
        return io.write_parquet(df, f"{root}/{name}/run_id={run_id}")

    with shuffles_freed_early(spark):
        rows = process_readings(raw, config=config)
        processed_path = write("processed", enrich(rows) if config.features else rows)
        processed = spark.read.parquet(processed_path)
        plain = processed.select(*PROCESSED_COLUMNS)
        summaries = {name: write(f"summaries/{name}", SUMMARIES[name](processed)) for name in config.summaries}
        reports = {"quality": write("quality", quality_report(plain))}
        if config.statistics:
            reports["raw_quality"] = write("raw_quality", score_quality(raw))
            reports["statistics"] = write("statistics", measure_statistics(plain))
            reports["missing"] = write("missing", missing_values(plain))
            reports["preview"] = write("preview", processed.orderBy(*ORDER).limit(config.preview_rows))
        # The largest outputs come last, when no step needs disk for its shuffles any more.
        exports = io.write_export(processed, f"{root}/exports", run_id, config.formats)
        # row counts of Parquet tables come from their footers
        steps = {"extracted": raw, "processed": processed, **{name: spark.read.parquet(path) for name, path in (summaries | reports).items()}}
        manifest = [(run_id, i, step, df.count()) for i, (step, df) in enumerate(steps.items())]
        manifest_path = f"{root}/manifest/run_id={run_id}"
        spark.createDataFrame(manifest, "run_id string, step_no int, step string, rows bigint").coalesce(1).write.mode("overwrite").json(manifest_path)
    return {
        "run_id": run_id,
        "processed": processed_path,
        "exports": exports,
        "summaries": summaries,
        "reports": reports,
        "manifest": manifest_path,
        "rows_read": manifest[0][3],
        "rows_processed": manifest[1][3],
    }


def run_figures(spark: SparkSession, run: dict) -> DataFrame:
    """Everything that a run wrote, read back as one table (section, item, metric, value)."""

    def figures(section: str, df: DataFrame, item: F.Column, metrics: Sequence[str]) -> DataFrame:
        pairs = F.array(*(F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics))
        return df.select(F.lit(section).alias("section"), item.cast("string").alias("item"), F.inline(pairs))

    steps = spark.read.schema("step string, rows bigint").json(run["manifest"]).where("step in ('extracted', 'processed')")
    parts = [figures("manifest", steps, F.col("step"), ["rows"])]
    schema = spark.read.parquet(run["processed"]).schema
    for fmt, path in run["exports"].items():
        reader = spark.read.schema(schema).option("timestampFormat", io.TIMESTAMP_FORMAT).option("header", True)
        means = reader.format(fmt).load(path).agg(F.count("*").alias("rows"), *(F.avg(c).alias(f"{c}_mean") for c in MEASURES))
        parts.append(figures("export", means, F.lit(fmt), means.columns))
    for name, path in run["summaries"].items():
        df = spark.read.parquet(path)
        key = df.columns[0]
        item = F.date_format(key, "yyyy-MM-dd HH:mm:ss") if name == "hourly" else F.col(key)
        parts.append(figures(name, df, item, df.columns[1:]))
    if "statistics" in run["reports"]:
        df = spark.read.parquet(run["reports"]["statistics"])
        parts.append(figures("statistics", df, F.col("measure"), df.columns[1:]))
        df = spark.read.parquet(run["reports"]["raw_quality"])
        parts.append(figures("quality", df, F.lit("raw"), df.columns))
    return io.union_sources(*parts)


def sensor_etl_exports(spark: SparkSession, folder: str, config: EtlConfig | None = None) -> DataFrame:
    """The figures of a whole run: row counts, exports, summaries, statistics and quality."""
    return run_figures(spark, run_sensor_etl(spark, folder, work_path(spark, "sensor-etl"), config=config))
