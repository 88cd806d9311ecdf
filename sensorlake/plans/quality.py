"""Data-quality profiling, validation, rule checks and outlier detection.

All checks are aggregates over one or two scans; per-column results are
produced by unpivoting into (column, value) pairs so a table with many
columns still costs one shuffle, not one job per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import MEASURES, VALID_RANGES, clean_location, null_if_nan
from ..operators.cleaning import impute, most_frequent_values
from ..operators.quantiles import exact_medians, exact_percentiles
from ..tables import read_table
from .readings import raw_readings, readings
from .sales import iqr_bounds
from ..session import cut_lineage, with_scalars, work_path

AS_OF = "2025-06-01 00:00:00"

# Basic and strict e-mail formats; the whole value must match.
EMAIL_BASIC = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\z"
EMAIL_STRICT = r"^[a-zA-Z0-9][a-zA-Z0-9._%+-]{0,63}@[a-zA-Z0-9][a-zA-Z0-9.-]{0,62}\.[a-zA-Z]{2,6}\z"

TEXT_COLUMNS = ("name", "email", "city")
NUMERIC_TYPES = ("bigint", "int", "double", "float", "smallint", "tinyint")


def accounts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "accounts")


def _as_of(as_of: str):
    return F.to_timestamp(F.lit(as_of))


# --- profiling --------------------------------------------------------------


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: type, null and non-null counts, null %, distinct non-null values."""
    aggs = [F.count("*").alias("_rows")]
    for c in df.columns:
        aggs += [F.count(c).alias(f"nn_{c}"), F.count_distinct(c).alias(f"d_{c}")]
    row = df.agg(*aggs)
    types = dict(df.dtypes)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(types[c]).alias("data_type"),
            (F.col("_rows") - F.col(f"nn_{c}")).alias("null_count"),
            F.col(f"nn_{c}").alias("non_null_count"),
            F.try_divide((F.col("_rows") - F.col(f"nn_{c}")) * 100.0, F.col("_rows")).alias("null_pct"),
            F.col(f"d_{c}").alias("distinct_count"),
        )
        for c in df.columns
    ]
    return row.select(F.inline(F.array(*entries)))


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profile_columns(accounts(spark, folder))


def _text_long(df: DataFrame, cols) -> DataFrame:
    return df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])).alias("kv")
    ).select("kv.column_name", "kv.value")


def top_text_values(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    from pyspark.sql import Window

    long = _text_long(accounts(spark, folder), TEXT_COLUMNS).where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count("*").alias("occurrences"))
    distinct = counts.groupBy("column_name").agg(F.count("*").alias("distinct_count"))
    # row_number <= k is planned as a per-task group limit before the shuffle.
    w = Window.partitionBy("column_name").orderBy(F.col("occurrences").desc(), F.col("value"))
    top = counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return top.join(F.broadcast(distinct), "column_name").select(
        "column_name", "rank", "value", "occurrences", "distinct_count"
    )


def missing_patterns(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    from .readings import rank_rows

    df = accounts(spark, folder)
    names = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in df.columns])
    pattern = F.when(names == "", F.lit("none")).otherwise(names)
    counts = df.groupBy(pattern.alias("pattern")).agg(F.count("*").alias("rows"))
    total = df.agg(F.count("*").alias("_n"))
    order = [F.col("rows").desc(), F.col("pattern")]
    top = rank_rows(counts.orderBy(*order).limit(k), order)
    return top.transform(with_scalars, total).select(
        "rank", "pattern", "rows", (F.col("rows") / F.col("_n")).alias("share")
    )


def row_completeness(spark: SparkSession, folder: str) -> DataFrame:
    df = accounts(spark, folder)
    filled = sum((F.col(c).isNotNull().cast("int") for c in df.columns[1:]), F.col(df.columns[0]).isNotNull().cast("int"))
    pct = (filled * 100.0 / len(df.columns)).cast("double")
    return df.groupBy(pct.alias("completeness_pct")).agg(F.count("*").alias("rows"))


def _surplus(df: DataFrame, cols) -> DataFrame:
    """Rows beyond the first of each set equal on ``cols``."""
    return df.groupBy(*cols).count().agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("n"))


def _shared(df: DataFrame, col: str) -> DataFrame:
    """All rows whose ``col`` value (nulls as one value) is carried by more than one row."""
    counts = df.groupBy(col).count()
    return counts.agg(F.coalesce(F.sum(F.when(F.col("count") > 1, F.col("count"))), F.lit(0)).alias("n"))


def account_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    df = accounts(spark, folder)
    parts = [
        _surplus(df, df.columns).select(F.col("n").alias("exact_duplicates")),
        _surplus(df, ["customer_id"]).select(F.col("n").alias("key_duplicates")),
        _shared(df, "email").select(F.col("n").alias("email_duplicates")),
        _shared(df, "name").select(F.col("n").alias("name_duplicates")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.transform(with_scalars, p)
    return out.select(*[F.col(c).cast("bigint") for c in out.columns])


# --- e-mail and business rules ----------------------------------------------


def email_validation(spark: SparkSession, folder: str) -> DataFrame:
    df = accounts(spark, folder)
    e = F.col("email")
    nn = F.count(e)
    return df.agg(
        F.count("*").alias("rows"),
        (F.count("*") - nn).alias("null_emails"),
        F.count_if(e.rlike(EMAIL_BASIC)).alias("basic_valid"),
        F.count_if(e.rlike(EMAIL_STRICT)).alias("strict_valid"),
        F.try_divide(F.count_if(e.rlike(EMAIL_BASIC)) * 100.0, nn).alias("basic_rate"),
        F.try_divide(F.count_if(e.rlike(EMAIL_STRICT)) * 100.0, nn).alias("strict_rate"),
    )


def email_defect(e) -> F.Column:
    """Defect class of an e-mail failing the basic format; first match wins."""
    e = F.col(e) if isinstance(e, str) else e
    domain = F.substring_index(e, "@", -1)
    return (
        F.when(~e.contains("@"), "Missing @")
        .when(F.regexp_count(e, F.lit("@")) > 1, "Multiple @")
        .when(~domain.contains("."), "Missing TLD")
        .when(~domain.rlike(r"[^.]\.[^.]"), "Missing domain")
        .otherwise("Other")
    )


def invalid_email_classes(spark: SparkSession, folder: str) -> DataFrame:
    df = accounts(spark, folder)
    bad = df.where(F.col("email").isNotNull() & ~F.col("email").rlike(EMAIL_BASIC))
    return bad.groupBy(email_defect("email").alias("defect")).agg(F.count("*").alias("emails"))


def account_rules(as_of: str = AS_OF) -> list[tuple[str, F.Column]]:
    """Business rules on account rows, in reporting order."""
    age, email = F.col("age"), F.col("email")
    return [
        ("invalid_age", age.isNull() | (age <= 0) | (age > 110)),
        ("future_registration", F.col("registration_date") > _as_of(as_of)),
        ("missing_email", email.isNull()),
        ("invalid_email", email.isNotNull() & ~email.rlike(EMAIL_BASIC)),
        ("purchase_before_registration", F.col("last_purchase_date") < F.col("registration_date")),
    ]


def rule_violations(df: DataFrame, rules) -> F.Column:
    return F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]))


def account_rule_violations(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    df = accounts(spark, folder)
    out = df.select("customer_id", rule_violations(df, account_rules(as_of)).alias("violations"))
    return out.where(F.size("violations") > 0)


# --- imputation ---------------------------------------------------------------


def impute_accounts(spark: SparkSession, folder: str) -> DataFrame:
    df = accounts(spark, folder).select("customer_id", "name", "email", "age", "city", "total_spent")
    return impute(df, medians=["age", "total_spent"], modes=list(TEXT_COLUMNS))


def imputation_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """For each non-timestamp column with nulls: what mean, median or mode would fill, and how many cells."""
    df = accounts(spark, folder)
    types = dict(df.dtypes)
    cols = [c for c in df.columns if not types[c].startswith("timestamp") and types[c] != "date"]
    numeric = [c for c in cols if types[c] in NUMERIC_TYPES]
    nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    means = df.agg(*[F.avg(c).alias(c) for c in numeric])
    medians = exact_medians(df, numeric)
    modes = most_frequent_values(df, cols)
    entries = []
    for c in cols:
        if c in numeric:
            for strategy, src in (("mean", means), ("median", medians), ("most_frequent", modes)):
                entries.append((c, strategy, src.select(F.col(c).cast("double").alias("v")), True))
        else:
            entries.append((c, "most_frequent", modes.select(F.col(c).cast("string").alias("v")), False))
    parts = []
    for c, strategy, src, is_num in entries:
        parts.append(
            src.transform(with_scalars, nulls.select(F.col(c).alias("cells_filled"))).select(
                F.lit(c).alias("column_name"),
                F.lit(strategy).alias("strategy"),
                (F.col("v") if is_num else F.lit(None)).cast("double").alias("fill_number"),
                (F.lit(None) if is_num else F.col("v")).cast("string").alias("fill_text"),
                "cells_filled",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("cells_filled") > 0)


# --- reading-table validation ---------------------------------------------------


def _measure_long(df: DataFrame) -> DataFrame:
    return df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("x")) for c in MEASURES])).alias("kv")
    ).select("kv.column_name", "kv.x")


def _range_table(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(c, float(lo), float(hi)) for c, (lo, hi) in VALID_RANGES.items()], "column_name string, lo double, hi double")


def range_validity(spark: SparkSession, folder: str) -> DataFrame:
    long = _measure_long(readings(spark, folder, *MEASURES)).join(F.broadcast(_range_table(spark)), "column_name")
    valid = F.col("x").between(F.col("lo"), F.col("hi"))
    return long.groupBy("column_name").agg(
        F.count("*").alias("total"),
        F.count_if(valid).alias("valid"),
        F.count_if(~F.coalesce(valid, F.lit(False))).alias("invalid"),
        (F.count_if(valid) * 100.0 / F.count("*")).alias("valid_pct"),
    )


REQUIRED_READING_COLUMNS = ("recorded_at", "sensor_id", "location", *MEASURES, "status")


def validate_readings(df: DataFrame, required=REQUIRED_READING_COLUMNS) -> DataFrame:
    """Findings: missing required columns (errors); out-of-range, null and duplicate counts (warnings)."""
    spark = df.sparkSession
    present = [c for c in required if c in df.columns]
    missing = [c for c in required if c not in df.columns]
    df = df.withColumns({c: null_if_nan(c) for c in MEASURES if c in df.columns})
    aggs = [F.count("*").alias("_rows")]
    for c in MEASURES:
        if c in df.columns:
            lo, hi = VALID_RANGES[c]
            aggs.append(F.count_if(F.col(c).isNotNull() & ~F.col(c).between(lo, hi)).alias(f"oor_{c}"))
    for c in present:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"null_{c}"))
    row = df.agg(*aggs).transform(with_scalars, df.distinct().agg(F.count("*").alias("_distinct")))
    entries = [
        F.struct(F.lit("warning").alias("severity"), F.lit("out_of_range").alias("check"), F.lit(c).alias("column_name"), F.col(f"oor_{c}").alias("count"))
        for c in MEASURES
        if c in df.columns
    ]
    entries += [
        F.struct(F.lit("warning").alias("severity"), F.lit("nulls").alias("check"), F.lit(c).alias("column_name"), F.col(f"null_{c}").alias("count"))
        for c in present
    ]
    entries.append(
        F.struct(
            F.lit("warning").alias("severity"),
            F.lit("duplicate_rows").alias("check"),
            F.lit("").alias("column_name"),
            (F.col("_rows") - F.col("_distinct")).alias("count"),
        )
    )
    warnings = row.select(F.inline(F.array(*entries))).where(F.col("count") > 0)
    errors = spark.createDataFrame(
        [("error", "missing_column", c, 0) for c in missing], "severity string, check string, column_name string, count bigint"
    )
    out = errors.unionByName(warnings)
    return out.withColumn("valid", F.lit(not missing))


def dataset_validation(spark: SparkSession, folder: str) -> DataFrame:
    return validate_readings(raw_readings(spark, folder))


def quality_score(spark: SparkSession, folder: str) -> DataFrame:
    return score_quality(raw_readings(spark, folder))


def score_quality(raw: DataFrame) -> DataFrame:
    """0.3 completeness + 0.2 uniqueness + 0.4 validity + 0.1 consistency, with pass thresholds; null without rows."""
    df = raw.withColumns({c: null_if_nan(c) for c in MEASURES})
    cells = len(df.columns)
    filled = sum((F.count(c) for c in df.columns[1:]), F.count(df.columns[0]))
    validity_terms = [F.try_divide(F.count_if(F.col(c).between(lo, hi)) * 100.0, F.count("*")) for c, (lo, hi) in VALID_RANGES.items()]
    row = df.agg(
        F.try_divide(filled * 100.0, F.count("*") * cells).alias("completeness"),
        (sum(validity_terms[1:], validity_terms[0]) / len(validity_terms)).alias("validity"),
        F.count("*").alias("_rows"),
    ).transform(with_scalars, df.distinct().agg(F.count("*").alias("_distinct")))
    row = row.withColumn("uniqueness", F.try_divide(F.col("_distinct") * 100.0, "_rows")).withColumn(
        "consistency", F.lit(100.0)
    )
    overall = 0.3 * F.col("completeness") + 0.2 * F.col("uniqueness") + 0.4 * F.col("validity") + 0.1 * F.col("consistency")
    passed = (F.col("completeness") >= 90) & (F.col("validity") >= 95) & (F.col("uniqueness") >= 98)
    return row.select(
        F.col("completeness").cast("double"),
        F.col("uniqueness").cast("double"),
        F.col("validity").cast("double"),
        "consistency",
        overall.cast("double").alias("overall"),
        passed.alias("passed"),
    )


def dataset_summary(spark: SparkSession, folder: str) -> DataFrame:
    raw = raw_readings(spark, folder)
    df = raw.withColumns({c: null_if_nan(c) for c in MEASURES})
    missing = sum((F.count_if(F.col(c).isNull()) for c in df.columns[1:]), F.count_if(F.col(df.columns[0]).isNull()))
    return df.agg(
        F.count("*").alias("rows"),
        F.lit(len(df.columns)).alias("columns"),
        F.min("recorded_at").alias("first_at"),
        F.max("recorded_at").alias("last_at"),
        ((F.unix_micros(F.max("recorded_at")) - F.unix_micros(F.min("recorded_at"))) / 3.6e9).alias("span_hours"),
        F.count_distinct("sensor_id").alias("sensors"),
        F.count_distinct(clean_location("location")).alias("locations"),
        missing.cast("bigint").alias("missing_cells"),
        (F.count("*") - F.count_distinct("reading_id")).alias("repeated_rows"),
    )


def metric_health(spark: SparkSession, folder: str) -> DataFrame:
    long = _measure_long(readings(spark, folder, *MEASURES))
    return long.groupBy("column_name").agg(
        F.count("*").alias("total"),
        F.count("x").alias("non_null"),
        (F.count("x") * 100.0 / F.count("*")).alias("completeness_pct"),
        F.min("x").alias("min"),
        F.max("x").alias("max"),
        F.avg("x").alias("mean"),
    )


def duplicate_reading_keys(spark: SparkSession, folder: str) -> DataFrame:
    raw = raw_readings(spark, folder)
    per = raw.groupBy("sensor_id", "recorded_at").agg(
        F.count("*").alias("rows"), F.count_distinct("reading_id").alias("distinct_readings")
    )
    return per.where(F.col("rows") > 1)


# --- outliers -------------------------------------------------------------------


def zscore_outliers(spark: SparkSession, folder: str, threshold: float = 3.0) -> DataFrame:
    df = readings(spark, folder, "sensor_id", "temperature_celsius")
    t = F.col("temperature_celsius")
    stats = df.agg(F.avg(t).alias("_mu"), F.stddev_pop(t).alias("_sd"))
    z = (t - F.col("_mu")) / F.col("_sd")
    out = df.transform(with_scalars, stats).where((F.col("_sd") > 0) & (F.abs(z) > threshold))
    return out.select("reading_id", "sensor_id", "temperature_celsius", z.alias("z_score"))


def outlier_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per measure: IQR-fence and 3-sigma outlier counts with their bounds."""
    long = _measure_long(readings(spark, folder, *MEASURES)).where(F.col("x").isNotNull())
    q = exact_percentiles(long, "x", [0.25, 0.75], ["column_name"])
    iqr = F.col("p_1") - F.col("p_0")
    iqr_b = q.select(
        "column_name",
        F.lit("iqr").alias("method"),
        (F.col("p_0") - 1.5 * iqr).alias("lower_bound"),
        (F.col("p_1") + 1.5 * iqr).alias("upper_bound"),
    )
    mom = long.groupBy("column_name").agg(F.avg("x").alias("_mu"), F.stddev_pop("x").alias("_sd"))
    z_b = mom.select(
        "column_name",
        F.lit("zscore").alias("method"),
        (F.col("_mu") - 3 * F.col("_sd")).alias("lower_bound"),
        (F.col("_mu") + 3 * F.col("_sd")).alias("upper_bound"),
    )
    bounds = iqr_b.unionByName(z_b)
    flagged = long.join(F.broadcast(bounds), "column_name")
    outside = (F.col("x") < F.col("lower_bound")) | (F.col("x") > F.col("upper_bound"))
    return flagged.groupBy("column_name", "method", "lower_bound", "upper_bound").agg(
        F.count_if(outside).alias("outliers"), (F.count_if(outside) * 100.0 / F.count("*")).alias("outlier_pct")
    ).select("column_name", "method", "outliers", "outlier_pct", "lower_bound", "upper_bound")


# --- audit of accounts and transactions -------------------------------------------


def _audit_rows(table: str, df: DataFrame, checks: list[tuple[str, str, F.Column]], extra: DataFrame | None) -> DataFrame:
    aggs = [F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in df.columns]
    aggs += [F.count_if(F.coalesce(cond, F.lit(False))).alias(f"chk_{i}") for i, (_, _, cond) in enumerate(checks)]
    aggs.append(F.count("*").alias("_rows"))
    row = df.agg(*aggs).transform(with_scalars, df.distinct().agg(F.count("*").alias("_distinct")))
    if extra is not None:
        row = row.transform(with_scalars, extra)
    entries = [
        F.struct(F.lit("null").alias("check"), F.lit(c).alias("column_name"), F.col(f"null_{c}").alias("failing_rows"))
        for c in df.columns
    ]
    entries.append(
        F.struct(F.lit("duplicate_row").alias("check"), F.lit("").alias("column_name"), (F.col("_rows") - F.col("_distinct")).alias("failing_rows"))
    )
    entries += [
        F.struct(F.lit(name).alias("check"), F.lit(col).alias("column_name"), F.col(f"chk_{i}").alias("failing_rows"))
        for i, (name, col, _) in enumerate(checks)
    ]
    if extra is not None:
        entries += [
            F.struct(F.lit(c.split("__")[0]).alias("check"), F.lit(c.split("__")[1]).alias("column_name"), F.col(c).alias("failing_rows"))
            for c in extra.columns
        ]
    out = row.select(F.inline(F.array(*entries)))
    return out.select(F.lit(table).alias("table_name"), "check", "column_name", F.col("failing_rows").cast("bigint"))


def _audit_inputs(spark: SparkSession, folder: str, as_of: str):
    acc = accounts(spark, folder)
    tx = read_table(spark, folder, "shop_transactions")
    bounds = iqr_bounds(tx, "total_amount")
    tx_flags = tx.join(acc.select("customer_id").distinct().withColumn("_known", F.lit(True)), "customer_id", "left").transform(with_scalars, bounds)
    amount = F.col("total_amount")
    tx_checks = {
        "orphan": F.col("_known").isNull(),
        "outlier": amount.isNotNull() & ((amount < F.col("lower_bound")) | (amount > F.col("upper_bound"))),
    }
    age = F.col("age")
    acc_checks = {
        "bad_email": F.col("email").isNotNull() & ~F.col("email").rlike(EMAIL_BASIC),
        "bad_age": age.isNull() | (age <= 0) | (age > 110),
        "future_date": F.col("registration_date") > _as_of(as_of),
    }
    return acc, tx, tx_flags, acc_checks, tx_checks


def audit_findings(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """Failing-row counts per table, check and column; zero counts included."""
    acc, tx, tx_flags, acc_checks, tx_checks = _audit_inputs(spark, folder, as_of)
    acc_key = _surplus(acc, ["customer_id"]).select(F.col("n").alias("duplicate_key__customer_id"))
    tx_key = _surplus(tx, ["transaction_id"]).select(F.col("n").alias("duplicate_key__transaction_id"))
    acc_rows = _audit_rows(
        "accounts",
        acc,
        [("bad_email", "email", acc_checks["bad_email"]), ("bad_age", "age", acc_checks["bad_age"]), ("future_date", "registration_date", acc_checks["future_date"])],
        acc_key,
    )
    flags = tx_flags.agg(
        F.count_if(tx_checks["orphan"]).alias("orphan__customer_id"),
        F.count_if(tx_checks["outlier"]).alias("outlier__total_amount"),
    )
    tx_rows = _audit_rows("shop_transactions", tx, [], tx_key.transform(with_scalars, flags))
    return acc_rows.unionByName(tx_rows)


def write_quality_audit(spark: SparkSession, folder: str, out_root: str, as_of: str = AS_OF) -> dict:
    """Write the findings table and a quarantine of failing rows with the checks each fails."""
    acc, tx, tx_flags, acc_checks, tx_checks = _audit_inputs(spark, folder, as_of)
    findings = audit_findings(spark, folder, as_of)
    findings.write.mode("overwrite").parquet(f"{out_root}/findings")
    acc_q = acc.withColumn("failed_checks", rule_violations(acc, list(acc_checks.items()))).where(F.size("failed_checks") > 0)
    tx_q = tx_flags.withColumn("failed_checks", rule_violations(tx_flags, list(tx_checks.items()))).where(
        F.size("failed_checks") > 0
    ).select(*tx.columns, "failed_checks")
    acc_q.write.mode("overwrite").parquet(f"{out_root}/quarantine_accounts")
    tx_q.write.mode("overwrite").parquet(f"{out_root}/quarantine_transactions")
    return {
        "findings": f"{out_root}/findings",
        "quarantine_accounts": f"{out_root}/quarantine_accounts",
        "quarantine_transactions": f"{out_root}/quarantine_transactions",
    }


def data_quality_audit(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """The findings as written together with the quarantine of failing rows."""
    return spark.read.parquet(write_quality_audit(spark, folder, work_path(spark, "quality-audit"), as_of)["findings"])


def isolation_outliers(spark: SparkSession, folder: str, contamination: float = 0.1, seed: int = 42) -> DataFrame:
    """Isolation-forest scores of every temperature; the most isolated tenth is flagged."""
    from ..operators.isolation import flag_top_fraction, isolation_scores

    df = readings(spark, folder, "temperature_celsius").where(F.col("temperature_celsius").isNotNull())
    scored = isolation_scores(df, "reading_id", "temperature_celsius", trees=100, sample_size=256, seed=seed)
    # Scoring runs Python over every row; materialize it once for the cut and the flags.
    scored = cut_lineage(scored)
    return flag_top_fraction(scored, contamination).select("reading_id", "temperature_celsius", "score", "is_outlier")
