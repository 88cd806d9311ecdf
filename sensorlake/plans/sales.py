"""Shop sales reports over ``shop_transactions`` (each transaction_id counted once)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import bucketize
from ..operators.quantiles import exact_percentiles
from ..tables import read_table
from .readings import rank_rows
from ..session import with_scalars

AGE_EDGES = (0, 25, 35, 45, 55, 100)
AGE_LABELS = ("18-25", "26-35", "36-45", "46-55", "56+")


def transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct transactions (repeated rows of one transaction_id are identical)."""
    return read_table(spark, folder, "shop_transactions").dropDuplicates(["transaction_id"])


def _revenue(col: str = "total_amount"):
    return F.coalesce(F.sum(col), F.lit(0.0)).alias("revenue")


def category_sales(spark: SparkSession, folder: str) -> DataFrame:
    tx = transactions(spark, folder)
    return tx.groupBy("product_category").agg(
        _revenue(),
        F.avg("total_amount").alias("avg_amount"),
        F.count("*").alias("transactions"),
        F.sum("quantity").cast("bigint").alias("units"),
    )


def daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    tx = transactions(spark, folder)
    return tx.groupBy(F.to_date("purchased_at").alias("sale_date")).agg(_revenue(), F.count("*").alias("transactions"))


def customer_spend(tx: DataFrame) -> DataFrame:
    return tx.groupBy("customer_id").agg(
        F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("total_spent"), F.count("*").alias("transactions")
    )


def top_customers(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    per = customer_spend(transactions(spark, folder))
    order = [F.col("total_spent").desc(), F.col("customer_id")]
    return rank_rows(per.orderBy(*order).limit(k), order).select("rank", "customer_id", "total_spent", "transactions")


def payment_mix(spark: SparkSession, folder: str) -> DataFrame:
    tx = transactions(spark, folder)
    per = tx.groupBy("payment_method").agg(_revenue(), F.count("*").alias("transactions"))
    total = tx.agg(F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("_all"))
    return per.transform(with_scalars, total).select(
        "payment_method", "revenue", "transactions", F.try_divide("revenue", "_all").alias("revenue_share")
    )


def age_group_sales(spark: SparkSession, folder: str) -> DataFrame:
    tx = transactions(spark, folder)
    band = bucketize("customer_age", AGE_EDGES, AGE_LABELS)
    return (
        tx.withColumn("age_group", band)
        .where(F.col("age_group").isNotNull())
        .groupBy("age_group")
        .agg(_revenue(), F.avg("total_amount").alias("avg_amount"), F.count("*").alias("transactions"))
    )


def sales_totals(spark: SparkSession, folder: str) -> DataFrame:
    tx = transactions(spark, folder)
    return tx.agg(
        _revenue(),
        F.count("*").alias("transactions"),
        F.avg("total_amount").alias("avg_amount"),
        F.max("total_amount").alias("max_amount"),
        F.stddev_samp("total_amount").alias("std_amount"),
        F.countDistinct("customer_id").alias("distinct_customers"),
    )


def orphan_transactions(spark: SparkSession, folder: str) -> DataFrame:
    tx = transactions(spark, folder)
    accounts = read_table(spark, folder, "accounts").select("customer_id")
    return tx.join(accounts, "customer_id", "left_anti").select(
        "transaction_id", "customer_id", "purchased_at", "total_amount"
    )


def iqr_bounds(df: DataFrame, col: str, k: float = 1.5) -> DataFrame:
    """One row: lower_bound and upper_bound from exact interpolated quartiles."""
    q = exact_percentiles(df, col, [0.25, 0.75])
    iqr = F.col("p_1") - F.col("p_0")
    return q.select((F.col("p_0") - k * iqr).alias("lower_bound"), (F.col("p_1") + k * iqr).alias("upper_bound"))


def iqr_outliers(spark: SparkSession, folder: str) -> DataFrame:
    tx = transactions(spark, folder).select("transaction_id", "total_amount")
    bounds = iqr_bounds(tx, "total_amount")
    out = tx.transform(with_scalars, bounds).where(
        (F.col("total_amount") < F.col("lower_bound")) | (F.col("total_amount") > F.col("upper_bound"))
    )
    return out.select("transaction_id", "total_amount", "lower_bound", "upper_bound")
