"""One-pass profiles of raw bronze events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.config import EVENT_COLUMNS
from orderpulse.functions.timeutil import utc_hour_start


def dataset_profile(events: DataFrame) -> DataFrame:
    """Rows, negative prices, distinct customers (NULL counts as one), min/max id, non-zero discounts."""
    return events.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("unit_price") < 0).alias("negative_price_rows"),
        (
            F.count_distinct("customer_id")
            + F.max(F.when(F.col("customer_id").isNull(), F.lit(1)).otherwise(F.lit(0)))
        ).cast("bigint").alias("distinct_customers"),
        F.min("customer_id").alias("min_customer_id"),
        F.max("customer_id").alias("max_customer_id"),
        F.count_if(F.col("discount").isNotNull() & (F.col("discount") != 0)).alias("nonzero_discount_rows"),
    ).select(
        F.col("row_count").cast("bigint"),
        F.col("negative_price_rows").cast("bigint"),
        F.coalesce(F.col("distinct_customers"), F.lit(0)).cast("bigint").alias("distinct_customers"),
        "min_customer_id",
        "max_customer_id",
        F.col("nonzero_discount_rows").cast("bigint"),
    )


VIOLATION_COUNTS = [
    "null_order_ids",
    "invalid_unit_price",
    "invalid_quantity",
    "null_customer_ids",
    "invalid_discount",
]


def violation_scan(df: DataFrame) -> DataFrame:
    """Rule violations in one pass; a row can count under several rules."""
    counts = df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("order_id").isNull()).alias("null_order_ids"),
        F.count_if(F.col("unit_price").isNull() | (F.col("unit_price") < 0)).alias("invalid_unit_price"),
        F.count_if(F.col("quantity").isNull() | (F.col("quantity") <= 0)).alias("invalid_quantity"),
        F.count_if(F.col("customer_id").isNull()).alias("null_customer_ids"),
        F.count_if(F.col("discount") < 0).alias("invalid_discount"),
    )
    total = sum((F.col(c) for c in VIOLATION_COUNTS[1:]), F.col(VIOLATION_COUNTS[0]))
    return counts.select(
        F.col("total_rows").cast("bigint"),
        *[F.col(c).cast("bigint") for c in VIOLATION_COUNTS],
        total.cast("bigint").alias("total_violations"),
    )


def null_column_count(bronze: DataFrame) -> DataFrame:
    """Per UTC hour: rows, and how many of the ten event columns are NULL in every row."""
    timed = bronze.where(F.col("event_timestamp").isNotNull())
    per_hour = timed.groupBy(utc_hour_start("event_timestamp").alias("run_hour")).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count(c).alias(f"_n_{c}") for c in EVENT_COLUMNS],
    )
    all_null = sum(
        (F.when(F.col(f"_n_{c}") == 0, F.lit(1)).otherwise(F.lit(0)) for c in EVENT_COLUMNS), F.lit(0)
    )
    return per_hour.select("run_hour", F.col("rows").cast("bigint"), all_null.cast("int").alias("null_column_count"))
