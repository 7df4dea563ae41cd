"""Hourly monitoring telemetry and the detector's features.

Volume and quality are reduced to one row per hour first (a shuffle on the hour with
partial aggregation), and only then do the lag and rolling windows run. A time series
has at most one row per hour, so a window partition holds at most the span in hours
(8,760 rows a year) whatever the event volume: this is the bound that makes the
series-wide windows safe.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderpulse.config import EVENT_COLUMNS, FEATURES
from orderpulse.functions.timeutil import utc_date, utc_hour_of_day, utc_hour_start

MICROS_PER_HOUR = 3_600_000_000


def hourly_volume_quality(bronze: DataFrame, expected_columns: list[str] | None = None) -> DataFrame:
    """Per UTC hour of bronze (rows with an event time): volume, NULL-id and duplicate-id percentages.

    ``dup_pct`` counts every NULL id as a duplicate, so it is never below ``null_pct``.
    ``missingcol_count`` is how many expected event columns the bronze schema lacks.
    """
    expected = EVENT_COLUMNS if expected_columns is None else expected_columns
    missing = sum(1 for c in expected if c not in bronze.columns)
    timed = bronze.where(F.col("event_timestamp").isNotNull())
    per_hour = timed.groupBy(utc_hour_start("event_timestamp").alias("run_hour")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("order_id").isNull()).alias("null_ids"),
        F.count_distinct("order_id").alias("distinct_ids"),
    )
    return per_hour.select(
        "run_hour",
        F.col("n").cast("bigint").alias("current_volume"),
        F.col("n").cast("bigint").alias("row_count"),
        (F.lit(100.0) * F.col("null_ids") / F.col("n")).alias("null_pct"),
        (F.lit(100.0) * (F.col("n") - F.col("distinct_ids")) / F.col("n")).alias("dup_pct"),
        F.lit(missing).cast("int").alias("missingcol_count"),
    )


def hourly_mismatch(clean: DataFrame) -> DataFrame:
    """Per UTC hour of clean rows: rows that survived cleansing but scored below 1.0."""
    return clean.groupBy(utc_hour_start("event_timestamp").alias("run_hour")).agg(
        F.count_if(F.col("quality_score") < 1.0).cast("bigint").alias("mismatch_count")
    )


def hourly_missing_fields(bronze: DataFrame) -> DataFrame:
    """Per UTC hour of bronze: the event fields, sorted, that are in ``present_fields`` of none of its rows."""
    timed = bronze.where(F.col("event_timestamp").isNotNull())
    seen = [F.bool_or(F.array_contains("present_fields", name)).alias(f"has_{name}") for name in EVENT_COLUMNS]
    absent = [F.when(~F.coalesce(f"has_{name}", F.lit(False)), F.lit(name)) for name in sorted(EVENT_COLUMNS)]
    per_hour = timed.groupBy(utc_hour_start("event_timestamp").alias("run_hour")).agg(*seen)
    return per_hour.select("run_hour", F.array_compact(F.array(*absent)).alias("missing_fields"))


def calendar_features(ts: Column) -> dict[str, Column]:
    """UTC hour of day and weekday (Sunday = 1), weekend flag and the hour's sine and cosine."""
    hour = utc_hour_of_day(ts)
    weekday = F.dayofweek(utc_date(ts))
    angle = F.lit(2 * math.pi) * hour / F.lit(24.0)
    return {
        "hour_of_day": hour.cast("double"),
        "day_of_week": weekday.cast("double"),
        "is_weekend": F.when(weekday.isin(1, 7), F.lit(1)).otherwise(F.lit(0)),
        "hour_sin": F.sin(angle),
        "hour_cos": F.cos(angle),
    }


def volume_window_features(order: Window, volume: str = "current_volume") -> dict[str, Column]:
    """Lags, rolling means and sample deviation of the previous rows, and percent change.

    Windows count rows, not clock hours; the current row is excluded and short frames
    at the start are allowed.
    """
    v = F.col(volume)
    lag1 = F.lag(v, 1).over(order)
    return {
        "lag_1h": lag1,
        "lag_2h": F.lag(v, 2).over(order),
        "lag_3h": F.lag(v, 3).over(order),
        "rolling_mean_3h": F.avg(v).over(order.rowsBetween(-3, -1)),
        "rolling_mean_6h": F.avg(v).over(order.rowsBetween(-6, -1)),
        "rolling_std_6h": F.stddev_samp(v).over(order.rowsBetween(-6, -1)),
        "pct_change": F.coalesce(
            F.when(lag1 != 0, F.lit(100.0) * (v - lag1) / lag1), F.lit(0.0)
        ),
    }


TELEMETRY_COLUMNS = [
    "run_id",
    "run_timestamp",
    "current_volume",
    "row_count",
    "pct_change",
    "hour_of_day",
    "day_of_week",
    "is_weekend",
    "hour_sin",
    "hour_cos",
    "lag_1h",
    "lag_2h",
    "lag_3h",
    "rolling_mean_3h",
    "rolling_mean_6h",
    "rolling_std_6h",
    "null_pct",
    "dup_pct",
    "mismatch_count",
    "missingcol_count",
    "pipeline_status",
]


def telemetry_hours(bronze: DataFrame, clean: DataFrame, expected_columns: list[str] | None = None) -> DataFrame:
    """Volume and quality of every bronze hour: all of the telemetry that does not depend on other hours."""
    hours = hourly_volume_quality(bronze, expected_columns).join(hourly_mismatch(clean), "run_hour", "left")
    return hours.withColumn("mismatch_count", F.coalesce(F.col("mismatch_count"), F.lit(0)).cast("bigint"))


def monitoring_telemetry(bronze: DataFrame, clean: DataFrame, expected_columns: list[str] | None = None) -> DataFrame:
    """One row per bronze hour with volume, quality, calendar and lag features."""
    return telemetry_from_hours(telemetry_hours(bronze, clean, expected_columns))


def telemetry_from_hours(hours: DataFrame) -> DataFrame:
    """Add calendar and lag features to the rows of ``telemetry_hours``.

    The first hour (no previous volume) is dropped. ``run_id`` is derived from the hour, so
    a rerun replaces that hour's row instead of adding another.
    """
    order = Window.orderBy("run_hour")
    features = volume_window_features(order)
    calendar = calendar_features(F.col("run_hour"))
    hour_index = F.floor(F.unix_micros("run_hour") / F.lit(MICROS_PER_HOUR)).cast("bigint")
    enriched = hours.select(
        "*",
        *[expr.alias(name) for name, expr in features.items()],
        *[expr.alias(name) for name, expr in calendar.items()],
    )
    trimmed = enriched.where(F.col("lag_1h").isNotNull() & F.col("rolling_mean_3h").isNotNull())
    return trimmed.select(
        F.format_string("run-%d", hour_index).alias("run_id"),
        F.col("run_hour").alias("run_timestamp"),
        *TELEMETRY_COLUMNS[2:-1],
        F.lit("completed").alias("pipeline_status"),
    ).select(*TELEMETRY_COLUMNS)


def latest_telemetry(telemetry: DataFrame) -> DataFrame:
    """The newest telemetry row with its id, time and the 15 features as doubles."""
    newest = telemetry.orderBy(F.col("run_timestamp").desc()).limit(1)
    return newest.select("run_id", "run_timestamp", *[F.col(f).cast("double").alias(f) for f in FEATURES])


def collapse_series_duplicates(health: DataFrame) -> DataFrame:
    """One row per (series_id, run_hour): the greatest by volume, mismatches, missing columns,
    NULL and duplicate percentages (NULL lowest, NaN highest)."""
    ordered = ["current_volume", "mismatch_count", "missingcol_count", "null_pct", "dup_pct", "incident", "pipeline_status"]
    winner = F.max(F.struct(*ordered)).alias("_w")
    return health.groupBy("series_id", "run_hour").agg(winner).select(
        "series_id", "run_hour", *[F.col(f"_w.{c}").alias(c) for c in ordered]
    )


SERIES_FEATURE_COLUMNS = ["series_id", "run_hour"] + FEATURES + ["incident"]


def series_telemetry_features(health: DataFrame) -> DataFrame:
    """The detector's 15 features for every store series, from the hourly health table.

    Per series, ordered by hour and counting rows (outages are skipped). Each series'
    first row is dropped; quality columns are carried as given, NULL and NaN included.
    """
    series = collapse_series_duplicates(health)
    order = Window.partitionBy("series_id").orderBy("run_hour")
    features = volume_window_features(order)
    calendar = calendar_features(F.col("run_hour"))
    enriched = series.select(
        "*",
        *[expr.alias(name) for name, expr in features.items()],
        F.row_number().over(order).alias("_position"),
        calendar["hour_sin"].alias("hour_sin"),
        calendar["hour_cos"].alias("hour_cos"),
        calendar["is_weekend"].alias("is_weekend"),
    )
    return enriched.where(F.col("_position") > 1).select(
        "series_id",
        "run_hour",
        *[F.col(f).cast("double").alias(f) for f in FEATURES],
        "incident",
    )


def telemetry_gap_fill(health: DataFrame) -> DataFrame:
    """Every whole UTC hour from each series' first to last observation; outages become zero rows."""
    series = collapse_series_duplicates(health)
    spans = series.groupBy("series_id").agg(F.min("run_hour").alias("first"), F.max("run_hour").alias("last"))
    hours = spans.select(
        "series_id",
        F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 HOUR"))).alias("run_hour"),
    )
    joined = hours.join(series, ["series_id", "run_hour"], "left")
    present = F.col("current_volume").isNotNull()
    return joined.select(
        "series_id",
        "run_hour",
        F.when(present, F.col("current_volume")).otherwise(F.lit(0)).cast("bigint").alias("current_volume"),
        F.when(present, F.col("null_pct")).otherwise(F.lit(0.0)).alias("null_pct"),
        F.when(present, F.col("dup_pct")).otherwise(F.lit(0.0)).alias("dup_pct"),
        F.when(present, F.col("mismatch_count")).otherwise(F.lit(0)).cast("bigint").alias("mismatch_count"),
        F.when(present, F.col("missingcol_count")).otherwise(F.lit(0)).cast("int").alias("missingcol_count"),
        F.when(present, F.col("incident")).alias("incident"),
        (~present).alias("filled"),
    )
