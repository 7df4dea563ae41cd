"""Monitoring that never waits for training: stored telemetry and a detector saved earlier.

``start`` builds the hourly telemetry of what has arrived so far and trains the detector on it.
``deliver`` runs for each delivery: it recomputes only the hours that the delivery has events in,
scores them with the saved detector, and appends an alert for each flagged hour. Lags and rolling
values of later hours change too; they come from the stored hours, of which there is one row each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.config import EVENT_COLUMNS
from orderpulse.detector.model import DetectorModel, alert_records
from orderpulse.functions.timeutil import utc_date, utc_hour_start
from orderpulse.operators import cleanse, telemetry
from orderpulse.plans.refresh import EVENT_FILE_SCHEMA
from orderpulse.sources.landing import delivery_folder, parse_landing_lines
from orderpulse.sources.sinks import merge_partitions, write_table
from orderpulse.sources.tables import new_run_dir

SCORE_COLUMNS = ["volume_deviation", "schema_deviation", "anomaly_detected", "severity_score", "volume_spike_probability", "schema_quality_probability"]


class Monitor:
    """Telemetry hours, the detector and its alerts, kept in one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def telemetry(self) -> DataFrame:
        """The monitoring telemetry of all stored hours."""
        return telemetry.telemetry_from_hours(self.spark.read.schema(self._schema()).parquet(f"{self.root}/hours").drop("run_month"))

    def alerts(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/alerts")

    def start(self, events: DataFrame) -> None:
        """Store the telemetry of all events so far, train the detector on it, and save it."""
        self._hours(events).write.mode("overwrite").partitionBy("run_month").parquet(f"{self.root}/hours")
        DetectorModel.fit(self.telemetry(), ["run_timestamp"]).save(self.spark, f"{self.root}/model")

    def deliver(self, events: DataFrame, delivery: str) -> DataFrame:
        """Update the hours that a delivery has events in; returns them scored.

        events are all that have arrived, the delivery (the folder of its files) included.
        A run that was stopped can start again: hours and alerts are replaced, not added.
        """
        touched = events.where(delivery_folder("source_file") == delivery).select(utc_hour_start("event_timestamp").alias("run_hour")).where("run_hour is not null").distinct()
        # An hour's orders have their duplicates within the hour, as the event time is part of their key.
        own = events.withColumn("run_hour", utc_hour_start("event_timestamp")).join(touched, "run_hour", "left_semi").drop("run_hour")
        merge_partitions(self._hours(own), f"{self.root}/hours", f"{new_run_dir(self.spark, 'telemetry')}/_staging", ["run_hour"], "run_month", prefer_changes=True)
        model = DetectorModel.load(self.spark, f"{self.root}/model")
        scored = model.score(self.telemetry().join(touched.withColumnRenamed("run_hour", "run_timestamp"), "run_timestamp", "left_semi"))
        alerts = alert_records(scored, ["run_timestamp"], model.features).withColumn("delivery", F.lit(delivery))
        alerts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("delivery").parquet(f"{self.root}/alerts")
        counts = [F.col(c).cast("bigint").alias(c) for c in ("current_volume", "mismatch_count")]
        return scored.select("run_timestamp", counts[0], "null_pct", "dup_pct", counts[1], *SCORE_COLUMNS)

    def _hours(self, events: DataFrame) -> DataFrame:
        bronze = cleanse.bronze_from_events(events)
        hours = telemetry.telemetry_hours(bronze, cleanse.clean_orders(bronze))
        return hours.withColumn("run_month", F.trunc(utc_date("run_hour"), "month"))

    def _schema(self):
        return self._hours(self.spark.createDataFrame([], EVENT_FILE_SCHEMA)).schema


def watch_raw_feed(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Hourly telemetry of a raw JSON feed with the fields each hour lacks, scored by a detector trained on it.

    A field is missing in an hour if no JSON object among its rows has it; null and rescued values
    count as present, the same value under another name does not. Telemetry, detector and alerts are
    written below ``root``, a folder of this run's own.
    """
    present = F.array_intersect(F.map_keys("m"), F.array(*map(F.lit, EVENT_COLUMNS)))
    parsed = parse_landing_lines(lines, F.col("arrived_at"), present_fields=present).withColumn("arrived_at", F.col("processing_time"))
    bronze = write_table(cleanse.bronze_from_events(parsed, F.col("_rescued_data"), F.col("present_fields")), f"{root}/bronze_orders")
    hours = telemetry.telemetry_hours(bronze, cleanse.clean_orders(bronze)).drop("missingcol_count")
    missing = telemetry.hourly_missing_fields(bronze)
    counted = hours.join(missing, "run_hour").withColumn("missingcol_count", F.size("missing_fields"))
    hours = write_table(counted, f"{root}/hours")
    rows = write_table(telemetry.telemetry_from_hours(hours), f"{root}/telemetry")
    model = DetectorModel.fit(rows, ["run_timestamp"])
    model.save(spark, f"{root}/model")
    scored = write_table(model.score(rows), f"{root}/scores")
    write_table(alert_records(scored, ["run_timestamp"], model.features), f"{root}/alerts")
    whole = {"current_volume": "bigint", "mismatch_count": "bigint", "missingcol_count": "int"}
    fields = hours.select(F.col("run_hour").alias("run_timestamp"), "missing_fields")
    return scored.withColumns({c: F.col(c).cast(kind) for c, kind in whole.items()}).join(fields, "run_timestamp").select(
        "run_timestamp", "current_volume", "null_pct", "dup_pct", "mismatch_count", "missingcol_count", "missing_fields", *SCORE_COLUMNS
    )
