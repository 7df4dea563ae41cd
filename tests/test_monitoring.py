"""Monitoring with a saved detector: updated telemetry, alerts, and hours scored as they arrive."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from orderpulse.detector.model import DetectorModel
from orderpulse.operators.telemetry import series_telemetry_features
from orderpulse.plans import jobs
from orderpulse.plans.monitoring import Monitor, watch_raw_feed
from orderpulse.plans.refresh import newest_delivery
from orderpulse.sources.landing import delivery_folder
from orderpulse.sources.tables import new_run_dir, read_table
from orderpulse.streaming import scoring


def forbidden(*_, **__):
    raise AssertionError("the saved detector must not be trained again")


def same_rows(a, b):
    rounded = lambda df: df.select(*[F.round(c, 9).alias(c) if kind == "double" else F.col(c) for c, kind in df.dtypes])
    a, b = rounded(a), rounded(b)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_delivery_updates_telemetry_and_is_scored_without_training(spark, small, monkeypatch):
    events = read_table(spark, small, "order_events")
    newest, monitor = newest_delivery(events), Monitor(spark, new_run_dir(spark, "test-monitor"))
    monitor.start(events.where(delivery_folder("source_file") != newest))
    monkeypatch.setattr(DetectorModel, "fit", forbidden)
    scored = monitor.deliver(events, newest)
    assert same_rows(monitor.telemetry(), jobs.telemetry(spark, small))
    hours = events.where(delivery_folder("source_file") == newest).where("event_timestamp is not null").select(F.date_trunc("hour", "event_timestamp")).distinct()
    assert scored.count() == hours.count()
    flagged = scored.where("anomaly_detected = 'YES'").count()
    monitor.deliver(events, newest)
    assert monitor.alerts().count() == flagged


def health_rows(spark, hours):
    """Hourly health of two stores, made up for the test; the second one opens late, and an hour is missing."""
    start = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
    rows = [(f"s{s}", start + dt.timedelta(hours=h), 100 + 7 * h % 13 + 900 * (h == 33), float(h % 3), None if h % 7 == 0 else 1.0, h % 2, 0, "completed", "none")
            for s in (1, 2) for h in range(hours) if not (s == 2 and h < 30) and h != 28]
    return spark.createDataFrame(rows, "series_id string, run_hour timestamp, current_volume bigint, null_pct double, dup_pct double, mismatch_count bigint, "
                                       "missingcol_count int, pipeline_status string, incident string")


@pytest.mark.parametrize("hours_per_file", [1, 5])
def test_hours_are_scored_once_as_they_arrive(spark, tmp_path, monkeypatch, hours_per_file):
    health = health_rows(spark, 36)
    start = dt.datetime(2026, 1, 6, tzinfo=dt.timezone.utc)
    features = series_telemetry_features(health)
    model = DetectorModel.fit(features.where(F.col("run_hour") < start), ["series_id", "run_hour"], trees=10)
    model.save(spark, str(tmp_path / "model"))
    monkeypatch.setattr(DetectorModel, "fit", forbidden)
    scoring.start_live_scoring(health.where(F.col("run_hour") < start), str(tmp_path / "live"))
    for first in range(0, 12, hours_per_file):
        rows = health.where((F.col("run_hour") >= start + dt.timedelta(hours=first)) & (F.col("run_hour") < start + dt.timedelta(hours=first + hours_per_file)))
        rows.coalesce(1).write.mode("append").parquet(str(tmp_path / "landing"))
        if first % 3 == 0 or first + hours_per_file >= 12:
            scored = scoring.score_live_hours(spark, str(tmp_path / "landing"), str(tmp_path / "live"), str(tmp_path / "model"), health.schema)
    expected = model.score(features.where(F.col("run_hour") >= start)).select(*scored.columns)
    assert same_rows(scored, expected) and scored.count() == 16
    assert scored.where("anomaly_detected = 'YES'").count() > 0


def test_raw_feed_tells_the_fields_each_hour_lacks(spark, tmp_path):
    """Raw lines made up for the test; a producer renames and drops fields in single hours."""
    start, lines = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc), []
    for hour in range(24):
        for n in range(5):
            event = {"order_id": f"O{hour}-{n}", "customer_id": "C", "product_id": "P", "category": "app", "quantity": 1 + n, "unit_price": 9.5,
                     "discount": 0.0, "payment_method": "UPI", "device_type": "Mobile", "event_timestamp": f"2026-01-05T{hour:02}:{n:02}:00Z"}
            if hour == 7:
                event["qty"], event["unit_price"] = event.pop("quantity"), "cheap"
                del event["device_type"]
            if hour == 9:
                event["discount"] = None
            if hour == 11 and n:
                del event["category"]
            lines.append((json.dumps(event), "in/1/a.json", len(lines), start))
    lines += [("not json", "in/1/a.json", -1, start), ('{"event_timestamp": 5}', "in/1/a.json", -2, start)]
    feed = spark.createDataFrame(lines, "line string, source_file string, line_number bigint, arrived_at timestamp")
    rows = {int(r.hour): r for r in watch_raw_feed(spark, feed, str(tmp_path)).withColumn("hour", (F.unix_seconds("run_timestamp") - int(start.timestamp())) / 3600).collect()}
    assert sorted(rows) == list(range(1, 24)) and all(r.current_volume == 5 for r in rows.values())
    assert {h: r.missing_fields for h, r in rows.items() if r.missing_fields} == {7: ["device_type", "quantity"]}
    assert all(r.missingcol_count == len(r.missing_fields) for r in rows.values())
    assert spark.read.parquet(str(tmp_path / "alerts")).count() == sum(r.anomaly_detected == "YES" for r in rows.values())
    assert rows[7].anomaly_detected == "YES" and rows[7].schema_quality_probability > 0.5
