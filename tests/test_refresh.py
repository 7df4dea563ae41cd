import datetime as dt
import json
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from orderpulse.config import SUMMARY_TABLES
from orderpulse.plans.refresh import Pipeline, deliveries, delivery_files
from orderpulse.sources.sinks import latest_in_partitions
from orderpulse.sources.tables import new_run_dir

UTC = dt.timezone.utc
SCHEMA = (
    "order_id string, customer_id string, product_id string, category string, quantity bigint, "
    "unit_price double, discount double, payment_method string, device_type string, event_timestamp timestamp, "
    "source_file string, arrived_at timestamp"
)


def made_up_events(spark):
    """Order events made up for the test: three weekly deliveries with a replay and corrections."""
    t = lambda d, h: dt.datetime(2026, 1, d, h, tzinfo=UTC)
    week = lambda w: dt.datetime(2026, 1, 5 + 7 * w, 3, tzinfo=UTC)
    rows = []
    for i in range(30):
        rows.append((f"O{i}", f"C{i % 4}", f"P{i % 3}", ["ELEC", "app", "Home"][i % 3], 1 + i % 5, 10.0 + i, 0.1,
                     "UPI", "Mobile", t(1 + i % 6, i % 24), "landing/d00/f0.json", week(0)))
    # a replay of a first-week row and a correction with a NULL device in week two
    rows.append(rows[0][:10] + ("landing/d01/f0.json", week(1)))
    rows.append(("O1",) + rows[1][1:4] + (9, 11.0, None, "UPI", None, rows[1][9], "landing/d01/f0.json", week(1)))
    # week three: new orders, a rejected correction and a late event
    rows.append(("O2",) + rows[2][1:4] + (-1, 12.0, 0.1, "UPI", "Mobile", rows[2][9], "landing/d02/f0.json", week(2)))
    rows.append(("N1", "C9", "P1", "Sport", 2, 5.0, 0.2, "Wallet", "Tablet", t(2, 5), "landing/d02/f1.json", week(2)))
    return spark.createDataFrame(rows, SCHEMA)


def snapshot(pipeline, name):
    return pipeline.table(name)


def test_incremental_equals_full(spark):
    events = made_up_events(spark)
    full = Pipeline(spark, new_run_dir(spark, "test-full"))
    audit = {r.table_name: r for r in full.full_refresh(events).collect()}
    assert len(audit) == 9 and audit["clean_orders"].rows_dropped == 1
    inc = Pipeline(spark, new_run_dir(spark, "test-incremental"))
    folders = deliveries(events)
    assert folders == ["landing/d00", "landing/d01", "landing/d02"]
    for i in range(len(folders)):
        inc.incremental_refresh(delivery_files(events, folders[: i + 1]))
    inc.incremental_refresh(events)
    for name in ["bronze_orders", "clean_orders"] + SUMMARY_TABLES:
        a, b = snapshot(full, name), snapshot(inc, name)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name
    clean = {r.order_id: r for r in snapshot(inc, "clean_orders").collect()}
    assert clean["O1"].device_type is None and clean["O1"].quantity == 9
    assert clean["O2"].quantity == rows_quantity(events, "O2")
    states = [r.status for r in inc.run_log().orderBy("start_time", "status").collect()]
    assert states.count("COMPLETED") == 4 and states.count("RUNNING") == 4


def rows_quantity(events, order_id):
    return events.where((F.col("order_id") == order_id) & (F.col("quantity") > 0)).first().quantity


def test_rerun_of_a_stopped_batch_changes_nothing(spark, monkeypatch):
    events = made_up_events(spark)
    pipeline = Pipeline(spark, new_run_dir(spark, "test-rerun"))
    pipeline.full_refresh(delivery_files(events, ["landing/d00"]))

    def stop(*_):
        raise RuntimeError("stopped before the batch was recorded")

    with monkeypatch.context() as patch:
        patch.setattr(pipeline, "_write_processed", stop)
        with pytest.raises(RuntimeError):
            pipeline.incremental_refresh(events)
    before = pipeline.table_counts().collect()
    pipeline.incremental_refresh(events)
    assert pipeline.table_counts().collect() == before
    fresh = Pipeline(spark, new_run_dir(spark, "test-rerun-fresh"))
    fresh.full_refresh(events)
    assert_same_tables(pipeline, fresh)


ALL_TABLES = ["bronze_orders", "clean_orders"] + SUMMARY_TABLES


def assert_same_tables(a, b):
    for name in ALL_TABLES:
        x, y = a.table(name), b.table(name)
        assert x.exceptAll(y).count() == 0 and y.exceptAll(x).count() == 0, name


def test_a_delivery_is_merged_with_one_shuffle_and_counts_what_it_updates(spark):
    events = made_up_events(spark)
    rows = events.withColumn("event_date", F.to_date("event_timestamp"))
    latest = latest_in_partitions(rows, ["order_id", "event_timestamp"], "event_date", ["arrived_at"])
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1, plan
    assert latest.count() == 31
    pipeline = Pipeline(spark, new_run_dir(spark, "test-updates"))
    pipeline.full_refresh(delivery_files(events, ["landing/d00"]))
    merges = [pipeline.incremental_refresh(delivery_files(events, folders)).where("operation = 'MERGE'").first() for folders in (["landing/d01"], ["landing/d02"])]
    assert [(r.rows_written, r.rows_updated, r.rows_dropped) for r in merges] == [(2, 2, 0), (1, 0, 1)]


def test_corrected_source_is_not_replaced_by_an_earlier_merge(spark):
    events = made_up_events(spark)
    older = delivery_files(events, ["landing/d00", "landing/d01"])
    pipeline = Pipeline(spark, new_run_dir(spark, "test-corrected"))
    pipeline.full_refresh(older)
    pipeline.incremental_refresh(events)
    corrected = events.withColumn("unit_price", F.col("unit_price") * 2)
    pipeline.full_refresh(delivery_files(corrected, ["landing/d00", "landing/d01"]))
    pipeline.incremental_refresh(corrected)
    fresh = Pipeline(spark, new_run_dir(spark, "test-fresh"))
    fresh.full_refresh(corrected)
    assert_same_tables(pipeline, fresh)
    left = list(Path(pipeline.root, "_staging").rglob("*.parquet"))
    assert left == []


def test_withdrawn_delivery_leaves_tables_as_if_it_had_never_arrived(spark):
    events = made_up_events(spark)
    pipeline = Pipeline(spark, new_run_dir(spark, "test-withdrawal"))
    pipeline.full_refresh(delivery_files(events, ["landing/d00", "landing/d01"]))
    pipeline.incremental_refresh(events)
    changed = {r.order_id: (r.change, r.revenue_before, r.revenue_after) for r in pipeline.withdraw_delivery("landing/d01").collect()}
    # O0 came again unchanged, but its stored row carries the later arrival.
    assert changed == {"O0": ("restored", 10.0, 10.0), "O1": ("restored", 99.0, 22.0)}
    assert pipeline.withdraw_delivery("landing/d01").count() == 0
    removed = {r.order_id: r.change for r in pipeline.withdraw_delivery("landing/d02").collect()}
    assert removed == {"N1": "removed"}
    rest = Pipeline(spark, new_run_dir(spark, "test-rest"))
    rest.full_refresh(delivery_files(events, ["landing/d00"]))
    pipeline.incremental_refresh(events)
    assert_same_tables(pipeline, rest)
    pipeline.full_refresh(events)
    assert_same_tables(pipeline, rest)


def test_withdrawal_leaves_the_files_of_other_deliveries_alone(spark):
    events = made_up_events(spark)
    pipeline = Pipeline(spark, new_run_dir(spark, "test-withdrawal-files"))
    pipeline.full_refresh(events)
    files = lambda: {r.source_file: r.path for r in spark.read.parquet(pipeline.path("bronze_orders")).select("source_file", F.input_file_name().alias("path")).distinct().collect()}
    before = files()
    pipeline.withdraw_delivery("landing/d01")
    assert files() == {k: v for k, v in before.items() if k != "landing/d01/f0.json"}


def test_withdrawing_everything_empties_the_tables(spark):
    events = delivery_files(made_up_events(spark), ["landing/d00"])
    pipeline = Pipeline(spark, new_run_dir(spark, "test-all-withdrawn"))
    pipeline.full_refresh(events)
    assert pipeline.withdraw_delivery("landing/d00").count() == 30
    assert [r.total_rows for r in pipeline.table_counts().collect()] == [0] * 9


def test_json_folder_goes_through_all_tables(spark, tmp_path):
    """Lines made up for the test: deliveries with a rescued value, a blank file, and one without event times."""
    line = lambda i, **more: json.dumps({"order_id": f"O{i}", "customer_id": "C1", "product_id": "P1", "category": "app", "quantity": 1 + i, "unit_price": 10.0,
                                         "event_timestamp": f"2026-01-0{1 + i % 5}T10:00:00Z"} | more)
    landing = tmp_path / "landing"
    (landing / "d0").mkdir(parents=True)
    (landing / "d0" / "a b.json").write_text("\n".join([line(1), line(2), line(2, quantity="three"), "not json", ""]))
    (landing / "d0" / "blank.json").write_text("\n \n")
    os.utime(landing / "d0" / "a b.json", (10**9, 10**9))
    pipeline = Pipeline(spark, new_run_dir(spark, "test-json"))
    pipeline.refresh_json_folder(str(landing))
    (landing / "d1").mkdir()
    (landing / "d1" / "b.json").write_text(line(1, unit_price=7.5) + "\r\n" + line(3, event_timestamp=None) + "\n")
    os.utime(landing / "d1" / "b.json", (10**9 + 5, 10**9 + 5))
    pipeline.refresh_json_folder(str(landing))
    totals = {r.table_name: r for r in pipeline.table_totals().collect()}
    assert (totals["bronze_orders"].total_rows, totals["bronze_orders"].rescued_rows) == (6, 2)
    assert {round(r.total_revenue, 6) for r in totals.values() if r.total_revenue is not None} == {2 * 7.5 + 3 * 10.0}
    assert pipeline.refresh_json_folder(str(landing)).count() == 0
    once = Pipeline(spark, new_run_dir(spark, "test-json-once"))
    once.refresh_json_folder(str(landing))
    assert_same_tables(pipeline, once)
