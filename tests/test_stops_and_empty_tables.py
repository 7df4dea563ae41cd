"""Merges that were stopped midway, results without rows, and lines that are almost JSON objects."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F
from orderpulse.plans.refresh import Pipeline
from orderpulse.sources import sinks
from orderpulse.sources.landing import infer_json_schema, parse_landing_lines
from orderpulse.sources.sinks import merge_partitions
from orderpulse.sources.tables import new_run_dir
from tests.test_refresh import made_up_events


def test_a_merge_stopped_during_the_swap_is_completed_by_the_retry(spark):
    folder = new_run_dir(spark, "test-swap")
    rows = lambda *xs: spark.createDataFrame([(x, dt.date(2026, 1, 1 + k % 2), 1) for k, x in enumerate(xs)], "id string, day date, n int")
    merge = lambda df, step: merge_partitions(df, f"{folder}/table", f"{folder}/staging-{step}", ["id"], "day", prefer_changes=True)
    merge(rows("O1", "O2"), 1)
    sinks._stage_merge(rows("O3", "O4"), f"{folder}/table", f"{folder}/staging-2", ["id"], "day", None, True, None)
    # As if the run had stopped after one old partition was deleted and before its new one was in place.
    local = f"{folder}/table".removeprefix("file://")
    shutil.rmtree(os.path.join(local, "day=2026-01-01"))
    assert sorted(r.id for r in merge(rows("O3", "O4"), 2).collect()) == ["O1", "O2", "O3", "O4"]


@pytest.mark.parametrize("refresh", ["full_refresh", "incremental_refresh"])
def test_a_delivery_without_an_accepted_row_leaves_readable_tables(spark, refresh):
    rejected = made_up_events(spark).withColumn("quantity", F.lit(-1).cast("bigint"))
    pipeline = Pipeline(spark, new_run_dir(spark, "test-rejected"))
    getattr(pipeline, refresh)(rejected)
    assert {r.table_name: r.total_rows for r in pipeline.table_counts().collect()}["clean_orders"] == 0
    later = made_up_events(spark).withColumn("source_file", F.concat("source_file", F.lit("-later")))
    pipeline.incremental_refresh(later)
    assert pipeline.table("clean_orders").count() == 31


def test_only_a_single_json_object_is_an_event(spark):
    lines = ['{"order_id":"a"}', '{"order_id":"a"}{"order_id":"b"}', '{"order_id":"a"} x', "{'order_id':'a'}", '{"order_id":"a"}] j', "[]", '{"order_id":"a"},{"order_id":"b"}', '{"order_id":"a"},"w":{}']
    df = spark.createDataFrame([("f", k, line) for k, line in enumerate(lines)], "source_file string, line_number bigint, line string")
    got = {r.line_number: (r.order_id, r._rescued_data) for r in parse_landing_lines(df).collect()}
    assert got[0] == ("a", None)
    assert all(got[k][0] is None and got[k][1].startswith('{"_line":') for k in range(1, len(lines)))
    assert [r.present_lines for r in infer_json_schema(df).collect()] == [1]
