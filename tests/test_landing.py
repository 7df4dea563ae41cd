import datetime as dt
import json

from pyspark.sql import functions as F

from orderpulse.sources import landing
from orderpulse.streaming import streams

UTC = dt.timezone.utc
LINE_SCHEMA = "source_file string, line_number bigint, arrived_at timestamp, line string"
ARRIVED = dt.datetime(2026, 1, 12, tzinfo=UTC)


def lines(spark, texts):
    return spark.createDataFrame([("f", i + 1, ARRIVED, t) for i, t in enumerate(texts)], LINE_SCHEMA)


def test_rescue_keeps_bad_values(spark):
    # Made-up landing lines: a text quantity, an unknown nested field, a decimal comma,
    # a day-first time, a truncated line, a JSON null and a blank line.
    texts = [
        '{"order_id": "A", "quantity": "three", "unit_price": 10.5, "event_timestamp": "2026-01-05T08:10:00.000Z"}',
        '{"order_id": "B", "quantity": 2, "referrer": {"site": "x"}, "event_timestamp": "2026-01-05 08:10:00"}',
        '{"order_id": "C", "unit_price": "12,5", "event_timestamp": "31/01/2026 10:00"}',
        '{"order_id": "D", "discount": null, "event_timestamp": "2026-01-05T13:40:00+05:30"}',
        '{"order_id": "E", "cust',
        'null',
        '   ',
    ]
    rows = {r.line_number: r for r in landing.parse_landing_lines(lines(spark, texts)).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6]
    assert rows[1].quantity is None and json.loads(rows[1]._rescued_data) == {"quantity": "three"}
    assert rows[1].unit_price == 10.5
    assert rows[2].quantity == 2 and json.loads(rows[2]._rescued_data) == {"referrer": {"site": "x"}}
    assert rows[2].event_timestamp == dt.datetime(2026, 1, 5, 8, 10)
    assert json.loads(rows[3]._rescued_data) == {"unit_price": "12,5", "event_timestamp": "31/01/2026 10:00"}
    assert rows[4]._rescued_data is None and rows[4].discount is None
    assert rows[4].event_timestamp == dt.datetime(2026, 1, 5, 8, 10)
    assert json.loads(rows[5]._rescued_data) == {"_line": '{"order_id": "E", "cust'}
    assert rows[5].order_id is None
    assert json.loads(rows[6]._rescued_data) == {"_line": "null"}


def test_schema_inference(spark):
    # Made-up JSON lines for the test.
    texts = ['{"a": 1, "b": 1, "c": true, "d": {"x": 1}, "e": null, "f": "x"}', '{"a": 2, "b": 2.5, "c": false, "f": 3}', "[1]", "oops"]
    got = {r.field_name: (r.json_type, r.present_lines, r.null_lines) for r in landing.infer_json_schema(lines(spark, texts)).collect()}
    assert got == {
        "a": ("BIGINT", 2, 0),
        "b": ("DOUBLE", 2, 0),
        "c": ("BOOLEAN", 2, 0),
        "d": ("STRUCT", 1, 0),
        "e": ("STRING", 1, 1),
        "f": ("STRING", 2, 0),
    }


def test_bronze_matches_python_parse(spark, small):
    raw = spark.read.parquet(f"{small}/landing_json.parquet")
    parsed = {(r.source_file, r.line_number): r for r in landing.parse_landing_lines(raw).collect()}
    for row in raw.collect():
        key = (row.source_file, row.line_number)
        if row.line.strip() == "":
            assert key not in parsed
            continue
        got = parsed[key]
        try:
            obj = json.loads(row.line)
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            assert json.loads(got._rescued_data) == {"_line": row.line}
            continue
        text = obj.get("order_id")
        assert got.order_id == (text if isinstance(text, str) else None)
        qty = obj.get("quantity")
        assert got.quantity == (qty if isinstance(qty, int) and not isinstance(qty, bool) else None)
        price = obj.get("unit_price")
        assert got.unit_price == (float(price) if isinstance(price, (int, float)) and not isinstance(price, bool) else None)
        rescued = json.loads(got._rescued_data) if got._rescued_data else {}
        unknown = {k for k in obj if k not in landing.EVENT_COLUMNS}
        assert unknown <= set(rescued)


def test_json_roundtrip_is_exact(spark, data_dir):
    events = spark.read.parquet(f"{data_dir}/odd/order_events.parquet").select(*landing.EVENT_COLUMNS)
    folder = spark.conf.get("spark.checkpoint.dir") + "/json-roundtrip-test"
    landing.write_json_lines(events, folder)
    back = landing.read_json_events(spark, folder)
    assert back.exceptAll(events).count() == 0 and events.exceptAll(back).count() == 0
    landing.write_json_lines(events, folder, mode="append")
    assert landing.read_json_events(spark, folder).count() == 2 * events.count()


def test_stream_ingests_blank_files_and_lines_without_event_times(spark, tmp_path):
    """Lines made up for the test; after a blank delivery, event_date is still a date."""
    ingest = lambda: streams.bronze_ingest_stream(spark, str(tmp_path / "landing"), str(tmp_path / "work"))
    spark.createDataFrame([("a", 1, ARRIVED, " "), ("a", 2, ARRIVED, "")], LINE_SCHEMA).coalesce(1).write.parquet(str(tmp_path / "landing"))
    assert ingest().count() == 0
    spark.createDataFrame([("b", 1, ARRIVED, '{"order_id": "O1"}')], LINE_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "landing"))
    (row,) = ingest().collect()
    assert (row.order_id, row.event_date) == ("O1", None) and dict(ingest().dtypes)["event_date"] == "date"
