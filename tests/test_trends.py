"""Changes over time, on a few made-up rows with answers worked out by hand."""

import datetime as dt

from orderpulse.config import EVENT_COLUMNS, FEATURES
from orderpulse.detector.model import feature_baseline_drift
from orderpulse.operators import cleanse, marts, topk, trends
from orderpulse.plans import jobs
from orderpulse.sources.landing import delivery_schema_check

SCHEMA = (
    "order_id string, customer_id string, product_id string, category string, quantity bigint, unit_price double, "
    "discount double, payment_method string, device_type string, event_timestamp timestamp, source_file string, arrived_at timestamp"
)
DAY = dt.datetime(2026, 1, 5, 12, tzinfo=dt.timezone.utc)


def order(order_id, days_late, file, quantity=1, discount=0.1, price=10.0, at=DAY):
    """An order event made up for the test."""
    return (order_id, "C1", "P1", "app", quantity, price, discount, "UPI", "Mobile", at, file, at + dt.timedelta(days=days_late))


def bronze(spark, rows):
    return cleanse.bronze_from_events(spark.createDataFrame(rows, SCHEMA))


def test_revenue_is_compared_with_the_same_weekday_a_week_earlier(spark):
    days = [("2026-01-20", 10.0), ("2026-01-27", 15.0), ("2026-02-02", 7.0), ("2026-02-03", 30.0), ("2026-02-11", 1.0)]
    daily = spark.createDataFrame([(dt.date.fromisoformat(d), "Beauty", r) for d, r in days], "event_date date, category string, total_revenue double")
    got = [tuple(r)[2:] for r in trends.category_revenue_trend(daily).orderBy("event_date").collect()]
    assert got == [(10.0, 10.0, 10.0, None, None), (15.0, 25.0, 25.0, 10.0, 50.0), (7.0, 7.0, 32.0, None, None),
                   (30.0, 37.0, 62.0, 15.0, 100.0), (1.0, 38.0, 63.0, None, None)]


def test_late_arrivals_count_first_arrivals_by_folder(spark):
    rows = [order("a", 0, "in/1/x"), order("a", 9, "in/2/x"), order("b", 7, "in/2/x"), order("c", 8, "in/2/y"), order("d", 36, "in/2/y"),
            order("e", -1, "in/2/y"), order("f", 3, "in/3/x", quantity=0), order("g", 28, "loose")]
    got = {r.delivery: tuple(r)[1:] for r in trends.late_arrival_profile(bronze(spark, rows)).collect()}
    assert got == {"in/1": (1, 1, 0, 0, 0, 0, 0, 0), "in/2": (4, 1, 1, 0, 0, 0, 1, 1), "in/3": (0,) * 8, "": (1, 0, 0, 0, 1, 0, 0, 0)}


def test_history_keeps_changes_only(spark):
    rows = [order("a", 0, "1"), order("a", 0, "1"), order("a", 1, "2"), order("a", 2, "3", quantity=5), order("a", 3, "4", quantity=-1),
            order("a", 4, "5"), order("b", 2, "3", discount=None)]
    history = trends.order_change_history(bronze(spark, rows)).orderBy("order_id", "version").collect()
    assert [(r.order_id, r.version, r.quantity, r.valid_from.day, r.valid_to and r.valid_to.day, r.is_current) for r in history] == [
        ("a", 1, 1, 5, 7, False), ("a", 2, 5, 7, 9, False), ("a", 3, 1, 9, None, True), ("b", 1, 1, 7, None, True)]
    assert history[-1].discount == 0.0


def test_current_versions_are_the_clean_orders(spark, small):
    rows = cleanse.bronze_from_events(spark.read.parquet(f"{small}/order_events.parquet"))
    clean = cleanse.clean_orders(rows).drop("processing_time")
    current = trends.order_change_history(rows).where("is_current").select(*clean.columns)
    assert current.exceptAll(clean).isEmpty() and clean.exceptAll(current).isEmpty()


def test_deliveries_are_checked_for_departing_fields(spark):
    whole = "{" + ", ".join(f'"{c}": null' for c in EVENT_COLUMNS if c != "discount") + "}"
    lines = [("d/1", whole), ("d/1", whole.replace('"quantity": null', '"quantity": "three", "coupon": 1')), ("d/1", "[1]"), ("e/1", "nothing")]
    got = {tuple(r) for r in delivery_schema_check(spark.createDataFrame(lines, "source_file string, line string")).collect()}
    assert got == {("d", "discount", "missing", 2), ("d", "quantity", "mistyped", 1), ("d", "coupon", "unexpected", 1)} | {("e", c, "missing", 0) for c in EVENT_COLUMNS}


def test_baseline_drift_compares_older_and_newer_hours(spark):
    values = [1.0, 3.0, None, 10.0, 20.0]
    rows = [(DAY + dt.timedelta(hours=k), *([v] * (len(FEATURES) - 1)), None if k < 3 else 1.0) for k, v in enumerate(values)]
    schema = "run_hour timestamp, " + ", ".join(f"{f} double" for f in FEATURES)
    drift = feature_baseline_drift(spark.createDataFrame(rows, schema)).orderBy("position").collect()
    assert [r.feature for r in drift] == FEATURES
    assert tuple(drift[0])[2:] == (2.0, 15.0, 13.0, 2.0, 15.0, 13.0, 1.0, 7.071068, 6.071068)
    assert drift[-1].median_old is None and drift[-1].median_change is None and drift[-1].median_new == 1.0


def test_newest_hours_and_empty_order_ids(spark):
    rows = bronze(spark, [order(name, 0, "1", at=DAY + dt.timedelta(hours=h)) for name, h in (("a", 0), ("b", 2), ("", 2), ("c", 5))])
    assert {r.order_id for r in topk.newest_hours(rows, rows, 2).collect()} == {"b", "", "c"}
    assert topk.newest_hours(rows, rows.limit(0), 2).count() == 4
    assert marts.daily_business_metrics(cleanse.clean_orders(rows)).first().total_daily_orders == 4


def test_forecast_rests_on_the_four_weeks_before_it(spark):
    """Made-up revenue: a steady category that sells double on Mondays, a new one, and one that has ended."""
    origin = dt.date(2026, 3, 2)  # a Monday
    days = [origin + dt.timedelta(days=k) for k in range(-35, 10)]
    rows = [(d, "steady", 200.0 if d.weekday() == 0 else 100.0) for d in days]
    rows += [(origin - dt.timedelta(days=3), "new", 30.0), (origin - dt.timedelta(days=90), "ended", 50.0), (origin, "later", 9.0)]
    daily = spark.createDataFrame(rows, "event_date date, category string, total_revenue double")
    got = {(r.category, (r.event_date - origin).days): tuple(r)[2:] for r in trends.revenue_forecast(daily, days[-1], origin).collect()}
    assert len(got) == 3 * 14 and got["ended", 0] == (0.0, 0.0, 0.0)
    mean = 800 / 7
    for k in range(14):
        usual = 200.0 if k % 7 == 0 else 100.0
        forecast, actual, last_week = got["steady", k]
        assert abs(forecast - (mean + usual) / 2) < 1e-9 and last_week == usual and actual == (usual if k < 10 else None)
    assert got["new", 4] == ((30 / 28 + 30 / 4) / 2, 0.0, 30.0) and got["new", 5] == (15 / 28, 0.0, 0.0)
    young = trends.revenue_forecast(daily.where("category = 'new'"), days[-1], origin)
    assert [r.forecast_revenue for r in young.orderBy("event_date").limit(6).collect()] == [10.0, 10.0, 10.0, 10.0, 20.0, 5.0]


def test_forecast_is_closer_than_last_week(spark, data_dir):
    for scale in ("sf0.001", "sf0.01"):
        rows = jobs.revenue_forecast(spark, f"{data_dir}/{scale}").collect()
        assert all(r.forecast_revenue >= 0 and r.actual_revenue is not None for r in rows)
        assert sum(abs(r.forecast_revenue - r.actual_revenue) for r in rows) < sum(abs(r.last_week_revenue - r.actual_revenue) for r in rows)
