import datetime as dt

from pyspark.sql import functions as F

from orderpulse.operators import cleanse, marts
from brute import clean_orders as brute_clean

EVENT_SCHEMA = (
    "order_id string, customer_id string, product_id string, category string, quantity bigint, "
    "unit_price double, discount double, payment_method string, device_type string, event_timestamp timestamp, "
    "source_file string, arrived_at timestamp"
)
T0 = dt.datetime(2026, 1, 5, 8, 10, tzinfo=dt.timezone.utc)
A1 = dt.datetime(2026, 1, 12, tzinfo=dt.timezone.utc)
A2 = dt.datetime(2026, 1, 19, tzinfo=dt.timezone.utc)


def events(spark, rows):
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def test_two_row_case(spark):
    # Made-up orders for the test.
    rows = [
        ("101", "C1", "P1", "ELECT.", 10, 20.0, 0.1, "UPI", "Mobile", T0, "f1", A1),
        ("102", "C2", None, "app", 10, -5.0, None, "UPI", "Mobile", T0, "f1", A1),
    ]
    clean = cleanse.clean_orders(cleanse.bronze_from_events(events(spark, rows))).collect()
    assert [(r.order_id, r.category) for r in clean] == [("101", "Electronics")]


def test_gate_is_strict_and_versions(spark):
    # Made-up orders for the test.
    rows = [
        # quantity 0 scores 0.7 and fails the gate
        ("a", "C", "P", "x", 0, 1.0, 0.1, "UPI", "Mobile", T0, "f1", A1),
        # the same id at two event times is two orders
        ("b", "C", "P", "x", 1, 1.0, 0.1, "UPI", "Mobile", T0, "f1", A1),
        ("b", "C", "P", "x", 1, 1.0, 0.1, "UPI", "Mobile", T0 + dt.timedelta(hours=1), "f1", A1),
        # a later version with a NULL device wins; a rejected later version does not
        ("c", "C", "P", "x", 1, 1.0, 0.1, "UPI", "Mobile", T0, "f1", A1),
        ("c", "C", "P", "x", 2, 1.0, 0.1, "UPI", None, T0, "f2", A2),
        ("d", "C", "P", "x", 3, 1.0, 0.1, "UPI", "Mobile", T0, "f1", A1),
        ("d", "C", "P", "x", -1, 1.0, 0.1, "UPI", "Mobile", T0, "f2", A2),
    ]
    clean = {(r.order_id, r.event_timestamp): r for r in cleanse.clean_orders(cleanse.bronze_from_events(events(spark, rows))).collect()}
    assert {k[0] for k in clean} == {"b", "c", "d"}
    assert len([k for k in clean if k[0] == "b"]) == 2
    c = [v for k, v in clean.items() if k[0] == "c"][0]
    assert c.device_type is None and c.quantity == 2
    d = [v for k, v in clean.items() if k[0] == "d"][0]
    assert d.quantity == 3


def test_clean_matches_brute_force(spark, small):
    raw = spark.read.parquet(f"{small}/order_events.parquet")
    ours = cleanse.clean_orders(cleanse.bronze_from_events(raw)).toPandas()
    ref = brute_clean(raw.toPandas())
    assert len(ours) == len(ref)
    key = ["order_id", "event_timestamp"]
    merged = ours.merge(ref, on=key, suffixes=("", "_ref"))
    assert len(merged) == len(ref)
    for col in ["customer_id", "category", "quantity", "unit_price", "discount", "quality_score", "processing_time"]:
        left, right = merged[col], merged[f"{col}_ref"]
        assert ((left == right) | (left.isna() & right.isna())).all(), col


def test_fates_and_counts_reconcile(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/odd/order_events.parquet")
    bronze = cleanse.bronze_from_events(raw)
    fates = {r.fate: r.row_count for r in cleanse.row_fate_counts(bronze).collect()}
    rules = {r.rule: r.failed_rows for r in cleanse.expectation_failure_counts(bronze).collect()}
    total = raw.count()
    kept = cleanse.clean_orders(bronze).count()
    assert sum(fates.values()) == total
    assert fates["kept"] == kept
    assert fates["rejected"] == rules["any"] == cleanse.quarantine(bronze).count()
    assert len(rules) == 6
    reasons = cleanse.quarantine(bronze).where(F.size("reasons") == 0).count()
    assert reasons == 0


def test_revenue_agrees_across_summaries(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/odd/order_events.parquet")
    clean = cleanse.clean_orders(cleanse.bronze_from_events(raw))
    totals = [r.revenue_total for r in marts.revenue_reconciliation(clean).collect()]
    assert len(totals) == 7
    assert max(totals) - min(totals) <= 1e-6 * abs(max(totals))


def test_customer_preferences_and_exact_counts(spark):
    # Made-up orders of one customer for the test.
    rows = [
        ("o1", "C1", "P", "Beauty", 1, 10.0, 0.5, "UPI", "Tablet", T0, "f1", A1),
        ("o2", "C1", "P", "Apparel", 2, 10.0, 0.0, "Wallet", "Mobile", T0, "f1", A1),
        ("o3", "C1", "P", "Apparel", 1, 10.0, 0.0, "Wallet", None, T0, "f1", A1),
    ]
    clean = cleanse.clean_orders(cleanse.bronze_from_events(events(spark, rows)))
    row = marts.customer_360(clean).first()
    assert row.total_orders_placed == 3
    assert row.preferred_device == "Mobile"
    assert row.preferred_payment_method == "Wallet"
    assert row.preferred_category == "Apparel"
    assert abs(row.total_lifetime_spend - 39.5) < 1e-9
    assert row.avg_order_value == 13.17
