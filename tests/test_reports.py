import datetime as dt

from orderpulse.operators import profiles

UTC = dt.timezone.utc


def test_violation_scan_and_profile(spark, data_dir):
    odd = spark.read.parquet(f"{data_dir}/odd/order_events.parquet")
    scan = profiles.violation_scan(odd).first()
    pdf = odd.toPandas()
    assert scan.total_rows == len(pdf)
    assert scan.null_order_ids == pdf.order_id.isna().sum()
    assert scan.invalid_discount == (pdf.discount < 0).sum()
    profile = profiles.dataset_profile(odd).first()
    assert profile.distinct_customers == pdf.customer_id.nunique(dropna=False)
    assert profile.min_customer_id == min(v for v in pdf.customer_id if v is not None)
