import datetime as dt

import numpy as np

from orderpulse.operators import telemetry

UTC = dt.timezone.utc


def test_hourly_null_and_duplicate_percentages(spark):
    ts = dt.datetime(2026, 1, 5, 8, 10, tzinfo=UTC)
    # Made-up ids for the test.
    rows = [("a", ts), ("a", ts), ("b", ts), (None, ts)]
    bronze = spark.createDataFrame(rows, "order_id string, event_timestamp timestamp")
    row = telemetry.hourly_volume_quality(bronze, ["order_id", "event_timestamp"]).first()
    assert (row.current_volume, row.null_pct, row.dup_pct) == (4, 25.0, 50.0)


def test_series_features_match_brute_force(spark, small):
    health = spark.read.parquet(f"{small}/health_hours.parquet")
    ours = telemetry.series_telemetry_features(health).toPandas().sort_values(["series_id", "run_hour"])
    pdf = health.toPandas().sort_values(["series_id", "run_hour", "current_volume"]).drop_duplicates(["series_id", "run_hour"], keep="last")
    for sid, group in pdf.groupby("series_id"):
        v = group.current_volume.astype(float).to_numpy()
        mine = ours[ours.series_id == sid]
        assert len(mine) == len(v) - 1
        for i, row in enumerate(mine.itertuples(), start=1):
            assert row.lag_1h == v[i - 1]
            assert abs(row.rolling_mean_3h - v[max(0, i - 3):i].mean()) < 1e-9
            prev6 = v[max(0, i - 6):i]
            if len(prev6) >= 2:
                assert abs(row.rolling_std_6h - prev6.std(ddof=1)) < 1e-6
            else:
                assert np.isnan(row.rolling_std_6h)
            expected = 0.0 if v[i - 1] == 0 else 100.0 * (v[i] - v[i - 1]) / v[i - 1]
            assert abs(row.pct_change - expected) < 1e-9


def test_gap_fill_covers_every_hour(spark, data_dir):
    health = spark.read.parquet(f"{data_dir}/odd/health_hours.parquet")
    filled = telemetry.telemetry_gap_fill(health)
    spans = health.groupBy("series_id").agg({"run_hour": "min"}).count()
    assert filled.select("series_id").distinct().count() == spans
    pdf = filled.toPandas()
    for _, group in pdf.groupby("series_id"):
        hours = group.run_hour.sort_values()
        assert (hours.diff().dropna() == np.timedelta64(1, "h")).all()
    assert (pdf[pdf.filled].current_volume == 0).all()
