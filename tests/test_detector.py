import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderpulse import config
from orderpulse.detector import DetectorError, DetectorModel
from orderpulse.detector.quantile import exact_quantile
from orderpulse.operators.telemetry import series_telemetry_features


@pytest.fixture(scope="module")
def trained(spark, data_dir):
    health = spark.read.parquet(f"{data_dir}/sf0.01/health_hours.parquet")
    train = series_telemetry_features(health).cache()
    model = DetectorModel.fit(train, ["series_id", "run_hour"])
    return model, train


def test_exact_quantile_matches_numpy(spark):
    rng = np.random.default_rng(7)
    values = [float(v) for v in rng.integers(0, 50, 501)] + [float("nan"), None]
    df = spark.createDataFrame([("g", v) for v in values] + [("h", 1.0), ("h", 4.0)], "g string, v double")
    clean = np.array([v for v in values if v is not None and not math.isnan(v)])
    got = exact_quantile(df, "g", "v", 0.5)
    assert got["g"] == float(np.median(clean))
    assert got["h"] == 2.5
    assert exact_quantile(df, "g", "v", 0.95)["g"] == pytest.approx(float(np.percentile(clean, 95)))


def test_training_share_and_order(trained):
    model, train = trained
    scored = model.score(train).select("severity", "anomaly_detected").toPandas()
    share = (scored.anomaly_detected == "YES").mean()
    assert 0.04 <= share <= 0.06
    assert scored[scored.anomaly_detected == "YES"].severity.min() >= scored[scored.anomaly_detected == "NO"].severity.max()


def test_probabilities_sum_to_one_on_anomalies(trained):
    model, train = trained
    yes = model.score(train).where(F.col("anomaly_detected") == "YES").toPandas()
    total = yes.volume_spike_probability + yes.schema_quality_probability
    assert (abs(total - 1.0) <= 0.001 + 1e-12).all()


def test_attribution_example(spark, trained):
    model, _ = trained
    # With unit deviations and zero means, weights alone set D: volume 7, schema 0.
    probe = DetectorModel(
        features=model.features,
        medians=model.medians,
        means={f: 0.0 for f in model.features},
        stddevs={f: 1.0 for f in model.features},
        forest=model.forest,
        nodes=model.nodes,
        threshold=model.threshold,
        training_rows=model.training_rows,
        psi=model.psi,
    )
    row = {f: 0.0 for f in model.features}
    row["current_volume"] = 7.0 / config.FEATURE_WEIGHTS["current_volume"]
    df = spark.createDataFrame([row])
    got = probe.attribute(df).first()
    assert round(got.volume_spike_probability, 3) == 0.667
    assert round(got.schema_quality_probability, 3) == 0.333


def test_roundtrip_and_feature_check(spark, trained, tmp_path_factory):
    model, train = trained
    folder = spark.conf.get("spark.checkpoint.dir") + "/model-roundtrip-test"
    model.save(spark, folder)
    reloaded = DetectorModel.load(spark, folder)
    sample = train.limit(200)
    a = model.score(sample).select("series_id", "run_hour", F.col("severity").alias("a"))
    b = reloaded.score(sample).select("series_id", "run_hour", F.col("severity").alias("b"))
    assert a.join(b, ["series_id", "run_hour"]).where(F.col("a") != F.col("b")).count() == 0
    with pytest.raises(DetectorError):
        DetectorModel.load(spark, folder, expected_features=list(reversed(config.FEATURES)))


def test_refuses_small_or_incomplete_training(spark, trained):
    _, train = trained
    with pytest.raises(DetectorError):
        DetectorModel.fit(train.limit(10), ["series_id", "run_hour"])
    with pytest.raises(DetectorError):
        DetectorModel.fit(train.drop("dup_pct"), ["series_id", "run_hour"])
    with pytest.raises(DetectorError):
        DetectorModel.fit(train.withColumn("null_pct", F.lit(None).cast("double")), ["series_id", "run_hour"])


def test_planted_incidents_rank_high(trained):
    model, train = trained
    scored = model.score(train).select("incident", "anomaly_detected").toPandas()
    incidents = scored[scored.incident != "none"]
    assert (incidents.anomaly_detected == "YES").mean() > 0.5


def test_incident_recall_shares(trained):
    from orderpulse.detector.model import incident_recall

    model, train = trained
    rows = {r.incident: r for r in incident_recall(model, train).collect()}
    assert set(rows) == {"none", "volume", "schema"}
    assert rows["none"].right_cause_pct is None
    assert rows["volume"].flagged_pct > 50 and rows["schema"].flagged_pct > 50
    assert sum(r.hours for r in rows.values()) == train.count()


def test_alert_records_are_consistent(trained):
    import json

    from orderpulse.detector.model import alert_records

    model, train = trained
    scored = model.score(train)
    alerts = alert_records(scored, ["series_id", "run_hour"], model.features).toPandas()
    flagged = scored.where(F.col("anomaly_detected") == "YES").count()
    assert len(alerts) == flagged
    assert ((alerts.volume_pct + alerts.schema_pct - 100.0).abs() <= 0.1 + 1e-9).all()
    assert ((alerts.cause == "Volume Spike") == (alerts.volume_pct >= alerts.schema_pct)).all()
    first = json.loads(alerts.features.iloc[0])
    assert list(first) == model.features and all(v is not None for v in first.values())


def test_latest_row_per_series(spark, trained):
    model, train = trained
    newest = train.groupBy("series_id").agg(F.max("run_hour").alias("run_hour"))
    latest = model.score(train.join(newest, ["series_id", "run_hour"], "left_semi"))
    assert latest.count() == train.select("series_id").distinct().count()
    empty = model.score(train.limit(0))
    assert empty.count() == 0
