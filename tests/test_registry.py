"""Detector versions: which one scores, and that none is lost."""

from orderpulse.detector.model import DetectorModel
from orderpulse.detector.registry import DetectorRegistry
from orderpulse.operators.telemetry import series_telemetry_features
from test_monitoring import health_rows


def test_only_a_version_that_passes_the_normal_hour_takes_over(spark, tmp_path, monkeypatch):
    rows = series_telemetry_features(health_rows(spark, 36))
    first, second = (DetectorModel.fit(rows, ["series_id", "run_hour"], trees=5, seed=seed) for seed in (1, 2))
    registry = DetectorRegistry(spark, str(tmp_path))
    assert registry.champion() is None
    monkeypatch.setattr(DetectorRegistry, "normal_verdict", lambda *_: "YES")
    assert registry.submit(first, 1) and not registry.submit(second, 2) and registry.champion() == 1
    monkeypatch.setattr(DetectorRegistry, "normal_verdict", lambda *_: "NO")
    assert registry.submit(second, 2) and registry.submit(second, 2) and not registry.submit(first, 1)
    severities = lambda model: [r.severity for r in model.score(rows).orderBy("series_id", "run_hour").collect()]
    assert registry.champion() == 2 and severities(registry.load()) == severities(second)
    assert severities(registry.load(1)) == severities(first)
